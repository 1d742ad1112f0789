"""Words of Arrow text columns as integer codes, for array arithmetic on whole batches.

A word is a run of characters other than the six ASCII white-space characters
(space and U+0009 to U+000D).  Nothing here loops over words in Python.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20


def release_memory() -> None:
    """Give freed memory back to the system, which Arrow and the C library would otherwise keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def bounded_slices(batches, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``max_bytes`` of text
    (one longer text is a slice of its own), which bounds a task's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
        release_memory()


def by_slices(texts: pa.Array, work: Callable[[pa.Array], pa.Array], max_bytes: int = SLICE_BYTES) -> pa.Array:
    """``work`` on bounded slices of a text column, its results put together again."""
    whole = pa.RecordBatch.from_arrays([texts], names=["text"])
    done = [work(part.column("text")) for part in bounded_slices([whole], "text", max_bytes)]
    return pa.concat_arrays(done) if done else work(texts)


@dataclass
class Words:
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``, as places in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split every text into words; a null text has none.  ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate(([0], np.cumsum(filled, dtype=np.int64)))
    starts = before[lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()]
    encoded = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False), starts, encoded.dictionary)


def byte_classes(texts: pa.Array, classes: np.ndarray) -> np.ndarray:
    """How many bytes of each class every text has: ``classes`` maps the 256 bytes to 0, 1, 2 and so on."""
    width = int(classes.max()) + 1
    data = pc.fill_null(texts, "").cast(pa.large_binary())
    sizes = pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64)
    first = data.buffers()[1] and int(np.frombuffer(data.buffers()[1], np.int64)[data.offset])
    counts = np.zeros((len(texts), width), np.int64)
    if sizes.sum():
        codes = classes[np.frombuffer(data.buffers()[2], np.uint8, int(sizes.sum()), first)]
        at = 0
        for i, size in enumerate(sizes):
            counts[i] = np.bincount(codes[at : at + size], minlength=width)
            at += size
    return counts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection with good avalanche)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_PLACES = 64
_TABLE = mix(np.arange(1, _PLACES * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(_PLACES, 256)
_STEP = np.uint64(0xD1342543DE82EF95)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes, the same in every process.

    Each byte adds a random number drawn by its value and place; places beyond
    64 reuse the table, multiplied by a power that marks their block.
    """
    lengths = pc.binary_length(strings).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(strings.cast(pa.binary() if strings.type == pa.string() else pa.large_binary())
                                  .to_pylist()), dtype=np.uint8)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    places = np.arange(len(data), dtype=np.int64) - np.repeat(starts[:-1], lengths)
    terms = _TABLE[places % _PLACES, data]
    late = places >= _PLACES
    if late.any():
        blocks = places[late] // _PLACES
        powers = np.full(int(blocks.max()) + 1, _STEP, dtype=np.uint64)
        powers[0] = 1
        terms[late] *= np.multiply.accumulate(powers)[blocks]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
    return mix(sums[starts[1:]] - sums[starts[:-1]] + lengths.astype(np.uint64) * _STEP)


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` neighbouring word hashes; run ``i`` starts at word ``i``."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, np.uint64(width), dtype=np.uint64)
    for k in range(width):
        total += mix(np.array([k + 1], np.uint64) * _STEP)[0] * hashes[k : k + count]
    return mix(total)
