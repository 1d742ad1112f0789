"""Shingle sets, MinHash samples and odd sketches of documents.

A MinHash sample keeps the least value of each of many hash functions over a
document's shingles; two documents agree on one sample with a probability equal
to their similarity.  An odd sketch folds the samples into a bitmap in which a
bit is 1 if an odd number of samples fall on it.  Samples that two documents
share cancel out in the exclusive or of their sketches, so its number of ones
tells how many samples differ, most sharply where the similarity is high.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from .words import hash_runs, hash_strings, mix, split_words

BANDS = 32
ROWS = 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
_BLOCK = 8192

_seeds = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
_SCALE = (_seeds[:SAMPLES] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_SHIFT = (_seeds[SAMPLES:] >> np.uint64(32)).astype(np.uint32)[:, None]
_SAMPLE_KEYS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(33))


def shingle_sets(texts: pa.Array, width: int = 3) -> list[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text, as 64-bit hashes.

    A-Z are folded.  A text with fewer words has its whole sequence as its one
    shingle; a text without words, or a null, has the empty set.
    """
    words = split_words(texts, lower=True)
    hashes = hash_strings(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    runs = hash_runs(hashes, width)
    sets = []
    for start, end in zip(words.starts[:-1], words.starts[1:]):
        if end - start >= width:
            sets.append(np.unique(runs[start : end - width + 1]))
        elif end > start:
            sets.append(hash_runs(hashes[start:end], int(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty shingle set."""
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), _BLOCK):
        np.minimum(least, (folded[None, start : start + _BLOCK] * _SCALE + _SHIFT).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band; documents that share a key agree on all samples of the band."""
    rows = samples.astype(np.uint64).reshape(BANDS, ROWS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return total.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Fold the samples into ``SKETCH_BITS`` parities, as 64-bit words."""
    places = mix(samples.astype(np.uint64) ^ _SAMPLE_KEYS) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def estimated_similarity(ones: int) -> float:
    """Similarity of two sets whose odd sketches differ in ``ones`` bits."""
    if 2 * ones >= SKETCH_BITS:
        return 0.0
    return max(0.0, 1 + SKETCH_BITS / (4 * SAMPLES) * math.log(1 - 2 * ones / SKETCH_BITS))


def most_ones(similarity: float, deviations: float = 5.0) -> int:
    """The number of differing bits that sets of ``similarity`` or more exceed
    with a chance below that of ``deviations`` standard deviations."""
    differing = SAMPLES * (1 - similarity) + deviations * math.sqrt(SAMPLES * similarity * (1 - similarity))
    return math.ceil(2 * differing)
