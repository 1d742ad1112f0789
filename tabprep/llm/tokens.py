"""Token ids of whole text columns, each distinct word encoded once and remembered for a while."""

from __future__ import annotations

import base64
import functools
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How the vocabulary's byte-level BPE cuts a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# White space before a space, or the special token written out: such texts are encoded as a whole.
_UNSAFE = (r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "
           r"|<\|endoftext")
REMEMBERED = 200_000


class TextEncoder:
    """Byte-level BPE ids of whole columns from a file of ranks (one base64 token and its id per line).

    A word that follows a single space is encoded once together with that space;
    the split pattern never joins it to its neighbours.  The memory of words is
    emptied when it holds ``REMEMBERED`` of them.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = len(ranks)
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: len(ranks)})
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._lengths = np.zeros(0, np.int64)

    def _learn(self, encoded: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        self._ids, self._lengths = np.concatenate((self._ids, ids)), np.concatenate((self._lengths, lengths))

    def _known(self, words: list[str]) -> np.ndarray:
        if len(self._places) > REMEMBERED:
            self._forget()
        places = np.fromiter(map(self._places.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(places < 0)
        new = [words[i] for i in unknown]
        places[unknown] = np.arange(len(self._lengths), len(self._lengths) + len(new))
        encode = self._bpe.encode_ordinary
        self._learn([encode(" " + w) for w in new])
        self._places.update(zip(new, places[unknown].tolist()))
        return places

    def encode(self, texts: pa.Array, markers: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the place where each text starts in it; null is empty.

        With ``markers`` a written-out end-of-text token becomes that token's id, else it is ordinary text.
        """
        texts = pc.fill_null(texts, "")
        unsafe = np.flatnonzero(pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False))
        lists = pc.split_pattern(texts, " ")
        pieces = lists.flatten().dictionary_encode()
        starts = lists.offsets.to_numpy().astype(np.int64)
        codes = self._known(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy(zero_copy_only=False)]
        # the first piece of a text has no space before it; an unsafe text is one piece
        heads = [self._bpe.encode_ordinary(h) for h in lists.flatten().take(pa.array(starts[:-1])).to_pylist()]
        used = np.ones(len(codes), bool)
        for i in unsafe:
            text = texts[int(i)].as_py()
            heads[i] = self._bpe.encode(text, allowed_special="all") if markers else self._bpe.encode_ordinary(text)
            used[starts[i] + 1 : starts[i + 1]] = False
        kept = self._ids, self._lengths
        codes[starts[:-1]] = len(self._lengths) + np.arange(len(texts))
        self._learn(heads)
        ids, lengths = self._ids, self._lengths
        self._ids, self._lengths = kept

        counts = np.concatenate(([0], np.cumsum(used)))[starts]
        codes = codes[used]
        sizes = lengths[codes]
        ends = np.cumsum(sizes)
        begins = (np.cumsum(lengths) - lengths)[codes]
        places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begins - (ends - sizes), sizes)
        return ids[places], np.concatenate(([0], ends))[counts]


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for ``path``, loaded once per process."""
    return TextEncoder(path)
