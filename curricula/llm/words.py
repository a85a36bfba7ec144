"""Words of many texts at once, as number arrays.

A word is a run of bytes without ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return). Python tasks hash the words of an Arrow column
here, without a Python object per word, and combine the hashes into n-gram hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ALNUM = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
_MARK = _SOLID & ~_ALNUM & (np.arange(256) > 32) & (np.arange(256) < 127) & (np.arange(256) != ord("'"))
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 256
# Odd 64-bit multipliers of the hash finalizer.
_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit number; equal numbers stay equal, others stay apart."""
    x = x ^ (x >> np.uint64(30))
    x *= _B
    x ^= x >> np.uint64(27)
    x *= _C
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of consecutive texts: text ``t`` has the words ``first[t]`` up to ``first[t + 1]``."""

    data: np.ndarray
    edges: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def codes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.begins
        codes = sizes.astype(np.uint64) * _A
        todo, at = slice(None), self.begins
        left = sizes
        for step in range(0, _LONG_WORD, 8):
            if step:
                more = np.flatnonzero(left > 8)
                if not len(more):
                    break
                todo = more if step == 8 else todo[more]
                at, left = at[more] + 8, left[more] - 8
            codes[todo] = mix((codes[todo] ^ (eight[at] & _MASKS[np.minimum(left, 8)])) * _A)
        for i in np.flatnonzero(sizes > _LONG_WORD):
            codes[i] = xxhash.xxh3_64_intdigest(self.data[self.begins[i]:self.ends[i]].tobytes())
        return codes


def split_words(texts: pa.Array, lower: bool = False, marks_apart: bool = False) -> Words:
    """The words of each text of an Arrow string column; null counts as empty.

    ``lower`` turns A-Z into a-z first and leaves all other characters alone.
    ``marks_apart`` also starts a word where an ASCII letter or digit is followed by
    ASCII punctuation other than an apostrophe.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]] if edges[-1] > edges[0] else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    if lower:
        data = _LOWER[data]
    solid = _SOLID[data]
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    heads = edges[:-1][edges[:-1] < len(data)]
    start[heads] = solid[heads]
    if marks_apart:
        start[1:] |= _ALNUM[data[:-1]] & _MARK[data[1:]]
    stop = solid.copy()
    stop[:-1] &= ~solid[1:] | start[1:]
    begins = np.flatnonzero(start)
    return Words(data, edges, begins, np.flatnonzero(stop) + 1, np.searchsorted(begins, edges))


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n = min(len(a), len(b))
    return mix(a[:n] * _A + b[:n])


def grams(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive codes, by its first position.

    Built from runs of 1, 2, 4, ... codes, so the work grows with the logarithm of ``n``.
    """
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    out, width, done, power = None, 1, 0, codes
    while True:
        if n & width:
            out = power if out is None else _join(out, power[done:])
            done += width
        if done == n:
            return out[:len(codes) - n + 1]
        power = _join(power, power[width:])
        width *= 2


def within(first: np.ndarray, n: int) -> np.ndarray:
    """Whether the run of ``n`` words at each position lies in one text."""
    total = int(first[-1])
    if total < n:
        return np.zeros(0, bool)
    room = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return room[:total - n + 1] >= n


def pieces(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text each; a longer text stands alone.

    Keeps the working memory of a task at a small multiple of ``limit`` or of its
    longest text, whatever the size of Spark's Arrow batches.
    """
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0))
    total, begin = np.cumsum(sizes, dtype=np.int64), 0
    while begin < len(sizes):
        base = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, base + limit, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sums of a number per word, for each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[words.first])


def repeated_words(words: Words, codes: np.ndarray, n: int = 3) -> np.ndarray:
    """For each text, its words in runs of ``n`` words that occur twice or more in it."""
    at = np.flatnonzero(within(words.first, n))
    own = grams(codes, n)[at] + mix(words.owner[at].astype(np.uint64) + _A)
    _, which, counts = np.unique(own, return_inverse=True, return_counts=True)
    hits = at[counts[which] > 1]
    covered = np.zeros(len(codes), bool)
    for k in range(n):
        covered[hits + k] = True
    return per_text(words, covered)


def bytes_per_text(words: Words, chosen: np.ndarray) -> np.ndarray:
    """For each text, its bytes for which the 256-entry table ``chosen`` is true."""
    total = np.concatenate([[0], np.cumsum(chosen[words.data])])
    return np.diff(total[words.edges])


def table_of(characters: str) -> np.ndarray:
    """A 256-entry table that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


#: True for the bytes that begin a character of a word in UTF-8.
LETTERS_OF_WORDS = _SOLID & ((np.arange(256) & 0xC0) != 0x80)
