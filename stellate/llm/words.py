"""Words of whole Arrow text columns, found and hashed with array operations.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. These are single bytes in UTF-8, so bytes suffice. Texts are
worked through in pieces of about a megabyte, cut between words, so memory does not
grow with the length of a text or a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20240229)
#: One random odd number per byte value; a word's hash is a polynomial over them modulo 2**64.
_BYTE_CODES = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base % (1 << 64)))
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, PIECE_BYTES)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each text begins (one more entry than texts). NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end (exclusive); no word crosses from one text into the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    before[first] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[first[first > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes. Spans are ordered and apart."""
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + PIECE_BYTES, "right")))
        piece = codes[data[base:ends[j - 1]]]
        powers, inverse = _POWERS, _INVERSE
        if len(piece) > PIECE_BYTES:  # a single word longer than a piece
            powers, inverse = _powers(_BASE, len(piece)), _INVERSE
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * powers[:len(piece)], out=total[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (total[e] - total[s]) * inverse[s]
        i = j
    return mix(out)


def batch_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the column in order, and where each text's words begin (one more entry than texts)."""
    data, bounds = text_bytes(texts)
    starts, ends = word_bounds(data, bounds)
    return hash_spans(data, starts, ends, lower), np.searchsorted(starts, bounds)


def windows(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words, at the position of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k:n + k]
    return mix(out)


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, in order, and where each text's begin.

    A text of fewer words, but one at least, is a single shingle.
    """
    words, at = batch_words(texts)
    n = np.diff(at)
    bounds = np.zeros(len(n) + 1, np.int64)
    np.cumsum(np.where(n >= size, n - size + 1, n > 0), out=bounds[1:])
    out = np.zeros(bounds[-1], np.uint64)
    long = np.repeat(n >= size, np.diff(bounds))
    place = np.arange(bounds[-1]) + np.repeat(at[:-1] - bounds[:-1], np.diff(bounds))
    out[long] = windows(words, size)[place[long]]
    for k in range(1, size):
        few = n == k
        out[bounds[:-1][few]] = windows(words, k)[at[:-1][few]] + np.uint64(k)
    return out, bounds


def slices(texts: pa.Array, max_bytes: int = 8 * PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch whose texts hold at most ``max_bytes`` together; a longer text comes alone."""
    _, bounds = text_bytes(texts)
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + max_bytes, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)
