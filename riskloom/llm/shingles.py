"""Word shingles of whole texts as 64-bit hashes, read straight from Arrow buffers.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return, with A-Z in lower case.  A text's set holds
its distinct shingles of ``k`` words; a text of fewer words has one shingle,
its whole word sequence; a null, empty or blank text has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 5

_powers: dict[str, np.ndarray] = {}


class ShingleSets(NamedTuple):
    """Sorted distinct hashes of texts ``first`` to ``last``; text i has ``hashes[starts[i]:starts[i+1]]``."""

    first: int
    last: int
    hashes: np.ndarray
    starts: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = ~np.isin(np.arange(256), list(SEPARATORS))


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    table = _powers.get(name)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        _powers[name] = table = np.multiply.accumulate(table)
    return table


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    return data, offsets


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about SLICE_BYTES, or one text where it is longer."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD):
    """Hash, text number, start and end of every word in ``data``; ``offsets`` count from its start.

    A word's hash is a polynomial in its bytes.  It comes from one running
    sum over the slice, divided by the base's power at the word's start.
    """
    n = len(data)
    inside = is_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power_table("up", BASE, n)[:n], out=sums[1:])
    hashes = (sums[end] - sums[start]) * _power_table("down", pow(BASE, -1, 1 << 64), n)[start]
    return mix(hashes), np.searchsorted(offsets, start, "right") - 1, start, end


def shingle_sets(texts: pa.Array, k: int) -> Iterator[ShingleSets]:
    """The shingle sets of a column of texts, slice by slice."""
    data, offsets = text_buffers(texts)
    factors = mix(np.arange(1001, 1001 + k, dtype=np.uint64)) | np.uint64(1)
    for first, last in slices(offsets):
        own = offsets[first:last + 1] - offsets[first]
        words, text, _, _ = word_hashes(LOWER[data[offsets[first]:offsets[last]]], own)
        counts = np.bincount(text, minlength=last - first)
        if len(words) >= k:
            hashes = sum(words[i:len(words) - k + 1 + i] * factors[i] for i in range(k))
            whole = text[:len(words) - k + 1] == text[k - 1:]
            hashes, owner = hashes[whole], text[:len(words) - k + 1][whole]
        else:
            hashes, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(short := np.flatnonzero((counts > 0) & (counts < k))):
            own_words = np.flatnonzero(np.isin(text, short))
            begins = np.concatenate([[0], np.cumsum(counts[short])[:-1]])
            place = np.arange(len(own_words)) - np.repeat(begins, counts[short])
            hashes = np.concatenate([hashes, np.add.reduceat(words[own_words] * factors[place], begins)])
            owner = np.concatenate([owner, short])
            order = np.argsort(owner, kind="stable")
            hashes, owner = hashes[order], owner[order]
        hashes = mix(hashes)
        bounds = np.searchsorted(owner, np.arange(last - first + 1))
        for i in np.flatnonzero(np.diff(bounds) > 1):
            hashes[bounds[i]:bounds[i + 1]].sort()
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield ShingleSets(first, last, hashes[new], np.searchsorted(owner[new], np.arange(last - first + 1)))


def minima(values: np.ndarray, starts: np.ndarray, empty: int) -> np.ndarray:
    """The least of each text's values; ``empty`` where it has none."""
    out = np.full(len(starts) - 1, empty, dtype=values.dtype)
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        out[filled] = np.minimum.reduceat(values, starts[filled])
    return out


def totals(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each text's values modulo 2**64: equal sets have equal sums."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[starts[1:]] - sums[starts[:-1]]


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` neighbouring columns of a signature matrix, rounded into bigint."""
    n, width = signature.shape
    parts = signature.astype(np.uint64).reshape(n, width // rows, rows)
    key = np.zeros((n, width // rows), dtype=np.uint64)
    for i in range(rows):
        key = mix(key ^ (parts[:, :, i] + np.uint64((i + 1) * BASE % (1 << 64))))
    return key.view(np.int64)
