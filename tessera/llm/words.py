"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

Tasks that look at every word of a corpus can't afford a Python object per word.
Here a batch of texts is one array of UTF-8 bytes; words are runs of word bytes,
and each word has a 64-bit hash, so equal words have equal numbers. Texts are
taken in slices of a few MB, which bounds memory whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
#: Spans given to a tokenizer at once, as it holds far more of each than its ids.
ENCODED_SPANS = 4096

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

_powers: dict[str, np.ndarray] = {}

#: Every byte but blank and tab to carriage return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, lower-case letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: A-Z to a-z, all else unchanged.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[0x41:0x5B] += 32


class Texts(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a column; null texts are empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in order: text (within its slice), first byte, byte after the last, hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``max_bytes``; a longer text has a slice of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        begin = offsets[first]
        yield Texts(first, data[begin : offsets[last]], offsets[first : last + 1] - begin)
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit depending on all its bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 2 * SLICE_BYTES:
            _powers[name] = table
    return table[:n]


def spans(texts: Texts, word_bytes: np.ndarray, data: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Text, start and end of each run of bytes for which ``word_bytes`` holds; runs end with their text."""
    inside = word_bytes[texts.data if data is None else data]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    before[edges] = False
    after[edges[1:] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(texts.offsets, start, "right") - 1
    return text, start, end


def words(texts: Texts, word_bytes: np.ndarray = NOT_BLANK, lower: bool = False) -> Words:
    """The words of a slice, hashed as they stand or with A-Z lower-cased."""
    data = ASCII_LOWER[texts.data] if lower else texts.data
    text, start, end = spans(texts, word_bytes, data)
    return Words(text, start, end, span_hashes(data, start, end))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span's bytes, the same wherever the span stands."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _power("base", _BASE, len(data)), out=total[1:])
    return mixed((total[end] - total[start]) * _power("inverse", _INVERSE, len(data) + 1)[start])


def shingles(text: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of each run of ``size`` words within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= _SHINGLE_BASE
        total += hashes[k : k + n]
    first = np.flatnonzero(text[:n] == text[size - 1 :])
    return first, mixed(total[first])


class Encoder:
    """Ids of many spans at once; equal spans are encoded once.

    ``encode`` takes the strings of new spans and gives a list of ids for each.
    """

    def __init__(self, encode, remembered: int = 350_000):
        self.encode, self.remembered, self.known = encode, remembered, {}

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans in order, and how many each has."""
        hashes, first, place = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > self.remembered:
            self.known.clear()
        keys, raw = hashes.tolist(), data.tobytes()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        if new:
            begins, ends = start[first[new]].tolist(), end[first[new]].tolist()
            for at in range(0, len(new), ENCODED_SPANS):
                part = slice(at, at + ENCODED_SPANS)
                made = self.encode([raw[a:b].decode() for a, b in zip(begins[part], ends[part])])
                flat = np.fromiter(chain.from_iterable(made), np.uint32).tobytes()
                places = [0, *accumulate(4 * len(ids) for ids in made)]
                self.known.update((keys[k], flat[a:b]) for k, a, b in zip(new[part], places, places[1:]))
        parts = [self.known[key] for key in keys]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        return gathered(np.frombuffer(b"".join(parts), np.uint32), sizes, place)


def gathered(values: np.ndarray, sizes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of groups of ``sizes`` that stand side by side in ``values``, those at ``place``; and their sizes."""
    n = sizes[place]
    begin = (np.cumsum(sizes) - sizes)[place] - (np.cumsum(n) - n)
    return values[np.repeat(begin, n) + np.arange(n.sum())], n


def per_text(text: np.ndarray, sizes: np.ndarray, n_texts: int) -> np.ndarray:
    """The summed sizes of each text's spans."""
    return np.bincount(text, sizes, n_texts).astype(np.int64)
