"""Hashes of the words or lines of Arrow text columns, computed for whole batches with numpy.

Text is read as UTF-8 bytes. A ``fold`` table maps each byte to 0 (it separates tokens) or to the
byte it counts as, so the same code cuts words or lines and lower-cases A-Z. Equal tokens get
equal 64-bit hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 20
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[0] = 0
_BASE = 0x9E3779B97F4A7C15 | 1
_GRAM = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fold_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Byte map with the given separators; A-Z count as a-z when ``lower``."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = 1  # a NUL inside a word still counts as a letter unless it is named a separator
    table[list(separators)] = 0
    return table


#: Words are runs of anything but white space.
SPACED = fold_table(b" \t\n\x0b\x0c\r")
#: Words are runs of a-z, 0-9 and non-ASCII letters; everything else separates them.
LETTERS = fold_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Lines, compared exactly.
LINES = fold_table(b"\n", lower=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    out = np.full(SEGMENT, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = []


@dataclass
class Tokens:
    """The tokens of a batch of texts: row i holds tokens splits[i] to splits[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    splits: np.ndarray

    def row(self, i: int) -> np.ndarray:
        return self.hashes[self.splits[i] : self.splits[i + 1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.splits)

    @property
    def rows(self) -> np.ndarray:
        """The row of each token."""
        return np.repeat(np.arange(len(self.splits) - 1), self.counts)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    buffer = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def tokens(texts: pa.Array | pa.ChunkedArray, fold: np.ndarray) -> Tokens:
    """Hash every token of every text, a megabyte at a time, so memory follows the token count."""
    if not _POWERS:
        _POWERS.extend((_powers(_BASE), _powers(pow(_BASE, -1, 2**64))))
    power, inverse = _POWERS
    data, offsets = utf8(texts)
    hashes, starts = [], []
    breaks, open_since = offsets[1:-1], -1
    for at in range(0, len(data), SEGMENT):
        part = fold[data[at : at + SEGMENT]]
        inside = part != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        own = breaks[np.searchsorted(breaks, at) : np.searchsorted(breaks, at + len(part))] - at
        first[own] = inside[own]
        goes_on = open_since >= 0 and inside[0] and not (len(own) and own[0] == 0)
        begin = np.flatnonzero(first)
        if len(begin):
            value = _BYTE_VALUE[part]
            value *= power[: len(part)]
            sums = np.add.reduceat(value, begin) * inverse[begin]
            begin += at
            if goes_on:  # the last token of the segment before ends in this one
                hashes[-1][-1:] += sums[:1] * np.uint64(pow(_BASE, at - open_since, 2**64))
                sums, begin = sums[1:], begin[1:]
            if len(begin):
                hashes.append(sums)
                starts.append(begin)
        open_since = int(starts[-1][-1]) if inside[-1] else -1
    found = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Tokens(mix(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64), found, np.searchsorted(found, offsets))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of n consecutive tokens; the caller drops those that cross rows."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out += hashes[k : k + size] * _GRAM[k]
    return mix(out)


def sliding(choose: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """``choose`` (np.minimum or np.maximum) over each run of ``span`` values, by doubling."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def winnow(hashes: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the smallest hash of at least one run of ``span`` consecutive ones."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    span = min(span, len(hashes))
    edge = np.zeros(span - 1, np.uint64)
    least = np.concatenate([edge, sliding(np.minimum, hashes, span), edge])
    return np.flatnonzero(sliding(np.maximum, least, span) == hashes)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut record batches into smaller ones, to bound what a task holds at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
