"""Vectorised words, lines and hashes over the texts of an Arrow batch.

Texts are handled as one byte buffer with document offsets, so no Python object
is made per word. Words are maximal runs of bytes other than ASCII white space.
Hashes are 64-bit polynomials with an odd multiplier, computed from running sums
in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_STEP = np.uint64(pow(int(_STEP), -1, 1 << 64))
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Texts:
    """Consecutive texts of one batch: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a string column into chunks of whole texts of about ``limit`` bytes; null counts as empty."""
    large = pa.types.is_large_string(column.type)
    _, offsets, values = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, int(ends[i]) + limit, "right")) - 1)
        yield Texts(i, data[ends[i]:ends[j]], ends[i:j + 1].astype(np.int64) - int(ends[i]))
        i = j


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, step in enumerate((_STEP, _INVERSE_STEP)):
            factors = np.full(size, step, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Hash of ``data[start:end]`` for each span; spans are sorted by start and by end."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, lo + CHUNK_BYTES, "right")))
        hi = int(ends[j - 1])
        power, inverse = _power_tables(hi - lo + 1)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes[data[lo:hi]] * power[:hi - lo], out=total[1:])
        a = starts[i:j] - lo
        out[i:j] = (total[ends[i:j] - lo] - total[a]) * inverse[a]
        i = j
    return scrambled(out)


def scrambled(values: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Word spans of a chunk; words ``of[i]:of[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.of) - 1), np.diff(self.of))


def split_words(texts: Texts) -> Words:
    """Maximal runs of bytes other than ASCII white space, never across two texts."""
    solid = ~SPACE[texts.data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    inner = texts.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(solid))]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive values; shorter input gives none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= _STEP
        total += hashes[k:n + k]
    return scrambled(total)


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word index and hash of every window of ``size`` words that lies within one text."""
    found = window_hashes(hashes, size)
    whole = np.flatnonzero(np.arange(len(found)) + size <= np.repeat(words.of[1:], np.diff(words.of))[:len(found)])
    return whole, found[whole]


def repeats(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether it equals an earlier one of its group, and whether it equals any other one."""
    keys = values ^ scrambled(groups.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = equal
    either = later.copy()
    either[order[:-1]] |= equal
    return later, either


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Mask of ``n`` positions covered by spans of ``size`` positions that begin at ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + size, n), -1)
    return np.cumsum(edges[:-1]) > 0


def per_text(texts: Texts, flags: np.ndarray) -> np.ndarray:
    """Number of set flags (one per byte) in each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[texts.offsets])
