"""Whole texts as arrays of word hashes, for the operators that compare documents by words.

A word is a run of characters other than space and the ASCII controls 9 to 13; A-Z count
as a-z. Words are 64-bit hashes, so two different words are taken for one with a
probability of about 1 in 10^19. Everything runs on one Arrow batch inside a task, in
slices of bounded size, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
PIECE_ROWS = 1_000
SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers, the same in every process."""
    return np.random.default_rng(seed).integers(1 << 62, (1 << 64) - 1, n, dtype=np.uint64) | np.uint64(1)


SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Everything in ASCII but letters and digits, for operators that compare words without their marks.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LETTER = constants(256, 11)
_LETTER[65:91] = _LETTER[97:123]
_BASE, _ORDER = constants(1, 12)[0], constants(64, 13)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, up to at least ``n``."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for i, base in enumerate((_BASE, inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of some consecutive rows: row ``r`` has words ``bounds[r]:bounds[r + 1]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray  # byte offsets into ``data``
    ends: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray  # byte offsets of the rows' texts in ``data``

    def __len__(self) -> int:
        return len(self.bounds) - 1


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches a thousand rows at a time, for steps that hold the words of all rows they are given."""
    for batch in batches:
        for first in range(0, batch.num_rows, PIECE_ROWS):
            yield batch.slice(first, PIECE_ROWS)


def split(texts: pa.Array, separators: np.ndarray = SPACE,
          slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of each text, some rows at a time; null and blank texts have none."""
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset:texts.offset + n + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield _split(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], separators)
        row = last


def _split(first_row: int, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> Words:
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(first_row, np.zeros(len(bounds), np.int64), none.astype(np.uint64), none, none, data, bounds)
    space = separators[data]
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[bounds[:-1][bounds[:-1] < n]] = True
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    if len(starts):
        power, inverse = _power_tables(n)
        letters = _LETTER[data]
        letters[space] = 0
        letters *= power[:n]
        hashes = mix(np.add.reduceat(letters, starts) * inverse[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(first_row, np.searchsorted(starts, bounds), hashes, starts, ends, data, bounds)


def prefix_hashes(part: Words, size: int) -> np.ndarray:
    """The hash of the first ``size`` bytes of every word that has more; others have no meaning."""
    power = _power_tables(size)[0]
    last = max(len(part.data) - 1, 0)
    total = np.full(len(part.starts), np.uint64(size))
    for i in range(size):
        total += _LETTER[part.data[np.minimum(part.starts + i, last)]] * power[i]
    return mix(total)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n] * _ORDER[0]
    for i in range(1, size):
        total += hashes[i:i + n] * _ORDER[i]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted; a shorter text is one run, an empty one none."""
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)
