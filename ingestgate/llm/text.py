"""Whole columns of text as flat byte arrays, so that tasks cut and hash words with numpy instead of word by word.

Every function covers the whole text of every row; a null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
ASCII_SPACE = b" \t\n\x0b\x0c\r"

_FACTOR = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


@dataclass
class Texts:
    """Consecutive rows of a text column: row ``i`` is ``data[offsets[i]:offsets[i + 1]]`` in UTF-8."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """Words of some texts; those of row ``i`` are ``rows[i]:rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a column into runs of whole rows of about ``max_bytes``; a longer row is a run of its own."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def byte_set(members: bytes) -> np.ndarray:
    """Lookup table: True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE_TABLE = byte_set(ASCII_SPACE)
# All ASCII characters but digits and lower-case letters.
WORD_SEPARATORS = byte_set(bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80)))


def find_words(texts: Texts, separators: np.ndarray = SPACE_TABLE) -> Words:
    """Maximal runs of bytes outside ``separators`` that stay within one row."""
    inside = np.zeros(len(texts.data) + 2, bool)
    np.logical_not(separators[texts.data], out=inside[1:-1])
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for factor in (_FACTOR, pow(_FACTOR, -1, 2**64)):
            steps = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if n > 4 * SLICE_BYTES:  # for one very long text only
            return tuple(tables)
        _powers = tuple(tables)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_runs(data: np.ndarray, starts: np.ndarray, ignored: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of each run of bytes from one start to the next; equal runs have equal hashes wherever they stand.

    Bytes in ``ignored`` count as absent at the end of a run, which leaves the words alone.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = _CODES if ignored is None else np.where(ignored, np.uint64(0), _CODES)
    powers, inverse = _power_tables(len(data))
    sums = np.add.reduceat(codes[data] * powers[: len(data)], starts)
    return mix(sums * inverse[starts])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def sums_by_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values[rows[i]:rows[i + 1]]`` for each row."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[rows[1:]] - total[rows[:-1]]


def normalised_words(texts: Texts) -> tuple[Words, np.ndarray]:
    """Runs of letters, digits and anything beyond ASCII, and their hashes, upper and lower case alike."""
    lower = lower_ascii(texts.data)
    words = find_words(Texts(lower, texts.offsets, texts.first_row), WORD_SEPARATORS)
    return words, hash_runs(lower, words.starts, WORD_SEPARATORS)
