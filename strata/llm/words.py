"""Vectorised word scanning over Arrow string columns.

A word is a run of bytes other than space and 0x09-0x0D. Words, lines and any
other byte ranges are compared by 64-bit hashes, which numpy computes for a
whole slice of texts at once from running sums, without building one Python
string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: UTF-8 bytes that one vectorised step looks at; a longer text is a step of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Letters for languages in Latin script and every character outside ASCII.
IS_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_BYTE_VALUES = np.random.default_rng(0x5EED).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to size - 1 of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that close inputs give unrelated outputs."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class TextSlice:
    """Some consecutive texts as one byte array.

    ``bounds`` has one more entry than there are texts; text i is
    ``data[bounds[i]:bounds[i + 1]]``. A null text is empty.
    """

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, within: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every run of bytes for which ``within`` is true, in order."""
        inside = within[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(self.bounds, starts, side="right") - 1

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A hash for each byte range that depends on its bytes alone; ``fold_case`` reads A-Z as a-z."""
        up, down = _power_table(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of texts of about ``slice_bytes`` each."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, side="right")) - 1)
        yield TextSlice(row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def ngram_hashes(hashes: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(hashes) - size + 1
    total = hashes[:count].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += hashes[i : i + count]
    first = np.flatnonzero(owners[:count] == owners[size - 1 :])
    return mix(total[first]), first
