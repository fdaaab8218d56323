"""Word bounds and 64-bit fingerprints over whole Arrow text columns, without a Python object per word.

A fingerprint of a slice is a polynomial over its items, read off running sums, so every slice of
every length costs the same. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BYTE_VALUES = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII that is neither a letter nor a digit; bytes of other scripts belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: Bytes of text worked on at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown as longer inputs arrive."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            size = max(size, BLOCK_BYTES + 1)
            steps = np.full(size, _BASE)
            steps[0] = 1
            cls.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = _BASE_INVERSE
            cls.down = np.cumprod(steps, dtype=np.uint64)
        return cls.up, cls.down


class Prints:
    """Fingerprints of slices of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self._down = _Powers.upto(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self, size: int) -> np.ndarray:
        """The fingerprint of every run of ``size`` items."""
        count = len(self._sums) - size
        if count <= 0:
            return np.empty(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:count]) * self._down[:count])


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row bounds within them) for runs of rows of about BLOCK_BYTES; null rows are empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0:
        return
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset:][: len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    if column.null_count:  # a null's bytes, if any, are not text
        data, bounds = _without_nulls(column, data, bounds)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first]
        first = last


def _without_nulls(column: pa.Array, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)
    empty = np.asarray(column.is_null())
    if not sizes[empty].any():
        return data, bounds
    keep = np.repeat(~empty, sizes)
    sizes = np.where(empty, 0, sizes)
    return data[bounds[0]: bounds[-1]][keep], np.concatenate(([0], np.cumsum(sizes)))


def word_bounds(data: np.ndarray, rows: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word starts, word ends, first word of each row and the total); a word never spans two rows."""
    inside = ~breaks[data]
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(rows), np.int64)
    before, after = np.zeros_like(inside), np.zeros_like(inside)  # a neighbour in the same row is inside a word too
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[rows[:-1][rows[:-1] < len(inside)]] = False
    after[rows[1:][rows[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, rows)


def word_prints(data: np.ndarray, rows: np.ndarray, folded: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(fingerprint of each word, its start, its end, first word of each row and the total).

    ``folded`` words are runs of letters and digits with ASCII case ignored; otherwise words are
    whatever stands between white space, byte for byte.
    """
    starts, ends, words = word_bounds(data, rows, PUNCTUATION if folded else SPACE)
    values = BYTE_VALUES[LOWER[data] if folded else data]
    return Prints(values).of(starts, ends), starts, ends, words


def inside_rows(bounds: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` items of a concatenation lie within one row."""
    rows = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    return rows[: max(0, len(rows) - size + 1)] == rows[size - 1:]
