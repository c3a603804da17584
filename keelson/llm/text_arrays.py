"""Whole batches of texts as byte arrays: words, n-grams and hashes of any
range, computed with array operations instead of a loop over documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; a longer document is handled alone.
AT_ONCE = 1 << 20

BASE = 0x9E3779B97F4A7C17
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PUNCTUATION = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def pieces(column: pa.Array, at_once: int = AT_ONCE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into (first row, bytes, offsets of its texts and
    end), each piece of about ``at_once`` bytes. Missing texts are empty."""
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, ends, content = column.buffers()
    offsets = np.frombuffer(ends, np.int64, n + 1, column.offset * 8)
    content = np.frombuffer(content, np.uint8) if content is not None and content.size else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + at_once, "right")) - 1)
        yield row, content[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def normal_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes in lower case and without ASCII punctuation."""
    keep = ~PUNCTUATION[data]
    return LOWER[data[keep]], counted(keep)[offsets]


def counted(mask: np.ndarray) -> np.ndarray:
    """How many entries are true before each position and in all."""
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return total


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, index of the first word of each text and their number)."""
    n = len(data)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    letter = ~SPACE[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1] | cut[1:n]
    last[:-1] &= ~letter[1:] | cut[1:n]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


class RangeHash:
    """Hashes of any ranges of a sequence, equal for equal content. The powers
    are kept between sequences."""

    def __init__(self) -> None:
        self.power = self.inverse = np.ones(1, np.uint64)

    def load(self, values: np.ndarray) -> "RangeHash":
        """Take a sequence: bytes, or 64-bit values."""
        n = len(values)
        if n >= len(self.power):
            size = 1 << (n + 1).bit_length()
            self.power, self.inverse = (np.concatenate(([np.uint64(1)], np.cumprod(
                np.full(size - 1, base, np.uint64)))) for base in (BASE, INVERSE))
        if values.dtype == np.uint8:
            values = BYTE_VALUES[values]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.power[:n], out=self.sums[1:])
        return self

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else np.empty(0, np.uint64)


class PrimeHash:
    """Hashes of any ranges of a sequence of numbers, from two polynomials
    modulo a prime. Sequences with a regular pattern don't collide, as they can
    in ``RangeHash``."""

    PRIME = np.uint64((1 << 31) - 1)
    BASES = (1_283_940_637, 879_190_747)

    @classmethod
    def reduced(cls, x: np.ndarray) -> np.ndarray:
        x = (x & cls.PRIME) + (x >> np.uint64(31))
        x = (x & cls.PRIME) + (x >> np.uint64(31))
        return np.where(x >= cls.PRIME, x - cls.PRIME, x)

    @classmethod
    def powers(cls, base: int, n: int) -> np.ndarray:
        out = np.ones(1, np.uint64)
        while len(out) < n:
            out = np.concatenate((out, cls.reduced(out * np.uint64(pow(base, len(out), int(cls.PRIME))))))
        return out[:n]

    def load(self, values: np.ndarray) -> "PrimeHash":
        """Take a sequence of 64-bit numbers."""
        values, n = mix(values.astype(np.uint64) + np.uint64(1)), len(values)
        self.parts = []
        for base, part in zip(self.BASES, (values >> np.uint64(33), values & self.PRIME)):
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(self.reduced(self.reduced(part) * self.powers(base, n)), out=sums[1:])
            self.parts.append((self.reduced(sums), self.powers(pow(base, -1, int(self.PRIME)), n + 1)))
        return self

    def _joined(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        high, low = (self.reduced(self.reduced(sums[ends] + self.PRIME - sums[starts]) * inverse[starts])
                     for sums, inverse in self.parts)
        return mix(high << np.uint64(31) | low)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._joined(starts, ends)

    def every(self, length: int) -> np.ndarray:
        """Hashes of all ranges of one length."""
        n = len(self.parts[0][0])
        return self._joined(slice(0, n - length), slice(length, n))
