"""Hashes of words and of other byte ranges, for whole chunks of text at once."""

from __future__ import annotations

import numpy as np

#: Odd multipliers for polynomial hashes modulo 2**64, with their inverses.
BASES = [(m, pow(m, -1, 1 << 64)) for m in (0x9E3779B97F4A7C15 | 1, 0xD6E8FEB86659FD93)]

_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


class Powers:
    """The powers of one base and of its inverse, as far as they were needed."""

    def __init__(self, base: int = 0):
        self.factors = [np.uint64(f) for f in BASES[base]]
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, 2 * len(self.tables[0]))
            self.tables = [np.cumprod(np.concatenate(
                [np.ones(1, np.uint64), np.full(size - 1, f, np.uint64)])) for f in self.factors]
        return self.tables[0][:n], self.tables[1][:n]


class RangeHasher:
    """Hashes any byte ranges of one chunk; equal content gives equal hashes."""

    def __init__(self, data: np.ndarray, powers: Powers):
        up, self.down = powers.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, width: int) -> np.ndarray:
        """The hashes of all ranges of ``width``, by start."""
        n = max(len(self.sums) - width, 0)
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n])


def lower_table() -> np.ndarray:
    """Byte to byte, with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def word_ranges(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
    """Starts and ends of the words of a chunk, and the number of words before each text.

    ``in_word`` says of each byte value whether it belongs to words.  Words end
    with their text.
    """
    inside = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    finals = offsets[1:][offsets[1:] > 0] - 1
    last[finals] = inside[finals]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by the first of them."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = np.minimum(values[:-step], values[step:]), reach + step
    return values
