"""Elias-Fano coding of sorted integers, readable in place from mapped bytes.

The low bits of each value are packed; the high bits are a bit vector with
one set bit for each value and one clear bit for each step of the high part.
That takes about two bits a value besides the low bits, and two more for
running counts of set and clear bits, so that opening a sequence reads none of it.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _pack(words: int, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Or ``values`` into an array at the sorted word numbers ``at``."""
    out = np.zeros(words, np.uint64)
    if len(at):
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        out[at[first]] = np.bitwise_or.reduceat(values, first)
    return out


def _select(words: np.ndarray, before: np.ndarray, k: np.ndarray, flip: np.uint64) -> np.ndarray:
    """Position of the k-th set bit of ``words ^ flip``; ``before`` counts those before each word."""
    at = np.searchsorted(before, k.astype(before.dtype), "right") - 1
    word, left = words[at] ^ flip, (k - before[at]).astype(np.uint64)
    place = np.zeros(len(k), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count((word >> place) & np.uint64((1 << width) - 1)).astype(np.uint64)
        up = left >= low
        left -= low * up
        place += np.uint64(width) * up
    return at * 64 + place.astype(np.int64)


class Monotone:
    """A sorted sequence of integers below 2 ** 63."""

    def __init__(self, n: int, shift: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.n, self.shift, self.low, self.high = n, shift, low, high
        self.ones, self.zeros = ones, zeros

    @classmethod
    def of(cls, values: np.ndarray) -> Monotone:
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        shift = max(0, (top // max(n, 1)).bit_length() - 1)
        index, s = np.arange(n, dtype=np.int64), np.uint64(shift)
        bit, low = index * shift, values & ((_ONE << s) - _ONE)
        inner = (bit & 63).astype(np.uint64)
        packed = _pack(n * shift // 64 + 2, bit >> 6, low << inner)
        packed |= _pack(len(packed), (bit >> 6) + 1, np.where(inner > 0, low >> ((np.uint64(64) - inner) & np.uint64(63)), 0))
        place = (values >> s).astype(np.int64) + index
        high = _pack(((top >> shift) + n) // 128 * 2 + 4, place >> 6, _ONE << (place & 63).astype(np.uint64))
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])[:-1].astype(np.uint32)
        return cls(n, shift, packed, high, ones, (np.arange(len(high)) * 64 - ones).astype(np.uint32))

    def parts(self) -> list[np.ndarray]:
        return [np.array([self.n, self.shift, len(self.low), len(self.high)], np.uint64), self.low, self.high,
                self.ones.view(np.uint64), self.zeros.view(np.uint64)]

    @classmethod
    def read(cls, words: np.ndarray, at: int) -> tuple[Monotone, int]:
        """The sequence stored at word ``at``, and the word after it."""
        n, shift, n_low, n_high = map(int, words[at:at + 4])
        end = at + 4 + n_low + 2 * n_high
        low, high, ones, zeros = np.split(words[at + 4:end], np.cumsum([n_low, n_high, n_high // 2]))
        return cls(n, shift, low, high, ones.view(np.uint32), zeros.view(np.uint32)), end

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit = index * self.shift
        at, inner = bit >> 6, (bit & 63).astype(np.uint64)
        value = (self.low[at] >> inner) | np.where(inner > 0, self.low[at + 1] << ((np.uint64(64) - inner) & np.uint64(63)), 0)
        return value & ((_ONE << np.uint64(self.shift)) - _ONE)

    def get(self, index: np.ndarray) -> np.ndarray:
        """Values at the given places."""
        place = _select(self.high, self.ones, index, np.uint64(0))
        return ((place - index).astype(np.uint64) << np.uint64(self.shift)) | self._low(index)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first element that is not smaller than each value."""
        values = values.astype(np.uint64)
        high, low = (values >> np.uint64(self.shift)).astype(np.int64), values & ((_ONE << np.uint64(self.shift)) - _ONE)
        steps = int(self.zeros[-1]) + 64 - int(np.bitwise_count(self.high[-1]))
        begin, end = np.full(len(values), self.n), np.full(len(values), self.n)
        for out, step in ((begin, high - 1), (end, high)):
            inside = np.flatnonzero((step >= 0) & (step < steps))
            out[inside] = _select(self.high, self.zeros, step[inside], _ALL) - step[inside]
        begin[high == 0] = 0
        live = np.flatnonzero(begin < end)
        while len(live):
            middle = (begin[live] + end[live]) // 2
            less = self._low(middle) < low[live]
            begin[live[less]] = middle[less] + 1
            end[live[~less]] = middle[~less]
            live = live[begin[live] < end[live]]
        return begin

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1 where it isn't in the sequence."""
        out = self.successor(values)
        inside = np.flatnonzero(out < self.n)
        found = np.full(len(values), -1, np.int64)
        same = self.get(out[inside]) == values[inside].astype(np.uint64)
        found[inside[same]] = out[inside[same]]
        return found
