"""Vectorised word and line kernels over Arrow text columns.

All of them work on the UTF-8 bytes of a slice of rows at once, so a task
holds one slice (a few megabytes, or one longer text) and no per-word
Python objects.  A word is a run of characters other than space, tab, line
feed, vertical tab, form feed and carriage return; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BASE, _MASK = 0x9E3779B97F4A7C15 | 1, (1 << 64) - 1
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, step: int, n: int) -> np.ndarray:
    """base ** (0, step, 2 * step, ...) modulo 2 ** 64."""
    out, factor, x = np.empty(n, np.uint64), pow(base, step, 1 << 64), 1
    for i in range(n):
        out[i] = x
        x = x * factor & _MASK
    return out


_LOW = 1 << 12
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, 1, _LOW), _powers(_INVERSE, 1, _LOW)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its n + 1 row offsets into them; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows of about ``size`` text bytes each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, end - at)
            at = end


@dataclass
class Texts:
    """Words and lines of one slice of texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        return cls(*utf8(column))

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_SEPARATOR[self.data]

    @cached_property
    def _edges(self) -> np.ndarray:
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        return edge

    @cached_property
    def starts(self) -> np.ndarray:
        first = self.in_word.copy()
        first[1:] &= ~self.in_word[:-1] | self._edges[1:-1]
        return np.flatnonzero(first)

    @cached_property
    def ends(self) -> np.ndarray:
        last = self.in_word.copy()
        last[:-1] &= ~self.in_word[1:] | self._edges[1:-1]
        return np.flatnonzero(last) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Row i has words word_offsets[i] up to word_offsets[i + 1]."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    @cached_property
    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.n_words)

    @cached_property
    def _running(self) -> np.ndarray:
        """Running polynomial hash of the bytes, modulo 2 ** 64."""
        n = len(self.data)
        high = _powers(_BASE, _LOW, n // _LOW + 1)
        powers = (high[:, None] * _UP[None, :]).ravel()[:n]
        out = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * powers, out=out[1:])
        return out

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal spans have equal hashes."""
        high = _powers(_INVERSE, _LOW, len(self.data) // _LOW + 1)
        back = high[starts // _LOW] * _DOWN[starts % _LOW]
        return mix((self._running[ends] - self._running[starts]) * back + (ends - starts).astype(np.uint64))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n words within one row."""
        m = len(self.starts) - n + 1
        if m <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        h = self.word_hashes
        out = h[:m].copy()
        for j in range(1, n):
            out *= np.uint64(_BASE)
            out += h[j:j + m]
        inside = np.flatnonzero(self.row_of_word[:m] == self.row_of_word[n - 1:])
        return inside, mix(out[inside])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every line (cut at line feeds) that has a word."""
        feeds = np.flatnonzero(self.data == 10)
        rows = np.arange(len(self.offsets) - 1)
        starts = np.concatenate([self.offsets[:-1], feeds + 1])
        row = np.concatenate([rows, np.searchsorted(self.offsets, feeds, "right") - 1])
        order = np.lexsort((starts, row))
        starts, row = starts[order], row[order]
        ends = np.concatenate([starts[1:] - 1, self.offsets[-1:]])
        last = np.concatenate([row[1:] != row[:-1], [True]]) if len(row) else np.empty(0, bool)
        ends[last] = self.offsets[row[last] + 1]
        worded = np.searchsorted(self.starts, starts) < np.searchsorted(self.starts, ends)
        return starts[worded], ends[worded], row[worded]


def byte_set(chars: str) -> np.ndarray:
    """A table of all byte values that is True for the given ASCII characters."""
    out = np.zeros(256, bool)
    out[[ord(c) for c in chars]] = True
    return out


SYMBOL = byte_set("#*$%&|<>")
MARK = byte_set("!?;:=_~^{}[]()/\\@")
DIGIT = byte_set("0123456789")
_CAPITAL = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def capitals(data: np.ndarray) -> np.ndarray:
    """True at capital letters of ASCII and Latin-1 (their last byte)."""
    out = _CAPITAL[data]
    out[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    return out


def counts(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many positions of ``mask`` are set in each span."""
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return total[ends] - total[starts]


def seen_before(keys: np.ndarray) -> np.ndarray:
    """True where an equal key stands earlier in the array."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where an equal key stands anywhere else in the array."""
    order = np.argsort(keys)
    out, same = np.zeros(len(keys), bool), keys[order[1:]] == keys[order[:-1]]
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def within_rows(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that can only be equal within one row."""
    return mix(keys + rows.astype(np.uint64) * np.uint64(_INVERSE))
