"""Canonical, length-limited Huffman codes over token ids, coded with numpy.

Codes are packed most significant bit first.  Every ``CHECKPOINT`` symbols the bit offset
is kept, so a decoder advances through all stretches at once, one table look-up per symbol.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

CHECKPOINT = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits by package-merge; 0 for count 0."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols don't fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    merged, is_single = single, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        pairs = len(merged) // 2 * 2
        both = np.concatenate((single, merged[0:pairs:2] + merged[1:pairs:2]))
        order = np.argsort(both, kind="stable")
        merged = both[order]
        is_single.append(order < len(single))
    take, depth = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for level in reversed(is_single):
        singles = int(level[:take].sum())
        depth[:singles] += 1
        take = 2 * (take - singles)
    lengths[used] = depth
    return lengths


@dataclass
class Code:
    """The canonical code given by its lengths."""

    lengths: np.ndarray

    @cached_property
    def limit(self) -> int:
        return max(1, int(self.lengths.max(initial=0)))

    @cached_property
    def _order(self) -> np.ndarray:
        used = np.flatnonzero(self.lengths)
        return used[np.argsort(self.lengths[used], kind="stable")]

    @cached_property
    def _codes(self) -> np.ndarray:
        # As fractions of the code space the canonical codes lie side by side.
        width = np.uint64(1) << (self.limit - self.lengths[self._order]).astype(np.uint64)
        first = np.cumsum(width, dtype=np.uint64) - width
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._order] = first // width
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """For each next ``limit`` bits: the symbol above 8 bits of code length."""
        sizes = self.lengths[self._order].astype(np.int64)
        table = np.repeat(self._order << 8 | sizes, 1 << (self.limit - sizes))
        return np.pad(table, (0, (1 << self.limit) - len(table)))

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Packed codes, and the bit offset of every ``CHECKPOINT``-th symbol."""
        if not len(symbols):
            return b"", np.empty(0, np.uint64)
        sizes = self.lengths[symbols].astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        word, room = starts >> 6, 64 - (starts & 63) - sizes
        codes = self._codes[symbols]
        # Each 64-bit word takes the codes that start in it, less what runs over its end.
        inside = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64),
                          codes >> np.maximum(-room, 0).astype(np.uint64))
        packed = np.zeros(int(ends[-1] + 63 >> 6) + 1, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        packed[word[first]] = np.bitwise_or.reduceat(inside, first)
        over = np.flatnonzero(room < 0)
        packed[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return (packed.astype(">u8").tobytes()[:int(ends[-1] + 7 >> 3)],
                starts[::CHECKPOINT].astype(np.uint64))

    def decode(self, packed: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` symbols of :meth:`encode`'s output."""
        data = np.frombuffer(packed + bytes(8), np.uint8).astype(np.uint32)
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        out = np.empty((CHECKPOINT, len(offsets)), np.uint32)
        at, last, drop = offsets.astype(np.int64), len(ahead) - 1, np.uint32(32 - self.limit)
        for step in out:
            bits = ahead[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32) >> drop
            found = self._table[bits]
            step[:] = found >> 8
            at += found & 255
        return out.T.ravel()[:n]
