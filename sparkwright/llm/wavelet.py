"""A wavelet matrix: token ids as bit planes that answer access, rank and select."""

from __future__ import annotations

import numpy as np

_BLOCK = 64  # bytes of a plane between two stored bit counts
_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


class WaveletMatrix:
    """``n`` token ids below ``2**levels``, one packed bit plane for each bit, highest first.

    Every plane orders the ids by the bits above it, zeros before ones, so a token is found
    by one bit and one bit count in each plane. The planes alone are stored; the counts
    that make ranks fast are rebuilt when first needed.
    """

    def __init__(self, n: int, levels: int, planes: bytes):
        self.n, self.levels = n, levels
        width = (n + 7) // 8
        self.planes = np.frombuffer(planes, dtype=np.uint8).reshape(levels, width)
        self._counts: np.ndarray | None = None

    @classmethod
    def build(cls, tokens: np.ndarray, levels: int) -> WaveletMatrix:
        planes = []
        for level in range(levels - 1, -1, -1):
            bit = (tokens & tokens.dtype.type(1 << level)) != 0
            planes.append(np.packbits(bit).tobytes())
            tokens = np.concatenate([tokens.take(np.flatnonzero(~bit)), tokens.take(np.flatnonzero(bit))])
        return cls(len(tokens), levels, b"".join(planes))

    def tobytes(self) -> bytes:
        return self.planes.tobytes()

    def tokens(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane upwards."""
        out = np.zeros(self.n, dtype=np.uint16 if self.levels <= 16 else np.uint32)
        for level in range(self.levels - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.n).view(bool)
            ones = np.flatnonzero(bit)
            zeros = self.n - len(ones)
            above = np.empty_like(out)
            above[np.flatnonzero(~bit)] = out[:zeros]
            above[ones] = out[zeros:] | out.dtype.type(1 << (self.levels - 1 - level))
            out = above
        return out

    def _ones(self, level: int, end: int) -> int:
        """Set bits of a plane before position ``end``."""
        if self._counts is None:
            pad = -self.planes.shape[1] % _BLOCK
            ones = np.pad(_ones_of(self.planes), ((0, 0), (0, pad)))
            blocks = ones.reshape(self.levels, -1, _BLOCK).sum(axis=2, dtype=np.int64)
            self._counts = np.concatenate([np.zeros((self.levels, 1), dtype=np.int64), np.cumsum(blocks, axis=1)], axis=1)
        byte, rest = divmod(end, 8)
        block = byte // _BLOCK
        total = int(self._counts[level, block]) + int(_ones_of(self.planes[level, block * _BLOCK : byte]).sum())
        return total + (int(_ONES[self.planes[level, byte] >> (8 - rest)]) if rest else 0)

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level, at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        token = 0
        for level in range(self.levels):
            bit, ones = self._bit(level, at), self._ones(level, at)
            token = token << 1 | bit
            at = self.n - self._ones(level, self.n) + ones if bit else at - ones
        return token

    def _span(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in ``[start, end)`` lie below the last plane."""
        for level in range(self.levels):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (self.levels - 1 - level) & 1:
                zeros = self.n - self._ones(level, self.n)
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (in all by default)."""
        if token >> self.levels:
            return 0
        start, stop = self._span(token, 0, self.n if end is None else end)
        return stop - start

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, counted from 0."""
        start, stop = self._span(token, 0, self.n) if not token >> self.levels else (0, 0)
        if not 0 <= k < stop - start:
            raise IndexError(k)
        at = start + k
        for level in range(self.levels - 1, -1, -1):
            one = token >> (self.levels - 1 - level) & 1
            target = at - (self.n - self._ones(level, self.n)) if one else at
            low, high = 0, self.n
            while low < high:  # the first end with more than ``target`` such bits before it
                mid = (low + high) // 2
                ones = self._ones(level, mid + 1)
                low, high = (mid + 1, high) if (ones if one else mid + 1 - ones) <= target else (low, mid)
            at = low
        return at


def _ones_of(data: np.ndarray) -> np.ndarray:
    return _ONES[data]
