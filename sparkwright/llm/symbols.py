"""Vectorised kernels over runs of symbols: bytes, word hashes, window fingerprints.

Many short texts are laid end to end in one flat array and treated together, so a
task works on arrays of a few million symbols instead of one Python object per
word. All fingerprints are 64-bit: ``sum(value[i] * BASE**i)`` modulo 2**64, scrambled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; grown by doubling and kept per process."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _POWERS[base] = have
    return have[:n]


class Fingerprints:
    """Constant-time fingerprints of any range of a flat array of 64-bit symbol values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _powers(BASE, n), out=self.sums[1:])
        self.inverse = _powers(pow(BASE, -1, 1 << 64), n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprint of each range ``[start, end)``; equal ranges give equal values."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def rolling(self, width: int) -> np.ndarray:
        """Fingerprint of the ``width`` symbols from every position that has so many."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n] + np.uint64(width))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in time independent of ``width``."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    pad = -len(x) % width
    blocks = np.concatenate([x, np.full(pad, np.iinfo(x.dtype).max, dtype=x.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i]+1, ..`` (``counts[i]`` of them) for all i, end to end."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, counts)


def batches_of(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Split rows into slices of about ``most`` symbols; a longer row stands alone."""
    start, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if i > start and total + n > most:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield slice(start, len(lengths))


def flat_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string column end to end, and where each row starts (and the end).

    A null row has no bytes.
    """
    import pyarrow as pa

    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(offsets) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLAIN = np.ones(256, dtype=bool)  # letters, digits and everything beyond ASCII
_PLAIN[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words_of(data: np.ndarray, starts: np.ndarray, gap: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run without ``gap`` bytes, and words before each row.

    A word never crosses from one row into the next.
    """
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(gap[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    both = cuts[inside[cuts] & inside[cuts + 1]]
    begins[both] = True
    ends[both] = True
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends), np.searchsorted(first, starts)


def gather(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contents of ``rows`` of a ragged table end to end, and the length of each."""
    counts = offsets[rows + 1] - offsets[rows]
    return data[ranges(offsets[rows], counts)], counts


def text_chunks(batches, column: str = "text", most: int = 1 << 18):
    """Cut Arrow batches into pieces of about ``most`` text bytes: (rows, bytes, row starts).

    Kernels hold dozens of bytes for each byte of a piece, so small pieces keep a worker small.
    Only the piece at hand is copied, never the text of a whole batch.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        for part in batches_of(lengths, most):
            rows = batch.slice(part.start, part.stop - part.start)
            yield rows, *flat_bytes(rows.column(column))
    pa.default_memory_pool().release_unused()  # the worker may wait long for its next task
