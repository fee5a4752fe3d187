"""Encode each distinct word once: a per-process table from word fingerprint to token ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from sparkwright.llm.symbols import BYTE_VALUES, Fingerprints, gather


class WordCodes:
    """Token ids of word-like segments, remembered between batches of one Python worker.

    ``encode(data, starts, ends)`` returns the ids of the given distinct segments end to
    end and the number of ids of each. Segments of up to ``longest`` bytes are remembered;
    the table starts afresh when it holds ``most`` of them, so memory stays bounded
    whatever the corpus holds.
    """

    def __init__(self, encode: Callable, most: int = 1_500_000, longest: int = 64):
        self.encode, self.most, self.longest = encode, most, longest
        self.clear()

    def clear(self) -> None:
        """Forget all words, so that their memory is free for other tasks."""
        self.keys = np.zeros(0, dtype=np.uint64)
        self.rows = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint16)
        self.offsets = np.zeros(1, dtype=np.int64)

    def codes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments end to end, and the number of ids of each segment."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint16), np.zeros(0, dtype=np.int64)
        prints = Fingerprints(BYTE_VALUES[data]).of(starts, ends)
        distinct, first, back = np.unique(prints, return_index=True, return_inverse=True)
        if len(self.keys) > self.most:
            self.clear()
        at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        known = self.keys[at] == distinct if len(self.keys) else np.zeros(len(distinct), dtype=bool)
        row = np.where(known, self.rows[at] if len(self.rows) else 0, -1)
        new = np.flatnonzero(~known)
        # Long segments last: their ids stay out of the table that is kept.
        new = new[np.argsort(ends[first[new]] - starts[first[new]] > self.longest, kind="stable")]
        ids, counts = self.encode(data, starts[first[new]], ends[first[new]])
        ids = ids.astype(np.uint16)
        have = len(self.offsets) - 1
        row[new] = have + np.arange(len(new))
        flat = np.concatenate([self.ids, ids])
        offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(counts)])
        short = int((ends[first[new]] - starts[first[new]] <= self.longest).sum())
        kept = new[:short]
        slot = np.searchsorted(self.keys, distinct[kept])  # both are in order, so this merges them
        self.keys, self.rows = np.insert(self.keys, slot, distinct[kept]), np.insert(self.rows, slot, row[kept])
        self.ids, self.offsets = flat[: offsets[have + short]], offsets[: have + short + 1]
        return gather(flat, offsets, row[back])
