"""Word shingles and similarity sketches of many texts at once."""

from __future__ import annotations

import numpy as np

from sparkwright.llm.symbols import BYTE_VALUES, LOWER, Fingerprints, mix, words_of


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's distinct shingles end to end, and where each text's start.

    A shingle is ``size`` consecutive words without regard to the case of A-Z; a text of
    fewer words has them all as its one shingle, a text without words has none.
    """
    begin, end, before = words_of(data, starts)
    words = Fingerprints(BYTE_VALUES[LOWER[data]]).of(begin, end)
    n_words = np.diff(before)
    prints = Fingerprints(words)
    counts = np.where(n_words == 0, 0, np.maximum(n_words - size + 1, 1))
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + before[owner]
    shingles = prints.of(first, np.minimum(first + size, before[owner + 1]))
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))[: len(owner)]
    return shingles[new], np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(counts))))


def similarity_sketches(sets: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` coordinates for each set; coordinates of two sets agree with
    probability equal to their Jaccard similarity.

    In each of the first ``width`` rounds every element goes to a bin drawn by hashing, and in
    the next ``width`` rounds all elements go to one bin after the other; a bin keeps its least
    (round, hash). A set leaves as soon as all its bins are filled, which the second half
    guarantees: large sets need a round or two, and no coordinate ever stays empty.
    """
    n = len(starts) - 1
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    bins = np.full((n, width), none)
    owner = np.repeat(np.arange(n), np.diff(starts))
    for round_no in range(2 * width):
        if not len(owner):
            break
        drawn = mix(sets ^ mix(np.full(1, round_no + 1, dtype=np.uint64)))
        value = (np.uint64(round_no) << np.uint64(48)) | (drawn >> np.uint64(16))
        if round_no < width:
            place = (mix(drawn) % np.uint64(width)).astype(np.int64)
        else:
            place = np.full(len(owner), round_no - width)
        np.minimum.at(bins.reshape(-1), owner * width + place, value)
        open_rows = (bins == none).any(axis=1)
        still = open_rows[owner]
        owner, sets = owner[still], sets[still]
    return bins


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for every ``rows`` neighbouring coordinates, different for each band."""
    n, width = sketches.shape
    key = np.tile(np.arange(1, width // rows + 1, dtype=np.uint64), (n, 1))
    for i in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) ^ sketches[:, i::rows][:, : width // rows])
    return key
