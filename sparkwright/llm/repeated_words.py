"""Substring deduplication: keep the first occurrence of every long word sequence only.

Windows are grouped by a common seed and sorted, as for repeated bytes; groups whose whole
word sequence occurred earlier go at once, and the windows of the others are compared one
by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.components import stored
from sparkwright.llm.ordered_suffixes import SUFFIXES, anchored_runs, compare_suffixes
from sparkwright.llm.repeated_bytes import _batch, covered, spans_of, with_spans
from sparkwright.llm.symbols import BYTE_VALUES, Fingerprints, mix, ranges, text_chunks, words_of


def _word_prints(data: np.ndarray, starts: np.ndarray) -> tuple[Fingerprints, np.ndarray]:
    begin, end, before = words_of(data, starts)
    return Fingerprints(Fingerprints(BYTE_VALUES[data]).of(begin, end)), before


def earlier_spans(docs: DataFrame, window: int = 20, seed: int = 4) -> DataFrame:
    """``doc_id``, ``start`` and ``windows`` (in words): runs of windows that occurred earlier."""
    def groups(batches):
        for rows, data, starts in text_chunks(batches):
            prints, before = _word_prints(data, starts)
            row, first, windows, anchor, seeds = anchored_runs(prints, before, window, seed)
            whole = mix(prints.of(first, first + windows - 1 + window) ^ (anchor - first).astype(np.uint64))
            yield _batch(seeds, whole, rows.column("doc_id").take(pa.array(row)), first - before[row], windows, anchor - first)

    def single(batches):
        for rows, data, starts in text_chunks(batches):
            prints, before = _word_prints(data, starts)
            row, start, windows = spans_of(rows)
            at = ranges(start + before[row], windows)
            row = np.repeat(row, windows)
            key = prints.of(at, at + window)
            yield _batch(key, key, rows.column("doc_id").take(pa.array(row)), at - before[row], np.ones(len(at)), np.zeros(len(at)))

    found = compare_suffixes(stored(docs.select("doc_id", "text").mapInArrow(groups, SUFFIXES), "groups"), places_once=True)
    open_places = found.where("first and mixed").select("doc_id", "start", "windows").distinct()
    closer = compare_suffixes(stored(with_spans(docs, open_places).where("size(spans) > 0").mapInArrow(single, SUFFIXES), "windows"), places_once=True)
    return found.union(closer).where("same and not first").select("doc_id", "start", "windows")


def remove_earlier_words(docs: DataFrame, window: int = 20, digests: bool = False) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start earlier.

    Earlier is a smaller ``doc_id``, or an earlier word of the same document; words are runs
    without white space, compared as they are, and windows are judged on the input. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and the remaining words joined by one space as
    ``kept`` or, with ``digests``, their ``kept_sha256``. A null text has no words. Of rows that
    repeat a ``doc_id``, each gets the spans found in any of them, but their equal places count
    as one, so a repeated row keeps its text. Other columns are left out.
    """
    def run(batches):
        for rows, data, starts in text_chunks(batches):
            begin, end, before = words_of(data, starts)
            row, first, windows = spans_of(rows)
            gone = covered(before, row, first, first + windows - 1 + window)
            at = np.flatnonzero(~gone)
            counts = end[at] - begin[at] + 1  # with the space or line break after each word
            places = ranges(begin[at], counts)
            closing = np.cumsum(counts) - 1
            text = data[np.minimum(places, max(len(data) - 1, 0))] if len(data) else data
            text[closing] = 0x20
            ends = np.append(0, np.cumsum(counts))[np.searchsorted(at, before)].tolist()
            parts = [text[a : max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            last = [hashlib.sha256(p).hexdigest() if digests else p.tobytes().decode() for p in parts]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(before)),
                 pa.array(np.diff(np.append(0, np.cumsum(gone))[before])), pa.array(last, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256" if digests else "kept"])

    return with_spans(docs, earlier_spans(docs, window)).mapInArrow(
        run, f"doc_id long, n_words long, n_removed long, {'kept_sha256' if digests else 'kept'} string")
