"""Suffix-array deduplication: remove every long byte string that occurs more than once.

Sorting all suffixes of a corpus would move hundreds of bytes for each of its bytes. Equal
windows are found in three sorts instead, each of which settles most of what is left:
groups of windows around a common seed, blocks of a few windows, single windows. A group
whose whole text recurs is settled at once, one whose seed is unique drops out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.ordered_suffixes import SUFFIXES, anchored_runs, compare_suffixes
from sparkwright.llm.components import stored
from sparkwright.llm.symbols import BYTE_VALUES, Fingerprints, mix, ranges, text_chunks

BLOCK = 16
_NAMES = [part.split()[0] for part in SUFFIXES.split(", ")]


def _batch(k0, k1, doc_id, start, windows, lead) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(k0.astype(np.int64)), pa.array(k1.astype(np.int64)), doc_id, pa.array(start.astype(np.int32)),
         pa.array(windows.astype(np.int32)), pa.array(lead.astype(np.int32))], _NAMES)


def _groups(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """Groups of windows by seed: ``k0`` is the seed, ``k1`` all text that the windows cover."""
    def run(batches):
        for rows, data, starts in text_chunks(batches):
            prints = Fingerprints(BYTE_VALUES[data])
            row, first, windows, anchor, seeds = anchored_runs(prints, starts, window, seed)
            whole = mix(prints.of(first, first + windows - 1 + window) ^ (anchor - first).astype(np.uint64))
            yield _batch(seeds, whole, rows.column("doc_id").take(pa.array(row)), first - starts[row], windows, anchor - first)

    return docs.select("doc_id", "text").mapInArrow(run, SUFFIXES)


def _open_places(found: DataFrame) -> DataFrame:
    """Rows to look at more closely: not settled, or the one that stands for its equals."""
    return (found.where("doc_id is not null and mixed and (first or not same)").groupBy(F.col("doc_id").alias("of"))
            .agg(F.collect_list(F.struct("start", "windows", "lead")).alias("places")))


def _closer(docs: DataFrame, places: DataFrame, window: int, block: int) -> DataFrame:
    """Split places into blocks of windows: ``k0`` is the text common to the windows of a block,
    ``k1`` all the text that they cover."""
    def run(batches):
        for rows, data, starts in text_chunks(batches):
            prints = Fingerprints(BYTE_VALUES[data])
            lists = rows.column("places")
            flat = lists.flatten()
            start, windows, lead = (flat.field(i).to_numpy().astype(np.int64) for i in range(3))
            row = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
            anchor = starts[row] + start + lead
            # Blocks count back from the seed, so equal windows fall into equal blocks.
            low, high = (lead - windows + 1) // block, lead // block
            counts = high - low + 1
            part = ranges(low, counts)
            row, anchor, start, windows, lead = (np.repeat(x, counts) for x in (row, anchor, start, windows, lead))
            near, far = np.maximum(part * block, lead - windows + 1), np.minimum(part * block + block - 1, lead)
            base = anchor - part * block
            # With the distance from the seed, as one text may be a block of two neighbouring groups.
            salt = mix((part + 1).astype(np.uint64))
            common = mix(prints.of(np.minimum(base, len(data)), np.minimum(base - block + 1 + window, len(data))) ^ salt)
            left, right = base - block + 1, base + window
            inside = (left >= starts[row]) & (right <= starts[row + 1])
            doc_id = rows.column("doc_id").take(pa.array(row))
            # A block that reaches over the end of its text equals no other.
            alone = mix(doc_id.to_numpy().view(np.uint64) ^ mix((anchor - starts[row]).astype(np.uint64)) ^ salt)
            whole = np.where(inside, mix(prints.of(np.maximum(left, 0), np.minimum(right, len(data))) ^ salt), alone)
            yield _batch(common, whole, doc_id, anchor - far - starts[row], far - near + 1, far)

    joined = docs.select("doc_id", "text").join(places, F.col("doc_id") == F.col("of")).select("doc_id", "text", "places")
    return joined.mapInArrow(run, SUFFIXES)


def repeated_spans(docs: DataFrame, window: int = 400, seed: int = 64) -> DataFrame:
    """``doc_id``, ``start`` and ``windows``: runs of windows that occur at another place too."""
    found = compare_suffixes(stored(_groups(docs, window, seed), "groups"))
    spans = found.where("same")
    for block in (BLOCK, 1):
        found = compare_suffixes(stored(_closer(docs, _open_places(found), window, block), "blocks"))
        spans = spans.union(found.where("same"))
    return spans.select("doc_id", "start", "windows")


def covered(starts: np.ndarray, row: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which symbols lie in any of the spans ``[first, last)`` of their texts; spans are cut at the text's end."""
    step = np.zeros(int(starts[-1]) + 1, dtype=np.int32)
    np.add.at(step, np.minimum(starts[row] + first, starts[row + 1]), 1)
    np.add.at(step, np.minimum(starts[row] + last, starts[row + 1]), -1)
    return np.cumsum(step)[:-1] > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the ``spans`` of its ``doc_id``: a list of ``start`` and ``windows``."""
    lists = spans.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return docs.select("doc_id", "text").join(lists, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", "text", F.coalesce("spans", F.array().cast("array<struct<start:int,windows:int>>")).alias("spans"))


def spans_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and number of windows of all spans in a batch of :func:`with_spans`."""
    lists = rows.column("spans")
    flat = lists.flatten()
    row = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
    return row, flat.field(0).to_numpy().astype(np.int64), flat.field(1).to_numpy().astype(np.int64)


def remove_repeated_bytes(docs: DataFrame, window: int = 400, digests: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that starts anywhere else too.

    Texts are UTF-8 bytes; matches never cross documents and are judged on the input.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and the
    remaining bytes as ``kept`` (binary, as a cut may fall into a character) or, with
    ``digests``, their ``kept_sha256``. A null text is empty. Rows that repeat a ``doc_id`` are
    documents of their own, but each gets the spans found in any of them. Other columns are
    left out.
    """
    def run(batches):
        for rows, data, starts in text_chunks(batches):
            row, first, windows = spans_of(rows)
            gone = covered(starts, row, first, first + windows - 1 + window)
            begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
            begins[starts[:-1][starts[:-1] < len(gone)]] = gone[starts[:-1][starts[:-1] < len(gone)]]
            total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[starts])
            kept = data[~gone]
            ends = np.append(0, np.cumsum(~gone))[starts].tolist()
            parts = [kept[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            last = pa.array([hashlib.sha256(p).hexdigest() for p in parts], pa.string()) if digests else pa.array(
                [p.tobytes() for p in parts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(starts)), pa.array(total(gone)), pa.array(total(begins)), last],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256" if digests else "kept"])

    return with_spans(docs, repeated_spans(docs, window)).mapInArrow(
        run, f"doc_id long, n_bytes long, n_removed long, n_spans long, {'kept_sha256 string' if digests else 'kept binary'}")
