"""Find equal suffix prefixes in a corpus by sorting: sampled splitters, local sorts, border checks.

A row stands for the suffixes that start at ``start`` of document ``doc_id``. Its leading
tokens ``k0`` and ``k1`` are fingerprints of pieces of text, so equal pieces sort next to each
other. Spark samples the rows for splitters and deals them out in ranges of (tokens, place);
because the place counts too, rows with one token sequence spread over as many buckets as
they need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.components import stored
from sparkwright.llm.symbols import Fingerprints, sliding_min

SUFFIXES = "k0 long, k1 long, doc_id long, start int, windows int, lead int"
_FIRST0, _LAST0, _FIRST1, _LAST1 = 1, 2, 4, 8


def anchored_runs(prints: Fingerprints, starts: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Group the windows of all texts by the seed with the least hash in each.

    Equal windows have equal least seeds at equal places, wherever they stand. Neighbouring
    windows mostly share theirs, so a text has few groups. Returns, for each group, its text,
    first window, number of windows, place of the seed, and the seed's fingerprint.
    """
    hashes = prints.rolling(seed)
    mask = np.uint64((1 << max(1, len(hashes).bit_length())) - 1)
    least = sliding_min((hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64), window - seed + 1)
    anchor = (least & mask).astype(np.int64)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(anchor)]
    at = np.flatnonzero(np.arange(len(anchor)) + window <= starts[row + 1])
    anchor, row = anchor[at], row[at]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))[: len(at)])
    return row[first], at[first], np.diff(np.append(first, len(at))), anchor[first], hashes[anchor[first]]


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys: quicksort by the first, then only ties by the next, and so on."""
    order = np.argsort(columns[0], kind="quicksort")
    group = np.append(0, np.cumsum(np.diff(columns[0][order]) != 0))[: len(order)]
    for column in columns[1:]:
        tied = np.append(False, group[1:] == group[:-1])
        tied |= np.append(tied[1:], False)
        at = np.flatnonzero(tied)
        if not len(at):
            break
        order[at] = order[at[np.lexsort((column[order[at]], group[at]))]]
        key = column[order]
        group = np.append(0, np.cumsum((np.diff(group) != 0) | (np.diff(key) != 0)))[: len(order)]
    return order


def compare_suffixes(rows: DataFrame, places_once: bool = False) -> DataFrame:
    """Tell which rows share leading tokens with another row.

    Takes the columns of ``SUFFIXES`` and returns those rows that share ``k0``, with three more
    columns: ``same`` (another row has the same ``k0`` and ``k1``), ``first`` (of those, it comes first by
    ``doc_id`` and ``start``) and ``mixed`` (rows of its ``k0`` differ in ``k1``). With ``places_once``,
    rows that repeat the place of the first one are first too.
    """
    def run(batches):
        table = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        get = {name: table.column(name).to_numpy() for name in ("k0", "k1", "doc_id", "start")}
        order = multikey_order(list(get.values()))
        k0, k1 = get["k0"][order], get["k1"][order]
        next0 = k0[1:] == k0[:-1]
        next1 = next0 & (k1[1:] == k1[:-1])
        no = np.zeros(1, dtype=bool)
        shared = np.concatenate([no, next0]) | np.concatenate([next0, no])
        same = np.concatenate([no, next1]) | np.concatenate([next1, no])
        first = np.concatenate([~no, ~next1])
        if places_once:
            begin = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
            doc_id, start = get["doc_id"][order], get["start"][order]
            first |= (doc_id == doc_id[begin]) & (start == start[begin])
        group = np.append(0, np.cumsum(~next0))
        mixed = (np.bincount(group[1:], weights=next0 & ~next1, minlength=group[-1] + 1) > 0)[group]
        edge = (_FIRST0 * (k0 == k0[0]) + _LAST0 * (k0 == k0[-1]) + _FIRST1 * ((k0 == k0[0]) & (k1 == k1[0]))
                + _LAST1 * ((k0 == k0[-1]) & (k1 == k1[-1])))
        border = np.zeros(len(k0), dtype=bool)
        border[[0, -1]] = True
        keep = np.flatnonzero(shared | (edge > 0))
        out = table.take(pa.array(order[keep]))
        for name, value in (("shared", shared), ("same", same), ("first", first), ("mixed", mixed),
                            ("border", border), ("edge", edge.astype(np.int32)),
                            ("bucket", np.full(len(k0), TaskContext.get().partitionId(), dtype=np.int32))):
            out = out.append_column(name, pa.array(value[keep]))
        yield from out.to_batches(max_chunksize=100_000)

    flags = "shared boolean, same boolean, first boolean, mixed boolean, border boolean, edge int, bucket int"
    sorted_rows = stored(rows.repartitionByRange("k0", "k1", "doc_id", "start").mapInArrow(run, f"{SUFFIXES}, {flags}"), "suffixes")

    # Compare the last row of each bucket with the first of the next: two rows a bucket.
    ends: dict[int, list] = {}
    for r in sorted_rows.where("border").select("bucket", "k0", "k1", "doc_id", "start").collect():
        ends.setdefault(r[0], []).append(tuple(r[1:]))
    begins0, begins1, goes_on0, goes_on1 = [], [], [], []
    order = sorted(ends)
    for a, b in zip(order, order[1:], strict=False):
        last, first = max(ends[a]), min(ends[b])
        if last[0] == first[0]:
            goes_on0.append(a)
            begins0.append(b)
            if last[1] == first[1]:
                goes_on1.append(a)
                begins1.append(b)
    has = lambda bit, buckets: (F.col("edge").bitwiseAND(F.lit(bit)) > 0) & F.col("bucket").isin(buckets)
    across0 = has(_FIRST0, begins0) | has(_LAST0, goes_on0)
    from_before = has(_FIRST1, begins1)
    return sorted_rows.where(F.col("shared") | across0).select(
        "k0", "k1", "doc_id", "start", "windows", "lead", (F.col("same") | from_before | has(_LAST1, goes_on1)).alias("same"),
        (F.col("first") & ~from_before).alias("first"), (F.col("mixed") | across0).alias("mixed"))
