"""Near-duplicate documents: fast similarity sketches, banding, and exact verification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.components import connected_components, stored
from sparkwright.llm.sketches import band_keys, shingle_sets, similarity_sketches
from sparkwright.llm.symbols import mix, text_chunks

BANDS, BAND_ROWS = 24, 4


def _set_ids(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A fingerprint of each whole set; the order of its elements doesn't matter."""
    sums = np.append(np.zeros(1, dtype=np.uint64), np.cumsum(mix(sets ^ np.uint64(0x5BF03635))))
    return mix((sums[starts[1:]] - sums[starts[:-1]]) ^ np.diff(starts).astype(np.uint64)).astype(np.int64)


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for rows, data, starts in text_chunks(batches):
            sets, at = shingle_sets(data, starts, size)
            keys = band_keys(similarity_sketches(sets, at, BANDS * BAND_ROWS), BAND_ROWS)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(at)), pa.array(_set_ids(sets, at)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()),
                                          pa.array(keys.ravel().astype(np.int64)))],
                ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long, bands array<long>")


def _sets_of(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for rows, data, starts in text_chunks(batches):
            sets, at = shingle_sets(data, starts, size)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(_set_ids(sets, at)),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(sets.astype(np.int64)))],
                ["doc_id", "set_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set_id long, shingles array<long>")


def spanning_links(sets: list[np.ndarray], per_cent: int) -> list[tuple[int, int]]:
    """Links that connect the given sets as all pairs of at least ``per_cent`` similarity do.

    Intersections are counted for all sets at once by multiplying membership matrices, a few
    hundred sets and shared elements at a time, so little is held beside the counts themselves.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable").astype(np.int32)
    flat = flat[order]
    row = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order
    new = np.append(True, flat[1:] != flat[:-1])[: len(flat)]
    del flat
    shared = ~(new & np.append(new[1:], True)[: len(new)])  # found in more than one set
    row, element = row[shared], np.cumsum(new[shared], dtype=np.int32) - 1
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    step, at_once = 2048, 512
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, step):
        a, b = np.searchsorted(element, [start, start + step])
        rows, place = np.unique(row[a:b], return_inverse=True)
        member = np.zeros((len(rows), step), dtype=np.float32)
        member[place, element[a:b] - start] = 1
        for i in range(0, len(rows), at_once):
            part = slice(i, i + at_once)
            common[part if len(rows) == len(sets) else np.ix_(rows[part], rows)] += member[part] @ member.T

    def linked_to(front: np.ndarray) -> np.ndarray:
        """Sets alike to any of ``front``, found for a few of these at a time."""
        found = np.zeros(len(sets), dtype=bool)
        for start in range(0, len(front), 256):
            part = front[start : start + 256]
            found |= (100.0 * common[part] >= per_cent * (sizes[part, None] + sizes - common[part])).any(axis=0)
        return found

    links, seen = [], np.zeros(len(sets), dtype=bool)
    for first in range(len(sets)):
        if seen[first]:
            continue
        seen[first] = True
        front = np.array([first])
        while len(front):
            front = np.flatnonzero(linked_to(front) & ~seen)
            seen[front] = True
            links += [(first, i) for i in front.tolist()]
    return links


def near_duplicates(docs: DataFrame, size: int = 5, per_cent: int = 80, block: int = 1_000_000, block_sets: int = 2000) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``per_cent`` % similar.

    Documents with equal sets are represented by one of them. Sets that agree in any band of
    their sketches belong to one family of candidates (two sets at 80 % miss each other with a
    chance of 3 in a million, at 85 % of 2 in 100 million). Within a family every pair is
    compared exactly: in blocks of about ``block`` shingles and ``block_sets`` sets, sorted by set size,
    each block with itself and every other that is near enough in size. A block returns only the links that
    connect its sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (it is the document's own). A text of fewer words is one shingle; one
    without words, or null, has none and stands alone. Rows that repeat a ``doc_id`` are judged
    each by its text. Other columns are left out.
    """
    sketched = stored(_sketched(docs, size), "sketches")
    classes = stored(sketched.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")

    members = classes.select("set_id", F.explode("bands").alias("band"))
    centers = members.groupBy("band").agg(F.min("set_id").alias("center"), F.count("*").alias("n")).where("n > 1")
    candidates = members.join(centers, "band").select(F.col("set_id").alias("a"), F.col("center").alias("b")).distinct()
    families = connected_components(candidates).withColumnsRenamed({"node": "set_id", "component": "family"})

    in_order = Window.partitionBy("family").orderBy("n_shingles", "set_id")
    placed = stored(families.join(classes.drop("bands"), "set_id").withColumn(
        "block", F.floor(F.sum(F.greatest("n_shingles", F.lit(-(-block // block_sets)))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) / block)), "families")
    blocks = placed.groupBy("family", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    other = blocks.select("family", F.col("block").alias("other"), F.col("least").alias("other_least"))
    # Similar sets are similar in size, so a block meets only the blocks next to it in size.
    meets = blocks.join(other, "family").where((F.col("other") >= F.col("block")) & (
        F.col("other_least") * per_cent <= F.col("most") * 100)).select("family", "block", "other")
    tasks = meets.select("family", "block", "other", F.explode(F.array_distinct(F.array("block", "other"))).alias("own"))
    sets = _sets_of(docs.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), size)
    work = (placed.select("doc_id", "set_id", "family", F.col("block").alias("own")).join(tasks, ["family", "own"])
            .join(sets, ["doc_id", "set_id"]).select("family", "block", "other", "set_id", "shingles"))

    def verify(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        flat = table.column("shingles").combine_chunks()
        offsets = flat.offsets.to_numpy()
        values = flat.values.to_numpy()
        links = spanning_links([values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], per_cent)
        a, b = (np.array(x, dtype=np.int64) for x in (zip(*links, strict=True) if links else ([], [])))
        return pa.table({"a": ids[a], "b": ids[b]})

    links = stored(work.groupBy("family", "block", "other").applyInArrow(verify, "a long, b long"), "links")
    groups = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "group"})
    named = classes.select("set_id", "doc_id").join(groups, "set_id")
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("linked_id"))
    linked = named.join(smallest, "group").select("set_id", "linked_id")
    ids = classes.select("set_id", F.col("doc_id").alias("class_id")).join(linked, "set_id", "left").select(
        "set_id", F.coalesce("linked_id", "class_id").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(ids, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
