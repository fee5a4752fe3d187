"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Vectors are compared by whole numbers, so scores are exact and ties are real ties. Rows are
dealt into blocks of bounded size, and every anchor visits every block. A block passes on only
the rows that can be among an anchor's results, as keys of anchor, falling score and row id.
One shuffle sorts these keys, and a task reads them in order: a positive opens a window of
scores below its own, and negatives that fall into open windows go out at once. So an anchor
of any popularity needs memory for its open windows only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.components import stored

_EXACT = 2.0**53  # whole numbers below this are exact in double precision
_LONG = 2**63 - 1


def score_window(positive: int, least: int, most: int) -> tuple[int, int]:
    """Lowest and highest score from ``least`` to ``most`` per cent of a positive's score."""
    return -(-least * positive // 100), most * positive // 100


def _matrix(column: pa.Array, units: int, width: int | None = None) -> np.ndarray:
    """Components in whole ``1 / units``, rounded down; short vectors end in zeros."""
    lengths = column.value_lengths().to_numpy().astype(np.int64)
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * units)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[row[place < width], place[place < width]] = flat[place < width]
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers, at most a long's range."""
    size_a, size_b = np.abs(a).sum(axis=1), np.abs(b).max(axis=1, initial=0)
    scores = a @ b.T
    if size_a.max(initial=0) * size_b.max(initial=0) < _EXACT:
        return scores.astype(np.int64)
    large = np.nonzero(np.outer(size_a, size_b) >= _EXACT)
    scores[large] = 0
    out = scores.astype(np.int64)
    for i, j in zip(*large, strict=True):
        exact = sum(int(x) * int(y) for x, y in zip(a[i].tolist(), b[j].tolist(), strict=True))
        out[i, j] = max(-_LONG, min(_LONG, exact))
    return out


def _best(scores: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` rows with the highest scores; ``rows`` ascend, and of equal scores the first go in."""
    if len(rows) <= most:
        return rows
    own = scores[rows]
    cut = np.partition(own, len(own) - most)[len(own) - most]
    above = rows[own > cut]
    return np.concatenate([above, rows[own == cut][: most - len(above)]])


def _visit(vectors: DataFrame, anchors: DataFrame, blocks: int, units: int, pick) -> DataFrame:
    """Score all ``anchors`` (with ``windows``) in every block of ``vectors``; keep the rows that ``pick`` names."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    rows = vectors.select(block, F.lit(0).alias("kind"), "vec_id", "label", "embedding", F.array().cast("array<long>").alias("windows"))
    both = rows.union(anchors.select(everywhere, F.lit(1), "vec_id", "label", "embedding", "windows"))

    def run(batches):
        current = last = held = None
        for batch in batches:
            place = batch.column("block").to_numpy() * 2 + batch.column("kind").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                if int(place[start]) // 2 != current:
                    current, last, held, parts = int(place[start]) // 2, None, None, []
                if place[start] % 2 == 0:
                    parts.append((ids, labels, part.column("embedding")))
                    continue
                if held is None and parts:
                    ids_b = np.concatenate([p[0] for p in parts])
                    once = np.append(True, np.diff(ids_b) != 0)  # of rows with one id the first counts
                    vectors_b = _matrix(pa.concat_arrays([p[2] for p in parts]), units)
                    held = ids_b[once], np.concatenate([p[1] for p in parts])[once], vectors_b[once]
                if held is None:
                    continue
                step = max(1, 4_000_000 // len(held[0]))
                for at in range(0, len(ids), step):
                    some = slice(at, at + step)
                    scores = inner_products(_matrix(part.column("embedding")[some], units, held[2].shape[1]), held[2])
                    found = []
                    for i, (anchor, label) in enumerate(zip(ids[some].tolist(), labels[some].tolist(), strict=True)):
                        if anchor != last:
                            chosen = pick(scores[i], held[0] != anchor, held[1] == label, part.column("windows")[at + i])
                            found.append((np.full(len(chosen), anchor), scores[i][chosen], held[0][chosen]))
                        last = anchor
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)],
                                                         ["anchor_id", "score", "vec_id"])

    ordered = both.repartitionById(blocks, "block").sortWithinPartitions("block", "kind", "vec_id", "label", "embedding")
    return ordered.mapInArrow(run, "anchor_id long, score long, vec_id long")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                        most: int = 90, units: int = 256, block_rows: int = 32_768) -> DataFrame:
    """Up to ``negatives`` rows of another label for each anchor and each of its first ``positives``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a condition on these.
    Components count in whole ``1 / units``, rounded down, and a row's score is its inner product
    with the anchor (scores beyond a long's range count as its ends). Higher scores come first, ties
    by smaller ``vec_id``. An anchor's positives are the first other rows of its label; a negative's
    score is ``least`` to ``most`` per cent of the positive's.

    Rows with a null id, label or vector, or any null or non-finite component take no part. Of rows
    with one ``vec_id`` the one with the smallest label, then vector, counts. Vectors of different
    lengths are compared as if the shorter ended in zeros. Other columns are left out. A task holds
    about ``block_rows`` vectors, 8 bytes a component.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(vectors.count() / block_rows))
    typed = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"]
    chosen, rows = whole.where(anchors).select(*typed), whole.select(*typed)

    def nearest(scores, others, same, _):
        return _best(scores, np.flatnonzero(others & same), positives)

    def just_below(scores, others, same, windows):
        own = np.flatnonzero(~same)
        picked = []
        for positive in set(windows.as_py()):
            low, high = score_window(positive, least, most)
            picked.append(_best(scores, own[(scores[own] >= low) & (scores[own] <= high)], negatives))
        return np.unique(np.concatenate(picked)) if picked else own[:0]

    found = _visit(rows, chosen.withColumn("windows", F.array().cast("array<long>")), blocks, units, nearest)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = stored(found.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("windows"))
    below = _visit(rows, chosen.join(windows, "vec_id"), blocks, units, just_below)

    def emit(batches):
        anchor, opened = None, []
        for batch in batches:
            out = []
            for owner, score, other, is_negative in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if owner != anchor:
                    anchor, opened = owner, []
                if not is_negative:
                    opened.append([other, score, *score_window(score, least, most), 0])
                    continue
                for window in opened:
                    positive, its_score, low, high, rank = window
                    if low <= score <= high and rank < negatives:
                        window[4] += 1
                        out.append((anchor, positive, rank + 1, other, its_score, score))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*out, strict=True)) or [()] * 6, types, strict=True)], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int32() if name == "rank" else pa.int64() for name in names]
    # A positive comes before negatives of its own score, which its window holds only if the score is 0.
    keys = best.withColumn("is_negative", F.lit(False)).union(below.withColumn("is_negative", F.lit(True)))
    ordered = keys.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "vec_id")
    return ordered.mapInArrow(emit, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
