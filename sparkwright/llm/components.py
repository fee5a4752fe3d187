"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back, which cuts its lineage."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of links ``a``, ``b``.

    Every step hangs each node's larger neighbours, then its smaller ones, on the smallest
    neighbour, so paths shrink fast and a hub's links are spread over its neighbours. Links
    from a node to itself keep it as a component of its own; nulls are left out.
    """
    links = links.where("a is not null and b is not null")
    loops = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(least, "a")
        edges = stored(hung.select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b")).where("a <> b")
                       .union(hung.select("a", "least")).distinct(), "components")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return loops.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))
