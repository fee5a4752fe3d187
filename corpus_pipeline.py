"""Prepare the documents table for training: five stages, each on all that the last one kept.

``run(spark, sf_dir)`` applies them in order. Every stage's result is written to the shared
work folder as Parquet and read back, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import boilerplate, contamination, near_duplicates, piece_bpe, quality
from sparkwright.llm.components import stored
from sparkwright.llm.queries import tokenizer_file
from sparkwright.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or whose rule statistics are anomalous."""
    return quality.keep_good_documents(docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def _groups(docs: DataFrame) -> DataFrame:
    """``page`` (the key of a text) and ``group`` of all texts with words; near duplicates share a group."""
    texts = docs.select(boilerplate.text_key(F.col("text")).alias("doc_id"), "text")
    return near_duplicates.near_duplicates(texts).where("n_shingles > 0").select(
        F.col("doc_id").alias("page"), F.col("component_id").alias("group")).distinct()


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats in more than a tenth of its documents.

    Near duplicates count as one document, so that many copies don't make a text boilerplate.
    """
    kept = boilerplate.drop_site_lines(docs, site="source", copies=stored(_groups(docs), "copies"))
    return kept.drop("line_counts").withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: that with the smallest id.

    Rows are told apart by id and text, so rows that share an id are judged each by its text, and of
    rows equal in both one is kept. Documents without words are no duplicates.
    """
    page = boilerplate.text_key(F.col("text")).alias("page")
    grouped = docs.select("doc_id", page).join(stored(_groups(docs), "groups"), "page")
    first = F.min(F.struct("doc_id", "page"))
    groups = stored(grouped.groupBy("group").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-groups")
    several = grouped.join(groups, "group").select(
        "doc_id", "page", F.col("first").eqNullSafe(F.struct("doc_id", "page")).alias("stays")).distinct()
    several = several.withColumnsRenamed({"doc_id": "own_id", "page": "own_page"})
    marked = docs.withColumn("_page", page).join(
        several, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("_page") == F.col("own_page")), "left")
    alone = marked.where("stays is null").select(docs.columns)
    return alone.union(marked.where("stays").dropDuplicates(["own_id", "own_page"]).select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    judged = contamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return judged.where("not contamination.contaminated").drop("contamination")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents into token ids, with the text that these decode to."""
    return piece_bpe.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("line deduplication", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
