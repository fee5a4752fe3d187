"""Thin queries of the corpus operators over the stored tables.

Each takes the session and the folder of the tables and applies one operator, with its
usual parameters, to a whole table. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import (
    boilerplate, contamination, licenses, near_duplicates, piece_bpe, quality, repeated_bytes, repeated_words, source_divergence,
    token_files, web_archives,
)
from sparkwright.llm.components import stored
from sparkwright.session import fresh_path
from sparkwright.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id shards and report each document from the files."""
    path = fresh_path(spark, "token-shards")
    token_files.write_token_shards(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_token_documents(spark, path)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids, decode them, and return digests of both."""
    return piece_bpe.encode_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), digests=True)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents by rule statistics and a forest calibrated on the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.judge_documents(docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find licence phrases and notices in all documents."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of the benchmark in all documents."""
    found = contamination.find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hit = F.col("contamination")
    return found.select("doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
                        F.size(hit["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(hit["items"], ",").cast("binary"), 256).alias("items_sha256"),
                        hit["contaminated"].alias("contaminated"))


def page_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text of all web pages without the lines that their host repeats on many pages."""
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", boilerplate.host_of(F.col("url")).alias("host"), boilerplate.page_text(F.col("html")).alias("text"))
    # The lines are counted first and dropped later: written once, the text is taken out of the HTML only once.
    return boilerplate.drop_site_lines(stored(pages, "page-text"), site="host").select(
        "page_id", "url", "host", "line_counts.n_lines", "line_counts.n_dropped", "text")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose three-word shingles agree by at least 85 %."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"), size=3, per_cent=85)


def repeated_byte_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove strings of 400 bytes that occur more than once from all documents."""
    return repeated_bytes.remove_repeated_bytes(read_table(spark, sf_dir, "documents"), digests=True)


def repeated_word_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove sequences of 20 words that occurred earlier from all documents."""
    return repeated_words.remove_earlier_words(read_table(spark, sf_dir, "documents"), digests=True)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all web pages as WARC records in ZIP packages and report each page from the packages."""
    packages = web_archives.write_packages(read_table(spark, sf_dir, "pages"), fresh_path(spark, "web-archives"))
    page = lambda record: F.regexp_extract(record, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    payload = F.col("payload")
    return web_archives.read_packages(packages).select(
        page(F.col("record_id")).alias("page_id"), F.coalesce(F.octet_length(payload).cast("long"), "full_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), "payload_digest").alias("payload_digest"), "record_type",
        page(F.col("refers_to")).alias("refers_to"), "url", "error")


def source_word_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the word use of all sources of each language over all documents."""
    return source_divergence.audit_sources(read_table(spark, sf_dir, "documents"))
