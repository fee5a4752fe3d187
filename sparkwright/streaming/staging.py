"""Continuous staging of extract rows and landed archives.

Both jobs keep their progress in a checkpoint folder, so a stopped job resumes
where it left off: every input file is processed exactly once.

* :func:`stage_rows_stream` -- positional extract rows -> staging, through Spark's
  file sink, whose commit log makes each micro-batch appear exactly once.
* :func:`stage_archives_stream` -- landed files (``path, content``) -> one file-sink
  table holding staging rows and quarantine rows side by side (an ``error``
  column tells them apart), so both outputs share the sink's exactly-once commit.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.plans.warehouse import staging_of
from sparkwright.schemas import HEADER_ROW_ID, POSITIONAL_COLUMNS, STAGING_COLUMNS
from sparkwright.session import work_path
from sparkwright.sources.archives import zip_csv_scan

POSITIONAL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in POSITIONAL_COLUMNS])
LANDED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def landed_parquet_stream(spark: SparkSession, folder: str, glob: str, schema: T.StructType,
                          bytes_per_batch: int = 64 << 30) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream of rows.

    ``glob`` matches files or folders of files. A micro-batch takes new files of up to
    ``bytes_per_batch`` in all, at least one.
    """
    # In braces even a plain name is a pattern, which may stand for a file or a folder.
    return (
        spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{folder.rstrip('/')}/{{{glob}}}")
    )


def stage_rows_stream(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start staging positional rows into the Parquet folder ``sink``."""
    writer = (
        staging_of(rows).writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def archive_stage_rows(files: DataFrame) -> DataFrame:
    """Landed archives as staging rows plus one row per unreadable archive or member.

    Columns: ``path, member, error`` and the 21 staging columns. Record rows have a
    null ``error`` and pass the staging header filter; problem rows carry the
    reason. Keeping both in one table lets one exactly-once sink hold staging and
    quarantine together (see :func:`staged_records` and :func:`quarantined`).
    """
    archives = files.where(F.col("path").endswith(".zip"))
    scan = zip_csv_scan(archives)
    named = scan.select(
        "path", "member", "error", *[F.col(p).alias(n) for p, n in zip(POSITIONAL_COLUMNS, STAGING_COLUMNS)]
    )
    return named.where(F.col("error").isNotNull() | (F.col("RowID") != F.lit(HEADER_ROW_ID)))


def stage_archives_stream(files: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start staging landed archives into the Parquet folder ``sink`` (file sink)."""
    writer = (
        archive_stage_rows(files).writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
    )
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def staged_records(spark: SparkSession, sink: str) -> DataFrame:
    """The staging rows held by an archive staging sink."""
    return spark.read.parquet(sink).where(F.col("error").isNull()).select(*STAGING_COLUMNS)


def quarantined(spark: SparkSession, sink: str) -> DataFrame:
    """The unreadable archives recorded in the sink, with the reason."""
    return spark.read.parquet(sink).where("error is not null and member is null").select("path", "error")


def left_out(spark: SparkSession, sink: str) -> DataFrame:
    """Records and members of readable archives that could not be parsed, with the reason."""
    return spark.read.parquet(sink).where("error is not null and member is not null").select("path", "member", "error")


def _area(spark: SparkSession, job: str, root: str) -> str:
    # One progress folder per source folder, so different inputs never share state.
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "streams", job, tag)


def stream_stage_extract(spark: SparkSession, root: str) -> DataFrame:
    """Stage ``store_extract_rows`` files as they land in ``root``; return the staging table."""
    area = _area(spark, "extract_rows", root)
    rows = landed_parquet_stream(spark, root, "store_extract_rows.parquet", POSITIONAL_SCHEMA)
    stage_rows_stream(rows, f"{area}/staging", f"{area}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{area}/staging")


def stream_stage_archives(spark: SparkSession, root: str) -> DataFrame:
    """Stage landed archives (rows of ``store_extract_archives``) as they land in ``root``."""
    area = _area(spark, "archives", root)
    files = landed_parquet_stream(spark, root, "store_extract_archives.parquet", LANDED_SCHEMA)
    stage_archives_stream(files, f"{area}/staged", f"{area}/checkpoint").awaitTermination()
    return staged_records(spark, f"{area}/staged")
