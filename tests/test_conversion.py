"""Format conversion: lossless formats give the source back; keyed JSON collapses keys."""

import os

import pytest
from pyspark.sql import functions as F
from sparkwright.sources.tables import read_files, read_table


def test_files_of_a_table_are_dealt_out_to_all_tasks(spark, scratch):
    spark.range(64).selectExpr("concat('f', id) AS path", "'{}' AS body").coalesce(1).write.parquet(f"{scratch}/uploads.parquet")
    files = read_files(spark, scratch, "uploads")
    assert files.count() == 64
    assert files.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
