"""Streaming staging: files landing over time, stops and restarts, no loss or repeats."""

import os

import pyarrow.parquet as pq
import pytest

from sparkwright.plans import warehouse as W
from sparkwright.streaming import staging as S
from tests.conftest import rows_of


def _land(table, folder, name, lo, hi):
    pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, name))


def test_rows_stream_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(root, "store_extract_rows.parquet"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    n = table.num_rows
    sink, ck = os.path.join(scratch, "staging"), os.path.join(scratch, "ck")
    _land(table, landing, "part-0.parquet", 0, n // 3)
    rows = S.landed_parquet_stream(spark, landing, "*.parquet", S.POSITIONAL_SCHEMA)
    S.stage_rows_stream(rows, sink, ck).awaitTermination()
    # The job stops; more files land; a restarted job picks up only the new ones.
    _land(table, landing, "part-1.parquet", n // 3, 2 * n // 3)
    _land(table, landing, "part-2.parquet", 2 * n // 3, n)
    rows = S.landed_parquet_stream(spark, landing, "*.parquet", S.POSITIONAL_SCHEMA)
    S.stage_rows_stream(rows, sink, ck).awaitTermination()
    S.stage_rows_stream(rows, sink, ck).awaitTermination()  # nothing new: no repeats
    got = spark.read.parquet(sink).collect()
    assert rows_of(got) == rows_of(W.staging_from_rows(spark, root).collect())


def test_archive_stream_resumes_and_quarantines(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(root, "store_extract_archives.parquet"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    sink, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i in range(table.num_rows):
        _land(table, landing, f"files-{i}.parquet", i, i + 1)
        files = S.landed_parquet_stream(spark, landing, "*.parquet", S.LANDED_SCHEMA)
        S.stage_archives_stream(files, sink, ck).awaitTermination()
    files = S.landed_parquet_stream(spark, landing, "*.parquet", S.LANDED_SCHEMA)
    S.stage_archives_stream(files, sink, ck).awaitTermination()
    got = S.staged_records(spark, sink).collect()
    want = W.stage_extract_archives(spark, root).collect()
    assert rows_of(got) == rows_of(want)
    quarantine = S.quarantined(spark, sink).select("path").collect()
    expected_bad = W._store(spark).table("archive_quarantine").select("path").collect()
    assert sorted(quarantine) == sorted(expected_bad)


def test_stream_jobs_match_batch_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert rows_of(S.stream_stage_extract(spark, root).collect()) == rows_of(W.staging_from_rows(spark, root).collect())
    assert rows_of(S.stream_stage_archives(spark, root).collect()) == rows_of(W.stage_extract_archives(spark, root).collect())


def test_stream_job_reads_a_table_stored_as_a_growing_folder(spark, data_dir, scratch):
    table = pq.read_table(os.path.join(data_dir, "odd", "store_extract_rows.parquet"))
    folder, n = os.path.join(scratch, "store_extract_rows.parquet"), table.num_rows
    os.makedirs(folder)
    for i in range(4):
        _land(table, folder, f"part-{i}.parquet", i * n // 4, (i + 1) * n // 4)
        if i != 1:  # two files arrive between the first run and the second
            got = S.stream_stage_extract(spark, scratch).collect()
            assert rows_of(got) == rows_of(W.staging_from_rows(spark, scratch).collect())
