"""Title ETL jobs against their reference SQL (DuckDB) and hand-made edge cases."""

import os

import pytest

from sparkwright.plans import titles as TT
from tests.conftest import assert_same_rows

CASES = [
    ("title_string_scan", TT.TITLE_STRING_SCAN_SQL),
    ("title_empty_to_null", TT.TITLE_EMPTY_TO_NULL_SQL),
    ("title_drop_incomplete", TT.TITLE_DROP_INCOMPLETE_SQL),
    ("title_coerce_to_schema", TT.TITLE_COERCE_TO_SCHEMA_SQL),
    ("title_row_index", TT.TITLE_ROW_INDEX_SQL),
    ("title_first_rows", TT.TITLE_FIRST_ROWS_SQL),
    ("title_dedupe_last_wins", TT.TITLE_DEDUPE_LAST_WINS_SQL),
    ("keyed_title_json_write", TT.KEYED_TITLE_JSON_WRITE_SQL),
    ("title_indexed_table", TT.TITLE_INDEXED_TABLE_SQL),
    ("title_csv_round_trip", TT.TITLE_CSV_ROUND_TRIP_SQL),
    ("title_format_conversion", TT.TITLE_FORMAT_CONVERSION_SQL),
    ("title_etl_csv", TT.TITLE_ETL_CSV_SQL),
    ("title_etl_sql", TT.TITLE_ETL_SQL_SQL),
    ("title_etl_json", TT.TITLE_ETL_JSON_SQL),
    ("title_ingestion_summary", TT.TITLE_INGESTION_SUMMARY_SQL),
    ("title_type_inference", TT.TITLE_TYPE_INFERENCE_SQL),
    ("title_load_rejects", TT.TITLE_LOAD_REJECTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_title_job_matches_sql(spark, data_dir, name, sql, scale):
    root = os.path.join(data_dir, scale)
    assert_same_rows(getattr(TT, name)(spark, root), root, sql)


def test_numbers_with_a_line_break_or_too_many_digits_are_refused(spark):
    from sparkwright.functions.numbers import is_integer_literal, plain_decimal_to_int

    cells = spark.createDataFrame([("8",), ("8\n",), ("9223372036854775807.5",), ("-2.5",)], "cell string")
    got = cells.select(plain_decimal_to_int("cell"), is_integer_literal("cell")).collect()
    assert [tuple(r) for r in got] == [(8, True), (None, False), (None, False), (-3, False)]
