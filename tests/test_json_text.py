"""Text that merely begins with JSON is refused as a file of records or documents."""

from pyspark.sql import functions as F

from sparkwright.functions.json_text import is_one_json_value

# Made up for the test: each body is broken after or around a valid start.
AFTER = [" x", " {}", ', {"b": 2}', '] x', ', "end"] x', "}", ","]


def test_any_single_value_counts(spark):
    cells = spark.createDataFrame([("1",), ('"a"',), ("null",), ("1 2",), (" ",)], "t string")
    assert [r[0] for r in cells.select(is_one_json_value(F.col("t"))).collect()] == [True, True, True, False, False]
