"""Title listing ETL: read, convert through a chosen format, clean, type and load.

Input: ``title_rows`` -- one row per data line of the title CSV, ``src_pos`` (file
order) plus the 19 cells as text (``''`` for an empty cell, null when the line
ended early). Keyed JSON exports of titles arrive as ``title_json_files``
(``path, body``).

The load has three branches that differ only in how the listing reaches the
cleaning step:

* ``CSV``  -- the rows as read; tokens such as ``NA`` count as missing.
* ``JSON`` -- exported as keyed objects (a repeated title keeps its last record)
  and read back; only ``''`` counts as missing there.
* ``SQL``  -- staged in a table with a stored row index, read back.

Then the unused columns are dropped, incomplete rows removed, cells converted to
the typed target (INT cells rounded half away from zero, text at most 255
characters), accepted rows bulk-loaded into a freshly created table, and rejected
rows kept with the first failing column. Nothing is capped unless asked.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.missing import is_missing
from sparkwright.functions.numbers import PLAIN_DECIMAL
from sparkwright.operators.cleaning import (
    coerce_columns,
    drop_incomplete,
    empty_cells_to_null,
    fill_null_text,
    infer_column_types,
    typed_rows,
)
from sparkwright.operators.ordering import dedupe_last_wins, first_rows, with_row_index
from sparkwright.operators.relational import drop_columns
from sparkwright.schemas import MISSING_TOKENS, TITLE_COLUMNS, TITLE_DROPPED, TITLE_KEPT, TITLE_TARGET, TITLE_TEXT_LIMIT
from sparkwright.session import fresh_path, work_path
from sparkwright.sources.csv import read_csv_lossless, read_csv_named, write_csv_lossless
from sparkwright.sources.keyed_json import parse_keyed_json, read_keyed_json, write_keyed_json
from sparkwright.sources.shards import read_whole_files
from sparkwright.sources.tables import Warehouse, read_files, read_table

POS = "src_pos"
#: Columns that say where a row came from; they pass through cleaning beside the title cells.
PLACE = (POS, "file")
TARGETS = ("CSV", "JSON", "SQL")
TITLE_ROW_SCHEMA = T.StructType(
    [T.StructField(POS, T.LongType())] + [T.StructField(c, T.StringType()) for c in TITLE_COLUMNS]
)
TARGET_DDL = ", ".join(
    f"`{name}` {'INT' if kind == 'int' else f'VARCHAR({TITLE_TEXT_LIMIT})'}" for name, kind in TITLE_TARGET
)


def title_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_rows").select(POS, *TITLE_COLUMNS)


def _area(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run's files (exports are never overwritten)."""
    return fresh_path(spark, "titles", *parts)


def _store(spark: SparkSession, database: str = "sw_titles") -> Warehouse:
    return Warehouse(spark, database, work_path(spark, "titles", "warehouse"))


# ---- cleaning steps -------------------------------------------------------------

def complete_rows(rows: DataFrame, tokens_missing: bool = True) -> DataFrame:
    """Drop the unused columns, then rows missing any kept cell.

    With ``tokens_missing`` a cell is missing when null or an NA-like token (a
    typed CSV read); otherwise only null is missing (after empty-to-null).
    """
    kept = drop_columns(rows, TITLE_DROPPED)
    out = drop_incomplete(kept, TITLE_KEPT) if tokens_missing else drop_incomplete(kept, TITLE_KEPT, tokens=None)
    return out.select(*[c for c in PLACE if c in out.columns], *TITLE_KEPT)


def checked_rows(complete: DataFrame) -> DataFrame:
    """Complete rows with their load outcome (``accepted``, ``bad_column``)."""
    return coerce_columns(complete, TITLE_TARGET, TITLE_TEXT_LIMIT)


@dataclass
class TitleLoad:
    loaded: DataFrame   # the typed table as read back
    rejected: DataFrame  # rows that could not be loaded, with the failing column
    summary: DataFrame  # side, records, columns for the cleaned frame and the table


def load_typed(spark: SparkSession, complete: DataFrame, table: str = "title_table",
               database: str = "sw_titles") -> TitleLoad:
    """Create the typed target afresh, bulk-load the accepted rows, keep the rejects."""
    store = _store(spark, database)
    # Accepted rows and rejects are two writes of one checked frame: compute it once.
    # Lost cached blocks are recomputed from the input.
    checked = checked_rows(complete).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.recreate_empty(table, TARGET_DDL)
        store.append(typed_rows(checked, TITLE_TARGET), table)
        rejected = store.replace(
            checked.where(~F.col("accepted")).select(*[c for c in PLACE if c in complete.columns],
                                                     "bad_column", *TITLE_KEPT),
            f"{table}_rejects",
        )
    finally:
        checked.unpersist()
    loaded = store.table(table)
    summary = ingestion_summary(complete, loaded)
    return TitleLoad(loaded, rejected, summary)


def ingestion_summary(frame: DataFrame, table: DataFrame) -> DataFrame:
    """Record and column counts of the cleaned frame and of the loaded table itself."""
    frame_cols = len([c for c in frame.columns if c not in PLACE])
    sides = frame.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit("frame").alias("side"), "records", F.lit(frame_cols).cast("int").alias("columns")
    )
    tables = table.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit("table").alias("side"), "records", F.lit(len(table.columns)).cast("int").alias("columns")
    )
    return sides.unionByName(tables)


def ratings_by_genre(rows: DataFrame) -> DataFrame:
    """Titles, rated titles and mean rating per genre; rows equal in all cells are one title.

    Genres are compared exactly, without spaces around them; a rating counts if it is a
    plain decimal number.
    """
    parts = F.transform(F.split("genres", ","), lambda genre: F.trim(genre))
    genres = F.array_distinct(F.filter(parts, lambda genre: genre != ""))
    rating = F.when(F.col("rating").rlike(PLAIN_DECIMAL), F.col("rating").try_cast("double"))
    return (
        rows.where(~is_missing("genres")).select(*TITLE_COLUMNS).distinct()
        .select(F.explode(genres).alias("genre"), rating.alias("rating"))
        .groupBy("genre").agg(F.count(F.lit(1)).alias("titles"), F.count("rating").alias("rated"), F.avg("rating").alias("mean_rating"))
    )


# ---- format conversions ------------------------------------------------------------

def export_keyed_json(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write the keyed JSON export and read the records back (one row per title)."""
    write_keyed_json(rows, path, F.col("title"), POS, TITLE_COLUMNS)
    records, _ = read_keyed_json(spark, path, TITLE_COLUMNS)
    return records.select(*TITLE_COLUMNS)


def stage_indexed_table(spark: SparkSession, rows: DataFrame, table: str = "title_staging") -> DataFrame:
    """Replace ``table`` with the rows plus a dense 0-based ``index`` in file order."""
    indexed = with_row_index(rows, [F.col(POS).asc()], "index").select("index", *TITLE_COLUMNS)
    return _store(spark).replace(indexed, table)


def export_csv(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header and read them back unchanged."""
    write_csv_lossless(rows.select(POS, *TITLE_COLUMNS), path)
    return read_csv_lossless(spark, path, TITLE_ROW_SCHEMA)


def convert_titles(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Convert the listing to ``target`` ('CSV', 'JSON' or 'SQL') and return what it holds."""
    if target not in TARGETS:
        raise ValueError(f"unknown target format {target!r}; choose one of {TARGETS}")
    if target == "CSV":
        return export_csv(spark, rows, _area(spark, "export", "csv"))
    if target == "JSON":
        return export_keyed_json(spark, rows, _area(spark, "export", "json"))
    return stage_indexed_table(spark, rows)


# ---- jobs of (spark, root) ---------------------------------------------------------

def title_string_scan(spark: SparkSession, root: str) -> DataFrame:
    return fill_null_text(title_rows(spark, root), TITLE_COLUMNS)


def title_empty_to_null(spark: SparkSession, root: str) -> DataFrame:
    return empty_cells_to_null(title_rows(spark, root), TITLE_COLUMNS)


def title_drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return complete_rows(title_rows(spark, root))


def title_type_inference(spark: SparkSession, root: str) -> DataFrame:
    return infer_column_types(title_rows(spark, root), TITLE_COLUMNS)


def title_coerce_to_schema(spark: SparkSession, root: str) -> DataFrame:
    return checked_rows(complete_rows(title_rows(spark, root))).select(POS, "accepted", "bad_column")


def title_row_index(spark: SparkSession, root: str) -> DataFrame:
    complete = complete_rows(title_rows(spark, root)).select(POS)
    return with_row_index(complete, [F.col(POS).asc()], "row_index").select("row_index", POS)


def title_first_rows(spark: SparkSession, root: str, n: int = 501) -> DataFrame:
    complete = complete_rows(title_rows(spark, root))
    return first_rows(complete, n, POS).select("row_index", POS, *TITLE_KEPT)


def title_dedupe_last_wins(spark: SparkSession, root: str) -> DataFrame:
    rows = title_rows(spark, root)
    return dedupe_last_wins(rows, F.coalesce(F.col("title"), F.lit("")), POS, [POS, *TITLE_COLUMNS])


def keyed_title_json_write(spark: SparkSession, root: str) -> DataFrame:
    return export_keyed_json(spark, title_rows(spark, root), _area(spark, "keyed_json"))


def keyed_title_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Records of valid keyed JSON files; invalid files go to a quarantine table."""
    files = read_files(spark, root, "title_json_files")
    records, quarantine = parse_keyed_json(files, TITLE_COLUMNS)
    _store(spark).replace(quarantine, "title_json_quarantine")
    return records


def title_indexed_table(spark: SparkSession, root: str) -> DataFrame:
    return stage_indexed_table(spark, title_rows(spark, root))


def title_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return export_csv(spark, title_rows(spark, root), _area(spark, "csv_round_trip"))


def title_format_conversion(spark: SparkSession, root: str) -> DataFrame:
    rows = title_rows(spark, root)
    report = []
    for target in TARGETS:
        held = convert_titles(spark, rows, target)
        report.append(held.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(target).alias("target"), "records", F.lit(len(held.columns)).cast("int").alias("columns")
        ))
    # The conversions are written; their read-backs are counted together in one job.
    return reduce(DataFrame.unionAll, report)


def load_title_files(spark: SparkSession, csv: str, json: str, table: str = "title_table_from_files") -> TitleLoad:
    """Load title listings from CSV files with a header and keyed JSON files into one typed table.

    CSV cells that are empty or NA-like tokens count as missing, JSON ones only if empty.
    The table is replaced. Beside it are saved ``<table>_rejects``, the rows refused with
    their ``file`` and first failing column, ``<table>_quarantine``, JSON files that aren't
    keyed JSON, and ``<table>_files``, records and columns of each source file.
    """
    store = _store(spark)
    listed = read_csv_named(spark, csv, TITLE_COLUMNS).withColumnRenamed("path", "file").fillna("")
    records, quarantine = parse_keyed_json(read_whole_files(spark, json), TITLE_COLUMNS)
    records = records.select(F.col("path").alias("file"), *TITLE_COLUMNS)
    store.replace(quarantine, f"{table}_quarantine")
    store.replace(listed.union(records).groupBy("file").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "columns", F.lit(len(TITLE_COLUMNS))), f"{table}_files")
    complete = complete_rows(listed).union(complete_rows(empty_cells_to_null(records, TITLE_COLUMNS), tokens_missing=False))
    return load_typed(spark, complete, table)


def title_etl(spark: SparkSession, root: str, via: str = "CSV", table: str = "title_table",
              limit: int | None = None) -> TitleLoad:
    """The whole title job through one branch (see the module docstring).

    ``limit`` loads only so many complete rows, the first of the file (any rows by the
    ``JSON`` branch, whose records have no place in a file).
    """
    rows = title_rows(spark, root)
    if via == "CSV":
        complete = complete_rows(rows)
    elif via == "JSON":
        records = export_keyed_json(spark, rows, _area(spark, "etl_json"))
        complete = complete_rows(empty_cells_to_null(records, TITLE_COLUMNS), tokens_missing=False)
    elif via == "SQL":
        staged = stage_indexed_table(spark, rows).drop("index")
        complete = complete_rows(staged)
    else:
        raise ValueError(f"unknown branch {via!r}; choose one of {TARGETS}")
    if limit is not None:
        complete = (complete.orderBy(POS) if POS in complete.columns else complete).limit(limit)
    return load_typed(spark, complete, f"{table}_{via.lower()}")


def title_etl_csv(spark: SparkSession, root: str) -> DataFrame:
    return title_etl(spark, root, "CSV").loaded


def title_etl_json(spark: SparkSession, root: str) -> DataFrame:
    return title_etl(spark, root, "JSON").loaded


def title_etl_sql(spark: SparkSession, root: str) -> DataFrame:
    return title_etl(spark, root, "SQL").loaded


def title_ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    return title_etl(spark, root, "CSV").summary


def genre_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings_by_genre(title_rows(spark, root))


def title_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Complete title rows the typed load refuses, with the first failing column.

    The original load skipped such rows silently; this lists them so they can be
    fixed: ``src_pos, bad_column`` and the 12 kept cells as text.
    """
    checked = checked_rows(complete_rows(title_rows(spark, root)))
    return checked.where(~F.col("accepted")).select(POS, "bad_column", *TITLE_KEPT)


def title_json_etl(spark: SparkSession, root: str) -> DataFrame:
    """Load the keyed JSON exports (``title_json_files``) into the typed title table."""
    files = read_files(spark, root, "title_json_files")
    records, quarantine = parse_keyed_json(files, TITLE_COLUMNS)
    _store(spark).replace(quarantine, "title_json_quarantine")
    complete = complete_rows(empty_cells_to_null(records.select(*TITLE_COLUMNS), TITLE_COLUMNS),
                             tokens_missing=False)
    return load_typed(spark, complete, "title_table_from_json").loaded


# ---- reference SQL (DuckDB dialect) over the input tables, used to test the jobs ----

def _cells(cols, fmt='"{c}"'):
    return ", ".join(fmt.format(c=c) for c in cols)


_MISSING_LIST = "', '".join(MISSING_TOKENS)
_COALESCE_EMPTY = "coalesce(\"{c}\", '') AS \"{c}\""
_NULL_IF_EMPTY = "nullif(\"{c}\", '') AS \"{c}\""
_COMPLETE_CSV = (
    f"SELECT src_pos, {_cells(TITLE_KEPT)} FROM title_rows WHERE "
    + " AND ".join(f"\"{c}\" IS NOT NULL AND \"{c}\" NOT IN ('{_MISSING_LIST}')" for c in TITLE_KEPT)
)
_INT_CELL = "TRY_CAST(round(TRY_CAST(\"{c}\" AS DECIMAL(38,18))) AS INTEGER)"
_INT_OK = "coalesce(regexp_full_match(\"{c}\", '[+-]?[0-9]+([.][0-9]+)?') AND " + _INT_CELL + " IS NOT NULL, false)"
_TEXT_OK = "coalesce(length(\"{c}\") <= " + str(TITLE_TEXT_LIMIT) + ", false)"
_CHECK = " AND ".join((_INT_OK if kind == "int" else _TEXT_OK).format(c=c) for c, kind in TITLE_TARGET)
_BAD = "CASE " + " ".join(
    f"WHEN NOT {(_INT_OK if kind == 'int' else _TEXT_OK).format(c=c)} THEN '{c}'" for c, kind in TITLE_TARGET
) + " END"
_TYPED = ", ".join(
    f"{_INT_CELL.format(c=c)} AS \"{c}\"" if kind == "int" else f"\"{c}\"" for c, kind in TITLE_TARGET
)
_LAST_PER_TITLE = """
SELECT g.first_pos, t.* FROM title_rows t
JOIN (SELECT coalesce(title, '') AS k, min(src_pos) AS first_pos, max(src_pos) AS last_pos
      FROM title_rows GROUP BY 1) g ON t.src_pos = g.last_pos
"""
_COMPLETE_JSON = f"SELECT {_cells(TITLE_KEPT, _NULL_IF_EMPTY)} FROM ({_LAST_PER_TITLE})"

TITLE_STRING_SCAN_SQL = f"SELECT src_pos, {_cells(TITLE_COLUMNS, _COALESCE_EMPTY)} FROM title_rows"
TITLE_EMPTY_TO_NULL_SQL = f"SELECT src_pos, {_cells(TITLE_COLUMNS, _NULL_IF_EMPTY)} FROM title_rows"
TITLE_DROP_INCOMPLETE_SQL = _COMPLETE_CSV
TITLE_COERCE_TO_SCHEMA_SQL = f"""
SELECT src_pos, bad IS NULL AS accepted, bad AS bad_column
FROM (SELECT src_pos, {_BAD} AS bad FROM ({_COMPLETE_CSV}))
"""
TITLE_ROW_INDEX_SQL = f"SELECT row_number() OVER (ORDER BY src_pos) - 1 AS row_index, src_pos FROM ({_COMPLETE_CSV})"
TITLE_FIRST_ROWS_SQL = f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY src_pos) - 1 AS row_index, * FROM ({_COMPLETE_CSV}))
WHERE row_index < 501
"""
TITLE_DEDUPE_LAST_WINS_SQL = f"SELECT first_pos, src_pos, {_cells(TITLE_COLUMNS)} FROM ({_LAST_PER_TITLE})"
KEYED_TITLE_JSON_WRITE_SQL = f"SELECT {_cells(TITLE_COLUMNS)} FROM ({_LAST_PER_TITLE})"
TITLE_INDEXED_TABLE_SQL = (
    f"SELECT row_number() OVER (ORDER BY src_pos) - 1 AS index, {_cells(TITLE_COLUMNS)} FROM title_rows"
)
TITLE_CSV_ROUND_TRIP_SQL = f"SELECT src_pos, {_cells(TITLE_COLUMNS)} FROM title_rows"
TITLE_FORMAT_CONVERSION_SQL = """
SELECT 'CSV' AS target, count(*) AS records, CAST(20 AS INTEGER) AS columns FROM title_rows
UNION ALL SELECT 'JSON', count(DISTINCT coalesce(title, '')), CAST(19 AS INTEGER) FROM title_rows
UNION ALL SELECT 'SQL', count(*), CAST(20 AS INTEGER) FROM title_rows
"""
TITLE_ETL_CSV_SQL = f"SELECT {_TYPED} FROM ({_COMPLETE_CSV}) WHERE {_CHECK}"
TITLE_ETL_SQL_SQL = TITLE_ETL_CSV_SQL
TITLE_ETL_JSON_SQL = (
    f"SELECT {_TYPED} FROM ({_COMPLETE_JSON}) WHERE "
    + " AND ".join(f"\"{c}\" IS NOT NULL" for c in TITLE_KEPT) + f" AND {_CHECK}"
)
TITLE_INGESTION_SUMMARY_SQL = f"""
SELECT 'frame' AS side, count(*) AS records, CAST(12 AS INTEGER) AS columns FROM ({_COMPLETE_CSV})
UNION ALL SELECT 'table', count(*), CAST(12 AS INTEGER) FROM ({TITLE_ETL_CSV_SQL})
"""
_TYPE_ROW = (
    "SELECT '{c}' AS column_name, CASE "
    "WHEN sum(CASE WHEN m THEN 1 ELSE 0 END) = 0 AND coalesce(bool_and(m OR (regexp_full_match(\"{c}\", '[+-]?[0-9]+') "
    "AND TRY_CAST(\"{c}\" AS BIGINT) IS NOT NULL)), true) THEN 'bigint' "
    "WHEN coalesce(bool_and(m OR regexp_full_match(\"{c}\", '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')), true) "
    "THEN 'double' ELSE 'string' END AS inferred_type, "
    "sum(CASE WHEN m THEN 1 ELSE 0 END) AS missing "
    "FROM (SELECT \"{c}\", (\"{c}\" IS NULL OR \"{c}\" IN ('" + _MISSING_LIST + "')) AS m FROM title_rows)"
)
TITLE_TYPE_INFERENCE_SQL = " UNION ALL ".join(_TYPE_ROW.format(c=c) for c in TITLE_COLUMNS)
TITLE_LOAD_REJECTS_SQL = f"""
SELECT src_pos, bad AS bad_column, {_cells(TITLE_KEPT)}
FROM (SELECT *, {_BAD} AS bad FROM ({_COMPLETE_CSV})) WHERE bad IS NOT NULL
"""
GENRE_RATINGS_SQL = f"""
WITH titles AS (SELECT DISTINCT {_cells(TITLE_COLUMNS)} FROM title_rows),
     named AS (SELECT CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(rating AS DOUBLE) END AS rating,
                      unnest(list_distinct(list_transform(string_split(genres, ','), lambda x: trim(x, ' ')))) AS genre
               FROM titles WHERE genres NOT IN ({', '.join(f"'{t}'" for t in MISSING_TOKENS)}))
SELECT genre, count(*) AS titles, count(rating) AS rated, avg(rating) AS mean_rating FROM named WHERE genre <> '' GROUP BY genre
"""
