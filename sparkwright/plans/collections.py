"""Dimension document collections: load uploads, scan fields, export dimensions.

Uploads arrive as ``collection_files`` (``path, body``), each body normally a JSON
array of flat documents, under ``uploads/tables/<collection>/``. Loading validates
every file first; invalid files are quarantined with their path and load nothing;
each collection is then replaced whole by the documents of its valid files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.plans.warehouse import dim_customers_of, dim_orders_of, dim_products_of, staging_from_rows
from sparkwright.schemas import DIMENSIONS
from sparkwright.session import fresh_path, work_path
from sparkwright.sources.documents import (
    collection_of,
    document_fields,
    parse_document_files,
    read_document_arrays,
    replace_collections,
    typed_documents,
    write_document_arrays,
)
from sparkwright.sources.tables import Warehouse, read_files

UPLOAD_PREFIX = "uploads/tables/"


def _store(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, "sw_collections", work_path(spark, "collections"))


def uploads(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    files = read_files(spark, root, "collection_files")
    return parse_document_files(files, collection_of(F.col("path"), UPLOAD_PREFIX))


def load_collections(spark: SparkSession, docs: DataFrame, files: DataFrame, store: Warehouse) -> DataFrame:
    """Quarantine invalid files, replace every named collection, report the counts."""
    store.replace(files.where(~F.col("valid")).select("collection", "path"), "upload_quarantine")
    names = sorted(r["collection"] for r in files.select("collection").distinct().collect())
    replace_collections(store, docs, names)
    return files.groupBy("collection").agg(
        F.sum("documents").cast("bigint").alias("documents"),
        F.count(F.when(F.col("valid"), F.lit(1))).cast("bigint").alias("files"),
        F.count(F.when(~F.col("valid"), F.lit(1))).cast("bigint").alias("rejected_files"),
    )


def load_dimension_collections(spark: SparkSession, root: str) -> DataFrame:
    docs, files = uploads(spark, root)
    return load_collections(spark, docs, files, _store(spark))


def collection_documents_scan(spark: SparkSession, root: str) -> DataFrame:
    docs, _ = uploads(spark, root)
    return document_fields(docs)


def collection_first_document(spark: SparkSession, root: str) -> DataFrame:
    """Load the collections, then fetch one document from each non-empty one."""
    docs, files = uploads(spark, root)
    store = _store(spark)
    load_collections(spark, docs, files, store)
    names = sorted(r["collection"] for r in files.select("collection").distinct().collect())
    picked = None
    for name in names:
        one = store.table(name).limit(1).select(F.lit(name).alias("collection"), F.col("value").alias("document"))
        picked = one if picked is None else picked.unionByName(one)
    return picked


def product_documents_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the collections, then read the stored product documents as a typed table."""
    load_dimension_collections(spark, root)
    texts, numbers = ["productKey", "productCategory", "productSubCategory", "productName"], ["price", "quantity", "discount"]
    return typed_documents(_store(spark), "dim_products", [*texts, "note"], numbers).select(*texts, *numbers, "note")


EXPORT_COLUMNS = list(dict.fromkeys(c for mapping in DIMENSIONS.values() for c, _ in mapping))


def export_dimension_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write each dimension as JSON array files under its own folder and read them back."""
    staging = staging_from_rows(spark, root)
    base = fresh_path(spark, "collections", "export")
    builders = {"dim_customers": dim_customers_of, "dim_orders": dim_orders_of, "dim_products": dim_products_of}
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    out = None
    for name, builder in builders.items():
        write_document_arrays(builder(staging), f"{base}/{name}")
        back = read_document_arrays(spark, f"{base}/{name}", schema).select(
            F.lit(name).alias("collection"), *EXPORT_COLUMNS
        )
        out = back if out is None else out.unionByName(back)
    return out


# ---- reference SQL (DuckDB dialect) over the input tables, used to test the jobs ----

def _export_sql() -> str:
    from sparkwright.plans.warehouse import _projection_sql

    parts = []
    for name, mapping in DIMENSIONS.items():
        own = {dst for dst, _ in mapping}
        cols = ", ".join(f'"{c}"' if c in own else f'CAST(NULL AS VARCHAR) AS "{c}"' for c in EXPORT_COLUMNS)
        parts.append(f"SELECT '{name}' AS collection, {cols} FROM ({_projection_sql(mapping)})")
    return " UNION ALL ".join(parts)


EXPORT_DIMENSION_DOCUMENTS_SQL = _export_sql()
