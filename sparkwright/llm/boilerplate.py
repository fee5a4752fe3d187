"""Line deduplication by site: drop lines that stand on too many pages of one host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.components import stored

_BLOCKS = ("p|div|br|li|ul|ol|h[1-6]|table|tr|td|th|article|section|nav|header|footer|title|body|head|html|main|aside|"
           "blockquote|pre|figure|form|dl|dt|dd|hr")


def page_text(html: Column) -> Column:
    """Text of a web page with a line for every block element; scripts, styles and comments are gone."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<!doctype[^>]*>", "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCKS})\b[^>]*>", "\n")
    return F.regexp_replace(F.regexp_replace(text, "<[^>]*>", ""), r"\s*\n\s*", "\n")


def host_of(url: Column) -> Column:
    """Host of a URL in lower case without user or port; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _line_key(line: Column) -> Column:
    """A 64-bit key of a line without spaces around it."""
    return F.xxhash64(F.trim(line))


def text_key(text: Column) -> Column:
    """A 64-bit key of a whole text; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def drop_site_lines(docs: DataFrame, site: str = "source", ratio: float = 0.1, least_pages: int = 2,
                    copies: DataFrame | None = None) -> DataFrame:
    """Remove from ``text`` every line found on more than ``ratio`` of its site's pages.

    Pages are grouped by the column ``site`` (null is a site of its own); a line counts once
    a page, without spaces around it, and goes only if at least ``least_pages`` pages (never
    fewer than two) hold it, so that a line of a single page stays. Blank lines stay.

    Pages of a site with equal texts count as one page. ``copies`` may name texts that count as one
    though they differ, by their :func:`text_key` as ``page`` and a ``group``; each ``page`` once.

    Returns the rows and columns of ``docs`` with the remaining lines in ``text``, and
    ``line_counts``, a struct of ``n_lines`` and ``n_dropped`` (not blank); an input column of
    that name is replaced. A null text stays null.
    """
    site_key = F.xxhash64(F.coalesce(F.col(f"`{site}`").cast("string"), F.lit("")))
    pages = docs.select(site_key.alias("site"), text_key(F.col("text")).alias("page"), "text")
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    lines = pages.select("site", "page", F.explode(F.array_remove(keys, _line_key(F.lit("")))).alias("line"))
    sites = pages.select("site", "page")
    if copies is not None:
        lines, sites = (rows.join(copies, "page", "left").withColumn("page", F.coalesce("group", "page")) for rows in (lines, sites))
    totals = sites.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    counts = lines.groupBy("site", "line").agg(F.count_distinct("page").alias("count")).where(F.col("count") >= max(2, least_pages))
    # A site has at most (lines a page) / ratio such lines, however many pages it has.
    dropped = (counts.join(totals, "site").where(F.col("count") > ratio * F.col("pages"))
               .groupBy("site").agg(F.collect_list("line").alias("dropped")))
    # Once written, its size is known: if Spark can broadcast it, the pages stay where they are.
    dropped = stored(dropped, "site-lines")

    own = [c for c in docs.columns if c != "line_counts"]
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"),
                         site_key.alias("site")).join(dropped, "site", "left")
    blank = lambda line: F.trim(line) == ""
    goes = lambda line: ~blank(line) & F.array_contains(F.col("dropped"), _line_key(line))
    text = F.split(F.col("row").getField("text"), "\n")
    kept = F.when(F.col("dropped").isNull(), text).otherwise(F.filter(text, lambda line: ~goes(line)))
    counted = joined.select("row", F.array_join(kept, "\n").alias("kept"),
                            F.coalesce(F.size(F.filter(text, lambda line: ~blank(line))), F.lit(0)).cast("long").alias("before"),
                            F.coalesce(F.size(F.filter(kept, lambda line: ~blank(line))), F.lit(0)).cast("long").alias("after"))
    return counted.select(*[(F.col("kept") if c == "text" else F.col("row").getField(c)).alias(c) for c in own],
                          F.struct(F.col("before").alias("n_lines"), (F.col("before") - F.col("after")).alias("n_dropped")).alias("line_counts"))
