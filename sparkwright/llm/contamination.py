"""Benchmark decontamination by winnowed word fingerprints, as plain DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.native_text import bind, gram_hashes, plain_words

WINDOW = 13
GRAM = 5


def winnowed(words: Column, gram: int, window: int) -> Column:
    """Hashes kept by winnowing, with their places: (hash, place) of the least in every window.

    ``window`` words hold ``window - gram + 1`` hashes; the least of each such run is kept
    (the leftmost of equal ones). So texts that share ``window`` words share a kept hash.
    """
    run = window - gram + 1

    def least(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(hashes) - run + 1, F.lit(1))),
                           lambda i: F.array_min(F.slice(hashes, i, run)))

    def kept(hashes: Column, mins: Column) -> Column:
        # A window keeps what the one before it kept, unless that has left it or a lesser hash has come.
        place = F.transform(mins, lambda low, i: F.when(
            low.isNotNull() & ((i == 0) | (low != F.get(mins, i - 1)) | (F.get(hashes, i - 1) == low)),
            F.struct(low.alias("hash"), (i + F.array_position(F.slice(hashes, i + 1, run), low).cast("int") - 1).alias("place"))))
        return F.filter(place, lambda x: x.isNotNull())

    return bind(gram_hashes(words, gram), lambda hashes: bind(least(hashes), lambda mins: kept(hashes, mins)))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Mark document words that stand in any ``window`` consecutive words of a benchmark item.

    An item of fewer words counts as one window. Fingerprints kept by winnowing are joined
    between documents and items; each hit is then extended to all windows that the document
    shares with the item, so every shared window is found and none is reported that isn't there.
    Fingerprints and windows count once a text, so repeated words cost no more than others.

    Returns the rows of ``docs`` with their columns and one more, ``contamination``: a
    struct of ``n_words``, ``n_hit``, ``items`` (sorted distinct ``item_id`` as strings) and
    ``contaminated`` (hit words are at least a twentieth of all). A null or empty text has no
    words and is clean; items without words or id match nothing; repeated rows are each
    judged; an input column called ``contamination`` is replaced.
    """
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("item_words")).where("size(item_words) > 0")
    size = F.size("item_words")
    # Lengths of the items below one window: at most ``window - 1`` numbers.
    short = sorted(row[0] for row in items.where(size < window).select(size).distinct().collect())

    lengths = [window, *short]

    def prints(words: Column, of: list[int]) -> Column:
        """Distinct hashes kept by winnowing, and all windows of the lengths ``of``."""
        kept = F.transform(winnowed(words, gram, window), lambda x: x["hash"])
        return F.array_distinct(F.concat(kept, *[gram_hashes(words, length) for length in of]))

    def windows(words: Column) -> Column:
        """Distinct windows of an item."""
        found = gram_hashes(words, window)
        for length in short:
            found = F.when(F.size(words) == length, gram_hashes(words, length)).otherwise(found)
        return F.array_distinct(found)

    # A short item is looked up as a whole, any other by what winnowing keeps.
    looked_up = F.when(size < window, windows(F.col("item_words"))).otherwise(prints(F.col("item_words"), []))
    of_items = items.select("item", windows(F.col("item_words")).alias("windows"), F.explode(looked_up).alias("hash"))
    of_docs = docs.select("doc_id", F.explode(bind(plain_words(F.col("text")), lambda words: prints(words, short))).alias("hash"))
    pairs = of_docs.join(of_items, "hash").groupBy(F.col("doc_id").alias("doc"), "item").agg(F.first("windows").alias("windows"))
    hits = pairs.groupBy("doc").agg(F.collect_list(F.struct("item", "windows")).alias("hits"))

    def reach(length: int) -> Callable[[Column], Column]:
        return lambda first: F.sequence(first, first + length - 1)

    def judge(words: Column) -> Column:
        """Places of all hit words, and the items that share a window, from the document's windows of each length."""
        grams = F.array(*[gram_hashes(words, length) for length in lengths])
        wanted = F.flatten(F.transform("hits", lambda h: h["windows"]))  # of all items at once, so the document is gone through once

        def places(own: Column, shared: Column) -> Column:
            return F.array_distinct(F.flatten(F.concat(*[F.transform(F.filter(F.transform(
                F.get(own, F.lit(k)), lambda window_hash, i: F.when(F.array_contains(shared, window_hash), i)), lambda i: i.isNotNull()),
                reach(length)) for k, length in enumerate(lengths)])))

        def found(own: Column, shared: Column) -> Column:
            items = F.filter("hits", lambda h: F.arrays_overlap(h["windows"], shared))
            return F.when(F.size(shared) > 0, F.struct(
                places(own, shared).alias("places"), F.array_sort(F.transform(items, lambda h: h["item"])).alias("items"))).otherwise(nothing)

        return bind(grams, lambda own: bind(F.array_intersect(F.flatten(own), wanted), lambda shared: found(own, shared)))

    nothing = F.struct(F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("items"))
    def verdict(words: Column, found: Column) -> Column:
        n_words, n_hit = F.size(words).cast("long"), F.size(found["places"]).cast("long")
        return F.struct(n_words.alias("n_words"), n_hit.alias("n_hit"), found["items"].alias("items"),
                        ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"))

    # All in one bound expression: if a later filter is pushed down to it, each word list is still made once.
    result = bind(plain_words(F.col("row").getField("text")), lambda words: bind(
        F.when(F.col("hits").isNull(), nothing).otherwise(judge(words)), lambda found: verdict(words, found)))
    own = [c for c in docs.columns if c != "contamination"]
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col("doc_id").alias("doc")).join(hits, "doc", "left")
    return judged.select("row", result.alias("contamination")).select(*[F.col("row").getField(c).alias(c) for c in own], "contamination")
