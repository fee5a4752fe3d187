"""How differently the sources of a language use words, from exact counts over all documents.

Texts are cut at white space into chunks, and chunks are counted per document. Most chunks repeat
all over a corpus, so each distinct one is split into terms only once, and its terms are joined
back to the counts. A term's documents can't simply be added up over chunks, since ``word`` and
``word,`` may stand in one document: the counts give a least and a greatest number of documents,
and only for terms between which the limit falls are single documents looked at.

Counts travel as arrays, one row for each task and bucket of keys, and tasks add them up as arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.components import stored
from sparkwright.llm.symbols import BYTE_VALUES, LOWER, Fingerprints, mix, ranges, text_chunks, words_of

_FILTER_BITS = 1 << 26  # 8 MB, whatever the corpus holds
_UNITS = 1_000_000_000  # shares are whole billionths
_BETWEEN = np.zeros(256, dtype=bool)  # everything in ASCII but letters; what lies beyond ASCII belongs to terms
_BETWEEN[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

Table = dict[str, np.ndarray]  # columns of equal length; "text" holds the texts end to end, "length" their bytes


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings rows with equal ``keys`` together, and where each run of them starts."""
    key = keys[0].astype(np.uint64)
    for other in keys[1:]:
        key = mix(key + other.astype(np.uint64))
    order = np.argsort(key)
    key = key[order]
    return order, np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])


def _cut(text: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Bytes of the given ranges end to end."""
    return text[ranges(first, length)]


def _rows(table: Table, chosen: np.ndarray) -> Table:
    out = {name: column[chosen] for name, column in table.items() if name != "text"}
    ends = np.cumsum(table["length"])[chosen]
    return out | {"text": _cut(table["text"], ends - out["length"], out["length"])}


def _summed(table: Table, by: tuple[str, str], **how: np.ufunc) -> Table:
    """One row for each pair of keys ``by``, with the columns ``how`` added up as named."""
    order, runs = _runs(*[table[name] for name in by])
    if not len(runs):
        return table
    return _rows(table, order[runs]) | {name: add.reduceat(table[name][order], runs) for name, add in how.items()}


def _joined(tables: list[Table]) -> Table:
    return {name: np.concatenate([table[name] for table in tables]) for name in tables[0]}


def _dealt(table: Table, buckets: int) -> Iterator[pa.RecordBatch]:
    """The rows of each bucket of ``print`` as one row of arrays."""
    bucket = (table["print"] % np.uint64(buckets)).astype(np.int64)
    table = _rows(table, order := np.argsort(bucket, kind="stable"))
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    at = np.append(0, np.cumsum(table["length"]))[bounds]
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        some = {name: column[at[i] : at[i + 1]] if name == "text" else column[bounds[i] : bounds[i + 1]] for name, column in table.items()}
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([i], pa.int32())} | {name: [column.tobytes()] for name, column in some.items()})


def _schema(columns: list[str]) -> str:
    return ", ".join(["bucket int", *[f"{name} binary" for name in columns]])


def _received(batches) -> Table | None:
    """All rows that :func:`_dealt` sent to this task."""
    tables = [{name: np.frombuffer(row[name].as_buffer(), dtype=np.uint8 if name == "text" else np.uint64 if name == "print" else np.int64)
               for name in batch.schema.names if name != "bucket"} for batch in batches for row in _each(batch)]
    return _joined(tables) if tables else None


def _each(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i] for name in batch.schema.names}


def _in_documents(batches, gap: np.ndarray | None = None):
    """Distinct words of every document: its row, fingerprint, place and count, for each piece of the input.

    Words are white-space chunks as they are, or what ``gap`` leaves of the text in lower case.
    """
    # Counts are summed up by piece, so larger pieces leave fewer of them.
    for rows, data, starts in text_chunks(batches, most=1 << 20):
        first, end, before = words_of(data, starts) if gap is None else words_of(data, starts, gap)
        prints = Fingerprints(BYTE_VALUES[data if gap is None else LOWER[data]]).of(first, end)
        doc = np.repeat(np.arange(len(starts) - 1), np.diff(before))
        order, runs = _runs(prints, doc)
        one = order[runs]
        yield rows, data, doc[one], prints[one], first[one], end[one] - first[one], np.diff(np.append(runs, len(order)))


def count_terms(docs: DataFrame, least_documents: int, buckets: int, most_rows: int = 1_500_000) -> DataFrame:
    """Occurrences ``n`` of each ``term`` per ``site``, for terms that may stand in ``least_documents`` documents of their ``tongue``.

    ``docs`` has ``tongue`` and ``site`` (longs; each site has one tongue) and ``text``. ``print`` is the term's
    fingerprint; ``least`` and ``most`` are bounds of the number of documents of the tongue that hold it.
    A task holds ``most_rows`` counts, or a bucket of all counts.
    """

    def count(batches):
        held = []
        for rows, data, doc, prints, first, length, n in _in_documents(batches):
            tongue, site = (rows.column(name).to_numpy()[doc] for name in ("tongue", "site"))
            held.append(_summed({"print": prints, "tongue": tongue, "site": site, "docs": np.ones(len(doc), dtype=np.int64), "n": n,
                                 "length": length, "text": _cut(data, first, length)}, ("print", "site"), docs=np.add, n=np.add))
            if sum(len(table["n"]) for table in held) > most_rows:
                held = [_summed(_joined(held), ("print", "site"), docs=np.add, n=np.add)]
                if len(held[0]["n"]) > most_rows // 2:
                    yield from _dealt(held.pop(), buckets)
        if held:
            yield from _dealt(_summed(_joined(held), ("print", "site"), docs=np.add, n=np.add), buckets)

    def split(batches):
        chunks = _received(batches)
        if chunks is None:
            return
        chunks = _summed(chunks, ("print", "site"), docs=np.add, n=np.add)
        order, runs = _runs(chunks["print"])
        own = np.empty(len(order), dtype=np.int64)  # the distinct chunk of each count
        own[order] = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(order))))
        distinct = _rows(chunks, order[runs])
        text = LOWER[distinct["text"]]
        first, end, before = words_of(text, np.append(0, np.cumsum(distinct["length"])), _BETWEEN)
        prints = Fingerprints(BYTE_VALUES[text]).of(first, end)
        n_terms = np.diff(before)[own]
        row, term = np.repeat(np.arange(len(own)), n_terms), ranges(before[own], n_terms)
        length = (end - first)[term]
        terms = {name: chunks[name][row] for name in ("tongue", "site", "n")} | {
            "print": prints[term], "least": chunks["docs"][row], "most": chunks["docs"][row], "length": length, "text": _cut(text, first[term], length)}
        yield from _dealt(_summed(terms, ("print", "site"), n=np.add, least=np.maximum, most=np.add), buckets)

    def add_up(batches):
        terms = _received(batches)
        if terms is None:
            return
        terms = _summed(terms, ("print", "site"), n=np.add, least=np.maximum, most=np.add)
        order, runs = _runs(terms["print"], terms["tongue"])
        sizes = np.diff(np.append(runs, len(order)))
        for name in ("least", "most"):  # sites share no documents
            whole = np.empty(len(order), dtype=np.int64)
            whole[order] = np.repeat(np.add.reduceat(terms[name][order], runs), sizes) if len(runs) else 0
            terms[name] = whole
        likely = _rows(terms, np.flatnonzero(terms["most"] >= least_documents))
        text, ends = likely.pop("text").tobytes(), np.cumsum(likely["length"]).tolist()
        words = [text[end - length : end].decode() for end, length in zip(ends, likely.pop("length").tolist(), strict=True)]
        likely["print"] = likely["print"].view(np.int64)
        yield pa.RecordBatch.from_pydict({"term": pa.array(words, pa.string())} | {name: likely[name] for name in names})

    names = ["print", "tongue", "site", "n", "least", "most"]
    return (docs.select("tongue", "site", "text").mapInArrow(count, _schema(["print", "tongue", "site", "docs", "n", "length", "text"]))
            .repartitionById(buckets, "bucket").mapInArrow(split, _schema(["tongue", "site", "n", "print", "least", "most", "length", "text"]))
            .repartitionById(buckets, "bucket").mapInArrow(add_up, "term string, " + ", ".join(f"{name} long" for name in names)))


def _frequent(docs: DataFrame, unsure: DataFrame, least_documents: int) -> DataFrame:
    """Those of the ``unsure`` terms (``tongue``, ``print``) that stand in ``least_documents`` documents or more.

    Tasks leave out most other terms by a bit table of fixed size; the join leaves out the rest.
    """
    place = F.pmod("print", F.lit(_FILTER_BITS)) + 1
    filled = unsure.groupBy((F.bitmap_bucket_number(place) - 1).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    bits = np.zeros(_FILTER_BITS // 8, dtype=np.uint8)
    for bucket, part in filled.collect():  # 4096 bytes each
        bits[bucket * 4096 : (bucket + 1) * 4096] = np.frombuffer(part, dtype=np.uint8)
    table = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        bits = table.value
        for rows, _, doc, prints, *_ in _in_documents(batches, _BETWEEN):
            at = prints & np.uint64(_FILTER_BITS - 1)
            hit = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            yield pa.RecordBatch.from_pydict({"tongue": rows.column("tongue").to_numpy()[doc[hit]], "print": prints[hit].view(np.int64)})

    found = docs.select("tongue", "text").mapInArrow(run, "tongue long, print long").groupBy("tongue", "print").count()
    return found.where(F.col("count") >= least_documents).join(unsure, ["tongue", "print"], "left_semi")


def kept_terms(docs: DataFrame, least_documents: int, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Occurrences ``n`` per ``site`` of every ``term`` that ``least_documents`` documents of its ``tongue`` hold."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / bucket_bytes))
    likely = stored(count_terms(docs, least_documents, buckets), "likely-terms")
    sure = F.col("least") >= least_documents
    frequent = _frequent(docs, likely.where(~sure).select("tongue", "print").distinct(), least_documents)
    columns = ["tongue", "site", "term", "n"]
    return likely.where(sure).select(*columns).union(likely.where(~sure).join(frequent, ["tongue", "print"], "left_semi").select(*columns))


def _share(n: Column, total: Column, n_terms: Column, added: int) -> Column:
    """``1 + floor(units * (n + added) / (total + added * n_terms))``, exactly; null if there are no terms."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", whole(n + added) * F.lit(_UNITS).cast("decimal(10,0)"), F.nullif(whole(total + added * n_terms), F.lit(0)))


def _distances(cells: DataFrame, sites: DataFrame, most_cells: int = 250_000) -> DataFrame:
    """Sum over all terms of the difference in share, for every ordered pair of a language's sources.

    ``cells`` has the ``share`` of each ``term`` that a ``source`` uses, ``sites`` the share of all others
    (``unused``). Terms are dealt into blocks, and sources into groups that are compared with all, so
    that a task holds about ``most_cells`` shares and pairs whatever the language holds.
    """
    spread = sites.groupBy("lang").agg(F.count("*").alias("n_sources"), F.max("n_terms").alias("n_terms")).select(
        "lang", F.ceil(F.col("n_sources") * F.col("n_terms") / most_cells + 1).alias("blocks"),
        F.ceil(F.col("n_sources") * F.col("n_sources") / most_cells).alias("groups"))
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    dealt = cells.join(spread, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), every("groups").alias("group"), "source", "term", "share")
    heads = sites.join(spread, "lang").withColumn("block", every("blocks")).select(
        "lang", "block", every("groups").alias("group"), "source", "unused", F.pmod(F.xxhash64("source"), "groups").alias("own"))

    def compare(key, used: pd.DataFrame, heads: pd.DataFrame) -> pd.DataFrame:
        sources = heads["source"].to_numpy()
        term, terms = pd.factorize(used["term"])
        shares = np.repeat(heads["unused"].fillna(0).to_numpy(np.int64)[:, None], len(terms), axis=1)
        shares[pd.Index(sources).get_indexer(used["source"]), term] = used["share"].to_numpy(np.int64)
        own = np.flatnonzero(heads["own"].to_numpy() == key[2])
        sums = [np.abs(shares - shares[i]).sum(axis=1) for i in own]
        pairs = pd.DataFrame({"lang": key[0], "source": np.repeat(sources[own], len(sources)), "item": np.tile(sources, len(own)),
                              "value": np.concatenate(sums) if sums else np.zeros(0, np.int64)})
        return pairs[pairs["source"] != pairs["item"]]

    keys = ["lang", "block", "group"]
    return dealt.groupBy(*keys).cogroup(heads.groupBy(*keys)).applyInPandas(
        compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = 30, top_terms: int = 50, added: int = 5) -> DataFrame:
    """Compare the word use of all sources of each language, and name the terms that each uses more than the language does.

    Terms are runs of letters, with A-Z in lower case. A language keeps those that at least
    ``least_documents`` of its documents hold. A source's share of a term, in billionths, is that of its
    occurrences among all kept ones, with ``added`` occurrences more for each term; so is the language's.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``, ``item`` is each
    other source and ``value`` the sum of the differences in share over all kept terms. In part ``term``,
    ``item`` is one of the ``top_terms`` terms whose share exceeds the language's most, ``value`` by how much.
    Higher values rank first, ties by item.

    Null texts, languages and sources are empty texts. Every row is a document of its own, repeated ones
    too. A source without terms is compared as well; other columns are left out, and no rows give none.
    """
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    given = filled.withColumns({"tongue": F.xxhash64("lang"), "site": F.xxhash64("lang", "source")})
    kept = stored(kept_terms(given, least_documents), "kept-terms")

    by_term = kept.groupBy("tongue", "term").agg(F.sum("n").alias("n_lang"))
    of_tongue = by_term.groupBy("tongue").agg(F.sum("n_lang").alias("total_lang"), F.count("*").alias("n_terms"))
    sites = (given.select("lang", "source", "tongue", "site").distinct().join(kept.groupBy("site").agg(F.sum("n").alias("total")), "site", "left")
             .join(of_tongue, "tongue", "left").fillna(0, ["total", "n_terms"]))
    sites = stored(sites.withColumn("unused", _share(F.lit(0), F.col("total"), F.col("n_terms"), added)), "sites")
    cells = stored(kept.drop("tongue").join(sites, "site").join(by_term, ["tongue", "term"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("n_terms"), added).alias("share"),
        _share(F.col("n_lang"), F.col("total_lang"), F.col("n_terms"), added).alias("usual")), "shares")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    above = cells.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return _distances(cells, sites).withColumn("rank", place).select(*columns("pair")).union(
        above.withColumn("rank", place).where(F.col("rank") <= top_terms).select(*columns("term")))
