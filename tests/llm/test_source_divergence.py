"""The source audit against a brute-force version over small made-up texts, odd ones among them."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sparkwright.llm.source_divergence import audit_sources, count_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, site string, docs int"  # with columns of clashing names


def brute_force(rows, least, top=50, added=5):
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        words = TERM.findall(text.translate(LOWER))
        documents[lang].update(set(words))
        counts[lang, source].update(words)
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        total = sum((counts[lang, s] for s in names), Counter())

        def shares(own):
            size = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + added) // (size + added * len(kept)) for t in kept}

        usual, of = shares(total), {s: shares(counts[lang, s]) for s in names}
        for a in names:
            pairs = [(b, sum(abs(of[a][t] - of[b][t]) for t in kept)) for b in names if b != a]
            terms = [(t, of[a][t] - usual[t]) for t in kept if counts[lang, a][t] and of[a][t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, a, part, item, value, rank + 1) for rank, (item, value) in enumerate(ranked)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["Über", "über", "word", "Word,", "(word)", "ha-ha", "ha", "x1y", "日本", "don't", "12", "|", "straße", "ÉTÉ", "a", "b;c"]
    words += ["".join(draw.choice("abcde") for _ in range(3)) for _ in range(80)]
    text = lambda: draw.choice([" ", "\n", "\t\t"]).join(draw.choices(words, k=draw.randint(0, 30)))
    out = [(text(), draw.choice("dex"), draw.choice(["s1", "s1", "s1", "s2", "s3", "Ü", None])) for _ in range(400)]
    return out + [(None, "d", "empty"), ("", None, None), ("word " * 5000, "e", "s2"), ("alone", "only", "one"), (text(), None, "s1")] + out[:3]


def test_audit_equals_brute_force(spark, rows):
    given = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], SCHEMA).repartition(5)
    for least in (10, 30):
        want = brute_force(rows, least)
        assert sorted(tuple(r) for r in audit_sources(given, least_documents=least).collect()) == want
        assert {r[2] for r in want} == {"pair", "term"}


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_are_added_up_across_pieces(spark):
    docs = spark.createDataFrame([(7, i % 2, "one, two one,") for i in range(50)], "tongue long, site long, text string").coalesce(1)
    for most_rows in (1, 1_000_000):
        found = count_terms(docs, 50, 3, most_rows).select("term", "site", "n", "least", "most").collect()
        assert sorted(tuple(r) for r in found) == [("one", 0, 50, 50, 50), ("one", 1, 50, 50, 50), ("two", 0, 25, 50, 50), ("two", 1, 25, 50, 50)]
