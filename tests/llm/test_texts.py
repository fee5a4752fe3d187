"""The text operators against brute-force versions, over small rows with odd ones among them.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sparkwright.llm import (
    boilerplate, chat, contamination, licenses, near_duplicates, piece_bpe, quality, repeated_bytes, repeated_words, token_files,
)
from sparkwright.llm.symbols import text_chunks
from sparkwright.llm.wavelet import WaveletMatrix
from sparkwright.session import fresh_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_words string, count int"  # with columns of clashing names


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("aeinorst") for _ in range(draw.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60), prose(90), prose(150)]
    out = [None, "", " ", "one", "two words", "ä\n\nß\tç 日本語 😀", "Released under the MIT License.", prose(20_000)]
    for i in range(60):
        parts = [prose(draw.randint(0, 80)), draw.choice(shared), prose(draw.randint(0, 80))]
        out.append("\n".join(parts) if i % 3 else " ".join(parts))
    out += [out[-1], out[-1], out[20].replace("a", "A"), out[30] + " end", "x " * 300, "ab" * 500]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Many partitions that aren't merged, so that borders between them matter.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(5)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, n=None):
    return sorted(tuple(r)[:n] for r in df.collect())


def test_repeated_bytes(docs, texts, empty):
    raw = [(i, (t or "").encode()) for i, t in texts]
    places = Counter(t[i : i + 400] for _, t in raw for i in range(len(t) - 399))
    want = []
    for doc, t in raw:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - 399):
            if places[t[i : i + 400]] > 1:
                gone[i : i + 400] = True
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        want.append((doc, len(t), int(gone.sum()), runs, sha(bytes(np.frombuffer(t, dtype=np.uint8)[~gone]))))
    assert rows(repeated_bytes.remove_repeated_bytes(docs, digests=True)) == want
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_repeated_words(docs, texts, empty):
    seen, want = set(), []
    for doc, text in texts:
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            key = tuple(words[i : i + 20])
            if key in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(key)
        want.append((doc, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    assert rows(repeated_words.remove_earlier_words(docs)) == want
    assert repeated_words.remove_earlier_words(empty).count() == 0


def test_repeated_rows_keep_their_words(spark, texts):
    text = " ".join(texts[7][1].split(" ")[:50])
    repeated = spark.createDataFrame([(1, text, "", 1), (1, text, "", 1), (2, text + " end", "", 1)], SCHEMA)
    assert rows(repeated_words.remove_earlier_words(repeated)) == [(1, 50, 0, text), (1, 50, 0, text), (2, 51, 50, "end")]


def test_near_duplicates(docs, texts, empty):
    sets = {}
    for doc, text in texts:
        words = WORDS.findall((text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    want = [(doc, len(s), group[doc], group[doc] == doc) for doc, s in sets.items()]
    assert rows(near_duplicates.near_duplicates(docs, size=3, per_cent=85)) == want
    # Blocks of a few documents: links are found between blocks too.
    assert rows(near_duplicates.near_duplicates(docs, size=3, per_cent=85, block=300)) == want
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_contamination(spark, docs, texts, empty):
    words = PLAIN.findall(texts[20][1].translate(LOWER))
    items = [(1, " ".join(words[5:40])), (2, "two words"), (3, ""), (4, None), (5, "MIT-License"), (6, " ".join(words[-13:]))]
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == [*docs.columns, "contamination"]
    windows = defaultdict(set)
    for item, text in items:
        w = PLAIN.findall((text or "").translate(LOWER))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(item))
    got = {r.doc_id: r.contamination for r in found.collect()}
    for doc, text in texts:
        w = PLAIN.findall((text or "").translate(LOWER))
        hit, ids = set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if ids_here := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    ids |= ids_here
        assert tuple(got[doc]) == (len(w), len(hit), sorted(ids), len(hit) > 0 and 20 * len(hit) >= len(w))
    assert contamination.find_contamination(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_licenses(spark, docs, texts, empty):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert sorted(got) == [doc for doc, _ in texts]
    assert (got[6].n_base, got[6].first_word, got[6].base_labels, got[6].score) == (1, 3, "mit", 1.0)
    assert got[0].n_words == 0 and got[0].labels == "" and got[0].first_word is None
    notice = spark.createDataFrame([(1, "Redistribution and use in source or binary forms, with or without modification, are "
                                        "permitted provided that all the following conditions are met", "", 1)], SCHEMA)
    assert licenses.scan_licenses(notice, share=0.7).first().labels == "bsd"
    assert licenses.scan_licenses(notice).first().labels == "bsd"
    changed = ["1.0 " * 8, "4.0 " * 5, "Licensed under CC BY-NC-SA 4.0",
               "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
               "This Source Code Form is subject to the conditions of the Mozilla Public License"]
    found = licenses.scan_licenses(spark.createDataFrame([(i, text, "", 1) for i, text in enumerate(changed)], SCHEMA))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == ["", "", "cc-by-nc-sa", "isc", "mpl"]
    assert licenses.scan_licenses(empty).count() == 0


def test_quality(spark, docs, texts, empty):
    bad = "### $$$ " * 9
    labelled = spark.createDataFrame([(1000 + i, f"{texts[10 + i % 40][1]} {bad * 40 if i % 4 == 0 else ''}", "", 1) for i in range(80)], SCHEMA)
    labels = spark.createDataFrame([(1000 + i, int(i % 4 != 0)) for i in range(80)], "doc_id long, quality int")
    model = quality.fit_quality_model(labelled, labels)
    got = {r.doc_id: r for r in quality.judge_documents(docs, model).collect()}
    for doc, text in texts:
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert tuple(got[doc])[1:6] == want
        assert got[doc].base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (got[doc].base_failed and got[doc].kept)
    assert quality.keep_good_documents(docs, model).count() == sum(r.kept for r in got.values())
    assert quality.judge_documents(empty, quality.fit_quality_model(empty, labels)).count() == 0


def test_quality_on_held_out_labels(spark, sf):
    root = os.path.join(os.path.dirname(sf), "sf0.1")
    table = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    labels = table("labels")
    model = quality.fit_quality_model(table("documents"), labels.where("doc_id % 2 = 0"))
    judged = quality.judge_documents(table("documents"), model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    right = judged.selectExpr("avg(cast(kept = (quality = 1) as int))").first()[0]
    assert right > 0.97


def test_site_lines(spark, empty):
    pages = [(i, f"menu\n{'footer' if i < 3 else i}\n\nbody {i}", "big", 1) for i in range(20)] + [(99, "menu\nonly", None, 1), (100, None, None, 1)]
    got = {r.doc_id: r for r in boilerplate.drop_site_lines(spark.createDataFrame(pages, SCHEMA), site="n_words", ratio=0.5).collect()}
    assert got[0].text == "footer\n\nbody 0" and tuple(got[0].line_counts) == (3, 1)
    assert got[99].text == "menu\nonly" and got[100].text is None and len(got) == 22
    assert boilerplate.drop_site_lines(empty, site="n_words").count() == 0


def test_small_sites_lose_their_menu(spark):
    pages = [(i, f"menu\nbody {i}", "small", 1) for i in range(4)] + [(9, "menu\nbody", "single", 1)]
    got = rows(boilerplate.drop_site_lines(spark.createDataFrame(pages, SCHEMA), site="n_words").select("doc_id", "text"))
    assert got == [*((i, f"body {i}") for i in range(4)), (9, "menu\nbody")]


def test_site_lines_equal_brute_force(spark, texts):
    draw = random.Random(8)
    lines = ["menu", " menu ", "", "one", "two", "footer " * 20, *[f"body {i}" for i in range(30)]]
    pages = [("\n".join(draw.choices(lines, k=draw.randint(0, 6))), draw.choice(["a", "a", "b", None])) for _ in range(120)]
    pages += [(f"{texts[7][1]}\nown {i}", "long") for i in range(3)] + [("copy\nof a page", "long")] * 9 + [(None, "a"), ("menu", "single")]
    sites = defaultdict(set)
    for text, site in pages:
        sites[site or ""].add(text or "")
    held = {site: Counter(line for text in own for line in {line.strip(" ") for line in text.split("\n")} if line) for site, own in sites.items()}
    goes = lambda line, site: bool(line.strip(" ")) and held[site][line.strip(" ")] > max(1, 0.1 * len(sites[site]))
    want = [(i, text and "\n".join(line for line in text.split("\n") if not goes(line, site or ""))) for i, (text, site) in enumerate(pages)]
    given = spark.createDataFrame([(i, text, site, 1) for i, (text, site) in enumerate(pages)], SCHEMA).repartition(4)
    assert rows(boilerplate.drop_site_lines(given, site="n_words").select("doc_id", "text")) == want


def test_long_menus_go(spark):
    # made-up pages of one site: a menu far longer than each page's own words
    menu = " ".join(f"entry{i}" for i in range(150))
    pages = [(i, f"{menu}\n" + " ".join(f"own{i}x{k}" for k in range(12)), "site", 1) for i in range(50)]
    got = boilerplate.drop_site_lines(spark.createDataFrame(pages, SCHEMA), site="n_words").collect()
    assert {row.text for row in got} == {text.split("\n")[1] for _, text, *_ in pages}


def test_a_document_of_one_repeated_word(spark):
    docs = spark.createDataFrame([(1, "word " * 200_000, "x", 1), (2, "word " * 12, "x", 1), (3, "other " + "word " * 13, "x", 1)], SCHEMA)
    items = spark.createDataFrame([("a", "word " * 1000), ("b", "word other " * 500)], "item_id string, text string")
    began = time.time()
    got = {r.doc_id: tuple(r.contamination) for r in contamination.find_contamination(docs, items).collect()}
    assert got == {1: (200_000, 200_000, ["a"], True), 2: (12, 0, [], False), 3: (14, 13, ["a"], True)}
    assert time.time() - began < 60


def test_many_short_near_copies_are_compared_in_small_blocks(spark, texts):
    words = texts[7][1].split(" ")[:60]
    made = [" ".join([*words[:30], f"own{i}", *words[31:]]) for i in range(300)] + ["something else entirely"]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(made)], SCHEMA)
    got = near_duplicates.near_duplicates(docs, block_sets=20).collect()
    assert {(row.doc_id, row.component_id) for row in got} == {(i, 0) for i in range(300)} | {(300, 300)}


def test_pieces_match_the_library(docs, texts, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in piece_bpe.encode_documents(docs, path).collect()}
    for doc, text in texts:
        ids = library.encode(text or "")
        assert got[doc].ids == ids and got[doc].decoded == library.decode(ids)
    assert piece_bpe.encode_documents(empty, path).count() == 0


def test_token_files(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, out, start, want = Tokenizer.from_file(path), fresh_path(spark, "tests"), 0, []
    for doc, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    token_files.write_token_shards(docs, path, out, shard_tokens=1000)
    assert rows(token_files.read_token_documents(spark, out)) == want
    token_files.write_token_shards(empty, path, out := fresh_path(spark, "tests"))
    assert token_files.read_token_documents(spark, out).count() == 0


def test_wavelet_matrix():
    tokens = np.random.default_rng(3).integers(0, 9, 3000)
    matrix = WaveletMatrix(3000, 16, WaveletMatrix.build(tokens, 16).tobytes())
    assert (matrix.tokens() == tokens).all()
    for at in (0, 7, 512, 2999):
        assert matrix.access(at) == tokens[at]
        assert matrix.rank(int(tokens[at]), at) == int((tokens[:at] == tokens[at]).sum())
    places = np.flatnonzero(tokens == 5)
    assert [matrix.select(5, k) for k in (0, 10, len(places) - 1)] == places[[0, 10, -1]].tolist()
    assert matrix.rank(12) == 0 and matrix.rank(1 << 20) == 0


def test_chat_round_trip(spark):
    draw = random.Random(4)
    parts = ["<", "|", "\\", "<|im_end|>", "\n", "a", "<|im_start|>", "n"]  # made up to confuse the parser
    for _ in range(3000):
        role, text = ("".join(draw.choice(parts) for _ in range(draw.randint(0, 8))) for _ in range(2))
        rendered, start, end = chat.render_turn(role, text)
        assert chat.parse(rendered * 2) == [(role, text)] * 2
        assert chat.unescape(rendered[start:end]) == text
    turns = [(1, 1, "assistant", "b"), (1, 0, "user", "<|im_end|>"), (2, None, None, None), (1, 2, "assistant", "c")]
    schema = "conv_id long, turn long, role string, text string"
    got = rows(chat.conversation_digests(chat.format_conversations(spark.createDataFrame(turns, schema))), 5)
    assert got == [(1, 3, sha("user\n<|im_end|>\nassistant\nb\nassistant\nc\n"), 2, sha("bc")), (2, 1, sha("\n\n"), 0, sha(""))]
    assert chat.format_conversations(spark.createDataFrame([], schema)).count() == 0


def test_comparing_sets_holds_little_beside_their_counts():
    own = np.random.default_rng(1).integers(0, 2**62, 400)
    sets = [np.append(own[i % 40 :], i) for i in range(1500)]
    tracemalloc.start()
    links = near_duplicates.spanning_links(sets, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == 1499
    assert peak < 4 * 1500**2 + 40_000_000


def test_pieces_of_a_batch_are_copied_one_at_a_time():
    given = ["ä" * 500, None, "", "plain text " * 90] * 2000 + ["long" * 200_000, None]
    batch = pa.RecordBatch.from_pydict({"text": pa.array([None, *given])}).slice(1)
    before, most, found = pa.total_allocated_bytes(), 0, []
    for rows, data, starts in text_chunks([batch]):
        most = max(most, pa.total_allocated_bytes() - before)
        assert rows.num_rows == len(starts) - 1 and (rows.num_rows == 1 or len(data) <= 1 << 18)
        found += [data[a:b].tobytes().decode() for a, b in zip(starts[:-1], starts[1:], strict=True)]
    assert found == [text or "" for text in given]
    assert most < 2_000_000  # the batch holds 4.8 MB
