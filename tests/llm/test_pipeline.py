"""Every stage of the corpus pipeline on made-up rows with nulls, repeats, no rows and clashing names."""

import pytest

import corpus_pipeline
from sparkwright.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, page long, site string, row int"


def words(of, n=40, start=0):
    return " ".join(f"{of}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_path(spark, "pipeline-test")
    labels = [(i, i % 2, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("i", words("item", 30)), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def given(spark, texts):
    return spark.createDataFrame([(i, text, None, "s", None, 1, "x", 2) for i, text in texts], SCHEMA).repartition(3)


def texts_of(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_takes_odd_rows_and_no_rows(spark, folder, name, stage):
    odd = [(1, None), (2, ""), (2, ""), (None, words("a")), (None, None), (3, "x" * 100_000), (4, words("b")), (4, words("b")), (4, words("c"))]
    out = stage(spark, given(spark, odd), folder)
    if stage is corpus_pipeline.encode:
        assert out.count() == len(odd)
    else:
        assert set(given(spark, odd).columns) <= set(out.columns)
        assert {text for _, text in texts_of(out)} <= {text for _, text in odd}
    assert stage(spark, given(spark, []).limit(0), folder).count() == 0


def test_repeated_ids_are_judged_by_their_texts(spark, folder):
    near = words("a").replace("aba", "changed")
    texts = [(1, words("a")), (2, near), (2, words("b")), (3, words("c")), (3, words("c")), (None, words("d")), (5, words("d")), (6, ""), (7, "")]
    kept = corpus_pipeline.keep_one_of_each(spark, given(spark, texts), folder)
    assert texts_of(kept) == sorted([(1, words("a")), (2, words("b")), (3, words("c")), (None, words("d")), (6, ""), (7, "")], key=repr)


def test_copies_keep_their_lines_and_sites_lose_their_menu(spark, folder):
    long = words("long", 600)
    copies = [(i, f"{long}\n{words('copy')} end{i}") for i in range(12)]
    others = [(100 + i, f"menu of the site\n{words(f'own{i}q')}") for i in range(30)]
    got = corpus_pipeline.drop_boilerplate(spark, given(spark, copies + others), folder)
    assert texts_of(got) == sorted(copies + [(i, text.split("\n")[1]) for i, text in others], key=repr)
