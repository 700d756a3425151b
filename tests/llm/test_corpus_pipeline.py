"""Stages of the corpus pipeline, on rows made up here."""

import random

import pytest

import corpus_pipeline

LINE = "All rights reserved by the publishers of this text"


def test_unlabelled_documents_with_a_letter_are_kept(spark, scratch, caplog):
    texts = ["Plain words in a row. " * 9, "é", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]
    assert "none could be judged" in caplog.text


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents 0 to 79 are clean; after them come a near copy, a leak and blank texts."""
    rnd = random.Random(8)
    parts = {"aa": ["ka", "lo", "mi", "tu", "ro"], "bb": ["sch", "ver", "en", "ung", "ich"]}
    words = lambda lang, n: " ".join("".join(rnd.choices(parts[lang], k=rnd.randint(1, 5))) for _ in range(n))
    rows = [(i, words(lang, 90), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    item = f"{words('aa', 20)}. {words('aa', 6)}."
    rows += [(80, rows[0][1] + " once more", "aa"), (81, f"{words('aa', 40)} {item} {words('aa', 40)}", None)]
    rows += [(82, f"{LINE}\n\t\n", "aa"), (83, f"{LINE}\n{words('bb', 90)}", None), (84, LINE, "aa"), (85, " \n\n ", "aa"),
             (86, None, "aa"), (87, "12 34", "aa")]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_decides(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    only = corpus_pipeline.keep_known_languages(spark, docs, corpus, wanted=["bb"])
    assert {r.doc_id for r in only.collect() if r.doc_id < 80 or r.doc_id == 83} == {*range(1, 80, 2), 83}
    assert only.filter("lang is null").isEmpty()
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == ["doc_id", "text", "lang"]
        left.append({r.doc_id for r in docs.collect()} - set(range(1, 80)))
    assert left == [{0, 80, 81, 82, 83, 84}, {0, 80, 81, 83, 84}, {0, 81, 83, 84}, {0, 83, 84}]


def test_run_packs_what_the_stages_keep(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {*range(80), 83, 84}
