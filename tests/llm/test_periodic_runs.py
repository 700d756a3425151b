"""Runs of repeated words against a search over all stretches, on texts made up here."""

import random

from pyspark.sql import functions as F

from mandicast.llm.periodic_runs import collapse_runs, run_report


def slow_runs(words):
    """Every maximal stretch by trying all periods at all places."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up_texts():
    rnd = random.Random(11)
    texts = []
    for _ in range(250):
        words = []
        while len(words) < rnd.randint(1, 90):
            part = [rnd.choice(["a", "b", "cé", "d"]) for _ in range(rnd.randint(1, 9))]
            times = rnd.choice([1, 1, 2, 4, 5, 9])
            words += (part * times)[: len(part) * times - rnd.randint(0, len(part) - 1)]
        texts.append(rnd.choice([" ", "\n", " \t "]).join(words))
    block = [f"w{rnd.randint(0, 99)}" for _ in range(500)]
    return texts + [None, "", " \n", "x " * 40_000, " ".join(block * 5), " a b" * 3 + " a", "y" * 70_000, texts[0]]


def test_runs_match_a_search_over_all_stretches(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("Runs", F.lit(1))
    rows = collapse_runs(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        expected = [(0, 40_000, 1)] if len(words) == 40_000 else slow_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        gone = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert row.n_words == len(words)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_longest_run(spark):
    texts = ["p " * 6 + "q r " * 3 + "s t u " * 4 + "v w x " * 4, "nothing here", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    assert (rows[0].n_runs, rows[0].start, rows[0].length, rows[0].period, rows[0].exponent_milli) == (3, 12, 12, 3, 4000)
    assert rows[1].n_runs == 0 and rows[1].start is None
    assert rows[2].n_runs == 0 and rows[2].collapsed_sha256 == rows[2].runs_sha256
    assert run_report(docs.filter("doc_id < 0")).isEmpty()
