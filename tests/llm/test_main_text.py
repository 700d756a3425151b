"""Main texts of web pages that are made up here or by the library."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mandicast.llm import main_text
from mandicast.llm.page_samples import made_up_page

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">Topics</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to improve this site for all of its readers.</p></div>
<article><h1>Rain &amp; wind</h1><p>It rained   all day in the <a href="/x">valley</a>,\n and the river rose.<br>It fell later.
<p>Nobody was hurt.<div class="ad">Buy a boat today, before all of them are gone.</div></article>
<div class="comments"><div class="comment"><p>I saw it too, and it was a terrible day for us.</p></div></div>
<footer>&copy; 2020 The Valley News</footer>"""


@pytest.fixture(scope="module")
def weights():
    rnd = random.Random(1)
    return main_text.fit([made_up_page(rnd) for _ in range(300)])


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(2)
    page = main_text.PageTree("<div><p>a b</p><ul><li>c</ul></div><nav>d</nav>")
    forest = main_text.Forest.of([page, page])
    weights = main_text.Weights(rng.normal(size=main_text.N_FEATURES), rng.normal(size=(main_text.TEXT + 1, 2, 2)))
    n = len(page.parents)
    chance, total = np.zeros(n), 0.0
    for labels in itertools.product((0, 1), repeat=n):
        score = (forest.features[:n] @ weights.node) @ labels
        score += sum(weights.pair[page.kinds[i], labels[page.parents[i]], labels[i]] for i in range(1, n))
        total += np.exp(score)
        chance += np.exp(score) * np.array(labels)
    assert np.allclose(forest.marginals(weights)[0], np.tile(chance / total, 2))


def test_held_out_pages_of_other_designs(weights):
    rnd = random.Random(99)
    pages = [made_up_page(rnd) for _ in range(200)]
    right = 0
    for page, found in zip(pages, main_text.main_texts(pages, weights)):
        tree = main_text.PageTree(page)
        marked = main_text.labels(tree)
        right += found == "\n".join(text for node, (text, _) in tree.texts.items() if marked[node])
    assert right >= 190


def test_rows_and_odd_pages(spark, weights):
    pages = [PAGE, PAGE, None, "", "<", "<div>" * 3000, "<!-- open", PAGE.replace("Nobody", "No&nbsp;body ever " * 20_000)]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("N_Chars", F.lit(""))
    rows = {r.page_id: r for r in main_text.extract_main_text(table, weights).collect()}
    text = "Rain & wind\nIt rained all day in the valley, and the river rose. It fell later.\nNobody was hurt."
    assert rows[0].text == rows[1].text == text and rows[0].n_chars == len(text)
    assert [rows[i].text for i in (2, 3, 5, 6)] == [""] * 4
    assert rows[7].n_chars > 200_000
    assert main_text.extract_main_text(table.filter("page_id < 0"), weights).isEmpty()


def test_training_on_pages_that_mark_their_article(spark):
    pages = spark.createDataFrame([(PAGE,), (None,), ("<p>none",)], "html string")
    learned = main_text.train(pages, n_made_up=150)
    assert main_text.main_texts([PAGE], learned)[0].startswith("Rain & wind\n")
