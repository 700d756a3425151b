"""Near copies, languages, leaks, archives, shuffling and tool calls, on rows made up here."""

import gzip
import pathlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mandicast.llm import decontaminate, language, near_dup, shuffle, warc
from mandicast.llm.arrays import text_buffers
from mandicast.llm.components import connected
from mandicast.llm.tool_calls import link_tool_calls, steps


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 40)], "a long, b long")
    found = dict(map(tuple, connected(links).collect()))
    assert found == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40}


def test_near_copies_match_brute_force(spark):
    rnd = random.Random(4)
    bases = [[f"w{rnd.randint(0, 400)}" for _ in range(60)] for _ in range(4)]
    texts = []
    for _ in range(90):
        words = list(rnd.choice(bases))
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(60)] = f"x{rnd.randint(0, 9)}"
        texts.append(" ".join(words).upper() if rnd.random() < 0.2 else " ".join(words))
    texts += [None, "", "two words", "Two words", texts[0]]
    rows = {r.doc_id: r for r in near_dup.near_duplicates(table(spark, texts), words=4).collect()}
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for _ in range(8):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_language_is_recognised_in_held_out_texts(spark):
    rnd = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi ", "tu "], "bb": ["sch", "ver", "en ", "ung "]}
    rows = [(rnd.choice("ab") * 2,) for _ in range(120)]
    rows = [(i, lang, "".join(rnd.choice(parts[lang]) for _ in range(120))) for i, (lang,) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.train(docs.filter("doc_id < 80"))
    guessed = language.identify(docs.filter("doc_id >= 80").withColumn("score", F.lit("clash")), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in guessed]) > 0.95
    assert all(0 <= r.score <= 1 for r in guessed)
    odd = language.identify(table(spark, [None, "", "123 !"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    nothing = language.train(docs.filter("doc_id < 0"))
    assert {r.lang_pred for r in language.identify(docs.limit(3), nothing).collect()} == {"und"}


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language.LanguageModel, "fit", lambda self, data, offsets, labels: learned.append(bytes(data)))
    texts = [f"text {i} " for i in range(6)]
    docs = spark.createDataFrame([("aa", t) for t in texts for _ in range(20)], "lang string, text string")
    language.train(docs, sample_texts=5)
    language.train(docs, sample_texts=10)
    assert [len(x) for x in learned] == [5 * 7, 6 * 7] and learned[1] == "".join(texts).encode()


def test_leaks_are_found_and_clean_documents_left(spark):
    rnd = random.Random(6)
    words = lambda n: " ".join(f"w{rnd.randint(0, 300)}" for _ in range(n))
    items = [f"{words(15)}. {words(n)}." for n in (1, 8, 12)]
    texts = [f"{words(500)} {items[0].upper()} {words(90)}", items[2], words(700), None, "", items[1][: len(items[1]) // 2]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    questions = decontaminate.question_and_answer(benchmark)
    docs = table(spark, texts)
    found = decontaminate.find_leaks(docs, questions).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(0, 0), (1, 2)]
    kept = decontaminate.drop_contaminated(docs, questions)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert decontaminate.find_leaks(docs, questions.limit(0)).isEmpty()


def test_argument_types(spark):
    # Calls made up for the test.
    calls = [(1, str(i), "t", text, None) for i, text in enumerate(['{"n": 1.0}', '{"n": 1.5}', '{"n": 3, "d": 5}', '{"n": "1"}', '{"n": 2e3}'])]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, needs array<string>")
    results = calls.select("conv_id", "call_id", F.lit("ok").alias("content"))
    params = "name string, params array<struct<name:string,type:string,required:boolean>>"
    tools = spark.createDataFrame([("t", [("n", "integer", True)])], params)
    rows = {r.call_id: r.problems for r in link_tool_calls(calls, results, tools).collect()}
    assert rows == {"0": [], "1": ["wrong type of n"], "2": ["unexpected d"], "3": ["wrong type of n"], "4": []}
    tools = spark.createDataFrame([("t", [("n", "integer", True), ("d", "date-time", False)])], params)
    rows = {r.call_id: r.problems for r in link_tool_calls(calls, results, tools).collect()}
    assert rows["2"] == ["unknown type for d"]


def test_short_answers_must_stand_with_their_question(spark):
    rnd = random.Random(9)
    words = lambda n: " ".join(f"w{rnd.randint(0, 3000)}" for _ in range(n))
    question = words(30)
    items = spark.createDataFrame([(1, question, "Paris.")], "item_id long, question string, answer string")
    texts = [f"{words(200)} {question} paris, {words(200)}", f"{words(200)} {question} Rome. {words(200)}",
             f"Paris. {words(300)} {question} Rome. {words(300)} Paris.", f"{question} Paris"]
    found = decontaminate.find_leaks(table(spark, texts), items).collect()
    assert sorted((r.doc_id, r.answer_overlap) for r in found) == [(0, 1.0), (3, 1.0)]


@pytest.mark.parametrize("part_bytes", [decontaminate.PART_BYTES, 700])
def test_search_matches_scores_of_all_items(spark, part_bytes):
    """Every passage is scored against every item, with BM25 over the whole benchmark."""
    rnd = random.Random(10)
    word = lambda: f"w{min(rnd.randint(0, 60), rnd.randint(0, 60))}"
    items = [[word() for _ in range(rnd.randint(4, 14))] for _ in range(90)]
    texts = [[word() for _ in range(rnd.randint(0, 60))] for _ in range(25)]
    for text in texts[:12]:
        text[5:5] = rnd.choice(items)
    rows = [(i, " ".join(words), "") for i, words in enumerate(items)]
    table = spark.createDataFrame(rows, "item_id long, question string, answer string")
    df = {w: sum(w in item for item in items) for item in items for w in item}
    mean = np.mean([len(item) for item in items])

    def impacts(item):
        norm = decontaminate.K1 * (1 - decontaminate.B + decontaminate.B * len(item) / mean)
        scores = {w: np.log(1 + (90 - df[w] + 0.5) / (df[w] + 0.5)) * item.count(w) * 2.2 / (item.count(w) + norm) for w in item}
        return {w: s / sum(scores.values()) for w, s in scores.items()}

    data, offsets = text_buffers(pa.array([" ".join(text) for text in texts]))
    found, indexes = {}, list(decontaminate.build_indexes(table, part_bytes))
    assert (len(indexes) > 1) == (part_bytes == 700)
    for index in indexes:
        for text, item, score in index.search(*decontaminate.word_hashes(data, offsets), 0.7):
            found[text, index.ids[item], index.longest] = score
    expected = {}
    for index in indexes:
        for i, text in enumerate(texts):
            starts = range(0, max(1, len(text) - index.longest), index.longest) if text else ()
            for item in index.ids:
                own = impacts(items[item])
                best = max((sum(own.get(w, 0) for w in set(text[s : s + 2 * index.longest])) for s in starts), default=0)
                if best >= 0.7:
                    expected[i, item, index.longest] = best
    assert found.keys() == expected.keys() and len(found) > 10
    assert all(found[key] == pytest.approx(expected[key]) for key in found)


def test_long_pages_are_archived_in_segments(spark, scratch, monkeypatch):
    folders = []
    monkeypatch.setattr(warc, "new_folder", lambda df, name: folders.append(f"{scratch}/{name}") or folders[-1])
    rows = [(1, "http://a/1", "<p>long</p>" * 5000), (2, "http://a/2", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: r.payload_bytes for r in warc.archived_pages(spark, scratch).collect()}
    assert found == {1: 55_000, 2: 5}
    archives = b"".join(gzip.decompress(f.read_bytes()) for f in pathlib.Path(folders[0]).glob("*.gz"))
    assert archives.count(b"WARC-Type: continuation") == 3


def test_archives_round_trip_in_segments(spark, scratch):
    html = ["<p>é</p>" * 200, None, "", "<p>é</p>" * 200, "WARC/1.1\r\n\r\n" * 40, "short"]
    rows = [(i, None if i == 5 else f"http://a/{i}\r\n", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc", segment_bytes=100)
    read = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert all(r.complete for r in read.values()) and len(read) == 6
    for i in (0, 1, 4, 5):
        assert bytes(read[f"<urn:page:{i}>"].payload).decode() == (html[i] or "")
    assert read["<urn:page:3>"].refers_to == "<urn:page:0>"
    assert read["<urn:page:2>"].refers_to == "<urn:page:1>"


def test_damaged_payload_of_the_same_length_is_noticed(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a/1", "first page"), (2, "http://a/2", "other page")], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch}/warc")
    # Damaged on purpose for the test.
    for n, file in enumerate(pathlib.Path(f"{scratch}/warc").glob("*.gz")):
        damaged = gzip.decompress(file.read_bytes()).replace(b"first page", b"fxrst page")
        pathlib.Path(f"{scratch}/damaged-{n}.gz").write_bytes(gzip.compress(damaged))
    read = {r.record_id: r.payload for r in warc.read_archives(spark, f"{scratch}/damaged-*.gz").collect()}
    assert read == {"<urn:page:1>": None, "<urn:page:2>": b"other page"}


def test_missing_segments_are_noticed(spark):
    columns = "record_id string, type string, uri string, digest string, refers_to string, segment int, origin string, total_length long, content binary"
    segment = lambda n, total: (f"r{n}", "response", None, None, None, n, "r1", total, b"ab")
    for rows, complete in (([1, 2, 3], True), ([1, 3], False), ([1, 2], False)):
        records = spark.createDataFrame([segment(n, 6 if n == 3 else None) for n in rows], columns)
        assert warc.reassemble(records).first().complete is complete


def test_broken_chunks_give_no_payload():
    assert warc.unchunked(warc.chunked(b"abc" * 9, 5)) == b"abc" * 9
    assert warc.unchunked(b"5\r\nabc") is None and warc.unchunked(b"zz\r\n") is None


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 50])
def test_shards_are_even_and_shuffled(spark, bucket_bytes):
    docs = table(spark, [None, ""] + [f"text {i}" for i in range(99)]).withColumn("slot", F.lit("clash"))
    rows = shuffle.shuffled_shards(docs, 4, seed=3, bucket_bytes=bucket_bytes).collect()
    places = sorted((r.shard, r.slot, r.doc_id) for r in rows)
    assert sorted(p[2] for p in places) == list(range(101)) != [p[2] for p in places]
    for shard in range(4):
        slots = [p[1] for p in places if p[0] == shard]
        assert slots == list(range(len(slots))) and len(slots) in (25, 26)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Calls made up for the test.
    calls = spark.createDataFrame(
        [
            (1, "a", "t", '{"b": 2, "a": {"z": 1, "y": [1, 2]}}', None),
            (1, "b", "t", '{"a": {}}', ["a"]),
            (1, "c", "t", '{"b": "s", "q": 1}', ["b", "a"]),
            (1, "d", "u", "no json", ["e"]),
            (1, "e", "t", None, ["d", "zz"]),
        ],
        "conv_id long, call_id string, name string, arguments string, needs array<string>",
    )
    results = spark.createDataFrame([(1, x, "ok") for x in "abcd"] + [(1, "d", "other")], "conv_id long, call_id string, content string")
    params = [("b", "number", True), ("a", "object", False)]
    tools = spark.createDataFrame([("t", params)], "name string, params array<struct<name:string,type:string,required:boolean>>")
    rows = {r.call_id: r for r in link_tool_calls(calls, results, tools).collect()}
    assert [rows[x].step for x in "abcde"] == [0, 1, 2, None, None]
    assert rows["a"].record == '{"arguments":{"a":{"y":[1,2],"z":1},"b":2},"id":"a","name":"t","result":"ok"}'
    assert [rows[x].problems for x in "abc"] == [[], ["missing b"], ["wrong type of b", "unexpected q"]]
    assert rows["d"].problems == ["unknown tool", "results differ", "cannot be ordered"]
    assert "needs an unknown call" in rows["e"].problems and "no result" in rows["e"].problems


def test_arguments_are_checked_inside_objects_and_arrays(spark):
    # Calls made up for the test.
    arguments = {
        '{"place": {"city": "Pune"}, "days": [1, 2.0], "unit": "kg"}': [],
        '{"place": {"city": 5, "zip": 1}, "days": [1, "x"]}': ["wrong type of place/city", "wrong type of days/*", "unexpected place/zip"],
        '{"place": {}, "days": [], "unit": "lb"}': ["missing place/city", "missing days/*", "value not allowed for unit"],
        '{"place": "Pune", "free": {"any": [1]}, "spots": [{"x": 1}, {"y": 2}]}': [
            "missing spots/*/x", "wrong type of place", "unexpected spots/*/y"],
        '{"days": null}': ["missing place", "wrong type of days"],
    }
    params = [("place", "object", True, None), ("place/city", "string", True, None), ("days", "array", False, None),
              ("days/*", "integer", True, None), ("unit", "string", False, ["kg", "t"]), ("free", "object", False, None),
              ("spots", "array", False, None), ("spots/*", "object", False, None), ("spots/*/x", "integer", True, None)]
    fields = "struct<name:string,type:string,required:boolean,allowed:array<string>>"
    tools = spark.createDataFrame([("t", params)], f"name string, params array<{fields}>")
    calls = [(1, str(i), "t", text, None) for i, text in enumerate(arguments)]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, needs array<string>")
    results = calls.selectExpr("conv_id", "call_id", "'ok' as content")
    rows = {int(r.call_id): r.problems for r in link_tool_calls(calls, results, tools).collect()}
    assert [rows[i] for i in range(len(arguments))] == list(arguments.values())


def test_steps_match_longest_paths(spark):
    # Calls made up for the test, some in circles.
    rnd = random.Random(12)
    rows = []
    for chat in range(30):
        for i in range(12):
            pool = range(12) if rnd.random() < 0.05 else range(i)
            rows.append((chat, str(i), [str(rnd.choice(pool)) for _ in range(rnd.randint(0, 3)) if len(pool)]))
    found = {}
    for _ in range(13):
        for chat, call, needs in rows:
            if all((chat, n) in found for n in needs):
                found[chat, call] = 1 + max((found[chat, n] for n in needs), default=-1)
    table = spark.createDataFrame(rows, "conv_id long, call_id string, needs array<string>")
    assert {(r.conv_id, r.call_id): r.step for r in steps(table).collect()} == found
    assert steps(table.limit(0)).count() == 0
