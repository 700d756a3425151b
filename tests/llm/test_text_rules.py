"""Repetition, shared lines, repeated passages and packing, on texts made up here."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mandicast.llm import line_dedup, packing, perfect_hash, repeated_spans, repetition, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "A line that several documents hold"


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_suffix_order_is_the_sorted_order():
    rnd = random.Random(1)
    for _ in range(100):
        text = [rnd.randint(0, 2) for _ in range(rnd.randint(0, 40))]
        order, _ = suffixes.suffix_order(np.array(text, np.int64))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_perfect_hash_gives_every_key_its_own_slot():
    rng = np.random.default_rng(1)
    one, two = rng.integers(0, 50, 900, np.uint64), np.arange(900, dtype=np.uint64)
    levels = perfect_hash.build(one, two)
    assert sorted(perfect_hash.slots(levels, one, two)) == list(range(900))
    assert perfect_hash.slots([], one[:2], two[:2]).tolist() == [-1, -1]


def test_repetition_counts_match_brute_force(spark):
    rnd = random.Random(2)
    phrases = [" ".join(rnd.choice("ab c# dé f".split()) for _ in range(rnd.randint(1, 12))) for _ in range(6)]
    texts = [rnd.choice("\n ").join(rnd.choice(phrases) for _ in range(rnd.randint(1, 9))) for _ in range(60)]
    texts += [None, "", " \n ", "x" * 50_000, "one two " * 3000]
    docs = table(spark, texts).withColumn("N_Words", F.lit("clash"))
    for row in repetition.repetition_rule(docs).collect():
        words = WORD.findall(row.text or "")
        seen = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (row.text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert row.n_symbols == (row.text or "").count("#")
        assert not (row.kept and row.base_failed)


def test_longest_repeat_among_several_occurrences():
    rnd = random.Random(7)
    for _ in range(300):
        texts = []
        for _ in range(3):
            passage = [rnd.randint(1, 3) for _ in range(30)]
            parts = [passage[: rnd.randint(4, 30)] + [rnd.randint(4, 9)] for _ in range(rnd.randint(0, 5))]
            texts.append([word for part in parts for word in part])
        bounds = np.cumsum([0, *map(len, texts)])
        words = np.array([w * 0x9E3779B97F4A7C15 % 2**64 for t in texts for w in t], np.uint64)
        _, found = repetition.repeated_words(words, bounds, 8)
        for text, longest in zip(texts, found):
            spans = lambda n: [tuple(text[i : i + n]) for i in range(len(text) - n + 1)]
            assert longest == max((n for n in range(8, len(text)) if len(set(spans(n))) < len(spans(n))), default=0)


def test_long_pasted_passage_is_rejected(spark):
    words = [f"w{i}" for i in range(400)]
    pasted = words + words[:60]
    row = repetition.repetition_rule(table(spark, [" ".join(pasted)]), max_longest_percent=10).first()
    assert row.longest_repeat == 60 and not row.base_failed and not row.kept


def test_shared_lines_stay_in_the_last_document(spark):
    texts = [f"{LINE}\nown {i}" for i in range(4)] + [f"  {LINE.upper()}\t\n{LINE}", None, "", "short\nshort", f"x\n{LINE}\ny"]
    docs = table(spark, texts).withColumn("n_lines", F.lit(0))
    rows = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert [rows[i].text for i in range(9)] == ["own 0", "own 1", "own 2", "own 3", "", "", "", "short\nshort", texts[8]]
    assert [rows[i].n_dropped for i in range(9)] == [1, 1, 1, 1, 2, 0, 0, 0, 0]
    assert rows[5].n_lines == 1


def test_hot_lines_are_looked_up_in_copies_of_their_shard(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 5)
    docs = table(spark, [f"{LINE}\n{LINE} {i % 7}" for i in range(60)])
    kept = line_dedup.drop_shared_lines(docs).filter("text != ''")
    assert kept.agg(F.sum(F.size(F.split("text", "\n")))).first()[0] == 8


@pytest.mark.parametrize("lookups", [line_dedup.LOOKUPS, 40])
def test_shared_lines_match_brute_force(spark, monkeypatch, lookups):
    monkeypatch.setattr(line_dedup, "LOOKUPS", lookups)
    rnd = random.Random(12)
    lines = [f"shared line of some length {i % 40}" for i in range(80)] + ["short", "", "  "]
    texts = ["\n".join(rnd.choice([rnd.choice(lines), rnd.choice(lines).upper() + " ", f"a line of its own {rnd.random()}"])
                       for _ in range(rnd.randint(1, 9))) for _ in range(120)]
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    holders = collections.defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != i
    docs = table(spark, texts).withColumns({"_drop": F.lit(1), "_id": F.col("doc_id")})
    for row in line_dedup.drop_shared_lines(docs).collect():
        own = texts[row.doc_id].split("\n")
        assert row.text == "\n".join(line for line in own if not gone(row.doc_id, line))
        assert (row.n_lines, row.n_dropped) == (len(own), sum(gone(row.doc_id, line) for line in own))
        assert (row["_drop"], row["_id"]) == (1, row.doc_id)


def test_empty_tables_stay_empty(spark):
    none = table(spark, ["x"]).filter("doc_id < 0")
    assert repetition.repetition_rule(none).isEmpty()
    assert line_dedup.drop_shared_lines(none).isEmpty()
    assert repeated_spans.remove_repeats(none).isEmpty()


@pytest.mark.parametrize("sorted_phrases", [10_000, 1])
def test_repeated_passages_match_brute_force(spark, sorted_phrases):
    rnd, length = random.Random(3), 40
    parts = ["".join(rnd.choice("abé ") for _ in range(rnd.randint(5, 90))) for _ in range(12)]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 5))) for _ in range(25)]
    texts += [None, "", "z" * 300, texts[0]]
    count = collections.Counter()
    data = [(t or "").encode() for t in texts]
    for b in data:
        count.update(b[i : i + length] for i in range(len(b) - length + 1))
    clashing = ["n_spans", "key", "_key", "_k", "_spans"]
    docs = table(spark, texts).withColumns({c: F.lit(5) for c in clashing})
    for row in repeated_spans.remove_repeats(docs, length, sorted_phrases).collect():
        assert (row.key, row._key, row._k, row._spans) == (5, 5, 5, 5)
        b = data[row.doc_id]
        gone = {j for i in range(len(b) - length + 1) if count[b[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(row.kept) == bytes(x for i, x in enumerate(b) if i not in gone)
        assert (row.n_removed, row.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    texts = ["It's  a test\n\n of 12 spaces ", None, "", "né " * 3000, "word " * 90, "word " * 90]
    texts += ["one  <|endoftext|>  two<|endoftext|><|endoftext|>\n", "<|endoftext|>"]
    ranks = packing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(table(spark, texts).coalesce(1), ranks, capacity=64).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    sizes = []
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        sizes.append(sum(n for _, n in placed))
    assert max(sizes) <= 64 and sum(sizes) > 0.95 * 64 * (len(sizes) - 1)


def test_digest_is_of_the_kept_text(spark, scratch):
    table(spark, ["a\nb", None]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r.kept_sha256 for r in line_dedup.line_dedup_report(spark, scratch).collect()}
    assert rows == {0: hashlib.sha256(b"a\nb").hexdigest(), 1: hashlib.sha256(b"").hexdigest()}
