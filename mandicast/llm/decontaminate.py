"""Find training documents that contain test items of a benchmark.

The test items are few and form a BM25 inverted index; every passage of every
document is a query against it. Items are grouped in blocks, and each term
knows its largest score in any item and in each block. A passage is dropped
when even the largest scores of its words stay under the threshold, then each
block for which the same holds, and only what is left is scored item by item
(block-max WAND, for some thousands of passages at a time). Scores are shares
of what an item scores against itself, so one threshold suits long and short
items. Hits are then verified word by word: the answer must stand where the question
does.

A large benchmark is indexed in parts, and every passage is a query against each. The
parts share their statistics, so the scores do not depend on how it was split.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandicast.llm.arrays import (
    LOWER,
    WHITE_SPACE,
    pieces,
    prefix_hashes,
    runs,
    span_hashes,
    text_buffers,
    window_hashes,
    with_text_columns,
)
from mandicast.llm.storage import saved

# Each part of the index is built in one process and copied to every worker.
PART_BYTES = 64 << 20
# Answers of up to so many words must be there in full; of longer texts, half the words.
SHORT_WORDS = 3

SEPARATOR = WHITE_SPACE.copy()
SEPARATOR[[ord(c) for c in string.punctuation]] = True
BLOCK_ITEMS = 32
SHINGLE_WORDS = 5
K1, B = 1.2, 0.75

FOUND = (
    "doc_id bigint, item_id bigint, score double, overlap double, "
    "question_overlap double, answer_overlap double"
)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, A to Z in lower case, and where each text's words start.

    White space and ASCII punctuation stand between words.
    """
    starts, ends = runs(~SEPARATOR[data], offsets)
    return span_hashes(prefix_hashes(LOWER[data]), starts, ends), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray) -> tuple[int, np.ndarray]:
    """Hashes of the distinct five-word windows; fewer words are one window."""
    width = min(SHINGLE_WORDS, len(words))
    return width, np.unique(window_hashes(prefix_hashes(words), width))


def expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges ``[start, end)``: the number of the range and each place in it."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]


def passage(places: np.ndarray, n_words: int) -> slice:
    """The stretch of a text, about as long as the item, that holds most of ``places``,
    with some words around it for those next to the last match."""
    if not len(places):
        return slice(0, 0)
    held = np.searchsorted(places, places + n_words) - np.arange(len(places))
    best = int(held.argmax())
    margin = SHINGLE_WORDS + SHORT_WORDS
    return slice(max(0, int(places[best]) - margin), int(places[best + held[best] - 1]) + SHINGLE_WORDS + margin)


@dataclass
class ItemIndex:
    """Postings by term and item, grouped in entries of one term and one block.

    ``n_items``, ``mean_size`` and ``frequency`` (in how many items each of the terms
    here occurs, by hash) are those of the whole benchmark.
    """

    ids: list
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    n_items: int
    mean_size: float
    frequency: np.ndarray

    def __post_init__(self) -> None:
        words = [np.concatenate(parts) for parts in zip(self.questions, self.answers)]
        self.longest = max(map(len, words), default=0)
        self.shingles = [shingles(w) for w in words]
        item = np.repeat(np.arange(len(words)), [len(w) for w in words])
        self.terms, term = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]), return_inverse=True)
        key, tf = np.unique(term * max(1, len(words)) + item, return_counts=True)
        term, self.item = np.divmod(key, max(1, len(words)))
        idf = np.log(1 + (self.n_items - self.frequency + 0.5) / (self.frequency + 0.5))
        size = np.array([len(w) for w in words], float)
        norm = K1 * (1 - B + B * size / max(1.0, self.mean_size))
        impact = idf[term] * tf * (K1 + 1) / (tf + norm[self.item])
        self.impact = impact / np.bincount(self.item, impact, len(words))[self.item]
        self.n_blocks = len(words) // BLOCK_ITEMS + 1
        entry, first = np.unique(term * self.n_blocks + self.item // BLOCK_ITEMS, return_index=True)
        self.postings = np.append(first, len(term))
        entry_term, self.block = np.divmod(entry, self.n_blocks)
        self.entries = np.searchsorted(entry_term, np.arange(len(self.terms) + 1))
        if len(term):
            self.entry_max = np.maximum.reduceat(self.impact, first)
            self.term_max = np.maximum.reduceat(self.entry_max, self.entries[:-1])

    def search(self, words: np.ndarray, bounds: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """``(text, item, score)`` of every pair with a passage scoring ``least``.

        Passages are twice as long as the longest item and overlap by half, so
        a copy of an item lies whole in one of them.
        """
        if not len(self.terms) or not len(words):
            return
        halves = -(-np.diff(bounds) // self.longest)
        base = np.cumsum(halves) - halves
        text = np.repeat(np.arange(len(halves)), np.diff(bounds))
        half = base[text] + (np.arange(len(words)) - bounds[text]) // self.longest
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words)
        term, half = term[known], half[known]
        most = np.bincount(half, self.term_max[term], halves.sum() + 1)
        owner = np.repeat(np.arange(len(halves)), halves)
        most[:-2] += np.where(owner[1:] == owner[:-1], most[1:-1], 0)
        open_ = np.append(most >= least, False)
        # A word belongs to the passage that starts in its half and, unless that
        # half is its text's first, to the one before.
        inner = np.ones(len(open_), bool)
        inner[base[halves > 0]] = False
        before = np.flatnonzero(inner[half])
        passage, term = np.append(half, half[before] - 1), np.append(term, term[before])
        mine = open_[passage]
        passage, term = np.divmod(np.unique(passage[mine] * len(self.terms) + term[mine]), len(self.terms))
        passages, passage = np.unique(passage, return_inverse=True)
        own, entry = expand(self.entries[term], self.entries[term + 1])
        pair = passage[own] * self.n_blocks + self.block[entry]
        alive = np.bincount(pair, self.entry_max[entry])[pair] >= least if len(pair) else pair > 0
        own, entry = own[alive], entry[alive]
        at, posting = expand(self.postings[entry], self.postings[entry + 1])
        pair, which = np.unique(passage[own[at]] * len(self.ids) + self.item[posting], return_inverse=True)
        scores = np.bincount(which, self.impact[posting], len(pair))
        best: dict[tuple[int, int], float] = {}
        for hit in np.flatnonzero(scores >= least):
            p, item = divmod(int(pair[hit]), len(self.ids))
            key = (int(owner[passages[p]]), item)
            best[key] = max(best.get(key, 0.0), float(scores[hit]))
        yield from ((text, item, score) for (text, item), score in best.items())

    def verified(
        self, data: np.ndarray, offsets: np.ndarray, least_score: float, least_overlap: float
    ) -> Iterator[tuple[int, int, float, float, float, float]]:
        """Hits whose words stand in the text in the item's order, with the overlaps."""
        words, bounds = word_hashes(data, offsets)
        for text, item, score in self.search(words, bounds, least_score):
            own = words[bounds[text] : bounds[text + 1]]
            width, wanted = self.shingles[item]
            found = window_hashes(prefix_hashes(own), width)
            overlap = np.isin(wanted, found).mean()
            near = own[passage(np.flatnonzero(np.isin(found, wanted)), len(self.questions[item]) + len(self.answers[item]))]
            parts = [np.isin(p[item], near) for p in (self.questions, self.answers)]
            both = all(np.sum(~part) <= (len(part) // 2 if len(part) > SHORT_WORDS else 0) for part in parts)
            if overlap >= least_overlap and both:
                shares = [float(part.mean()) if len(part) else 1.0 for part in parts]
                yield text, item, score, float(overlap), *shares


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, bounds = word_hashes(*text_buffers(batch.column(1)))
        yield pa.RecordBatch.from_arrays([pa.array(np.diff(bounds))], ["n_words"])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, bounds = word_hashes(*text_buffers(batch.column(1)))
        item = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        pairs = np.unique(np.stack([item.astype(np.uint64), words]), axis=1)
        part = batch.column(0).take(pa.array(pairs[0].astype(np.int64)))
        yield pa.RecordBatch.from_arrays([part, pa.array(pairs[1].view(np.int64))], ["part", "term"])


def build_indexes(items: DataFrame, part_bytes: int = PART_BYTES) -> Iterator[ItemIndex]:
    """Indexes of ``items(item_id, question, answer)``, of about ``part_bytes`` of text each.

    Items without words are left out.
    """
    items = items.select("item_id", "question", "answer", F.concat_ws(" ", "question", "answer").alias("text"))
    items = items.filter(F.translate("text", string.punctuation, " " * len(string.punctuation)).rlike(r"[^\x20\x09-\x0D]"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = size // part_bytes + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)).cast("int"))
    sizes = items.select("part", "text").mapInArrow(_sizes, "n_words bigint").agg(F.count("*"), F.avg("n_words")).first()
    counts = items.select("part", "text").mapInArrow(_terms, "part int, term bigint").groupBy("part", "term").count()
    counts = counts.withColumn("count", F.sum("count").over(Window.partitionBy("term")))
    counts = saved(counts, "benchmark-terms")
    for part in range(n_parts):
        table = items.filter(F.col("part") == part).orderBy("item_id", "question").toArrow()
        if not table.num_rows:
            continue
        texts = []
        for name in ("question", "answer"):
            words, bounds = word_hashes(*text_buffers(table[name]))
            texts.append(np.split(words, bounds[1:-1]))
        known = counts.filter(F.col("part") == part).toArrow()
        order = np.argsort(known["term"].to_numpy().view(np.uint64))
        frequency = known["count"].to_numpy()[order]
        yield ItemIndex(table["item_id"].to_pylist(), *texts, sizes[0], sizes[1], frequency)


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """``benchmark(item_id, text)`` with the last sentence of each text as answer."""
    last = F.regexp_extract("text", r"(?s)[.?!]\s+(\S(?:(?![.?!]\s+\S).)*)$", 1)
    question = F.expr("left(text, char_length(text) - char_length(answer))")
    return benchmark.withColumn("answer", last).withColumn("question", question)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    least_score: float = 0.6,
    least_overlap: float = 0.8,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """One row for each document and test item that it contains.

    ``overlap`` is the share of the item's distinct five-word shingles found in
    the document, and must reach ``least_overlap``. Where most of them stand, at least
    half the words of both question and answer must be too, and all of a text of up to
    three words. Null and empty texts contain nothing, repeated rows are reported
    again, a null ``doc_id`` stays null.
    """
    names = [field.split()[0] for field in FOUND.split(", ")]

    def leaks(index: ItemIndex) -> DataFrame:
        def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, offsets in pieces(batch, "text"):
                    hits = list(index.verified(data, offsets, least_score, least_overlap))
                    if hits:
                        text, item, *numbers = zip(*hits)
                        ids = [rows.column(0).take(pa.array(text)), pa.array([index.ids[i] for i in item], pa.int64())]
                        yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, numbers)], names)

        return docs.select("doc_id", "text").mapInArrow(over, FOUND)

    found = [leaks(index) for index in build_indexes(items, part_bytes)]
    if not found:
        return docs.sparkSession.createDataFrame([], FOUND)
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    least_score: float = 0.6,
    least_overlap: float = 0.8,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``docs`` without those that :func:`find_leaks` reports, other rows unchanged."""

    def without(docs: DataFrame, index: ItemIndex) -> DataFrame:
        def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> dict[str, np.ndarray]:
            leaked = np.zeros(rows.num_rows, bool)
            leaked[[hit[0] for hit in index.verified(data, offsets, least_score, least_overlap)]] = True
            return {"_leaked": leaked}

        return with_text_columns(docs, {"_leaked": "boolean"}, compute).filter("not _leaked").drop("_leaked")

    return reduce(without, build_indexes(items, part_bytes), docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(docs, question_and_answer(benchmark))
