"""Quality rule: reject texts that mostly repeat themselves.

A suffix array over the words of a text puts equal beginnings side by side.
Where neighbours share at least ``min_words`` words they form a longest-common-
prefix interval, and the shared beginning is a maximal repeated passage. The
union of all such passages gives the share of the text that is said more than
once; the longest of them shows whole paragraphs pasted twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.llm.arrays import (
    WHITE_SPACE,
    counts_within,
    mix,
    prefix_hashes,
    runs,
    span_hashes,
    window_hashes,
    with_text_columns,
)
from mandicast.llm.suffixes import suffix_order

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

FIELDS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "longest_repeat": "bigint",
}


def shared_lengths(
    state: np.ndarray, left: np.ndarray, right: np.ndarray, left_end: np.ndarray, right_end: np.ndarray
) -> np.ndarray:
    """Longest common prefix of each pair of suffixes, by halving steps over hashes."""
    shared = np.zeros(len(left), np.int64)
    limit = np.minimum(left_end - left, right_end - right)
    step = 1 << int(limit.max(initial=0)).bit_length()
    while step:
        open_ = np.flatnonzero(shared + step <= limit)
        a, b = left[open_] + shared[open_], right[open_] + shared[open_]
        same = span_hashes(state, a, a + step) == span_hashes(state, b, b + step)
        shared[open_[same]] += step
        step >>= 1
    return shared


def _by_words(
    symbols: np.ndarray, words: np.ndarray, text: np.ndarray, end: np.ndarray, width: int
) -> np.ndarray:
    """``symbols`` of ``width`` words each, renumbered in the order of their single words.

    Suffixes then stand next to those they share most words with, not only most
    whole symbols. Only symbols that occur again, and those right after them,
    decide an order; the others just stay apart.
    """
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    alike = symbols[by_symbol[1:]] == symbols[by_symbol[:-1]]
    used = np.zeros(n + width, bool)
    again = np.concatenate([by_symbol[1:][alike], by_symbol[:-1][alike]])
    used[again] = used[again + width] = True
    near = np.flatnonzero(used[:n])
    keys = []
    for k in reversed(range(width)):
        at = near + k
        keys.append(np.where(at < end[near], words[np.minimum(at, n - 1)], np.uint64(0)))
    near = near[np.lexsort([*keys, text[near]])]
    new = np.ones(len(near), np.int64)
    new[1:] = symbols[near[1:]] != symbols[near[:-1]]
    result = np.arange(n, 2 * n)
    result[near] = np.cumsum(new) - 1
    return result


def repeated_words(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words inside repeated passages, and the longest passage.

    ``words`` holds a hash for each word and ``bounds`` where each text's
    words start. A passage counts when at least ``min_words`` words stand
    twice in the same text; its first occurrence counts too, and occurrences
    may overlap.
    """
    n, n_texts = len(words), len(bounds) - 1
    text = np.repeat(np.arange(n_texts), np.diff(bounds))
    end = np.repeat(bounds[1:], np.diff(bounds))
    state = prefix_hashes(words)
    # A suffix starts with the hash of its first min_words words and its text;
    # suffixes too short for a passage get a value of their own.
    symbols = mix(np.arange(n, dtype=np.uint64) + np.uint64(1 << 62))
    windows = window_hashes(state, min_words)
    whole = np.flatnonzero(np.arange(len(windows)) + min_words <= end[: len(windows)])
    symbols[whole] = mix(windows[whole] ^ mix(text[whole].astype(np.uint64)))
    order, _ = suffix_order(_by_words(symbols, words, text, end, min_words), min_words)
    alike = np.flatnonzero(symbols[order[1:]] == symbols[order[:-1]])
    a, b = order[alike], order[alike + 1]
    lengths = shared_lengths(state, a, b, end[a], end[b])
    # The deepest interval a suffix belongs to is the one it shares with its
    # closer neighbour; shallower intervals cover no more words.
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, lengths)
    np.maximum.at(longest, b, lengths)
    starts = np.flatnonzero(longest)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    covered = counts_within(np.cumsum(change[:-1]) > 0, bounds)
    most = np.zeros(n_texts, np.int64)
    np.maximum.at(most, text[starts], longest[starts])
    return covered, most


def _profile(min_words: int):
    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        in_word = ~WHITE_SPACE[data]
        starts, ends = runs(in_word, offsets)
        bounds = np.searchsorted(starts, offsets)
        state = prefix_hashes(data)
        covered, most = repeated_words(span_hashes(state, starts, ends), bounds, min_words)
        # Lines, and among them those that hold a word and equal an earlier one.
        line_starts, line_ends = runs(data != 0x0A, offsets)
        filled = counts_within(in_word, np.append(line_starts, len(data))) > 0
        line_starts, line_ends = line_starts[filled], line_ends[filled]
        text = np.searchsorted(offsets, line_starts, "right") - 1
        keys = mix(span_hashes(state, line_starts, line_ends) ^ mix(text.astype(np.uint64)))
        _, first = np.unique(keys, return_index=True)
        again = np.ones(len(keys), bool)
        again[first] = False
        return {
            "n_words": np.diff(bounds),
            "word_chars": counts_within(in_word & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": counts_within(SYMBOLS[data], offsets),
            "n_dup_lines": np.bincount(text[again], minlength=len(offsets) - 1),
            "n_repeat_words": covered,
            "longest_repeat": most,
        }

    return compute


def repetition_rule(
    docs: DataFrame,
    min_words: int = 8,
    fewest_words: int = 20,
    max_repeated_percent: int = 30,
    max_longest_percent: int = 25,
    longest_from: int = 50,
) -> DataFrame:
    """``docs`` with counts of repeated text and the verdict ``kept``.

    ``base_failed`` marks texts of under ``fewest_words`` words and texts with
    over ``max_repeated_percent`` of their words in repeated passages. Beyond
    that, a text is rejected when one repeated passage has at least
    ``longest_from`` words and makes up over ``max_longest_percent`` of it.
    A null or empty text has no words and fails. Rows are judged one by one,
    so repeated rows get equal verdicts and an empty table stays empty; input
    columns named like a result are replaced.
    """
    counted = with_text_columns(docs, FIELDS, _profile(min_words))
    words = F.col("n_words")
    failed = (words < fewest_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * words)
    pasted = (F.col("longest_repeat") >= longest_from) & (
        100 * F.col("longest_repeat") > max_longest_percent * words
    )
    return counted.withColumns({"base_failed": failed, "kept": ~failed & ~pasted})


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repetition counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return repetition_rule(docs).drop("text")
