"""Find passages that say the same words over and over, and keep one period of each.

A run is a stretch of words with a short period: "buy now buy now buy now buy
now" has period 2. The words of a text are compressed with Re-Pair: pairs of
neighbours that recur become new symbols until each stretch is one symbol. Any
run crosses the middle of the smallest symbol that covers it, so it is enough to
look for runs across the middle of each distinct symbol, once, and to carry what
is found to every place where the symbol stands. A part of a longer run is found
too; the longest stretches are what remains.

Few words can lie in a run at all: the five words from there on must stand in the
text again, at no more than a quarter of the stretch's length. Only stretches
where that holds are compressed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandicast.llm.arrays import (
    WHITE_SPACE,
    counts_within,
    mix,
    prefix_hashes,
    runs,
    span_hashes,
    to_texts,
    window_hashes,
    with_text_columns,
)

FEWEST_WORDS = 6
FEWEST_PERIODS = 4
WINDOW = 5

FIELDS = {
    "n_words": "bigint",
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
    "collapsed": "string",
}


def agreeing(state: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, forwards (``step`` 1) or backwards (-1)."""
    shared = np.zeros(len(a), np.int64)
    width = 1 << int(limit.max(initial=0)).bit_length()
    while width:
        open_ = np.flatnonzero(shared + width <= limit)
        x, y = a[open_] + step * shared[open_], b[open_] + step * shared[open_]
        if step < 0:
            x, y = x - width, y - width
        same = span_hashes(state, x, x + width) == span_hashes(state, y, y + width)
        shared[open_[same]] += width
        width >>= 1
    return shared


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes: the group of each member, and its place there."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def middle_runs(
    words: np.ndarray, state: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs within ``[low, high)`` across ``middle``: symbol, start, end and period.

    A run has four periods or more, so two of them stand side by side on the left
    or on the right of the middle.
    """
    found = []
    for side, room in ((1, high - middle), (-1, middle - low)):
        owner, period = spread(np.minimum(room // 2, (high - low) // FEWEST_PERIODS))
        period += 1
        # The words from a on and those from b on are one period apart.
        b = middle[owner] + (period if side > 0 else 0)
        near = words[b - period] == words[b] if side > 0 else words[b - period - 1] == words[b - 1]
        owner, period, b = owner[near], period[near], b[near]
        a = b - period
        after = agreeing(state, a, b, high[owner] - b, 1)
        before = agreeing(state, a, b, a - low[owner], -1)
        found.append((owner, a - before, b + after, period))
    owner, start, end, period = map(np.concatenate, zip(*found))
    whole = end - start >= np.maximum(FEWEST_WORDS, FEWEST_PERIODS * period)
    owner, start, end, period = owner[whole], start[whole], end[whole], period[whole]
    # A run also repeats at every multiple of its period; the smallest counts.
    order = np.lexsort([period, end, start, owner])
    owner, start, end, period = owner[order], start[order], end[order], period[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return owner[new], start[new], end[new], period[new]


def chosen_pairs(symbols: np.ndarray, stretch: np.ndarray, n_symbols: int) -> np.ndarray:
    """Where a pair of neighbours is replaced in this round of Re-Pair.

    Pairs that recur go first, the most frequent ones before the pairs that
    overlap them. Once none recurs, every other pair is joined.
    """
    key = symbols[:-1] * n_symbols + symbols[1:]
    inside = np.flatnonzero(stretch[:-1] == stretch[1:])
    _, kind, count = np.unique(key[inside], return_inverse=True, return_counts=True)
    weight = np.zeros(len(symbols) + 1, np.uint64)
    if count.max(initial=0) > 1:
        # Equally frequent pairs are ranked at random, so many are replaced at once.
        rank = np.minimum(count, 1 << 23).astype(np.uint64) << np.uint64(40)
        rank |= mix(np.arange(len(count), dtype=np.uint64)) >> np.uint64(24)
        weight[inside + 1] = np.where(count > 1, rank, np.uint64(0))[kind]
    else:
        weight[inside + 1] = 1
    first = np.flatnonzero(weight[1:] != weight[:-1]) + 1
    last = np.append(first[1:], len(weight))
    level = weight[first]
    top = (level > 0) & (level > weight[first - 1]) & (level > np.append(weight, np.uint64(0))[last])
    group, place = spread((last - first)[top])
    return first[top][group[place % 2 == 0]] + place[place % 2 == 0] - 1


def grammar_runs(words: np.ndarray, state: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Runs within the stretches ``[start, end)``, parts of longer ones included."""
    stretch, place = spread(ends - starts)
    position = starts[stretch] + place
    symbols = np.unique(words[position], return_inverse=True)[1].astype(np.int64)
    size, n_symbols = np.ones(len(symbols), np.int64), int(symbols.max(initial=0)) + 1
    found = []
    while len(at := chosen_pairs(symbols, stretch, n_symbols)):
        _, sample, rule = np.unique(symbols[at] * n_symbols + symbols[at + 1], return_index=True, return_inverse=True)
        one = at[sample]
        low, middle = position[one], position[one + 1]
        owner, start, end, period = middle_runs(words, state, low, middle, middle + size[one + 1])
        # Carry the runs of each new symbol to all its places.
        per_rule = np.bincount(owner, minlength=len(one))
        use, which = spread(per_rule[rule])
        run = (np.cumsum(per_rule) - per_rule)[rule[use]] + which
        shift = position[at[use]] - low[rule[use]]
        found.append(np.stack([start[run] + shift, end[run] + shift, period[run]]))
        symbols[at] = n_symbols + rule
        size[at] += size[at + 1]
        n_symbols += len(one)
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, stretch, position, size = symbols[left], stretch[left], position[left], size[left]
    return found


def repeating_stretches(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words outside which no run can lie."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = window_hashes(prefix_hashes(words), WINDOW)
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = mix(keys ^ mix(text[: len(keys)].astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    gap = np.where(keys[order[1:]] == keys[order[:-1]], np.diff(order), len(words))
    nearest = np.full(len(keys), len(words))
    np.minimum.at(nearest, order[1:], gap)
    np.minimum.at(nearest, order[:-1], gap)
    alive = (nearest < len(words)) & (text[: len(keys)] == text[WINDOW - 1 :])
    while True:
        edge = np.flatnonzero(np.diff(np.concatenate([[False], alive, [False]]).astype(np.int8)))
        starts, ends = edge[::2], edge[1::2] + WINDOW - 1
        limit = np.repeat((ends - starts) // FEWEST_PERIODS, edge[1::2] - starts)
        places = np.flatnonzero(alive)
        far = places[nearest[places] > limit]
        if not len(far):
            return starts, ends
        alive[far] = False


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs as columns ``start, end, period``, by start and then period.

    ``words`` holds a hash for each word and ``bounds`` where each text's words
    start; no run crosses two texts.
    """
    found = grammar_runs(words, prefix_hashes(words), *repeating_stretches(words, bounds))
    start, end, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort([-end, start, period])
    start, end, period = start[order], end[order], period[order]
    # Of equal periods, a stretch inside another is a part of it.
    reach = np.maximum.accumulate(end + period * (len(words) + 1))
    longest = np.ones(len(start), bool)
    longest[1:] = end[1:] + period[1:] * (len(words) + 1) > reach[:-1]
    start, end, period = start[longest], end[longest], period[longest]
    return np.stack([start, end, period])[:, np.lexsort([period, start])]


def _compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> dict[str, object]:
    inside = ~WHITE_SPACE[data]
    starts, ends = runs(inside, offsets)
    bounds = np.searchsorted(starts, offsets)
    start, end, period = find_runs(span_hashes(prefix_hashes(data), starts, ends), bounds)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    dropped = np.cumsum(change[:-1]) > 0
    # Bytes of kept words stay, and one space after each but a text's last.
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(bounds, kept, "right") - 1
    followed = kept[:-1][text[1:] == text[:-1]]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[dropped]] = 1
    edges[ends[dropped]] -= 1
    stays = inside & (np.cumsum(edges[:-1], dtype=np.int8) == 0)
    stays[ends[followed]] = True
    joined = data.copy()
    joined[ends[followed]] = 0x20
    lengths = counts_within(stays, offsets)
    owner = np.searchsorted(bounds, start, "right") - 1
    values = pa.StructArray.from_arrays(
        [pa.array(start - bounds[owner]), pa.array(end - start), pa.array(period)], ["start", "length", "period"]
    )
    firsts = np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32)
    return {
        "n_words": np.diff(bounds),
        "runs": pa.ListArray.from_arrays(pa.array(firsts), values),
        "collapsed": to_texts(joined[stays], np.concatenate([[0], np.cumsum(lengths)])),
    }


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the runs of each text and the text without their repetitions.

    Words are what stands between white space. A run has a smallest period, at
    least four of them and at least six words, and cannot be made longer; ``runs``
    lists ``start`` (a word number from 0), ``length`` and ``period`` in words.
    ``collapsed`` is the text with one space between words, less every word that
    some run holds after its first period. Runs may overlap. A null or empty text
    has no words, no runs and an empty ``collapsed``. Rows are judged one by one,
    so repeated rows get equal results and an empty table stays empty; input
    columns named like a result are replaced.
    """
    return with_text_columns(docs, FIELDS, _compute, text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all of
    them and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    # The greatest length wins, then the smallest start and period.
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    found = found.withColumn("top", longest)
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select(
        "doc_id",
        "n_words",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        "top.length",
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
