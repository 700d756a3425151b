"""Remove long passages that occur more than once anywhere in a corpus.

Every window of ``length`` bytes holds a trigger: the short string with the
smallest rolling hash in it. Neighbouring windows share their trigger, so the
corpus falls into overlapping phrases, one per trigger, and equal windows always
lie in phrases with equal triggers. Phrases whose trigger is unique hold no
repeat, and phrases that occur again whole are repeats throughout.

What is left are phrases that agree in part. There the windows are put in corpus
order by prefix-free parsing: a suffix array of the distinct pieces of text (the
dictionary) and one of the sequence of pieces (the parse) together order all
suffixes, and equal windows end up side by side. Copies cost little, since a
piece is sorted once however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.llm.arrays import (
    counts_within,
    pieces,
    prefix_hashes,
    runs,
    span_hashes,
    text_buffers,
    window_hashes,
    with_text_columns,
)
from mandicast.llm.storage import saved
from mandicast.llm.suffixes import suffix_order

TRIGGER_BYTES = 24
# Pieces of the prefix-free parse end at an eight-byte string with such a hash.
PIECE_END_BYTES, PIECE_BYTES = 8, 32
# Phrases sorted at a time, and the most with one trigger that are sorted in one
# task; the windows of others are counted by hash.
SORTED_BYTES = 1 << 20
SORTED_PHRASES = 10_000

# A text is known by two independent hashes: one alone would clash among some
# billion documents.
KEY = ["key", "key_tie"]
KEY_TYPES = "key bigint, key_tie int"
PHRASES = f"trigger bigint, phrase bigint, {KEY_TYPES}, start int, windows int"


def phrases_of(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, end of the windows, and hashes of trigger and text, per phrase."""
    state = prefix_hashes(data)
    grams = window_hashes(state, TRIGGER_BYTES)
    width = length - TRIGGER_BYTES + 1
    n = len(grams) - width + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    # Smallest hash of each stretch, the leftmost of equals: the low bits hold
    # the position. Blocks of the stretch's width need one pass each way.
    low = np.uint64((1 << 30) - 1)
    order = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.pad(order, (0, -len(order) % width), constant_values=~np.uint64(0)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 :][:n]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    trigger = (np.minimum(ahead, behind) & low).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    valid = np.arange(n) + length <= ends
    new = np.ones(n + 1, bool)
    new[1:-1] = (trigger[1:] != trigger[:-1]) | (valid[1:] != valid[:-1]) | (ends[1:] != ends[:-1])
    cuts = np.flatnonzero(new)
    first, last = cuts[:-1], cuts[1:]
    own = valid[first]
    first, last = first[own], last[own]
    return first, last, grams[trigger[first]], span_hashes(state, first, last + length - 1)


def document_phrases(keyed: DataFrame, length: int) -> DataFrame:
    """The phrases of ``keyed(key, key_tie, text)``, with their place and number of windows."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PHRASES.split(", ")]
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                first, last, trigger, phrase = phrases_of(data, offsets, length)
                text = np.searchsorted(offsets, first, "right") - 1
                columns = [pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64))]
                columns += [rows.column(c).take(pa.array(text)) for c in KEY]
                columns.append(pa.array((first - offsets[text]).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*columns, pa.array((last - first).astype(np.int32))], names)

    return keyed.select(*KEY, "text").mapInArrow(over, PHRASES)


def corpus_order(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All positions of some texts, ordered by what follows up to the text's end."""
    n = len(data)
    state = prefix_hashes(data)
    ends = window_hashes(state, PIECE_END_BYTES) % np.uint64(PIECE_BYTES) == 0
    cut = np.zeros(n + 1, bool)
    cut[: len(ends)] = ends
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    last = np.append(starts[1:], n)
    text_end = offsets[np.searchsorted(offsets, starts, "right")]
    # A piece reaches over the string that ends it, so no piece begins another.
    stop = np.minimum(last + PIECE_END_BYTES, text_end)
    _, sample, piece = np.unique(span_hashes(state, starts, stop), return_index=True, return_inverse=True)

    # Suffix array of the dictionary: the distinct pieces, each with its own end.
    sizes = stop[sample] - starts[sample]
    base = np.cumsum(sizes + 1) - sizes - 1
    at = np.repeat(starts[sample] - base, sizes + 1) + np.arange(int((sizes + 1).sum()))
    symbols = data[np.minimum(at, n - 1)].astype(np.int64) + len(sizes)
    symbols[base + sizes] = np.arange(len(sizes))
    order, ranks = suffix_order(symbols)
    # Pieces may end alike; such endings get one rank.
    dictionary = prefix_hashes(symbols.astype(np.uint64))
    rest = span_hashes(dictionary, np.arange(len(symbols)), np.repeat(base + sizes, sizes + 1))
    new = np.ones(len(order), bool)
    new[1:] = rest[order[1:]] != rest[order[:-1]]
    ranks[order] = np.cumsum(new)

    # Suffix array of the parse: the pieces in text order, by rank. The last
    # piece of a text is followed by a symbol of its own.
    final = np.flatnonzero(last == text_end)
    sequence = np.insert(ranks[base[piece]] + len(final), final + 1, np.arange(len(final)))
    _, parse = suffix_order(sequence)
    place = np.arange(len(starts)) + np.searchsorted(final, np.arange(len(starts)))

    owner = np.repeat(np.arange(len(starts)), last - starts)
    ending = ranks[base[piece[owner]] + np.arange(n) - starts[owner]]
    return np.argsort((ending << 32) | parse[place[owner] + 1], kind="stable")


def repeated_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Which positions start a window that starts at another position too."""
    repeated = np.zeros(len(data), bool)
    windows = window_hashes(prefix_hashes(data), length)
    whole = np.arange(len(data)) + length <= np.repeat(offsets[1:], np.diff(offsets))
    order = corpus_order(data, offsets)
    order = order[whole[order]]
    same = windows[order[1:]] == windows[order[:-1]]
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated


def _sorted_phrases(length: int):
    """Repeated stretches of phrases that arrive ordered by trigger."""

    def found(table: pa.Table) -> pa.RecordBatch:
        column = table["bytes"].cast(pa.large_binary()).combine_chunks()
        data, offsets = text_buffers(_as_text(column))
        first, last = runs(repeated_windows(data, offsets, length), offsets)
        phrase = np.searchsorted(offsets, first, "right") - 1
        rows = table.select([*KEY, "start", "copies"]).take(pa.array(phrase))
        start = rows["start"].to_numpy() + first - offsets[phrase]
        columns = [rows[c].combine_chunks() for c in KEY]
        columns += [pa.array(start.astype(np.int32)), pa.array((last - first).astype(np.int32))]
        single = pc.equal(rows["copies"].combine_chunks(), 1)
        return pa.RecordBatch.from_arrays(columns, [*KEY, "start", "windows"]).filter(single)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                waiting.append(part)
                size += part.column("bytes").nbytes
                if size >= SORTED_BYTES:
                    # Keep the last trigger's phrases for the next round.
                    table = pa.Table.from_batches(waiting)
                    triggers = table["trigger"].to_numpy()
                    cut = int(np.argmax(triggers == triggers[-1]))
                    if cut:
                        yield found(table.slice(0, cut))
                        waiting = table.slice(cut).to_batches()
                        size = sum(b.column("bytes").nbytes for b in waiting)
        if waiting:
            table = pa.Table.from_batches(waiting)
            if table.num_rows:
                yield found(table)

    return over


def _as_text(column: pa.Array) -> pa.Array:
    """Binary values under a text type, without a check of their encoding."""
    return pa.Array.from_buffers(pa.large_string(), len(column), column.buffers(), offset=column.offset)


def _counted_windows(length: int):
    """Every window of a phrase by hash."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = window_hashes(prefix_hashes(np.frombuffer(row["bytes"], np.uint8)), length)
                n = len(hashes)
                places = pa.array(np.arange(row["start"], row["start"] + n, dtype=np.int32))
                columns = [pa.array([row["key"]] * n, pa.int64()), pa.array([row["key_tie"]] * n, pa.int32())]
                columns += [places, pa.array(hashes.view(np.int64))]
                columns.append(pa.array([row["copies"]] * n, pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, [*KEY, "start", "hash", "copies"])

    return over


def _cut_phrases(length: int):
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column("text"), batch.column("wanted")
            for i in range(batch.num_rows):
                data, wanted = texts[i].as_py().encode(), lists[i].as_py()
                for w in wanted:
                    w["bytes"] = data[w["start"] : w["start"] + w["windows"] + length - 1]
                names = ["trigger", "copies", "rivals", "start", "bytes"]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                columns = [pa.array([w[c] for w in wanted], t) for c, t in zip(names, types)]
                keys = [batch.column(c).take(pa.array([i] * len(wanted), pa.int64())) for c in KEY]
                yield pa.RecordBatch.from_arrays([*keys, *columns], [*KEY, *names])

    return over


def repeated_stretches(keyed: DataFrame, length: int, sorted_phrases: int = SORTED_PHRASES) -> DataFrame:
    """``(key, key_tie, start, windows)``: where windows start that occur elsewhere too."""
    phrases = document_phrases(keyed, length)
    triggers = phrases.groupBy(F.col("trigger").alias("_t")).agg(
        F.count("*").alias("_n"), F.min("phrase").alias("_low"), F.max("phrase").alias("_high")
    )
    shared = phrases.join(triggers.filter("_n > 1"), F.col("trigger") == F.col("_t"))
    shared = saved(shared.select(*phrases.columns, (F.col("_low") == F.col("_high")).alias("alike")), "phrases")
    place = [*KEY, "start", "windows"]

    partly = shared.filter("not alike")
    distinct = partly.groupBy("trigger", "phrase").agg(F.count("*").alias("copies"), F.min(F.struct(*place)).alias("_p"))
    distinct = saved(distinct.select("trigger", "phrase", "copies", "_p.*"), "distinct-phrases")
    copied = partly.join(distinct.filter("copies > 1").select("trigger", "phrase"), ["trigger", "phrase"], "left_semi")

    rivals = distinct.groupBy("trigger").agg(F.count("*").alias("rivals"))
    wanted = distinct.join(rivals, "trigger").groupBy(*KEY)
    wanted = wanted.agg(F.collect_list(F.struct("trigger", "copies", "rivals", "start", "windows")).alias("wanted"))
    schema = f"{KEY_TYPES}, trigger bigint, copies bigint, rivals bigint, start int, bytes binary"
    cut = saved(keyed.join(wanted, KEY).mapInArrow(_cut_phrases(length), schema), "phrase-texts")

    few = cut.filter(F.col("rivals") <= sorted_phrases).repartition("trigger").sortWithinPartitions("trigger")
    in_order = few.mapInArrow(_sorted_phrases(length), f"{KEY_TYPES}, start int, windows int")
    windows = cut.filter(F.col("rivals") > sorted_phrases)
    windows = windows.mapInArrow(_counted_windows(length), f"{KEY_TYPES}, start int, hash bigint, copies bigint")
    twice = windows.groupBy("hash").agg(F.count("*").alias("_n")).filter("_n > 1")
    counted = windows.filter("copies = 1").join(twice, "hash", "left_semi").select(*KEY, "start", F.lit(1).alias("windows"))
    whole = shared.filter("alike").select(*place).union(copied.select(*place))
    return whole.union(in_order).union(counted)


def _without_stretches(length: int, spans_column: str):
    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> dict[str, object]:
        lists = rows.column(spans_column)
        owner = pc.list_parent_indices(lists).to_numpy()
        spans = pc.list_flatten(lists)
        start, windows = (pc.struct_field(spans, k).to_numpy().astype(np.int64) for k in ("start", "windows"))
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, offsets[owner] + start, 1)
        np.add.at(change, offsets[owner] + start + windows + length - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        first, _ = runs(gone, offsets)
        size = np.concatenate([[0], np.cumsum(~gone)])
        buffers = [None, pa.py_buffer(size[offsets].astype(np.int64)), pa.py_buffer(data[~gone])]
        return {
            "kept": pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary()),
            "n_bytes": np.diff(offsets),
            "n_removed": counts_within(gone, offsets),
            "n_spans": np.diff(np.searchsorted(first, offsets)),
        }

    return compute


def remove_repeats(docs: DataFrame, length: int = 200, sorted_phrases: int = SORTED_PHRASES) -> DataFrame:
    """``docs`` with ``kept``, the bytes left after removing repeated passages.

    Every byte goes that is covered by a string of ``length`` bytes which also
    starts elsewhere, in the same text or another; all copies go, and overlaps
    count. ``kept`` is binary because a passage may begin or end within a
    character. Adds ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    stretches), replacing columns of those names. Null texts count as empty.
    Repeated rows are copies of each other, whatever their ``doc_id``.
    """
    # Columns of our own need names that no column of the documents bears.
    own = "_" * (1 + max(map(len, docs.columns)))
    spans, keys = f"{own}spans", [f"{own}{c}" for c in KEY]
    keyed = docs.withColumns(dict(zip(keys, [F.xxhash64("doc_id", "text"), F.hash("doc_id", "text")])))
    texts = keyed.select(*[F.col(k).alias(c) for k, c in zip(keys, KEY)], "text")
    stretches = repeated_stretches(texts.filter(F.octet_length("text") >= length), length, sorted_phrases)
    stretches = stretches.groupBy(*[F.col(c).alias(k) for k, c in zip(keys, KEY)])
    stretches = stretches.agg(F.collect_list(F.struct("start", "windows")).alias(spans))
    joined = keyed.join(stretches, keys, "left").drop(*keys)
    none = F.expr("cast(array() as array<struct<start:int,windows:int>>)")
    joined = joined.withColumn(spans, F.coalesce(spans, none))
    fields = {"kept": "binary", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint"}
    return with_text_columns(joined, fields, _without_stretches(length, spans)).drop(spans)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document, with a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", digest)
