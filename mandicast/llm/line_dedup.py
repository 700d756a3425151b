"""Drop lines that many documents share, keeping one copy of each.

Lines that enough documents hold are indexed in shards. A shard is one row:
a minimal perfect hash over its lines' 128-bit hashes, and compact arrays with
a fingerprint, the number of documents and the keeping document for each slot.
Documents never meet the lines themselves: they send hashes to the shards,
which look them up in the arrays.

All lines of all documents are looked up, and a line that very many documents hold
would send all its lookups to one shard. So shards are copied until no copy gets more
than about as many lookups as it has room for lines, and each document asks one copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.llm import perfect_hash
from mandicast.llm.arrays import (
    LOWER,
    SECOND_BASE,
    WHITE_SPACE,
    mix,
    pieces,
    prefix_hashes,
    span_hashes,
    to_texts,
    with_text_columns,
)
from mandicast.llm.storage import saved

# Lines in one shard: its arrays take some tens of megabytes.
SHARD_LINES = 1_000_000
# What one copy of a shard answers.
LOOKUPS = 500_000

INDEX = "shard int, levels array<binary>, prints binary, n_docs binary, keepers binary"


def lines_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every line; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 0x0A)
    text = np.searchsorted(offsets, breaks, "right") - 1
    per_text = 1 + np.bincount(text, minlength=len(offsets) - 1)
    last = np.cumsum(per_text) - 1
    first = last - per_text + 1
    starts, ends = np.empty(per_text.sum(), np.int64), np.empty(per_text.sum(), np.int64)
    inner = np.ones(len(starts), bool)
    inner[first] = False
    starts[first], starts[inner] = offsets[:-1], breaks + 1
    inner = np.ones(len(starts), bool)
    inner[last] = False
    ends[last], ends[inner] = offsets[1:], breaks
    return np.repeat(np.arange(len(per_text)), per_text), starts, ends


def line_keys(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which lines are long enough to be compared, and two hashes of each.

    Lines are compared without the white space around them and with A to Z in
    lower case.
    """
    solid = np.flatnonzero(~WHITE_SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
    filled = np.flatnonzero(first < last)
    a, b = solid[first[filled]], solid[last[filled] - 1] + 1
    long = letters[b] - letters[a] >= min_chars
    filled, a, b = filled[long], a[long], b[long]
    lower = LOWER[data]
    one = span_hashes(prefix_hashes(lower), a, b)
    two = span_hashes(prefix_hashes(lower, SECOND_BASE), a, b, SECOND_BASE)
    return filled, one, two


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, line, print)``: the hashes of each document's distinct long lines."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                text, starts, ends = lines_of(data, offsets)
                own, one, two = line_keys(data, starts, ends, min_chars)
                _, first = np.unique(mix(one ^ mix(text[own].astype(np.uint64))), return_index=True)
                ids = rows.column(0).take(pa.array(text[own[first]]))
                hashes = [pa.array(x[first].view(np.int64)) for x in (one, two)]
                yield pa.RecordBatch.from_arrays([ids, *hashes], ["doc_id", "line", "print"])

    known = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    return known.mapInArrow(over, "doc_id bigint, line bigint, print bigint")


def _build_shard(key: tuple, lines: pa.Table) -> pa.Table:
    one, two = (lines[c].to_numpy().view(np.uint64) for c in ("line", "print"))
    levels = perfect_hash.build(one, two)
    order = np.argsort(perfect_hash.slots(levels, one, two))
    arrays = [two[order], lines["n_docs"].to_numpy()[order], lines["keeper"].to_numpy()[order]]
    row = [[key[0].as_py()], [[np.packbits(x).tobytes() + bytes([len(x) % 8]) for x in levels]]]
    types = [pa.int32(), pa.list_(pa.binary()), pa.binary(), pa.binary(), pa.binary()]
    values = row + [[x.tobytes()] for x in arrays]
    return pa.table([pa.array(v, t) for v, t in zip(values, types)], ["shard", "levels", "prints", "n_docs", "keepers"])


def _bits(packed: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(packed[:-1], np.uint8)).astype(bool)
    return bits[: len(bits) - (8 - packed[-1]) % 8]


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the lookups that follow each shard's arrays with the lines to drop."""
    shard = None
    for batch in batches:
        is_shard = np.flatnonzero(pc.is_valid(batch.column("levels")).to_numpy(zero_copy_only=False))
        cuts = np.unique(np.concatenate([[0], is_shard, is_shard + 1, [batch.num_rows]]))
        for start, end in zip(cuts[:-1], cuts[1:]):
            rows = batch.slice(start, end - start)
            if start in is_shard:
                levels = [_bits(x) for x in rows.column("levels")[0].as_py()]
                prints = np.frombuffer(rows.column("prints")[0].as_py(), np.uint64)
                keepers = np.frombuffer(rows.column("keepers")[0].as_py(), np.int64)
                shard = (rows.column("shard")[0].as_py(), rows.column("copy")[0].as_py())
                continue
            same = pc.and_(pc.equal(rows.column("shard"), (shard or (-1,))[0]), pc.equal(rows.column("copy"), (shard or (0, -1))[1]))
            rows = rows.filter(same)
            if not rows.num_rows:
                continue
            one, two = (rows.column(c).to_numpy().view(np.uint64) for c in ("line", "print"))
            slot = perfect_hash.slots(levels, one, two)
            drop = (slot >= 0) & (prints[slot] == two) & (keepers[slot] != rows.column("doc_id").to_numpy())
            yield rows.select(["doc_id", "line"]).filter(pa.array(drop))


def shared_lines(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """``(doc_id, line)``: hashes of the lines that each document has to drop."""
    lines = document_lines(docs, min_chars)
    counted = lines.groupBy("line", "print").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    # All other lines become one row that says how many there are.
    keys = [F.when(F.col("n_docs") >= min_docs, F.col(c)).alias(c) for c in ("line", "print")]
    counted = counted.groupBy(*keys).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))
    counted = saved(counted, "repeated-lines")
    repeated = counted.filter("line is not null")
    n_repeated = repeated.count()
    others = counted.filter("line is null").agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    n_shards = n_repeated // SHARD_LINES + 1
    shard = F.pmod("line", F.lit(n_shards)).cast("int").alias("shard")
    # Lines that do not repeat are spread evenly by their hashes; the others may not be.
    n_single = others // n_shards
    hits = repeated.groupBy(shard).agg(((F.sum("n_docs") + n_single) / LOOKUPS).cast("int").alias("more"))
    usual = 1 + n_single // LOOKUPS
    copies = {r.shard: 1 + r.more for r in hits.filter(F.col("more") >= usual).collect()}
    n_copies = F.lit(usual)
    if copies:
        by_shard = F.create_map(*[F.lit(x) for pair in copies.items() for x in pair])
        n_copies = F.coalesce(by_shard[F.col("shard")], n_copies)

    index = repeated.withColumn("shard", shard).groupBy("shard").applyInArrow(_build_shard, INDEX)
    index = index.withColumn("copy", F.explode(F.sequence(F.lit(0), n_copies - 1)))
    asked = lines.withColumn("shard", shard)
    asked = asked.withColumn("copy", F.pmod(F.xxhash64("doc_id"), n_copies).cast("int"))
    together = index.unionByName(asked, allowMissingColumns=True).repartition("shard", "copy")
    in_order = together.sortWithinPartitions("shard", "copy", F.col("levels").isNull())
    return in_order.mapInArrow(_look_up, "doc_id bigint, line bigint")


def _without_lines(min_chars: int, drop: str):
    def compute(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> dict[str, object]:
        text, starts, ends = lines_of(data, offsets)
        own, one, _ = line_keys(data, starts, ends, min_chars)
        lists = rows.column(drop)
        owner = pc.list_parent_indices(lists).to_numpy().astype(np.uint64)
        shared = mix(pc.list_flatten(lists).to_numpy().view(np.uint64) ^ mix(owner))
        keep = np.ones(len(starts), bool)
        keep[own] = ~np.isin(mix(one ^ mix(text[own].astype(np.uint64))), shared)
        # A kept line brings the line break before it, except the first one.
        kept = np.flatnonzero(keep)
        later = np.zeros(len(kept), bool)
        later[1:] = text[kept[1:]] == text[kept[:-1]]
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, starts[kept] - later, 1)
        np.add.at(change, ends[kept], -1)
        stay = np.cumsum(change[:-1]) > 0
        size = np.concatenate([[0], np.cumsum(stay)])
        return {
            "text": to_texts(data[stay], size[offsets]),
            "n_lines": np.bincount(text, minlength=len(offsets) - 1),
            "n_dropped": np.bincount(text[~keep], minlength=len(offsets) - 1),
        }

    return compute


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without outer white space and with A to Z in lower
    case; those of under ``min_chars`` characters stay. The document with the
    largest ``doc_id`` that holds a line keeps all its copies. Adds ``n_lines``
    (before dropping) and ``n_dropped``, replacing columns of those names.

    A null text counts as empty, which is one empty line, and comes back
    empty. Rows without a ``doc_id`` are neither counted nor changed. Rows that
    repeat a ``doc_id`` count as documents of their own, and lose or keep a
    line together.
    """
    # Columns of our own need names that no column of the documents bears.
    own = "_" * (1 + max(map(len, docs.columns)))
    drops = shared_lines(docs, min_docs, min_chars).groupBy(F.col("doc_id").alias(f"{own}id"))
    drops = drops.agg(F.collect_set("line").alias(f"{own}drop"))
    joined = docs.join(drops, docs["doc_id"] == drops[f"{own}id"], "left").drop(f"{own}id")
    joined = joined.withColumn(f"{own}drop", F.coalesce(f"{own}drop", F.array().cast("array<bigint>")))
    fields = {"text": "string", "n_lines": "bigint", "n_dropped": "bigint"}
    return with_text_columns(joined, fields, _without_lines(min_chars, f"{own}drop")).drop(f"{own}drop")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines held and dropped by every document, with a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", digest)
