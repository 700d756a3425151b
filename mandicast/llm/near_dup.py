"""Find near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets form one class, and only its first document
is compared further. Classes that agree on a band of their MinHash signatures
share a bucket. Signatures are compared a batch of hashes at a time: after each
batch the posterior chance that the pair is similar enough decides whether to
go on. Survivors are verified on their full shingle sets.

Groups of near copies can be huge, so pairs within a bucket are never listed.
First every member of a bucket is compared with one random member. That links
nearly all of a real group. Then, in buckets that still hold several components,
the documents outside the largest one are compared with all others, in blocks
and without making rows of the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandicast.llm.arrays import (
    LOWER,
    WHITE_SPACE,
    mix,
    pieces,
    prefix_hashes,
    runs,
    span_hashes,
)
from mandicast.llm.components import connected
from mandicast.llm.storage import saved

BANDS, BAND_HASHES = 32, 4
HASHES = BANDS * BAND_HASHES
BATCH_HASHES = 32
BLOCK_MEMBERS = 256

_random = np.random.default_rng(7)
FLIPS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
FACTORS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)

SIGNED = "doc_id bigint, n_shingles bigint, set_sum bigint, set_xor bigint, bands array<bigint>, signature binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in order, and where its own start.

    A text with fewer words than a shingle has one shingle, the whole of it.
    """
    starts, ends = runs(~WHITE_SPACE[data], offsets)
    hashes = span_hashes(prefix_hashes(LOWER[data]), starts, ends)
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    first = np.flatnonzero(
        (np.arange(len(text)) + words <= bounds[text + 1]) | (np.arange(len(text)) == bounds[text])
    )
    last = np.minimum(first + words, bounds[text[first] + 1])
    shingles, text = span_hashes(prefix_hashes(hashes), first, last), text[first]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(offsets)))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash signatures, one row per text; every text must have a shingle."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    result = np.empty((len(bounds) - 1, HASHES), np.uint32)
    hashed = np.empty_like(values)
    for i in range(HASHES):
        np.bitwise_xor(values, FLIPS[i], out=hashed)
        np.multiply(hashed, FACTORS[i], out=hashed)
        result[:, i] = np.minimum.reduceat(hashed, bounds[:-1])
    return result


def signed_documents(docs: DataFrame, words: int) -> DataFrame:
    """Size, identity, bands and signature of every document's shingle set."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SIGNED.split(", ")]
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                shingles, bounds = shingle_sets(data, offsets, words)
                filled = np.flatnonzero(np.diff(bounds))
                if not len(filled):
                    continue
                signs = signatures(shingles, np.append(bounds[filled], len(shingles)))
                own = signs.reshape(len(filled), BANDS, BAND_HASHES).astype(np.uint64)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), own.shape[:2])
                for i in range(BAND_HASHES):
                    keys = mix(keys ^ own[:, :, i]) + own[:, :, i]
                short = (signs >> 16).astype(np.uint16)
                columns = [
                    rows.column(0).take(pa.array(filled)),
                    pa.array(np.diff(bounds)[filled]),
                    pa.array(np.add.reduceat(shingles, bounds[filled]).view(np.int64)),
                    pa.array(np.bitwise_xor.reduceat(mix(shingles), bounds[filled]).view(np.int64)),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([x.tobytes() for x in short], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    known = docs.filter("doc_id is not null and text is not null").select("doc_id", "text")
    return known.mapInArrow(over, SIGNED)


def shingle_table(docs: DataFrame, words: int) -> DataFrame:
    """``(id, shingles, short)``: full shingle sets, with 64 and with 32 bits a shingle."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                shingles, bounds = shingle_sets(data, offsets, words)
                sets = [s.tobytes() for s in np.split(shingles, bounds[1:-1])]
                short = [(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in np.split(shingles, bounds[1:-1])]
                columns = [rows.column(0), pa.array(sets, pa.binary()), pa.array(short, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "shingles", "short"])

    return docs.select("doc_id", "text").mapInArrow(over, "id bigint, shingles binary, short binary")


def least_matches(similarity: float, miss: float) -> dict[int, int]:
    """After so many hashes, how many must agree to go on comparing.

    With a uniform prior, the chance that a pair with m of n hashes alike is at
    least so similar is the chance of at most m successes in n + 1 draws.
    """
    needed = {}
    for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        draws = [comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m) for m in range(n + 1)]
        needed[n] = int(np.searchsorted(np.cumsum(draws), miss))
    return needed


def matches(left: np.ndarray, right: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Hashes alike in each pair of signatures, or -1 where a batch ruled it out."""
    alike, open_ = np.zeros(len(right), np.int64), np.arange(len(right))
    for end, least in needed.items():
        batch = slice(end - BATCH_HASHES, end)
        own = left[open_, batch] if left.ndim == 2 else left[batch]
        alike[open_] += (own == right[open_, batch]).sum(axis=1)
        out = alike[open_] < least
        alike[open_[out]] = -1
        open_ = open_[~out]
    return alike


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), HASHES)


def compared(pairs: DataFrame, signs: DataFrame, needed: dict[int, int]) -> DataFrame:
    """``pairs(a, b)`` that their signatures don't rule out, with hashes alike."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                alike = matches(_signature_rows(batch.column("left")), _signature_rows(batch.column("right")), needed)
                alive = pa.array(alike >= 0)
                columns = [batch.column("a"), batch.column("b"), pa.array(alike)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "alike"]).filter(alive)

    left = signs.select(F.col("id").alias("a"), F.col("signature").alias("left"))
    right = signs.select(F.col("id").alias("b"), F.col("signature").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(over, "a bigint, b bigint, alike bigint")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs(a, b)`` whose full shingle sets are at least ``percent`` similar."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                one, two = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
                union = len(np.union1d(one, two))
                links.append(100 * (len(one) + len(two) - union) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(over, "a bigint, b bigint")


def left_over(members: DataFrame, signs: DataFrame, labels: DataFrame, needed: dict[int, int], percent: int) -> DataFrame:
    """Links ``(a, b)`` between components that share a bucket.

    In each bucket with several components, every document outside the largest
    one is compared with all others, except those it met in an earlier bucket,
    and linked to the most similar document of each other component. A task
    holds one block of such documents at a time and lets the bucket pass by.
    """
    own = F.coalesce("component", "id").alias("component")
    labelled = members.join(labels, "id", "left").select("bucket", "id", own)
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("_n"))
    main = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("_n", "component")).alias("main"), F.sum("_n").alias("_all"), F.max("_n").alias("_most"))
    blocks = F.ceil((F.col("_all") - F.col("_most")) / BLOCK_MEMBERS).cast("int").alias("blocks")
    open_ = labelled.join(main.filter("_all > _most").select("bucket", "main", blocks), "bucket")
    outside = (F.col("component") != F.col("main")).alias("outside")
    open_ = open_.select("bucket", "id", "component", outside, "blocks")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    held = open_.filter("outside").withColumns({"block": block, "passing": F.lit(False)})
    passing = open_.withColumns({"block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "passing": F.lit(True)})
    together = held.unionByName(passing).drop("blocks").join(signs, "id")
    in_order = together.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "passing")
    return in_order.mapInArrow(_passing_by(needed, percent), "a bigint, b bigint").distinct()


def _passing_by(needed: dict[int, int], percent: int):
    def links(held: pa.RecordBatch, rows: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        ids, groups = (rows.column(c).to_numpy() for c in ("id", "component"))
        outside = rows.column("outside").to_numpy(zero_copy_only=False)
        signs, bands = _signature_rows(rows.column("signature")), _bands(rows.column("bands"))
        sets = [np.frombuffer(x, np.uint32) for x in rows.column("short").to_pylist()]
        bucket = held.column("bucket")[0].as_py()
        own_signs, own_bands = _signature_rows(held.column("signature")), _bands(held.column("bands"))
        for i, (a, group) in enumerate(zip(held.column("id").to_pylist(), held.column("component").to_pylist())):
            other = np.flatnonzero((groups != group) & (~outside | (ids > a)))
            shared = bands[other] == own_bands[i]
            first = shared.argmax(axis=1)
            other = other[bands[other, first] == bucket]
            other = other[matches(own_signs[i], signs[other], needed) >= 0]
            if not len(other):
                continue
            mine = np.frombuffer(held.column("short")[i].as_py(), np.uint32)
            size = np.array([len(sets[o]) for o in other])
            common = np.isin(np.concatenate([sets[o] for o in other]), mine)
            common = np.add.reduceat(common.astype(np.int64), np.cumsum(size) - size)
            similar = common / (len(mine) + size - common)
            order = np.lexsort((-similar, groups[other]))
            best = order[np.unique(groups[other[order]], return_index=True)[1]]
            yield from ((a, int(ids[other[o]])) for o in best if 100 * similar[o] >= percent - 0.5)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("bucket", "block", "passing")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            found: list[tuple[int, int]] = []
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if keys[2, start]:
                    found.extend(links(pa.concat_batches(held), rows))
                elif held and all(held[0].column(c)[0] == rows.column(c)[0] for c in ("bucket", "block")):
                    held.append(rows)
                else:
                    held = [rows]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    return over


def _bands(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), BANDS)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles, A to Z in
    lower case, are at least ``percent`` similar; ``component_id`` is the
    smallest ``doc_id`` that links lead to. ``miss`` is the chance at which
    signatures may rule out a pair that similar.

    Null texts and texts without words have no shingles and are linked with
    nothing. Rows without a ``doc_id`` get a null ``component_id``. Rows that
    repeat a ``doc_id`` are one document if their texts are equal, and
    otherwise linked to all that any of them is linked to.
    """
    signed = saved(signed_documents(docs, words), "signatures")
    identity = ["set_sum", "set_xor", "n_shingles"]
    classes = signed.groupBy(*identity).agg(F.min("doc_id").alias("id"))
    firsts = signed.join(classes.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = firsts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    leader = F.min_by("id", F.xxhash64("id", "bucket")).alias("leader")
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n"), leader).filter("n > 1")
    members = saved(banded.join(shared, "bucket"), "bucket-members")

    involved = members.select(F.col("id").alias("doc_id")).distinct()
    signs = signed.join(involved, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "signature", "bands")
    signs = saved(signs.dropDuplicates(["id"]), "bucket-signatures")
    sets = shingle_table(docs.select("doc_id", "text").join(involved, "doc_id", "left_semi"), words)
    sets = saved(sets.dropDuplicates(["id"]), "bucket-shingles")

    needed = least_matches(percent / 100, miss)
    pairs = members.filter("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    best = Window.partitionBy("b").orderBy(F.desc("alike"), "a")
    closest = compared(pairs, signs, needed).withColumn("_k", F.row_number().over(best)).filter("_k <= 3")
    links = saved(confirmed(closest, sets, percent), "verified")
    labels = saved(connected(links), "components")
    signs = signs.join(sets.select("id", "short"), "id")
    found = saved(confirmed(left_over(members, signs, labels, needed, percent), sets, percent), "verified")
    if not found.isEmpty():
        labels = saved(connected(links.union(found)), "components")

    known = signed.select("doc_id", *identity).join(classes, identity)
    known = known.join(labels, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("_c"))
    known = known.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("_c").alias("_c"))
    component = F.coalesce("_c", "doc_id").alias("component_id")
    size = F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles")
    return docs.select("doc_id").join(known, "doc_id", "left").select("doc_id", size, component)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each near-duplicate group."""
    groups = near_duplicates(docs, words, percent)
    dropped = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and verdict of every document, on four-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicates(docs, words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
