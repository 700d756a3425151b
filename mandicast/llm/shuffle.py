"""Shuffle a corpus that does not fit in memory, and write it in even shards.

The first pass scatters the records over buckets that each fit in memory, by a
seeded hash of their key. The second pass puts each bucket in random order by
a Fisher-Yates shuffle. Laid end to end the buckets give every record a place,
and the shards are equal stretches of those places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandicast.llm.storage import saved

# Text in one bucket. A task holds a bucket's records while it shuffles them.
BUCKET_BYTES = 16 << 20


def shuffled_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``docs`` in random order: adds ``shard`` and ``slot``, its place there.

    Shards differ by one record at most and slots run from 0 without gaps. The
    result is written to the shared folder and read back, so the order is drawn
    once. Rows with equal keys (null is a key too) share a bucket, so keys
    should rarely repeat; repeated rows are all kept. Null texts weigh nothing.
    Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = total // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(n_buckets))
    # Places before each bucket, from a count that reads the keys alone.
    sizes = docs.groupBy(bucket.alias("_b")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    everything = F.sum("_n").over(Window.partitionBy())
    places = sizes.select("_b", F.coalesce(before, F.lit(0)).alias("_before"), everything.alias("_all"))

    record = F.struct(key, *[c for c in docs.columns if c != key])
    scattered = docs.select(bucket.alias("_bucket"), record.alias("_r"))
    # Records arrive in any order; sorting first makes the shuffle start from
    # the same one when a task is run again.
    gathered = scattered.groupBy("_bucket").agg(F.sort_array(F.collect_list("_r")).alias("_r"))
    mixed = gathered.select("_bucket", F.posexplode(F.shuffle("_r", F.lit(seed))).alias("_at", "_r"))
    placed = mixed.join(places, F.col("_bucket") == F.col("_b"))
    place = F.col("_before") + F.col("_at")
    placed = placed.withColumn("shard", F.expr(f"int((_before + _at) * {n_shards} div _all)"))
    first = F.expr(f"(shard * _all + {n_shards - 1}) div {n_shards}")
    return saved(placed.select("_r.*", "shard", (place - first).alias("slot")), "shuffled")


def shuffled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(docs, 16).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
