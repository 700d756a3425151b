"""A Merkle manifest: one digest for a whole dataset, and a short proof for each record.

Every record is a leaf. Eight neighbours make a node, eight nodes the next one,
until a single digest is left for each group of records; the groups' digests make
the root in the same way. Whoever holds the root can check one record with the
siblings on its way up, without the rest of the data.

Nodes are kept in append-only logs. A builder takes an aligned stretch of 4096
leaves and writes each node as soon as it is complete, so its log is the subtree in
postorder, and where a node stands follows from the sizes of the subtrees before
it; no index is stored. The last nodes of all logs are the leaves of the next tier,
so a group of any size is built by many tasks, and no task sees more than one
stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandicast.llm.storage import saved
from mandicast.operators.joins import join_small

ARITY = 8
# Levels of nodes that one builder writes, over 4096 leaves.
LEVELS = 4

LOG = "tree long, stretch long, n long, log array<string>"
PATH = "tree long, leaf long, lefts array<string>, rights array<string>"
PROVED = "key {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a record: each value as its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(n: int, levels: int = LEVELS) -> int:
    """How many of at most ``levels`` levels stand above the leaves of a tree of ``n``."""
    return next((level for level in range(levels) if ARITY**level >= n), levels)


def place(level: int, index: int, n: int, top: int) -> int:
    """Where a node stands in the log of ``n`` leaves and ``top`` levels.

    Before it stand all nodes of its level and below that end with its last leaf or
    earlier, and the higher ones that were complete before its first leaf.
    """
    first, end = index * ARITY**level, min((index + 1) * ARITY**level, n)
    below = sum(-(-end // ARITY**k) for k in range(level + 1))
    return below - 1 + sum(first // ARITY**k for k in range(level + 1, top + 1))


def append_nodes(leaves: Sequence[str], top: int) -> list[str]:
    """The log of a subtree: every node right after the last of its children."""
    log: list[str] = []
    n = len(leaves)
    for i, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(1, top + 1):
            if (i + 1) % ARITY**level and i + 1 < n:
                break
            index = i // ARITY**level
            last = -(-min((index + 1) * ARITY**level, n) // ARITY ** (level - 1))
            log.append(digest(*[log[place(level - 1, j, n, top)] for j in range(index * ARITY, last)]))
    return log


def sibling_paths(log: Sequence[str], n: int, top: int, lefts: list[str], rights: list[str]) -> list[tuple[list, list]]:
    """Per leaf: its siblings to the left and right on each level, up to the root.

    ``lefts`` and ``rights`` are those above this log.
    """
    paths = [(lefts, rights)]
    for level in reversed(range(top)):
        size = -(-n // ARITY**level)
        nodes = [log[place(level, j, n, top)] for j in range(size)]
        below = []
        for j in range(size):
            start, (up_left, up_right) = j - j % ARITY, paths[j // ARITY]
            left, right = "".join(nodes[start:j]), "".join(nodes[j + 1 : start + ARITY])
            below.append(([left, *up_left], [right, *up_right]))
        paths = below
    return paths


def fold(leaf: str, lefts: Sequence[str], rights: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(lefts, rights):
        leaf = digest(left, leaf, right)
    return leaf


def _one(table: pa.Table, name: str):
    return table.column(name)[0].as_py()


def build_logs(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The logs over ``tree, leaf, n, digest``, one table for each tier.

    ``leaf`` numbers the ``n`` leaves of a tree from 0. A tree that fits one log is
    complete in its tier; of others, the logs' last nodes go on.
    """

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("leaf")
        n = _one(rows, "n")
        log = append_nodes(rows.column("digest").to_pylist(), height(n, levels))
        return pa.table({"tree": [_one(rows, "tree")], "stretch": [_one(rows, "stretch")], "n": [n], "log": [log]})

    tiers: list[DataFrame] = []
    size = ARITY**levels
    while True:
        aligned = leaves.select("tree", F.expr(f"leaf div {size}").alias("stretch"), "leaf", "n", "digest")
        tiers.append(saved(aligned.groupBy("tree", "stretch").applyInArrow(build, LOG), "manifest-log"))
        more = tiers[-1].filter(F.col("n") > size)
        if more.isEmpty():
            return tiers
        n = F.expr(f"(n + {size - 1}) div {size}")
        leaves = more.select("tree", F.col("stretch").alias("leaf"), n.alias("n"), F.element_at("log", -1).alias("digest"))


def tree_roots(tiers: list[DataFrame], levels: int = LEVELS) -> DataFrame:
    """``tree, digest``: the last node of each tree's last log."""
    done = [t.filter(F.col("n") <= ARITY**levels).select("tree", F.element_at("log", -1).alias("digest")) for t in tiers]
    roots = done[0]
    for other in done[1:]:
        roots = roots.unionByName(other)
    return roots


def leaf_paths(logs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The siblings above each leaf of ``logs``: ``tree, leaf, lefts, rights``."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            first = row["stretch"] * ARITY**levels
            leaves = range(first, min(first + ARITY**levels, row["n"]))
            top = height(row["n"], levels)
            paths = sibling_paths(row["log"], len(leaves), top, row["lefts"], row["rights"])
            columns = [[row["tree"]] * len(leaves), list(leaves), *map(list, zip(*paths))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tree", "leaf", "lefts", "rights"])

    return logs.mapInArrow(over, PATH)


def with_paths(tiers: list[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The logs of the first tier with the siblings above each (``lefts``, ``rights``).

    ``above`` has those above each whole tree.
    """
    logs = join_small(tiers[-1], above, "tree", "inner")
    for tier in reversed(tiers[:-1]):
        upper = leaf_paths(logs, levels).withColumnRenamed("leaf", "stretch")
        whole = F.col("n") <= ARITY**levels
        done = join_small(tier.filter(whole), above, "tree", "inner")
        logs = done.unionByName(tier.filter(~whole).join(upper, ["tree", "stretch"]), allowMissingColumns=True)
    return logs


def numbered(records: DataFrame) -> DataFrame:
    """``records`` with ``tree`` (the place of ``group`` in order), ``leaf`` (the place of
    ``key`` within it) and ``n``, the size of the group.

    Rows are sorted across tasks, so a large group is spread over many; only the
    number of rows per task and group is brought together.
    """
    order = ["group", "key", "digest", "claim"]
    rows = records.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    rows = saved(rows, "manifest-leaves")
    parts = rows.groupBy("group", "part").agg(F.count("*").alias("size"), F.min("row").alias("first"))
    within = Window.partitionBy("group")
    before = F.sum("size").over(within.orderBy("part")) - F.col("size")
    tree = F.dense_rank().over(Window.orderBy("group")).cast("long") - 1
    parts = parts.select(F.col("group").alias("_group"), F.col("part").alias("_part"), "first",
                         before.alias("before"), F.sum("size").over(within).alias("n"), tree.alias("tree"))
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part"))
    leaf = F.col("row") - F.col("first") + F.col("before")
    return join_small(rows, parts, same, "inner").select("tree", leaf.alias("leaf"), "n", "key", "digest", "claim")


def prove_records(
    docs: DataFrame, leaf: Column, claim: Column, key: str = "doc_id", group: str = "lang", levels: int = LEVELS
) -> DataFrame:
    """A manifest of ``docs``, and each record checked against it.

    ``leaf`` is the digest of a record when the manifest is made, ``claim`` that of
    the copy to check; :func:`record_digest` makes both. Groups are ordered by name,
    null first, and records within them by ``key``. Returned are ``key``, ``leaf``,
    ``subroot`` (the digest of the group), ``root``, ``proof_sha256`` (a digest of all
    siblings on the way up), ``folded_root`` (the root that follows from the claim) and
    ``verified``, whether the two roots are equal. Each repeated row is a record of
    its own, null keys come first, and an empty table has no root and no rows.
    """
    names = {"key": F.col(key), "group": F.col(group), "digest": leaf, "claim": claim}
    leaves = numbered(saved(docs.select(*[c.alias(name) for name, c in names.items()]), "manifest-records"))
    trees = build_logs(leaves, levels)
    subroots = saved(tree_roots(trees, levels), "manifest-subroots")
    groups = build_logs(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("leaf"),
                                        F.lit(subroots.count()).cast("long").alias("n"), "digest"), levels)
    none = F.array().cast("array<string>")
    top = docs.sparkSession.range(1).select(F.col("id").alias("tree"), none.alias("lefts"), none.alias("rights"))
    above = leaf_paths(with_paths(groups, top, levels), levels).drop("tree").withColumnRenamed("leaf", "tree")
    root = tree_roots(groups, levels).select(F.col("digest").alias("root"))
    roots = subroots.select("tree", F.col("digest").alias("subroot")).join(F.broadcast(root))
    logs = join_small(with_paths(trees, above, levels), roots, "tree", "inner")

    def prove(rows: pa.Table, log: pa.Table) -> pa.Table:
        rows = rows.sort_by("leaf")
        top = height(_one(log, "n"), levels)
        paths = sibling_paths(_one(log, "log"), rows.num_rows, top, _one(log, "lefts"), _one(log, "rights"))
        return pa.table({
            "key": rows.column("key"),
            "leaf": rows.column("digest"),
            "subroot": [_one(log, "subroot")] * len(paths),
            "root": [_one(log, "root")] * len(paths),
            "proof_sha256": [digest(*[s for pair in zip(*path) for s in pair]) for path in paths],
            "folded_root": [fold(claim, *path) for claim, path in zip(rows.column("claim").to_pylist(), paths)],
        })

    rows = leaves.withColumn("stretch", F.expr(f"leaf div {ARITY**levels}")).groupBy("tree", "stretch")
    schema = PROVED.format(key=docs.schema[key].dataType.simpleString())
    proved = rows.cogroup(logs.groupBy("tree", "stretch")).applyInArrow(prove, schema)
    return proved.withColumnRenamed("key", key).withColumn("verified", F.col("folded_root") == F.col("root"))
