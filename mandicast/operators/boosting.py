"""Boosted regression trees that always split their best leaf.

Each round fits one tree to what the forecast still misses. A tree grows leaf by
leaf: of all leaves, the one whose split lowers the squared error most is split
next. What a split gains does not depend on the order of the others, so all splits
of a depth are found together, from one histogram per node that Spark sums over the
partitions; the best ones are then chosen in order.

The rows stay where they are: a partition holds its inputs as bin numbers, one byte
each, and what is left of its labels. Only histograms and trees travel, and their
size does not depend on the number of rows. Rows that fit one partition need no
exchange, so all rounds over them are a single job.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandicast.session import checkpoint_dir

MODEL_SCHEMA = "tree INT, node INT, feature STRING, threshold DOUBLE, value DOUBLE, gain DOUBLE, n_rows BIGINT"

# The inputs of some rows as bin numbers, and their labels less the forecast so far.
Block = tuple[np.ndarray, np.ndarray]

# Adds up what a function finds in each block.
Total = Callable[[Callable[..., np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class LeafwiseParams:
    rounds: int = 400
    step_size: float = 0.03
    max_leaves: int = 31
    max_depth: int = 6
    min_rows: int = 20
    max_bins: int = 255


@dataclass
class Tree:
    """Nodes of one tree; those below node i are 2 i + 1 and 2 i + 2."""

    feature: np.ndarray
    cut: np.ndarray
    split: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    n_rows: np.ndarray

    @classmethod
    def of_depth(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, bool), np.zeros(n), np.zeros(n),
                   np.zeros(n, np.int64))

    def node_of(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node each row reaches after at most ``depth`` splits."""
        node, row = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(depth):
            right = bins[row, self.feature[node]] > self.cut[node]
            node = np.where(self.split[node], 2 * node + 1 + right, node)
        return node


def histograms(block: Block, tree: Tree, depth: int, nodes: np.ndarray, n_bins: int,
               weight: np.ndarray | None = None) -> np.ndarray:
    """Sum of residuals and number of rows by node, input and bin; a row counts ``weight`` times."""
    bins, rest = block
    place = np.full(len(tree.split), -1)
    place[nodes] = np.arange(len(nodes))
    group = place[tree.node_of(bins, depth)]
    inside = np.flatnonzero(group >= 0)
    if len(inside) < len(group):
        bins, rest, group = bins[inside], rest[inside], group[inside]
        weight = None if weight is None else weight[inside]
    rest = rest if weight is None else rest * weight
    found = np.empty((2, len(nodes), bins.shape[1], n_bins))
    size, first = len(nodes) * n_bins, group * n_bins
    for i in range(bins.shape[1]):
        key = first + bins[:, i]
        found[0, :, i] = np.bincount(key, rest, size).reshape(-1, n_bins)
        found[1, :, i] = np.bincount(key, weight, size).reshape(-1, n_bins)
    return found


def summed(parts: RDD) -> np.ndarray:
    """The sum over all partitions, in their order; over many, by way of executors."""
    if parts.getNumPartitions() > 16:
        return parts.treeReduce(np.add)
    return np.sum(parts.collect(), axis=0)


def add_splits(tree: Tree, nodes: np.ndarray, found: np.ndarray, min_rows: int) -> None:
    """The best allowed split of each node, from its histograms."""
    left, n_left = np.cumsum(found, axis=3)
    total, n = left[:, :1, -1:], n_left[:, :1, -1:]
    right, n_right = total - left, n - n_left
    gain = left**2 / np.maximum(n_left, 1) + right**2 / np.maximum(n_right, 1) - total**2 / np.maximum(n, 1)
    gain[(n_left < min_rows) | (n_right < min_rows)] = 0
    flat = gain.reshape(len(nodes), -1)
    best = flat.argmax(axis=1)
    row = np.arange(len(nodes))
    tree.gain[nodes] = flat[row, best]
    tree.feature[nodes], tree.cut[nodes] = np.divmod(best, found.shape[3])
    # Rounding alone can leave a gain of about 1e-16 of the sums behind it.
    tree.split[nodes] = flat[row, best] > 1e-12 * np.abs(total[:, 0, 0]) ** 2 / np.maximum(n[:, 0, 0], 1)
    for side, sums, counts in ((1, left, n_left), (2, right, n_right)):
        below = 2 * nodes + side
        size = counts.reshape(len(nodes), -1)[row, best].astype(np.int64)
        tree.n_rows[below] = size
        tree.value[below] = sums.reshape(len(nodes), -1)[row, best] / np.maximum(size, 1)
    tree.n_rows[nodes], tree.value[nodes] = n[:, 0, 0], total[:, 0, 0] / np.maximum(n[:, 0, 0], 1)


def keep_best_splits(tree: Tree, max_leaves: int) -> None:
    """Undo all splits but those made when the best leaf is always split next."""
    kept, leaves, waiting = np.zeros_like(tree.split), 1, [(-tree.gain[0], 0)]
    while waiting and leaves < max_leaves:
        _, node = heapq.heappop(waiting)
        if tree.split[node]:
            kept[node] = True
            leaves += 1
            for below in (2 * node + 1, 2 * node + 2):
                heapq.heappush(waiting, (-tree.gain[below], below))
    tree.split = kept


def grow_tree(total: Total, params: LeafwiseParams, n_bins: int) -> Tree:
    tree = Tree.of_depth(params.max_depth)
    nodes, asked, above = np.array([0]), np.array([0]), None
    for depth in range(params.max_depth):
        found = total(lambda block, weight=None, depth=depth, asked=asked: histograms(
            block, tree, depth, asked, n_bins, weight))
        if above is not None:
            # Of two siblings only the smaller one is counted; the rest of their parent is the other.
            found = np.concatenate([found, above - found], axis=1)
            nodes = np.concatenate([asked, asked - 1 + 2 * (asked % 2)])
        add_splits(tree, nodes, found, params.min_rows)
        if depth + 1 == params.max_depth:
            break
        below = 2 * nodes + 1
        larger = np.maximum(tree.n_rows[below], tree.n_rows[below + 1])
        open_ = np.flatnonzero(tree.split[nodes] & (larger >= 2 * params.min_rows))
        if not len(open_):
            break
        above, below = found[:, open_], below[open_]
        asked = below + (tree.n_rows[below + 1] < tree.n_rows[below])
    if params.max_leaves < 2**params.max_depth:
        keep_best_splits(tree, params.max_leaves)
    return tree


def squared_error(block: Block) -> np.ndarray:
    return np.array([block[1] @ block[1]])


def boost_block(block: Block, base: float, params: LeafwiseParams, n_bins: int) -> list[tuple[float, Tree]]:
    """All rounds over the rows of one block: the squared error before each, and its tree."""
    bins, rest = block[0], block[1] - base
    found = []
    for _ in range(params.rounds):
        tree = grow_tree(lambda f: f((bins, rest)), params, n_bins)
        tree.value *= params.step_size
        found.append((float(rest @ rest), tree))
        rest = rest - tree.value[tree.node_of(bins, params.max_depth)]
    return found


def boost_blocks(blocks: RDD, base: float, params: LeafwiseParams, n_bins: int,
                 errors: bool) -> Iterator[tuple[float | None, Tree]]:
    """As :func:`boost_block`, over rows in many partitions; squared errors only if asked for."""
    step: Callable[[np.ndarray], np.ndarray | float] = lambda bins: base
    for number in range(1, params.rounds + 1):
        last = blocks
        blocks = last.map(lambda block, step=step: (block[0], block[1] - step(block[0])))
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if number % 25 == 0:
            blocks.checkpoint()
        error = float(summed(blocks.map(squared_error))[0]) if errors else None
        tree = grow_tree(lambda f, blocks=blocks: summed(blocks.map(f)), params, n_bins)
        if number > 1:
            last.unpersist()
        tree.value *= params.step_size
        step = lambda bins, tree=tree: tree.value[tree.node_of(bins, params.max_depth)]
        yield error, tree
    blocks.unpersist()


def node_rows(number: int, tree: Tree, columns: Sequence[str], bounds: list[np.ndarray]) -> list[tuple]:
    """The nodes of a tree that rows can reach, as rows of ``MODEL_SCHEMA``."""
    rows, reached = [], [0]
    for node in reached:
        if tree.split[node]:
            reached += [2 * node + 1, 2 * node + 2]
            name, cut = columns[tree.feature[node]], float(bounds[tree.feature[node]][tree.cut[node]])
            rows.append((number, node, name, cut, None, float(tree.gain[node]), int(tree.n_rows[node])))
        else:
            rows.append((number, node, None, None, float(tree.value[node]), None, int(tree.n_rows[node])))
    return rows


def binned_blocks(train: DataFrame, columns: Sequence[str], label: str, bounds: list[np.ndarray]) -> RDD:
    """Each partition of ``train`` as one block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, labels = [], []
        for batch in batches:
            inputs = [np.searchsorted(b, batch.column(i).to_numpy(zero_copy_only=False)) for i, b in enumerate(bounds)]
            bins.append(np.stack(inputs, axis=1).astype(np.uint8))
            labels.append(batch.column(len(bounds)).to_numpy(zero_copy_only=False))
        if bins:
            packed = [np.concatenate(bins).tobytes()], [np.concatenate(labels).astype(float).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array(p, pa.binary()) for p in packed], ["bins", "labels"])

    inputs = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)]
    packed = train.select(*inputs, F.col(label).cast("double").alias("y")).mapInArrow(pack, "bins BINARY, labels BINARY")
    n = len(columns)
    return packed.rdd.map(lambda r: (np.frombuffer(r.bins, np.uint8).reshape(-1, n), np.frombuffer(r.labels)))


@dataclass
class BoostedTrees:
    """A fitted model: the forecast is the sum of one leaf's value from each tree."""

    columns: list[str]
    nodes: pd.DataFrame

    def __post_init__(self) -> None:
        size = int(self.nodes["node"].max()) + 1
        shape = int(self.nodes["tree"].max()) + 1, size
        at = self.nodes["tree"].to_numpy(), self.nodes["node"].to_numpy()
        self.value, self.threshold = np.zeros(shape), np.zeros(shape)
        self.feature = np.full(shape, -1)
        number = {c: i for i, c in enumerate(self.columns)}
        self.feature[at] = [number.get(f, -1) for f in self.nodes["feature"]]
        self.value[at], self.threshold[at] = self.nodes["value"], self.nodes["threshold"]

    def __getstate__(self) -> dict:
        """What tasks need to forecast: the arrays, without the table behind them."""
        return self.__dict__ | {"nodes": None}

    def predict(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for value in self.leaf_values(rows):
            total += value
        return total

    def leaf_values(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the value of the leaf that each row reaches."""
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(feature).bit_length() - 1):
                used = feature[node]
                below = 2 * node + 2 - (rows[every, used] <= threshold[node])
                node = np.where(used >= 0, below, node)
            yield value[node]

    def errors_by_round(self, rows: DataFrame, label: str) -> list[float]:
        """Mean absolute error on ``rows`` after each tree but the first, which is a constant."""
        model = self

        def summed_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x, y = batch[model.columns].to_numpy(float), batch["_y"].to_numpy(float)
                total, errors = np.zeros(len(x)), []
                for value in model.leaf_values(x):
                    total += value
                    errors.append(np.abs(y - total).sum())
                yield pd.DataFrame({"round": range(len(errors)), "error": errors, "n": len(x)})

        inputs = [F.col(c).cast("double").alias(c) for c in self.columns]
        found = rows.select(*inputs, F.col(label).cast("double").alias("_y")).mapInPandas(
            summed_errors, "round INT, error DOUBLE, n BIGINT")
        means = found.groupBy("round").agg((F.sum("error") / F.sum("n")).alias("mean")).orderBy("round").collect()
        return [r["mean"] for r in means][1:]

    def forecast(self, complete: bool = True) -> Column:
        """The forecast of a row that holds the model's inputs. If one is null, so is the
        forecast; unless ``complete`` is false, then a null counts as larger than any number."""
        model = self

        @F.pandas_udf("double")
        def predict(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(model.predict(rows.to_numpy(float)))

        found = predict(F.struct(*[F.col(c).cast("double").alias(c) for c in self.columns]))
        if not complete:
            return found
        known = F.lit(True)
        for c in self.columns:
            known = known & F.col(c).isNotNull()
        return F.when(known, found)

    def save(self, spark: SparkSession, path: str) -> None:
        nodes = spark.createDataFrame(pa.Table.from_pandas(self.nodes, preserve_index=False))
        nodes = nodes.select(*[F.col(f.split()[0]).cast(f.split()[1]) for f in MODEL_SCHEMA.split(", ")])
        nodes.coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: Sequence[str]) -> BoostedTrees:
        return cls(list(columns), spark.read.schema(MODEL_SCHEMA).parquet(path).toArrow().to_pandas())

    def split_counts(self) -> dict[str, int]:
        """How many splits use each input."""
        used = self.nodes["feature"].value_counts()
        return {c: int(used.get(c, 0)) for c in self.columns}


def bin_bounds(train: DataFrame, columns: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """Per input, the values that its bins end with: all distinct ones, or else quantiles."""
    quantiles = [i / max_bins for i in range(1, max_bins)]
    numbers = train.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return [np.unique(b) for b in numbers.approxQuantile(list(columns), quantiles, 0.2 / max_bins)]


def as_model(rows: list[tuple], columns: Sequence[str]) -> BoostedTrees:
    names = [field.split()[0] for field in MODEL_SCHEMA.split(", ")]
    return BoostedTrees(list(columns), pd.DataFrame(rows, columns=names))


def fit_leafwise(
    train: DataFrame,
    columns: Sequence[str],
    label: str,
    order: Sequence[str],
    params: LeafwiseParams | None = None,
    rows_per_partition: int = 500_000,
    on_round: Callable[[float], None] | None = None,
) -> BoostedTrees:
    """Fit boosted trees to ``train``, whose inputs and label must not be null.

    ``order`` names columns that tell rows apart, so that the same rows always meet
    in the same order and give the same model. An input with more distinct values
    than ``max_bins`` is split only at that many quantiles. ``on_round`` is called
    with the mean squared error before each round.

    More than ``rows_per_partition`` rows are spread over smaller partitions, and each
    depth of each tree is then a job. With fewer, those jobs take longer than their work.
    """
    params = params or LeafwiseParams()
    checkpoint_dir(train.sparkSession)
    n_rows = train.count()
    if not n_rows:
        raise ValueError("no train rows to fit on")
    parts = 1 if n_rows <= rows_per_partition else math.ceil(4 * n_rows / rows_per_partition)
    train = train.repartition(parts, *order).sortWithinPartitions(*order)
    bounds = bin_bounds(train, columns, params.max_bins)
    n_bins = max(map(len, bounds)) + 1
    blocks = binned_blocks(train, columns, label, bounds).persist(StorageLevel.MEMORY_AND_DISK)
    base = float(summed(blocks.map(lambda block: np.array([block[1].sum()])))[0]) / n_rows
    if parts == 1:
        found = iter(blocks.flatMap(lambda block: boost_block(block, base, params, n_bins)).collect())
    else:
        found = boost_blocks(blocks, base, params, n_bins, on_round is not None)
    rows = [(0, 0, None, None, base, None, n_rows)]
    for number, (error, tree) in enumerate(found, 1):
        if on_round:
            on_round(error / n_rows)
        rows += node_rows(number, tree, columns, bounds)
    blocks.unpersist()
    return as_model(rows, columns)
