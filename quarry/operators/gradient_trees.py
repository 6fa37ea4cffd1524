"""Boosted regression trees with a least split gain and a least child size.

Rows are binned once, dealt evenly to the tasks and stored in blocks of some thousand rows.
Each level of a tree is one pass over them: tasks sum gradients by node, feature and bin,
Spark adds the sums up, and the driver picks the best splits from that table, whose size
depends on the settings only. Each row's prediction is
kept in a cache between the rounds and only the newest tree is added to it, so a round costs
the same however many came before. A lost part of the cache is derived from the stored rows.

Training ends as soon as the validation error has not fallen for some rounds; the error of a
round is measured in the first pass of the next one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Added to the number of rows wherever a gradient is divided by it.
PENALTY = 1.0
NODE_COLUMNS = ("tree int, node int, feature string, threshold double, missing_left boolean, left_node int, right_node int, "
                "rows bigint, gradient double, gain double, value double")
# Rounds after which predictions are derived from the stored rows again, which keeps plans short.
RENEWAL = 10
# Binned rows that one task holds, at most; about 30 bytes each.
TASK_ROWS = 1_000_000
# A stored row is a block: the values of its rows as packed arrays, bins feature by feature.
BLOCK = {"k": np.int64, "y": np.float64, "part": np.uint8, "bins": np.uint8, "prediction": np.float64}
BLOCK_COLUMNS = ", ".join(f"{name} binary" for name in BLOCK)
_ERRORS = -1  # the cell with squared errors of validation rows; -2 has those of training rows


@dataclass(frozen=True)
class Settings:
    depth: int = 5
    step: float = 0.2
    subsample: float = 0.7
    min_gain: float = 0.0
    min_child_rows: int = 1
    max_rounds: int = 50
    patience: int = 10
    bins: int = 64
    seed: int = 42


@dataclass
class Node:
    rows: int
    gradient: float
    feature: int = -1  # -1: a leaf
    bin: int = 0  # the split's place among the feature's thresholds, plus one
    threshold: float = 0.0
    missing_left: bool = False
    left: int = 0
    right: int = 0
    gain: float | None = None

    def value(self, step: float) -> float:
        return -step * self.gradient / (self.rows + PENALTY)


def stopping_point(valid: Sequence[float], patience: int) -> tuple[int, int]:
    """(best_round, rounds_run), 1-based: rounds run until ``patience`` rounds pass
    without a strictly lower validation error, or the errors end; the best round is
    the earliest with the lowest error among the rounds run."""
    best, run = 1, len(valid)
    for i, error in enumerate(valid, start=1):
        if error < valid[best - 1]:
            best = i
        if i - best >= patience:
            run = i
            break
    return best, run


@dataclass
class Ensemble:
    """Trees over ``inputs``, and the errors after each round (index 0: before any)."""

    inputs: list[str]
    base: float
    step: float
    trees: list[list[Node]] = field(default_factory=list)
    valid_rmse: list[float] = field(default_factory=list)
    train_rmse: list[float] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        return stopping_point(self.valid_rmse[1:], len(self.valid_rmse))[0]

    def predict(self, x: np.ndarray, trees: int | None = None) -> np.ndarray:
        """Predictions of the first ``trees`` trees for rows of values."""
        out = np.full(len(x), self.base)
        for tree in self.trees[:trees]:
            out += np.array([n.value(self.step) for n in tree])[route(tree, x)]
        return out

    def nodes(self, trees: int) -> list[tuple]:
        """Rows of NODE_COLUMNS for the first ``trees`` trees."""
        out = []
        for t, tree in enumerate(self.trees[:trees], start=1):
            for i, n in enumerate(tree):
                split = (self.inputs[n.feature], n.threshold, n.missing_left, n.left, n.right) if n.feature >= 0 else (None,) * 5
                out.append((t, i, *split, n.rows, n.gradient, n.gain, None if n.feature >= 0 else n.value(self.step)))
        return out


def route(tree: Sequence[Node], x: np.ndarray) -> np.ndarray:
    """The node in which each row ends. Smaller values go left; NaN goes its own way."""
    feature = np.array([n.feature for n in tree])
    cut = np.array([n.threshold for n in tree])
    missing, left, right = (np.array([getattr(n, a) for n in tree]) for a in ("missing_left", "left", "right"))
    at, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    while (inner := feature[at] >= 0).any():
        v = x[rows, np.maximum(feature[at], 0)]
        at = np.where(inner, np.where(np.where(np.isnan(v), missing[at], v < cut[at]), left[at], right[at]), at)
    return at


def route_bins(tree: Sequence[Node], bins: np.ndarray) -> np.ndarray:
    """The node in which each row of bins ends; bin 255 is a missing value."""
    feature = np.array([max(n.feature, 0) for n in tree])
    following, depth = np.repeat(np.arange(len(tree))[:, None], 256, axis=1), [0] * len(tree)
    for i, n in enumerate(tree):
        if n.feature >= 0:
            following[i, : n.bin], following[i, n.bin:] = n.left, n.right
            following[i, 255] = n.left if n.missing_left else n.right
            depth[n.left] = depth[n.right] = depth[i] + 1
    at, rows = np.zeros(len(bins), dtype=np.int64), np.arange(len(bins))
    for _ in range(max(depth)):
        at = following.ravel()[at * 256 + bins[rows, feature[at]]]
    return at


def drawn(keys: np.ndarray, tree: int, settings: Settings) -> np.ndarray:
    """The rows that a tree is fitted to, by a hash of their keys."""
    h = (keys.astype(np.uint64) + np.uint64(settings.seed * 1_000_003 + tree)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(32))) >> np.uint64(11) < np.uint64(int(settings.subsample * (1 << 53)))


def thresholds(train: DataFrame, inputs: Sequence[str], bins: int) -> list[np.ndarray]:
    """Per input, up to ``bins`` - 1 distinct quantiles; a column without values has none."""
    shares = [i / bins for i in range(1, bins)]
    return [np.unique(q) for q in train.approxQuantile(list(inputs), shares, 0.1 / bins)]


def store_blocks(parts: dict[int, DataFrame], inputs: Sequence[str], label: str, key: str, edges: list[np.ndarray], base: float,
                 path: str) -> DataFrame:
    """Write key, label, part (0: train, 1: valid), bins and the first prediction ``base`` of
    all rows as one table of blocks, spread evenly over the tasks that will read it."""
    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in inputs])
            bins = np.stack([np.searchsorted(e, own, side="right") for e, own in zip(edges, x)])
            bins[np.isnan(x)] = 255
            values = [*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("k", "y", "part")), bins, np.full(batch.num_rows, base)]
            yield pa.RecordBatch.from_arrays([pa.array([v.astype(kind).tobytes()], pa.binary()) for v, kind in zip(values, BLOCK.values())], names=list(BLOCK))

    rows = None
    for part, df in parts.items():
        own = df.select(F.col(key).cast("long").alias("k"), F.col(label).cast("double").alias("y"), F.lit(part).alias("part"),
                        *[F.col(c).cast("double").alias(c) for c in inputs])
        rows = own if rows is None else rows.unionByName(own)
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-sum(df.count() for df in parts.values()) // TASK_ROWS))
    rows.repartition(tasks, "k").mapInArrow(to_blocks, BLOCK_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def blocks_of(batches: Iterator[pa.RecordBatch], features: int) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """Each block as a batch of one row and as arrays; its bins have a row for each of its rows."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            values = {name: np.frombuffer(block.column(name)[0].as_buffer(), kind) for name, kind in BLOCK.items()}
            values["bins"] = values["bins"].reshape(features, -1).T
            yield block, values


def with_trees(table: DataFrame, trees: list[list[Node]], features: int, step: float) -> DataFrame:
    """``table`` with the values of ``trees`` added to each row's ``prediction``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [np.array([n.value(step) for n in tree]) for tree in trees]
        for block, rows in blocks_of(batches, features):
            total = rows["prediction"].copy()
            for tree, value in zip(trees, values):
                total += value[route_bins(tree, rows["bins"])]
            yield block.set_column(block.schema.get_field_index("prediction"), "prediction", pa.array([total.tobytes()], pa.binary()))

    return table.mapInArrow(add, BLOCK_COLUMNS)


def gradient_sums(table: DataFrame, features: int, number: int, tree: list[Node], open_nodes: list[int], settings: Settings) -> dict[int, tuple[float, int]]:
    """(sum, rows) by cell: gradients of the training rows drawn for tree ``number`` by open
    node, feature and bin, and at a tree's root also the squared errors so far."""
    slot = np.full(len(tree), -1)
    slot[open_nodes] = np.arange(len(open_nodes))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (len(open_nodes), features, 256)
        total, count, errors = np.zeros(shape), np.zeros(shape, np.int64), {}
        for _, rows in blocks_of(batches, features):
            g, training = rows["prediction"] - rows["y"], rows["part"] == 0
            if len(tree) == 1:
                for cell, own in ((_ERRORS, ~training), (_ERRORS - 1, training)):
                    s, n = errors.get(cell, (0.0, 0))
                    errors[cell] = (s + float((g[own] ** 2).sum()), n + int(own.sum()))
            at = slot[route_bins(tree, rows["bins"])]
            use = np.flatnonzero(training & drawn(rows["k"], number, settings) & (at >= 0))
            first, g = at[use] * 256, g[use]
            for j in range(features):
                cells = first + rows["bins"][:, j][use]
                total[:, j] += np.bincount(cells, g, len(open_nodes) * 256).reshape(-1, 256)
                count[:, j] += np.bincount(cells, minlength=len(open_nodes) * 256).reshape(-1, 256)
        total, count = total.ravel(), count.ravel()
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([*some.tolist(), *errors], pa.int64()), pa.array([*total[some], *(e[0] for e in errors.values())], pa.float64()),
                                          pa.array([*count[some].tolist(), *(e[1] for e in errors.values())], pa.int64())], names=["cell", "s", "n"])

    rows = table.mapInArrow(sums, "cell long, s double, n long").groupBy("cell").agg(F.sum("s"), F.sum("n"))
    return {r[0]: (r[1], r[2]) for r in rows.collect()}  # at most open nodes x features x bins rows


def best_split(node: Node, g: np.ndarray, n: np.ndarray, edges: list[np.ndarray], settings: Settings) -> tuple[Node, Node, Node] | None:
    """The node with the split of the largest gain that both limits allow, and its children.
    The first of equal splits counts; their gains differ by rounding, which depends on how
    rows are dealt to tasks."""
    def score(g: np.ndarray, n: np.ndarray) -> np.ndarray:
        return g**2 / (n + PENALTY)

    best, whole = None, score(node.gradient, node.rows)
    for j, cuts in enumerate(edges):
        below, rows = np.cumsum(g[j, : len(cuts)]), np.cumsum(n[j, : len(cuts)])
        for missing_left in (False, True) if n[j, 255] else (False,):
            gl, nl = below + missing_left * g[j, 255], rows + missing_left * n[j, 255]
            gain = score(gl, nl) + score(node.gradient - gl, node.rows - nl) - whole
            gain[np.minimum(nl, node.rows - nl) < max(1, settings.min_child_rows)] = -math.inf
            top = gain.max(initial=-math.inf)
            rounding = 1e-9 * (whole + abs(top))
            if top >= max(settings.min_gain, 1e-9) and (best is None or top > best[0].gain + rounding):
                k = int(np.argmax(gain >= top - rounding))
                best = (Node(node.rows, node.gradient, j, k + 1, float(cuts[k]), missing_left, gain=float(gain[k])),
                        Node(int(nl[k]), float(gl[k])), Node(int(node.rows - nl[k]), float(node.gradient - gl[k])))
    return best


def fit_boosted_trees(train: DataFrame, valid: DataFrame, inputs: Sequence[str], label: str, key: str, path: str,
                      settings: Settings = Settings()) -> Ensemble:
    """Fit squared-error trees until ``patience`` rounds bring no lower validation error.

    NULL and NaN inputs are missing, and each split sends them to the better side. Labels must
    be present. ``key`` is a whole number that decides which rows a tree is fitted to. Binned
    rows are written to ``path``. Without training rows, or where no split is allowed, trees
    are single leaves.
    """
    inputs = list(inputs)
    base = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    edges = thresholds(train.select(*[F.col(c).cast("double").alias(c) for c in inputs]), inputs, settings.bins)
    start = store_blocks({0: train, 1: valid}, inputs, label, key, edges, float(base), path)
    model = Ensemble(inputs, base, settings.step)
    table = before = None
    while True:
        done = len(model.trees)
        before, table = table, with_trees(*((table, model.trees[-1:]) if done % RENEWAL else (start, model.trees[:])), len(inputs), settings.step)
        table.persist(StorageLevel.MEMORY_AND_DISK)
        tree, open_nodes = [Node(0, 0.0)], [0]
        for level in range(settings.depth):
            sums = gradient_sums(table, len(inputs), done + 1, tree, open_nodes, settings)
            if level == 0:
                if before is not None:
                    before.unpersist()
                for errors, cell in ((model.valid_rmse, _ERRORS), (model.train_rmse, _ERRORS - 1)):
                    total, rows = sums.pop(cell, (0.0, 0))
                    errors.append(math.sqrt(total / rows) if rows else 0.0)
                if done and (done == settings.max_rounds or done - model.best_round >= settings.patience):
                    table.unpersist()
                    return model
            g, n = np.zeros((len(open_nodes), len(inputs), 256)), np.zeros((len(open_nodes), len(inputs), 256), np.int64)
            for cell, (total, rows) in sums.items():
                g.flat[cell], n.flat[cell] = total, rows
            if level == 0:
                tree[0].rows, tree[0].gradient = int(n[0, 0].sum()), float(g[0, 0].sum())
            next_nodes = []
            for slot, at in enumerate(open_nodes):
                found = best_split(tree[at], g[slot], n[slot], edges, settings)
                if found is not None:
                    tree[at], *children = found
                    tree[at].left, tree[at].right = len(tree), len(tree) + 1
                    next_nodes += [len(tree), len(tree) + 1]
                    tree += children
            open_nodes = [i for i in next_nodes if tree[i].rows >= 2 * max(1, settings.min_child_rows)]
            if not open_nodes:
                break
        model.trees.append(tree)


def save_trees(spark: SparkSession, model: Ensemble, uri: str) -> None:
    """Save the trees up to the best round: a table of nodes, and the settings to apply them with."""
    spark.createDataFrame(model.nodes(model.best_round), NODE_COLUMNS).coalesce(1).write.parquet(f"{uri}/nodes")
    spark.createDataFrame([(model.inputs, model.base, model.step)], "inputs array<string>, base double, step double").coalesce(1).write.parquet(f"{uri}/model")


def load_trees(spark: SparkSession, uri: str) -> Ensemble:
    """A saved model; its nodes are as many as its rounds and depth allow."""
    inputs, base, step = spark.read.parquet(f"{uri}/model").first()
    trees: list[list[Node]] = []
    for r in spark.read.parquet(f"{uri}/nodes").orderBy("tree", "node").collect():
        if r.tree > len(trees):
            trees.append([])
        split = (inputs.index(r.feature), 0, r.threshold, r.missing_left, r.left_node, r.right_node, r.gain) if r.feature is not None else ()
        trees[-1].append(Node(r.rows, r.gradient, *split))
    return Ensemble(list(inputs), base, step, trees)


def predict_trees(model: Ensemble, df: DataFrame, out: str) -> DataFrame:
    """Add the model's prediction for each row as column ``out``."""
    @F.arrow_udf("double")
    def predicted(*columns: pa.Array) -> pa.Array:
        return pa.array(model.predict(np.stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in columns], axis=1)))

    return df.withColumn(out, predicted(*[F.col(c).cast("double") for c in model.inputs]))
