"""Boosted trees grown from histograms, in one small Spark job for each tree or for each level of a tree.

The rows lie in a few cached blocks: inputs as bin numbers, label, and margin so far. A task adds up
the residuals of its rows by node, input and bin; the sums alone go to the driver, which picks the splits. In a table of moderate
size only the root is split this way. The rows of each of its children then go to one task, which grows the tree below it and adds up the
next root. Sums are of whole numbers, so the same rows give the same trees however they are dealt out. The rules are those of
MLlib's ``GBTClassifier`` with logistic loss, and the result is a ``GBTClassificationModel``.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import fresh_dir

#: Rows per task. A task costs several milliseconds in each of many short jobs, as much as some ten thousand rows.
ROWS_PER_BLOCK = 32768
#: A task never has more rows than this on average, however few cores there are.
MOST_ROWS_PER_BLOCK = 1 << 20
#: With more rows than this, every level of a tree is split from the sums of all tasks, and no rows are moved.
MOST_ROWS_DEALT = 1 << 19
#: Where rows are dealt out, so many trees are added to their margins on the way before the margins are stored again.
TREES_ON_THE_WAY = 16
#: Residuals are rounded to this part of one, so that their sums are exact.
UNIT = 2.0 ** -24
#: Margins are worked out afresh from all trees after so many rounds, which keeps the lineage short.
ROUNDS_PER_LINEAGE = 32
#: Beyond so many tasks, their sums are added up on the executors first.
SUMS_TO_DRIVER = 32
#: A tree's nodes as MLlib stores them.
NODES = ("tree int, node struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long, gain: double, "
         "leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


@dataclass
class Tree:
    """A binary tree by position: the children of node i are 2i+1 and 2i+2. ``feature`` is -1 where there is no split."""

    feature: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    count: np.ndarray
    total: np.ndarray
    weight: float

    @classmethod
    def empty(cls, depth: int, weight: float) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.full(n, -1, np.int16), np.zeros(n, np.int32), np.full(n, -1.0), np.zeros(n, np.int64), np.zeros(n), weight)

    def values(self) -> np.ndarray:
        """The mean residual of each node."""
        return self.total / np.maximum(self.count, 1)


@dataclass
class Block:
    codes: np.ndarray  # inputs x rows
    label: np.ndarray  # -1 or 1
    key: np.ndarray
    margin: np.ndarray

    def part(self, rows: np.ndarray) -> Block:
        return Block(self.codes[:, rows], self.label[rows], self.key[rows], self.margin[rows])


@dataclass(frozen=True)
class Rules:
    """What decides how a tree grows, besides the rows."""

    depth: int
    bins: tuple[int, ...]
    step: float
    share: float
    inputs: int
    least: int
    seed: int

    def chosen(self, nodes: np.ndarray, number: int) -> np.ndarray:
        """Which inputs each node of a tree chooses from: a hash of the tree, the node and the input decides."""
        own = mixed(nodes.astype(np.uint64) ^ mixed(np.array([self.seed + number], np.uint64)))
        order = mixed(own[:, None] + np.arange(1, len(self.bins) + 1, dtype=np.uint64))
        return np.argsort(np.argsort(order, axis=1), axis=1) < self.inputs


def bin_edges(values: np.ndarray, bins: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Upper limits of all bins but the last: between all distinct values where these are few, else at quantiles."""
    distinct, which = np.unique(values, return_inverse=True)
    counts = np.bincount(which, weights)
    middle = (distinct[:-1] + distinct[1:]) / 2
    if len(middle) < bins:
        return middle
    below = np.cumsum(counts)[:-1]
    wanted = np.arange(1, bins) * (counts.sum() / bins)
    return middle[np.unique(np.minimum(np.searchsorted(below, wanted), len(middle) - 1))]


def keyed_rows(train: DataFrame, columns: Sequence[str], label: str) -> tuple[DataFrame, int]:
    """Label, a hash of the inputs, and the inputs as numbers; and how many rows there are."""
    values = [F.col(c).cast("double").alias(f"_{k}") for k, c in enumerate(columns)]
    rows = train.select(F.col(label).cast("double").alias("_label"), F.xxhash64(*columns).alias("_key"), *values)
    count, labelled = rows.agg(F.count(F.lit(1)), F.count("_label")).first()
    if not count or labelled < count:
        raise ValueError("a model needs rows to be fitted on, and each of them needs a label")
    return rows, count


def bin_limits(rows: DataFrame, count: int, most: int, weights: Sequence[float] | None = None) -> list[np.ndarray]:
    """``bin_edges`` of each input of ``keyed_rows``, from about ``most`` squared rows, which weigh by class if so wished."""
    sample = rows.where(F.pmod("_key", F.lit(count)) < max(most ** 2, 10000)).toArrow()
    own = None if weights is None else np.where(sample.column(0).to_numpy() > 0, weights[1], weights[0])
    return [bin_edges(sample.column(k).to_numpy(), most, own) for k in range(2, sample.num_columns)]


def _blocks(edges: list[np.ndarray], kind: np.dtype):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, label, key = [], [], []
        for batch in batches:
            column = lambda k: batch.column(k).to_numpy(zero_copy_only=False)
            label.append(np.where(column(0) > 0, 1, -1).astype(np.int8))
            key.append(column(1).view(np.uint64))
            codes.append(np.stack([np.searchsorted(e, column(k)).astype(kind) for k, e in enumerate(edges, 2)]))
        if codes:
            parts = (np.concatenate(codes, axis=1), np.concatenate(label), np.concatenate(key))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["codes", "label", "key"])
    return pack


def _unpack(row, kind: np.dtype) -> Block:
    label = np.frombuffer(row.label, np.int8)
    return Block(np.frombuffer(row.codes, kind).reshape(-1, len(label)), label, np.frombuffer(row.key, np.uint64), np.zeros(len(label)))


def _place(codes: np.ndarray, tree: Tree, depth: int) -> np.ndarray:
    """The node that each row has reached after ``depth`` levels."""
    at, rows = np.zeros(codes.shape[1], np.int64), np.arange(codes.shape[1])
    for _ in range(depth):
        feature = tree.feature[at]
        at = np.where(feature < 0, at, 2 * at + 1 + (codes[feature, rows] > tree.bin[at]))
    return at


def _advance(block: Block, trees: Sequence[Tree], depth: int) -> Block:
    margin = block.margin.copy()
    for tree in trees:
        margin += tree.weight * tree.values()[_place(block.codes, tree, depth)]
    return Block(block.codes, block.label, block.key, margin)


def mixed(key: np.ndarray) -> np.ndarray:
    """A hash of each number, random in its upper 53 bits."""
    h = key * np.uint64(0x9E3779B97F4A7C15)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _drawn(key: np.ndarray, seed: int, share: float) -> np.ndarray:
    """Which rows take part in a round: a hash of the row and the seed decides."""
    return (mixed(key ^ np.uint64(seed)) >> np.uint64(11)) < np.uint64(int(share * 2 ** 53))


def _sums(block: Block, tree: Tree, level: int, slots: np.ndarray, rules: Rules, number: int) -> np.ndarray:
    """Rows and residuals by slot and bin, for the nodes of ``level`` that have a slot."""
    slot = slots[_place(block.codes, tree, level)]
    rows = np.flatnonzero((slot >= 0) & _drawn(block.key, rules.seed + number, rules.share))
    slot, y = slot[rows], block.label[rows].astype(float)
    residual = 4 * y / (1 + np.exp(np.minimum(2 * y * block.margin[rows], 700))) if number else y
    residual = np.rint(residual / UNIT)
    wide = slots.max() + 1
    out = np.empty((2, wide, sum(rules.bins)), np.int64)
    start = 0
    for codes, n in zip(block.codes, rules.bins, strict=True):
        cell = slot * n + codes[rows]
        out[0, :, start:start + n] = np.bincount(cell, minlength=wide * n).reshape(wide, n)
        out[1, :, start:start + n] = np.bincount(cell, residual, wide * n).reshape(wide, n)
        start += n
    return out


def _root_sums(block: Block, rules: Rules, number: int) -> np.ndarray:
    return _sums(block, Tree.empty(0, 1.0), 0, np.array([0]), rules, number)


def _added(parts: RDD) -> np.ndarray:
    return parts.treeReduce(np.add) if parts.getNumPartitions() > SUMS_TO_DRIVER else sum(parts.collect())


def _split(tree: Tree, nodes: np.ndarray, sums: np.ndarray, rules: Rules, number: int) -> None:
    """Give each of ``nodes`` the split that lowers the variance of its residuals most, if one does."""
    bins = rules.bins
    starts = np.cumsum([0, *bins[:-1]])
    ends = starts + np.array(bins) - 1
    owner = np.repeat(np.arange(len(bins)), bins)
    count, total = np.cumsum(sums, axis=2)
    before = lambda x: np.where(starts > 0, x[:, starts - 1], 0)
    n, g = count[:, ends[0], None], total[:, ends[0], None]
    left_n, left_g = count - before(count)[:, owner], total - before(total)[:, owner]
    right_n, right_g = n - left_n, g - left_g
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left_g * UNIT) ** 2 / left_n + (right_g * UNIT) ** 2 / right_n - (g * UNIT) ** 2 / n
    allowed = rules.chosen(nodes, number)
    gain = np.where((left_n >= rules.least) & (right_n >= rules.least) & allowed[:, owner], gain, -1.0)
    best = gain.argmax(axis=1)
    each = np.arange(len(nodes))
    # Rounding can leave a trace of gain where all residuals are equal.
    good = gain[each, best] > 1e-12 * n[:, 0]
    at, best, each = nodes[good], best[good], each[good]
    tree.feature[at], tree.bin[at] = owner[best], best - starts[owner[best]]
    tree.gain[at] = gain[each, best] / n[each, 0]
    for child, rows, residuals in ((2 * at + 1, left_n, left_g), (2 * at + 2, right_n, right_g)):
        tree.count[child], tree.total[child] = rows[each, best], residuals[each, best] * UNIT


def _grow(tree: Tree, top: int, depth: int, add: Callable[[int, np.ndarray], np.ndarray], rules: Rules, number: int) -> None:
    """Grow ``tree`` from its node ``top`` down to ``depth``. ``add`` gives the sums of a level's nodes that have a slot."""
    nodes, known = np.array([top]), None
    for level in range((top + 1).bit_length() - 1, depth):
        # Of two siblings, only the smaller is added up. The other one is the rest of their parent.
        small = nodes if known is None else np.where(tree.count[nodes[::2]] <= tree.count[nodes[1::2]], nodes[::2], nodes[1::2])
        slots = np.full(len(tree.feature), -1)
        slots[small] = np.arange(len(small))
        found = add(level, slots)
        if known is None:
            sums, first = found, rules.bins[0]
            tree.count[top], tree.total[top] = found[0, 0, :first].sum(), found[1, 0, :first].sum() * UNIT
        else:
            sums = np.empty((2, len(nodes), found.shape[2]), np.int64)
            other = np.where(small == nodes[::2], 1, 0)
            pair = 2 * np.arange(len(small))
            sums[:, pair + 1 - other], sums[:, pair + other] = found, known - found
        _split(tree, nodes, sums, rules, number)
        parents = tree.feature[nodes] >= 0
        if not parents.any():
            break
        known = sums[:, parents]
        nodes = np.stack([2 * nodes[parents] + 1, 2 * nodes[parents] + 2], axis=1).ravel()


def _grow_dealt(state: RDD, late: Sequence[Tree], tree: Tree, rules: Rules, number: int) -> np.ndarray:
    """Grow ``tree`` below its root, each side where all of its rows are; return the sums of the next tree's root."""
    def deal(block: Block) -> Iterator[tuple[int, Block]]:
        block = _advance(block, late, rules.depth)
        side = _place(block.codes, tree, 1)
        return ((node, block.part(np.flatnonzero(side == node))) for node in (1, 2))

    def finish(parts: Iterator[tuple[int, Block]]) -> Iterator[tuple[int, Tree, bytes]]:
        nodes, blocks = zip(*parts, strict=True)
        block = Block(*(np.concatenate([getattr(b, f.name) for b in blocks], axis=-1) for f in fields(Block)))
        _grow(tree, nodes[0], rules.depth, lambda level, slots: _sums(block, tree, level, slots, rules, number), rules, number)
        # Packed, as a result of more than 64 KB can take twice as long to arrive.
        yield nodes[0], tree, zlib.compress(_root_sums(_advance(block, [tree], rules.depth), rules, number + 1).tobytes(), 1)

    following = 0
    for node, grown, sums in state.flatMap(deal).partitionBy(2, lambda node: node - 1).mapPartitions(finish).collect():
        for level in range(rules.depth):
            own = slice((node + 1 << level) - 1, (node + 2 << level) - 1)
            for f in ("feature", "bin", "gain", "count", "total"):
                getattr(tree, f)[own] = getattr(grown, f)[own]
        following = following + np.frombuffer(zlib.decompress(sums), np.int64)
    return following.reshape(2, 1, -1)


def _nodes(tree: Tree, number: int, edges: list[np.ndarray]) -> list[tuple]:
    """The tree's nodes as MLlib stores them: numbered from the root, each left subtree before the right one."""
    out, values = [], tree.values()

    def add(i: int) -> int:
        own, feature, value = len(out), int(tree.feature[i]), float(values[i])
        out.append(None)
        left, right = (add(2 * i + 1), add(2 * i + 2)) if feature >= 0 else (-1, -1)
        split = (feature, [float(edges[feature][tree.bin[i]])] if feature >= 0 else [], -1)
        count, total = int(tree.count[i]), float(tree.total[i])
        out[own] = (number, (own, value, 0.0, [float(count), total, 0.0], count, float(tree.gain[i]), left, right, split))
        return own

    add(0)
    return out


def as_model(train: DataFrame, estimator: Estimator, nodes: DataFrame, weights: Sequence[float], inputs: int, kind: type) -> Model:
    """An MLlib model with these ``nodes``: a model of one tree is saved, and saved again with all trees in its place.

    ``nodes`` has the number of the tree and the node as MLlib stores it; ``weights`` has one number for each tree.
    """
    spark = train.sparkSession
    path = fresh_dir(spark, "trees")
    # Two made-up rows, only to have MLlib write the form of such a model.
    form = spark.createDataFrame([(float(k), Vectors.dense([float(k)] * inputs)) for k in (0, 1)], ["label", "features"]).coalesce(1)
    trees = "maxIter" if estimator.hasParam("maxIter") else "numTrees"
    plain = {estimator.getParam(trees): 1, estimator.labelCol: "label", estimator.featuresCol: "features"}
    small = estimator.copy(plain)
    small.clear(small.weightCol)
    small.fit(form).write().save(f"{path}/form")
    about = json.loads(spark.read.text(f"{path}/form/metadata").first()[0])
    about["numTrees"] = about["paramMap"][trees] = len(weights)
    about["paramMap"] |= {"labelCol": estimator.getLabelCol(), "featuresCol": estimator.getFeaturesCol()}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/model/metadata")
    schema = spark.read.parquet(f"{path}/form/data").schema
    nodes.select(*[F.col(old).cast(new.dataType).alias(new.name) for old, new in zip(nodes.columns, schema, strict=True)]).write.parquet(f"{path}/model/data")
    form = spark.read.parquet(f"{path}/form/treesMetadata")
    _, text, _ = form.first()
    spark.createDataFrame([(k, text, weight) for k, weight in enumerate(weights)], form.schema).coalesce(1).write.parquet(f"{path}/model/treesMetadata")
    return kind.load(f"{path}/model")


def inputs_per_node(strategy: str, inputs: int) -> int:
    """How many inputs a node chooses from: a strategy's name, a share, or a number, as MLlib reads them."""
    named = {"auto": inputs, "all": inputs, "sqrt": inputs ** 0.5, "log2": max(1, math.log2(inputs)), "onethird": inputs / 3}
    if strategy in named:
        return math.ceil(named[strategy])
    return min(inputs, int(strategy)) if strategy.isdigit() else math.ceil(float(strategy) * inputs)


def fit_boosted_trees(train: DataFrame, columns: Sequence[str], estimator: GBTClassifier) -> GBTClassificationModel:
    """Fit what ``estimator`` describes on the numeric ``columns`` of ``train``, whose label is 0 or 1.

    It follows the estimator's rounds, depth, step size, shares of rows and inputs, bins, rows per node and seed.
    Bin limits come from about ``maxBins`` squared rows, as in MLlib; everything else uses all rows.
    """
    sc = train.sparkSession.sparkContext
    most, depth, seed = estimator.getMaxBins(), estimator.getMaxDepth(), estimator.getSeed() % 2 ** 63
    rows, count = keyed_rows(train, columns, estimator.getLabelCol())
    edges = bin_limits(rows, count, most)
    tasks = max(1, min(sc.defaultParallelism, count // ROWS_PER_BLOCK), math.ceil(count / MOST_ROWS_PER_BLOCK))
    kind = np.min_scalar_type(most - 1)
    packed = rows.coalesce(tasks).mapInArrow(_blocks(edges, kind), "codes binary, label binary, key binary")
    base = packed.rdd.map(lambda row: _unpack(row, kind)).persist(StorageLevel.MEMORY_AND_DISK)
    rules = Rules(depth=depth, bins=tuple(len(e) + 1 for e in edges), step=estimator.getStepSize(), share=estimator.getSubsamplingRate(),
                  inputs=inputs_per_node(estimator.getFeatureSubsetStrategy(), len(columns)), least=estimator.getMinInstancesPerNode(), seed=seed)
    dealt = count <= MOST_ROWS_DEALT
    trees: list[Tree] = []
    # ``late`` are the trees that the margins of ``state`` don't have yet, and ``root`` the sums of the next root, where known.
    state, late, root = base, [], None
    try:
        for k in range(estimator.getMaxIter()):
            before = state
            if k % ROUNDS_PER_LINEAGE == 0 and k:
                so_far = sc.broadcast(list(trees))
                state, late = base.map(lambda b, t=so_far: _advance(b, t.value, depth)).persist(StorageLevel.MEMORY_AND_DISK), []
            elif len(late) >= (TREES_ON_THE_WAY if dealt else 1):
                state, late = before.map(lambda b, t=late: _advance(b, t, depth)).persist(StorageLevel.MEMORY_AND_DISK), []
            tree = Tree.empty(depth, rules.step if k else 1.0)
            if dealt:
                if root is None:
                    root = _added(state.map(lambda b, t=late, n=k: _root_sums(_advance(b, t, depth), rules, n)))
                _grow(tree, 0, min(depth, 1), lambda level, slots, r=root: r, rules, k)
                root = _grow_dealt(state, late, tree, rules, k) if tree.feature[0] >= 0 else None
            else:
                _grow(tree, 0, depth, lambda level, slots, s=state, t=tree, n=k: _added(s.map(lambda b: _sums(b, t, level, slots, rules, n))), rules, k)
            trees.append(tree)
            late = [*late, tree]
            if before is not base and before is not state:
                before.unpersist()
    finally:
        state.unpersist()
        base.unpersist()
    nodes = [row for k, tree in enumerate(trees) for row in _nodes(tree, k, edges)]
    stored = train.sparkSession.createDataFrame(nodes, NODES, verifySchema=False).coalesce(1)
    return as_model(train, estimator, stored, [tree.weight for tree in trees], len(columns), GBTClassificationModel)
