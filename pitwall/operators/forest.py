"""A random forest grown node by node, without a job for every few nodes.

Each row is a line of bin numbers. Nodes with very many rows are split from histograms that all tasks add up, a level of all trees at
once. A node with fewer rows gets these sent to one task, which grows everything below it. What is drawn by chance (how
often a row counts for a tree, which inputs a node chooses from) follows from hashes of the row and the node, so the same rows give
the same forest however they are dealt out. The rules are those of MLlib's ``RandomForestClassifier`` with two
classes and Gini impurity, and the result is a ``RandomForestClassificationModel``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.boosting import as_model, bin_limits, inputs_per_node, keyed_rows, mixed

#: A node with more rows than this is split by all tasks together.
MOST_ROWS_OF_A_NODE = 1 << 20
#: Rows that a task holds at most, on average, when it deals them out to trees.
MOST_ROWS_PER_TASK = 1 << 19
#: About the bytes of rows that a task gets to grow trees from.
BYTES_PER_TASK = 1 << 27

NODE = "tree int, node long, feature int, bin int, gain double, others long, podiums long"


@dataclass(frozen=True)
class Rules:
    """What a task must know to grow its part of the forest."""

    trees: int
    depth: int
    least: int
    inputs: int
    chosen: int
    bins: int
    weights: tuple[float, float]
    seed: int
    share: float
    bootstrap: bool

    def times(self, key: np.ndarray, tree: int) -> np.ndarray:
        """How often each row counts for a tree."""
        drawn = (mixed(key ^ mixed(np.uint64([self.seed + tree]))) >> np.uint64(11)) * 2.0 ** -53
        if not self.bootstrap:
            return (drawn < self.share).astype(np.uint8)
        chances = [math.exp(-self.share) * self.share ** k / math.factorial(k) for k in range(20)]
        return np.searchsorted(np.cumsum(chances), drawn, side="right").astype(np.uint8)

    def choices(self, nodes: np.ndarray, tree: int) -> np.ndarray:
        """The inputs that each node chooses from, in ascending order."""
        if self.chosen >= self.inputs:
            return np.tile(np.arange(self.inputs), (len(nodes), 1))
        own = mixed(nodes.astype(np.uint64) ^ mixed(np.uint64([self.seed + tree + (1 << 32)])))
        order = mixed(own[:, None] + np.arange(1, self.inputs + 1, dtype=np.uint64))
        return np.sort(np.argpartition(order, self.chosen - 1, axis=1)[:, :self.chosen], axis=1)


def _sums(codes: np.ndarray, rows: np.ndarray, slot: np.ndarray, own: np.ndarray, times: np.ndarray, nodes: int, choice: np.ndarray, bins: int) -> np.ndarray:
    """Rows by node, bin and class, for one input of each node. ``own`` is a row's class."""
    code = codes.ravel()[rows * codes.shape[1] + choice[slot]]
    return np.bincount((slot * 2 + own) * bins + code, times, nodes * 2 * bins).reshape(nodes, 2, bins)


def _impurity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    whole = a + b
    return 1 - (a / whole) ** 2 - (b / whole) ** 2


def _best(sums: Iterator[np.ndarray], choices: np.ndarray, rules: Rules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input, bin and gain of the best split of each node; the input is -1 where no split lowers the impurity."""
    nodes = np.arange(len(choices))
    feature, at, most = np.full(len(nodes), -1), np.zeros(len(nodes), int), np.zeros(len(nodes))
    for j, part in enumerate(sums):
        left = np.cumsum(part, axis=2)
        whole = left[:, :, -1:]
        rest = whole - left
        # Only bins with rows can end a side, and both sides need enough of them.
        node, end = np.nonzero((part.sum(axis=1) > 0) & (left.sum(axis=1) >= rules.least) & (rest.sum(axis=1) >= rules.least))
        if not len(node):
            continue
        a, b = (left[node, k, end] * rules.weights[k] for k in (0, 1))
        c, d = (rest[node, k, end] * rules.weights[k] for k in (0, 1))
        total = a + b + c + d
        found = _impurity(a + c, b + d) - (a + b) / total * _impurity(a, b) - (c + d) / total * _impurity(c, d)
        gain = np.full(part.shape[::2], -1.0)
        gain[node, end] = found
        best = gain.argmax(axis=1)
        gain = gain[nodes, best]
        # Rounding can leave a trace of gain where both sides are alike.
        better = gain > np.maximum(most, 1e-12)
        feature[better], at[better], most[better] = choices[better, j], best[better], gain[better]
    return feature, at, most


def _grown(root: int, tree: int, codes: np.ndarray, own: np.ndarray, times: np.ndarray, rules: Rules) -> list[np.ndarray]:
    """The columns of ``NODE`` after the tree, for ``root`` and all nodes below it. The children of node i are 2i+1 and 2i+2."""
    out, nodes = [], np.array([root], np.int64)
    rows, slot = np.arange(len(own)), np.zeros(len(own), np.int64)
    for level in range((root + 1).bit_length() - 1, rules.depth + 1):
        counts = np.bincount(slot * 2 + own, times, 2 * len(nodes)).reshape(-1, 2).astype(np.int64)
        feature, at, gain = np.full(len(nodes), -1), np.zeros(len(nodes), int), np.zeros(len(nodes))
        open_ = np.flatnonzero((counts > 0).all(axis=1) & (counts.sum(axis=1) >= 2 * rules.least)) if level < rules.depth else []
        if len(open_):
            place = np.full(len(nodes), -1)
            place[open_] = np.arange(len(open_))
            slot = place[slot]
            kept = slot >= 0
            rows, slot, own, times = rows[kept], slot[kept], own[kept], times[kept]
            choices = rules.choices(nodes[open_], tree)
            parts = (_sums(codes, rows, slot, own, times, len(open_), choices[:, j], rules.bins) for j in range(choices.shape[1]))
            feature[open_], at[open_], gain[open_] = _best(parts, choices, rules)
        out.append((nodes, feature, at, gain, counts[:, 0], counts[:, 1]))
        split = np.flatnonzero(feature >= 0)
        if not len(split):
            break
        place = np.full(len(nodes), -1)
        place[split] = np.arange(len(split))
        slot = open_[slot]
        kept = place[slot] >= 0
        rows, slot, own, times = rows[kept], slot[kept], own[kept], times[kept]
        right = codes.ravel()[rows * codes.shape[1] + feature[slot]] > at[slot]
        slot = 2 * place[slot] + right
        nodes = np.stack([2 * nodes[split] + 1, 2 * nodes[split] + 2], axis=1).ravel()
    return [np.concatenate(column) for column in zip(*out, strict=True)]


def _block(batches: Iterator[pa.RecordBatch], edges: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """All rows of a task: bin numbers (rows x inputs), class and key."""
    codes, own, key = [], [], []
    for batch in batches:
        column = lambda k: batch.column(k).to_numpy(zero_copy_only=False)
        own.append((column(0) > 0).astype(np.uint8))
        key.append(column(1).view(np.uint64))
        codes.append(np.stack([np.searchsorted(e, column(k)).astype(np.uint16) for k, e in enumerate(edges, 2)], axis=1))
    return (np.concatenate(codes), np.concatenate(own), np.concatenate(key)) if codes else None


def _reached(codes: np.ndarray, splits: dict[int, tuple[int, int]]) -> np.ndarray:
    """The node that each row has reached by the splits known so far."""
    at = np.zeros(len(codes), np.int64)
    for node in sorted(splits):
        feature, limit = splits[node]
        here = np.flatnonzero(at == node)
        at[here] = 2 * node + 1 + (codes[here, feature] > limit)
    return at


def _table(tree: int, columns: Sequence[np.ndarray]) -> pa.Table:
    names = [part.split()[0] for part in NODE.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
    values = [np.full(len(columns[0]), tree), *columns]
    return pa.table([pa.array(v).cast(k) for v, k in zip(values, kinds, strict=True)], names)


def _split_wide(rows: DataFrame, edges: list[np.ndarray], rules: Rules, splits: dict[int, dict], wide: dict[int, list[int]]) -> DataFrame:
    """Split the ``wide`` nodes of each tree from the sums of all tasks. Rows of ``NODE``, each followed by its children's counts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _block(batches, edges)
        for tree, nodes in wide.items() if block else ():
            codes, own, key = block
            times, at = rules.times(key, tree), _reached(codes, splits[tree])
            for node in nodes:
                part = np.flatnonzero((at == node) & (times > 0))
                slot = np.zeros(len(part), np.int64)
                choice = rules.choices(np.array([node]), tree)
                sums = np.stack([_sums(codes, part, slot, own[part], times[part], 1, choice[:, j], rules.bins)[0] for j in range(choice.shape[1])])
                yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([node], pa.int64()), pa.array([sums.astype(np.int64).tobytes()], pa.binary())],
                                                 ["tree", "node", "sums"])

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        tree, node = (k.as_py() for k in key)
        choice = rules.choices(np.array([node]), tree)
        sums = sum(np.frombuffer(s.as_py(), np.int64) for s in table.column("sums")).reshape(choice.shape[1], 1, 2, rules.bins)
        feature, at, gain = _best(iter(sums), choice, rules)
        if (node + 1).bit_length() > rules.depth:
            feature[0] = -1
        counts = sums[0, 0].sum(axis=1)
        left = sums[list(choice[0]).index(feature[0]), 0, :, :at[0] + 1].sum() if feature[0] >= 0 else 0
        found = _table(tree, [np.array([node]), feature, at, gain, counts[:1], counts[1:]])
        return found.append_column("left", pa.array([int(left)], pa.int64()))

    return rows.mapInArrow(add, "tree int, node long, sums binary").groupBy("tree", "node").applyInArrow(choose, f"{NODE}, left long")


def _finish(rows: DataFrame, edges: list[np.ndarray], rules: Rules, splits: dict[int, dict], ready: dict[int, list[int]], tasks: int) -> DataFrame:
    """Everything from the ``ready`` nodes of each tree downwards, each grown where all of its rows are."""
    kind = np.min_scalar_type(rules.bins - 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _block(batches, edges)
        for tree, nodes in ready.items() if block else ():
            codes, own, key = block
            times, at = rules.times(key, tree), _reached(codes, splits[tree])
            for node in nodes:
                part = np.flatnonzero((at == node) & (times > 0))
                values = (codes[part].astype(kind), own[part], times[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree], pa.int32()), pa.array([node], pa.int64()), *[pa.array([v.tobytes()], pa.binary()) for v in values]],
                    ["tree", "node", "codes", "own", "times"])

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        tree, node = (k.as_py() for k in key)
        joined = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])
        return _table(tree, _grown(node, tree, joined("codes", kind).reshape(-1, rules.inputs), joined("own", np.uint8), joined("times", np.uint8), rules))

    dealt = rows.mapInArrow(deal, "tree int, node long, codes binary, own binary, times binary")
    return dealt.repartition(tasks, "tree", "node").groupBy("tree", "node").applyInArrow(grow, NODE)


def _numbered(edges: list[np.ndarray], weights: tuple[float, float]):
    """Number the nodes of a tree from its root, and join leaves that say the same, as MLlib does."""
    def number(table: pa.Table) -> pa.Table:
        tree = table.column("tree")[0].as_py()
        table = table.sort_by("node")
        node, feature, at, gain, others, podiums = (table.column(k).to_numpy().copy() for k in range(1, 7))
        a, b = others * weights[0], podiums * weights[1]
        says, kept = (b > a).astype(float), np.ones(len(node), bool)
        child = np.searchsorted(node, 2 * node + 1)
        level = np.frexp((node + 1).astype(float))[1]
        for depth in range(level.max(), 0, -1):
            i = np.flatnonzero((level == depth) & (feature >= 0))
            left = child[i]
            same = (feature[left] < 0) & (feature[left + 1] < 0) & (says[left] == says[left + 1])
            feature[i[same]] = -1
            kept[left[same]] = kept[left[same] + 1] = False
        number = np.cumsum(kept) - 1
        split = feature[kept] >= 0
        below = np.where(split, number[np.minimum(child[kept], len(node) - 1)], -1)
        limit = [float(edges[f][k]) if f >= 0 else None for f, k in zip(feature[kept], at[kept], strict=True)]
        return pa.table({
            "tree": pa.array(np.full(len(below), tree), pa.int32()), "id": pa.array(number[kept], pa.int32()), "says": says[kept],
            "impurity": _impurity(a, b)[kept], "a": a[kept], "b": b[kept], "n": (others + podiums)[kept], "gain": np.where(split, gain[kept], -1.0),
            "left": pa.array(below, pa.int32()), "right": pa.array(np.where(split, below + 1, -1), pa.int32()),
            "feature": pa.array(feature[kept], pa.int32()), "limit": pa.array(limit, pa.float64())})
    return number


def fit_random_forest(train: DataFrame, columns: Sequence[str], estimator: RandomForestClassifier, weights: tuple[float, float] = (1.0, 1.0)) -> RandomForestClassificationModel:
    """Fit what ``estimator`` describes on the numeric ``columns`` of ``train``, whose label is 0 or 1.

    ``weights`` are those of the two classes. It follows the estimator's trees, depth, rows per node, inputs per node, bins,
    bootstrap, share of rows and seed. Bin limits come from about ``maxBins`` squared rows, as in MLlib; everything else uses all rows.
    """
    sc = train.sparkSession.sparkContext
    rows, count = keyed_rows(train, columns, estimator.getLabelCol())
    edges = bin_limits(rows, count, estimator.getMaxBins(), weights)
    rules = Rules(
        trees=estimator.getNumTrees(), depth=estimator.getMaxDepth(), least=estimator.getMinInstancesPerNode(), inputs=len(columns),
        chosen=inputs_per_node("sqrt" if estimator.getFeatureSubsetStrategy() == "auto" else estimator.getFeatureSubsetStrategy(), len(columns)),
        bins=max(len(e) for e in edges) + 1, weights=weights, seed=estimator.getSeed() % 2 ** 31, share=estimator.getSubsamplingRate(), bootstrap=estimator.getBootstrap())
    rows = rows.coalesce(max(sc.defaultParallelism, math.ceil(count / MOST_ROWS_PER_TASK)))
    splits: dict[int, dict] = {tree: {} for tree in range(rules.trees)}
    ready, wide, upper = {}, {}, []
    for tree in splits:
        (wide if count > MOST_ROWS_OF_A_NODE else ready)[tree] = [0]
    while wide:
        # One row per node with more rows than MOST_ROWS_OF_A_NODE.
        found, wide = _split_wide(rows, edges, rules, splits, wide).collect(), {}
        for *node, left in found:
            upper.append(tuple(node))
            tree, at, feature, limit, _, others, podiums = node
            if feature >= 0:
                splits[tree][at] = (feature, limit)
                for child, size in ((2 * at + 1, left), (2 * at + 2, others + podiums - left)):
                    (wide if size > MOST_ROWS_OF_A_NODE else ready).setdefault(tree, []).append(child)
    tasks = max(4 * sc.defaultParallelism, count * rules.trees * len(columns) // BYTES_PER_TASK)
    nodes = _finish(rows, edges, rules, splits, ready, tasks)
    if upper:
        nodes = nodes.union(train.sparkSession.createDataFrame(upper, NODE))
    names = ("tree int, id int, says double, impurity double, a double, b double, n long, gain double, left int, right int, feature int, limit double")
    nodes = nodes.groupBy("tree").applyInArrow(_numbered(edges, weights), names)
    limit = F.when(F.col("limit").isNull(), F.array().cast("array<double>")).otherwise(F.array("limit"))
    split = F.struct("feature", limit, F.lit(-1))
    nodes = nodes.select("tree", F.struct("id", "says", "impurity", F.array("a", "b"), "n", "gain", "left", "right", split))
    return as_model(train, estimator, nodes, [1.0] * rules.trees, len(columns), RandomForestClassificationModel)
