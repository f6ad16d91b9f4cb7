"""Mining hard negatives by inner product, through an R-tree packed by sort-tile-recursive.

Vectors are sorted into tiles, and the smallest tiles are pages of the tree with a box around their vectors:
the least and greatest value of each component. Against an anchor, each component of a box gives an interval
of products, so a box has an upper and a lower bound for the scores inside. A search takes boxes from a queue,
those with the highest upper bound first. It skips boxes outside the window of wanted scores and ends when the
next one lies strictly below the last of the best scores found.

The index is a table of pages. Each group of pages is searched for a bounded number of anchors at a time, and
the best of all groups are put together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import cut

#: Vectors in a page, vectors of a slice, boxes that a box of the next level holds.
PAGE_ROWS, TILED_ROWS, FANOUT = 512, 8192, 8
#: Vectors and anchors that one task searches together.
GROUP_ROWS, ANCHORS = 8192, 2048
#: Sums of products stay exact in doubles up to this component for up to 512 components.
LARGEST = 1 << 22
PAGES = "cell long, page long, size int, ids array<long>, labels array<long>, rows binary"
_PAGE = pa.schema([("cell", pa.int64()), ("page", pa.int64()), ("size", pa.int32()), ("ids", pa.list_(pa.int64())),
                   ("labels", pa.list_(pa.int64())), ("rows", pa.binary())])


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the components times ``scale`` rounded down, of rows that can be scored.

    Rows without an id, a label or a vector are left out, and so are empty vectors and those with a component
    that is null, not finite, or over ``LARGEST`` after scaling. Of rows that share an id, one stays.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fine = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine & (F.size("embedding") > 0))
            .select("vec_id", F.struct(F.col("label").cast("long").alias("label"),
                                       F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector")).alias("_own"))
            .groupBy("vec_id").agg(F.min("_own").alias("_own")).select("vec_id", "_own.label", "_own.vector"))


def tiles(rows: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """Indexes of ``rows`` in tiles of at most ``PAGE_ROWS``: sorted and sliced by one component after the other."""
    at = np.arange(len(rows))
    if len(rows) <= PAGE_ROWS:
        yield at
        return
    pages = -(-len(rows) // PAGE_ROWS)
    slices = pages if axis + 1 >= rows.shape[1] else max(2, round(pages**0.5))
    at = np.argsort(rows[:, axis], kind="stable")
    for part in np.array_split(at, slices):
        if len(part) <= PAGE_ROWS or axis + 1 >= rows.shape[1]:
            yield part
        else:
            yield from (part[tile] for tile in tiles(rows[part], axis + 1))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _paged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages of a task's vectors, tiled by up to ``TILED_ROWS`` of one length."""
    cell, page = TaskContext.get().partitionId(), 0

    def pages(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal page
        table = pa.Table.from_batches(held).combine_chunks()
        sizes = table["size"].to_numpy()
        for size in np.unique(sizes):
            own = table.filter(pa.array(sizes == size))
            ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
            rows = _matrix(own["vector"].combine_chunks())
            found = []
            for tile in tiles(rows):
                found.append({"cell": cell, "page": page, "size": int(size), "ids": ids[tile], "labels": labels[tile],
                              "rows": rows[tile].astype("<i4").tobytes()})
                page += 1
            yield pa.RecordBatch.from_pylist(found, _PAGE)

    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= TILED_ROWS:
            yield from pages(held)
            held, count = [], 0
    if count:
        yield from pages(held)


def index(vectors: DataFrame) -> DataFrame:
    """Pages of the R-tree over ``usable_vectors``, stored in the shared folder.

    The first sort, by label and the first component, is Spark's; ties are split by a hash, so many equal
    vectors still spread over tasks. Each task tiles its slice by the other components.
    """
    sliced = vectors.withColumn("size", F.size("vector")).repartitionByRange(
        max(1, -(-vectors.count() // TILED_ROWS)), "size", "label", F.get("vector", F.lit(0)), F.xxhash64("vec_id"))
    return cut(sliced.select("vec_id", "label", "vector", "size").mapInArrow(_paged, PAGES))


class Tree:
    """The boxes above some pages, with their bounds for a set of anchors."""

    def __init__(self, pages: list[dict], anchors: np.ndarray):
        self.ids = [np.array(p["ids"], np.int64) for p in pages]
        self.labels = [np.array(p["labels"], np.int64) for p in pages]
        self.rows = [np.frombuffer(p["rows"], "<i4").reshape(len(i), -1).astype(float) for p, i in zip(pages, self.ids, strict=True)]
        low, high = (np.array([f(r, axis=0) for r in self.rows]) for f in (np.min, np.max))
        least, most = (np.array([f(x) for x in self.labels]) for f in (np.min, np.max))
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        # Level 0 has the pages. Each level has bounds by anchor and box, and the labels that a box can hold.
        self.levels = []
        while True:
            self.levels.append((up @ high.T + down @ low.T, up @ low.T + down @ high.T, least, most))
            if len(low) == 1:
                break
            starts = np.arange(0, len(low), FANOUT)
            low, least = (np.minimum.reduceat(x, starts, axis=0) for x in (low, least))
            high, most = (np.maximum.reduceat(x, starts, axis=0) for x in (high, most))

    def search(self, at: int, anchor: np.ndarray, own: int, label: int, same: bool, k: int,
               windows: list[tuple[float, float]]) -> list[list[tuple[int, int]]]:
        """The ``k`` best (score, vec_id) for anchor ``at`` in each of several windows of scores, ties to the smaller id.

        They are of the anchor's ``label``, or of any other unless ``same``; ``own`` is the anchor's id. All windows
        share one way through the tree, and a box stays in it while any of them may want something inside.
        """
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(windows)
        lowest, highest = (np.array(x, float) for x in zip(*windows, strict=True))  # lowest rises to the last of the best
        top = len(self.levels) - 1
        queue = [(-self.levels[top][0][at, 0], top, 0)]
        while queue:
            bound, level, box = heapq.heappop(queue)
            least_wanted = lowest.min()
            if -bound < least_wanted:
                break
            if level:
                uppers, lowers, least, most = self.levels[level - 1]
                part = slice(box * FANOUT, (box + 1) * FANOUT)
                upper, lower, least, most = uppers[at, part], lowers[at, part], least[part], most[part]
                possible = (least <= label) & (label <= most) if same else (least != label) | (most != label)
                possible &= ((upper[:, None] >= lowest) & (lower[:, None] <= highest)).any(axis=1)
                for child in np.flatnonzero(possible):
                    heapq.heappush(queue, (-upper[child], level - 1, box * FANOUT + int(child)))
                continue
            scores, labels, ids = self.rows[box] @ anchor, self.labels[box], self.ids[box]
            some = np.flatnonzero((scores >= least_wanted) & (scores <= highest.max()) & ((labels == label) == same))
            some = some[ids[some] != own]
            if not len(some):
                continue
            scores, ids = scores[some], ids[some]
            for w in range(len(windows)):
                fits = (scores >= lowest[w]) & (scores <= highest[w])
                if fits.any():
                    score, vec_id = (np.concatenate(x) for x in zip(best[w], (scores[fits], ids[fits]), strict=True))
                    order = np.lexsort((vec_id, -score))[:k]
                    best[w] = score[order], vec_id[order]
                    if len(order) == k:
                        lowest[w] = score[order[-1]]
        return [list(zip(score.astype(int).tolist(), vec_id.tolist(), strict=True)) for score, vec_id in best]


FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
_FOUND = pa.schema([(field.split()[0], pa.int64()) for field in FOUND.split(", ")])


def _searched(k: int, window: tuple[int, int] | None):
    """The ``k`` best vectors of a group of pages for each anchor, or for each of its positives."""
    def run(pages: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if pages.num_rows and asked.num_rows:
            anchors = _matrix(asked["vector"].combine_chunks()).astype(float)
            tree = Tree(pages.sort_by([("slice", "ascending"), ("page", "ascending")]).to_pylist(), anchors)
            for at, row in enumerate(asked.drop_columns("vector").to_pylist()):
                own, label = row["vec_id"], row["label"]
                if window is None:
                    best, = tree.search(at, anchors[at], own, label, True, k, [(-np.inf, np.inf)])
                    found += [(own, None, None, vec_id, score) for score, vec_id in best]
                    continue
                limits = {p["vec_id"]: (p["score"], -(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in row["positives"]}
                limits = {p: x for p, x in limits.items() if x[1] <= x[2]}
                if limits:
                    for (p, (wanted, *_)), best in zip(limits.items(), tree.search(
                            at, anchors[at], own, label, False, k, [x[1:] for x in limits.values()]), strict=True):
                        found += [(own, p, wanted, vec_id, score) for score, vec_id in best]
        return pa.Table.from_pydict(dict(zip(_FOUND.names, zip(*found, strict=True), strict=True)) if found else {n: [] for n in _FOUND.names}, _FOUND)
    return run


def _search(pages: DataFrame, anchors: DataFrame, k: int, window: tuple[int, int] | None) -> DataFrame:
    """Each group of pages meets each part of the anchors; the ``k`` best of all groups stay, with their ``rank``."""
    last, rows = pages.agg(F.max("cell"), F.sum(F.size("ids"))).first()
    cells, parts = (-(-max(1, n or 0) // most) for n, most in ((rows, GROUP_ROWS), (anchors.count(), ANCHORS)))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Neighbouring slices form a group where they are small.
    spread = pages.withColumnRenamed("cell", "slice").withColumn("cell", F.expr(f"slice * {cells} div {(last or 0) + 1}")).withColumn("part", each(parts))
    asked = anchors.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)), "size": F.size("vector")}).withColumn("cell", each(cells))
    key = ["size", "cell", "part"]
    found = spread.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_searched(k, window), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Vectors of another label that score nearly as high against an anchor as its positives do.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a condition on ``vec_id`` that chooses the rows to
    search for. A score is the inner product of components times ``scale``, rounded down. An anchor's positives are the
    ``positives`` other vectors of its label with the highest scores. For each of them, the result has the ``negatives``
    highest vectors of other labels that score between ``window[0]`` and ``window[1]`` percent of it: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the smaller id. The
    search is exact.

    ``usable_vectors`` says which rows take part. Only vectors of equal length are compared. Too few positives or
    negatives give fewer rows, and an empty table gives none.
    """
    rows = cut(usable_vectors(vectors, scale))
    pages, asked = index(rows), rows.where(anchors)
    near = _search(pages, asked, positives, None)
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    asked = cut(asked.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    return _search(pages, asked, negatives, window).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
