"""Approximate nearest neighbours by cosine, through an inverted multi-index.

The two halves of each vector are quantised on their own, so a few centroids a half make many cells. A
query visits pairs of centroids in the order of their summed distance, drawn from a heap, until the
cells hold the wanted share of all vectors. Everything in those cells is then ranked by exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import cut

#: Vectors of one cell, and queries that visit it, that go to one task together, and queries scored at once.
BLOCK_ROWS, QUERY_ROWS, SLICE = 4096, 4096, 256
ROUNDS = 12


def _centroids(half: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means of the sample."""
    own = np.random.default_rng(seed).choice(len(half), min(k, len(half)), replace=False)
    centre = half[np.sort(own)].copy()
    for _ in range(ROUNDS):
        nearest = np.argmin(_distances(half, centre), axis=1)
        for j in range(len(centre)):
            if len(mine := half[nearest == j]):
                centre[j] = mine.mean(axis=0)
    return centre


def _distances(half: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distances, less the part that is the same for all centroids."""
    return (centre**2).sum(axis=1) - 2 * half @ centre.T


def visits(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by summed distance, nearest first (the multi-sequence algorithm)."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = np.array(vectors.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(k: int):
    """The ``k`` best vectors of one block for each of a part of the queries that visit it."""
    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if block.num_rows and queries.num_rows:
            ids, asked = (t["vec_id"].to_numpy() for t in (block, queries))
            vectors, wanted = _unit(block["embedding"]), _unit(queries["embedding"])
            scores = (near for a in range(0, len(wanted), SLICE) for near in wanted[a: a + SLICE] @ vectors.T)
            for at, (query, near) in enumerate(zip(asked, scores, strict=True)):
                near[ids == query] = -np.inf
                least = np.partition(near, -k)[-k] if len(near) > k else -2
                some = np.flatnonzero(near >= max(least - 1e-9, -2))
                # Row by row, so that equal vectors get equal scores.
                score = (vectors[some] * wanted[at]).sum(axis=1)
                best = np.lexsort((ids[some], -score))[:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[some][best].tolist()
                out["score"] += score[best].tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that have an id, a direction and finite components only."""
    value = F.col("embedding").cast("array<double>")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select("vec_id", value.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, centroids: int = 16, share: float = 0.7,
            sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both ``vec_id`` and ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision; ties go to
    the smaller id. A query isn't its own neighbour. Centroids are fitted on about ``sample`` vectors; all
    vectors are indexed. ``share`` is the part of the vectors that a query is compared with: 0.7 finds over
    nine in ten true neighbours even if directions are random; clustered vectors need far less.

    Vectors that are null, zero, or hold null or non-finite components take no part, and so do those whose
    length isn't the most frequent one. Fewer usable vectors than ``k`` give fewer rows.
    """
    vectors = usable(vectors).withColumn("_size", F.size("embedding"))
    sizes = vectors.groupBy("_size").count().orderBy(F.desc("count"), "_size").first()
    size, total = (sizes["_size"], sizes["count"]) if sizes else (0, 0)
    vectors = vectors.where(F.col("_size") == size).drop("_size")
    queries = usable(queries).where(F.size("embedding") == size)

    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) * F.lit(total / 1e6)
    rows = vectors.where(chance < sample).select("embedding").limit(2 * sample).toArrow()["embedding"]
    fitted = _unit(rows) if len(rows) else np.ones((1, max(2, size)))
    middle = size // 2
    centres = [_centroids(half, centroids, seed) for seed, half in enumerate((fitted[:, :middle], fitted[:, middle:]))]
    width = len(centres[1])

    def halves(embedding: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unit = _unit(embedding)
        return _distances(unit[:, :middle], centres[0]), _distances(unit[:, middle:], centres[1])

    def cell(embedding: pa.Array) -> pa.Array:
        if not len(embedding):
            return pa.array([], pa.int64())
        first, second = halves(embedding)
        return pa.array(first.argmin(axis=1) * width + second.argmin(axis=1))

    indexed = vectors.withColumn("cell", F.arrow_udf(cell, "long")("embedding"))
    filled = {r.cell: r["count"] for r in indexed.groupBy("cell").count().collect()}  # centroids squared at most

    def visited(embedding: pa.Array) -> pa.Array:
        found = []
        for first, second in zip(*halves(embedding), strict=True) if len(embedding) else ():
            cells, held = [], 0
            for a, b in visits(first, second):
                if held >= max(share * total, k + 1):
                    break
                if n := filled.get(a * width + b):
                    cells.append(a * width + b)
                    held += n
            found.append(cells)
        return pa.array(found, pa.list_(pa.int64()))

    def pieces(rows: dict[int, int], most: int) -> Column:
        """How many pieces of about ``most`` rows the cell of a row has; null for cells without rows."""
        return F.create_map(*(F.lit(x) for c, n in (rows or {-1: 1}).items() for x in (c, -(-n // most))))[F.col("cell")]

    plans = cut(queries.withColumn("cells", F.arrow_udf(visited, "array<long>")("embedding")))
    asked = plans.select("vec_id", "embedding", F.explode("cells").alias("cell"))
    visitors = {r.cell: r["count"] for r in asked.groupBy("cell").count().collect()}
    blocks, parts = pieces(filled, BLOCK_ROWS), pieces(visitors, QUERY_ROWS)
    piece = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    # Each block of a cell meets each part of its queries.
    split = indexed.withColumn("block", piece(blocks)).withColumn("part", each(parts))
    asked = asked.withColumn("part", piece(parts)).withColumn("block", each(blocks))
    own = lambda df: df.select(*(F.col(c).alias(c) for c in ("cell", "block", "part", "vec_id", "embedding")))
    found = (own(split).groupBy("cell", "block", "part").cogroup(own(asked).groupBy("cell", "block", "part"))
             .applyInArrow(_compare(k), "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
