"""Ranks and running totals along a global order, without a single-task window.

An ``ORDER BY`` window with no ``PARTITION BY`` moves every row into one task. Here rows are
cut into ordered buckets instead. Bucket boundaries come from a bounded sample of the sort
keys (as Spark's own range partitioner does), written into the plan as literals, so the
bucket of a row is a pure function of its values and survives task retries unchanged. Each
bucket's count and totals form a table with one row per bucket; running sums over that small
table give each bucket's offset, and a window inside each bucket finishes the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_BUCKET = 64


def _bucket_of(key: Column, bounds: list[tuple], key_types: list, key_names: list[str]) -> Column:
    """Index of the first bucket whose upper bound is >= key, by binary search over literal bounds."""

    def lit(bound: tuple) -> Column:
        return F.struct(*[F.lit(v).cast(t).alias(k) for v, t, k in zip(bound, key_types, key_names)])

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key > lit(bounds[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(bounds))


def running_totals(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    sums: Sequence[str] = (),
    group: Sequence[str] = (),
    rank_col: str = "_rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add a 1-based rank and inclusive running sums along ``order``, restarting per ``group``.

    ``order`` is a list of (column, ascending) that must be a total order within a group;
    descending columns must be numeric. Order and group columns must not be NULL. For each
    column ``v`` in ``sums`` the output has ``cum_<v>``, the sum over all rows up to and
    including this one.
    """
    group = list(group)
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_exprs = [F.col(g) for g in group] + [F.col(c) if asc else -F.col(c) for c, asc in order]
    key_names = [f"_k{i}" for i in range(len(key_exprs))]
    keyed = df.select("*", *[e.alias(k) for e, k in zip(key_exprs, key_names)])
    key_types = [keyed.schema[k].dataType for k in key_names]

    total = keyed.count()
    bounds: list[tuple] = []
    if total > 0 and n > 1:
        fraction = min(1.0, SAMPLES_PER_BUCKET * n / total)
        sample = sorted(tuple(r) for r in keyed.select(*key_names).sample(False, fraction, seed=17).collect())
        seen = set()
        for i in range(1, n):
            if not sample:
                break
            b = sample[(i * len(sample)) // n]
            if b not in seen:
                seen.add(b)
                bounds.append(b)
    key = F.struct(*[F.col(k) for k in key_names])
    b = keyed.withColumn("_bk", _bucket_of(key, bounds, key_types, key_names)).drop(*key_names)

    aggs = [F.count(F.lit(1)).alias("_c")] + [F.sum(v).alias(f"_s_{v}") for v in sums]
    per_bucket = b.groupBy("_bk", *group).agg(*aggs)
    before = Window.partitionBy(*group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bk", *group,
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_oc"),
        *[F.coalesce(F.sum(f"_s_{v}").over(before), F.lit(0)).alias(f"_os_{v}") for v in sums],
    )
    j = b.join(offsets, ["_bk", *group])
    sort = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    inside = Window.partitionBy("_bk", *group).orderBy(*sort)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [(F.col("_oc") + F.row_number().over(inside)).cast("bigint").alias(rank_col)]
    cols += [(F.col(f"_os_{v}") + F.sum(v).over(upto)).alias(f"cum_{v}") for v in sums]
    return j.select("*", *cols).drop("_bk", "_oc", *[f"_os_{v}" for v in sums])
