"""Histories along time without putting a whole entity into one task.

A driver or a team is a time series of starts. Window functions partitioned by the entity
alone would send all of a busy entity's rows (a house entry can start nearly every race) to a
single task. Instead:

1. ``with_position`` numbers each row within its entity in two levels. Rows are grouped by
   (entity, day); the per-day counts and totals form a small table whose size is bounded by
   the calendar, not by the data, and a running sum over it gives each day's offset. A
   window over (entity, day) then numbers rows inside the day. The result is each row's
   0-based position and the totals of chosen values over all earlier rows.
2. ``with_trailing_mean`` needs the previous n rows. Each row is copied to the n positions
   that follow it, the copies are summed per (entity, position), and the sums join back on
   the row's own position. Every key is unique, so the shuffle is even however hot an
   entity is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stands in for a missing day so that rows without a date sort after all real dates.
LAST_DAY = "9999-12-31"


def with_position(
    df: DataFrame,
    entity: Sequence[str],
    day: str,
    within: Sequence[str],
    totals: Sequence[str] = (),
    pos_col: str = "_pos",
    day_start_col: str | None = None,
) -> DataFrame:
    """Add the row's 0-based position in its entity's history and prior totals.

    Order is ``day`` ascending with NULL after every date, then ``within`` ascending, which
    must make the order total within an entity. For each column ``v`` in ``totals`` the
    output has ``prior_<v>``: the sum of ``v`` over the entity's earlier rows (NULLs skipped,
    0 when none) and ``prior_n_<v>``: how many of those earlier values are non-NULL. With
    ``day_start_col`` the position of the entity's first row on the same day is added too. Rows without an
    entity keep NULLs in all of them.
    """
    entity = list(entity)
    d = df.withColumn("_day", F.coalesce(F.col(day), F.lit(LAST_DAY).cast("date")))
    per_day_aggs = [F.count(F.lit(1)).alias("_n")]
    for v in totals:
        per_day_aggs += [F.sum(v).alias(f"_s_{v}"), F.count(v).alias(f"_c_{v}")]
    per_day = d.groupBy(*entity, "_day").agg(*per_day_aggs)
    before_day = Window.partitionBy(*entity).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        *entity,
        "_day",
        F.coalesce(F.sum("_n").over(before_day), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{v}").over(before_day), F.lit(0)).alias(f"_os_{v}") for v in totals],
        *[F.coalesce(F.sum(f"_c_{v}").over(before_day), F.lit(0)).alias(f"_oc_{v}") for v in totals],
    )
    d = d.join(offsets, [*entity, "_day"], "left")
    in_day = Window.partitionBy(*entity, "_day").orderBy(*within)
    earlier_in_day = in_day.rowsBetween(Window.unboundedPreceding, -1)
    cols = [(F.col("_off") + F.row_number().over(in_day) - 1).cast("bigint").alias(pos_col)]
    for v in totals:
        cols.append((F.col(f"_os_{v}") + F.coalesce(F.sum(v).over(earlier_in_day), F.lit(0))).alias(f"prior_{v}"))
        cols.append((F.col(f"_oc_{v}") + F.count(v).over(earlier_in_day)).cast("bigint").alias(f"prior_n_{v}"))
    if day_start_col:
        cols.append(F.col("_off").cast("bigint").alias(day_start_col))
    helper = ["_day", "_off"] + [f"_os_{v}" for v in totals] + [f"_oc_{v}" for v in totals]
    return d.select("*", *cols).drop(*helper)


def trailing_means(
    df: DataFrame,
    entity: Sequence[str],
    pos_col: str,
    values: Mapping[str, str],
    n: int = 3,
) -> DataFrame:
    """Means of each value over the n rows before every position of every entity.

    ``values`` maps output name to value column. The result has one row per
    (entity, position) that has predecessors, keyed like the input; a mean is NULL unless all
    n preceding rows exist and all their values are non-NULL. Join it back with
    ``join_at``.
    """
    entity = list(entity)
    steps = F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_k")
    src = df.select(*entity, pos_col, *set(values.values())).select("*", steps)
    moved = src.withColumn(pos_col, F.col(pos_col) + F.col("_k"))
    aggs = [F.count(F.lit(1)).alias("_m")]
    for out, v in values.items():
        aggs += [F.sum(v).alias(f"_s_{out}"), F.count(v).alias(f"_c_{out}")]
    sums = moved.groupBy(*entity, pos_col).agg(*aggs)
    means = [
        F.when((F.col("_m") == n) & (F.col(f"_c_{out}") == n), F.col(f"_s_{out}") / F.lit(float(n))).alias(out)
        for out in values
    ]
    return sums.select(*entity, pos_col, *means)


def join_at(df: DataFrame, means: DataFrame, entity: Sequence[str], at: Column | str, pos_col: str) -> DataFrame:
    """Left-join per-position values onto rows, looking them up at position ``at``."""
    at = F.col(at) if isinstance(at, str) else at
    keyed = df.withColumn("_at", at)
    m = means.withColumnRenamed(pos_col, "_at")
    return keyed.join(m, [*entity, "_at"], "left").drop("_at")
