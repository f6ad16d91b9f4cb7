"""Data-quality reports over the raw catalog: shapes, repeats, orphans, failed conversions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.parsing import clock_seconds, iso_date

# (child table, foreign id column, parent table) for every reference in the catalog.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("races", "circuitId", "circuits"),
    ("results", "raceId", "races"),
    ("qualifying", "raceId", "races"),
    ("sprint_results", "raceId", "races"),
    ("pit_stops", "raceId", "races"),
    ("lap_times", "raceId", "races"),
    ("driver_standings", "raceId", "races"),
    ("constructor_standings", "raceId", "races"),
    ("results", "driverId", "drivers"),
    ("qualifying", "driverId", "drivers"),
    ("sprint_results", "driverId", "drivers"),
    ("pit_stops", "driverId", "drivers"),
    ("lap_times", "driverId", "drivers"),
    ("driver_standings", "driverId", "drivers"),
    ("results", "constructorId", "constructors"),
    ("qualifying", "constructorId", "constructors"),
    ("sprint_results", "constructorId", "constructors"),
    ("constructor_standings", "constructorId", "constructors"),
    ("results", "statusId", "status_codes"),
    ("sprint_results", "statusId", "status_codes"),
)

# Natural key of each table whose repeats are measured.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "results": ("raceId", "driverId"),
    "qualifying": ("raceId", "driverId"),
    "sprint_results": ("raceId", "driverId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def table_shape(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Row and column count of each present table (as stored)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in tables.items()
        if df is not None
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint, columns int")
    return _union(parts)


def duplicate_row_report(tables: Mapping[str, DataFrame | None], keys: Mapping[str, tuple[str, ...]] = NATURAL_KEYS) -> DataFrame:
    """Per table: rows, rows beyond the distinct whole rows, rows beyond the distinct natural keys.

    One shuffle per table: rows are partitioned by the natural key, whole-row groups are
    counted inside each partition, and the per-key roll-up reuses that partitioning.
    """
    parts = []
    for name, key in keys.items():
        df = tables.get(name)
        if df is None:
            continue
        whole = df.repartition(*key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_key = whole.groupBy(*key).agg(F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        parts.append(
            per_key.agg(
                F.sum("_rows").cast("bigint").alias("rows"),
                F.sum("_distinct").cast("bigint").alias("_d"),
                F.count(F.lit(1)).alias("_k"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.col("rows") - F.col("_d"), F.lit(0)).cast("bigint").alias("extra_rows"),
                F.coalesce(F.col("rows") - F.col("_k"), F.lit(0)).cast("bigint").alias("extra_keys"),
            )
        )
    return _union(parts)


def orphan_key_report(tables: Mapping[str, DataFrame | None], references=REFERENCES) -> DataFrame:
    """Per reference: rows of the child table, and rows whose id is NULL or has no parent row.

    Each child is scanned once: it is left-joined to the distinct id set of every parent it
    refers to, and all orphan counts come from one aggregate.
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, col, parent in references:
        if tables.get(child) is not None and tables.get(parent) is not None:
            by_child.setdefault(child, []).append((col, parent))
    parts = []
    for child, refs in by_child.items():
        df = tables[child].select(*{c for c, _ in refs})
        for i, (col, parent) in enumerate(refs):
            pk = tables[parent].columns[0]
            ids = tables[parent].select(F.col(pk).alias(col)).where(F.col(col).isNotNull()).distinct()
            df = df.join(ids.withColumn(f"_hit{i}", F.lit(1)), col, "left")
        aggs = [F.count(F.lit(1)).alias("rows")]
        aggs += [F.count_if(F.col(f"_hit{i}").isNull()).alias(f"_o{i}") for i in range(len(refs))]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*(
            F.struct(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "rows", F.col(f"_o{i}").alias("orphans"))
            for i, (_, parent) in enumerate(refs)
        )))))
    return _union(parts)


def coercion_report(tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Per converted raw text column: non-null values, and how many of them convert to NULL."""
    checks = [
        ("races", "date", iso_date),
        ("drivers", "dob", iso_date),
        ("qualifying", "q1", clock_seconds),
        ("qualifying", "q2", clock_seconds),
        ("qualifying", "q3", clock_seconds),
        ("pit_stops", "duration", lambda c: clock_seconds(c, bare_seconds=True)),
    ]
    by_table: dict[str, list] = {}
    for table, col, conv in checks:
        if tables.get(table) is not None:
            by_table.setdefault(table, []).append((col, conv))
    parts = []
    for table, cols in by_table.items():
        df = tables[table]
        aggs = []
        for col, conv in cols:
            src = F.col(col)
            aggs += [
                F.count(src).alias(f"v_{col}"),
                F.count_if(src.isNotNull() & conv(src).isNull()).alias(f"f_{col}"),
            ]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*(
            F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                     F.col(f"v_{col}").alias("values"), F.col(f"f_{col}").alias("failed"))
            for col, _ in cols
        )))))
    return _union(parts)


def standings_consistency_check(driver_standings: DataFrame, current: DataFrame, races: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Driver standings rows whose points differ from points recomputed from current results.

    Recomputed points sum the driver's current results (NULL as 0) over the races of the
    same series and season up to and including the standings race's round. Standings keys
    and result points are put in one table per (driver, series, season), and a running sum
    over rounds is read off at each standings row; each such group is one season.
    """
    r = races.select("raceId", "seriesId", "year", "round")
    res = current.join(r, "raceId").select(
        "driverId", "seriesId", "year", "round",
        F.coalesce(F.col("points"), F.lit(0.0)).alias("_pts"),
        F.lit(None).cast("bigint").alias("driverStandingsId"),
        F.lit(None).cast("bigint").alias("raceId"),
        F.lit(None).cast("double").alias("stored_points"),
    )
    st = driver_standings.join(r, "raceId").select(
        "driverId", "seriesId", "year", "round", F.lit(0.0).alias("_pts"),
        "driverStandingsId", "raceId", F.col("points").alias("stored_points"),
    )
    w = (
        Window.partitionBy("driverId", "seriesId", "year")
        .orderBy("round")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = res.unionByName(st).withColumn("computed_points", F.sum("_pts").over(w))
    return both.where(
        F.col("driverStandingsId").isNotNull()
        & (F.col("stored_points").isNull() | (F.abs(F.col("stored_points") - F.col("computed_points")) > tol))
    ).select("driverStandingsId", "raceId", "driverId", "stored_points", "computed_points")
