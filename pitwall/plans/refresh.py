"""Keeping a written feature table up to date as races, late rows and corrections arrive.

The table is stored by season, with a fingerprint of every race beside it: one hash of what later starts look
back on (results with their statuses, and the race itself), and one of what only its own rows show (names, ages,
qualifying, sprint, stops, laps, standings). Hashes cover what rows hold, so it doesn't matter when a row was
published or what its time stamp says. A refresh compares them with those of the tables as they are now, and
rewrites the seasons whose rows can have changed. The fingerprints are written last: a refresh that was stopped
finds the same seasons again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.parsing import iso_date
from pitwall.operators.entries import MIN_YEAR
from pitwall.plans.features import FEATURE_COLUMNS, build_feature_table

#: Tables whose rows only show in the features of their own race.
SIDE_TABLES = ("qualifying", "sprint_results", "pit_stops", "lap_times", "driver_standings", "constructor_standings")
#: Tables that name the driver and the team of a results row, which also only shows in that row.
NAMES = {"drivers": "driverId", "constructors": "constructorId"}
FINGERPRINTS = "_fingerprints"


def _row_hash(df: DataFrame) -> Column:
    # NULLs leave a hash as it is, so their places are hashed too.
    missing = F.concat(*(F.col(c).isNull().cast("string") for c in df.columns))
    return F.xxhash64(*df.columns, missing).cast("decimal(38,0)")


def _described(df: DataFrame, table: DataFrame | None, key: str, name: str) -> DataFrame:
    """``df`` with the hash of the row of ``table`` that its ``key`` points to."""
    if table is None:
        return df.withColumn(name, F.lit(None).cast("decimal(38,0)"))
    return df.join(table.select(key, _row_hash(table).alias(name)), key, "left")


def fingerprints(tables: Mapping[str, DataFrame | None], min_year: int = MIN_YEAR) -> DataFrame:
    """``raceId``, ``year``, ``race_date``, ``held`` (has results), ``history`` and ``own`` of every race from ``min_year`` on."""
    races, results = tables["races"], tables["results"]
    held = results.withColumn("_row", _row_hash(results))
    held = _described(held, tables.get("status_codes"), "statusId", "_status")
    for name, key in NAMES.items():
        held = _described(held, tables.get(name), key, f"_{name}")
    both = lambda *names: F.xxhash64(*(F.coalesce(F.col(n).cast("decimal(38,0)"), F.lit(0)) for n in names))
    total = lambda c, name: F.sum(c.cast("decimal(38,0)")).alias(name)
    held = held.groupBy("raceId").agg(total(both("_row", "_status"), "_results"), total(both("_row", *(f"_{n}" for n in NAMES)), "_names"))
    out = _described(races.where(F.col("year") >= min_year).withColumn("_race", _row_hash(races)), tables.get("circuits"), "circuitId", "_circuit")
    out = out.withColumn("_known", F.col("_circuit").isNotNull().cast("int")).select(
        "raceId", "year", iso_date("date").alias("race_date"), "_race", "_circuit", "_known").join(held, "raceId", "left")
    own = ["_names", "_circuit"]
    for name in SIDE_TABLES:
        if tables.get(name) is not None:
            rows = tables[name].select("raceId", _row_hash(tables[name]).alias("_hash"))
            out = out.join(rows.groupBy("raceId").agg(F.sum("_hash").alias(f"_{name}")), "raceId", "left")
            own.append(f"_{name}")
    return out.select("raceId", "year", "race_date", F.col("_results").isNotNull().alias("held"),
                      both("_race", "_known", "_results").alias("history"), F.xxhash64(F.lit(",".join(own)), both(*own)).alias("own"))


def changed_seasons(before: DataFrame, now: DataFrame) -> list[int]:
    """Seasons whose feature rows can differ between two sets of fingerprints.

    A race whose history changed, came or went touches every start on or after its date; undated starts come
    after all others. Any other change stays within the race's season. Races that never had results touch nothing.
    """
    old = before.select("raceId", *(F.col(c).alias(f"_{c}") for c in before.columns if c != "raceId"))
    both = now.join(old, "raceId", "full").where(F.coalesce("held", F.lit(False)) | F.coalesce("_held", F.lit(False)))
    history = ~F.col("history").eqNullSafe(F.col("_history")) | ~F.col("held").eqNullSafe(F.col("_held"))
    last = F.lit("9999-12-31").cast("date")
    since = F.least(*(F.when(F.col(y).isNotNull(), F.coalesce(d, last)) for y, d in (("year", "race_date"), ("_year", "_race_date"))))
    touched = both.where(history | ~F.col("own").eqNullSafe(F.col("_own")))
    # Single values, and one per season.
    first, years = touched.agg(F.min(F.when(history, since)), F.collect_set("year")).first()
    gone = touched.agg(F.collect_set("_year")).first()[0]
    later = [] if first is None else [r.year for r in now.where("held").where(
        F.coalesce("race_date", last) >= F.lit(first)).select("year").distinct().collect()]
    return sorted({*years, *gone, *later})


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{path}/{FINGERPRINTS}")
    except AnalysisException:
        return None


def refresh_feature_table(spark: SparkSession, tables: Mapping[str, DataFrame | None], path: str,
                          min_year: int = MIN_YEAR) -> list[int]:
    """Bring the feature table at ``path`` up to date; return the seasons that were rewritten."""
    now = fingerprints(tables, min_year).checkpoint()
    before = _stored(spark, path)
    if before is None:
        build_feature_table(tables, min_year).write.mode("overwrite").partitionBy("year").parquet(path)
        seasons = sorted(r.year for r in now.where("held").select("year").distinct().collect())
    else:
        seasons = changed_seasons(before, now)
        if seasons:
            part = build_feature_table(tables, min_year, seasons=seasons)
            part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)
    if seasons or before is None:
        now.write.mode("overwrite").parquet(f"{path}/{FINGERPRINTS}")
    return seasons


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The refreshed table. A season that has lost all its results is no longer part of it."""
    held = spark.read.parquet(f"{path}/{FINGERPRINTS}").where("held").select("year").distinct()
    return spark.read.parquet(path).join(F.broadcast(held), "year", "left_semi").select(*FEATURE_COLUMNS)
