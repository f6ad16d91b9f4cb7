"""What lap times tell about a race: pace and tyre wear per stint, and what a running position is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.flags import podium_flag
from pitwall.operators.versions import ENTRY_KEY

#: A clean lap takes at most this share of the driver's fastest lap in the race, in per cent.
CLEAN_PERCENT = 107
STAGES = 10


def distinct_laps(lap_times: DataFrame, *columns: str) -> DataFrame:
    """Each (raceId, driverId, lap) once, with ``columns``."""
    return lap_times.select(*ENTRY_KEY, "lap", *columns).dropDuplicates([*ENTRY_KEY, "lap"])


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Pace and wear of each driver between pit stops, from clean laps only.

    The lap of a stop ends its stint. ``pace_ms`` is the mean of the clean laps, and ``wear_ms_per_lap`` the
    slope of the line through them: how much slower each further lap gets. Laps behind a safety car, with a
    stop or without a time aren't clean. A stint without clean laps has no pace, and one with fewer than two no wear.
    """
    laps = distinct_laps(lap_times, F.col("milliseconds").cast("long").alias("ms")).withColumn("stops", F.lit(0))
    stops = pit_stops.select(*ENTRY_KEY, "lap").where(F.col("lap").isNotNull()).distinct().select(
        "*", F.lit(None).cast("long").alias("ms"), F.lit(1).alias("stops"))
    entry = Window.partitionBy(*ENTRY_KEY)
    # A stop comes after the lap that it belongs to. Both windows use the same exchange and sort.
    so_far = entry.orderBy("lap", "stops").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = laps.unionByName(stops).withColumns({
        "stint": (1 + F.sum("stops").over(so_far)).cast("int"), "fastest": F.min("ms").over(entry)}).where("stops = 0")
    clean = F.when(100 * F.col("ms") <= CLEAN_PERCENT * F.col("fastest"), F.col("ms"))
    return placed.withColumn("clean", clean).groupBy(*ENTRY_KEY, "stint").agg(
        F.min("lap").cast("int").alias("first_lap"), F.max("lap").cast("int").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.count("clean").alias("clean_laps"), F.avg("clean").alias("pace_ms"),
        F.when(F.count("clean") > 1, F.regr_slope("clean", "lap")).alias("wear_ms_per_lap"))


def running_position_odds(lap_times: DataFrame, starts: DataFrame) -> DataFrame:
    """How often a car in a given position ends on the podium, per tenth of the race distance.

    The distance is the highest lap that anyone drove in the race. Laps without a start are left out.
    """
    laps = distinct_laps(lap_times, "position")
    # One row per race; its size is for Spark to judge.
    length = lap_times.groupBy("raceId").agg(F.max("lap").alias("length"))
    finish = starts.select(*ENTRY_KEY, podium_flag(F.col("positionOrder")).cast("long").alias("podium"))
    stage = F.ceil(STAGES * F.col("lap") / F.col("length")).cast("int").alias("stage")
    return (laps.join(finish, list(ENTRY_KEY)).join(length, "raceId").groupBy(stage, "position")
            .agg(F.count(F.lit(1)).alias("laps"), F.sum("podium").alias("podium_laps"))
            .withColumn("podium_share", F.col("podium_laps") / F.col("laps")))
