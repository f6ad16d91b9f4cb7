"""Per-entry and per-race summaries of the side tables: qualifying, pit stops, laps, seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.flags import podium_flag, win_flag
from pitwall.functions.parsing import clock_seconds
from pitwall.operators.versions import ENTRY_KEY, first_per_key


# Rows per task while repeated rows are dropped. A task holds its distinct rows in memory, about 220 bytes each.
ROWS_PER_TASK = 1_000_000
# Up to this many tasks Spark deals rows out without sorting them first, which takes memory and disk, so tasks grow before there are more.
UNSORTED_TASKS = 200
MOST_ROWS_PER_TASK = 4_000_000


def entry_tasks(rows: int) -> int:
    """Tasks for so many rows of a table with several rows per entry."""
    return max(1, min(-(-rows // ROWS_PER_TASK), UNSORTED_TASKS), -(-rows // MOST_ROWS_PER_TASK))


def distinct_rows_by_entry(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows with a single shuffle that also serves a later per-entry aggregate.

    Rows are hash-partitioned by (raceId, driverId); grouping by all columns is then local to
    each partition, and the following group-by on the entry key reuses the same partitioning.
    The rows are counted first, as the number of tasks follows from them. Where one would do, the session decides.
    """
    tasks = entry_tasks(df.count())
    return (df.repartition(tasks, *ENTRY_KEY) if tasks > 1 else df.repartition(*ENTRY_KEY)).dropDuplicates()


def pit_summary(pit_stops: DataFrame) -> DataFrame:
    """Per (raceId, driverId): number of stops and their total duration in seconds.

    Exact repeated rows count once. A duration is seconds text (``23.456``) or clock text
    (``1:05.123``); markers and junk count 0, and the total is 0.0 when nothing converts.
    """
    p = distinct_rows_by_entry(pit_stops.select(*ENTRY_KEY, "stop", "duration"))
    secs = clock_seconds("duration", bare_seconds=True)
    return p.groupBy(*ENTRY_KEY).agg(
        F.count("stop").alias("pit_count"),
        F.coalesce(F.sum(F.coalesce(secs, F.lit(0.0))), F.lit(0.0)).alias("pit_total_duration"),
    )


def lap_summary(lap_times: DataFrame) -> DataFrame:
    """Per (raceId, driverId): mean and sample deviation of lap milliseconds, and the highest lap.

    Exact repeated rows count once; the deviation is NULL with fewer than two timed laps.
    """
    laps = distinct_rows_by_entry(lap_times.select(*ENTRY_KEY, "lap", "milliseconds"))
    return laps.groupBy(*ENTRY_KEY).agg(
        F.avg("milliseconds").alias("lap_ms_mean"),
        F.stddev_samp("milliseconds").alias("lap_ms_std"),
        F.max("lap").cast("int").alias("laps_completed"),
    )


def best_qualifying(qualifying: DataFrame) -> DataFrame:
    """One qualifying row per entry: the best position (missing last), ties to the smaller qualifyId.

    Session times are copied as stored text.
    """
    q = first_per_key(
        qualifying,
        ENTRY_KEY,
        [F.col("position").asc_nulls_last(), F.col("qualifyId").asc_nulls_last()],
    )
    return q.select("raceId", "driverId", "qualifyId", F.col("position").alias("qual_pos"), "q1", "q2", "q3")


def qualifying_seconds(qualifying: DataFrame) -> DataFrame:
    """Session clock times of every qualifying row in seconds (NULL where not clock text)."""
    return qualifying.select(
        "qualifyId",
        clock_seconds("q1").alias("q1_s"),
        clock_seconds("q2").alias("q2_s"),
        clock_seconds("q3").alias("q3_s"),
    )


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """The fastest timed lap of each race; ties go to the smaller driverId, then the smaller lap."""
    best = (
        lap_times.where(F.col("milliseconds").isNotNull())
        .groupBy("raceId")
        .agg(F.min(F.struct("milliseconds", "driverId", "lap")).alias("b"))
    )
    return best.select("raceId", "b.driverId", "b.lap", "b.milliseconds")


def driver_season_totals(current: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, points (NULL as 0), wins and podiums per (seriesId, year, driverId) from current results."""
    r = races.select("raceId", "seriesId", "year")
    pos = F.col("positionOrder")
    return (
        current.join(r, "raceId", "inner")
        .groupBy("seriesId", "year", "driverId")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.coalesce(F.sum("points"), F.lit(0.0)).cast("double").alias("points"),
            F.sum(win_flag(pos)).cast("bigint").alias("wins"),
            F.sum(podium_flag(pos)).cast("bigint").alias("podiums"),
        )
    )


def lap_time_quantiles(lap_times: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact lap counts and approximate median and 90th-percentile lap time per circuit.

    Uses mergeable quantile sketches, so each circuit's laps are summarised map-side and no
    circuit's laps ever meet in one task. Rank error is at most 1/accuracy of the laps.
    """
    laps = lap_times.where(F.col("milliseconds").isNotNull()).join(races.select("raceId", "circuitId"), "raceId")
    q = F.percentile_approx(F.col("milliseconds").cast("double"), [0.5, 0.9], accuracy)
    return (
        laps.groupBy("circuitId")
        .agg(F.count(F.lit(1)).alias("laps"), q.alias("q"))
        .select("circuitId", "laps", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"))
    )


def distinct_lap_drivers(lap_times: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lap count and a HyperLogLog estimate of distinct drivers per (seriesId, year)."""
    laps = lap_times.join(races.select("raceId", "seriesId", "year"), "raceId")
    return laps.groupBy("seriesId", "year").agg(
        F.count(F.lit(1)).alias("laps"),
        F.approx_count_distinct("driverId", rsd).cast("double").alias("drivers_estimate"),
    )
