"""Running per-entry lap and pit summaries maintained from streams of rows.

Repeated rows (the same lap or stop arriving again, in the same or a later batch) are
dropped by streaming deduplication on the natural key, and the per-entry aggregate is kept in
the state store, both restored from the checkpoint after a restart. A lap may be repeated at any
time, so its key is never forgotten; the state therefore lies on disk, not in executor memory. Each micro-batch emits
the entries it changed; they are written under the batch's epoch, and readers keep the
latest epoch per entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.parsing import clock_seconds
from pitwall.streaming.upsert import read_upserted, write_epoch

ENTRY = ["raceId", "driverId"]

LAP_SCHEMA = "raceId bigint, driverId bigint, lap_ms_mean double, lap_ms_std double, laps_completed int"
PIT_SCHEMA = "raceId bigint, driverId bigint, pit_count bigint, pit_total_duration double"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(agg: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, epoch, target, ENTRY, _latest_epoch())

    w = agg.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    conf = agg.sparkSession.conf
    if conf.get(STATE_STORE, None) is not None:
        return w.start()
    conf.set(STATE_STORE, ON_DISK)
    try:
        return w.start()  # the stream keeps the settings that it starts with
    finally:
        conf.unset(STATE_STORE)


def lap_summary_stream(laps: DataFrame) -> DataFrame:
    """Streaming per-entry lap statistics; each (raceId, driverId, lap) counts once."""
    return (
        laps.dropDuplicates(["raceId", "driverId", "lap"])
        .groupBy(*ENTRY)
        .agg(
            F.avg("milliseconds").alias("lap_ms_mean"),
            F.stddev_samp("milliseconds").alias("lap_ms_std"),
            F.max("lap").cast("int").alias("laps_completed"),
        )
    )


def pit_summary_stream(stops: DataFrame) -> DataFrame:
    """Streaming per-entry stop count and total stop time; each (raceId, driverId, stop) counts once."""
    secs = F.coalesce(clock_seconds("duration", bare_seconds=True), F.lit(0.0))
    return (
        stops.dropDuplicates(["raceId", "driverId", "stop"])
        .groupBy(*ENTRY)
        .agg(F.count("stop").alias("pit_count"), F.coalesce(F.sum(secs), F.lit(0.0)).alias("pit_total_duration"))
    )


def start_lap_summary(laps: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(lap_summary_stream(laps), target, checkpoint, available_now)


def start_pit_summary(stops: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(pit_summary_stream(stops), target, checkpoint, available_now)


def _latest_epoch() -> list[Column]:
    return [F.col("epoch").desc()]


def read_lap_summary(spark: SparkSession, target: str) -> DataFrame:
    return read_upserted(spark, target, ENTRY, _latest_epoch(), LAP_SCHEMA).select(
        "raceId", "driverId", "lap_ms_mean", "lap_ms_std", "laps_completed")


def read_pit_summary(spark: SparkSession, target: str) -> DataFrame:
    return read_upserted(spark, target, ENTRY, _latest_epoch(), PIT_SCHEMA).select(
        "raceId", "driverId", "pit_count", "pit_total_duration")
