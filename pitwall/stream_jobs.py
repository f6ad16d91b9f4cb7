"""Streaming jobs over a catalog folder, each taking (spark, root).

Each job reads its table as a stream, runs until everything available is processed and
returns the maintained table. Table and checkpoint lie in the store, in a folder that belongs to
the source, so the next run of a job, also after a stop, goes on with the files that are new since.
Only one run of a job may work on a source at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.versions import ENTRY_KEY
from pitwall.sources.store import followed_path
from pitwall.streaming import summaries
from pitwall.streaming.sources import table_stream
from pitwall.streaming.upsert import read_upserted, start_upsert


def version_order() -> list:
    """Result versions, best first: latest updated_at (NULL oldest), then the larger resultId."""
    return [F.col("updated_at").desc_nulls_last(), F.col("resultId").desc_nulls_last()]


UPSERT_COLUMNS = ("resultId", "raceId", "driverId", "constructorId", "grid", "positionOrder", "points",
                  "statusId", "updated_at")


def _source(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def results_current_version(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each race entry, all columns unchanged, from a table that new files are merged into."""
    source = _source(root, "results")
    run = followed_path(spark, "results_current", source)
    stream = table_stream(spark, source, "results")
    start_upsert(stream, f"{run}/table", f"{run}/checkpoint", ENTRY_KEY, version_order()).awaitTermination()
    return read_upserted(spark, f"{run}/table", ENTRY_KEY, version_order()).select(*stream.columns)


def results_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream result versions into a keyed table holding each entry's current version."""
    source = _source(root, "results")
    run = followed_path(spark, "results_upsert", source)
    stream = table_stream(spark, source, "results").select(*UPSERT_COLUMNS)
    start_upsert(stream, f"{run}/table", f"{run}/checkpoint", ENTRY_KEY, version_order()).awaitTermination()
    return read_upserted(spark, f"{run}/table", ENTRY_KEY, version_order()).select(*UPSERT_COLUMNS)


def lap_stream_summary(spark: SparkSession, root: str) -> DataFrame:
    """Maintain per-entry lap statistics from a stream of lap rows."""
    source = _source(root, "lap_times")
    run = followed_path(spark, "lap_summary_stream", source)
    stream = table_stream(spark, source, "lap_times")
    summaries.start_lap_summary(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return summaries.read_lap_summary(spark, f"{run}/table")


def pit_stream_summary(spark: SparkSession, root: str) -> DataFrame:
    """Maintain per-entry pit stop counts and total stop time from a stream of stop rows."""
    source = _source(root, "pit_stops")
    run = followed_path(spark, "pit_summary_stream", source)
    stream = table_stream(spark, source, "pit_stops")
    summaries.start_pit_summary(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return summaries.read_pit_summary(spark, f"{run}/table")
