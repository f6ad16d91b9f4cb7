"""Keyed upsert of versioned records from a stream, robust to stops, restarts and late versions.

Each micro-batch is reduced to its best version per key and written under the batch's own
epoch folder of the target (``<target>/epoch=<n>``), replacing whatever a failed attempt of
that same epoch left behind. With the stream checkpoint this makes every batch land exactly
once. Readers take the best version per key over all epochs, so a version that arrives late
(older than the stored one) never replaces it, whatever the batch boundaries were.

Every ``COMPACT_EVERY`` batches the best versions so far are written together under
``<target>/_whole``. Readers start from the newest such table and add only the epochs after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.versions import first_per_key
from pitwall.sources.store import is_complete, write_table

COMPACT_EVERY = 50


def _versions(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """All versions that may still be the best of their key, with their ``epoch``."""
    log = spark.read.parquet(target)
    try:
        wholes = spark.read.json(f"{target}/_whole/*/_complete").select(
            F.regexp_extract("path", "upto=([0-9]+)$", 1).cast("long").alias("upto"))
    except AnalysisException:
        return log
    upto = (wholes if before is None else wholes.where(F.col("upto") < before)).agg(F.max("upto")).first()[0]
    if upto is None:
        return log
    return log.where(F.col("epoch") > upto).unionByName(spark.read.parquet(f"{target}/_whole/upto={upto}"))


def write_epoch(batch: DataFrame, epoch: int, target: str, key: Sequence[str], order: Sequence[Column]) -> None:
    """Write one micro-batch, and the whole table where it is due; a repeated attempt changes nothing."""
    batch.write.mode("overwrite").parquet(f"{target}/epoch={epoch}")
    whole = f"{target}/_whole/upto={epoch}"
    if (epoch + 1) % COMPACT_EVERY == 0 and not is_complete(batch.sparkSession, whole):
        write_table(first_per_key(_versions(batch.sparkSession, target, epoch), key, order), whole)


def start_upsert(stream: DataFrame, target: str, checkpoint: str, key: Sequence[str], order: Sequence[Column],
                 available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start writing the best version per key of every micro-batch to ``target``."""

    def write_batch(batch: DataFrame, epoch: int) -> None:
        write_epoch(first_per_key(batch, key, order), epoch, target, key, order)

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_upserted(spark: SparkSession, target: str, key: Sequence[str], order: Sequence[Column],
                  schema: str | None = None) -> DataFrame:
    """The current table: one row per key, the best version over all written epochs."""
    try:
        log = _versions(spark, target)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return first_per_key(log, key, order).drop("epoch")
