"""Choosing one row per key: the current version of a corrected record, or the best of repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRY_KEY = ("raceId", "driverId")


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for every distinct key, the first row under ``order`` (which must be a total order).

    A ``row_number() == 1`` filter lets Spark cut each group to its best row on the map side
    before the shuffle, so repeated keys cost little network traffic.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_results(results: DataFrame) -> DataFrame:
    """The current version of every race entry: latest ``updated_at`` (NULL oldest), then larger ``resultId``.

    Corrections such as disqualifications arrive as a second, later row of the same
    (raceId, driverId); this keeps exactly one row per entry, copied unchanged. Applying it
    to its own output changes nothing, and adding an older version never changes the output.
    """
    return first_per_key(
        results,
        ENTRY_KEY,
        [F.col("updated_at").desc_nulls_last(), F.col("resultId").desc_nulls_last()],
    )


def latest_by_id(df: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """One row per key: the one with the larger ``id_col`` (a later record wins)."""
    return first_per_key(df, key, [F.col(id_col).desc_nulls_last()])
