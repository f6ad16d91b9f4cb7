"""The base of all per-entry features: one row per start, with its race context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.parsing import iso_date
from pitwall.operators.versions import current_results

MIN_YEAR = 2014


def race_context(races: DataFrame, min_year: int | None = MIN_YEAR) -> DataFrame:
    """Races from ``min_year`` on, with the date parsed from exact ``yyyy-MM-dd`` text."""
    r = races.select(
        "raceId", "seriesId", "year", "round", "circuitId", iso_date("date").alias("race_date")
    )
    if min_year is not None:
        r = r.where(F.col("year") >= min_year)
    return r


def starts(results: DataFrame, races: DataFrame, min_year: int | None = MIN_YEAR) -> DataFrame:
    """Current results whose race is in ``races`` from ``min_year`` on, with the race's columns.

    The season cut comes before any history is computed, so "career" counts start at
    ``min_year``. Results of unknown races are dropped; races without results give no row.
    """
    cur = current_results(results).select(
        "resultId", "raceId", "driverId", "constructorId", "grid", "positionOrder", "points", "statusId"
    )
    return cur.join(race_context(races, min_year), "raceId", "inner")


def entry_base(results: DataFrame, races: DataFrame, min_year: int | None = MIN_YEAR) -> DataFrame:
    """One row per start with season, round, date, circuit and the result's own columns."""
    return starts(results, races, min_year).select(
        "raceId", "driverId", "constructorId", "year", "round", "race_date", "circuitId",
        "grid", "positionOrder", "points", "statusId",
    )
