"""Choosing rows for leaderboards: past races by circuit and season, and what-if baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ordering import running_totals
from pitwall.operators.versions import first_per_key


def replay_menu(results: DataFrame, races: DataFrame, circuits: DataFrame, min_year: int = 2014) -> DataFrame:
    """Distinct (circuit name, season) pairs that have results, for choosing a past race."""
    r = races.where(F.col("year") >= min_year).select("raceId", "year", "circuitId")
    r = r.join(results.select("raceId"), "raceId", "left_semi")
    c = circuits.select("circuitId", F.col("name").alias("circuit_name"))
    return r.join(c, "circuitId", "inner").select("circuit_name", "year").distinct()


def latest_season_per_circuit(current: DataFrame, races: DataFrame, circuits: DataFrame, min_year: int = 2014) -> DataFrame:
    """Per circuit: the latest season with current results there, its race count and entry count."""
    r = races.where(F.col("year") >= min_year).select("raceId", "year", "circuitId")
    r = r.join(circuits.select("circuitId"), "circuitId", "left_semi")
    per_race = current.groupBy("raceId").agg(F.count(F.lit(1)).alias("entries")).join(r, "raceId")
    last = per_race.groupBy("circuitId").agg(F.max("year").alias("latest_year"))
    latest = per_race.join(last, "circuitId").where(F.col("year") == F.col("latest_year"))
    return latest.groupBy("circuitId", "latest_year").agg(
        F.count(F.lit(1)).alias("races"), F.sum("entries").cast("bigint").alias("entries")
    )


def latest_rows(df: DataFrame, site: Sequence[str], entity: Sequence[str] = ("driverId",),
                year_col: str = "year", date_col: str = "race_date") -> DataFrame:
    """Each entity's last row at each site within the site's latest season.

    The latest season of a site is its largest year; within it, the row with the latest
    date is kept, a missing date counting as latest, ties to the larger raceId. The per-site table has one
    row per site; Spark broadcasts it when its measured size is under the broadcast threshold
    and falls back to a sort-merge join otherwise.
    """
    site = list(site)
    last = df.groupBy(*site).agg(F.max(year_col).alias("_latest"))
    latest = df.join(last, site).where(F.col(year_col) == F.col("_latest")).drop("_latest")
    return first_per_key(
        latest,
        [*site, *entity],
        [F.col(date_col).desc_nulls_first(), F.col("raceId").desc()],
    )


def shuffle_grid(df: DataFrame, site: Sequence[str], seed: int = 42, grid_col: str = "grid_pos",
                 entity: str = "driverId") -> DataFrame:
    """Give every row a seeded random grid slot 1..n within its site.

    The order is a hash of (seed, site, entity), so it depends only on those values, not on
    partitioning or row order; a new seed gives another permutation. Several tasks share a site with many rows.
    """
    site = list(site)
    key = F.xxhash64(F.lit(seed), *[F.col(s) for s in site], F.col(entity))
    drawn = running_totals(df.withColumn("_draw", key), [("_draw", True), (entity, True)], group=site, rank_col="_slot")
    return drawn.withColumn(grid_col, F.col("_slot").cast("int")).drop("_draw", "_slot")


class EmptySelection(ValueError):
    """Raised when a selection that must not be empty matches nothing."""


def race_slice(current: DataFrame, races: DataFrame, circuits: DataFrame, track: str, year: int) -> DataFrame:
    """Current entries of every race at circuit ``track`` in season ``year``.

    The name matches after trimming surrounding white space and ignoring letter case. Several
    races there that season, in any series, are all included. Nothing matching is an error.
    """
    plain = lambda name: F.lower(F.regexp_replace(name, r"^\s+|\s+\z", ""))
    c = circuits.where(plain(F.col("name")) == plain(F.lit(track))).select("circuitId")
    r = races.where(F.col("year") == year).select("raceId", "circuitId").join(c, "circuitId", "left_semi")
    out = current.join(r.select("raceId"), "raceId", "left_semi").select(
        "raceId", "driverId", "constructorId", "grid", "positionOrder"
    )
    if out.isEmpty():
        raise EmptySelection(f"no race at {track!r} in {year}")
    return out


def default_track(current: DataFrame, races: DataFrame, circuits: DataFrame, year: int) -> str:
    """Name of the circuit of the season's race with results that has the smallest raceId."""
    r = races.where(F.col("year") == year).join(current.select("raceId").distinct(), "raceId", "left_semi")
    row = (
        r.select("raceId", "circuitId")
        .join(circuits.select("circuitId", F.col("name").alias("circuit_name")), "circuitId")
        .orderBy("raceId")
        .select("circuit_name")
        .first()
    )
    if row is None:
        raise EmptySelection(f"no race with results in {year}")
    return row["circuit_name"]
