"""Attaching dimensions and side facts to race entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.flags import finished_flag, podium_flag, win_flag
from pitwall.functions.parsing import iso_date
from pitwall.operators.versions import ENTRY_KEY, latest_by_id


def _null_cols(df: DataFrame, ddl: str) -> DataFrame:
    for part in ddl.split(","):
        name, typ = part.split()
        df = df.withColumn(name, F.lit(None).cast(typ))
    return df


def standings_snapshot(starts: DataFrame, driver_standings: DataFrame | None, constructor_standings: DataFrame | None) -> DataFrame:
    """Championship points and position of the driver and of the team after each start's race.

    Looked up by (raceId, driverId) and (raceId, constructorId); a repeated standings key
    resolves to the row with the larger standings id. No row gives NULLs.
    """
    out = starts.select("raceId", "driverId", "constructorId")
    if driver_standings is not None:
        ds = latest_by_id(driver_standings, ENTRY_KEY, "driverStandingsId").select(
            "raceId", "driverId",
            F.col("points").alias("driver_season_points"),
            F.col("position").alias("driver_season_pos"),
        )
        out = out.join(ds, list(ENTRY_KEY), "left")
    else:
        out = _null_cols(out, "driver_season_points double, driver_season_pos int")
    if constructor_standings is not None:
        cs = latest_by_id(constructor_standings, ("raceId", "constructorId"), "constructorStandingsId").select(
            "raceId", "constructorId",
            F.col("points").alias("team_season_points"),
            F.col("position").alias("team_season_pos"),
        )
        out = out.join(cs, ["raceId", "constructorId"], "left")
    else:
        out = _null_cols(out, "team_season_points double, team_season_pos int")
    return out.select(
        "raceId", "driverId", "driver_season_points", "driver_season_pos", "team_season_points", "team_season_pos"
    )


def sprint_features(starts: DataFrame, sprint_results: DataFrame | None) -> DataFrame:
    """Sprint-race finish, points and podium flag of each start (flag 0.0 without a sprint)."""
    out = starts.select("raceId", "driverId")
    if sprint_results is None:
        out = _null_cols(out, "sprint_finish_pos int, sprint_points double")
    else:
        sp = latest_by_id(sprint_results, ENTRY_KEY, "resultId").select(
            "raceId", "driverId",
            F.col("positionOrder").alias("sprint_finish_pos"),
            F.col("points").alias("sprint_points"),
        )
        out = out.join(sp, list(ENTRY_KEY), "left")
    return out.withColumn("sprint_podium", podium_flag(F.col("sprint_finish_pos")).cast("double"))


def outcome_flags(current: DataFrame, status: DataFrame | None) -> DataFrame:
    """Finish position, win, podium and finished flags, and points, of every current entry."""
    pos = F.col("positionOrder")
    df = current
    if status is None:
        fin = F.lit(1)
    else:
        df = df.join(status.select("statusId", "status"), "statusId", "left")
        fin = finished_flag(F.col("status"))
    return df.select(
        "raceId", "driverId",
        pos.alias("finish_pos"),
        win_flag(pos).alias("did_win"),
        podium_flag(pos).alias("did_podium"),
        fin.alias("did_finish"),
        "points",
    )


def named_results(current: DataFrame, drivers: DataFrame, constructors: DataFrame, status: DataFrame) -> DataFrame:
    """Current entries with driver names, team name and status text, copied as stored.

    Dimension ids are unique, so the left joins never add rows; an unknown id gives NULL.
    """
    d = drivers.select("driverId", "forename", "surname")
    c = constructors.select("constructorId", F.col("name").alias("constructor_name"))
    s = status.select("statusId", "status")
    return (
        current.select("raceId", "driverId", "constructorId", "statusId")
        .join(d, "driverId", "left")
        .join(c, "constructorId", "left")
        .join(s, "statusId", "left")
        .select("raceId", "driverId", "constructorId", "forename", "surname", "constructor_name", "status")
    )


def race_calendar(races: DataFrame, circuits: DataFrame | None, min_year: int = 2014) -> DataFrame:
    """Races from ``min_year`` on with the parsed date and the circuit's name and country as stored."""
    r = races.where(F.col("year") >= min_year).select(
        "raceId", "seriesId", "year", "round", "circuitId", iso_date("date").alias("race_date")
    )
    if circuits is None:
        return _null_cols(r, "circuit_name string, circuit_country string")
    c = circuits.select("circuitId", F.col("name").alias("circuit_name"), F.col("country").alias("circuit_country"))
    return r.join(c, "circuitId", "left").select(
        "raceId", "seriesId", "year", "round", "circuitId", "race_date", "circuit_name", "circuit_country"
    )
