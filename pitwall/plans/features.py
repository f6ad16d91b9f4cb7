"""The per-entry feature table: one row per start, 42 columns, from the twelve raw tables.

The starts are checkpointed once; the rest is one lazy DataFrame. Side facts (qualifying,
sprint, pit, laps, standings) are reduced to one row per (raceId, driverId) before they are
joined, and every join on that key reuses one hash partitioning of the base, so the base is
shuffled once for all of them.
History features use the skew-safe two-level positions of ``pitwall.operators.sequence``.
Only ``races`` and ``results`` are required; an absent optional table leaves its columns NULL
(``did_finish`` is 1 without a status table).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.flags import finished_flag, podium_flag, win_flag
from pitwall.functions.parsing import iso_date
from pitwall.operators import enrich, history, summaries
from pitwall.operators.entries import MIN_YEAR, starts
from pitwall.session import shared_dir

# Column order of the feature table.
FEATURE_COLUMNS = (
    "raceId", "driverId", "constructorId", "year", "date", "circuit_name", "circuit_country",
    "constructor_name", "grid_pos", "qual_pos", "q1", "q2", "q3",
    "driver_age", "driver_career_starts",
    "driver_prev_points_3r", "driver_prev_wins_3r", "driver_prev_podium_3r", "driver_prev_avg_finish_3r",
    "team_prev_points_3r", "team_prev_avg_finish_3r", "team_prev_podium_3r",
    "driver_reliability", "team_reliability", "driver_track_hist_finish",
    "sprint_finish_pos", "sprint_points", "sprint_podium", "pit_count", "pit_total_duration",
    "lap_ms_mean", "lap_ms_std", "laps_completed", "driver_season_points", "driver_season_pos",
    "team_season_points", "team_season_pos", "finish_pos", "did_win", "did_podium", "did_finish", "points",
)

# Types of columns that come from an optional table, used when that table is absent.
OPTIONAL_TYPES = {
    "circuit_name": "string", "circuit_country": "string", "constructor_name": "string",
    "driver_age": "double", "qual_pos": "int", "q1": "string", "q2": "string", "q3": "string",
    "pit_count": "bigint", "pit_total_duration": "double",
    "lap_ms_mean": "double", "lap_ms_std": "double", "laps_completed": "int",
}

KEY = ["raceId", "driverId"]


def _nulls(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select("*", *[F.lit(None).cast(OPTIONAL_TYPES[n]).alias(n) for n in names])


def _in_seasons(df: DataFrame | None, races: DataFrame, years: list[int]) -> DataFrame | None:
    if df is None:
        return None
    keep = races.where(F.col("year").isin(*years)).select("raceId")
    return df.join(keep, "raceId", "left_semi")


def build_feature_table(tables: Mapping[str, DataFrame | None], min_year: int = MIN_YEAR,
                        strict_team_time: bool = False, seasons: list[int] | None = None,
                        cut_lineage: bool = True) -> DataFrame:
    """Build the feature table from a catalog mapping (see ``pitwall.sources.catalog``).

    With ``cut_lineage`` the starts (current results joined to their races) are checkpointed
    below ``spark.checkpoint.dir``, numbered within their histories, before the features read them; without it the
    whole table stays one lazy plan.

    With ``seasons`` only rows of those seasons are produced: histories still look at every
    start, but the side facts (qualifying, sprints, pit stops, laps, standings) are read only
    for the seasons being produced.
    """
    results, races = tables.get("results"), tables.get("races")
    if results is None or races is None:
        raise ValueError("the feature table needs the races and results tables")
    if seasons is not None:
        side = ("qualifying", "sprint_results", "pit_stops", "lap_times", "driver_standings", "constructor_standings")
        tables = {**tables, **{n: _in_seasons(tables.get(n), races, list(seasons)) for n in side}}
    st = starts(results, races, min_year)
    if cut_lineage:
        # Every history feature reads the starts; writing them once with their places keeps the current-version
        # merge, the race join and the numbering from being recomputed for each of them.
        shared_dir(st.sparkSession)
        st = history.numbered(st, tables.get("status_codes")).checkpoint(eager=True)

    base = st.select(
        "raceId", "driverId", "constructorId", "year", F.col("race_date").alias("date"), "circuitId", "statusId",
        F.col("grid").alias("grid_pos"), F.col("positionOrder").alias("finish_pos"), "points",
    )
    circuits = tables.get("circuits")
    if circuits is not None:
        c = circuits.select(
            "circuitId", F.col("name").alias("circuit_name"), F.col("country").alias("circuit_country"))
        base = base.join(c, "circuitId", "left")
    else:
        base = _nulls(base, ["circuit_name", "circuit_country"])
    drivers = tables.get("drivers")
    if drivers is not None:
        dob = drivers.select("driverId", iso_date("dob").alias("_dob"))
        base = base.join(dob, "driverId", "left").withColumn(
            "driver_age", (F.datediff("date", "_dob") / F.lit(365.25)).cast("double"))
    else:
        base = _nulls(base, ["driver_age"])
    constructors = tables.get("constructors")
    if constructors is not None:
        base = base.join(constructors.select("constructorId", F.col("name").alias("constructor_name")),
                         "constructorId", "left")
    else:
        base = _nulls(base, ["constructor_name"])
    status = tables.get("status_codes")
    if status is not None:
        base = base.join(status.select("statusId", "status"), "statusId", "left")
        fin = finished_flag(F.col("status"))
    else:
        fin = F.lit(1)
    base = base.withColumns({
        "did_win": win_flag(F.col("finish_pos")),
        "did_podium": podium_flag(F.col("finish_pos")),
        "did_finish": fin,
    })

    parts: list[DataFrame] = [
        history.driver_form(st),
        history.team_form(st, strict_time=strict_team_time).drop("constructorId"),
        history.reliability(st, status).drop("did_finish", "team_career_starts"),
        history.track_history(st, circuits).drop("circuitId"),
        enrich.sprint_features(st, tables.get("sprint_results")),
        enrich.standings_snapshot(st, tables.get("driver_standings"), tables.get("constructor_standings")),
    ]
    qualifying = tables.get("qualifying")
    if qualifying is not None:
        parts.append(summaries.best_qualifying(qualifying).drop("qualifyId"))
    else:
        base = _nulls(base, ["qual_pos", "q1", "q2", "q3"])
    # Stops and laps need more tasks than starts. Their summaries are dealt anew, so that the joins and files don't take on that number.
    pit = tables.get("pit_stops")
    if pit is not None:
        parts.append(summaries.pit_summary(pit).repartition(*KEY))
    else:
        base = _nulls(base, ["pit_count", "pit_total_duration"])
    laps = tables.get("lap_times")
    if laps is not None:
        parts.append(summaries.lap_summary(laps).repartition(*KEY))
    else:
        base = _nulls(base, ["lap_ms_mean", "lap_ms_std", "laps_completed"])

    out = base if seasons is None else base.where(F.col("year").isin(*seasons))
    for p in parts:
        out = out.join(p, KEY, "left")
    return out.select(*FEATURE_COLUMNS)


def canonical_order(features: DataFrame) -> DataFrame:
    """Sort by (year, raceId, driverId), the order of exports and previews."""
    return features.orderBy("year", "raceId", "driverId")


def preview(features: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` rows in canonical order (a top-n, computed without a full sort)."""
    return canonical_order(features).limit(n)
