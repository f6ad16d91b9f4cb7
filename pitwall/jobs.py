"""Ready-to-run jobs over a catalog folder: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the raw tables (``races.parquet``, ``results.parquet``, ...).
These are the entry points a scheduler or a notebook calls; the work itself lives in
``pitwall.operators`` and ``pitwall.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.parsing import iso_date
from pitwall.operators import enrich, history, quality, race_pace, scenarios, summaries
from pitwall.operators.entries import MIN_YEAR, entry_base as _entry_base, starts
from pitwall.operators.prepare import align_to_model as _align, race_key as _race_key
from pitwall.operators.versions import current_results
from pitwall.sources.catalog import RAW_TABLES, load_catalog, load_table, require_table, stored_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return require_table(spark, root, name)


def _starts(spark: SparkSession, root: str) -> DataFrame:
    return starts(_t(spark, root, "results"), _t(spark, root, "races"), MIN_YEAR)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_results(_t(spark, root, "results"))


def driver_age(spark: SparkSession, root: str) -> DataFrame:
    """Age in years (whole days / 365.25) of the driver on the day of each start."""
    dob = _t(spark, root, "drivers").select("driverId", iso_date("dob").alias("dob"))
    return _starts(spark, root).join(dob, "driverId", "left").select(
        "raceId", "driverId", (F.datediff("race_date", "dob") / F.lit(365.25)).cast("double").alias("driver_age")
    )


def standings_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Driver's and team's championship points and position after each start's race."""
    return enrich.standings_snapshot(
        _starts(spark, root), load_table(spark, root, "driver_standings"), load_table(spark, root, "constructor_standings")
    )


def named_results(spark: SparkSession, root: str) -> DataFrame:
    """Current entries of all seasons with driver names, team name and status text."""
    return enrich.named_results(
        _current(spark, root), _t(spark, root, "drivers"), _t(spark, root, "constructors"), _t(spark, root, "status_codes")
    )


def driver_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Starts, points, wins and podiums per series, season and driver."""
    return summaries.driver_season_totals(_current(spark, root), _t(spark, root, "races"))


def standings_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Standings rows whose points disagree with points recomputed from current results."""
    return quality.standings_consistency_check(
        _t(spark, root, "driver_standings"), _current(spark, root), _t(spark, root, "races")
    )


def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    """Fastest timed lap of every race with its driver and lap number."""
    return summaries.fastest_lap_per_race(_t(spark, root, "lap_times"))


def replay_menu(spark: SparkSession, root: str) -> DataFrame:
    """Circuit names and seasons a past-race leaderboard can be asked for."""
    return scenarios.replay_menu(_t(spark, root, "results"), _t(spark, root, "races"), _t(spark, root, "circuits"))


def latest_season_per_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Latest season with results at each circuit, with its race and entry counts."""
    return scenarios.latest_season_per_circuit(
        _current(spark, root), _t(spark, root, "races"), _t(spark, root, "circuits")
    )


def latest_row_per_driver(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's last start at each circuit in the circuit's latest season."""
    known = _t(spark, root, "circuits").select("circuitId")
    st = _starts(spark, root).join(known, "circuitId", "left_semi")
    return scenarios.latest_rows(st, ["circuitId"]).select("circuitId", "driverId", "raceId", "year")


def shuffle_grid(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded random grid for a what-if race at every circuit, from the latest-row baseline."""
    base = latest_row_per_driver(spark, root)
    return scenarios.shuffle_grid(base, ["circuitId"], seed).select("circuitId", "driverId", "raceId", "grid_pos")


def race_slice(spark: SparkSession, root: str, track: str | None = None, year: int = 2024) -> DataFrame:
    """Current entries of the races at one named circuit in one season; empty is an error.

    Without ``track``, the circuit of the season's first race with results is used.
    """
    cur, races, circuits = _current(spark, root), _t(spark, root, "races"), _t(spark, root, "circuits")
    if track is None:
        track = scenarios.default_track(cur, races, circuits, year)
    return scenarios.race_slice(cur, races, circuits, track, year)


def driver_form(spark: SparkSession, root: str) -> DataFrame:
    """Recent form of the driver going into each start."""
    return history.driver_form(_starts(spark, root))


def team_form(spark: SparkSession, root: str) -> DataFrame:
    """Recent form of the team over its previous result rows at each start."""
    return history.team_form(_starts(spark, root))


def team_form_strict(spark: SparkSession, root: str) -> DataFrame:
    """Team form that sees only rows from earlier dates."""
    return history.team_form(_starts(spark, root), strict_time=True)


def reliability(spark: SparkSession, root: str) -> DataFrame:
    """Share of earlier starts finished by the driver and by the team."""
    return history.reliability(_starts(spark, root), load_table(spark, root, "status_codes"))


def track_history(spark: SparkSession, root: str) -> DataFrame:
    """Driver's mean earlier finish at the circuit of each race."""
    return history.track_history(_starts(spark, root), load_table(spark, root, "circuits"))


def best_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """One qualifying row per entry: the best position with its session times."""
    return summaries.best_qualifying(_t(spark, root, "qualifying"))


def pit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pit stop count and total stop time in seconds per entry."""
    return summaries.pit_summary(_t(spark, root, "pit_stops"))


def lap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of lap times and the highest lap per entry."""
    return summaries.lap_summary(_t(spark, root, "lap_times"))


def stint_pace(spark: SparkSession, root: str) -> DataFrame:
    """Clean pace and tyre wear of every driver between pit stops."""
    return race_pace.stint_pace(_t(spark, root, "lap_times"), _t(spark, root, "pit_stops"))


def running_position_odds(spark: SparkSession, root: str) -> DataFrame:
    """Podium share of each running position at each tenth of the race."""
    return race_pace.running_position_odds(_t(spark, root, "lap_times"), _starts(spark, root))


def duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying session times in seconds for every qualifying row."""
    return summaries.qualifying_seconds(_t(spark, root, "qualifying"))


def outcome_flags(spark: SparkSession, root: str) -> DataFrame:
    """Finish position, win, podium and finished flags of every current entry."""
    return enrich.outcome_flags(_current(spark, root), load_table(spark, root, "status_codes"))


def results_current_version(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one current version of each race entry, all columns unchanged."""
    return _current(spark, root)


def race_calendar(spark: SparkSession, root: str, min_year: int = MIN_YEAR) -> DataFrame:
    """Races from ``min_year`` on with parsed dates and circuit name and country."""
    return enrich.race_calendar(_t(spark, root, "races"), load_table(spark, root, "circuits"), min_year)


def coercion_report(spark: SparkSession, root: str) -> DataFrame:
    """Non-null raw text values per converted column, and how many fail to convert."""
    return quality.coercion_report({n: load_table(spark, root, n) for n in ("races", "drivers", "qualifying", "pit_stops")})


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per reference whose foreign id is NULL or has no parent row."""
    return quality.orphan_key_report(load_catalog(spark, root))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated whole rows and repeated natural keys per raw table."""
    return quality.duplicate_row_report({n: load_table(spark, root, n) for n in quality.NATURAL_KEYS})


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of each raw table that exists."""
    return quality.table_shape(spark, {n: stored_table(spark, root, n) for n in RAW_TABLES})


def entry_base(spark: SparkSession, root: str, min_year: int = MIN_YEAR) -> DataFrame:
    """One row per start with season, round, date, circuit and result columns."""
    return _entry_base(_t(spark, root, "results"), _t(spark, root, "races"), min_year)


def race_key(spark: SparkSession, root: str) -> DataFrame:
    """The race key of every start as it follows from season and round, for feature files without a raceId."""
    st = _starts(spark, root).select("resultId", "year", "round")
    return st.select("resultId", _race_key(st.columns).alias("race_key"))


def sprint_features(spark: SparkSession, root: str) -> DataFrame:
    """Sprint finish, points and podium flag of each start."""
    return enrich.sprint_features(_starts(spark, root), load_table(spark, root, "sprint_results"))


def lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile lap time per circuit."""
    return summaries.lap_time_quantiles(_t(spark, root, "lap_times"), _t(spark, root, "races"))


def distinct_lap_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct drivers with laps per series and season."""
    return summaries.distinct_lap_drivers(_t(spark, root, "lap_times"), _t(spark, root, "races"))


# Input columns of a model trained on raw result columns, in model order.
RESULT_MODEL_COLUMNS = ("grid", "laps", "points", "milliseconds", "fastestLap")


def align_results(spark: SparkSession, root: str) -> DataFrame:
    """Every results row conformed to a model's ordered input columns (absent ones 0.0)."""
    return _align(_t(spark, root, "results"), RESULT_MODEL_COLUMNS, keys=("resultId", "raceId", "driverId"))
