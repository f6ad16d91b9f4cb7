"""Point-in-time history features of each start: form, reliability and circuit history.

Every feature of a start looks only at the entity's earlier starts, so changing a later race
never changes an earlier row. Inputs are starts from ``pitwall.operators.entries.starts``.
A driver's starts are ordered by race date (missing dates last), then raceId; a team's rows
by race date, driverId, raceId, so a teammate in the same race can come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.flags import finished_flag, podium_flag, win_flag
from pitwall.operators.sequence import join_at, trailing_means, with_position

FORM_WINDOW = 3

#: What ``numbered`` adds to each start: its place in both histories, and how many of the starts before it were finished.
PLACES = ("did_finish", "driver_place", "driver_finished", "team_place", "team_finished", "team_day_start")


def numbered(starts: DataFrame, status: DataFrame | None) -> DataFrame:
    """``starts`` with their places in the driver's and the team's history and the running totals there.

    Form and reliability all follow from these columns. Computed once and stored, they save each of those
    features from numbering the same histories again.
    """
    if status is None:
        s = starts.withColumn("did_finish", F.lit(1))
    else:
        s = starts.join(status.select("statusId", "status"), "statusId", "left").withColumn(
            "did_finish", finished_flag(F.col("status"))).drop("status")
    totals = ["did_finish"]
    s = with_position(s, ["driverId"], "race_date", ["raceId"], totals, "driver_place").withColumnRenamed("prior_did_finish", "driver_finished")
    s = with_position(s.drop("prior_n_did_finish"), ["constructorId"], "race_date", ["driverId", "raceId"], totals, "team_place", "team_day_start")
    return s.withColumnRenamed("prior_did_finish", "team_finished").drop("prior_n_did_finish")


def _outcomes(starts: DataFrame) -> DataFrame:
    pos = F.col("positionOrder")
    return starts.select(
        "raceId", "driverId", "constructorId", "race_date", "circuitId", "statusId",
        F.col("points").cast("double").alias("v_points"),
        win_flag(pos).cast("double").alias("v_win"),
        podium_flag(pos).cast("double").alias("v_podium"),
        pos.cast("double").alias("v_finish"),
        pos,
        *(c for c in PLACES if c in starts.columns),
    )


def driver_form(starts: DataFrame, n: int = FORM_WINDOW) -> DataFrame:
    """Mean points, wins, podiums and finish over the driver's previous ``n`` starts.

    A mean is NULL unless ``n`` starts precede and all their values are present; series and
    seasons do not reset the history. ``driver_career_starts`` counts earlier starts.
    """
    s = _outcomes(starts)
    if "driver_place" not in s.columns:
        s = with_position(s, ["driverId"], "race_date", ["raceId"], pos_col="driver_place")
    names = {
        f"driver_prev_points_{n}r": "v_points",
        f"driver_prev_wins_{n}r": "v_win",
        f"driver_prev_podium_{n}r": "v_podium",
        f"driver_prev_avg_finish_{n}r": "v_finish",
    }
    m = trailing_means(s, ["driverId"], "driver_place", names, n)
    out = join_at(s, m, ["driverId"], "driver_place", "driver_place")
    return out.select("raceId", "driverId", F.col("driver_place").alias("driver_career_starts"), *names)


def team_form(starts: DataFrame, n: int = FORM_WINDOW, strict_time: bool = False) -> DataFrame:
    """Mean points, finish and podiums over the team's previous ``n`` result rows.

    History counts car rows, not races, so the second car of a race sees its teammate's
    result. With ``strict_time`` every car of a team on one date sees only the rows before the
    team's first row of that date (rows without a date keep their own preceding rows), so no
    value leaks from a race run on the same day.
    """
    s = _outcomes(starts)
    if "team_place" not in s.columns:
        s = with_position(s, ["constructorId"], "race_date", ["driverId", "raceId"], pos_col="team_place", day_start_col="team_day_start")
    names = {
        f"team_prev_points_{n}r": "v_points",
        f"team_prev_avg_finish_{n}r": "v_finish",
        f"team_prev_podium_{n}r": "v_podium",
    }
    m = trailing_means(s, ["constructorId"], "team_place", names, n)
    at = F.when(F.col("race_date").isNotNull() & F.lit(strict_time), F.col("team_day_start")).otherwise(F.col("team_place"))
    out = join_at(s, m, ["constructorId"], at, "team_place")
    return out.select("raceId", "driverId", "constructorId", *names)


def reliability(starts: DataFrame, status: DataFrame | None) -> DataFrame:
    """Share of earlier starts finished, per driver and per team, at each start.

    ``did_finish`` is a substring test on the status text (see ``finished_flag``); without a
    status table every start counts as finished. Ratios are NULL when nothing precedes.
    """
    s = starts if "driver_place" in starts.columns else numbered(starts, status)
    share = lambda whose: F.when(F.col(f"{whose}_place") > 0, F.col(f"{whose}_finished") / F.col(f"{whose}_place")).cast("double").alias(f"{whose}_reliability")
    return s.select("raceId", "driverId", F.col("did_finish").cast("int").alias("did_finish"), share("driver"), share("team"),
                    F.col("team_place").alias("team_career_starts"))


def track_history(starts: DataFrame, circuits: DataFrame | None) -> DataFrame:
    """Mean earlier finishing position of the driver at the circuit of each race.

    Earlier starts at the same circuitId count in any series; missing positions are skipped.
    NULL on a first visit, when no earlier value exists, or when the circuit is unknown.
    """
    s = _outcomes(starts)
    if circuits is None:
        return s.select("raceId", "driverId", "circuitId", F.lit(None).cast("double").alias("driver_track_hist_finish"))
    known = s.join(circuits.select("circuitId").distinct(), "circuitId", "left_semi")
    h = with_position(known, ["driverId", "circuitId"], "race_date", ["raceId"], totals=["positionOrder"])
    h = h.select(
        "raceId",
        "driverId",
        F.when(F.col("prior_n_positionOrder") > 0, F.col("prior_positionOrder") / F.col("prior_n_positionOrder"))
        .cast("double")
        .alias("driver_track_hist_finish"),
    )
    return s.select("raceId", "driverId", "circuitId").join(h, ["raceId", "driverId"], "left")
