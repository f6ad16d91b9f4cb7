"""History features: hand-checked small cases and the laws they must keep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.operators import history
from pitwall.operators.entries import starts
from pitwall.sources.catalog import load_table

START_DDL = ("raceId bigint, driverId bigint, constructorId bigint, race_date date, circuitId bigint, "
             "statusId bigint, positionOrder int, points double, grid int, year int")


def _starts(spark, rows):
    return spark.createDataFrame(rows, START_DDL)


def _d(day):
    return dt.date(2020, 1, day) if day else None


def test_driver_form_small_case(spark):
    # One driver, five starts; the third has a missing finish; the last has no date (sorts last).
    rows = [(1, 7, 1, _d(1), 1, 1, 1, 25.0, 1, 2020), (2, 7, 1, _d(2), 1, 1, 2, 18.0, 1, 2020),
            (3, 7, 1, _d(3), 1, 1, None, 0.0, 1, 2020), (4, 7, 1, _d(4), 1, 1, 4, 12.0, 1, 2020),
            (5, 7, 1, None, 1, 1, 5, 10.0, 1, 2020)]
    out = {r["raceId"]: r for r in history.driver_form(_starts(spark, rows)).collect()}
    assert [out[i]["driver_career_starts"] for i in range(1, 6)] == [0, 1, 2, 3, 4]
    assert out[3]["driver_prev_points_3r"] is None
    assert out[4]["driver_prev_points_3r"] == pytest.approx((25 + 18 + 0) / 3)
    assert out[4]["driver_prev_wins_3r"] == pytest.approx(1 / 3)
    assert out[4]["driver_prev_podium_3r"] == pytest.approx(2 / 3)
    assert out[4]["driver_prev_avg_finish_3r"] is None  # a missing finish among the three
    assert out[5]["driver_prev_avg_finish_3r"] is None
    assert out[5]["driver_prev_points_3r"] == pytest.approx((18 + 0 + 12) / 3)


def test_team_strict_time_equal_within_a_day(spark):
    rows = [(r, d, 1, _d(r), 1, 1, d, 10.0 * d, 1, 2020) for r in (1, 2, 3) for d in (1, 2)]
    loose = {(r["raceId"], r["driverId"]): r for r in history.team_form(_starts(spark, rows)).collect()}
    strict = {(r["raceId"], r["driverId"]): r for r in history.team_form(_starts(spark, rows), strict_time=True).collect()}
    # Race 3, second car: loose history includes its teammate in the same race.
    assert loose[(3, 2)]["team_prev_points_3r"] == pytest.approx((10 + 20 + 10) / 3)
    assert strict[(3, 1)]["team_prev_points_3r"] == strict[(3, 2)]["team_prev_points_3r"]
    assert strict[(3, 2)]["team_prev_points_3r"] == pytest.approx((20 + 10 + 20) / 3)


def test_changing_a_later_start_keeps_earlier_rows(spark, sf001):
    res, races = load_table(spark, sf001, "results"), load_table(spark, sf001, "races")
    st = starts(res, races)
    last = st.agg(F.max("raceId")).first()[0]
    changed = st.withColumn("points", F.when(F.col("raceId") == last, F.lit(99.0)).otherwise(F.col("points")))
    a = history.driver_form(st).where(F.col("raceId") != last)
    b = history.driver_form(changed).where(F.col("raceId") != last)
    dated = st.where(F.col("race_date").isNotNull()).select("raceId").distinct()
    a, b = a.join(dated, "raceId", "left_semi"), b.join(dated, "raceId", "left_semi")
    assert a.exceptAll(b).count() == 0


def test_results_ignore_partitioning(spark, sf001):
    st = starts(load_table(spark, sf001, "results"), load_table(spark, sf001, "races"))
    a = history.reliability(st, load_table(spark, sf001, "status_codes"))
    b = history.reliability(st.repartition(3, "raceId"), load_table(spark, sf001, "status_codes"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
