"""Forecasts of races that haven't happened, and other reports on the model, with small models."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.model_jobs import validation_split
from pitwall.operators import metrics
from pitwall.operators.prepare import race_key, training_matrix
from pitwall.plans import training
from pitwall.plans.drift import input_drift
from pitwall.plans.features import build_feature_table
from pitwall.sources.catalog import load_catalog

KNOWN = ["driver_age", "driver_career_starts", "driver_prev_points_3r", "driver_prev_wins_3r", "driver_prev_podium_3r",
         "driver_prev_avg_finish_3r", "driver_reliability", "driver_track_hist_finish"]
OF_TEAM = ["team_prev_points_3r", "team_prev_avg_finish_3r", "team_prev_podium_3r", "team_reliability"]


@pytest.fixture(scope="module")
def catalog(spark, sf001):
    return load_catalog(spark, sf001)


@pytest.fixture(scope="module")
def features(catalog):
    return build_feature_table(catalog).persist()


def test_backtest_looks_back_only(features):
    few = features.where("year between 2014 and 2017")
    rows = training.season_backtest(few, "forest", {"numTrees": 5, "maxDepth": 4}).orderBy("year").collect()
    assert [r.year for r in rows] == [2015, 2016, 2017]
    for before, row in zip(rows, rows[1:], strict=False):
        assert row.train_rows == before.train_rows + before.test_rows
    # The first season's figures don't change with what comes later.
    again = training.season_backtest(few.where("year < 2016"), "forest", {"numTrees": 5, "maxDepth": 4}).collect()
    assert again == rows[:1]
    assert training.season_backtest(few.where("year = 2014"), "forest").count() == 0


def test_settings_are_compared_on_fitted_rows_only(features):
    """Neither the hold-out season nor the final test part is used to choose settings."""
    keys = lambda df: {tuple(r) for r in df.select("race_key", "driverId").collect()}
    split, _ = validation_split(features)
    final, _ = training.split_matrix(features.where("year < 2025"))
    assert keys(split) == keys(final.where("split = 'train'"))
    assert not keys(split) & keys(features.where("year = 2025").withColumnRenamed("raceId", "race_key"))
    assert {r.split for r in split.select("split").distinct().collect()} == {"train", "test"}


def test_training_tasks_follow_from_rows():
    assert [training.training_tasks(n) for n in (0, 1, 4096, 4097, 1 << 18, 1 << 20, 10**9)] == [1, 1, 1, 2, 64, 128, 3953]


def test_drift_matches_sorted_values(spark, features):
    got = {r.feature: r for r in input_drift(features, 2025).collect()}
    assert len(got) == 22
    whole = features.toPandas()
    for name in ("driver_age", "pit_count", "driver_prev_points_3r", "grid_pos"):
        old, new = (np.round(whole[name][m].astype(float), 6) for m in (whole.year < 2025, whole.year == 2025))
        r = got[name]
        assert (r.earlier_missing, r.holdout_missing) == pytest.approx((old.isna().mean(), new.isna().mean()))
        assert (r.earlier_mean, r.holdout_mean) == pytest.approx((old.mean(), new.mean()))
        share = lambda x, v: np.searchsorted(np.sort(x.dropna()), v, side="right") / x.notna().sum()
        assert r.ks == pytest.approx(max(abs(share(old, v) - share(new, v)) for v in {*old.dropna(), *new.dropna()}))


def test_race_key_without_race_id(spark):
    row = [(7, 2024, 5, 1, dt.date(2024, 1, 1), 1)]
    df = spark.createDataFrame(row, "driverId long, year int, round int, grid_pos int, date date, did_podium int")
    assert training_matrix(df)[0].first()["race_key"] == "2024_5"
    assert df.withColumn("raceId", F.lit(3)).select(race_key(["raceId", "year"])).first()[0] == 3
