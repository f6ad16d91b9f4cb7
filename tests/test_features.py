"""The feature table: shape, optional tables, and the incremental season refresh."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import frames_equal
from pitwall.plans.features import FEATURE_COLUMNS, build_feature_table
from pitwall.plans.refresh import read_feature_table, refresh_feature_table
from pitwall.sources.catalog import load_catalog


@pytest.fixture(scope="module")
def catalog(spark, tiny):
    return load_catalog(spark, tiny)


def test_columns_and_one_row_per_start(spark, catalog):
    ft = build_feature_table(catalog)
    assert ft.columns == list(FEATURE_COLUMNS) and len(ft.columns) == 42
    assert ft.count() == ft.select("raceId", "driverId").distinct().count()


@pytest.mark.parametrize("absent", ["circuits", "drivers", "constructors", "status_codes", "qualifying",
                                    "sprint_results", "pit_stops", "lap_times", "driver_standings",
                                    "constructor_standings"])
def test_optional_table_can_be_absent(spark, catalog, absent):
    ft = build_feature_table({**catalog, absent: None})
    assert ft.columns == list(FEATURE_COLUMNS)
    full = build_feature_table(catalog)
    assert ft.count() == full.count()
    if absent == "status_codes":
        assert ft.agg(F.min("did_finish")).first()[0] == 1


def test_required_tables(spark, catalog):
    with pytest.raises(ValueError):
        build_feature_table({**catalog, "results": None})


def test_refresh_equals_full_build(spark, catalog):
    races = catalog["races"]
    last = races.join(catalog["results"].select("raceId"), "raceId", "left_semi").agg(F.max("year")).first()[0]
    keep = races.where(F.col("year") < last)
    earlier = {n: (df.join(keep.select("raceId"), "raceId", "left_semi") if df is not None and "raceId" in df.columns
                   and n != "races" else df) for n, df in catalog.items()}
    earlier["races"] = keep
    path = tempfile.mkdtemp(prefix="pitwall-refresh-") + "/features"
    assert refresh_feature_table(spark, earlier, path)
    rewritten = refresh_feature_table(spark, catalog, path)
    assert last in rewritten
    assert refresh_feature_table(spark, catalog, path) == []
    got = read_feature_table(spark, path).toPandas()
    want = build_feature_table(catalog).toPandas()
    assert frames_equal(got, want) is None


def test_late_rows_are_found_whatever_their_time_stamp(spark, catalog):
    """Late results, laps, stops, qualifying and standings of past seasons, and a race that was called off."""
    held = catalog["races"].join(catalog["results"].select("raceId"), "raceId", "left_semi")
    race = {r.year: r.id for r in held.groupBy("year").agg(F.min("raceId").alias("id")).collect()}
    late = {"lap_times": 2015, "pit_stops": 2016, "qualifying": 2017, "driver_standings": 2018, "constructor_standings": 2019}
    earlier = dict(catalog)
    for name, year in late.items():
        earlier[name] = catalog[name].where((F.col("raceId") != race[year]) | (F.col("driverId" if name != "constructor_standings" else "constructorId") % 2 == 0))
    gone = catalog["results"].where(F.col("raceId") == race[2022]).withColumn("raceId", F.lit(-1).cast("long"))
    results = catalog["results"].withColumn("updated_at", F.lit("2000-01-01").cast("timestamp"))
    earlier["results"] = results.where((F.col("raceId") != race[2023]) | (F.col("positionOrder") > 2)).unionByName(gone)
    called_off = catalog["races"].where(F.col("raceId") == race[2022]).withColumns({"raceId": F.lit(-1).cast("long"), "year": F.lit(2031), "date": F.lit("2031-01-05")})
    earlier["races"] = catalog["races"].unionByName(called_off)
    now = {**catalog, "results": results}
    path = tempfile.mkdtemp(prefix="pitwall-refresh-") + "/features"
    refresh_feature_table(spark, earlier, path)
    undated = {r.year for r in held.where(~F.col("date").rlike("^[0-9]{4}-")).select("year").distinct().collect()}
    assert set(refresh_feature_table(spark, now, path)) == {*late.values(), *(y for y in race if y >= 2023), 2031, *undated}
    assert frames_equal(read_feature_table(spark, path).toPandas(), build_feature_table(now).toPandas()) is None
