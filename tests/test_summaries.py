"""Summaries per race entry on tables with very many rows."""

from pyspark.sql import functions as F

from pitwall.operators import summaries


def test_tasks_follow_from_rows(spark, monkeypatch):
    assert [summaries.entry_tasks(n) for n in (0, 1, 10**6, 10**6 + 1, 10**8, 8 * 10**8, 4 * 10**9)] == [1, 1, 1, 2, 100, 200, 1000]
    monkeypatch.setattr(summaries, "ROWS_PER_TASK", 100)
    laps = spark.range(1000).select((F.col("id") % 50).alias("raceId"), F.lit(7).alias("driverId"), (F.col("id") / 50).cast("int").alias("lap"),
                                    (F.col("id") * 10).alias("milliseconds"))
    got = summaries.lap_summary(laps.union(laps.where("raceId < 5")))
    assert got.rdd.getNumPartitions() == 11
    rows = {r.raceId: r for r in got.collect()}
    assert len(rows) == 50
    for race, r in rows.items():
        assert (r.lap_ms_mean, r.laps_completed) == (10 * race + 4750, 19)
