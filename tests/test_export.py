"""The CSV export of the feature table."""

import csv
import glob

from pyspark.sql import functions as F

from pitwall.sources.export import export_csv


def test_parts_are_headed_and_in_order(spark, tmp_path):
    rows = spark.range(1000).select((2000 + F.col("id") % 7).alias("year"), (F.col("id") % 50).alias("raceId"), F.col("id").alias("driverId"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # a table this small would else be one part
    try:
        written = {r.output: r.rows for r in export_csv(rows.repartition(4), str(tmp_path), 20).collect()}
    finally:
        spark.conf.set(setting, before)
    assert written == {"full": 1000, "preview": 20}
    parts = sorted(glob.glob(f"{tmp_path}/full/part-*.csv"))
    assert len(parts) > 1
    found = []
    for part in parts:
        with open(part, newline="") as lines:
            header, *body = csv.reader(lines)
        assert header == ["year", "raceId", "driverId"]
        found += [tuple(map(int, r)) for r in body]
    assert found == sorted(tuple(r) for r in rows.collect())
