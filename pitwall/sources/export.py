"""Exporting the feature table as CSV for tools outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.features import canonical_order, preview


def export_csv(features: DataFrame, path: str, preview_rows: int = 200) -> DataFrame:
    """Write ``path/full`` as CSV in canonical order and ``path/preview`` with the first
    ``preview_rows`` rows, both overwritten; return what was written (output, path, rows).

    The full table is sorted and written in parallel, as part files that each have a header and
    are in order by name. The preview is one file.
    """
    spark = features.sparkSession
    canonical_order(features).write.mode("overwrite").option("header", True).csv(f"{path}/full")
    preview(features, preview_rows).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{path}/preview")
    parts = []
    for out in ("full", "preview"):
        back = spark.read.option("header", True).csv(f"{path}/{out}")
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(out).alias("output"), F.lit(f"{path}/{out}").alias("path"), "rows"))
    return parts[0].unionByName(parts[1])
