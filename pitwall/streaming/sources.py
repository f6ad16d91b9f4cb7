"""Reading a raw table as a stream of newly arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.catalog import conform


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, a file or a glob) as table ``name``.

    The stored schema is taken from the files once, and rows are conformed to the table's
    declared schema exactly as in batch reads. Every new file is read once.
    """
    stored = spark.read.parquet(path).schema
    # A stream takes a single file only as a pattern; this one matches the path and nothing beside it.
    exact = path.rstrip("/")
    glob = path if any(ch in path for ch in "*?[{") else f"{exact[:-1]}[{exact[-1]}]"
    reader = spark.readStream.schema(stored)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(glob), name)
