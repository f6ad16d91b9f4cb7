"""Written tables with a completion marker, so readers never see a half-written result.

A table is written as Parquet under its folder and then a marker table ``_complete`` is
written inside it (Spark skips names starting with ``_`` when reading the data). A folder
without the marker is treated as absent and is rebuilt by overwriting it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import store_dir


def files_version(spark: SparkSession, source: str) -> str:
    """A short text that changes when any file below ``source`` is added, removed or rewritten.

    Only names, lengths and times are read, never what the files hold.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    found = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return "|".join(map(str, found))


def table_path(spark: SparkSession, kind: str, source: str, *parts: object) -> str:
    """A stable folder in the store for a result derived from the files of ``source`` as they are now."""
    key = hashlib.sha1("|".join([source, files_version(spark, source), *map(str, parts)]).encode()).hexdigest()[:16]
    return f"{store_dir(spark)}/{kind}/{key}"


def kept_path(spark: SparkSession, kind: str, source: str) -> str:
    """A stable folder in the store for what is carried on as the files of ``source`` change."""
    return f"{store_dir(spark)}/{kind}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:16]}"


def followed_path(spark: SparkSession, kind: str, source: str) -> str:
    """A stable folder in the store for what is built from the files of ``source``, each read once.

    It stays the same while files arrive or are taken away. Once a file that was there before has been
    rewritten, what was read from it no longer holds, and a new folder begins.
    """
    base = kept_path(spark, kind, source)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    new = files = files.select("path", F.struct("length", "modificationTime").alias("state"))
    turn = 0
    try:
        seen = spark.read.parquet(f"{base}/files")
    except AnalysisException:
        seen = None
    if seen is not None:
        turn = seen.agg(F.max("turn")).first()[0] or 0
        known = seen.where(F.col("turn") == turn).select("path", F.col("state").alias("before"))
        if files.join(known, "path").where("state <> before").isEmpty():
            new = files.join(known, "path", "left_anti")
        else:
            turn += 1
    if not new.isEmpty():
        new.withColumn("turn", F.lit(turn)).write.mode("append").parquet(f"{base}/files")
    return f"{base}/{turn}"


def is_complete(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.json(f"{path}/_complete").first() is not None
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df``, mark it complete and return the written table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").json(f"{path}/_complete")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if is_complete(spark, path) else None
