"""Helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import fresh_dir, shared_dir


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, with its lineage cut.

    The files are visible to every executor, so a lost executor costs no recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as compressed Parquet in the shared folder, for results that hold texts."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


#: The most text that goes to Python at once, where the session sets no limit itself.
BATCH_BYTES = "4m"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session told to hand texts to Python in batches of ``BATCH_BYTES``.

    Spark counts rows by default, so a batch of long texts could outgrow an executor. The setting stays
    in the session, since plans are run after an operator has returned.
    """
    conf, limit = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(limit, None) is None:
        conf.set(limit, BATCH_BYTES)
    return df


#: The largest table that is sent to every executor, measured as text; larger ones are joined by shuffling.
BROADCAST_BYTES = 32 << 20


def is_small(table: DataFrame) -> bool:
    """Whether a stored table can go to every executor."""
    return (table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= BROADCAST_BYTES


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
