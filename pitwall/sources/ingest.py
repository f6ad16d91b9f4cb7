"""Typed ingestion of the raw catalog: markers and bad values become NULLs, bad rows are kept aside.

Every column is converted from what was read: to its declared type, and text columns that carry typed values to
those (dates, clock and duration text, numbers). Text markers (``\\N``, empty, ``NA``) become NULL everywhere. A
row where any other value has no conversion still goes to the typed table, with NULL in that cell. It is also
written, as it was read and with the names of those columns, to the quarantine table of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.parsing import clock_seconds, iso_date, number
from pitwall.sources.catalog import RAW_TABLES, schema_of, stored_table, typed_value, unmarked
from pitwall.sources.store import write_table


def _int(c: Column) -> Column:
    return number(c, "int")


def _seconds(c: Column) -> Column:
    return clock_seconds(c, bare_seconds=True)


# Conversions of stored text columns into typed ones, per table.
CONVERSIONS: dict[str, dict[str, Callable[[Column], Column]]] = {
    "drivers": {"number": _int, "dob": iso_date},
    "races": {"date": iso_date},
    "results": {"position": _int},
    "sprint_results": {"position": _int},
    "qualifying": {"q1": clock_seconds, "q2": clock_seconds, "q3": clock_seconds},
    "pit_stops": {"duration": _seconds},
    "lap_times": {"time": clock_seconds},
}


def typed_table(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The typed table and its quarantine: rows as read, with at least one value that has no conversion."""
    present = {c.lower(): c for c in raw.columns}
    conversions = CONVERSIONS.get(name, {})
    cols, failures = [], []
    for f in schema_of(name).fields:
        stored = present.get(f.name.lower())
        if stored is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        value, kind = F.col(f"`{stored}`"), raw.schema[stored].dataType
        given = unmarked(value) if isinstance(kind, T.StringType) else value
        typed = typed_value(given, kind, f.dataType)
        if f.name in conversions:
            typed = conversions[f.name](typed)
        if f.name in conversions or kind != f.dataType:
            failures.append(F.when(given.isNotNull() & typed.isNull(), F.lit(f.name)))
        cols.append(typed.alias(f.name))
    failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    flagged = raw.select(*cols, failed.alias("_failed"), F.to_json(F.struct(*(F.col(f"`{c}`") for c in raw.columns))).alias("_raw"))
    typed = flagged.drop("_failed", "_raw")
    quarantine = flagged.where(F.size("_failed") > 0).select(
        F.lit(name).alias("table_name"), F.col("_failed").alias("failed_columns"), F.col("_raw").alias("raw_row"))
    return typed, quarantine


def ingest_catalog(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write typed tables to ``out/typed/<name>`` and quarantines to ``out/quarantine/<name>``.

    Returns one row per present table with its row count and quarantined row count, read
    back from what was written.
    """
    rows = []
    for name in RAW_TABLES:
        raw = stored_table(spark, root, name)
        if raw is None:
            continue
        typed, quarantine = typed_table(raw, name)
        t = write_table(typed, f"{out}/typed/{name}")
        q = write_table(quarantine, f"{out}/quarantine/{name}")
        rows.append(
            t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            .join(q.agg(F.count(F.lit(1)).alias("quarantined")).withColumn("table_name", F.lit(name)), "table_name")
            .withColumn("path", F.lit(f"{out}/typed/{name}"))
        )
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result
