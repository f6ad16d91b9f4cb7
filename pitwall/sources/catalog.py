"""The raw results catalog: twelve tables, their declared schemas and a loader.

Tables are stored one per name below a root folder, as ``<name>.parquet`` (file or folder)
or, failing that, as a headed ``<name>.csv``. CSV columns are read as text and cast by name,
so column order in the file does not matter and bad values become NULL instead of failing
the read. A table that is absent loads as ``None``; jobs that can do without it leave out the
columns it feeds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.parsing import number

# Declared column types of the raw catalog, in stored order.
RAW_SCHEMAS: dict[str, str] = {
    "circuits": "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT",
    "status_codes": "statusId BIGINT, status STRING",
    "drivers": "driverId BIGINT, driverRef STRING, number STRING, code STRING, forename STRING, "
    "surname STRING, dob STRING, nationality STRING",
    "constructors": "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING",
    "races": "raceId BIGINT, seriesId BIGINT, series STRING, year INT, round INT, circuitId BIGINT, "
    "name STRING, date STRING, time STRING",
    "results": "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position STRING, positionText STRING, positionOrder INT, points DOUBLE, laps INT, "
    "milliseconds BIGINT, statusId BIGINT, updated_at TIMESTAMP",
    "qualifying": "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING",
    "sprint_results": "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, grid INT, "
    "position STRING, positionOrder INT, points DOUBLE, laps INT, statusId BIGINT",
    "pit_stops": "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
    "milliseconds BIGINT",
    "lap_times": "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds BIGINT",
    "driver_standings": "driverStandingsId BIGINT, raceId BIGINT, driverId BIGINT, points DOUBLE, "
    "position INT, positionText STRING, wins INT",
    "constructor_standings": "constructorStandingsId BIGINT, raceId BIGINT, constructorId BIGINT, "
    "points DOUBLE, position INT, positionText STRING, wins INT",
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Other file names under which a table may be stored.
ALIASES: dict[str, tuple[str, ...]] = {"status_codes": ("status",)}

# Text that stands for a missing value in the raw files.
NULL_MARKERS: tuple[str, ...] = ("\\N", "", "NA")


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(RAW_SCHEMAS[name])


def _try_read(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    try:
        if fmt == "parquet":
            return spark.read.parquet(path)
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
            return None
        raise


def unmarked(text: Column) -> Column:
    """Text without the markers that stand for a missing value."""
    return F.when(~F.trim(text).isin(*NULL_MARKERS), text)


def typed_value(c: Column, stored: T.DataType, wanted: T.DataType) -> Column:
    """A stored value in its declared type; NULL where it is a marker or has no such value, never an error."""
    if stored == wanted:
        return c
    if isinstance(stored, T.StringType):
        c = unmarked(c)
        return number(c, wanted.simpleString()) if isinstance(wanted, T.NumericType) else F.trim(c).try_cast(wanted)
    return c.try_cast(wanted)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns by name in their declared types; absent columns become typed NULLs."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema_of(name).fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        cols.append(typed_value(F.col(f"`{src}`"), df.schema[src].dataType, field.dataType).alias(field.name))
    return df.select(cols)


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """One raw table with its declared schema, or ``None`` when no file of that name exists."""
    root = root.rstrip("/")
    for stem in (name, *ALIASES.get(name, ())):
        for fmt in ("parquet", "csv"):
            df = _try_read(spark, f"{root}/{stem}.{fmt}", fmt)
            if df is not None:
                return conform(df, name)
    return None


def require_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = load_table(spark, root, name)
    if df is None:
        raise FileNotFoundError(f"required table {name!r} not found under {root}")
    return df


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table exactly as stored (all its columns, stored types), or ``None`` if absent."""
    root = root.rstrip("/")
    for stem in (name, *ALIASES.get(name, ())):
        for fmt in ("parquet", "csv"):
            df = _try_read(spark, f"{root}/{stem}.{fmt}", fmt)
            if df is not None:
                return df
    return None


def load_catalog(spark: SparkSession, root: str, names: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame | None]:
    """The named raw tables as a mapping; absent ones map to ``None``."""
    return {n: load_table(spark, root, n) for n in names}
