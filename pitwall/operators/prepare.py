"""From the feature table to model inputs: label, race key, numeric inputs, splits and weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.parsing import clock_seconds
from pitwall.operators.ordering import running_totals

LABEL = "did_podium"

# Outcome columns known only after the race (dropped before training; the label is kept).
LEAKAGE_COLUMNS = (
    "finish_pos", "did_win", "did_finish", "points",
    "driver_season_points", "driver_season_pos", "driver_season_wins",
    "team_season_points", "team_season_pos", "team_season_wins",
    "sprint_finish_pos", "sprint_points", "sprint_podium",
)

# Columns measured during the race being predicted; dropped too for strictly pre-race inputs.
IN_RACE_COLUMNS = ("pit_count", "pit_total_duration", "lap_ms_mean", "lap_ms_std", "laps_completed")

# Clock-text columns turned into seconds before text columns are dropped.
CLOCK_COLUMNS = ("q1", "q2", "q3", "pit_total_duration")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def parse_clock_columns(df: DataFrame, cols: Sequence[str] = CLOCK_COLUMNS) -> DataFrame:
    """Clock text in ``cols`` becomes seconds (double); numeric columns are only cast."""
    out = df
    for c in cols:
        if c in df.columns:
            if isinstance(df.schema[c].dataType, T.StringType):
                out = out.withColumn(c, clock_seconds(c))
            else:
                out = out.withColumn(c, F.col(c).cast("double"))
    return out


def input_columns(df: DataFrame, label: str = LABEL, drop: Sequence[str] = LEAKAGE_COLUMNS) -> list[str]:
    """Ordered model inputs: the numeric columns that are neither the label nor dropped."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, _NUMERIC) and f.name != label and f.name not in drop
    ]


def model_value(c: str, present: set[str], fill: float = 0.0) -> Column:
    """One input as double: NULL and NaN become ``fill``, an absent column is ``fill`` everywhere."""
    if c not in present:
        return F.lit(fill).cast("double")
    d = F.col(c).try_cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(fill)).otherwise(d)


def align_to_model(df: DataFrame, model_columns: Sequence[str], keys: Sequence[str] = (), prefix: str = "",
                   fill: float = 0.0) -> DataFrame:
    """Keys unchanged, then each model column in order as double with missing values filled.

    Extra columns are dropped and absent ones are ``fill`` everywhere. With ``prefix`` the
    model columns get new names, so keys that are also inputs stay untouched.
    """
    present = set(df.columns)
    return df.select(*keys, *[model_value(c, present, fill).alias(prefix + c) for c in model_columns])


def race_key(columns: Sequence[str]) -> Column:
    """What tells races apart: ``raceId``, or in a table without it the season and round, such as ``2024_5``.

    Races of different series share a season and round, so the second form only suits tables of one series.
    """
    return F.col("raceId") if "raceId" in columns else F.concat_ws("_", F.col("year").cast("string"), F.col("round").cast("string"))


def training_matrix(features: DataFrame, label: str = LABEL,
                    drop: Sequence[str] = LEAKAGE_COLUMNS, prefix: str = "x_") -> tuple[DataFrame, list[str]]:
    """Model inputs, label and race key from the feature table, and the ordered input names.

    Clock text is parsed to seconds, text and date columns are dropped, the listed post-race
    columns are dropped, and missing inputs become 0. The race key and driverId are carried
    beside the inputs unchanged (they are also inputs, under prefixed names).
    """
    parsed = parse_clock_columns(features)
    cols = input_columns(parsed, label, drop)
    out = parsed.select(
        race_key(parsed.columns).alias("race_key"), "driverId",
        F.col(label).cast("int").alias("label"),
        *[model_value(c, set(cols)).alias(prefix + c) for c in cols],
    )
    return out, cols


def split_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per label: ceil(share x rows) in all, shared by largest remainder (ties to label 1)."""
    total = sum(counts.values())
    test = -(-int(round(test_share * 10**9)) * total // 10**9)
    base = {k: test * v // total for k, v in counts.items()}
    rem = {k: test * v % total for k, v in counts.items()}
    left = test - sum(base.values())
    for k in sorted(counts, key=lambda k: (-rem[k], -k))[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, label: str = "label", keys: Sequence[str] = ("raceId", "driverId"),
                     test_share: float = 0.2, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Seeded train/test split that keeps each label's share in the test part.

    Rows are ordered within their label by a hash of (seed, keys), so the choice depends only
    on the seed and the keys, never on partitioning or row order; the first quota rows of each
    label are the test part.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return df.withColumn(split_col, F.lit(None).cast("string"))
    quotas = split_quotas(counts, test_share)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    ranked = running_totals(
        df.withColumn("_h", h), [("_h", True), *[(k, True) for k in keys]], group=[label], rank_col="_r"
    )
    quota = F.element_at(F.create_map(*[x for k, q in quotas.items() for x in (F.lit(k), F.lit(q))]), F.col(label))
    return ranked.withColumn(split_col, F.when(F.col("_r") <= quota, "test").otherwise("train")).drop("_h", "_r")
