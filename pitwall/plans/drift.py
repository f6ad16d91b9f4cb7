"""How far the model inputs of a new season have drifted from the seasons before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ordering import running_totals
from pitwall.operators.prepare import input_columns, parse_clock_columns

IDENTITIES = ("raceId", "driverId", "constructorId", "year")
DECIMALS = 6


def input_drift(features: DataFrame, holdout_year: int) -> DataFrame:
    """Per model input: the share of missing values and the mean in both periods, and the distance ``ks`` between them.

    ``ks`` is the largest difference, over all values v, between the shares of values up to v (after rounding to
    six decimals). Equal values are counted together before anything is ordered. It is NULL where a period has
    no values at all. Later seasons than ``holdout_year`` are left out.
    """
    d = parse_clock_columns(features.where(F.col("year") <= holdout_year))
    inputs = [c for c in input_columns(d) if c not in IDENTITIES]
    late = F.col("year") == holdout_year
    value = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    pairs = F.array(*(F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in inputs))
    # Adding zero turns a negative zero into a plain one, so that both count as one value.
    counted = d.select(late.cast("int").alias("late"), F.inline(pairs)).groupBy("feature", (F.round("value", DECIMALS) + 0.0).alias("value")).agg(
        F.count_if(F.col("late") == 0).alias("earlier"), F.count_if(F.col("late") == 1).alias("holdout"),
        F.sum(F.when(F.col("late") == 0, F.col("value"))).alias("earlier_sum"), F.sum(F.when(F.col("late") == 1, F.col("value"))).alias("holdout_sum"),
    ).checkpoint()
    periods = ("earlier", "holdout")
    known = F.col("value").isNotNull()
    per_input = counted.groupBy("feature").agg(
        *(F.sum(p).alias(f"{p}_rows") for p in periods), *(F.coalesce(F.sum(F.when(known, F.col(p))), F.lit(0)).alias(f"{p}_known") for p in periods),
        *(F.sum(f"{p}_sum").alias(f"{p}_total") for p in periods))
    steps = running_totals(counted.where(known), [("value", True)], list(periods), ["feature"]).join(per_input, "feature")
    share = lambda p: F.try_divide(F.col(f"cum_{p}").cast("double"), F.col(f"{p}_known"))
    ks = steps.groupBy("feature").agg(F.max(F.abs(share("earlier") - share("holdout"))).alias("ks"))
    return per_input.join(ks, "feature", "left").select(
        "feature",
        *(F.try_divide((F.col(f"{p}_rows") - F.col(f"{p}_known")).cast("double"), F.col(f"{p}_rows")).alias(f"{p}_missing") for p in periods),
        *(F.try_divide(F.col(f"{p}_total"), F.col(f"{p}_known")).alias(f"{p}_mean") for p in periods), "ks")
