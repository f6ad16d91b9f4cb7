"""The stratified split: exact quotas, and a choice that depends only on seed and keys."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators.prepare import split_quotas, stratified_split


def test_quotas_largest_remainder():
    assert split_quotas({0: 8, 1: 2}, 0.2) == {0: 2, 1: 0}
    assert split_quotas({0: 117, 1: 33}, 0.2) == {0: 23, 1: 7}
    q = split_quotas({0: 5, 1: 5}, 0.2)
    assert q == {0: 1, 1: 1}
    q = split_quotas({0: 3, 1: 3}, 0.2)  # test = 2, remainders equal: tie to label 1 first
    assert q == {0: 1, 1: 1}
    q = split_quotas({0: 7}, 0.2)
    assert q == {0: 2}


def _data(spark, n=400):
    rows = [(i // 20, i, 1 if i % 7 == 0 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "raceId long, driverId long, label int")


def test_split_sizes_and_determinism(spark):
    df = _data(spark)
    a = stratified_split(df).where(F.col("split") == "test")
    assert a.count() == 80
    counts = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    q = split_quotas({0: 400 - 58, 1: 58}, 0.2)
    assert counts == q
    b = stratified_split(df.repartition(5).orderBy(F.rand(1))).where(F.col("split") == "test")
    assert a.select("raceId", "driverId").exceptAll(b.select("raceId", "driverId")).count() == 0
    c = stratified_split(df, seed=7).where(F.col("split") == "test")
    assert a.select("driverId").exceptAll(c.select("driverId")).count() > 0


@pytest.mark.parametrize("n", [1, 2, 23])
def test_small_inputs(spark, n):
    out = stratified_split(_data(spark, n)).groupBy("split").count().collect()
    assert sum(r["count"] for r in out) == n
