"""Boosted trees against MLlib's own, on made-up rows."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from pitwall.operators import boosting

COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    drawn = lambda k, n: F.pmod(F.xxhash64("id", F.lit(k)), F.lit(n)).cast("double")
    df = spark.range(3000).select("id", drawn(1, 20).alias("a"), drawn(2, 15).alias("b"), drawn(3, 9).alias("c"), drawn(4, 10).alias("noise"))
    label = (F.col("a") * F.col("b") + 8 * F.col("noise") > 130).cast("double")
    return VectorAssembler(inputCols=COLUMNS, outputCol="features").transform(df.withColumn("label", label)).persist()


def scores(model, rows):
    found = model.transform(rows).select("id", vector_to_array("probability")[1].alias("p")).orderBy("id").collect()
    return np.array([r.p for r in found])


def test_same_model_as_mllib(rows):
    """Without drawing rows or inputs, there is nothing left to chance."""
    estimator = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1)
    own, theirs = boosting.fit_boosted_trees(rows, COLUMNS, estimator), estimator.fit(rows)
    assert own.getNumTrees == 8 and own.treeWeights == theirs.treeWeights
    assert scores(own, rows) == pytest.approx(scores(theirs, rows), abs=1e-5)
    assert own.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray(), abs=1e-5)


def test_tasks_and_order_leave_the_model_as_it_is(rows, monkeypatch):
    estimator = GBTClassifier(maxIter=6, maxDepth=3, subsamplingRate=0.9, featureSubsetStrategy="0.6", seed=5)
    whole = scores(boosting.fit_boosted_trees(rows, COLUMNS, estimator), rows)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 700)
    monkeypatch.setattr(boosting, "MOST_ROWS_PER_BLOCK", 700)
    monkeypatch.setattr(boosting, "ROUNDS_PER_LINEAGE", 2)
    monkeypatch.setattr(boosting, "SUMS_TO_DRIVER", 2)
    assert (scores(boosting.fit_boosted_trees(rows.repartition(7), COLUMNS, estimator), rows) == whole).all()


def test_few_jobs_per_round(spark, rows):
    """A round takes one job for each level of its tree."""
    spark.sparkContext.setJobGroup("boosting", "")
    count = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting"))
    try:
        used = []
        for rounds in (2, 12):
            before = count()
            boosting.fit_boosted_trees(rows, COLUMNS, GBTClassifier(maxIter=rounds, maxDepth=3))
            used.append(count() - before)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert used[1] - used[0] <= 10 * 3


def test_one_job_for_each_tree(spark, rows):
    """Deeper trees take no more jobs. Besides, margins are stored now and then, but only along with a tree."""
    spark.sparkContext.setJobGroup("moderate table", "")
    count = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup("moderate table"))
    try:
        used = []
        for rounds in (2, 22):
            before = count()
            boosting.fit_boosted_trees(rows, COLUMNS, GBTClassifier(maxIter=rounds, maxDepth=5))
            used.append(count() - before)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert used[1] - used[0] <= 20


@pytest.mark.parametrize("label", ["label", "double(0)", "double(a > 7)"])
def test_moving_rows_leaves_the_model_as_it_is(rows, monkeypatch, label):
    """Also where roots, or all nodes below them, can't be split."""
    some = rows.withColumn("label", F.expr(label))
    estimator = GBTClassifier(maxIter=7, maxDepth=4, subsamplingRate=0.9, featureSubsetStrategy="0.6", seed=5)
    monkeypatch.setattr(boosting, "TREES_ON_THE_WAY", 3)
    moved = boosting.fit_boosted_trees(some, COLUMNS, estimator)
    monkeypatch.setattr(boosting, "MOST_ROWS_DEALT", 0)
    kept = boosting.fit_boosted_trees(some, COLUMNS, estimator)
    assert moved.toDebugString.split("\n", 1)[1] == kept.toDebugString.split("\n", 1)[1]


def test_rows_without_a_label_are_an_error(rows):
    for bad in (rows.where("false"), rows.withColumn("label", F.when(F.col("id") > 5, F.col("label")))):
        with pytest.raises(ValueError, match="label"):
            boosting.fit_boosted_trees(bad, COLUMNS, GBTClassifier(maxIter=1))
