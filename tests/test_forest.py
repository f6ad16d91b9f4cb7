"""The random forest against MLlib's own, on made-up rows."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from pitwall.operators import forest

COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    drawn = lambda k, n: F.pmod(F.xxhash64("id", F.lit(k)), F.lit(n)).cast("double")
    df = spark.range(3000).select("id", drawn(1, 20).alias("a"), drawn(2, 150).alias("b"), drawn(3, 90).alias("c"), drawn(4, 10).alias("noise"))
    label = (F.col("a") * F.col("b") + 80 * F.col("noise") > 1300).cast("double")
    df = df.withColumn("label", label).withColumn("weight", F.when(label > 0, 1.5).otherwise(0.75))
    return VectorAssembler(inputCols=COLUMNS, outputCol="features").transform(df).persist()


def scores(model, rows):
    found = model.transform(rows).select("id", vector_to_array("probability")[1].alias("p")).orderBy("id").collect()
    return np.array([r.p for r in found])


@pytest.mark.parametrize("most", [1 << 20, 500])
def test_same_model_as_mllib(rows, monkeypatch, most):
    """Without drawing rows or inputs, there is nothing left to chance."""
    monkeypatch.setattr(forest, "MOST_ROWS_OF_A_NODE", most)
    estimator = RandomForestClassifier(numTrees=2, maxDepth=6, minInstancesPerNode=2, bootstrap=False, featureSubsetStrategy="all", maxBins=256, weightCol="weight", seed=1)
    own, theirs = forest.fit_random_forest(rows, COLUMNS, estimator, (0.75, 1.5)), estimator.fit(rows)
    assert own.getNumTrees == 2 and own.totalNumNodes == theirs.totalNumNodes
    assert scores(own, rows) == pytest.approx(scores(theirs, rows), abs=1e-9)
    assert own.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray(), abs=1e-9)


def test_tasks_and_order_leave_the_forest_as_it_is(rows, monkeypatch):
    estimator = RandomForestClassifier(numTrees=12, maxDepth=8, seed=5)
    model = forest.fit_random_forest(rows, COLUMNS, estimator)
    whole = scores(model, rows)
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in model.trees}) == 12
    monkeypatch.setattr(forest, "MOST_ROWS_OF_A_NODE", 400)
    monkeypatch.setattr(forest, "MOST_ROWS_PER_TASK", 300)
    monkeypatch.setattr(forest, "BYTES_PER_TASK", 5000)
    assert scores(forest.fit_random_forest(rows.repartition(7), COLUMNS, estimator), rows) == pytest.approx(whole, abs=1e-12)


def test_few_jobs_however_many_trees(spark, rows):
    spark.sparkContext.setJobGroup("forest", "")
    count = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest"))
    try:
        used = []
        for trees, depth in ((2, 2), (20, 12)):
            before = count()
            forest.fit_random_forest(rows, COLUMNS, RandomForestClassifier(numTrees=trees, maxDepth=depth))
            used.append(count() - before)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert used[1] <= used[0] + 2
