"""Training, bundles and scoring with small forests and few boosting rounds."""

import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.operators.prepare import LEAKAGE_COLUMNS, align_to_model, training_matrix
from pitwall.plans import training
from pitwall.plans.features import build_feature_table
from pitwall.sources.catalog import load_catalog

SMALL_BOOSTED = {"maxIter": 5, "maxDepth": 3}
SMALL_FOREST = {"numTrees": 10, "maxDepth": 5}


@pytest.fixture(scope="module")
def features(spark, sf001):
    return build_feature_table(load_catalog(spark, sf001)).persist()


@pytest.fixture(scope="module")
def run(features):
    return training.train_and_select(features, SMALL_BOOSTED, SMALL_FOREST)


def test_inputs_exclude_post_race_columns(features):
    matrix, cols = training_matrix(features)
    assert len(cols) == 26
    assert not set(cols) & set(LEAKAGE_COLUMNS) and "did_podium" not in cols
    assert matrix.where(F.col("label").isNull()).count() == 0


def test_metrics_laws(run):
    rows = run.metrics.collect()
    assert sorted(r["name"] for r in rows) == ["boosted", "forest"]
    assert sum(r["selected"] for r in rows) == 1
    for r in rows:
        for k in ("acc", "roc_auc", "pr_auc", "top3_hit_rate"):
            assert 0.0 <= r[k] <= 1.0
        assert r["roc_auc"] > 0.5


def test_align_to_model(spark):
    df = spark.createDataFrame([(1, 2, None, float("nan"), "x")], "k long, a int, b double, c double, t string")
    row = align_to_model(df, ["a", "b", "c", "missing"], keys=["k"]).first()
    assert tuple(row) == (1, 2.0, 0.0, 0.0, 0.0)
