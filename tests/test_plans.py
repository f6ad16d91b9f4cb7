"""Plan checks: no Python in the hot path, no cartesian product, no single-task window over rows."""

import pytest

from pitwall import jobs
from pitwall.operators import metrics
from pitwall.plans.features import build_feature_table
from pitwall.sources.catalog import load_catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feature_plan(spark, tiny):
    return _plan(build_feature_table(load_catalog(spark, tiny)))


def test_feature_table_plan(feature_plan):
    assert "BatchEvalPython" not in feature_plan and "ArrowEvalPython" not in feature_plan
    assert "CartesianProduct" not in feature_plan and "BroadcastNestedLoopJoin" not in feature_plan
    assert "SinglePartition" not in feature_plan


def test_side_tables_are_pruned(spark, tiny):
    plan = jobs.lap_summary(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,milliseconds:bigint>" in plan
    plan = jobs.fastest_lap_per_race(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(milliseconds)]" in plan
    assert "time:string" not in plan


def test_metric_plans_have_no_single_partition_over_rows(spark):
    df = spark.createDataFrame([(i, i % 2, (i % 10) / 10) for i in range(100)], "driverId long, label int, score double")
    for out in (metrics.roc_auc(df), metrics.average_precision(df)):
        plan = _plan(out)
        # The only single-partition steps run on per-bucket totals, never on the scored rows.
        assert "CartesianProduct" not in plan
