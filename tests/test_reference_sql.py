"""Every exactly specified job equals its reference SQL, run on an embedded DuckDB."""

import pytest

from compare import duck, frames_equal
from pitwall import jobs, sql

JOB = {name: getattr(jobs, name, None) for name in sql.names()}
JOB["align_to_model"] = jobs.align_results


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    got = JOB[name](spark, root).toPandas()
    want = duck(root, sql.load(name))
    assert frames_equal(got, want) is None, frames_equal(got, want)


def test_coercion_report_reads_each_table_once(spark, tiny):
    plan = jobs.coercion_report(spark, tiny)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 4  # races, drivers, qualifying and pit stops
