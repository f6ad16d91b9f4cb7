"""Global ranks and running totals against a brute-force computation in pandas."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.operators.ordering import running_totals


def _brute(rows, group):
    p = pd.DataFrame(rows, columns=["id", "score", "label", "g"])
    keys = (["g"] if group else []) + ["score", "id"]
    asc = ([True] if group else []) + [False, True]
    p = p.sort_values(keys, ascending=asc)
    if group:
        p["rank"] = p.groupby("g").cumcount() + 1
        p["cum"] = p.groupby("g")["label"].cumsum()
    else:
        p["rank"] = range(1, len(p) + 1)
        p["cum"] = p["label"].cumsum()
    return p


def _check(spark, rows, group, buckets):
    df = spark.createDataFrame(rows, "id long, score double, label int, g string")
    got = running_totals(df, [("score", False), ("id", True)], sums=["label"], group=["g"] if group else [],
                         buckets=buckets).toPandas()
    m = got.merge(_brute(rows, group), on="id")
    assert len(m) == len(rows)
    assert (m["_rank"] == m["rank"]).all()
    assert (m["cum_label"] == m["cum"]).all()


def test_heavy_ties_and_groups(spark):
    random.seed(3)
    rows = [(i, random.choice([0.1, 0.5, 0.9]), random.randint(0, 1), random.choice(["a", "b", "c"]))
            for i in range(3000)]
    _check(spark, rows, True, 7)
    _check(spark, rows, False, 5)


def test_one_hot_group(spark):
    # One group holds nearly all rows; buckets still split it.
    rows = [(i, float(i % 17), i % 2, "hot" if i % 50 else "cold") for i in range(2000)]
    _check(spark, rows, True, 8)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0.0, 0.25, 0.5, 1.0]), st.integers(0, 1), st.sampled_from(["x", "y"])),
                min_size=0, max_size=60))
def test_any_input(spark, items):
    rows = [(i, s, lab, g) for i, (s, lab, g) in enumerate(items)]
    if rows:
        _check(spark, rows, True, 3)
