"""Metrics against brute-force definitions on small made-up scored rows with ties."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from pitwall.operators import metrics


def _rows(n=200, seed=5):
    random.seed(seed)
    out = []
    for i in range(n):
        label = 1 if random.random() < 0.3 else 0
        score = round(min(1.0, max(0.0, random.gauss(0.3 + 0.3 * label, 0.2))), 1)
        out.append((i // 10, i, label, score))
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "raceId long, driverId long, label int, score double")


def _auc(rows):
    pos = [s for *_, y, s in rows if y == 1]
    neg = [s for *_, y, s in rows if y == 0]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return tot / (len(pos) * len(neg))


def _ap(rows):
    P = sum(y for *_, y, _ in rows)
    out = 0.0
    for t in sorted({s for *_, s in rows}, reverse=True):
        tp = sum(1 for *_, y, s in rows if s >= t and y == 1)
        fp = sum(1 for *_, y, s in rows if s >= t and y == 0)
        p_at = sum(1 for *_, y, s in rows if s == t and y == 1)
        out += p_at * tp / (tp + fp)
    return out / P


def test_auc_and_ap(spark):
    rows = _rows()
    df = _df(spark, rows)
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(_auc(rows))
    assert metrics.average_precision(df).first()["average_precision"] == pytest.approx(_ap(rows))


def test_auc_one_class_is_null(spark):
    df = _df(spark, [(1, 1, 1, 0.3), (1, 2, 1, 0.9)])
    assert metrics.roc_auc(df).first()["roc_auc"] is None


def test_auc_by_group_in_one_job(spark):
    rows = _rows(300, 9)
    df = _df(spark, rows).withColumn("season", (F.col("driverId") % 3).cast("int"))
    got = {r["season"]: r["roc_auc"] for r in metrics.roc_auc(df, by=["season"]).collect()}
    for s in range(3):
        sub = [r for r in rows if r[1] % 3 == s]
        assert got[s] == pytest.approx(_auc(sub))


def test_roc_curve_thinning(spark):
    rows = _rows()
    pts = metrics.roc_curve(_df(spark, rows)).orderBy("point").collect()
    thr = sorted({s for *_, s in rows}, reverse=True)
    P = sum(r[2] for r in rows)
    N = len(rows) - P
    tps = [sum(1 for r in rows if r[3] >= t and r[2] == 1) for t in thr]
    fps = [sum(1 for r in rows if r[3] >= t and r[2] == 0) for t in thr]
    keep = [i for i in range(len(thr)) if i in (0, len(thr) - 1)
            or (tps[i + 1] - 2 * tps[i] + tps[i - 1], fps[i + 1] - 2 * fps[i] + fps[i - 1]) != (0, 0)]
    assert pts[0]["threshold"] is None and pts[0]["fpr"] == 0.0 and pts[0]["tpr"] == 0.0
    assert [p["threshold"] for p in pts[1:]] == [thr[i] for i in keep]
    assert [p["fpr"] for p in pts[1:]] == pytest.approx([fps[i] / N for i in keep])
    assert [p["tpr"] for p in pts[1:]] == pytest.approx([tps[i] / P for i in keep])


def test_pr_curve_end_point(spark):
    pts = metrics.pr_curve(_df(spark, _rows())).collect()
    end = [p for p in pts if p["threshold"] is None]
    assert len(end) == 1 and end[0]["precision"] == 1.0 and end[0]["recall"] == 0.0


def test_lift_bins_follow_ceil_rule(spark):
    rows = [(1, i, 1 if i % 4 == 0 else 0, 1.0 - i / 100) for i in range(23)]
    out = metrics.lift_gains(_df(spark, rows)).orderBy("bin").collect()
    assert len(out) == 8  # ceil(23 / 10) = 3 rows per bin
    assert out[-1]["cum_pop"] == pytest.approx(1.0) and out[-1]["gains"] == pytest.approx(1.0)
    assert out[0]["cum_pop"] == pytest.approx(3 / 23)


def test_lift_without_positives_fails(spark):
    with pytest.raises(ValueError):
        metrics.lift_gains(_df(spark, [(1, 1, 0, 0.5), (1, 2, 0, 0.1)]))


def test_confusion_and_report_zero_cells(spark):
    df = _df(spark, [(1, 1, 0, 0.1), (1, 2, 0, 0.2)])
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}
    rep = {r["name"]: r for r in metrics.class_report(df).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["support"] == 0
    assert rep["accuracy"]["f_score"] == 1.0 and rep["accuracy"]["precision"] is None
    assert rep["macro avg"]["f_score"] == pytest.approx(0.5)


def test_accuracy_threshold_sides(spark):
    df = _df(spark, [(1, 1, 1, 0.5), (1, 2, 0, 0.5), (1, 3, 0, 0.2)])
    r = metrics.accuracy(df).first()
    assert r["accuracy_strict"] == pytest.approx(2 / 3) and r["accuracy_inclusive"] == pytest.approx(2 / 3)
    lab = metrics.threshold_labels(_df(spark, [(1, 1, 1, float("nan"))])).first()
    assert lab["pred_strict"] is None and lab["pred_inclusive"] is None


def test_top_k_hit_rate(spark):
    rows = [(1, 1, 0, 0.9), (1, 2, 0, 0.8), (1, 3, 0, 0.7), (1, 4, 1, 0.1),
            (2, 5, 1, 0.9), (3, 6, 0, 0.2)]
    r = metrics.top_k_hit_rate(_df(spark, rows), k=3).first()
    assert (r["races"], r["hits"]) == (3, 1) and r["hit_rate"] == pytest.approx(1 / 3)


def test_class_weights(spark):
    df = _df(spark, [(1, i, 1 if i < 2 else 0, 0.1) for i in range(8)])
    w = {r["label"]: r["weight"] for r in metrics.class_weights(df).collect()}
    assert w[1] == pytest.approx(8 / (2 * 2)) and w[0] == pytest.approx(8 / (2 * 6))


def test_select_best_tie_goes_to_boosted(spark):
    m = spark.createDataFrame([("forest", 0.8), ("boosted", 0.8)], "name string, roc_auc double")
    assert metrics.select_best(m).first()["name"] == "boosted"
    assert not math.isnan(0.0)


def test_report_by_model(spark):
    rows = [("a", 1, 0.9), ("a", 1, 0.5), ("a", 0, 0.6), ("a", 0, 0.1), ("a", 0, 0.2), ("b", 0, 0.3)]
    out = metrics.report_by_model(spark.createDataFrame(rows, "model string, label int, score double"))
    got = {(r["model"], r["class"]): tuple(r)[2:] for r in out.collect()}
    assert got["a", 1] == (1, 1, 0.5, 0.5, 0.5, 2)
    assert got["a", 0] == (2, 1, 2 / 3, 2 / 3, 2 / 3, 3)
    assert got["b", 1] == (0, 0, 0.0, 0.0, 0.0, 0) and got["b", 0] == (1, 0, 1.0, 1.0, 1.0, 1)
