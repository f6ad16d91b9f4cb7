"""Classification and ranking metrics of scored rows, computed as distributed aggregates.

A scored table has a 0/1 label column and a double score column (NaN must already be
NULL and such rows removed). Metrics take optional ``by`` columns, so one call evaluates
many models or seasons at once. Curve-based metrics start from the threshold table: one
row per distinct score (per group), with the positives ``p`` and negatives ``n`` at that
score and their running totals ``tp`` and ``fp`` from the highest score down.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ordering import running_totals

THRESHOLD = 0.5


def predict(score: Column, threshold: float = THRESHOLD, inclusive: bool = False) -> Column:
    """0/1 prediction; a score equal to the threshold is positive only when ``inclusive``. NULL stays NULL."""
    hit = score >= threshold if inclusive else score > threshold
    return hit.cast("int")


def _grouping(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str], bool]:
    if by:
        return df, list(by), False
    return df.withColumn("_g", F.lit(0)), ["_g"], True


def _join_totals(df: DataFrame, totals: DataFrame, by: list[str], single: bool) -> DataFrame:
    # A single group's totals are one row; otherwise one row per group.
    return df.join(F.broadcast(totals) if single else totals, by)


def class_totals(scored: DataFrame, label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("pos_total"),
        F.count_if(F.col(label) != 1).alias("neg_total"),
    )


def threshold_table(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score per group: pos, neg, tp, fp, the 1-based index ``idx`` from the top, and the
    group's pos_total and neg_total."""
    df, grp, single = _grouping(scored, by)
    t = df.groupBy(*grp, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )
    t = running_totals(t, [(score, False)], sums=["pos", "neg"], group=grp, rank_col="idx")
    t = t.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
    totals = class_totals(df, label, grp).drop("rows")
    return _join_totals(t, totals, grp, single)


def _finish(df: DataFrame, by: Sequence[str], cols: list[Column]) -> DataFrame:
    return df.select(*by, *cols)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve; tied (positive, negative) pairs count one half. NULL with one class."""
    _, grp, _ = _grouping(scored, by)
    t = threshold_table(scored, label, score, by)
    area = t.groupBy(*grp).agg(
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("_a"),
        F.first("pos_total").alias("pos_total"), F.first("neg_total").alias("neg_total"),
    )
    auc = F.when((F.col("pos_total") > 0) & (F.col("neg_total") > 0), F.col("_a") / (F.col("pos_total").cast("double") * F.col("neg_total")))
    return _finish(area, by, [auc.alias("roc_auc")])


def average_precision(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Step-wise area under the precision-recall curve (not interpolated). NULL without positives."""
    _, grp, _ = _grouping(scored, by)
    t = threshold_table(scored, label, score, by)
    # Summed as decimals, since a sum of doubles depends on the order in which tasks end.
    step = (F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp"))).cast("decimal(38,18)")
    s = t.groupBy(*grp).agg(F.sum(step).cast("double").alias("_s"), F.first("pos_total").alias("pos_total"))
    return _finish(s, by, [F.when(F.col("pos_total") > 0, F.col("_s") / F.col("pos_total")).alias("average_precision")])


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """ROC points (fpr, tpr) from the highest threshold down, thinned of collinear points.

    A threshold other than the first and last is dropped when its step in (p, n) equals the
    next threshold's step. Point 0 is the origin with a NULL threshold.
    """
    _, grp, _ = _grouping(scored, by)
    t = threshold_table(scored, label, score, by)
    nxt = t.select(*grp, (F.col("idx") - 1).alias("idx"), F.col("pos").alias("_np"), F.col("neg").alias("_nn"))
    j = t.join(nxt, [*grp, "idx"], "left")
    keep = (F.col("idx") == 1) | F.col("_np").isNull() | (F.col("pos") != F.col("_np")) | (F.col("neg") != F.col("_nn"))
    kept = j.where(keep).select(*grp, score, "tp", "fp", "pos_total", "neg_total")
    kept = running_totals(kept, [(score, False)], group=grp, rank_col="point")
    pts = kept.select(
        *grp,
        F.col("point").cast("int").alias("point"),
        F.col(score).alias("threshold"),
        F.try_divide(F.col("fp"), F.col("neg_total").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp"), F.col("pos_total").cast("double")).alias("tpr"),
    )
    origin = t.select(*grp).distinct().select(
        *grp, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(pts).select(*by, "point", "threshold", "fpr", "tpr")


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point (recall 0, precision 1)."""
    _, grp, _ = _grouping(scored, by)
    t = threshold_table(scored, label, score, by)
    rec = F.when(F.col("pos_total") > 0, F.col("tp") / F.col("pos_total").cast("double")).otherwise(F.lit(1.0))
    pts = t.select(
        *grp, F.col(score).alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        rec.alias("recall"),
    )
    end = t.select(*grp).distinct().select(
        *grp, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return pts.unionByName(end).select(*by, "threshold", "precision", "recall")


def accuracy(scored: DataFrame, label: str = "label", score: str = "score", threshold: float = THRESHOLD,
             by: Sequence[str] = ()) -> DataFrame:
    """Share of correct predictions, with the threshold counted negative and, separately, positive."""
    y = F.col(label)
    s = F.col(score)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((predict(s, threshold, False) == y).cast("double")).alias("accuracy_strict"),
        F.avg((predict(s, threshold, True) == y).cast("double")).alias("accuracy_inclusive"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: Column | None = None) -> DataFrame:
    """Counts of rows by (actual, predicted) class; all four cells, zeros included."""
    pred = prediction if prediction is not None else predict(F.col("score"))
    y = F.col(label)
    counts = scored.agg(
        *[
            F.count_if((y == a) & (pred == p)).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("rows"))
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    return counts.select(F.inline(cells))


def class_report(scored: DataFrame, label: str = "label", prediction: Column | None = None) -> DataFrame:
    """Precision, recall, F-score and support per class, then accuracy, macro and weighted means.

    Any zero divisor gives 0, as is conventional for these reports.
    """
    cm = confusion_matrix(scored, label, prediction)
    c = cm.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("rows"))).alias(f"c{a}{p}")
                 for a in (0, 1) for p in (0, 1)])

    def safe(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    rows = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{o}{k}"), F.col(f"c{k}{o}")
        prec, rec = safe(tp, tp + fp), safe(tp, tp + fn)
        rows.append((prec, rec, safe(2 * prec * rec, prec + rec), tp + fn))
    total = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    acc = safe(F.col("c00") + F.col("c11"), total)
    parts = [F.struct(F.lit(str(k)).alias("name"), p.alias("precision"), r.alias("recall"), f.alias("f_score"),
                      s.cast("bigint").alias("support")) for k, (p, r, f, s) in enumerate(rows)]
    parts.append(F.struct(F.lit("accuracy").alias("name"), F.lit(None).cast("double").alias("precision"),
                          F.lit(None).cast("double").alias("recall"), acc.alias("f_score"),
                          total.cast("bigint").alias("support")))
    for name, w0, w1 in (("macro avg", F.lit(0.5), F.lit(0.5)),
                         ("weighted avg", safe(rows[0][3], total), safe(rows[1][3], total))):
        parts.append(F.struct(F.lit(name).alias("name"),
                              (w0 * rows[0][0] + w1 * rows[1][0]).alias("precision"),
                              (w0 * rows[0][1] + w1 * rows[1][1]).alias("recall"),
                              (w0 * rows[0][2] + w1 * rows[1][2]).alias("f_score"),
                              total.cast("bigint").alias("support")))
    return c.select(F.inline(F.array(*parts)))


def lift_gains(scored: DataFrame, label: str = "label", score: str = "score",
               tiebreak: Sequence[str] = ("raceId", "driverId"), n_bins: int = 10) -> DataFrame:
    """Cumulative population share, gains and lift over equal-size bins, best scores first.

    Rows are ranked by score (highest first, ties by ``tiebreak``); bin size is
    ceil(rows / n_bins), so fewer bins than asked can result. Fails without positives.
    """
    tot = scored.agg(F.count(F.lit(1)).alias("R"), F.count_if(F.col(label) == 1).alias("pos_total")).first()
    R, P = tot["R"], tot["pos_total"]
    if R == 0 or P == 0:
        raise ValueError("no positive rows: lift is undefined")
    size = math.ceil(R / n_bins)
    ranked = running_totals(scored, [(score, False), *[(c, True) for c in tiebreak]], rank_col="_r")
    bins = ranked.groupBy((F.floor((F.col("_r") - 1) / size) + 1).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(label) == 1).alias("_pos")
    )
    # At most n_bins rows: a single ordered window over them is cheap.
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = bins.select("bin", (F.sum("_rows").over(w) / float(R)).alias("cum_pop"),
                      (F.sum("_pos").over(w) / float(P)).alias("gains"))
    return cum.select("bin", "cum_pop", "gains", (F.col("gains") / F.col("cum_pop")).alias("lift"))


def top_k_hit_rate(scored: DataFrame, label: str = "label", score: str = "score", group: str = "raceId",
                   tiebreak: str = "driverId", k: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Share of groups (races) where any of the k best-scored rows has label 1."""
    w = Window.partitionBy(*by, group).orderBy(F.col(score).desc(), F.col(tiebreak).asc())
    top = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    per_group = top.groupBy(*by, group).agg(F.max(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_hit"))
    return per_group.groupBy(*by).agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("_hit").cast("bigint").alias("hits"),
    ).withColumn("hit_rate", F.col("hits") / F.col("races").cast("double"))


def compare_models(scored: DataFrame, model: str = "model", label: str = "label", score: str = "score",
                   threshold: float = THRESHOLD) -> DataFrame:
    """Accuracy, ROC-AUC and average precision per model, one row per model."""
    acc = scored.groupBy(model).agg(
        F.avg((predict(F.col(score), threshold) == F.col(label)).cast("double")).alias("acc")
    )
    auc = roc_auc(scored, label, score, by=[model])
    ap = average_precision(scored, label, score, by=[model]).withColumnRenamed("average_precision", "pr_auc")
    return acc.join(auc, model).join(ap, model).select(F.col(model).alias("name"), "acc", "roc_auc", "pr_auc")


def select_best(metrics: DataFrame, priority: Sequence[str] = ("boosted", "forest"), name: str = "name",
                metric: str = "roc_auc") -> DataFrame:
    """The row of the model with the highest metric; ties go to the earlier name in ``priority``."""
    rank = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col(name))
    w = Window.orderBy(F.col(metric).desc_nulls_last(), rank.asc())
    # One row per model: ordering them in one window is cheap.
    return metrics.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced class weights: all rows / (number of classes present x rows of the class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class present.
    w = Window.partitionBy()
    return counts.select(
        F.col(label).alias("label"), "rows",
        (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).cast("double").alias("weight"),
    )


def threshold_labels(df: DataFrame, score: str = "score", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``pred_strict`` (threshold negative) and ``pred_inclusive`` (threshold positive); NaN gives NULL."""
    s = F.when(~F.isnan(F.col(score)), F.col(score))
    return df.withColumns({
        "pred_strict": predict(s, threshold, inclusive=False),
        "pred_inclusive": predict(s, threshold, inclusive=True),
    })


def score_summary(scored: DataFrame, by: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Rows, mean score and observed positive share per group (calibration at a glance)."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("podium_share"),
    )


def report_by_model(scored: DataFrame) -> DataFrame:
    """Per model and actual class: predicted counts, precision, recall, F-score and support.

    A score of exactly 0.5 counts as negative. A class without rows has a row of zeros, and any zero
    divisor gives 0.
    """
    count = lambda y, p: F.count_if((F.col("label") == y) & (predict(F.col("score")) == p))
    cells = scored.groupBy("model").agg(*(count(y, p).alias(f"n{y}{p}") for y in (0, 1) for p in (0, 1)))
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(F.lit(0.0))
    rows = cells.select("model", F.inline(F.array(*(
        F.struct(F.lit(y).alias("class"), F.col(f"n{y}0").alias("predicted_0"), F.col(f"n{y}1").alias("predicted_1"),
                 F.col(f"n{y}{y}").alias("right"), (F.col(f"n0{y}") + F.col(f"n1{y}")).alias("predicted")) for y in (0, 1)))))
    support = F.col("predicted_0") + F.col("predicted_1")
    precision, recall = ratio(F.col("right"), F.col("predicted")), ratio(F.col("right"), support)
    return rows.select("model", "class", "predicted_0", "predicted_1", precision.alias("precision"), recall.alias("recall"),
                       ratio(2 * F.col("right"), F.col("predicted") + support).alias("f_score"), support.alias("support"))


def model_curves(scored: DataFrame, model: str = "model") -> DataFrame:
    """ROC and precision-recall points of each model, one per distinct score from the highest down.

    Point 0 starts both curves: no threshold, no rows predicted, precision 1.
    """
    t = threshold_table(scored, by=[model])
    points = t.select(
        model, F.col("idx").cast("long").alias("point"), F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("neg_total")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("pos_total")).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"))
    start = scored.select(model).distinct().select(
        model, F.lit(0).cast("long").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision"))
    return start.unionByName(points)
