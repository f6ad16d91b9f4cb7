"""Training the podium classifiers, evaluating them and keeping the better one.

Two tree ensembles are fitted on one persisted, seeded, stratified split of the training
matrix: a gradient-boosted model and a class-balanced random forest. Both are scored on the
test part with the distributed metrics of ``pitwall.operators.metrics``, the one with the
higher ROC-AUC is selected (the boosted model on a tie), and both are saved with the ordered
input columns as a bundle (see ``pitwall.sources.bundle``).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from pitwall.operators import metrics
from pitwall.operators.boosting import fit_boosted_trees
from pitwall.operators.forest import fit_random_forest
from pitwall.operators.prepare import LEAKAGE_COLUMNS, stratified_split, training_matrix

# Boosted trees: 400 rounds of depth 6, learning rate 0.05, 90% of rows and of columns, seed 42.
BOOSTED_PARAMS: dict = {
    "maxIter": 400, "maxDepth": 6, "stepSize": 0.05, "subsamplingRate": 0.9,
    "featureSubsetStrategy": "0.9", "maxBins": 256, "seed": 42,
}
# Rows per task of a tree fit; below this, per-job scheduling outweighs the work of a level.
ROWS_PER_TRAINING_TASK = 4096
# Up to this many tasks they keep that size; beyond, tasks and their size grow alike.
EVEN_TRAINING_TASKS = 64
# Models of a backtest that are fitted at once. Small fits leave most of a cluster idle between their jobs.
FITS_AT_ONCE = 4
# Random forest: 300 trees of depth 12, two rows per leaf, square-root features, seed 42.
FOREST_PARAMS: dict = {
    "numTrees": 300, "maxDepth": 12, "minInstancesPerNode": 2, "featureSubsetStrategy": "sqrt",
    "maxBins": 256, "seed": 42,
}
MODEL_NAMES = ("boosted", "forest")
PREFIX = "x_"


@dataclass
class TrainingRun:
    """What a training run produces: models, ordered inputs, test scores and metrics."""

    models: dict[str, PipelineModel]
    columns: list[str]
    scored_test: DataFrame
    metrics: DataFrame
    winner: str
    extras: dict = field(default_factory=dict)


def _assembler(columns: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=[PREFIX + c for c in columns], outputCol="features", handleInvalid="keep")


def fit_boosted(train: DataFrame, columns: Sequence[str], params: Mapping | None = None) -> PipelineModel:
    """Fit the boosted-tree classifier on a matrix with ``label`` and prefixed input columns."""
    p = {**BOOSTED_PARAMS, **(params or {})}
    gbt = GBTClassifier(labelCol="label", featuresCol="features", lossType="logistic", **p)
    return PipelineModel([_assembler(columns), fit_boosted_trees(train, [PREFIX + c for c in columns], gbt)])


def fit_forest(train: DataFrame, columns: Sequence[str], params: Mapping | None = None) -> PipelineModel:
    """Fit the class-balanced random forest on a matrix with ``label`` and prefixed input columns."""
    p = {**FOREST_PARAMS, **(params or {})}
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", **p)
    weight = {row["label"]: row["weight"] for row in metrics.class_weights(train).collect()}  # one row per class
    weights = (weight.get(0, 1.0), weight.get(1, 1.0))
    return PipelineModel([_assembler(columns), fit_random_forest(train, [PREFIX + c for c in columns], rf, weights)])


def score(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Probability of the positive class for every row, as a double column."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                                           "probability", "prediction")


def stable_order(df: DataFrame, keys: Sequence[str] = ("race_key", "driverId"),
                 partitions: int | None = None) -> DataFrame:
    """Hash-partition by key and sort inside partitions, so a seeded fit repeats on the same data."""
    parted = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return parted.sortWithinPartitions(*keys)


def training_tasks(rows: int) -> int:
    """Tasks for a tree fit on so many rows.

    Seeded sampling works by partition, so their number must follow from the rows alone: the same rows then
    give the same model on any machine. A fit runs thousands of jobs, so the number only grows with the square
    root of a large table, and so does the size of a task: a billion rows make 3,953 tasks of 253,000 rows.
    """
    even = EVEN_TRAINING_TASKS * ROWS_PER_TRAINING_TASK
    return max(1, -(-rows // ROWS_PER_TRAINING_TASK) if rows <= even else math.ceil(EVEN_TRAINING_TASKS * (rows / even) ** 0.5))


def training_rows(split: DataFrame) -> DataFrame:
    """The training part of a split, ready for a fit."""
    return fitting_order(split.where(F.col("split") == "train"))


def fitting_order(rows: DataFrame) -> DataFrame:
    """``rows`` in as many tasks as ``training_tasks`` says, ordered and persisted."""
    return stable_order(rows, partitions=training_tasks(rows.count())).persist(StorageLevel.MEMORY_AND_DISK)


def split_matrix(features: DataFrame, drop: Sequence[str] = LEAKAGE_COLUMNS, test_share: float = 0.2,
                 seed: int = 42) -> tuple[DataFrame, list[str]]:
    """Training matrix with a ``split`` column, checkpointed once so both fits see the same rows."""
    matrix, columns = training_matrix(features, drop=drop, prefix=PREFIX)
    split = stratified_split(matrix, "label", ("race_key", "driverId"), test_share, seed)
    return split.checkpoint(eager=True), columns


def evaluate(scored_test: DataFrame, model_col: str = "model") -> DataFrame:
    """One row per model: test rows, accuracy at 0.5 (strict), ROC-AUC, average precision,
    top-3 hit rate per race and whether it is the selected model."""
    s = scored_test.withColumnRenamed("race_key", "raceId")
    base = metrics.compare_models(s, model=model_col)
    rows = s.groupBy(model_col).agg(F.count(F.lit(1)).alias("test_rows")).withColumnRenamed(model_col, "name")
    hits = metrics.top_k_hit_rate(s, k=3, by=[model_col]).select(
        F.col(model_col).alias("name"), F.col("hit_rate").alias("top3_hit_rate"))
    m = base.join(rows, "name").join(hits, "name", "left")
    best = metrics.select_best(m, MODEL_NAMES).select("name", F.lit(True).alias("selected"))
    return m.join(F.broadcast(best), "name", "left").select(
        "name", "test_rows", "acc", "roc_auc", "pr_auc", "top3_hit_rate",
        F.coalesce("selected", F.lit(False)).alias("selected"),
    )


def train_and_select(features: DataFrame, boosted_params: Mapping | None = None,
                     forest_params: Mapping | None = None, drop: Sequence[str] = LEAKAGE_COLUMNS) -> TrainingRun:
    """Split, fit both ensembles on the training part, evaluate on the test part and select."""
    split, columns = split_matrix(features, drop)
    train = training_rows(split)
    test = split.where(F.col("split") == "test")
    params = {"boosted": boosted_params, "forest": forest_params}
    # Boosting leaves most of a cluster idle between its many short jobs, so the forest grows meanwhile.
    fit = inheritable_thread_target(features.sparkSession)(lambda name: FITS[name](train, columns, params[name]))
    try:
        with ThreadPool(len(MODEL_NAMES)) as pool:
            models = dict(zip(MODEL_NAMES, pool.map(fit, MODEL_NAMES, chunksize=1), strict=True))
    finally:
        train.unpersist()
    scored = None
    for name, model in models.items():
        s = score(model, test).select("race_key", "driverId", "label", "score", F.lit(name).alias("model"))
        scored = s if scored is None else scored.unionByName(s)
    scored = scored.checkpoint()  # the metrics read the scores many times
    m = evaluate(scored).persist()
    winner = m.where("selected").select("name").first()["name"]
    return TrainingRun(models=models, columns=columns, scored_test=scored, metrics=m, winner=winner)


FITS = {"boosted": fit_boosted, "forest": fit_forest}


def fit_one(features: DataFrame, name: str, params: Mapping | None = None) -> tuple[PipelineModel, list[str]]:
    """Fit the named ensemble alone, on the training part of the same split; return it with its inputs."""
    split, columns = split_matrix(features)
    train = training_rows(split)
    try:
        return FITS[name](train, columns, params), columns
    finally:
        train.unpersist()


def season_backtest(features: DataFrame, name: str, params: Mapping | None = None) -> DataFrame:
    """How well the named ensemble predicts each season when it is fitted on the seasons before it alone.

    One row per season but the first, with the rows fitted on and scored, ROC-AUC, average precision and the
    share of races where one of the three best scores reached the podium. Each season has a model of its own,
    several of which are fitted at once. A single season gives no rows.
    """
    matrix, columns = training_matrix(features, prefix=PREFIX)
    matrix = matrix.withColumn("year", F.col(f"{PREFIX}year").cast("int")).checkpoint()
    # One row per season.
    rows = dict(sorted(matrix.groupBy("year").count().collect()))

    @inheritable_thread_target(features.sparkSession)
    def scored(year: int) -> DataFrame:
        train = fitting_order(matrix.where(F.col("year") < year))
        try:
            model = FITS[name](train, columns, params)
        finally:
            train.unpersist()
        return score(model, matrix.where(F.col("year") == year)).select(
            "year", F.col("race_key").alias("raceId"), "driverId", "label", "score").checkpoint()

    years = list(rows)
    with ThreadPool(FITS_AT_ONCE) as pool:
        parts = pool.map(scored, years[1:], chunksize=1)
    counts = features.sparkSession.createDataFrame(
        [(year, name, sum(rows[y] for y in years[:at]), rows[year]) for at, year in enumerate(years) if at],
        "year int, name string, train_rows long, test_rows long")
    empty = matrix.where("false").select("year", F.col("race_key").alias("raceId"), "driverId", "label", F.lit(0.0).alias("score"))
    found = reduce(DataFrame.unionByName, parts, empty)
    by = ["year"]
    return (counts.join(metrics.roc_auc(found, by=by), by, "left")
            .join(metrics.average_precision(found, by=by).withColumnRenamed("average_precision", "pr_auc"), by, "left")
            .join(metrics.top_k_hit_rate(found, k=3, by=by).select("year", F.col("hit_rate").alias("top3_hit_rate")), by, "left"))


def feature_importances(model: PipelineModel, columns: Sequence[str], name: str, spark) -> DataFrame:
    """Each input's share in how much the splits of a fitted ensemble improve its fit, ranked (ties by name)."""
    shares = model.stages[-1].featureImportances.toArray().tolist()
    order = sorted(zip(columns, shares, strict=True), key=lambda x: (-x[1], x[0]))
    rows = [(name, c, float(v), rank) for rank, (c, v) in enumerate(order, 1)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")
