"""Jobs that need the feature table or a fitted model, each taking (spark, root).

The feature table of a catalog folder is written once for its files as they are, and read back by later jobs.
The model bundle stays until it is trained again. Both lie in the store (see ``pitwall.session.store_dir``), so
another application finds them.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from pitwall.operators.entries import starts
from pitwall.operators.metrics import lift_gains, model_curves, report_by_model
from pitwall.operators.outlook import upcoming_features
from pitwall.operators.prepare import IN_RACE_COLUMNS, LEAKAGE_COLUMNS, stratified_split, training_matrix as _matrix
from pitwall.operators.ranking import race_odds
from pitwall.plans import scoring, training
from pitwall.plans.drift import input_drift
from pitwall.plans.features import FEATURE_COLUMNS, build_feature_table, preview
from pitwall.session import fresh_dir, shared_dir
from pitwall.sources.bundle import Bundle, bundle_exists, bundle_table, load_bundle, save_bundle
from pitwall.sources.catalog import load_catalog, load_table
from pitwall.sources.export import export_csv
from pitwall.sources.ingest import ingest_catalog
from pitwall.sources.store import kept_path, read_table, table_path, write_table

HOLDOUT_YEAR = 2025


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the 42-column feature table from all raw tables and write it, partitioned by season."""
    path = table_path(spark, "features", root)
    return write_table(build_feature_table(load_catalog(spark, root)), path, ["year"]).select(*FEATURE_COLUMNS)


def features(spark: SparkSession, root: str) -> DataFrame:
    """The written feature table of ``root``, building it first if there is none for its files as they are."""
    shared_dir(spark)
    existing = read_table(spark, table_path(spark, "features", root))
    if existing is not None:
        return existing.select(*FEATURE_COLUMNS)
    return feature_table(spark, root)


def feature_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 200 feature rows in (year, raceId, driverId) order."""
    return preview(features(spark, root), 200)


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs (prefixed ``x_``), label and race key of every feature row."""
    return _matrix(features(spark, root))[0]


def pre_race_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The training matrix without the pit and lap columns measured during the race itself."""
    return _matrix(features(spark, root), drop=(*LEAKAGE_COLUMNS, *IN_RACE_COLUMNS))[0]


def _bundle_path(spark: SparkSession, root: str) -> str:
    # Not tied to the files as they are now: a saved model goes on scoring as new results arrive.
    return kept_path(spark, "bundles", root)


#: The last training run of this process by bundle folder, to compare a saved model with the one in memory.
_in_memory: dict[str, training.TrainingRun] = {}


def train_and_select(spark: SparkSession, root: str, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Fit both ensembles on one split, evaluate, select the better, save bundle, test scores and metrics.

    Seasons from ``holdout_year`` on are left out of training and testing, so the hold-out
    evaluation scores a season the selected model has never seen.
    """
    run = training.train_and_select(features(spark, root).where(F.col("year") < holdout_year))
    path = _bundle_path(spark, root)
    scores = run.scored_test.withColumnRenamed("race_key", "raceId")
    save_bundle(spark, path, run.models, run.winner, run.columns, {"scores": scores, "metrics": run.metrics})
    _in_memory.clear()
    _in_memory[path] = run
    return bundle_table(spark, path, "metrics")


def trained_scores(spark: SparkSession, root: str) -> DataFrame:
    """The test rows with the scores of both trained models; an error before ``train_and_select``."""
    return bundle_table(spark, _bundle_path(spark, root), "scores")


def trained_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and F-score of both trained models on the test part."""
    return report_by_model(trained_scores(spark, root))


def trained_model_curves(spark: SparkSession, root: str) -> DataFrame:
    """Points of the ROC and precision-recall curves of both trained models on the test part."""
    return model_curves(trained_scores(spark, root))


def trained_model_lift(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative gains and lift of both trained models over ten bins of the test part."""
    scores = trained_scores(spark, root)
    parts = [lift_gains(scores.where(F.col("model") == name)).select(F.lit(name).alias("model"), "bin", "cum_pop", "gains", "lift")
             for name in training.MODEL_NAMES]
    return parts[0].unionByName(parts[1])


def trained_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics of the saved bundle, after training one where there is none."""
    path = _bundle_path(spark, root)
    return bundle_table(spark, path, "metrics") if bundle_exists(spark, path) else train_and_select(spark, root)


def _bundle(spark: SparkSession, root: str) -> Bundle:
    trained_metrics(spark, root)
    return load_bundle(spark, _bundle_path(spark, root))


def _fitted(spark: SparkSession, root: str, name: str) -> DataFrame:
    model, columns = training.fit_one(features(spark, root).where(F.col("year") < HOLDOUT_YEAR), name)
    return training.feature_importances(model, columns, name, spark)


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Fit the boosted-tree podium model alone, and show how much each input adds to it."""
    return _fitted(spark, root, "boosted")


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the random-forest podium model alone, and show how much each input adds to it."""
    return _fitted(spark, root, "forest")


def season_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each input in both models of the saved bundle."""
    b = load_bundle(spark, _bundle_path(spark, root))
    return reduce(DataFrame.unionByName, (training.feature_importances(m, b.columns, name, spark) for name, m in b.models.items()))


def season_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the kind of model that won predicts each season from the seasons before it."""
    winner = trained_metrics(spark, root).where("selected").first()["name"]
    return training.season_backtest(features(spark, root), winner)


def _holdout(spark: SparkSession, root: str, year: int) -> DataFrame:
    b = load_bundle(spark, _bundle_path(spark, root))
    return scoring.holdout_scores(features(spark, root).where(F.col("year") == year), b)


def holdout_evaluation(spark: SparkSession, root: str, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Score one season with the saved winner; write per-row scores; return the summary row.

    Without a saved bundle this fails: train first, with ``train_and_select``.
    """
    scores = _holdout(spark, root, year)
    write_table(scores, table_path(spark, "holdout_scores", root, year))
    return scoring.holdout_summary(scores)


def holdout_class_report(spark: SparkSession, root: str, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Precision, recall, F-score and support per class on one season, scored with the saved winner."""
    return scoring.holdout_report(_holdout(spark, root, year))


def upcoming_race_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Podium chances of every scheduled race without results, from the saved winner."""
    b = load_bundle(spark, _bundle_path(spark, root))
    tables = load_catalog(spark, root, ("races", "results", "status_codes", "circuits", "drivers"))
    shared_dir(spark)
    held = starts(tables["results"], tables["races"]).checkpoint()
    return scoring.forecast(upcoming_features(tables, held), b)


def circuit_podium_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per circuit, the mean predicted podium chance against the observed podium share."""
    return scoring.circuit_calibration(
        features(spark, root), load_bundle(spark, _bundle_path(spark, root)),
        load_table(spark, root, "races"), load_table(spark, root, "circuits"), HOLDOUT_YEAR)


def input_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each model input of the hold-out season has drifted from earlier seasons."""
    return input_drift(features(spark, root), HOLDOUT_YEAR)


def replay_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every past race ranked by the saved winner's podium probability, with names."""
    return scoring.replay_leaderboard(
        features(spark, root), _bundle(spark, root),
        load_table(spark, root, "drivers"), load_table(spark, root, "constructors"))


def race_podium_odds(spark: SparkSession, root: str) -> DataFrame:
    """Podium chances that add up to the three places of each race, for past and upcoming races."""
    columns = lambda df, upcoming: df.select("raceId", "driverId", F.lit(upcoming).alias("upcoming"), "podium_probability")
    upcoming = columns(upcoming_race_forecast(spark, root), True)  # fails where no model is saved
    chances = columns(replay_leaderboard(spark, root), False).union(upcoming)
    # Scored once, as the chances are needed for the races' factors and for the rows.
    return race_odds(chances.checkpoint())


def what_if_leaderboard(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Every circuit's simulated next race ranked by predicted podium chance."""
    return scoring.what_if_leaderboard(features(spark, root), _bundle(spark, root), seed)


def model_bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every feature row from the winner as fitted in this process and from its saved copy.

    Trains first if this process hasn't yet.
    """
    path = _bundle_path(spark, root)
    if path not in _in_memory:
        train_and_select(spark, root)
    run = _in_memory[path]
    fitted = Bundle(run.winner, run.columns, run.models)
    loaded = load_bundle(spark.newSession(), path)
    rows, keys = features(spark, root), ["raceId", "driverId"]
    saved = scoring.score_with(fitted, rows, keys).withColumnRenamed("score", "score_saved")
    again = scoring.score_with(loaded, rows, keys).withColumnRenamed("score", "score_loaded")
    return saved.join(again, keys).select("raceId", "driverId", F.lit(loaded.winner).alias("winner"),
                                          "score_saved", "score_loaded")


# Tree counts and depths tried by the sensitivity sweep, per model.
SWEEP_GRID = {
    "boosted": [{"maxIter": t, "maxDepth": d} for t in (50, 100) for d in (3, 6)],
    "forest": [{"numTrees": t, "maxDepth": d} for t in (50, 100) for d in (6, 12)],
}


def validation_split(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """The rows that models are fitted on, split once more to compare settings, and the ordered inputs."""
    whole, columns = training.split_matrix(table.where(F.col("year") < HOLDOUT_YEAR))
    seen = whole.where("split = 'train'").drop("split")
    return stratified_split(seen, "label", ("race_key", "driverId"), 0.2, seed=43).checkpoint(), columns


def sensitivity_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of both ensembles across tree counts and depths, to choose sizes by.

    They are measured on a validation part of the training rows. The hold-out season and the test part
    that ``train_and_select`` reports on stay unseen.
    """
    split, columns = validation_split(features(spark, root))
    train = training.training_rows(split)
    test = split.where(F.col("split") == "test")

    @inheritable_thread_target(spark)
    def measured(setting: tuple[str, dict]) -> DataFrame:
        name, params = setting
        model = training.FITS[name](train, columns, params)
        trees = params.get("maxIter", params.get("numTrees"))
        s = training.score(model, test).select(
            "race_key", "driverId", "label", "score",
            F.lit(f"{name}:{trees}:{params['maxDepth']}").alias("model"))
        m = training.metrics.compare_models(s).select(
            F.lit(name).alias("model"), F.lit(trees).alias("trees"), F.lit(params["maxDepth"]).alias("depth"),
            "acc", "roc_auc", "pr_auc")
        return write_table(m, table_path(spark, "sweep", root, name, trees, params["maxDepth"]))

    # The longest fits come first, and the others fill the time between their jobs.
    settings = sorted(((name, params) for name, grid in SWEEP_GRID.items() for params in grid),
                      key=lambda x: -x[1].get("maxIter", 0) * x[1]["maxDepth"])
    try:
        with ThreadPool(training.FITS_AT_ONCE) as pool:
            parts = pool.map(measured, settings, chunksize=1)
    finally:
        train.unpersist()
    return reduce(DataFrame.unionByName, parts)


def feature_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table as headed CSV parts in canonical order plus a 200-row preview."""
    return export_csv(features(spark, root), fresh_dir(spark, "feature_csv"))


def raw_catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write typed tables and quarantines of the raw catalog; one summary row per table."""
    return ingest_catalog(spark, root, fresh_dir(spark, "ingest"))
