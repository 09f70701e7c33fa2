"""Training queries over pooled image features, and the train -> evaluate -> publish job."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.operators import evaluate as E
from dermalake.operators import profile as P
from dermalake.operators import train as T
from dermalake.plans.cleaning import cleaned_metadata
from dermalake.session import scratch_path
from dermalake.sources import runs as RUNS
from dermalake.sources.tables import read_table

DEFAULT_SEED = 1
CANDIDATES = [(32,), (64,), (128, 64), T.HIDDEN_LAYERS]  # hidden layers to choose from


def features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_features")


def feature_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature items split per class: the first fifth by image id is validation."""
    items = T.feature_items(T.qualifying_features(features(spark, root)))
    return T.split_items(items).select("image_id", "dx", "subset")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Vectors standardized with training statistics; the fitted scaler is saved for reuse."""
    ts = T.training_set(features(spark, root))
    scaler = T.standardizer().fit(ts.training)
    scaler.write().overwrite().save(scratch_path(spark, "standardizer"))
    return T.scaled_features(scaler, ts.items).select("image_id", "subset", "scaled")


def _train_and_score(spark: SparkSession, root: str, hidden, seed: int = DEFAULT_SEED):
    ts = T.training_set(features(spark, root))
    model = T.fit(ts.training, ts.n_features, len(ts.class_names), hidden=hidden, seed=seed)
    model.write().overwrite().save(scratch_path(spark, "classifier"))
    scored = T.score(model, ts.validation, ts.class_names)
    return ts, model, scored


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A perceptron with hidden layers of 256 and 128 units, scored on the validation items."""
    _, _, scored = _train_and_score(spark, root, T.HIDDEN_LAYERS)
    return scored.select("image_id", "dx", "predicted", "probability")


def train_logistic_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A multinomial logistic regression, scored on the validation items."""
    _, _, scored = _train_and_score(spark, root, ())
    return scored.select("image_id", "dx", "predicted", "probability")


def select_model_early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch validation loss and accuracy, with the chosen (lowest-loss) epoch."""
    ts = T.training_set(features(spark, root))
    history, chosen_epoch, model = T.early_stopping(ts, seed=DEFAULT_SEED)
    model.write().overwrite().save(scratch_path(spark, "early_stopping_model"))
    rows = [(e, loss, acc, e == chosen_epoch) for e, loss, acc in history]
    hist = spark.createDataFrame(rows, "epoch int, val_loss double, val_accuracy double, chosen boolean")
    hist.write.mode("overwrite").parquet(scratch_path(spark, "early_stopping_history"))
    return hist


def batch_predict(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities from the logistic model for every row with a usable vector, labelled or not."""
    ts, model, _ = _train_and_score(spark, root, ())
    rows = T.qualifying_features(features(spark, root), require_label=False).withColumn(
        "vec", T.array_to_vector("features")
    )
    scored = T.score(model, rows, ts.class_names)
    return scored.select("image_id", "extracted_at", "probability", "predicted")


# ---------------------------------------------------------------------------------------------
# Publishing a run


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d-%H%M%S-%f")


def save_run(spark: SparkSession, models_root: str, run_id: str, model: PipelineModel, metrics_json: str,
             class_mapping: dict, summary_json: str | None) -> str:
    """Save a run folder without publishing it."""
    folder = f"{models_root.rstrip('/')}/{run_id}"
    model.write().overwrite().save(f"{folder}/model")
    RUNS.write_text(spark, f"{folder}/metrics.json", metrics_json)
    RUNS.write_text(spark, f"{folder}/class_mapping.json", json.dumps(class_mapping, indent=2))
    if summary_json is not None:
        RUNS.write_text(spark, f"{folder}/metadata_summary.json", summary_json)
    return folder


def point_to_run(spark: SparkSession, models_root: str, run_id: str) -> None:
    """Make ``run_id`` the published run."""
    RUNS.write_text(spark, f"{models_root.rstrip('/')}/latest.txt", run_id + "\n")


def publish_run(spark: SparkSession, models_root: str, run_id: str, model: PipelineModel, metrics_json: str,
                class_mapping: dict, summary_json: str | None) -> str:
    """Save a run folder; the latest-run pointer is written last, so readers never see a partial run."""
    folder = save_run(spark, models_root, run_id, model, metrics_json, class_mapping, summary_json)
    point_to_run(spark, models_root, run_id)
    return folder


def evaluate_validation(scored: DataFrame, run_id: str, class_names: list[str]):
    """Metrics of scored validation rows, through the same tables as stored predictions."""
    preds = scored.select(
        F.col("image_id").alias("pred_id"), F.lit(run_id).alias("run_id"),
        F.col("label").cast("int").alias("label"), "probability",
    )
    classes = scored.sparkSession.createDataFrame([(run_id, len(class_names))], "run_id string, k int")
    s = E.scored_rows(preds, classes, keep_probability=False).persist()
    cells = E.confusion_cells(s).persist()
    per_class = E.per_class_metrics(cells).persist()
    doc = E.metrics_document(cells, per_class, class_names)
    return s, cells, per_class, doc


def train_and_publish(spark: SparkSession, feature_rows: DataFrame, models_root: str, metadata: DataFrame | None,
                      hidden=(), seed: int = DEFAULT_SEED, run_id: str | None = None) -> DataFrame:
    """Split, fit on training rows, score validation rows, evaluate, and publish the run.

    A classifier with ``hidden`` layers stops early, by the loss on a held-out part of its training rows.
    """
    run_id = run_id or new_run_id()
    ts = T.training_set(feature_rows)
    if hidden:
        model = T.fit_until_best(ts, seed, hidden=hidden)
    else:
        model = T.fit(ts.training, ts.n_features, len(ts.class_names), hidden=(), seed=seed)
    return evaluate_and_publish(spark, ts, model, models_root, run_id, metadata)


def evaluate_and_publish(spark: SparkSession, ts: T.TrainingSet, model: PipelineModel, models_root: str, run_id: str,
                         metadata: DataFrame | None) -> DataFrame:
    """Score the validation rows, publish the run with its metrics, and return one row of headline figures."""
    scored = T.score(model, ts.validation, ts.class_names)
    s, cells, per_class, doc = evaluate_validation(scored, run_id, ts.class_names)
    metrics_json = E.metrics_file_json(doc).first()["json"]
    summary_json = None
    if metadata is not None:
        summary_json = P.dataset_summary(metadata).select(F.to_json(F.struct("*")).alias("j")).first()["j"]
    mapping = {name: i for i, name in enumerate(ts.class_names)}
    publish_run(spark, models_root, run_id, model, metrics_json, mapping, summary_json)
    acc = E.accuracy(cells)
    weighted = E.weighted_metrics(per_class)
    loss = E.log_loss(s)
    counts = ts.items.agg(
        F.count_if(F.col("subset") == "training").alias("n_train"),
        F.count_if(F.col("subset") == "validation").alias("n_validation"),
    ).withColumn("run_id", F.lit(run_id))
    return counts.join(acc, "run_id").join(weighted, "run_id").join(loss.drop("n_scored"), "run_id").select(
        "run_id", "n_train", "n_validation", F.lit(len(ts.class_names)).cast("int").alias("n_classes"),
        "accuracy", F.col("precision").alias("weighted_precision"), F.col("recall").alias("weighted_recall"),
        F.col("f1").alias("weighted_f1"), "log_loss",
    )


def train_and_evaluate_job(spark: SparkSession, root: str) -> DataFrame:
    """Split, fit, score, evaluate and publish a run; one row of headline figures."""
    models_root = scratch_path(spark, "models")
    out = train_and_publish(spark, features(spark, root), models_root, cleaned_metadata(spark, root),
                            hidden=T.HIDDEN_LAYERS)
    path = scratch_path(spark, "train_and_evaluate_job")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def search_and_publish(spark: SparkSession, feature_rows: DataFrame, models_root: str, candidates=None,
                       seed: int = DEFAULT_SEED, run_id: str | None = None) -> DataFrame:
    """Choose among classifiers, refit the best, test it and publish it; one row per candidate.

    The validation items of the usual split serve the final test alone. A fifth of each class's training items
    is held out to choose by; the chosen candidate is then fitted on all training items for as many epochs as
    gave it its lowest loss.
    """
    candidates = candidates or CANDIDATES
    ts = T.training_set(feature_rows)
    trials = T.search(T.labelled_set(T.split_items(ts.training.select("image_id", "dx", "features"))), candidates, seed)
    best = min(trials, key=lambda trial: trial.best)
    model = T.fit(ts.training, ts.n_features, len(ts.class_names), best.hidden, seed, best.best_epoch)
    figures = evaluate_and_publish(spark, ts, model, models_root, run_id or new_run_id(), None).first()
    rows = [(i, f"hidden layers {', '.join(map(str, t.hidden))}", len(t.history), float(t.best), t is best,
             figures["accuracy"] if t is best else None) for i, t in enumerate(trials, 1)]
    return spark.createDataFrame(
        rows, "candidate int, settings string, epochs int, val_loss double, chosen boolean, test_accuracy double")


def model_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Train several classifiers side by side and publish the best."""
    return search_and_publish(spark, features(spark, root), scratch_path(spark, "models"))


def write_run_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Train a logistic model, publish its run folder, and read the folder back as stored files."""
    models_root = scratch_path(spark, "models")
    train_and_publish(spark, features(spark, root), models_root, cleaned_metadata(spark, root), hidden=())
    return RUNS.read_run_files(spark, models_root)


# Cross-check SQL (DuckDB)

FEATURE_SPLIT_SQL = """
WITH q AS (SELECT * FROM image_features
           WHERE dx IS NOT NULL AND features IS NOT NULL AND len(list_filter(features, lambda x: isnan(x))) = 0),
items AS (SELECT image_id, min(dx) AS dx FROM q GROUP BY image_id)
SELECT image_id, dx,
       CASE WHEN row_number() OVER (PARTITION BY dx ORDER BY image_id) - 1
                 < floor(CAST(0.2 AS DOUBLE) * count(*) OVER (PARTITION BY dx))
            THEN 'validation' ELSE 'training' END AS subset
FROM items
"""
