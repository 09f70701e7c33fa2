"""Retrain the classifier when images have arrived, and publish the new model only if it is better."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.functions.ranking import broadcast_checked
from dermalake.operators import evaluate as E
from dermalake.operators import train as T
from dermalake.plans import training
from dermalake.sources import runs as RUNS

HIDDEN_LAYERS = (64,)
EPOCHS = 5


def train_run(ts: T.TrainingSet, models_root: str, run_id: str, seed: int) -> None:
    """Fit a classifier on the training items of ``ts`` and save it as a run, with its metrics and the ids of the
    images it has seen. The run is not published."""
    spark = ts.items.sparkSession
    model = T.fit(ts.training, ts.n_features, len(ts.class_names), HIDDEN_LAYERS, seed, EPOCHS)
    *_, document = training.evaluate_validation(T.score(model, ts.validation, ts.class_names), run_id, ts.class_names)
    ts.training.select("image_id").write.mode("overwrite").parquet(f"{models_root}/{run_id}/training_images")
    mapping = {name: code for code, name in enumerate(ts.class_names)}
    training.save_run(spark, models_root, run_id, model, E.metrics_file_json(document).first()["json"], mapping, None)


def scored_by_run(spark: SparkSession, models_root: str, run_id: str, items: DataFrame, class_names: list[str]) -> DataFrame:
    """Predictions of a saved run for labelled ``items``, with one probability for each of ``class_names``; a class
    that the run doesn't know gets 0."""
    folder = f"{models_root}/{run_id}"
    known = json.loads(RUNS.read_text(spark, f"{folder}/class_mapping.json"))
    scored = T.score(PipelineModel.load(f"{folder}/model"), items, sorted(known, key=known.get))
    aligned = F.array(*[F.get("probability", F.lit(known[c])) if c in known else F.lit(0.0) for c in class_names])
    return scored.select(F.concat_ws("/", F.lit(run_id), "image_id").alias("pred_id"), F.lit(run_id).alias("run_id"),
                         F.col("label").cast("int").alias("label"), aligned.alias("probability"))


def retrain_and_promote(feature_rows: DataFrame, models_root: str, seed: int = training.DEFAULT_SEED,
                        run_id: str | None = None) -> DataFrame:
    """Train a new run on ``feature_rows`` and publish it if its log loss is lower than that of the published run.

    Both are saved models that score the same validation images. Images that the published run was trained on are
    left out, since the split moves a little when images arrive. The new run is saved even if it loses; the pointer
    to the published run is the last thing written, and only if the new one wins. A published run made by
    ``train_run`` has to exist.
    """
    spark, models_root = feature_rows.sparkSession, models_root.rstrip("/")
    published, new = RUNS.read_text(spark, f"{models_root}/latest.txt").strip(), run_id or training.new_run_id()
    ts = T.training_set(feature_rows)
    train_run(ts, models_root, new, seed)
    seen = {run: spark.read.parquet(f"{models_root}/{run}/training_images") for run in (published, new)}
    unseen = ts.validation.join(seen[published], "image_id", "left_anti").persist()
    rows = [scored_by_run(spark, models_root, run, unseen, ts.class_names) for run in (published, new)]
    classes = spark.createDataFrame([(run, len(ts.class_names)) for run in (published, new)], "run_id string, k int")
    scored = E.scored_rows(rows[0].unionByName(rows[1]), broadcast_checked(classes), keep_probability=False).persist()
    figures = E.accuracy(E.confusion_cells(scored)).join(E.log_loss(scored).drop("n_scored"), "run_id")
    by_run = {r["run_id"]: (r["accuracy"], r["log_loss"]) for r in figures.collect()}
    better = bool(by_run) and by_run[new][1] < by_run[published][1]
    if better:
        training.point_to_run(spark, models_root, new)
    n_validation = unseen.count()
    unseen.unpersist()
    scored.unpersist()
    return spark.createDataFrame(
        [(name, seen[run].count(), n_validation, *by_run.get(run, (None, None)), better == (run == new))
         for name, run in (("published", published), ("new", new))],
        "model string, n_train bigint, n_validation bigint, accuracy double, log_loss double, is_current boolean")
