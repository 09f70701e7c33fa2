"""Training and scoring with MLlib on pooled image feature vectors.

Rows are split per class by a repeatable rule, vectors are standardized with statistics of the
training rows only, and a softmax classifier (a perceptron with hidden layers, or a multinomial
logistic regression) is fitted. Scoring is a ``transform`` and stays distributed; only the class names
(K values) and fitted statistics are small driver objects.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermalake.functions.arrays import argmax
from dermalake.functions.ranking import broadcast_checked
from dermalake.operators.files import stratified_split
from dermalake.operators.perceptron import as_model, train_epoch
from dermalake.session import scratch_path

HIDDEN_LAYERS = (256, 128)
VALIDATION_FRACTION = 0.2


def qualifying_features(features: DataFrame, require_label: bool = True) -> DataFrame:
    """Rows with a feature vector free of NaN (and, when ``require_label``, a class name)."""
    ok = F.col("features").isNotNull() & ~F.exists("features", lambda x: F.isnan(x))
    if require_label:
        ok = ok & F.col("dx").isNotNull()
    return features.where(ok)


def feature_items(qualifying: DataFrame) -> DataFrame:
    """One item per image: its class and the vector of its latest extraction (ties: either)."""
    return qualifying.groupBy("image_id").agg(
        F.min("dx").alias("dx"), F.max_by("features", "extracted_at").alias("features")
    )


def split_items(items: DataFrame, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """Per class, the first floor(fraction * n) items by image_id are 'validation'."""
    return stratified_split(items, "dx", ["image_id"], fraction)


def class_table(items: DataFrame) -> DataFrame:
    """(dx, label): class names coded by ascending name (a handful of rows)."""
    from pyspark.sql import Window

    names = items.select("dx").distinct()
    return names.withColumn("label", (F.row_number().over(Window.orderBy("dx")) - 1).cast("double"))


def with_labels(items: DataFrame, classes: DataFrame) -> DataFrame:
    return items.join(broadcast_checked(classes), "dx", "left").withColumn("vec", array_to_vector("features"))


def standardizer() -> StandardScaler:
    """Centre and scale with the training rows' mean and sample standard deviation (0 where it is 0)."""
    return StandardScaler(inputCol="vec", outputCol="scaled_vec", withMean=True, withStd=True)


def fit(train: DataFrame, n_features: int, n_classes: int, hidden=HIDDEN_LAYERS, seed: int = 1,
        epochs: int = 5) -> PipelineModel:
    """Fit scaler and classifier on training rows only (columns ``vec`` and ``label``).

    With ``hidden`` layers it is a perceptron trained for ``epochs``, without any a multinomial logistic regression.
    """
    if hidden:
        scaler = standardizer().fit(train)
        scaled, layers, weights = scaler.transform(train).persist(), [n_features, *hidden, n_classes], None
        for epoch in range(1, epochs + 1):
            weights = train_epoch(scaled, layers, weights, seed, epoch)
        model = as_model(scaled, layers, weights)
        scaled.unpersist()
        return PipelineModel(stages=[scaler, model])
    regression = LogisticRegression(featuresCol="scaled_vec", labelCol="label", family="multinomial", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[standardizer(), regression]).fit(train)
    if n_classes <= 2:
        # The training summary of a two-class regression holds the session. Once that has observed any rows, it
        # can't be sent to tasks, and scoring fails. A model that has been saved and loaded has no summary.
        path = scratch_path(train.sparkSession, "two-class-model")
        model.write().save(path)
        model = PipelineModel.load(path)
    return model


def score(model: PipelineModel, rows: DataFrame, class_names: list[str]) -> DataFrame:
    """Add ``probability`` (one value per class in code order), ``predicted_code`` and ``predicted``."""
    out = model.transform(rows)
    names = F.array(*[F.lit(n) for n in class_names])
    return (
        out.withColumn("probability", vector_to_array("probability", "float64"))
        .withColumn("predicted_code", argmax("probability"))
        .withColumn("predicted", F.element_at(names, F.col("predicted_code") + 1))
        .drop("rawPrediction", "prediction", "scaled_vec")
    )


def scaled_features(scaler_model, rows: DataFrame) -> DataFrame:
    return scaler_model.transform(rows).withColumn("scaled", vector_to_array("scaled_vec", "float64"))


@dataclass
class TrainingSet:
    items: DataFrame         # image_id, dx, features, subset, label, vec
    class_names: list[str]   # in code order
    n_features: int

    @property
    def training(self) -> DataFrame:
        return self.items.where(F.col("subset") == "training")

    @property
    def validation(self) -> DataFrame:
        return self.items.where(F.col("subset") == "validation")


def training_set(features: DataFrame, fraction: float = VALIDATION_FRACTION) -> TrainingSet:
    return labelled_set(split_items(feature_items(qualifying_features(features)), fraction))


def labelled_set(split: DataFrame) -> TrainingSet:
    """Code the classes of split items (``image_id, dx, features, subset``) and keep them ready for fitting."""
    classes = class_table(split).persist()
    names = [r["dx"] for r in classes.orderBy("label").collect()]
    # MLlib's optimizers run one task per partition per iteration; spread the (narrow) training rows
    # over the cluster's cores, since upstream shuffles of small tables are merged into few partitions.
    cores = split.sparkSession.sparkContext.defaultParallelism
    labelled = with_labels(split, classes).repartition(cores).persist()
    first = labelled.select(F.size("features").alias("n")).first()
    return TrainingSet(labelled, names, int(first["n"]) if first else 0)


def validation_log_loss(scored: DataFrame, eps: float = 1e-7) -> DataFrame:
    q = F.least(F.greatest(F.element_at("probability", F.col("label").cast("int") + 1), F.lit(eps)), F.lit(1 - eps))
    return scored.agg(
        F.avg(-F.ln(q)).alias("val_loss"),
        F.avg((F.col("predicted_code") == F.col("label").cast("int")).cast("double")).alias("val_accuracy"),
    )


class Trial:
    """A perceptron trained epoch by epoch, each epoch going on from the weights of the one before.

    ``history`` has (epoch, validation loss, accuracy) of each epoch; ``model`` is that of ``best_epoch``, the one with
    the lowest loss. A loss counts as lower if it falls by more than the share ``least_gain``.
    """

    def __init__(self, n_features: int, class_names: list[str], hidden=HIDDEN_LAYERS, seed: int = 1, max_epochs: int = 15,
                 patience: int = 5, least_gain: float = 0.0):
        self.n_features, self.class_names, self.hidden, self.seed = n_features, class_names, hidden, seed
        self.max_epochs, self.patience = max_epochs, patience
        self.least_gain = least_gain
        self.history, self.weights, self.model, self.best, self.best_epoch = [], None, None, None, 0

    @property
    def finished(self) -> bool:
        epochs = len(self.history)
        return epochs >= self.max_epochs or (epochs > 0 and epochs - self.best_epoch >= self.patience)

    def run_epoch(self, train: DataFrame, val: DataFrame) -> None:
        """One more epoch on scaled rows."""
        epoch, layers = len(self.history) + 1, [self.n_features, *self.hidden, len(self.class_names)]
        self.weights = train_epoch(train, layers, self.weights, self.seed, epoch)
        model = as_model(train, layers, self.weights)
        row = validation_log_loss(score(model, val, self.class_names)).first()
        self.history.append((epoch, float(row["val_loss"]), float(row["val_accuracy"])))
        if self.best is None or row["val_loss"] < self.best * (1 - self.least_gain):
            self.best, self.best_epoch, self.model = row["val_loss"], epoch, model


def early_stopping(ts: TrainingSet, seed: int = 1, max_epochs: int = 15, patience: int = 5,
                   hidden=HIDDEN_LAYERS, least_gain: float = 0.0):
    """Train epoch by epoch, keep the model with the lowest validation loss and stop ``patience`` epochs after it.

    Returns (history rows, chosen epoch, its model). The scaler is fitted once on the training rows.
    """
    scaler = standardizer().fit(ts.training)
    train = scaler.transform(ts.training).persist()
    val = scaler.transform(ts.validation).persist()
    trial = Trial(ts.n_features, ts.class_names, hidden, seed, max_epochs, patience, least_gain)
    while not trial.finished:
        trial.run_epoch(train, val)
    train.unpersist()
    val.unpersist()
    return trial.history, trial.best_epoch, PipelineModel(stages=[scaler, trial.model])


def search(ts: TrainingSet, candidates: list[tuple[int, ...]], seed: int = 1, epochs_per_round: int = 3) -> list[Trial]:
    """Train a perceptron for each choice of hidden layers side by side; one trial per candidate, in their order.

    After each round of epochs the half with the higher losses is given up; the last one goes on until five epochs
    haven't lowered its loss. Since a candidate's lowest loss never rises, the best of all is never given up.
    """
    scaler = standardizer().fit(ts.training)
    train = scaler.transform(ts.training).persist()
    val = scaler.transform(ts.validation).persist()
    trials = [Trial(ts.n_features, ts.class_names, hidden, seed) for hidden in candidates]

    def run_round(trial: Trial) -> None:
        for _ in range(epochs_per_round):
            if not trial.finished:
                trial.run_epoch(train, val)

    left = trials
    with ThreadPoolExecutor(len(trials)) as pool:
        while not all(trial.finished for trial in left):
            futures = [pool.submit(inheritable_thread_target(ts.items.sparkSession)(run_round), trial) for trial in left]
            for future in futures:
                future.result()
            left = sorted(left, key=lambda trial: trial.best)[:(len(left) + 1) // 2]
    train.unpersist()
    val.unpersist()
    return trials


def fit_until_best(ts: TrainingSet, seed: int = 1, hidden=HIDDEN_LAYERS, least_gain: float = 0.01) -> PipelineModel:
    """Fit on all training rows, for as many epochs as work best on a held-out fifth of them.

    The trial without that fifth ends when five epochs in a row haven't lowered its loss by ``least_gain``.
    """
    held_out = F.pmod(F.xxhash64("image_id", F.lit(seed)), F.lit(5)) == 0
    tuning = ts.training.withColumn("subset", F.when(held_out, "validation").otherwise("training"))
    _, epochs, _ = early_stopping(replace(ts, items=tuning), seed, hidden=hidden, least_gain=least_gain)
    return fit(ts.training, ts.n_features, len(ts.class_names), hidden, seed, epochs)
