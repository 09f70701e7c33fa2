"""Classifier evaluation over scored prediction rows, as tables.

Every metric is derived from small aggregates: the confusion cells ``(run_id, label, predicted, n)``,
a per-run score histogram for the ROC curve, and per-run sums for the log loss. Prediction rows are
shuffled once (to drop re-delivered copies) with only the columns a metric needs; a run holding a
large share of the rows is reduced by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermalake.functions.arrays import argmax, clip, element_at0, one_hot
from dermalake.functions.ranking import broadcast_checked

LOSS_EPSILON = 1e-7
AUC_BUCKETS = 199  # scores map to buckets 0..199, i.e. 200 thresholds


def run_classes(predictions: DataFrame) -> DataFrame:
    """K per run: the longest probability vector delivered for it."""
    return predictions.groupBy("run_id").agg(F.max(F.size("probability")).cast("int").alias("k"))


def _valid(k: Column) -> Column:
    return (
        F.col("probability").isNotNull()
        & (F.size("probability") == k)
        & (F.col("label") >= 0)
        & (F.col("label") < k)
    )


def scored_rows(predictions: DataFrame, classes: DataFrame | None = None, keep_probability: bool = True,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows used for evaluation: valid rows, once per ``pred_id``, with ``k``, ``predicted``,
    ``top_probability`` and ``p_true`` (the true class's probability).

    Derived columns are computed before the de-duplicating shuffle, and the probability vector is
    dropped first unless ``keep_probability`` (only the ROC histogram and one-hot targets need it).
    ``extra`` names further columns to carry along.
    """
    classes = classes if classes is not None else run_classes(predictions)
    rows = predictions.join(broadcast_checked(classes), "run_id").where(_valid(F.col("k")))
    rows = rows.withColumns(
        {
            "predicted": argmax("probability"),
            "top_probability": F.array_max("probability"),
            "p_true": element_at0("probability", F.col("label")),
        }
    )
    cols = ["pred_id", "run_id", "label", "k", "predicted", "top_probability", "p_true", *extra]
    if keep_probability:
        cols.append("probability")
    return rows.select(*cols).dropDuplicates(["pred_id"])


def top_class(scored: DataFrame) -> DataFrame:
    return scored.select("pred_id", "run_id", "label", "predicted", "top_probability")


def one_hot_labels(scored: DataFrame) -> DataFrame:
    return scored.select("pred_id", "run_id", one_hot("label", F.col("k")).alias("target"))


def confusion_cells(scored: DataFrame) -> DataFrame:
    """Observed (run_id, label, predicted) counts plus each run's K."""
    return scored.groupBy("run_id", "label", "predicted").agg(F.count("*").alias("n"), F.max("k").alias("k"))


def count_cells(predictions: DataFrame) -> DataFrame:
    """``confusion_cells`` of all scored rows, straight from the predictions in one scan.

    Rows are counted per vector length, so which lengths are valid is decided on the counts.
    """
    p = F.col("probability")
    narrow = predictions.where(p.isNotNull()).select(
        "pred_id", "run_id", "label", F.size(p).alias("len"), argmax(p).alias("predicted")).distinct()
    counts = narrow.groupBy("run_id", "len", "label", "predicted").agg(F.count("*").alias("n"))
    longest = F.max("len").over(Window.partitionBy("run_id")).cast("int")
    valid = (F.col("len") == F.col("k")) & (F.col("label") >= 0) & (F.col("label") < F.col("k"))
    return counts.withColumn("k", longest).where(valid).select("run_id", "label", "predicted", "n", "k")


def class_codes(cells: DataFrame) -> DataFrame:
    """(run_id, class_code) for 0..K-1 of every run with scored rows."""
    runs = cells.groupBy("run_id").agg(F.max("k").alias("k"))
    return runs.select("run_id", "k", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("class_code"))


def confusion_matrix(cells: DataFrame) -> DataFrame:
    """Full K x K matrix per run, zero for pairs never seen."""
    codes = class_codes(cells)
    grid = codes.select("run_id", F.col("class_code").alias("true_class")).join(
        codes.select("run_id", F.col("class_code").alias("predicted_class")), "run_id"
    )
    observed = cells.select(
        "run_id", F.col("label").alias("true_class"), F.col("predicted").alias("predicted_class"), "n"
    )
    return grid.join(observed, ["run_id", "true_class", "predicted_class"], "left").select(
        "run_id",
        F.col("true_class").cast("int"),
        F.col("predicted_class").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class_metrics(cells: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support for every class 0..K-1; a zero denominator gives 0."""
    codes = class_codes(cells).select("run_id", "class_code")
    support = cells.groupBy("run_id", F.col("label").alias("class_code")).agg(F.sum("n").alias("support"))
    predicted = cells.groupBy("run_id", F.col("predicted").alias("class_code")).agg(F.sum("n").alias("predicted_count"))
    tp = cells.where(F.col("label") == F.col("predicted")).select(
        "run_id", F.col("label").alias("class_code"), F.col("n").alias("true_positives")
    )
    out = codes
    for part in (support, predicted, tp):
        out = out.join(part, ["run_id", "class_code"], "left")
    out = out.select(
        "run_id",
        F.col("class_code").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("support", "predicted_count", "true_positives")],
    )
    precision = _ratio(F.col("true_positives"), F.col("predicted_count"))
    recall = _ratio(F.col("true_positives"), F.col("support"))
    out = out.withColumns({"precision": precision, "recall": recall})
    return out.withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def accuracy(cells: DataFrame) -> DataFrame:
    return cells.groupBy("run_id").agg(
        F.sum("n").cast("long").alias("n_scored"),
        F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)).cast("long").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("n_scored"))


def weighted_metrics(per_class: DataFrame) -> DataFrame:
    """Support-weighted means of the class precision, recall and F1 (F1 is averaged, not recomputed)."""
    total = F.sum("support")
    return per_class.groupBy("run_id").agg(
        *[(F.sum(F.col(m) * F.col("support")) / total).alias(m) for m in ("precision", "recall", "f1")]
    )


def _class_name(code: Column, class_names: list[str] | None) -> Column:
    if not class_names:
        return code.cast("string")
    return F.element_at(F.array(*[F.lit(n) for n in class_names]), code + 1)


def classification_report(per_class: DataFrame, class_names: list[str] | None = None) -> DataFrame:
    """Per run: one row per class, then 'accuracy', 'macro avg' and 'weighted avg'.

    Class rows are named by their code, or by ``class_names`` (in code order) when given.
    """
    classes = per_class.select(
        "run_id",
        _class_name(F.col("class_code"), class_names).alias("row_name"),
        "precision",
        "recall",
        F.col("f1").alias("f1_score"),
        F.col("support").cast("long").alias("support"),
        F.col("class_code").alias("_order"),
    )
    total = F.sum("support")
    summary = per_class.groupBy("run_id").agg(
        total.cast("long").alias("n"),
        F.sum("true_positives").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("wf"),
    )
    big = 1 << 30
    acc = summary.select(
        "run_id", F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), (F.col("tp") / F.col("n")).alias("f1_score"),
        F.col("n").alias("support"), F.lit(big).alias("_order"),
    )
    macro = summary.select(
        "run_id", F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
        F.col("mf").alias("f1_score"), F.col("n").alias("support"), F.lit(big + 1).alias("_order"),
    )
    weighted = summary.select(
        "run_id", F.lit("weighted avg").alias("row_name"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
        F.col("wf").alias("f1_score"), F.col("n").alias("support"), F.lit(big + 2).alias("_order"),
    )
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)


def log_loss(scored: DataFrame) -> DataFrame:
    q = clip(F.col("p_true"), LOSS_EPSILON, 1.0 - LOSS_EPSILON)
    return scored.groupBy("run_id").agg(F.count("*").alias("n_scored"), F.avg(-F.ln(q)).alias("log_loss"))


def score_histogram(scored: DataFrame, buckets: int = AUC_BUCKETS) -> DataFrame:
    """(run_id, bucket, pos, neg) over all (row, class) pairs; pairs are generated inside the scan task
    and reduced by a partial aggregate, so only at most 200 rows per run are shuffled."""
    pairs = scored.select("run_id", "label", F.posexplode("probability").alias("c", "s"))
    bucket = F.least(F.greatest(F.ceil(F.col("s") * F.lit(float(buckets))), F.lit(0)), F.lit(buckets)).cast("int")
    positive = (F.col("c") == F.col("label")).cast("long")
    return pairs.groupBy("run_id", bucket.alias("bucket")).agg(
        F.sum(positive).alias("pos"), F.sum(1 - positive).alias("neg")
    )


def roc_auc(histogram: DataFrame) -> DataFrame:
    """Micro-averaged AUC: chance that a positive pair has a higher bucket than a negative one,
    ties counting one half; null when a run lacks positive or negative pairs."""
    below = Window.partitionBy("run_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    h = histogram.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    per_run = h.groupBy("run_id").agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("q"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"),
    )
    return per_run.select(
        "run_id",
        (F.col("p") + F.col("q")).cast("long").alias("n_pairs"),
        F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("wins") / (F.col("p").cast("double") * F.col("q")))
        .alias("auc"),
    )


def _indexed_array(df: DataFrame, keys: list[str], index: str, value: str, out: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col(index), F.col(value)))), lambda x: x[value]).alias(out)
    )


def _json_name(name: Column) -> Column:
    """``name`` as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(name)), r"^\[(.*)\]$", 1)


def metrics_document(cells: DataFrame, per_class: DataFrame, class_names: list[str] | None = None) -> DataFrame:
    """One nested record per run: headline figures, matrix, per-class arrays and the report as JSON."""
    matrix = confusion_matrix(cells)
    rows = _indexed_array(matrix, ["run_id", "true_class"], "predicted_class", "n", "_row")
    cm = _indexed_array(rows, ["run_id"], "true_class", "_row", "confusion_matrix")
    pcs = per_class.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("class_code", "precision", "recall", "f1", "support"))).alias("_pc")
    ).select(
        "run_id",
        F.transform("_pc", lambda x: _class_name(x["class_code"], class_names)).alias("class_labels"),
        F.transform("_pc", lambda x: x["precision"]).alias("per_class_precision"),
        F.transform("_pc", lambda x: x["recall"]).alias("per_class_recall"),
        F.transform("_pc", lambda x: x["f1"]).alias("per_class_f1"),
        F.transform("_pc", lambda x: x["support"].cast("long")).alias("per_class_support"),
    )
    report = classification_report(per_class, class_names)
    entry = F.when(F.col("row_name") == "accuracy", F.col("f1_score").cast("string")).otherwise(
        F.to_json(F.struct("precision", "recall", F.col("f1_score").alias("f1-score"), "support"))
    )
    report_json = report.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("_order", F.concat(_json_name(F.col("row_name")), F.lit(":"), entry).alias("e")))).alias("_es")
    ).select("run_id", F.concat(F.lit("{"), F.array_join(F.transform("_es", lambda x: x["e"]), ","), F.lit("}")).alias("classification_report"))
    acc = accuracy(cells).select("run_id", "accuracy")
    weighted = weighted_metrics(per_class).select(
        "run_id", "precision", "recall", F.col("f1").alias("f1_score")
    )
    doc = acc.join(weighted, "run_id").join(cm, "run_id").join(pcs, "run_id").join(report_json, "run_id")
    return doc.select(
        "run_id", "accuracy", "precision", "recall", "f1_score",
        F.col("confusion_matrix").cast("array<array<bigint>>"), "class_labels",
        "per_class_precision", "per_class_recall", "per_class_f1", "per_class_support", "classification_report",
    )


def write_metrics_document(doc: DataFrame, path: str) -> None:
    """Write the documents as JSON lines, keeping null fields."""
    doc.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def decode_labels(scored: DataFrame, mappings: DataFrame) -> DataFrame:
    """True and predicted class names from each run's stored mapping ``(run_id, name, code)``."""
    names = mappings.groupBy("run_id", "code").agg(F.min("name").alias("name"))
    names = broadcast_checked(names)
    true_names = names.select("run_id", F.col("code").alias("label"), F.col("name").alias("true_name"))
    pred_names = names.select("run_id", F.col("code").alias("predicted"), F.col("name").alias("predicted_name"))
    return (
        scored.select("pred_id", "run_id", "label", "predicted")
        .join(true_names, ["run_id", "label"], "left")
        .join(pred_names, ["run_id", "predicted"], "left")
        .select("pred_id", "run_id", "true_name", "predicted_name")
    )


def quality_checks(predictions: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """One row per pred_id and failed check, with how many rows carry that pred_id."""
    classes = classes if classes is not None else run_classes(predictions)
    per_id = predictions.groupBy("pred_id").agg(
        F.count("*").alias("n_rows"),
        F.first("run_id").alias("run_id"),
        F.first("label").alias("label"),
        F.first(F.col("probability").isNull()).alias("is_null"),
        F.first(F.size("probability")).alias("len"),
    )
    checked = per_id.join(broadcast_checked(classes), "run_id", "left")
    reasons = F.array(
        F.when(F.col("is_null"), F.lit("null_probability")),
        F.when(~F.col("is_null") & (F.col("len") != F.col("k")), F.lit("wrong_length")),
        F.when((F.col("label") < 0) | (F.col("label") >= F.col("k")), F.lit("label_out_of_range")),
        F.when(F.col("n_rows") > 1, F.lit("repeated")),
    )
    return checked.select(
        "pred_id", "run_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        F.col("n_rows").cast("long"),
    )


def metrics_file_json(doc: DataFrame) -> DataFrame:
    """(run_id, json): the metrics file layout, with per-class arrays nested under ``per_class_metrics``
    and the classification report as a JSON object."""
    head = F.to_json(
        F.struct(
            "accuracy", "precision", "recall", "f1_score", "confusion_matrix", "class_labels",
            F.struct(
                F.col("per_class_precision").alias("precision"), F.col("per_class_recall").alias("recall"),
                F.col("per_class_f1").alias("f1_score"), F.col("per_class_support").alias("support"),
            ).alias("per_class_metrics"),
        )
    )
    body = F.concat(F.expr("substring(_h, 1, length(_h) - 1)"), F.lit(',"classification_report":'),
                    F.col("classification_report"), F.lit("}"))
    return doc.withColumn("_h", head).select("run_id", body.alias("json"))


def top_confusions(cells: DataFrame, top: int = 3) -> DataFrame:
    """Per run, the ``top`` most frequent off-diagonal (true, predicted) pairs and their share of the
    true class (ties by true then predicted class). Works on the small confusion-cell table."""
    from pyspark.sql import Window

    support = cells.groupBy("run_id", "label").agg(F.sum("n").alias("_support"))
    off = cells.where(F.col("label") != F.col("predicted")).join(support, ["run_id", "label"])
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("n"), "label", "predicted"))
    return off.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top).select(
        "run_id", "rank", F.col("label").cast("int").alias("true_class"), F.col("predicted").cast("int").alias("predicted_class"),
        F.col("n").cast("long").alias("n"), (F.col("n") / F.col("_support")).alias("share_of_true"),
    )


CALIBRATION_BINS = 10


def calibration_bins(scored: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Per run and confidence bin: rows, mean top-class probability and accuracy, with the run's
    expected calibration error (row-weighted mean gap between accuracy and confidence)."""
    from pyspark.sql import Window

    b = F.least(F.floor(F.col("top_probability") * bins), F.lit(bins - 1)).cast("int")
    per_bin = scored.groupBy("run_id", b.alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg("top_probability").alias("confidence"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )
    run = Window.partitionBy("run_id")
    gap = F.abs(F.col("accuracy") - F.col("confidence")) * F.col("n")
    return per_bin.withColumn("ece", F.sum(gap).over(run) / F.sum("n").over(run))


# ---------------------------------------------------------------------------------------------
# One-pass evaluation summary

SUMMARY_SCHEMA = (
    "run_id string, len int, label int, kind string, key int, n bigint, pos bigint, neg bigint, loss double"
)


def evaluation_summary(predictions: DataFrame, buckets: int = AUC_BUCKETS) -> DataFrame:
    """Everything the run-level metrics need, from one scan and one de-duplicating shuffle.

    Per row (once per ``pred_id``) the narrow derived values are computed before the shuffle: the
    vector length, the predicted class, the clipped loss term and the score bucket of every class.
    Each row then contributes a 'cell' record (key = predicted class), a 'loss' record and one 'auc'
    record per class (key = bucket), all keyed by vector length; one aggregate with a map-side partial
    step reduces them to a few rows per run. Which rows are scorable depends on the longest vector of
    each run, so that rule is applied afterwards, on the summary (see :func:`valid_summary`).
    """
    p = F.col("probability")
    q = clip(element_at0(p, F.col("label")), LOSS_EPSILON, 1.0 - LOSS_EPSILON)
    narrow = predictions.where(p.isNotNull()).select(
        "pred_id", "run_id", "label",
        F.size(p).cast("int").alias("len"),
        argmax(p).alias("predicted"),
        (-F.ln(q)).alias("loss_term"),
        F.transform(p, lambda s: F.least(F.greatest(F.ceil(s * F.lit(float(buckets))), F.lit(0)), F.lit(buckets)).cast("int")).alias("buckets"),
    ).distinct()  # re-deliveries are exact copies, so whole-row distinct = once per pred_id (hash aggregate)
    rec = "struct<kind:string,key:int,pos:bigint,neg:bigint,loss:double>"
    cell = F.struct(F.lit("cell").alias("kind"), F.col("predicted").alias("key"), F.lit(0).cast("long").alias("pos"),
                    F.lit(0).cast("long").alias("neg"), F.lit(0.0).alias("loss"))
    loss = F.struct(F.lit("loss").alias("kind"), F.lit(0).alias("key"), F.lit(0).cast("long").alias("pos"),
                    F.lit(0).cast("long").alias("neg"), F.col("loss_term").alias("loss"))
    auc = F.transform(
        "buckets",
        lambda b, c: F.struct(F.lit("auc").alias("kind"), b.alias("key"),
                              (c == F.col("label")).cast("long").alias("pos"), (c != F.col("label")).cast("long").alias("neg"),
                              F.lit(0.0).alias("loss")),
    )
    records = F.concat(F.array(cell.cast(rec), loss.cast(rec)), auc.cast(f"array<{rec}>"))
    exploded = narrow.select("run_id", "len", "label", F.explode(records).alias("r")).select("run_id", "len", "label", "r.*")
    return exploded.groupBy("run_id", "len", "label", "kind", "key").agg(
        F.count("*").alias("n"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum("loss").alias("loss")
    )


def valid_summary(summary: DataFrame) -> DataFrame:
    """Summary records of scorable rows only: vector length = the run's K and label in 0..K-1."""
    k = summary.where(F.col("kind") == "cell").groupBy("run_id").agg(F.max("len").alias("k"))
    s = summary.join(k, "run_id")
    return s.where((F.col("len") == F.col("k")) & (F.col("label") >= 0) & (F.col("label") < F.col("k")))


def cells_from_summary(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("kind") == "cell").groupBy("run_id", "label", F.col("key").alias("predicted")).agg(
        F.sum("n").alias("n"), F.max("k").alias("k")
    )


def log_loss_from_summary(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("kind") == "loss").groupBy("run_id").agg(
        F.sum("n").alias("n_scored"), (F.sum("loss") / F.sum("n")).alias("log_loss")
    )


def histogram_from_summary(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("kind") == "auc").groupBy("run_id", F.col("key").alias("bucket")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
