"""Evaluation queries over the ``predictions`` table, per training run.

DuckDB SQL computing the same rows sits beside each query as a ``*_SQL`` constant; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dermalake.operators import evaluate as E
from dermalake.operators import runs as R
from dermalake.plans.runs import RUN_ARTIFACTS_SQL
from dermalake.session import scratch_path
from dermalake.sources.tables import read_table


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "predictions")


def scored(spark: SparkSession, root: str, keep_probability: bool = False) -> DataFrame:
    return E.scored_rows(predictions(spark, root), keep_probability=keep_probability)


def summary(spark: SparkSession, root: str) -> DataFrame:
    """The one-pass evaluation summary restricted to scorable rows.

    It holds a few hundred rows per run, and is materialized once here so the several metric branches
    built on it reuse one scan of the predictions instead of racing to compute it.
    """
    s = E.valid_summary(E.evaluation_summary(predictions(spark, root))).persist()
    s.count()
    return s


def cells(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells of every run, kept because several branches of a metric read them."""
    c = E.count_cells(predictions(spark, root)).persist()
    c.count()
    return c


def top_class(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class and its probability for every scored prediction row."""
    return E.top_class(scored(spark, root))


def one_hot_labels(spark: SparkSession, root: str) -> DataFrame:
    """Indicator vector of the true class for every scored row."""
    return E.one_hot_labels(scored(spark, root))


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """True and predicted class names from each run's stored class mapping."""
    mappings = R.class_mappings(read_table(spark, root, "run_files"))
    return E.decode_labels(scored(spark, root), mappings)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the full K x K matrix of true against predicted class."""
    return E.confusion_matrix(cells(spark, root))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per run, scored rows, correct rows and their share."""
    return E.accuracy(cells(spark, root))


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per run and class: support, predictions, true positives, precision, recall and F1."""
    return E.per_class_metrics(cells(spark, root))


def weighted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per run, support-weighted precision, recall and F1."""
    return E.weighted_metrics(E.per_class_metrics(cells(spark, root)))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run, class rows plus 'accuracy', 'macro avg' and 'weighted avg'."""
    per_class = E.per_class_metrics(cells(spark, root)).persist()
    per_class.count()
    return E.classification_report(per_class).drop("_order")


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the mean clipped cross-entropy of the true class."""
    return E.log_loss_from_summary(summary(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per run, micro-averaged AUC over all row-class pairs at 200 thresholds."""
    return E.roc_auc(E.histogram_from_summary(summary(spark, root)))


def metrics_document(spark: SparkSession, root: str) -> DataFrame:
    """The per-run metrics documents, written as JSON (null fields kept) and read back."""
    c = cells(spark, root).persist()
    per_class = E.per_class_metrics(c).persist()
    per_class.count()
    doc = E.metrics_document(c, per_class)
    out = scratch_path(spark, "metrics_documents")
    E.write_metrics_document(doc, out)
    return spark.read.schema(doc.schema).json(out)


def prediction_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows left out of evaluation or delivered twice, written to a quarantine table."""
    checks = E.quality_checks(predictions(spark, root))
    out = scratch_path(spark, "prediction_quarantine")
    checks.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def evaluate_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed headline metrics of every run beside the accuracy stored in its metrics file.

    All figures come from the one-pass summary: predictions are scanned and de-duplicated once, and a
    run holding a large share of the rows is reduced by the partial aggregate before any shuffle.
    """
    v = summary(spark, root)
    c = E.cells_from_summary(v)
    acc = E.accuracy(c).select("run_id", "n_scored", "accuracy")
    wf1 = E.weighted_metrics(E.per_class_metrics(c)).select("run_id", F.col("f1").alias("weighted_f1"))
    loss = E.log_loss_from_summary(v).select("run_id", "log_loss")
    auc = E.roc_auc(E.histogram_from_summary(v)).select("run_id", "auc")
    stored = R.read_run_artifacts(read_table(spark, root, "run_files")).select(
        "run_id", F.col("accuracy").alias("stored_accuracy")
    )
    return acc.join(wf1, "run_id").join(loss, "run_id").join(auc, "run_id").join(stored, "run_id", "left")


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Runs ranked by recomputed accuracy (ties by run id)."""
    acc = E.accuracy(cells(spark, root))
    rank = F.row_number().over(Window.orderBy(F.desc("accuracy"), F.asc("run_id")))
    return acc.select("run_id", "accuracy", "n_scored", rank.cast("int").alias("rank"))


def top_confusions(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the three most frequent confusions and their share of the true class."""
    return E.top_confusions(cells(spark, root))


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    """Per run, confidence bins with accuracy and the expected calibration error."""
    return E.calibration_bins(scored(spark, root))


# ---------------------------------------------------------------------------------------------
# Cross-check SQL (DuckDB)

SCORED_ROWS_SQL = """
WITH k AS (SELECT run_id, max(len(probability)) AS k FROM predictions GROUP BY run_id),
once AS (SELECT DISTINCT ON (pred_id) * FROM predictions ORDER BY pred_id)
SELECT o.pred_id, o.run_id, o.label, k.k, o.probability,
       CAST(list_position(o.probability, list_max(o.probability)) - 1 AS INTEGER) AS predicted,
       list_max(o.probability) AS top_probability, o.probability[o.label + 1] AS p_true
FROM once o JOIN k USING (run_id)
WHERE o.probability IS NOT NULL AND len(o.probability) = k.k AND o.label >= 0 AND o.label < k.k
"""

TOP_CLASS_SQL = f"SELECT pred_id, run_id, label, predicted, top_probability FROM ({SCORED_ROWS_SQL})"

ONE_HOT_SQL = f"""
SELECT pred_id, run_id, list_transform(range(k), lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END) AS target
FROM ({SCORED_ROWS_SQL})
"""

_CELLS_SQL = f"SELECT run_id, label, predicted, max(k) AS k, count(*) AS n FROM ({SCORED_ROWS_SQL}) GROUP BY ALL"

_CODES_SQL = f"SELECT run_id, unnest(range(k)) AS c FROM (SELECT run_id, max(k) AS k FROM ({_CELLS_SQL}) GROUP BY run_id)"

CONFUSION_MATRIX_SQL = f"""
WITH cells AS ({_CELLS_SQL}), codes AS ({_CODES_SQL})
SELECT a.run_id, CAST(a.c AS INTEGER) AS true_class, CAST(b.c AS INTEGER) AS predicted_class,
       CAST(coalesce(cells.n, 0) AS BIGINT) AS n
FROM codes a JOIN codes b USING (run_id)
LEFT JOIN cells ON cells.run_id = a.run_id AND cells.label = a.c AND cells.predicted = b.c
"""

ACCURACY_SQL = f"""
SELECT run_id, CAST(sum(n) AS BIGINT) AS n_scored, CAST(coalesce(sum(n) FILTER (WHERE label = predicted), 0) AS BIGINT) AS correct,
       CAST(coalesce(sum(n) FILTER (WHERE label = predicted), 0) AS DOUBLE) / sum(n) AS accuracy
FROM ({_CELLS_SQL}) GROUP BY run_id
"""

PER_CLASS_METRICS_SQL = f"""
WITH cells AS ({_CELLS_SQL}), codes AS ({_CODES_SQL}),
base AS (
  SELECT c.run_id, CAST(c.c AS INTEGER) AS class_code,
         CAST(coalesce((SELECT sum(n) FROM cells x WHERE x.run_id = c.run_id AND x.label = c.c), 0) AS BIGINT) AS support,
         CAST(coalesce((SELECT sum(n) FROM cells x WHERE x.run_id = c.run_id AND x.predicted = c.c), 0) AS BIGINT) AS predicted_count,
         CAST(coalesce((SELECT sum(n) FROM cells x WHERE x.run_id = c.run_id AND x.label = c.c AND x.predicted = c.c), 0) AS BIGINT) AS true_positives
  FROM codes c),
pr AS (
  SELECT *, CASE WHEN predicted_count = 0 THEN 0.0 ELSE true_positives / predicted_count END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE true_positives / support END AS recall
  FROM base)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr
"""

WEIGHTED_METRICS_SQL = f"""
SELECT run_id, sum(precision * support) / sum(support) AS precision, sum(recall * support) / sum(support) AS recall,
       sum(f1 * support) / sum(support) AS f1
FROM ({PER_CLASS_METRICS_SQL}) GROUP BY run_id
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH p AS ({PER_CLASS_METRICS_SQL}),
s AS (SELECT run_id, CAST(sum(support) AS BIGINT) AS n, sum(true_positives) AS tp, avg(precision) AS mp, avg(recall) AS mr,
             avg(f1) AS mf, sum(precision * support) / sum(support) AS wp, sum(recall * support) / sum(support) AS wr,
             sum(f1 * support) / sum(support) AS wf FROM p GROUP BY run_id)
SELECT run_id, CAST(class_code AS VARCHAR) AS row_name, precision, recall, f1 AS f1_score, support FROM p
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, tp / n, n FROM s
UNION ALL SELECT run_id, 'macro avg', mp, mr, mf, n FROM s
UNION ALL SELECT run_id, 'weighted avg', wp, wr, wf, n FROM s
"""

LOG_LOSS_SQL = f"""
SELECT run_id, count(*) AS n_scored, avg(-ln(least(greatest(p_true, 1e-7), 1 - 1e-7))) AS log_loss
FROM ({SCORED_ROWS_SQL}) GROUP BY run_id
"""

ROC_AUC_SQL = f"""
WITH pairs AS (SELECT run_id, label, unnest(probability) AS s, unnest(range(len(probability))) AS c FROM ({SCORED_ROWS_SQL})),
hist AS (SELECT run_id, least(greatest(ceil(s * 199), 0), 199) AS bucket,
                CAST(sum(CASE WHEN c = label THEN 1 ELSE 0 END) AS DOUBLE) AS pos,
                CAST(sum(CASE WHEN c <> label THEN 1 ELSE 0 END) AS DOUBLE) AS neg
         FROM pairs GROUP BY ALL),
h AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM hist)
SELECT run_id, CAST(sum(pos) + sum(neg) AS BIGINT) AS n_pairs,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM h GROUP BY run_id
"""

DECODED_LABELS_SQL = f"""
WITH m AS (
  SELECT run_id, key AS name, CAST(value AS INTEGER) AS code FROM (
    SELECT split_part(path, '/', 2) AS run_id, unnest(map_entries(TRY_CAST(body AS JSON)::MAP(VARCHAR, INTEGER)), recursive := true)
    FROM run_files WHERE path LIKE 'models/%/class_mapping.json' AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)),
n AS (SELECT run_id, code, min(name) AS name FROM m GROUP BY ALL)
SELECT s.pred_id, s.run_id, t.name AS true_name, p.name AS predicted_name
FROM ({SCORED_ROWS_SQL}) s LEFT JOIN n t ON t.run_id = s.run_id AND t.code = s.label
LEFT JOIN n p ON p.run_id = s.run_id AND p.code = s.predicted
"""

QUALITY_CHECKS_SQL = """
WITH k AS (SELECT run_id, max(len(probability)) AS k FROM predictions GROUP BY run_id),
ids AS (SELECT pred_id, count(*) AS n_rows, first(run_id) AS run_id, first(label) AS label,
               first(probability IS NULL) AS is_null, first(len(probability)) AS len FROM predictions GROUP BY pred_id),
c AS (SELECT ids.*, k.k FROM ids LEFT JOIN k USING (run_id))
SELECT pred_id, run_id, 'null_probability' AS reason, n_rows FROM c WHERE is_null
UNION ALL SELECT pred_id, run_id, 'wrong_length', n_rows FROM c WHERE NOT is_null AND len <> k
UNION ALL SELECT pred_id, run_id, 'label_out_of_range', n_rows FROM c WHERE label < 0 OR label >= k
UNION ALL SELECT pred_id, run_id, 'repeated', n_rows FROM c WHERE n_rows > 1
"""

RUN_LEADERBOARD_SQL = f"""
SELECT run_id, accuracy, n_scored, CAST(row_number() OVER (ORDER BY accuracy DESC, run_id) AS INTEGER) AS rank
FROM ({ACCURACY_SQL})
"""

TOP_CONFUSIONS_SQL = f"""
WITH c AS ({_CELLS_SQL}),
s AS (SELECT run_id, label, sum(n) AS support FROM c GROUP BY ALL),
r AS (SELECT c.run_id, c.label, c.predicted, c.n, c.n / s.support AS share_of_true,
             row_number() OVER (PARTITION BY c.run_id ORDER BY c.n DESC, c.label, c.predicted) AS rank
      FROM c JOIN s USING (run_id, label) WHERE c.label <> c.predicted)
SELECT run_id, CAST(rank AS INTEGER) AS rank, CAST(label AS INTEGER) AS true_class,
       CAST(predicted AS INTEGER) AS predicted_class, n, share_of_true
FROM r WHERE rank <= 3
"""

CALIBRATION_BINS_SQL = f"""
WITH b AS (
  SELECT run_id, CAST(least(floor(top_probability * 10), 9) AS INTEGER) AS bin, count(*) AS n,
         avg(top_probability) AS confidence, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM ({SCORED_ROWS_SQL}) GROUP BY ALL)
SELECT *, sum(abs(accuracy - confidence) * n) OVER (PARTITION BY run_id) / sum(n) OVER (PARTITION BY run_id) AS ece FROM b
"""

EVALUATE_ALL_RUNS_SQL = f"""
SELECT a.run_id, a.n_scored, a.accuracy, w.f1 AS weighted_f1, l.log_loss, r.auc, s.accuracy AS stored_accuracy
FROM ({ACCURACY_SQL}) a JOIN ({WEIGHTED_METRICS_SQL}) w USING (run_id) JOIN ({LOG_LOSS_SQL}) l USING (run_id)
JOIN ({ROC_AUC_SQL}) r USING (run_id) LEFT JOIN ({RUN_ARTIFACTS_SQL}) s USING (run_id)
"""
