import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from dermalake.operators import evaluate as E

# Made-up scored rows: row 3 ties, class 2 is never predicted.
ROWS = [(1, 0, [0.8, 0.1, 0.1]), (2, 0, [0.6, 0.3, 0.1]), (3, 0, [0.4, 0.4, 0.2]), (4, 0, [0.2, 0.7, 0.1]),
        (5, 1, [0.1, 0.8, 0.1]), (6, 1, [0.5, 0.3, 0.2]), (7, 2, [0.6, 0.1, 0.3]), (8, 2, [0.2, 0.5, 0.3])]


@pytest.fixture(scope="module")
def preds(spark):
    rows = [(i, "r1", f"I{i}", label, p, None) for i, label, p in ROWS]
    # re-delivered copy and unusable rows, which evaluation must leave out
    rows += [(1, "r1", "I1", 0, [0.8, 0.1, 0.1], None), (9, "r1", "I9", 0, None, None), (10, "r1", "I10", 0, [0.5, 0.5], None),
             (11, "r1", "I11", 3, [0.2, 0.2, 0.6], None)]
    return spark.createDataFrame(rows, "pred_id bigint, run_id string, image_id string, label int, probability array<double>, scored_at timestamp")


def test_golden_metrics(preds):
    s = E.scored_rows(preds)
    cells = E.confusion_cells(s)
    matrix = {(r["true_class"], r["predicted_class"]): r["n"] for r in E.confusion_matrix(cells).collect()}
    assert [[matrix[(t, p)] for p in range(3)] for t in range(3)] == [[3, 1, 0], [1, 1, 0], [1, 1, 0]]
    assert E.accuracy(cells).first()["accuracy"] == 0.5
    assert E.log_loss(s).first()["log_loss"] == pytest.approx(0.886845, abs=1e-6)
    assert E.roc_auc(E.score_histogram(s)).first()["auc"] == pytest.approx(0.765625, abs=1e-9)
    pc = {r["class_code"]: (r["precision"], r["recall"], r["f1"], r["support"]) for r in E.per_class_metrics(cells).collect()}
    assert pc[0] == pytest.approx((0.6, 0.75, 0.666667, 4), abs=1e-6)
    assert pc[1] == pytest.approx((1 / 3, 0.5, 0.4, 2), abs=1e-6)
    assert pc[2] == (0.0, 0.0, 0.0, 2)
    report = {r["row_name"]: r for r in E.classification_report(E.per_class_metrics(cells)).collect()}
    assert (report["macro avg"]["precision"], report["macro avg"]["recall"], report["macro avg"]["f1_score"]) == pytest.approx((0.311111, 0.416667, 0.355556), abs=1e-6)
    w = E.weighted_metrics(E.per_class_metrics(cells)).first()
    assert (w["precision"], w["recall"], w["f1"]) == pytest.approx((0.383333, 0.5, 0.433333), abs=1e-6)
    assert report["accuracy"]["precision"] is None and report["accuracy"]["support"] == 8


def test_against_mllib_evaluator(spark, preds):
    s = E.scored_rows(preds)
    cells = E.confusion_cells(s)
    df = s.select(F.col("label").cast("double").alias("label"), F.col("predicted").cast("double").alias("prediction"),
                  array_to_vector("probability").alias("probability"))
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", probabilityCol="probability")
    w = E.weighted_metrics(E.per_class_metrics(cells)).first()
    assert ev.setMetricName("accuracy").evaluate(df) == pytest.approx(0.5)
    assert ev.setMetricName("weightedPrecision").evaluate(df) == pytest.approx(w["precision"])
    assert ev.setMetricName("weightedRecall").evaluate(df) == pytest.approx(w["recall"])
    assert ev.setMetricName("logLoss").setEps(1e-7).evaluate(df) == pytest.approx(E.log_loss(s).first()["log_loss"], rel=1e-9)


def test_quality_checks(preds):
    got = {(r["pred_id"], r["reason"]): r["n_rows"] for r in E.quality_checks(preds).collect()}
    assert got == {(1, "repeated"): 2, (9, "null_probability"): 1, (10, "wrong_length"): 1, (11, "label_out_of_range"): 1}


def test_metrics_document_shape(preds):
    cells = E.confusion_cells(E.scored_rows(preds))
    doc = E.metrics_document(cells, E.per_class_metrics(cells)).first()
    assert doc["confusion_matrix"] == [[3, 1, 0], [1, 1, 0], [1, 1, 0]]
    assert doc["class_labels"] == ["0", "1", "2"] and doc["per_class_support"] == [4, 2, 2]
    import json

    report = json.loads(doc["classification_report"])
    assert report["accuracy"] == 0.5 and report["weighted avg"]["support"] == 8 and "f1-score" in report["0"]


def test_one_hot_and_top_class(preds):
    s = E.scored_rows(preds)
    rows = {r["pred_id"]: r for r in E.one_hot_labels(s).collect()}
    assert rows[5]["target"] == [0.0, 1.0, 0.0]
    top = {r["pred_id"]: (r["predicted"], r["top_probability"]) for r in E.top_class(s).collect()}
    assert top[3] == (0, 0.4) and top[8] == (1, 0.5)
