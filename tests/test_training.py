import os

import pytest
from pyspark.sql import functions as F

from dermalake.operators import train as T
from dermalake.plans.training import CANDIDATES, search_and_publish
from dermalake.sources.tables import read_table


@pytest.fixture(scope="module")
def training(spark, sf001):
    return T.training_set(read_table(spark, sf001, "image_features"))


def test_split_is_disjoint_complete_and_stratified(training):
    items = training.items
    assert items.count() == items.select("image_id").distinct().count()
    per = {r["dx"]: (r["n"], r["v"]) for r in items.groupBy("dx").agg(
        F.count("*").alias("n"), F.count_if(F.col("subset") == "validation").alias("v")).collect()}
    for n, v in per.values():
        assert v == int(0.2 * n)


def test_scaler_uses_training_statistics(training):
    scaler = T.standardizer().fit(training.training)
    scaled = T.scaled_features(scaler, training.training).select(F.posexplode("scaled").alias("i", "x"))
    stats = scaled.groupBy("i").agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).collect()
    assert all(abs(r["m"]) < 1e-9 and abs(r["s"] - 1) < 1e-9 for r in stats)


@pytest.mark.parametrize("hidden", [(), (256, 128)])
def test_classifiers_reach_accuracy(training, hidden):
    model = T.fit(training.training, training.n_features, len(training.class_names), hidden=hidden, seed=1)
    scored = T.score(model, training.validation, training.class_names)
    row = scored.agg(
        F.avg((F.col("predicted") == F.col("dx")).cast("double")).alias("acc"),
        F.max(F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1)).alias("err"),
        F.min(F.array_min("probability")).alias("lo"),
    ).first()
    assert row["acc"] >= 0.8 and row["err"] < 1e-6 and row["lo"] >= 0


def test_early_stopping_laws(training):
    history, chosen, _ = T.early_stopping(training, seed=1, max_epochs=15, patience=5)
    epochs = [e for e, _, _ in history]
    assert epochs == list(range(1, len(epochs) + 1))
    losses = [loss for _, loss, _ in history]
    assert chosen == losses.index(min(losses)) + 1
    assert len(epochs) == 15 or len(epochs) == chosen + 5
    assert history[chosen - 1][2] >= 0.8


def test_two_classes_are_scored_after_rows_were_observed(spark):
    from pyspark.sql import Observation

    spark.range(3).observe(Observation("seen"), F.count("*").alias("n")).collect()
    # made-up vectors of two classes
    rows = [(f"I{i}", "ab"[i % 2], [float(i % 2), float(i % 5)], "training") for i in range(40)]
    ts = T.labelled_set(spark.createDataFrame(rows, "image_id string, dx string, features array<float>, subset string"))
    scored = T.score(T.fit(ts.items, 2, 2, hidden=()), ts.items, ts.class_names)
    assert all(r["dx"] == r["predicted"] for r in scored.collect())


def test_search_publishes_the_candidate_with_the_lowest_loss(spark, sf001, tmp_path):
    rows = search_and_publish(spark, read_table(spark, sf001, "image_features"), str(tmp_path), run_id="searched").collect()
    assert [r["candidate"] for r in rows] == list(range(1, len(CANDIDATES) + 1)) and len({r["settings"] for r in rows}) == len(rows)
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["val_loss"] == min(r["val_loss"] for r in rows) and chosen[0]["test_accuracy"] >= 0.8
    assert all(r["test_accuracy"] is None for r in rows if not r["chosen"])
    assert min(r["epochs"] for r in rows) == 3 and chosen[0]["epochs"] > 3
    assert (tmp_path / "latest.txt").read_text() == "searched\n"
    assert {"metrics.json", "class_mapping.json", "model"} <= {f.name for f in (tmp_path / "searched").iterdir()}
