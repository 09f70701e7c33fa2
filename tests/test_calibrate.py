import numpy as np
import pytest

from dermalake.plans.evaluation import predictions
from dermalake.plans.reviews import calibrate
from dermalake.sources.tables import PREDICTIONS


def loss(p, labels, temperature):
    powers = np.maximum(p, 1e-7) ** (1 / temperature)
    return -np.log(powers[np.arange(len(p)), labels] / powers.sum(axis=1)).mean()


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_no_other_temperature_has_a_lower_loss(spark, scale, request, tmp_path):
    rows = predictions(spark, request.getfixturevalue(scale))
    found = calibrate(rows, str(tmp_path / "corrected")).collect()
    good = {r["pred_id"]: r for r in rows.collect() if r["probability"]}
    after = spark.read.parquet(str(tmp_path / "corrected")).collect()
    assert len(after) == sum(r["n_scored"] for r in found) and len(found) == len({r["run_id"] for r in after})
    for run in found:
        mine = [r for r in after if r["run_id"] == run["run_id"]]
        p, labels = np.array([good[r["pred_id"]]["probability"] for r in mine]), np.array([r["label"] for r in mine])
        least = min(loss(p, labels, t) for t in np.geomspace(0.05, 20, 500))
        assert run["loss_before"] == pytest.approx(loss(p, labels, 1.0)) and run["loss_after"] <= min(least, run["loss_before"]) + 1e-9
        assert run["loss_after"] == pytest.approx(loss(p, labels, run["temperature"]))
        new = np.array([r["probability"] for r in mine])
        assert np.allclose(new.sum(axis=1), 1) and loss(new, labels, 1.0) == pytest.approx(run["loss_after"], abs=1e-4)


def test_extreme_runs(spark, tmp_path):
    # Made-up scores: always right, always wrong, and without any preference.
    rows = [(i * 3 + k, run, f"I{i}", label, p, None) for i in range(5)
            for k, (run, label, p) in enumerate([("right", 0, [0.6, 0.4]), ("wrong", 1, [0.6, 0.4]), ("even", 0, [0.5, 0.5])])]
    table = spark.createDataFrame(rows, PREDICTIONS)
    found = {r["run_id"]: r["temperature"] for r in calibrate(table, str(tmp_path / "a")).collect()}
    assert found == {"right": pytest.approx(0.05), "wrong": pytest.approx(20), "even": 1.0}
    assert calibrate(table.limit(0), str(tmp_path / "b")).count() == 0
