from collections import defaultdict

import numpy as np
import pytest

from dermalake.operators import resample as RS
from dermalake.plans import evaluation, reviews
from dermalake.plans.cleaning import cleaned_metadata


def metrics(label, predicted):
    f1 = 0.0
    for c in np.unique(label):
        right, all_ = ((label == c) & (predicted == c)).sum(), (label == c).sum() + (predicted == c).sum()
        f1 += 2 * right / all_ * (label == c).mean()
    return (label == predicted).mean(), f1


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_intervals_match_lesions_drawn_one_by_one(spark, scale, request, monkeypatch):
    root = request.getfixturevalue(scale)
    monkeypatch.setattr(RS, "KINDS_PER_BUCKET", 7)  # many buckets, as with many kinds of lesions
    got = {(r["run_id"], r["metric"]): r for r in reviews.run_confidence_intervals(spark, root).collect()}
    lesion = {r["image_id"]: r["lesion_id"] for r in cleaned_metadata(spark, root).collect()}
    image = {r["pred_id"]: r["image_id"] for r in evaluation.predictions(spark, root).collect()}
    runs = defaultdict(lambda: defaultdict(list))
    for r in evaluation.top_class(spark, root).collect():
        i = image[r["pred_id"]]
        runs[r["run_id"]][("lesion", lesion[i]) if lesion.get(i) else ("image", i)].append((r["label"], r["predicted"]))
    assert len(got) == 2 * len(runs)
    rng = np.random.default_rng(3)
    for run, lesions in runs.items():
        groups = [np.array(v) for v in lesions.values()]
        n = sum(map(len, groups))
        drawn = np.array([metrics(*np.concatenate([groups[i] for i in rng.integers(0, len(groups), len(groups))]).T) for _ in range(1500)])
        for j, name in enumerate(RS.METRICS):
            row, (low, high) = got[run, name], np.quantile(drawn[:, j], [0.025, 0.975])
            assert row["n_lesions"] == len(groups) and row["value"] == pytest.approx(metrics(*np.concatenate(groups).T)[j])
            assert 0 <= row["low"] <= row["high"] <= 1
            # Both sides are estimates here, so twice the tolerance of one.
            assert max(abs(row["low"] - low), abs(row["high"] - high)) <= 2 * ((high - low) / 10 + 1 / n)


def test_same_seed_same_rows_and_no_rows_without_scores(spark):
    rows = spark.createDataFrame([("r", i % 3, i % 2, 3, f"L{i // 4}") for i in range(40)], "run_id string, label int, predicted int, k int, lesion string")
    first, again = (sorted(map(tuple, RS.confidence_intervals(rows.repartition(n), ["lesion"], 5).collect())) for n in (1, 6))
    assert first == again and len(first) == 2
    assert RS.confidence_intervals(rows.limit(0), ["lesion"], 5).count() == 0
