"""Medians from stored sketches. All values are made up for the tests."""

import datetime as dt
import random

import pytest

from dermalake.operators import quantiles as Q
from dermalake.plans.cleaning import approx_median_age, raw_metadata

ROWS = "age double, loaded_at timestamp"


def within(values, median, n, error=0.01):
    """Whether the median's rank is at most ``error`` from the middle."""
    known = sorted(v for v in values if v is not None and v == v)
    low, high = sum(v < median for v in known), sum(v <= median for v in known)
    middle = (len(known) + 1) // 2
    return n == len(known) and median in known and low - error * n <= middle <= high + error * n


def test_new_lines_are_merged_into_stored_months(spark, tmp_path):
    rng = random.Random(5)
    rows = [(rng.lognormvariate(3, 1), dt.datetime(2025, 1 + i % 12, 1 + i % 28)) for i in range(60_000)]
    rows += [(None, rows[0][1]), (float("nan"), rows[0][1]), (-5.0, dt.datetime(2026, 1, 1))]
    root = str(tmp_path / "sketches")
    for batch, part in enumerate((rows[:50_000], rows[50_000:50_003], rows[50_000:])):  # the last two share their number
        Q.add_lines(spark.createDataFrame(part, ROWS), "age", root, min(batch, 1))
    stored = Q.stored_sketches(spark, root)
    found = Q.sketched_median(stored).first()
    assert stored.count() == 13 and within([r[0] for r in rows], found["median"], found["n"])
    january = Q.sketched_median(stored.where("month = '2026-01'")).first()
    assert tuple(january) == (1, -5.0)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_median_age_within_one_percent(spark, scale, request):
    root = request.getfixturevalue(scale)
    found = approx_median_age(spark, root).first()
    assert within([r["age"] for r in raw_metadata(spark, root).select("age").collect()], found["median_age"], found["n_ages"])


def test_no_values(spark):
    assert tuple(Q.sketched_median(Q.monthly_sketches(spark.createDataFrame([(None, None)], ROWS), "age")).first()) == (0, None)
