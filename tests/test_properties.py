"""Properties checked on generated inputs: results do not depend on partitioning or row order."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dermalake.operators import clean as C
from dermalake.operators import evaluate as E
from dermalake.operators import files as FL
from dermalake.sources.tables import LESION_META, PREDICTIONS

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(sizes=st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=5), parts=st.integers(1, 6))
def test_split_is_complete_disjoint_and_sized(spark, sizes, parts):
    rows = [(c, f"n{c}_{i:03d}") for c, n in enumerate(sizes) for i in range(n)]
    if not rows:
        return
    items = spark.createDataFrame(rows, "label int, name string").repartition(parts)
    split = FL.stratified_split(items, "label", ["name"])
    got = split.collect()
    assert sorted((r["label"], r["name"]) for r in got) == sorted(rows)
    for c, n in enumerate(sizes):
        val = sorted(r["name"] for r in got if r["label"] == c and r["subset"] == "validation")
        assert val == [f"n{c}_{i:03d}" for i in range(math.floor(0.2 * n))]


@SETTINGS
@given(keys=st.lists(st.sampled_from(["a", "b", "c", None, ""]), min_size=1, max_size=30), parts=st.integers(1, 5))
def test_dedup_keeps_one_line_per_key_whatever_the_layout(spark, keys, parts):
    # made-up metadata lines for the test
    rows = [("L", k, "nv", "h", 1.0, "m", "b", f"raw/{i % 3}.csv", i + 2, T0 + dt.timedelta(seconds=(7 * i) % 11)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, LESION_META)

    def kept(frame):
        return {r["image_id"]: (r["source_file"], r["line_no"]) for r in frame.collect()}

    a = kept(C.dedup_metadata(df))
    b = kept(C.dedup_metadata(df.repartition(parts).orderBy(F.rand(parts))))
    assert a == b and len(a) == len(set(keys)) == C.dedup_metadata(df).count()
    for key, where in a.items():
        lines = [x for x in rows if x[1] == key]
        best = min(lines, key=lambda x: (x[9], x[7], x[8]))
        assert where == (best[7], best[8])


@SETTINGS
@given(labels=st.lists(st.integers(0, 2), min_size=1, max_size=40), parts=st.integers(1, 4))
def test_matrix_cells_sum_to_scored_rows(spark, labels, parts):
    # made-up prediction rows for the test
    rows = [(i, "r", f"I{i}", y, [((i * 7 + c) % 5) / 10.0 for c in range(3)], T0) for i, y in enumerate(labels)]
    df = spark.createDataFrame(rows, PREDICTIONS).repartition(parts)
    summary = E.valid_summary(E.evaluation_summary(df))
    matrix = E.confusion_matrix(E.cells_from_summary(summary))
    assert matrix.agg(F.sum("n")).first()[0] == len(labels)
    assert matrix.count() == 9
    direct = E.confusion_matrix(E.confusion_cells(E.scored_rows(df)))
    assert sorted(tuple(r) for r in matrix.collect()) == sorted(tuple(r) for r in direct.collect())
