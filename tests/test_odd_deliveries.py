"""Inputs that arrive late, oddly named, oddly quoted or half written. All rows are made up for the tests."""

from datetime import datetime

import pytest

from dermalake.functions.ranking import rank_within_groups
from dermalake.operators.clean import duplicate_conflicts
from dermalake.plans.incremental import incremental_clean
from dermalake.session import local_path
from dermalake.sources.tables import LESION_META
from dermalake.streaming import tables as V


def line(image_id, no, month, day=1, age=50.0):
    return ("L1", image_id, "nevus", "histo", age, "male", "back", "raw/a.csv", no, datetime(2025, month, day))


def test_lines_loaded_later_in_a_cleaned_month_are_not_lost(spark, tmp_path):
    state, cleaned = f"{tmp_path}/state", f"{tmp_path}/cleaned"
    first = [line("I1", 2, 1)]
    incremental_clean(spark.createDataFrame(first, LESION_META), state, cleaned)
    later = spark.createDataFrame([*first, line("I2", 3, 1, day=20), line("I3", 4, 2)], LESION_META)
    got = incremental_clean(later, state, cleaned)
    assert sorted(r["image_id"] for r in got.collect()) == ["I1", "I2", "I3"]


def test_a_half_written_commit_marker_is_ignored(spark, tmp_path):
    V.commit_version(spark.range(3), str(tmp_path / "t"), 5)
    (tmp_path / "t" / "_committed" / "._tmp-0123").write_text("")
    assert V.committed_versions(spark, str(tmp_path / "t")) == [5]


def test_nan_ages_do_not_conflict(spark):
    nan = float("nan")
    rows = [line("I1", 2, 1, age=nan), ("L2", *line("I1", 3, 1, age=nan)[1:]), line("I2", 4, 1, age=None), line("I2", 5, 1)]
    got = {r["image_id"]: r["differing"] for r in duplicate_conflicts(spark.createDataFrame(rows, LESION_META)).collect()}
    assert got == {"I1": ["lesion_id"], "I2": ["age"]}


def test_stores_that_are_not_mounted_are_refused():
    with pytest.raises(ValueError, match="hdfs"):
        local_path("hdfs://name/folder")


def test_rows_without_a_group_are_ranked_too(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b"), ("g", "c")], "g string, k string")
    got = {(r["g"], r["k"], r["rank"]) for r in rank_within_groups(df, ["g"], ["k"]).collect()}
    assert got == {(None, "a", 0), (None, "b", 1), ("g", "c", 0)}
