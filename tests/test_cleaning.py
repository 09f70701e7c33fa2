import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dermalake.functions.ranking import lower_median
from dermalake.operators import clean as C
from dermalake.sources.tables import LESION_META

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Made-up metadata lines for the test: duplicates, missing ids, a missing diagnosis and null categories.
GOLDEN = [
    ("L01", "I01", "nv", "histo", 40.0, "male", "back"),
    ("L01", "I01", "nv", "histo", 40.0, "male", "back"),
    ("L02", "I02", "nv", "follow_up", None, "female", "back"),
    ("L03", "I03", "nv", None, 50.0, None, "face"),
    ("L04", "I04", "mel", "histo", 70.0, "male", None),
    ("L05", "I05", "mel", "histo", 60.0, "female", "face"),
    ("L06", "I06", "bkl", "consensus", 80.0, "male", "scalp"),
    ("L07", "I07", "bkl", "histo", 30.0, "unknown", "back"),
    ("L08", "I08", None, "histo", 20.0, "male", "back"),
    ("L09", None, "nv", "histo", 25.0, "female", "back"),
    ("L10", "", "mel", "histo", 35.0, "male", "face"),
]


def lines(spark, rows, file="raw/a.csv"):
    data = [r + (file, i + 2, T0 + dt.timedelta(minutes=i)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, LESION_META)


def test_order_matters_dedup_before_validation(spark):
    # The earliest line of I1 lacks dx, so I1 is lost even though a later line has it.
    rows = [("L", "I1", None, "h", 1.0, "m", "b"), ("L", "I1", "nv", "h", 1.0, "m", "b"), ("L", "I2", "nv", "h", 2.0, "m", "b")]
    cleaned, _ = C.clean_metadata(lines(spark, rows))
    assert [r["image_id"] for r in cleaned.collect()] == ["I2"]
    reasons = {(r["line_no"], r["reason"]) for r in C.quarantine(lines(spark, rows)).collect()}
    assert reasons == {(2, "missing_dx"), (3, "duplicate")}


def test_median_is_a_value_from_the_data(spark):
    df = spark.createDataFrame([(float(x),) for x in (30, 40, 50, 60, 70, 80)], "age double")
    assert lower_median(df, "age") == 50.0


def test_median_skips_null_and_nan_and_handles_all_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (10.0,), (20.0,), (30.0,)], "age double")
    assert lower_median(df, "age") == 20.0
    empty = spark.createDataFrame([(None,), (None,)], "age double")
    assert lower_median(empty, "age") is None
    filled, m = C.impute_median(empty, "age")
    assert m is None and [r["age"] for r in filled.collect()] == [None, None]


def test_nan_age_is_not_missing(spark):
    rows = [("L", "I1", "nv", "h", float("nan"), "m", "b"), ("L", "I2", "nv", "h", None, "m", "b"), ("L", "I3", "nv", "h", 40.0, "m", "b")]
    cleaned, model = C.clean_metadata(lines(spark, rows))
    ages = {r["image_id"]: r["age"] for r in cleaned.collect()}
    assert math.isnan(ages["I1"]) and ages["I2"] == 40.0 and model.age_fill == 40.0


def test_unseen_category_raises(spark):
    _, model = C.clean_metadata(lines(spark, GOLDEN))
    new = lines(spark, [("L", "N1", "nv", "histo", 30.0, "other", "back")], file="raw/b.csv")
    with pytest.raises(Exception, match="unseen value in sex"):
        C.apply_cleaning(new, model).collect()


def test_duplicate_conflicts(spark):
    rows = [("L1", "I1", "nv", "h", float("nan"), None, "b"), ("L1", "I1", "nv", "h", float("nan"), None, "b"),
            ("L1", "I2", "nv", "h", 1.0, "m", "b"), ("L2", "I2", "mel", "h", 1.0, None, "b")]
    got = {r["image_id"]: (r["n_lines"], r["n_versions"], r["differing"]) for r in C.duplicate_conflicts(lines(spark, rows)).collect()}
    assert got == {"I1": (2, 1, []), "I2": (2, 2, ["dx", "lesion_id", "sex"])}


def test_dictionary_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), ("a",)], "dx string")
    d = {r["value"]: r["code"] for r in C.fit_dictionaries(df, ["dx"]).collect()}
    assert d == {"a": 0, "B": 1, "b": 2}


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from dermalake.plans.cleaning import raw_metadata

    raw = raw_metadata(spark, sf001)
    a, _ = C.clean_metadata(raw)
    b, _ = C.clean_metadata(raw.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dictionaries_match_mllib_string_indexer(spark, sf001):
    from pyspark.ml.feature import StringIndexer

    from dermalake.plans.cleaning import raw_metadata

    filled = C.fill_constant(C.validated(raw_metadata(spark, sf001)))
    ours = {(r["column"], r["value"]): r["code"] for r in C.fit_dictionaries(filled, ["dx", "sex", "localization", "dx_type"]).collect()}
    for column in ("dx", "sex", "localization", "dx_type"):
        model = StringIndexer(inputCol=column, outputCol="_code", stringOrderType="frequencyDesc").fit(filled)
        theirs = {(column, label): code for code, label in enumerate(model.labels)}
        assert {k: v for k, v in ours.items() if k[0] == column} == theirs


def test_saved_encoding_applies_or_refuses(spark, sf001, sf0001, tmp_path):
    from dermalake.plans import cleaning

    raw = cleaning.raw_metadata(spark, sf001)
    model = cleaning.fit_saved_encoding(raw, str(tmp_path / "model"))
    out = cleaning.apply_saved_encoding_job(raw, model, str(tmp_path / "cleaned"))
    codes = {(r["column"], r["value"]): float(r["code"]) for r in model.dictionaries.collect()}
    for r in out.collect():
        assert r["loaded_at"].year >= 2026
        assert r["dx_label"] == codes[("dx", r["dx"])] and r["sex_encoded"] == codes[("sex", r["sex"])]
    assert out.where(F.col("age").isNull()).count() == 0 or model.age_fill is None
    small = cleaning.raw_metadata(spark, sf0001)
    small_model = cleaning.fit_saved_encoding(small, str(tmp_path / "model_small"))
    target = tmp_path / "refused"
    with pytest.raises(ValueError, match="missing from the saved dictionaries"):
        cleaning.apply_saved_encoding_job(small, small_model, str(target))
    assert not target.exists()
