"""The code paths taken at large scale, forced on small inputs by lowering their size limits."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dermalake.functions import ranking
from dermalake.operators import clean as C


def test_median_with_many_distinct_values(spark):
    rng = random.Random(4)
    values = [float(rng.randint(0, 5000)) for _ in range(3001)] + [float("nan")] * 5
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "age double")
    exact = sorted(v for v in values if v == v)
    want = exact[(len(exact) + 1) // 2 - 1]
    assert ranking.lower_median(df, "age") == want


@pytest.fixture
def shuffle_joins(spark):
    """No automatic broadcasts, so joins really shuffle."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    yield
    spark.conf.set(settings[0], before)
    spark.conf.unset(settings[1])


def test_joins_without_broadcast_give_the_same_rows(spark, sf001, monkeypatch, shuffle_joins):
    from dermalake.plans.cleaning import raw_metadata

    raw = raw_metadata(spark, sf001)
    a, _ = C.clean_metadata(raw)
    def rows(df):
        cols = df.select("image_id", "dx_label", "sex_encoded", F.coalesce(F.col("age").cast("string"), F.lit("null")))
        return sorted(tuple(r) for r in cols.collect())

    want = rows(a)
    monkeypatch.setattr(C, "broadcast_checked", lambda df, max_rows=0: df)
    monkeypatch.setattr(ranking, "BROADCAST_ROW_LIMIT", 0)
    b, _ = C.clean_metadata(raw)
    assert rows(b) == want


def test_ranks_without_broadcast_segments(spark, monkeypatch, shuffle_joins):
    monkeypatch.setattr(ranking, "broadcast_checked", lambda df, max_rows=0: df)
    rows = [("hot" if i % 3 else f"g{i % 7}", f"k{i:04d}") for i in range(900)]
    df = spark.createDataFrame(rows, "g string, k string")
    got = ranking.rank_within_groups(df, ["g"], ["k"], num_partitions=5)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
    assert sorted((r["g"], r["k"], r["rank"]) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
