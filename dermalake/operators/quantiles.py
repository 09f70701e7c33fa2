"""Approximate medians from small sketches that can be stored and merged.

A sketch stands for all values of a month. New lines only need a sketch of their own: it is merged into the
stored one of their month, and no older line is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.functions.times import utc_month
from dermalake.streaming import tables as V

SIZE = 1_000  # of a sketch: its rank error is about a quarter of a percent
SKETCHES = "month string, n bigint, sketch binary"


def known(column: str) -> Column:
    """The value as a double; null if it is null or NaN."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def monthly_sketches(df: DataFrame, column: str, time: str = "loaded_at") -> DataFrame:
    """One row per UTC month of ``time`` with known values: see ``SKETCHES``."""
    values = df.select(utc_month(time).alias("month"), known(column).alias("value")).where("value is not null")
    return values.groupBy("month").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", SIZE).alias("sketch"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("month").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SIZE).alias("sketch"))


def add_lines(lines: DataFrame, column: str, root: str, batch: int, time: str = "loaded_at") -> None:
    """Merge the values of new ``lines`` into the sketches stored at ``root``, as batch number ``batch``.

    A batch that is repeated after a stop counts once, as long as no later one has been added.
    """
    before = V.read_latest(lines.sparkSession, root, SKETCHES, before=batch)
    V.commit_version(merged_sketches(before.unionByName(monthly_sketches(lines, column, time))), root, batch)


def stored_sketches(spark: SparkSession, root: str) -> DataFrame:
    return V.read_latest(spark, root, SKETCHES)


def sketched_median(sketches: DataFrame) -> DataFrame:
    """One row (n, median) over all months of ``sketches``; the median is one of the values, null without any."""
    whole = sketches.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.kll_merge_agg_double("sketch", SIZE).alias("sketch"))
    return whole.select("n", F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))).alias("median"))
