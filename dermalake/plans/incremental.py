"""Month-by-month maintenance of the cleaned metadata table (upsert by image_id).

Lines are processed in batches by calendar month (UTC) of ``loaded_at``. After each month the cleaned table
equals the cleaning job over every line loaded so far. A month commits atomically and rewrites only the buckets
of its images. A later run merges the last committed month again, as lines may have been loaded in it since,
and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.functions.times import utc_month
from dermalake.plans.cleaning import raw_metadata
from dermalake.session import scratch_path
from dermalake.streaming import tables as V
from dermalake.streaming.cleaned_table import merge_lines, read_cleaned


def month_keys(raw: DataFrame) -> list[str]:
    return [r["m"] for r in raw.select(utc_month("loaded_at").alias("m")).distinct().orderBy("m").collect()]


def month_number(month: str) -> int:
    """A month's version: it stays the same when months are added to the input or dropped from it."""
    year, number = month.split("-")[:2]
    return int(year) * 12 + int(number) - 1


def incremental_clean(raw: DataFrame, state_root: str, cleaned_root: str) -> DataFrame:
    spark = raw.sparkSession
    tagged = raw.withColumn("_month", utc_month("loaded_at"))
    last = V.latest_version(spark, cleaned_root)
    for month in month_keys(raw):
        i = month_number(month)
        if last is not None and i < last:
            continue
        merge_lines(tagged.where(F.col("_month") == month).drop("_month"), state_root, cleaned_root, i)
    return read_cleaned(spark, cleaned_root)


def incremental_clean_metadata(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "incremental_clean_metadata")
    return incremental_clean(raw_metadata(spark, root), f"{work}/state", f"{work}/cleaned")
