"""Merge the spellings of one category, so that no diagnosis is split over several classes and folders."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.functions.ranking import broadcast_checked
from dermalake.plans.cleaning import CleaningOutputs, check_output_folders, raw_metadata, run_cleaning_job
from dermalake.session import scratch_path
from dermalake.sources.tables import stored

CATEGORY_COLUMNS = ["dx", "dx_type", "sex", "localization"]
# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def category_key(value: str) -> str:
    """What all spellings of a category share: case folded, accents composed, white space as single blanks."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", value.casefold())).strip(" ")


def main_spellings(lines: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``column_name, value, n_lines, main_value`` of every distinct value.

    The main spelling is the one that most lines carry, ties to the smallest by code point. Lines are counted
    first, so only distinct values are compared. Null is no value; words of the same meaning stay apart.
    """
    @F.pandas_udf("string")
    def key(values: pd.Series) -> pd.Series:
        return values.map(category_key)

    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = lines.select(each.alias("of")).select("of.*").where(F.col("value").isNotNull()).groupBy(
        "column_name", "value").agg(F.count("*").alias("n_lines"))
    keyed = stored(counts.withColumn("key", key("value")), "category_spellings")
    main = keyed.groupBy("column_name", "key").agg(F.min_by("value", F.struct(-F.col("n_lines"), "value")).alias("main_value"))
    return keyed.join(main, ["column_name", "key"]).select("column_name", "value", "n_lines", "main_value")


def with_main_spellings(lines: DataFrame, spellings: DataFrame) -> DataFrame:
    """``lines`` with the main spelling in place of every other; all else, nulls included, stays as it is."""
    other = broadcast_checked(spellings.where(F.col("value") != F.col("main_value")))
    out = lines
    for column in spellings.select("column_name").distinct().toPandas()["column_name"]:
        of_column = other.where(F.col("column_name") == column).select(F.col("value").alias("_value"), F.col("main_value").alias("_main"))
        out = out.join(of_column, F.col(column) == F.col("_value"), "left").withColumn(
            column, F.coalesce("_main", column)).drop("_value", "_main")
    return out


def merge_spellings(lines: DataFrame, out_root: str, input_paths: list[str]) -> tuple[DataFrame, CleaningOutputs]:
    """Write ``out_root``/spellings and ``out_root``/lines (all lines in main spellings), then clean these lines
    into ``out_root``/cleaning. Returns the spellings and what cleaning wrote. Inputs are only read."""
    spark, root = lines.sparkSession, out_root.rstrip("/")
    check_output_folders(input_paths, {"merged lines": root})
    main_spellings(lines).write.mode("overwrite").parquet(f"{root}/spellings")
    spellings = spark.read.parquet(f"{root}/spellings")
    with_main_spellings(lines, spellings).write.mode("overwrite").parquet(f"{root}/lines")
    return spellings, run_cleaning_job(spark.read.parquet(f"{root}/lines"), f"{root}/cleaning", [f"{root}/lines"])


def merge_category_spellings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored spelling of a category with the one that replaces it before cleaning."""
    return merge_spellings(raw_metadata(spark, root), scratch_path(spark, "merge_category_spellings_job"), [root])[0]
