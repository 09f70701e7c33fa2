"""A cleaned metadata table that takes new lines by rewriting only the buckets they fall into.

The table is kept as the lines that cleaning keeps, one per image, in buckets by id. Class codes and the fill
value for ages depend on all lines, so a single new one can change every row. They are therefore worked out
when the table is read, from counts of values that are stored with every bucket: no row is rewritten for them.

A commit writes the changed buckets and their counts to folders of their own, and then a marker that names the
folder of every bucket. A batch that is replayed after a stop starts from the version before it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.functions.ranking import histogram_median
from dermalake.operators import clean as C
from dermalake.sources.runs import read_text, write_text
from dermalake.sources.tables import LESION_META, stored
from dermalake.streaming import tables as V

BUCKETS = 64
COUNTS = "bucket int, column string, value string, n bigint"


def buckets(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """Folder of each bucket in the newest version (before ``before``)."""
    version = V.latest_version(spark, root, before)
    if version is None:
        return {}
    return {int(k): v for k, v in json.loads(read_text(spark, f"{root.rstrip('/')}/{V.COMMITTED}/{version}")).items()}


def lines_of(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], LESION_META)
    return spark.read.schema(LESION_META).parquet(*[f"{folder}/lines/bucket={b}" for b, folder in sorted(folders.items())])


def value_counts(lines: DataFrame) -> DataFrame:
    """How often each age and each category occurs in each bucket's valid lines: see ``COUNTS``."""
    valid = C.fill_constant(C.require_values(lines))
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in ("age", *(c for c, _ in C.ENCODINGS))]
    each = valid.select("bucket", F.inline(F.array(*pairs))).where("value is not null")
    return each.groupBy("bucket", "column", "value").agg(F.count("*").alias("n"))


def merge_lines(new_lines: DataFrame, state_root: str, root: str, version: int, n_buckets: int = BUCKETS) -> list[int]:
    """Commit ``version``: the version before it, and ``new_lines``. Returns the buckets that were rewritten."""
    spark = new_lines.sparkSession
    in_bucket = F.pmod(F.xxhash64(C.KEY), F.lit(n_buckets)).cast("int")
    new = stored(C.dedup_metadata(new_lines.select(*spark.createDataFrame([], LESION_META).columns)), "new-lines")
    touched = sorted(r["b"] for r in new.select(in_bucket.alias("b")).distinct().collect())
    folders = buckets(spark, root, before=version)
    old = lines_of(spark, {b: folders[b] for b in touched if b in folders})
    folder = f"{state_root.rstrip('/')}/v={version:012d}-{uuid.uuid4().hex[:12]}"
    if touched:
        merged = C.dedup_metadata(old.unionByName(new)).withColumn("bucket", in_bucket)
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/lines")
        written = spark.read.schema(f"{LESION_META}, bucket int").parquet(f"{folder}/lines")
        value_counts(written).coalesce(1).write.parquet(f"{folder}/counts")
    write_text(spark, f"{root.rstrip('/')}/{V.COMMITTED}/{version}", json.dumps(folders | dict.fromkeys(touched, folder)))
    return touched


def read_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table of the newest version, as if all lines so far had been cleaned together."""
    if V.latest_version(spark, root) is None:
        raise ValueError(f"no committed version under {root}")
    folders = buckets(spark, root)
    counts = spark.createDataFrame([], COUNTS)
    if folders:
        current = spark.createDataFrame([(b, folder.rsplit("/", 1)[1]) for b, folder in folders.items()], "bucket int, folder string")
        found = spark.read.schema(COUNTS).parquet(*[f"{folder}/counts" for folder in sorted(set(folders.values()))])
        name = F.element_at(F.split("_metadata.file_path", "/"), -3)
        found = found.withColumn("folder", F.url_decode(name)).join(F.broadcast(current), ["bucket", "folder"])
        counts = stored(found.groupBy("column", "value").agg(F.sum("n").alias("n")), "value-counts")
    age = counts.where("column = 'age'").select(F.col("value").cast("double").alias("v"), "n").where("not isnan(v)")
    filled = C.fill_constant(C.fill_value(C.require_values(lines_of(spark, folders)), "age", histogram_median(age)))
    return C.encode(filled, C.ranked_codes(counts.where("column <> 'age'")))
