"""Mixing sources to target weights with nested hash thresholds.

Each source gets a budget of words. Whole repeats of a source are taken as they are; for the rest of its
budget, every document has a fixed hash, and the documents below a threshold are taken once more. The
threshold comes from histograms: words are summed by source and hash bucket, the bucket in which the
budget runs out is split into finer buckets, and so on. Nothing is sorted, and a source that holds most
of the corpus is reduced to its histogram before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dermalake.llm.text import read_documents, words
from dermalake.sources.tables import stored

WEIGHTS = (5, 2, 1)  # by order of the sources' names, repeating
MAX_REPEATS = 3
HASH_BITS = 60
LEVEL_BITS = 12  # buckets per level: 4,096
LEVELS = 4


def source_targets(sized: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source with its size, its target, whole repeats and the budget left for a part.

    The targets share the total size by weight. None exceeds ``max_repeats`` times its source's size; what
    is cut off goes to the others by weight. With the sources ordered by (limit / weight), the level that
    the uncapped ones share is the highest of the levels reached after each prefix of capped sources.
    """
    whole = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("_ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
    )
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    size = F.col("source_size")
    return (
        sources.withColumn("_level", left / weight_left)
        .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(whole)))
        .withColumn("repeats", F.when(size > 0, F.least(F.floor(F.col("target") / size), F.lit(max_repeats)))
                    .otherwise(0).cast("int"))
        .select("source", "source_size", "target", "repeats", (F.col("target") - F.col("repeats") * size).alias("budget"))
    )


def part_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` plus ``threshold``: documents with a smaller ``hash`` are taken once more.

    A source whose whole repeats use up its target has threshold 0, so its empty documents are not taken again.
    """
    found = stored(targets.withColumns({"threshold": F.lit(0).cast("long"), "in_part": F.col("budget") > 0}), "mix-targets")
    shift = HASH_BITS
    for level in range(LEVELS):
        last, above, shift = level == LEVELS - 1, shift, shift - LEVEL_BITS
        keys = [c for c in found.columns if c != "threshold"]
        # After the first level only the documents of each source's boundary bucket are read on.
        inside = sized.select(F.col("source").alias("_source"), "size", "hash").join(
            found,
            F.col("_source").eqNullSafe(F.col("source"))
            & (F.shiftright("hash", above) == F.shiftright("threshold", above)),
        )
        buckets = inside.groupBy(*keys, F.shiftright("hash", shift).alias("_bucket")).agg(F.sum("size").alias("_size"))
        running = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
        buckets = buckets.withColumn("_upto", F.sum("_size").over(running))
        boundary = (
            buckets.groupBy("source")
            .agg(F.min(F.when(F.col("_upto") > F.col("budget"), F.struct("_bucket", "_size", "_upto"))).alias("_at"))
        )
        bucket, overshoot = F.col("_at._bucket"), F.col("_at._upto") - F.col("budget")
        # The last boundary bucket is taken whole or left, whichever comes closer to the budget.
        bucket = F.when(overshoot * 2 < F.col("_at._size"), bucket + 1).otherwise(bucket) if last else bucket
        joined = found.alias("f").join(boundary.alias("b"), F.col("f.source").eqNullSafe(F.col("b.source")), "left")
        found = stored(
            joined.select(
                *[F.col(f"f.{c}") for c in keys if c != "budget"],
                (F.col("budget") - F.coalesce(F.col("_at._upto") - F.col("_at._size"), F.lit(0))).alias("budget"),
                F.coalesce(F.shiftleft(bucket, shift), F.lit(0)).cast("long").alias("threshold"),
            ),
            "mix-thresholds",
        )
    return found.withColumn("threshold", F.when(F.col("in_part"), F.col("threshold")).otherwise(0)).drop("budget", "in_part")


def fixed_hash(key: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(seed)), 64 - HASH_BITS)


def mix_plan(docs: DataFrame, key: str, text: str, source: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and hashes, and for each source (as ``_source``) its target and threshold."""
    sized = stored(
        docs.select(
            F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
            F.size(words(F.col(text))).cast("long").alias("size"), fixed_hash(F.col(key), seed).alias("hash"),
        ),
        "mix-sizes",
    )
    return sized, part_thresholds(sized, source_targets(sized)).withColumnRenamed("source", "_source")


def copies(hash_col: str) -> Column:
    return F.col("repeats") + (F.col(hash_col) < F.col("threshold")).cast("int")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """One row per document: key, ``source``, ``size`` in words, its source's figures, and ``copies`` to take.

    A null text counts 0 words, a null source is a source of its own, and documents with equal keys are
    taken or left together. The same input and seed give the same mix, however the rows are partitioned.
    """
    sized, plan = mix_plan(docs, key, text, source, seed)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("key").alias(key), "source", "size", "source_size", "target", copies("hash").alias("copies"))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``mix`` takes it, with their columns unchanged."""
    _, plan = mix_plan(docs, key, text, source, seed)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("_of"),
                       fixed_hash(F.col(key), seed).alias("_hash"))
    taken = rows.join(plan, F.col("_of").eqNullSafe(F.col("_source"))).withColumn("_copies", copies("_hash"))
    repeated = taken.where("_copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    return mix(read_documents(spark, root)).select("doc_id", "size", "source_size", "target", taken)
