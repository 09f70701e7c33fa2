"""Search for benchmark items inside documents by size-partitioned MinHash containment.

Test items are short and documents long, so their Jaccard similarity is low even where a document holds a
whole item. Containment is searched instead. Items are partitioned by their number of shingles, and each
keeps its smallest shingle hashes: so many that a document holding the wanted share of the item must hold
one of them. A document looks up only its own shingles below the largest kept hash of the partitions that
fit into it. Each pair found is then verified by comparing the shingles themselves. An item of fewer words than
a shingle is a single, shorter shingle, which documents look up among their own shingles of that length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.llm.text import read_documents, with_value
from dermalake.sources.tables import stored

SHINGLE = 5  # words
CONTAINMENT = 0.8  # share of an item's shingles that a document must hold


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits; punctuation and spacing don't count."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def shingles(found: Column, length: Column, one: Callable[[Column], Column]) -> Column:
    """``one(start)`` for each distinct shingle of ``length`` words; a shorter text has none."""
    each = F.transform(F.sequence(F.lit(0), F.size(found) - length), one)
    return F.array_distinct(F.when(F.size(found) >= length, each).otherwise(F.array()))


def shingle_hashes(found: Column, length: int = SHINGLE) -> Column:
    return shingles(found, F.lit(length), lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(length)]))


def shingle_texts(found: Column, length: Column) -> Column:
    return shingles(found, length, lambda i: F.array_join(F.slice(found, i + 1, length), " "))


def shingle_length(found: Column) -> Column:
    """Words in a shingle of an item: five, or all of a shorter item."""
    return F.least(F.size(found), F.lit(SHINGLE))


def item_sketches(items: DataFrame, containment: float) -> DataFrame:
    """Rows (item, length, size, partition, hash) of ``items`` (item, words): the smallest hashes of each item,
    enough to lose no match."""
    length = F.size("words")
    # Words beyond the end of a short item are null, which leaves the hash as it is.
    whole = F.array(F.xxhash64(*[F.get("words", F.lit(k)) for k in range(SHINGLE)]))
    hashes = F.when(length >= SHINGLE, shingle_hashes(F.col("words"))).otherwise(whole)
    hashed = items.where(length > 0).select("item", shingle_length(F.col("words")).alias("length"), hashes.alias("hashes"))
    size = F.size("hashes")
    may_miss = F.floor(size * F.lit(1 - containment) + F.lit(1e-9)).cast("int")
    return hashed.select(
        "item", "length", size.alias("size"), F.floor(F.log2(size)).cast("int").alias("partition"),
        F.explode(F.slice(F.array_sort("hashes"), 1, may_miss + 1)).alias("hash"),
    )


def contaminated_texts(
    docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", containment: float = CONTAINMENT,
) -> DataFrame:
    """Rows (text_id, item, containment): texts that hold at least the wanted share of an item, both by hash.

    Equal texts share one row per item, and so do equal items. Null and empty texts and items hold nothing.
    """
    wanted = stored(items.select(F.xxhash64(item_text).alias("item"), plain_words(F.col(item_text)).alias("words"))
                    .dropDuplicates(["item"]), "item-words")
    sketches = stored(item_sketches(wanted, containment), "item-sketches")
    # One row per power of two of an item's size, and per length below that of a shingle.
    ceilings = sketches.groupBy("length", "partition").agg(F.max("hash").alias("top")).collect()
    texts = docs.select(F.xxhash64(text).alias("text_id"), F.col(text).alias("text")).where("text is not null")
    fits = lambda n, row: F.when(n >= F.lit(containment * 2 ** row["partition"]), F.lit(row["top"]))
    nothing = F.lit(None).cast("long")
    long_items = [row for row in ceilings if row["length"] == SHINGLE]
    short_items = [row for row in ceilings if row["length"] < SHINGLE]

    def probed(hashes: Column) -> Column:
        ceiling = F.greatest(nothing, nothing, *[fits(F.size(hashes), row) for row in long_items])
        below = with_value(ceiling, lambda top: F.filter(hashes, lambda h: h <= top))
        return F.struct(F.size(hashes).alias("n"), below.alias("hashes"))

    def looked_up(found: Column) -> Column:
        short = [F.struct(F.lit(1).alias("n"), F.filter(shingle_hashes(found, row["length"]), lambda h: h <= row["top"])
                          .alias("hashes")) for row in short_items]
        return F.array(with_value(shingle_hashes(found), probed), *short)

    # The outer explodes keep the planner from adding a filter that would compute the shingles twice.
    probes = texts.select("text_id", F.explode_outer(with_value(plain_words(F.col("text")), looked_up)).alias("probe"))
    probes = probes.select("text_id", F.col("probe.n").alias("n"), F.explode_outer("probe.hashes").alias("hash"))
    found = stored(
        probes.join(sketches, "hash").where(F.col("n") >= containment * F.col("size"))
        .select("text_id", "item").distinct(),
        "contamination-candidates",
    )
    length = shingle_length(F.col("words"))
    held = texts.join(found, "text_id").join(
        wanted.select("item", length.alias("length"), shingle_texts(F.col("words"), length).alias("wanted")), "item")
    in_text = with_value(plain_words(F.col("text")), lambda found: shingle_texts(found, F.col("length")))
    common = F.size(F.array_intersect("wanted", in_text))
    return (
        held.select("text_id", "item", (common / F.size("wanted")).alias("containment"))
        .where(F.col("containment") >= containment).distinct()
    )


def contaminated_documents(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document and benchmark item found in it, with the share of the item it holds.

    Items without an id are searched too. Rows that repeat an item's id and text count once.
    """
    pairs = stored(contaminated_texts(docs, items, text, item_text, containment), "contamination")
    rows = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("text_id"))
    names = items.select(F.col(item).alias("_item"), F.xxhash64(item_text).alias("item")).distinct()
    return rows.join(pairs, "text_id").join(names, "item").select(F.col("_key").alias(key), F.col("_item").alias(item), "containment")


def without_benchmark_items(docs: DataFrame, items: DataFrame, text: str = "text", **names) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; columns and clean rows stay as they are."""
    found = stored(contaminated_texts(docs, items, text, **names).select("text_id").distinct(), "contamination")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_id"))
    return rows.join(found, "text_id", "left_anti").select("row.*")


def read_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return contaminated_documents(read_documents(spark, root), read_benchmark(spark, root))
