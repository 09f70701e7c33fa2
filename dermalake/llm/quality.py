"""Quality rules: text measures, and removal of lines that many documents of a host share.

Lines are normalised and hashed; for each host (the ``source`` column) the operator counts in how many
distinct documents a line stands. Exact copies of a document count once, so a much-copied article is not
taken for boilerplate. Lines that a certain share of the host's distinct documents hold are removed, by the
same rule for small and large hosts, and a document that loses most of its text to that is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.llm.text import NOT_WORD, WORD, read_documents, with_value, words
from dermalake.sources.tables import stored

LINE_SHARE = 0.01  # of a host's distinct documents; a line that so many hold is boilerplate
LINE_LIMIT = 5  # distinct documents that may share a line on any host, as few say little about a small one
LEAST_LEFT = 0.5  # share of a document's characters that must remain
WINDOW = 3  # words
POSITION_BITS = 30  # a text has at most 2 ** 31 bytes, and so at most 2 ** 30 words


def text_lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(WORD))


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to letter case and spacing."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, NOT_WORD, " "))))


def window_hash(word_list: Column, i: Column) -> Column:
    return F.xxhash64(*[F.get(word_list, i + k) for k in range(WINDOW)])


def sorted_windows(word_list: Column) -> Column:
    """For each window of the list, the high bits of its hash over its position, as one sorted array of longs."""
    last = F.size(word_list) - WINDOW
    one = lambda i: window_hash(word_list, i).bitwiseAND(F.lit(-1 << POSITION_BITS)).bitwiseOR(i)
    return F.sort_array(F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), one)).otherwise(F.array()))


def beside_equal(items: Column, key: Callable[[Column], Column]) -> Column:
    """Items of a sorted array whose key equals that of the item before or after."""
    same = lambda x, i: (key(F.get(items, i - 1)) == key(x)) | (key(F.get(items, i + 1)) == key(x))
    return F.filter(items, lambda x, i: F.coalesce(same(x, i), F.lit(False)))


def repeated_window_words(word_list: Column, windows: Column) -> Column:
    """Number of words inside windows that occur more than once in the list.

    ``windows`` (from ``sorted_windows``) shows which may repeat; these few are compared by their whole hash.
    Each repeated window then adds the words up to the next one: n log n steps, also for very long texts.
    """
    place = lambda x: x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    maybe = F.transform(beside_equal(windows, lambda x: F.shiftright(x, POSITION_BITS)), place)
    whole = F.sort_array(F.transform(maybe, lambda i: F.struct(window_hash(word_list, i).alias("h"), i.alias("i"))))
    repeated = lambda found: F.sort_array(F.transform(beside_equal(found, lambda x: x["h"]), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        upto_next = lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))
        return F.aggregate(F.transform(at, upto_next), F.lit(0).cast("long"), lambda total, x: total + x)

    return with_value(whole, lambda found: with_value(repeated(found), covered))


def measured(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """Per document its measures, and its lines as (hash, characters)."""
    body = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("text"))
    base = base.withColumns({"words": words(F.col("text")), "lines": text_lines(F.col("text"))})
    base = base.withColumn("windows", sorted_windows(F.col("words")))
    return base.select(
        "key", "host", F.xxhash64("text").alias("text_id"), F.length(body).alias("n_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(body, NOT_WORD, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words"), F.col("windows")).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(line_hash(x).alias("line"), F.length(x).alias("chars"))).alias("lines"),
    )


def frequent_lines(profile: DataFrame, limit: int = LINE_LIMIT, share: float = LINE_SHARE) -> DataFrame:
    """Lines (host, line) in more than ``limit`` distinct documents of the host and at least ``share`` of them."""
    once = profile.select("host", "text_id", F.explode("lines.line").alias("line")).distinct()
    common = once.groupBy("host", "line").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") > limit)
    hosts = profile.select(F.col("host").alias("_host"), "text_id").distinct().groupBy("_host").agg(F.count("*").alias("all_docs"))
    return (common.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
            .where(F.col("n_docs") >= share * F.col("all_docs")).select("host", "line", "n_docs"))


def shared_lines(profile: DataFrame, frequent: DataFrame) -> DataFrame:
    """For each distinct text of a host that holds frequent lines: their hashes and their length."""
    lines = (
        profile.select("host", "text_id", "lines").dropDuplicates(["host", "text_id"])
        .select("host", "text_id", F.explode("lines").alias("at"))
    )
    frequent = frequent.select(F.col("host").alias("_host"), "line")
    same = F.col("host").eqNullSafe(F.col("_host")) & (F.col("at.line") == F.col("line"))
    return lines.join(frequent, same).groupBy("host", "text_id").agg(
        F.sum("at.chars").alias("n_removed_chars"), F.collect_set("line").alias("removed_lines"))


def joined_by_text(rows: DataFrame, shared: DataFrame, host: str, text_id: str) -> DataFrame:
    shared = shared.withColumnsRenamed({"host": "_host", "text_id": "_text_id"})
    return rows.join(
        shared, F.col(host).eqNullSafe(F.col("_host")) & (F.col(text_id) == F.col("_text_id")), "left"
    ).drop("_host", "_text_id")


def apply_quality_rules(
    docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
    limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT, share: float = LINE_SHARE,
) -> DataFrame:
    """One row per document: key, measures, ``base_failed``, ``kept``, and ``n_removed_chars`` in frequent lines.

    Null texts count as empty and fail; documents without a host share one host of their own.
    """
    profile = stored(measured(docs, key, text, host), "quality-profile")
    frequent = stored(frequent_lines(profile, limit, share), "frequent-lines")
    removed = stored(shared_lines(profile, frequent).drop("removed_lines"), "removed-chars")
    n, repeats = F.col("n_words"), F.col("n_repeat_words")
    removed_chars = F.coalesce(F.col("n_removed_chars"), F.lit(0)).cast("long")
    failed = (n < 50) | (100 * repeats > 50 * n)
    return joined_by_text(profile, removed, "host", "text_id").select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (removed_chars <= (1 - least_left) * F.col("n_chars"))).alias("kept"),
        removed_chars.alias("n_removed_chars"),
    )


def without_frequent_lines(
    docs: DataFrame, text: str = "text", host: str = "source", limit: int = LINE_LIMIT, share: float = LINE_SHARE
) -> DataFrame:
    """``docs`` with the frequent lines of their host cut out of each text; all rows and other columns stay."""
    lines = F.transform(text_lines(F.col(text)), lambda x: F.struct(line_hash(x).alias("line"), F.lit(0).alias("chars")))
    profile = docs.select(F.col(host).alias("host"), F.xxhash64(text).alias("text_id"), lines.alias("lines"))
    shared = stored(shared_lines(profile, frequent_lines(profile, limit, share)), "shared-lines")
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("_by"), F.xxhash64(text).alias("_id"))
    keep = F.filter(F.split(F.col(f"row.{text}"), "\n", -1),
                    lambda line: ~F.array_contains("removed_lines", line_hash(line)))
    cleaned = F.when(F.col("removed_lines").isNull(), F.col(f"row.{text}")).otherwise(F.array_join(keep, "\n"))
    return (joined_by_text(rows, shared, "_by", "_id")
            .select(F.col("row").withField(text, cleaned).alias("row")).select("row.*"))


def quality_checked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return apply_quality_rules(read_documents(spark, root))
