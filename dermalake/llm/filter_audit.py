"""What each filter of a chain removes, in every order of the chain, and its fair share of all removals.

Each document is reduced to the set of filters that it fails. Counts per set say how many documents any
coalition of filters removes, and the differences between coalitions give every step of every order without
running one of them. The fair shares are Shapley values: the exact solution, in fractions, of least squares
over all coalitions, weighted by the Shapley kernel, under the constraint that the shares add up.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.llm.text import read_documents, with_value, words
from dermalake.sources.tables import stored

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve ``matrix @ x = right`` exactly, by elimination."""
    rows = [[*m, *r] for m, r in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        rows = [row if k == i else [x - row[i] * y for x, y in zip(row, rows[i])] for k, row in enumerate(rows)]
    return [row[len(rows):] for row in rows]


@functools.cache
def fair_share_weights(n: int) -> list[list[Fraction]]:
    """Share of each of ``n`` filters as weights on what the 2 ** n coalitions remove.

    Minimises the sum over coalitions S of kernel(S) * (removed(S) - sum of the shares in S) ** 2, where the
    shares sum to what all filters remove; the last unknown is the multiplier of that constraint.
    """
    everyone = 2**n - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, everyone)}
    normal = [[sum(k for s, k in kernel.items() if s >> i & s >> j & 1) for j in range(n)] + [Fraction(1)] for i in range(n)]
    normal.append([Fraction(1)] * n + [Fraction(0)])
    right = [[kernel.get(s, Fraction(0)) * (s >> i & 1) for s in range(everyone + 1)] for i in range(n)]
    right.append([Fraction(s == everyone) for s in range(everyone + 1)])
    return solve(normal, right)[:n]


def steps(names: str, fails: dict[int, tuple[int, int, int]]) -> Iterator[tuple]:
    """All steps of all orders of the filters ``names``.

    ``fails`` holds, for each set of failed filters (as bits), the number of documents, of good ones and of
    toxic ones.
    """
    n = len(names)
    removed = [[sum(count[i] for failed, count in fails.items() if failed & s) for i in range(3)] for s in range(2**n)]
    total, everyone = sum(count[0] for count in fails.values()), 2**n - 1
    shares = [factorial(n) * sum(w * r[0] for w, r in zip(weights, removed)) for weights in fair_share_weights(n)]
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here, good, toxic = (b - a for a, b in zip(removed[before], removed[after]))
            yield ("".join(names[k] for k in order), step, total - removed[after][0], here, removed[1 << i][0] - here,
                   removed[everyone][0] - removed[everyone ^ 1 << i][0], good, toxic, int(shares[i]))
            before = after


def audit_filters(failures: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``failures`` has a row per document: ``part`` (null counts as the empty string), ``failed`` (an integer
    whose bit i is set if it fails the i-th filter of ``names``, which has a letter for each), ``good`` and
    ``toxic`` (null counts as false). Parts may be many and of any size: only counts leave their documents.
    Without documents there are no parts.
    """
    marked = lambda name: F.count_if(F.coalesce(name, F.lit(False)))
    counts = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(
        F.count("*").alias("n"), marked("good").alias("good"), marked("toxic").alias("toxic"))
    tables = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("fails"))

    def orders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, fails in zip(frame["part"], frame["fails"]):
                found = steps(names, {f["failed"]: (f["n"], f["good"], f["toxic"]) for f in fails})
                yield pd.DataFrame([(part, *row) for row in found], columns=[c.split()[0] for c in STEPS.split(", ")])

    return tables.mapInPandas(orders, STEPS)


def repeats_earlier_text(docs: DataFrame, key: str, content: str) -> DataFrame:
    """Add ``copied``: whether a row with a smaller ``key`` has the same ``content``.

    Rows without a key come after all others; of rows with equal key and content, none is earlier. The first
    keys are joined back on key and content, so a text with many copies doesn't load one task.
    """
    first = docs.groupBy(F.col(content).alias("_content")).agg(F.min(key).alias("_first"))
    same = (F.col(content) == F.col("_content")) & F.col(key).eqNullSafe(F.col("_first"))
    return docs.join(first, same, "left").withColumn("copied", F.isnull("_content")).drop("_content", "_first")


def bits(*flags: Column) -> Column:
    return sum((F.when(flag, 1 << i).otherwise(0) for i, flag in enumerate(flags)), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """Which of five filters each document fails: rows (doc_id, part, failed), bits in the order of the list.

    A: under 200 words; B: under half of the words are distinct; C: over 2% of the characters are capitals
    from A to Z; D: holds one of ``#$%&*|``; E: has the text of a document with a smaller id. A null text is
    empty.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id", F.col("source").alias("part"), F.unhex(F.sha2(text, 256)).alias("content"),
        with_value(words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("different"))).alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))).alias("capitals"), F.length(text).alias("length"),
        text.rlike(r"[#$%&*|]").alias("symbols"),
    )
    own = bits(F.col("words.n") < 200, 100 * F.col("words.different") < 50 * F.col("words.n"),
               100 * F.col("capitals") > 2 * F.col("length"), F.col("symbols"))
    once = stored(measured.select("doc_id", "part", "content", own.alias("failed")), "failed-filters")
    marked = repeats_earlier_text(once, "doc_id", "content")
    return marked.select("doc_id", "part", (F.col("failed") + bits(*[F.lit(False)] * 4, F.col("copied"))).alias("failed"))


def audited_document_filters(spark: SparkSession, root: str) -> DataFrame:
    """Audit five usual filters on the documents, by source, with what they cost in good and toxic documents."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(failed_filters(read_documents(spark, root)).join(labels, "doc_id", "left"), "ABCDE")
