"""Exact nearest images by their feature vectors, for a set of queries against all other images, in blocks.

Each block of queries meets each block of cases in a task of its own, which returns only the nearest cases. Blocks
have a fixed size, so memory doesn't grow with the tables; the number of tasks grows with queries times cases.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 5_000   # vectors
CASE_BLOCK = 100_000
TILE = 2 ** 20        # distances worked out at once
PAIRS = 2 ** 18       # candidates kept before all but the nearest are dropped
ROUNDING = 1e-9       # of squared distances, as a share of the squared lengths


def nearest_pairs(found: list[pd.DataFrame], k: int) -> pd.DataFrame:
    pairs = pd.concat(found).groupby(["image_id", "case_id"], as_index=False)["distance"].min()
    return pairs.sort_values(["image_id", "distance", "case_id"]).groupby("image_id").head(k)


def block_neighbours(queries: pd.DataFrame, cases: pd.DataFrame, k: int) -> pd.DataFrame:
    """``image_id, case_id, distance``: the ``k`` nearest images of ``cases`` for each image of ``queries``.

    An image may have several vectors; the nearest two from the same extractor count. Matrix products find the
    candidates, whose distances are then computed directly, so equal vectors have equal distances. Where many cases are
    equally near, candidates are thinned out as they come.
    """
    found = [pd.DataFrame({"image_id": [], "case_id": [], "distance": []})]
    cases = cases.sort_values("image_id")
    for extractor, asked in queries.groupby("extractor"):
        known = cases[cases["extractor"] == extractor]
        if known.empty:
            continue
        a, b = (np.stack(side["features"].to_list()).astype(np.float64) for side in (asked, known))
        ids, starts = np.unique(known["image_id"].to_numpy(), return_index=True)
        lengths, nearest = (b * b).sum(axis=1), min(k, len(ids)) - 1
        step = max(1, TILE // len(b))
        for i in range(0, len(a), step):
            own = (a[i:i + step] ** 2).sum(axis=1)[:, None]
            squares = own + lengths - 2 * a[i:i + step] @ b.T
            limit = np.partition(np.minimum.reduceat(squares, starts, axis=1), nearest, axis=1)[:, nearest, None]
            row, column = np.nonzero(squares <= limit + ROUNDING * (own + lengths.max()))
            for j in range(0, len(row), PAIRS):
                r, c = i + row[j:j + PAIRS], column[j:j + PAIRS]
                found.append(pd.DataFrame({
                    "image_id": asked["image_id"].to_numpy()[r], "case_id": known["image_id"].to_numpy()[c],
                    "distance": np.sqrt(((a[r] - b[c]) ** 2).sum(axis=1))}))
                if sum(map(len, found)) > PAIRS:
                    found = [found[0], nearest_pairs(found[1:], k)]
    return nearest_pairs(found[1:] or found, k)


def nearest_images(queries: DataFrame, cases: DataFrame, k: int) -> DataFrame:
    """``image_id, case_id, distance, rank``: for each image of ``queries`` its ``k`` nearest images of ``cases``, ties to the
    smaller id. Both have ``image_id, extractor, features`` with finite values and without nulls."""
    n_queries, n_cases = (max(1, -(-side.count() // size)) for side, size in ((queries, QUERY_BLOCK), (cases, CASE_BLOCK)))

    def block(n: int):  # all vectors of an image lie in one block
        return F.pmod(F.xxhash64("image_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def compare(asked, known):
        return block_neighbours(asked, known, k)

    asked = queries.select("*", block(n_queries).alias("q"), every(n_cases).alias("c")).groupBy("q", "c")
    known = cases.select("*", every(n_queries).alias("q"), block(n_cases).alias("c")).groupBy("q", "c")
    pairs = asked.cogroup(known).applyInPandas(compare, "image_id string, case_id string, distance double")
    rank = F.row_number().over(Window.partitionBy("image_id").orderBy("distance", "case_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k)
