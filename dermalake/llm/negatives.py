"""Mining of hard negatives: vectors of another label that are almost as close as a positive.

The angle between two vectors lies between the difference and the sum of their angles to any third direction.
Angles to a few reference directions are therefore stored with every vector. They bound the cosine of a pair,
and times both norms its score, with some room for rounding. Vectors are compared in tiles of neighbours; a
tile whose bounds miss the scores that an anchor looks for is skipped, and the others are scored in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermalake.sources.tables import stored

SCALE = 256  # vectors are scored as integers: each component times this, rounded down
REFERENCES = 16  # directions
SAMPLE = 2_000  # vectors that the reference directions are chosen from
ANCHORS = 4_096  # anchors that are compared together with
STRIPE = 16_384  # other vectors
TILE = 128  # vectors whose bounds are checked together
TOGETHER = 256  # anchors whose scores are held at once
ROUNDING = 1e-6  # radians, far above the error of a stored angle
MOST = 2.0**31  # vectors of this length or more have scores beyond 64 bits

MEASURED = "id long, label long, size int, vector binary, norm double, angles binary"


def reference_directions(vectors: pd.Series) -> dict[int, np.ndarray]:
    """For each length of vector, unit vectors of the sample that lie far from each other."""
    found = {}
    for size, group in vectors.groupby(vectors.map(len)):
        units = np.stack(group.to_list()).astype(float)
        norms = np.linalg.norm(units, axis=1)
        units = units[norms > 0] / norms[norms > 0, None]
        chosen, nearest = [], np.full(len(units), -2.0)
        while len(chosen) < min(REFERENCES, len(units)) and nearest.min() < 1 - ROUNDING:
            chosen.append(units[nearest.argmin()])
            nearest = np.maximum(nearest, units @ chosen[-1])
        found[size] = np.array(chosen).reshape(len(chosen), size)
    return found


def measure(references: dict[int, np.ndarray]):
    """Task function over rows (id, label, embedding): integer vectors with norms and angles to the references."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, group in frame.groupby(frame["embedding"].map(len)):
                vectors = np.floor(SCALE * np.stack(group["embedding"].to_list()).astype(float))
                norms = np.linalg.norm(vectors, axis=1)
                toward = references.get(size, np.zeros((0, size)))
                cosines = vectors @ toward.T / np.maximum(norms, 1)[:, None]
                angles = np.arccos(np.clip(cosines, -1, 1))
                fits = norms < MOST
                yield pd.DataFrame({
                    "id": group["id"][fits], "label": group["label"][fits], "size": size,
                    "vector": [v.tobytes() for v in vectors[fits].astype(np.int32)], "norm": norms[fits],
                    "angles": [a.tobytes() for a in angles[fits]]})

    return add


def measured_vectors(rows: DataFrame) -> DataFrame:
    """Integer vectors with their angles; of rows with one id, the one with the least label and vector stays."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    good = rows.where("id is not null and label is not null and embedding is not null").where(~F.exists("embedding", bad))
    once = good.groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("id", "row.*")
    sample = once.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    return stored(once.mapInPandas(measure(reference_directions(sample)), MEASURED), "measured-vectors")


class Vectors:
    """Rows of ``MEASURED`` as arrays."""

    def __init__(self, frame: pd.DataFrame):
        self.id, self.label = frame["id"].to_numpy(), frame["label"].to_numpy()
        self.norm = frame["norm"].to_numpy()
        unpacked = lambda name, kind: np.frombuffer(b"".join(frame[name]), kind).reshape(len(frame), -1)
        self.vector, self.angles = unpacked("vector", np.int32), unpacked("angles", np.float64)


def score(a: Vectors, b: Vectors, some: np.ndarray, tile: slice) -> np.ndarray:
    """Exact inner products of the anchors ``some`` with a tile."""
    # Sums below 2 ** 53 are exact in floating point, where products of matrices are fast.
    kind = np.float64 if a.norm.max() * b.norm.max() < 2**52 else np.int64
    return (a.vector[some].astype(kind) @ b.vector[tile].astype(kind).T).astype(np.int64)


def score_bounds(a: Vectors, b: Vectors, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with each tile."""
    least, most = np.zeros((len(a.id), len(heads))), np.full((len(a.id), len(heads)), np.pi)
    for k in range(a.angles.shape[1]):
        own = a.angles[:, k, None]
        low, high = np.minimum.reduceat(b.angles[:, k], heads), np.maximum.reduceat(b.angles[:, k], heads)
        least = np.maximum(least, np.maximum(low - own, own - high))
        most = np.minimum(most, np.minimum(own + high, 2 * np.pi - own - low))
    short, long = np.minimum.reduceat(b.norm, heads), np.maximum.reduceat(b.norm, heads)
    span = lambda cosine: (a.norm[:, None] * cosine * short, a.norm[:, None] * cosine * long)
    floor = np.minimum(*span(np.cos(np.minimum(most + ROUNDING, np.pi))))
    ceiling = np.maximum(*span(np.cos(np.maximum(least - ROUNDING, 0))))
    room = 1 + 1e-9 * a.norm[:, None] * long
    return floor - room, ceiling + room


def first(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, row) of the ``n`` highest allowed scores of each anchor; rows come in order of their ids."""
    a, b = np.nonzero(allowed)
    by = np.lexsort((b, -scores[a, b], a))
    a, b = a[by], b[by]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    return a[place < n], b[place < n]


def comparison(n: int, windows: tuple[int, int] | None):
    """Task function over the anchors and other vectors of one stripe.

    Without ``windows``: the ``n`` best of the anchor's label. With it: for each positive of the anchor the
    ``n`` best of other labels whose score is between both percentages of the positive's.
    """

    def compare(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(others):
            rows = Vectors(others)
            near = rows.angles.argmin(1) if rows.angles.shape[1] else np.zeros(len(others), int)
            by = np.lexsort((rows.angles[np.arange(len(others)), near] if rows.angles.shape[1] else near, near, rows.label))
            b = Vectors(others.iloc[by])
            in_order = np.argsort(b.id, kind="stable")
            heads = np.arange(0, len(others), TILE)
            lowest, highest = b.label[heads], b.label[np.r_[heads[1:], len(others)] - 1]
            for low in range(0, len(anchors), TOGETHER):
                some = anchors.iloc[low:low + TOGETHER]
                a = Vectors(some)
                floor, ceiling = score_bounds(a, b, heads)
                scores, known = np.zeros((len(some), len(others)), np.int64), np.zeros((len(some), len(others)), bool)

                def look(wanted: np.ndarray) -> None:
                    for t in np.flatnonzero(wanted.any(0)):
                        tile, who = slice(heads[t], heads[t] + TILE), np.flatnonzero(wanted[:, t])
                        scores[who, tile], known[who, tile] = score(a, b, who, tile), True

                same = b.label == a.label[:, None]
                if windows is None:
                    mine = (lowest <= a.label[:, None]) & (highest >= a.label[:, None])
                    best = np.zeros_like(mine)
                    best[np.arange(len(some)), np.where(mine, ceiling, -np.inf).argmax(1)] = True
                    look(best & mine)
                    same &= b.id != a.id[:, None]
                    reached = np.partition(np.where(known & same, scores, -2.0**63), -min(n, len(others)), 1)[:, -min(n, len(others))]
                    look(mine & ~best & (ceiling >= reached[:, None]))
                    asked = [(same, None)]
                else:
                    positives = some["positives"].to_list()
                    asked, wanted = [], np.zeros_like(floor, bool)
                    for i in range(max(map(len, positives))):
                        has = np.array([i < len(p) for p in positives])
                        goal = np.array([p[i]["score"] if i < len(p) else 0 for p in positives], np.int64)[:, None]
                        wanted |= has[:, None] & (100 * ceiling >= windows[0] * goal) & (100 * floor <= windows[1] * goal)
                        asked.append((has, goal))
                    look(wanted & ((lowest != a.label[:, None]) | (highest != a.label[:, None])))
                for i, (which, goal) in enumerate(asked):
                    allowed = known & same if goal is None else (
                        known & ~same & which[:, None] & (windows[0] * goal <= 100 * scores) & (100 * scores <= windows[1] * goal))
                    x, y = first(scores[:, in_order], allowed[:, in_order], n)
                    y = in_order[y]
                    found.append(pd.DataFrame({"anchor": a.id[x], "place": i, "other": b.id[y], "score": scores[x, y]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor", "place", "other", "score"]).astype("int64")

    return compare


def best_partners(anchors: DataFrame, rows: DataFrame, n: int, windows: tuple[int, int] | None = None) -> DataFrame:
    """Compare all anchors with all rows in blocks: (anchor, place, other, score, rank), rank up to ``n``.

    Blocks of anchors meet stripes of rows, so neither side has to fit into one task or be broadcast.
    """
    blocks = -(-anchors.count() // ANCHORS) or 1
    stripes = -(-rows.count() // STRIPE) or 1
    spread = lambda df, own, parts, copies, all_of: df.withColumns({
        own: F.pmod(F.xxhash64("id"), F.lit(parts)), copies: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(all_of - 1).cast("long")))})
    left = spread(anchors, "block", blocks, "stripe", stripes).groupBy("size", "block", "stripe")
    right = spread(rows, "stripe", stripes, "block", blocks).groupBy("size", "block", "stripe")
    found = left.cogroup(right).applyInPandas(comparison(n, windows), "anchor long, place int, other long, score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", embedding: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, windows: tuple[int, int] = (80, 100),
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The positives of an anchor are the ``positives`` rows of its label with the highest scores; for each of
    them come the ``negatives`` highest rows of other labels whose score is within ``windows`` percent of the
    positive's. Ties go to the smaller id. A score is the inner product of both vectors as integers.

    Rows without an id, label or vector, or with a component that is null or not finite, take no part, nor do
    vectors whose scores don't fit 64 bits. Vectors of different lengths have no score. Of rows with one id
    one counts.
    """
    rows = measured_vectors(vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(embedding).alias("embedding")))
    chosen = vectors.where(is_anchor).select(F.col(key).cast("long").alias("id")).distinct()
    anchors = stored(rows.join(chosen, "id", "left_semi"), "anchors")
    best = stored(best_partners(anchors, rows, positives), "positives")
    own = best.groupBy(F.col("anchor").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank").alias("place"), F.col("other").alias("id"), "score"))).alias("positives"))
    found = best_partners(anchors.join(own, "id"), rows, negatives, windows)
    pairs = best.select("anchor", (F.col("rank") - 1).alias("place"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
