"""Hard negatives against a comparison of all pairs, on small made-up vectors."""

import random

import pytest
from pyspark.sql import functions as F

from dermalake.llm import negatives
from tests.llm import brute

VECTORS = "vec_id long, embedding array<float>, label int"


def made_up(n, size, spread):
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, spread) for x in rng.choice(centres)], rng.randrange(4)) for i in range(n)]
    half = lambda v: [round(x * 64) / 64 for x in v]  # exact in single precision
    return [(i, half(v), y) for i, v, y in rows]


def mined(spark, rows):
    found = negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    return [tuple(r) for r in found.collect()]


@pytest.mark.parametrize("spread", [0.05, 0.5, 3])
def test_equal_to_all_pairs(spark, spread):
    rows = made_up(900, 8, spread)
    odd = [(2000, None, 1), (2010, [0.0] * 8, 1), (2020, [1.0, None] * 4, 2), (2030, [float("nan")] * 8, 1), (2040, [float("inf")] * 8, 1),
           (2050, [1.0] * 8, None), (None, [1.0] * 8, 1), (2060, [1.0, 2.0], 1), (2061, [1.0, 2.0], 2), (2062, [1.0, 1.5], 1), (2070, [], 3),
           (2080, [3e38] * 8, 1)] + [(3000 + i, rows[0][1], i % 3) for i in range(60)]
    got, rest = mined(spark, rows + odd), [r for r in rows + odd if r[0] != 2080]
    assert len(got) == len(set(got)) and set(got) == brute.hard_negatives(rest, lambda k: k % 10 == 0)


def test_long_vectors_are_scored_exactly(spark):
    rows = [(k, [x * 60_000 for x in v], y) for k, v, y in made_up(200, 8, 1)]
    assert set(mined(spark, rows)) == brute.hard_negatives(rows, lambda k: k % 10 == 0)


def test_bounds_hold_and_skip_tiles(spark):
    rng = negatives.np.random.default_rng(5)
    centres = rng.normal(size=(10, 16))
    frame = negatives.pd.DataFrame({"id": range(2560), "label": 0, "embedding": [c + v for c in centres for v in rng.normal(size=(256, 16)) / 20]})
    measured = next(negatives.measure(negatives.reference_directions(frame["embedding"]))(iter([frame])))
    all_of, heads = negatives.Vectors(measured), negatives.np.arange(0, 2560, negatives.TILE)
    floor, ceiling = negatives.score_bounds(all_of, all_of, heads)
    exact = (all_of.vector.astype(int) @ all_of.vector.T.astype(int)).reshape(2560, -1, negatives.TILE)
    assert (floor <= exact.min(2)).all() and (exact.max(2) <= ceiling).all()
    assert (ceiling < exact.max((1, 2))[:, None] * 0.8).mean() > 0.7


def test_empty_and_hopeless_tables(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, [1.0], 1), (20, [1.0], 2)]) == []


def test_rows_with_one_id_count_once(spark):
    rows = made_up(100, 4, 1)
    assert sorted(mined(spark, rows + rows)) == sorted(mined(spark, rows))
