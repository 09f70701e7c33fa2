"""Temperature scaling: one exponent per run that makes class probabilities match how often they are right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dermalake.functions.arrays import element_at0
from dermalake.functions.ranking import broadcast_checked

LEAST_PROBABILITY = 1e-7
LOWEST, HIGHEST = 0.05, 20.0  # temperatures to search; their inverses span the same range
PRECISION = 1e-9
TIE = 1e-12  # losses this close count as equal


def log_probabilities(probability: Column) -> Column:
    return F.transform(probability, lambda p: F.ln(F.greatest(p, F.lit(LEAST_PROBABILITY))))


def _loss_parts(logs: Column, label: Column, exponent: Column) -> list[Column]:
    """Mean loss of the rows at ``exponent``, and its first and second derivative."""
    top = F.array_max(logs)
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("weight", "sum", "squares")])

    def add(so_far: Column, log: Column) -> Column:
        weight, above = F.exp(exponent * (log - top)), log - top
        return F.struct((so_far["weight"] + weight).alias("weight"), (so_far["sum"] + weight * above).alias("sum"),
                        (so_far["squares"] + weight * above * above).alias("squares"))

    def parts(sums: Column) -> Column:
        true, mean = element_at0(logs, label) - top, sums["sum"] / sums["weight"]
        return F.struct((F.ln(sums["weight"]) - exponent * true).alias("loss"), (mean - true).alias("slope"),
                        (sums["squares"] / sums["weight"] - mean * mean).alias("curvature"))

    found = F.aggregate(logs, zero, add, parts)
    return [F.avg(found[c]).alias(c) for c in ("loss", "slope", "curvature")]


def _next(low: float, high: float, at: float, slope: float, curvature: float) -> tuple[float, float, float]:
    """Narrow the range that holds the lowest loss, and choose the next exponent in it by Newton's method."""
    low, high = (at, high) if slope < 0 else (low, at) if slope > 0 else (at, at)
    guess = at - slope / curvature if curvature > 0 else at
    if guess >= high:
        guess = high if high == 1 / LOWEST else (low + high) / 2
    elif guess <= low:
        guess = low if low == 1 / HIGHEST else (low + high) / 2
    return low, high, guess


def temperatures(scored: DataFrame) -> DataFrame:
    """Per run of ``scored`` (run_id, label, logs): the temperature with the lowest log loss, and the loss before and
    after.

    The loss is convex in the inverse of the temperature, so a few passes find its minimum for all runs at once;
    each pass brings one row per run to the driver. Where no temperature helps, it is 1.
    """
    spark = scored.sparkSession
    state, before, done = {}, {}, {}
    while True:
        exponents = spark.createDataFrame([(run, at) for run, (_, _, at) in state.items()], "run_id string, exponent double")
        rows = scored.join(broadcast_checked(exponents), "run_id") if state else scored.withColumn("exponent", F.lit(1.0))
        parts = _loss_parts(F.col("logs"), F.col("label"), F.col("exponent"))
        for row in rows.groupBy("run_id").agg(F.count("*").alias("n"), *parts).collect():
            run = row["run_id"]
            low, high, at = state.pop(run, (1 / HIGHEST, 1 / LOWEST, 1.0))
            before.setdefault(run, row["loss"])
            low, high, guess = _next(low, high, at, row["slope"], row["curvature"])
            if high - low <= PRECISION or abs(guess - at) <= PRECISION:
                helps = row["loss"] < before[run] - TIE
                done[run] = (run, row["n"], 1 / at if helps else 1.0, before[run], row["loss"] if helps else before[run])
            else:
                state[run] = (low, high, guess)
        if not state:
            break
    return spark.createDataFrame(
        list(done.values()), "run_id string, n_scored bigint, temperature double, loss_before double, loss_after double")


def corrected(scored: DataFrame, found: DataFrame) -> DataFrame:
    """``scored`` with ``probability`` corrected by each run's temperature, without ``logs``."""
    rows = scored.join(broadcast_checked(found.select("run_id", "temperature")), "run_id")
    powers = F.transform("logs", lambda log: F.exp((log - F.array_max("logs")) / F.col("temperature")))
    rows = rows.withColumn("probability", powers)
    total = F.aggregate("probability", F.lit(0.0), lambda a, p: a + p)
    return rows.withColumn("total", total).withColumn(
        "probability", F.transform("probability", lambda p: p / F.col("total"))).drop("logs", "temperature", "total")
