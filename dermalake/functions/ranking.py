"""Exact order statistics that do not put a whole group into one task.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task, so a class holding a third
of all rows would be ranked by a single core. Here rows are range-partitioned on ``(group, order)``
instead: Spark samples split points, a hot group spreads over many partitions, each partition is sorted
locally, and a small table of per-partition segment counts gives every row its global offset.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermalake.session import shared_dir, shuffle_partitions

# Largest helper table joined by broadcast. Segment and histogram tables are checked against it
# before a broadcast; above it the join is left to a shuffle.
BROADCAST_ROW_LIMIT = 200_000

_POSITION_BITS = 33  # monotonically_increasing_id: partition id in the upper 31 bits, position below


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it; a larger table is returned as is (shuffle join)."""
    df = df.persist()
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    rank_col: str = "rank",
    size_col: str | None = "group_size",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row inside its group under ``order_cols``, and the group size.

    ``order_cols`` together with ``group_cols`` must order rows totally (include a unique column), so
    positions are repeatable after a retry. The range-partitioned, sorted rows are checkpointed to the
    shared folder so both passes (segment counts and the final join) see the same partition layout.
    """
    spark = df.sparkSession
    shared_dir(spark)  # the checkpoint below goes to the cluster's shared folder
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    # Without an explicit count, adaptive execution may merge neighbouring range partitions; merged
    # partitions still hold contiguous key ranges, which is all the offsets below rely on.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ordered = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    mask = (1 << _POSITION_BITS) - 1
    ordered = ordered.withColumns(
        {"_pid": F.shiftright("_mid", _POSITION_BITS), "_pos": F.col("_mid").bitwiseAND(F.lit(mask))}
    )
    # Each partition holds a contiguous key range, so there are at most (partitions + groups) segments.
    segments = ordered.groupBy("_pid", *group_cols).agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    by_group = Window.partitionBy(*group_cols)
    segments = segments.withColumns(
        {
            "_offset": F.coalesce(
                F.sum("_n").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "_total": F.sum("_n").over(by_group),
        }
    ).select("_pid", *group_cols, "_first", "_offset", "_total")
    # Null groups are groups like others.
    segments = segments.withColumnsRenamed({c: f"_of_{c}" for c in ["_pid", *group_cols]})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in ["_pid", *group_cols]])
    joined = ordered.join(broadcast_checked(segments), same).drop(*[f"_of_{c}" for c in ["_pid", *group_cols]])
    out = joined.withColumn(rank_col, (F.col("_pos") - F.col("_first") + F.col("_offset")).cast("long"))
    if size_col:
        out = out.withColumn(size_col, F.col("_total").cast("long"))
    return out.drop("_mid", "_pid", "_pos", "_first", "_offset", "_total")


def lower_median(df: DataFrame, column: str):
    """Exact lower median of a numeric column, skipping null and NaN; ``None`` when nothing qualifies.

    The result is the smallest value v such that at least half of the values are at most v, so it is a
    value from the data, never an interpolation. Values are first reduced to a (value, count) histogram
    with a map-side combined aggregate; only the histogram is ordered.
    """
    value = F.col(column).cast("double")
    hist = (
        df.select(value.alias("v"))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("v")
        .agg(F.count("*").alias("n"))
    )
    return histogram_median(hist)


def histogram_median(hist: DataFrame):
    """Exact lower median of values ``v`` that occur ``n`` times each; ``None`` without values."""
    # Range-partition the histogram, total each partition (one number per partition reaches the driver),
    # and order only the partition that holds the middle rank.
    shared_dir(hist.sparkSession)
    parts = (
        hist.repartitionByRange(shuffle_partitions(hist.sparkSession), "v")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = parts.groupBy("_pid").agg(F.sum("n").alias("s")).orderBy("_pid").collect()
    if not totals:
        return None
    total = sum(r["s"] for r in totals)
    before, target_pid = 0, totals[-1]["_pid"]
    for r in totals:
        if (before + r["s"]) * 2 >= total:
            target_pid = r["_pid"]
            break
        before += r["s"]
    running = parts.where(F.col("_pid") == target_pid).withColumn(
        "cum", F.lit(before) + F.sum("n").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    )
    row = running.where(F.col("cum") * 2 >= F.lit(total)).agg(F.min("v").alias("m")).first()
    return None if row is None else row["m"]
