"""Running confusion counts per run while prediction rows stream in.

Each ``pred_id`` counts once however often it is re-delivered (streaming de-duplication keyed by the
id, with no watermark, so rows arriving weeks late still count). Counts are kept per
``(run_id, label, predicted, vector length)``; which rows are scorable depends on each run's longest
vector, so that rule is applied when the small count table is read, and the final matrix equals the
batch computation over everything received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dermalake.functions.arrays import argmax
from dermalake.operators import evaluate as E

COUNTS_SCHEMA = "run_id string, label int, predicted int, len int, n bigint"


def running_counts(stream: DataFrame) -> DataFrame:
    rows = stream.select("pred_id", "run_id", "label", "probability").dropDuplicates(["pred_id"])
    rows = rows.where(F.col("probability").isNotNull())
    return rows.groupBy(
        "run_id", "label", argmax("probability").alias("predicted"), F.size("probability").alias("len")
    ).agg(F.count("*").alias("n"))


def start_running_confusion(stream: DataFrame, checkpoint: str, counts_path: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the counting query; each micro-batch replaces the count table (it is small)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("run_id", "label", "predicted", F.col("len").cast("int"), "n").write.mode("overwrite").parquet(counts_path)

    writer = (
        running_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def confusion_from_counts(counts: DataFrame) -> DataFrame:
    """The full K x K matrix per run from the running counts."""
    k = counts.groupBy("run_id").agg(F.max("len").alias("k"))
    valid = counts.join(k, "run_id").where((F.col("len") == F.col("k")) & (F.col("label") >= 0) & (F.col("label") < F.col("k")))
    cells = valid.groupBy("run_id", "label", "predicted").agg(F.sum("n").alias("n"), F.max("k").alias("k"))
    return E.confusion_matrix(cells)


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts_path)
