"""File new raw image objects into class folders as they land, against fixed cleaned metadata.

Each micro-batch labels its candidates (a stream-static join with the cleaned table), appends their
status rows, and copies labelled files. A destination keeps the bytes of its smallest source path
seen so far, so the final folder equals one batch run whatever the arrival order; copies are atomic
and skip objects that already hold the right bytes, so replayed batches write nothing twice. Files that could
not be copied wait, with their bytes, for the next batch and are tried again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dermalake.operators import files as FL
from dermalake.sources import objects as OBJ
from dermalake.streaming import tables as V

WINNERS_SCHEMA = "destination string, path string"
PENDING_SCHEMA = "destination string, path string, content binary"


def start_label_stream(stream: DataFrame, cleaned: DataFrame, checkpoint: str, store_root: str, state_root: str,
                       available_now: bool = True) -> StreamingQuery:
    spark = stream.sparkSession
    OBJ.check_address(store_root)
    labels = cleaned.select("image_id", "dx", "dx_label").persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        status = FL.file_status(FL.candidate_files(batch), labels)
        status.select("path", "image_id", "dx_label", "destination", "status").write.mode("overwrite").parquet(
            f"{state_root}/status/batch={batch_id:012d}"
        )
        winners_root = f"{state_root}/winners"
        before = V.read_latest(spark, winners_root, WINNERS_SCHEMA, before=batch_id)
        new = FL.labelled_files(status).select("destination", "path")
        merged = before.unionByName(new).groupBy("destination").agg(F.min("path").alias("path"))
        changed = merged.join(before, ["destination", "path"], "left_anti")
        waiting = V.read_latest(spark, f"{state_root}/pending", PENDING_SCHEMA, before=batch_id)
        payload = changed.join(batch.select("path", "content"), "path").select(*waiting.columns).unionByName(
            waiting.join(changed, "destination", "left_anti"))
        results, staging = OBJ.store_objects(payload, store_root, key_col="destination", content_col="content")
        copies = f"{state_root}/copies/batch={batch_id:012d}"
        try:
            results.write.mode("overwrite").parquet(copies)
        finally:
            OBJ.finish_store(staging)
        failed = spark.read.parquet(copies).where(~F.col("written")).select(F.col("key").alias("destination"))
        V.commit_version(payload.join(failed, "destination", "left_semi"), f"{state_root}/pending", batch_id)
        V.commit_version(merged, winners_root, batch_id)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_status(spark: SparkSession, state_root: str) -> DataFrame:
    """Every candidate once (a replayed batch rewrites its own folder)."""
    rows = spark.read.parquet(f"{state_root}/status")
    return rows.drop("batch").dropDuplicates(["path"])
