"""Add an outside folder-per-class image set to the own training images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.functions.ranking import broadcast_checked
from dermalake.operators import files as FL
from dermalake.operators.images import decode_images
from dermalake.plans import filing
from dermalake.session import scratch_path
from dermalake.sources.tables import stored


def outside_additions(objects: DataFrame, own_paths: DataFrame, classes: DataFrame, outside_root: str) -> DataFrame:
    """``path, dx, dx_label`` of the files below ``outside_root`` that are worth adding.

    Their folder has to be one of ``classes`` (``dx, dx_label``), their bytes an image, and no file of ``own_paths`` may
    hold the same bytes. Of several outside files with the same bytes the smallest path is taken. Contents are
    compared by digest; only the bytes of files that are still in question are decoded.
    """
    scanned = FL.scan_class_folders(objects.select("path"), outside_root).select("path", F.col("class_name").alias("dx"))
    outside = scanned.join(broadcast_checked(classes), "dx")
    wanted = outside.select("path", "dx", "dx_label").unionByName(own_paths.select("path"), allowMissingColumns=True)
    digests = objects.where(FL.is_candidate() | F.col("path").startswith(outside_root)).select(
        "path", F.sha2("content", 256).alias("digest"))
    files = stored(digests.join(wanted, "path"), "image_digests")
    own = files.where(F.col("dx").isNull()).select("digest")
    new = files.where(F.col("dx").isNotNull()).join(own, "digest", "left_anti")
    first = new.groupBy("digest").agg(F.min(F.struct("path", "dx", "dx_label")).alias("file")).select("file.*")
    first = broadcast_checked(first)
    contents = objects.where(F.col("path").startswith(outside_root)).select("path", "content").join(first.select("path"), "path")
    return first.join(decode_images(contents).where("ok").select("path"), "path")


def enlarged_training_set(objects: DataFrame, cleaned: DataFrame, outside_root: str) -> DataFrame:
    """The filed images in their usual split, and the outside files worth adding, all of them for training.

    The own items don't change, whether or not they can be decoded, so results stay comparable.
    """
    labelled = FL.labelled_files(FL.file_status(FL.candidate_files(objects), cleaned))
    classes = stored(cleaned.select("dx", F.col("dx_label").cast("int").alias("dx_label")).distinct(), "classes")
    own = stored(FL.split_filed_images(labelled).select("path", "dx_label", "subset"), "own_images")
    own = own.join(broadcast_checked(classes), "dx_label").withColumn("origin", F.lit("own"))
    added = outside_additions(objects, own, classes, outside_root).withColumns(
        {"origin": F.lit("outside"), "subset": F.lit("training")})
    columns = ["path", "dx", "dx_label", "origin", "subset"]
    return own.select(*columns).unionByName(added.select(*columns))


def enlarge_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of own and added training images."""
    target = scratch_path(spark, "enlarged_training_set")
    enlarged_training_set(filing.store(spark, root), filing.labels(spark, root).persist(), filing.EXTERNAL_DATASET_ROOT).write.mode(
        "overwrite").parquet(target)
    return spark.read.parquet(target)
