"""Remove every trace of lesions whose patients have withdrawn consent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dermalake.functions import paths
from dermalake.functions.ranking import broadcast_checked
from dermalake.sources.tables import stored, table_path

# The receipt's column for the rows of each table that hold something of an image.
RECEIPT_COLUMNS = {"store_objects": "store_files", "photo_files": "photos", "image_features": "feature_rows",
                   "predictions": "prediction_rows"}


def image_key(image_id: str | Column) -> Column:
    """An image id without white space at its ends and in lower case, as ids are compared here."""
    return F.lower(F.regexp_replace(image_id, r"(?U)^\s+|\s+$", ""))


def row_key(table: DataFrame) -> Column:
    """The key of a row's image: from ``image_id``, or from the file name up to its first dot, without leading
    underscores."""
    if "image_id" in table.columns:
        return image_key(table["image_id"])
    return image_key(F.regexp_replace(paths.file_id(table["path"]), "^_+", ""))


def withdraw(tables: dict[str, DataFrame], lesions: DataFrame, out_root: str) -> DataFrame:
    """Write each of ``tables`` anew below ``out_root``, without the rows of ``lesions`` (``lesion_id``), and a receipt
    for each lesion, which is returned.

    ``tables`` are ``lesion_meta`` and those of ``RECEIPT_COLUMNS``. A lesion's images are those of all its metadata
    lines, also of lines that cleaning would drop; null, empty and blank ids are no image. Metadata lines go if they
    name the lesion or one of its images, rows of the other tables if they belong to such an image. A row that belongs
    to several of the lesions counts for each. All other rows stay unchanged, repeats included. Only ids are joined
    for the counts; the receipts are written last, so they exist only if everything else is done.
    Tables that are there already are never written over.
    """
    root, lines = out_root.rstrip("/"), tables["lesion_meta"]
    lesions = stored(lesions.select("lesion_id").where(F.col("lesion_id").isNotNull()).distinct(), "withdrawn_lesions")
    named = lines.join(broadcast_checked(lesions), "lesion_id")
    images = named.select("lesion_id", row_key(lines).alias("key")).where(F.col("key") != "").distinct()
    images = broadcast_checked(stored(images, "withdrawn_images").withColumnRenamed("lesion_id", "lesion"))
    keys = broadcast_checked(images.select("key").distinct())

    def count(rows: DataFrame, lesion: str, what: str) -> DataFrame:
        return rows.groupBy(F.col(lesion).alias("lesion_id")).agg(F.count("*").alias("n")).withColumn("what", F.lit(what))

    by_image = lines.join(images, row_key(lines) == F.col("key")).where(~F.col("lesion_id").eqNullSafe(F.col("lesion")))
    counts = [count(images, "lesion", "n_images"), count(named, "lesion_id", "meta_lines"), count(by_image, "lesion", "meta_lines")]
    for name, column in RECEIPT_COLUMNS.items():
        counts.append(count(tables[name].join(images, row_key(tables[name]) == F.col("key")), "lesion", column))
    columns = ["n_images", "meta_lines", *RECEIPT_COLUMNS.values()]
    found = reduce(DataFrame.unionByName, counts).groupBy("lesion_id").pivot("what", columns).agg(F.sum("n"))
    receipts = stored(lesions.join(found, "lesion_id", "left").fillna(0, columns), "withdrawal_receipts")

    for name in ["lesion_meta", *RECEIPT_COLUMNS]:
        kept = tables[name].join(keys, row_key(tables[name]) == F.col("key"), "left_anti")
        if name == "lesion_meta":
            kept = kept.join(broadcast_checked(lesions), "lesion_id", "left_anti").select(*lines.columns)
        kept.write.parquet(table_path(root, name))
    receipts.write.parquet(f"{root}/receipts")
    return receipts.sparkSession.read.parquet(f"{root}/receipts")
