"""A store of photo features that grows with each delivery and runs the extractor once per distinct picture.

Features are kept by the SHA-256 of the file's bytes, apart from file names. Each batch writes its photos and the
features of contents not seen before to a folder of its own, and then a marker with that folder and its counts. A
batch that was stopped has no marker, so the next run does it again; earlier batches are never touched.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.functions import paths
from dermalake.operators.images import photo_vectors
from dermalake.plans.photos import ring_extractor
from dermalake.session import scratch_path
from dermalake.sources.photos import decode_contents, quick_decoding
from dermalake.sources.runs import read_text, write_text
from dermalake.sources.tables import read_table
from dermalake.streaming.tables import COMMITTED, committed_versions

PHOTOS = "path string, modified_at timestamp, month string, content_id string"
FEATURES = "content_id string, features array<float>"


def batches(spark: SparkSession, store: str) -> list[dict]:
    """Each committed batch in order: its folder, month, and how many photos were extracted and reused."""
    return [json.loads(read_text(spark, f"{store}/{COMMITTED}/{n}")) for n in committed_versions(spark, store)]


def _committed(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    folders = [f"{store}/{batch['folder']}/{part}" for batch in batches(spark, store)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def add_batch(files: DataFrame, store: str, month: str, make_extractor=ring_extractor) -> dict:
    """Commit the photos ``files`` (path, modified_at, content) as one batch; returns its marker.

    Only names and hashes are compared with the store; bytes are read again for new contents alone, one file each.
    """
    spark = files.sparkSession
    folder = f"batch-{uuid.uuid4().hex[:12]}"
    content_id = F.sha2("content", 256)
    files.select("path", "modified_at", F.lit(month).alias("month"), content_id.alias("content_id")).write.parquet(
        f"{store}/{folder}/photos")
    photos = spark.read.schema(PHOTOS).parquet(f"{store}/{folder}/photos")
    known = _committed(spark, store, "features", FEATURES).select("content_id")
    new = photos.groupBy("content_id").agg(F.min_by(F.struct("path", "modified_at"), F.struct("path", "modified_at")).alias("file"))
    new = new.join(known, "content_id", "left_anti").select("content_id", "file.*")
    pictures = files.join(new, ["path", "modified_at"]).where(content_id == F.col("content_id"))
    with quick_decoding(spark):
        vectors = photo_vectors(decode_contents(pictures.select(F.col("content_id").alias("name"), "content")), make_extractor)
        vectors.select(F.col("path").alias("content_id"), "features").write.parquet(f"{store}/{folder}/features")
    extracted = spark.read.schema(FEATURES).parquet(f"{store}/{folder}/features").count()
    marker = {"folder": folder, "month": month, "extracted": extracted, "reused": photos.count() - extracted}
    number = max(committed_versions(spark, store), default=0) + 1
    write_text(spark, f"{store}/{COMMITTED}/{number}", json.dumps(marker))
    return marker


def add_photos(files: DataFrame, store: str, make_extractor=ring_extractor) -> list[dict]:
    """Bring the store up to date with ``files``, one batch for each month (UTC) of ``modified_at``, oldest first.

    Files that the store has with the same path and time are left out before their bytes are read, so a rerun
    extracts nothing, and late files of an earlier month are still taken.
    """
    spark = files.sparkSession
    photos = files.where(paths.has_extension(paths.base_name("path")))
    known = _committed(spark, store, "photos", PHOTOS).select("path", "modified_at")
    keys = photos.select("path", "modified_at").join(known, ["path", "modified_at"], "left_anti")
    months = sorted(r["m"] for r in keys.select(F.trunc("modified_at", "month").alias("m")).distinct().collect())
    done = []
    for first in months:
        after = (first + dt.timedelta(days=31)).replace(day=1)
        begin, end = (F.lit(day).cast("timestamp") for day in (first, after))
        of_month = photos.where((F.col("modified_at") >= begin) & (F.col("modified_at") < end))
        done.append(add_batch(of_month.join(known, ["path", "modified_at"], "left_anti"), store, f"{first:%Y-%m}", make_extractor))
    return done


def stored_features(spark: SparkSession, store: str) -> DataFrame:
    """One row per photo that could be decoded: its newest content, that content's first month and its features."""
    photos = _committed(spark, store, "photos", PHOTOS)
    first = photos.groupBy("content_id").agg(F.min("month").alias("first_month"))
    newest = photos.groupBy("path").agg(F.max_by("content_id", F.struct("modified_at", "content_id")).alias("content_id"))
    vectors = _committed(spark, store, "features", FEATURES).where("features is not null")
    return newest.join(first.join(vectors, "content_id"), "content_id").select("path", "content_id", "first_month", "features")


def photo_feature_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Take in all photo deliveries month by month and return every photo with its features."""
    store = scratch_path(spark, "photo_features")
    add_photos(read_table(spark, root, "photo_files"), store)
    return stored_features(spark, store)
