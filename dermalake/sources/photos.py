"""Folders of ordinary photos, read as pixels.

Spark's image source decodes the files. It leaves out empty files and names starting with '_' or '.', and
its JPEG decoder may fill up a broken-off photo with grey, so every file is listed and looked at first.
Folders lie on a filesystem that every executor mounts at the same path.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.functions import paths
from dermalake.operators.images import DECODED_SCHEMA, rgb_images, small_batches
from dermalake.session import local_path, scratch_path
from dermalake.sources.tables import stored

JPEG_START, JPEG_SCAN, JPEG_END = b"\xff\xd8", b"\xff\xda", b"\xff\xd9"
TAIL_BYTES = 4096
# Matches the image extensions in upper and lower case.
PHOTO_GLOB = "*{%s}" % ",".join(
    "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in ext) for ext in paths.IMAGE_EXTENSIONS)


# For reading many small photos: Spark's image source makes a converter for each file, which takes far longer to
# compile than to interpret, and by default a task reads no more than 32 files.
QUICK_DECODING = {"spark.sql.codegen.factoryMode": "NO_CODEGEN", "spark.sql.files.openCostInBytes": str(64 * 1024)}


@contextmanager
def quick_decoding(spark: SparkSession) -> Iterator[None]:
    """Photos that are read and stored inside this block are decoded several times faster."""
    before = {key: spark.conf.get(key, None) for key in QUICK_DECODING}
    for key, value in QUICK_DECODING.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` (below ``root``) of every file at any depth, empty and hidden ones too.

    Each level of folders is listed by the cluster's tasks, so no single machine holds all names.
    """
    base = local_path(root)

    def entries(batches):
        for pdf in batches:
            for folder in pdf["path"]:
                with os.scandir(os.path.join(base, folder)) as found:
                    rows = [(os.path.join(folder, e.name), e.is_dir()) for e in found]
                yield pd.DataFrame(rows, columns=["path", "is_folder"]).astype({"path": "object", "is_folder": "bool"})

    tasks = spark.sparkContext.defaultParallelism
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        level = stored(folders.repartition(tasks).mapInPandas(entries, "path string, is_folder boolean"), "files")
        levels.append(level.where("NOT is_folder").select("path"))
        folders = level.where("is_folder").select("path")
    return reduce(DataFrame.union, levels)


def is_whole(path: str) -> bool:
    """False for an empty file and for a JPEG whose last scan has no end mark; other formats pass."""
    size = os.path.getsize(path)
    with open(path, "rb") as fh:
        if fh.read(2) != JPEG_START:
            return size > 0
        for span in (TAIL_BYTES, size):
            fh.seek(max(size - span, 0))
            tail = fh.read()
            if JPEG_END in tail:
                return tail.rfind(JPEG_END) > tail.rfind(JPEG_SCAN)
    return False


def _skipped_by_spark(path: str) -> bool:
    return any(part[0] == "." or (part[0] == "_" and "=" not in part) for part in path.split("/"))


def _copy(source: str, target: str) -> None:
    folder = os.path.dirname(target)
    os.makedirs(folder, exist_ok=True)
    unfinished = os.path.join(folder, f".{uuid.uuid4().hex}")
    with open(source, "rb") as src, open(unfinished, "wb") as out:
        out.write(src.read())
    os.replace(unfinished, target)


def _check_photos(photos: DataFrame, root: str, visible: str) -> DataFrame:
    """``path, whole`` of each photo; whole ones that Spark would skip are copied below ``visible``, with an
    'x' before each part of their path."""
    base, copies = local_path(root), local_path(visible)

    def check(batches):
        for pdf in batches:
            whole = [is_whole(os.path.join(base, p)) for p in pdf["path"]]
            for path, ok in zip(pdf["path"], whole):
                if ok and _skipped_by_spark(path):
                    _copy(os.path.join(base, path), os.path.join(copies, *("x" + part for part in path.split("/"))))
            yield pdf.assign(whole=whole)

    os.makedirs(copies, exist_ok=True)
    spread = photos.repartition(photos.sparkSession.sparkContext.defaultParallelism)
    return stored(spread.mapInPandas(check, "path string, whole boolean"), "photo-check")


def _below(path: Column, root: str) -> Column:
    marker = local_path(root).rstrip("/") + "/"
    return path.substr(F.instr(path, marker) + F.lit(len(marker)), F.length(path))


def _pixels(spark: SparkSession, root: str) -> DataFrame:
    images = spark.read.format("image").option("recursiveFileLookup", True).option("pathGlobFilter", PHOTO_GLOB).load(root)
    path = _below(paths.decoded_path(F.col("_metadata.file_path")), root)
    return images.select(path.alias("path"), "image.height", "image.width", "image.nChannels", "image.data")


def _with_broken(decoded: DataFrame, broken: DataFrame) -> DataFrame:
    """``decoded``, and each path of ``broken`` as a file without pixels."""
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (part.split() for part in DECODED_SCHEMA.split(", ")[2:])]
    return decoded.union(broken.select("path", F.lit(False).alias("ok"), *nothing))


def read_photo_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every photo below ``root`` as RGB pixels: ``path, ok, height, width, n_channels, data``.

    Empty, broken-off and undecodable files have ``ok`` false and no pixels. Only the paths of broken files
    are joined to the pixels; Spark broadcasts them unless there are very many.
    """
    visible = scratch_path(spark, "photos")
    photos = list_files(spark, root).where(paths.has_extension(paths.base_name("path")))
    broken = _check_photos(photos, root, visible).where("NOT whole").select("path")
    copied = _pixels(spark, visible).withColumn("path", F.regexp_replace("path", "(^|/)x", "$1"))
    return _with_broken(rgb_images(_pixels(spark, root).union(copied).join(broken, "path", "left_anti")), broken)


def decode_contents(files: DataFrame) -> DataFrame:
    """Pixels of photos given as ``name`` (fit for a file name) and ``content``, in the form of ``read_photo_folder``
    with the name as ``path``.

    Each photo is written to the cluster's shared folder once, as Spark's image source reads files only.
    """
    spark = files.sparkSession
    folder = scratch_path(spark, "contents")
    base = local_path(folder)

    def write(batches):
        for pdf in batches:
            whole = []
            for name, content in zip(pdf["name"], pdf["content"]):
                target = os.path.join(base, f"{name}.jpg")
                unfinished = os.path.join(base, f".{uuid.uuid4().hex}")
                with open(unfinished, "wb") as out:
                    out.write(content)
                whole.append(is_whole(unfinished))
                if whole[-1]:
                    os.replace(unfinished, target)
            yield pd.DataFrame({"path": pdf["name"], "whole": whole})

    os.makedirs(base, exist_ok=True)
    small_batches(files)
    written = stored(files.select("name", "content").mapInPandas(write, "path string, whole boolean"), "contents-check")
    decoded = rgb_images(_pixels(spark, folder).withColumn("path", F.regexp_replace("path", "[.]jpg$", "")))
    return _with_broken(decoded, written.where("NOT whole").select("path").distinct())
