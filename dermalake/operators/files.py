"""Raw image files: pick candidates, attach labels from cleaned metadata, and split the filed set.

An object table has the columns ``path, size_bytes, modified_at, content`` (``content`` optional).
Only keys and sizes travel through joins and shuffles; bytes are read by the final copy step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dermalake.functions import paths
from dermalake.functions.ranking import broadcast_checked, rank_within_groups

RAW_IMAGE_PREFIX = "raw/img/"
CLEANED_IMAGE_PREFIX = "cleaned/img"
VALIDATION_FRACTION = 0.2


def list_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Every object under ``prefix`` (case-sensitive, any depth), without its bytes."""
    return objects.where(F.col("path").startswith(prefix)).select("path", "size_bytes", "modified_at")


def filter_image_files(objects: DataFrame, extensions=paths.IMAGE_EXTENSIONS) -> DataFrame:
    """Image files inside an ``/img/`` folder: no folder markers, image extension in any case."""
    keep = (
        ~F.col("path").endswith("/")
        & F.col("path").contains("/img/")
        & paths.has_extension(paths.base_name("path"), extensions)
    )
    return objects.where(keep).select("path", "size_bytes")


def is_candidate(prefix: str = RAW_IMAGE_PREFIX):
    """Image file under ``prefix``: not a folder marker, image extension in any case."""
    return (
        F.col("path").startswith(prefix)
        & ~F.col("path").endswith("/")
        & paths.has_extension(paths.base_name("path"))
    )


def candidate_files(objects: DataFrame, prefix: str = RAW_IMAGE_PREFIX) -> DataFrame:
    """Image files under ``prefix`` with their id (base name up to the first dot) and base name."""
    return objects.where(is_candidate(prefix)).select(
        "path",
        paths.file_id("path").alias("image_id"),
        paths.base_name("path").alias("base_name"),
        "size_bytes",
    )


def file_status(candidates: DataFrame, cleaned: DataFrame, prefix: str = CLEANED_IMAGE_PREFIX) -> DataFrame:
    """Every candidate with its class code, destination and status ('labelled' or 'orphan').

    A left join on exact, case-sensitive ``image_id``; the cleaned side is pruned to three columns and
    has one row per id, so each file matches at most once. Spark picks the join strategy at run time
    (adaptive execution broadcasts the cleaned side when it is small, otherwise a sort-merge join).
    """
    labels = cleaned.select("image_id", "dx", F.col("dx_label").cast("int").alias("dx_label"))
    joined = candidates.join(labels, "image_id", "left")
    return joined.select(
        "path",
        "image_id",
        "dx",
        "dx_label",
        paths.destination_path(F.col("dx_label"), F.col("base_name"), prefix).alias("destination"),
        F.when(F.col("dx_label").isNotNull(), F.lit("labelled")).otherwise(F.lit("orphan")).alias("status"),
        "base_name",
        "size_bytes",
    )


def labelled_files(status: DataFrame) -> DataFrame:
    return status.where(F.col("status") == "labelled")


def orphan_files(candidates: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Candidates whose id has no cleaned row (an anti join; ids compared case-sensitively)."""
    return candidates.join(cleaned.select("image_id"), "image_id", "left_anti").select("path", "image_id")


def outcome_counts(objects_under_prefix: DataFrame, status: DataFrame) -> DataFrame:
    """Files per status: 'labelled', 'orphan', and 'ignored' for the other objects under the prefix."""
    spark = status.sparkSession
    statuses = spark.createDataFrame([("labelled",), ("orphan",), ("ignored",)], "status string")
    per_status = status.groupBy("status").agg(F.count("*").alias("files"))
    ignored = objects_under_prefix.join(status.select("path"), "path", "left_anti").agg(
        F.lit("ignored").alias("status"), F.count("*").alias("files")
    )
    counts = per_status.unionByName(ignored)
    return statuses.join(counts, "status", "left").select(
        "status", F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files")
    )


def destination_collisions(labelled: DataFrame) -> DataFrame:
    """Destinations that two or more files map to, with the source paths in code-point order."""
    return (
        labelled.groupBy("destination")
        .agg(F.count("*").alias("n_files"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("n_files") >= 2)
    )


def destination_winners(labelled: DataFrame) -> DataFrame:
    """One source per destination: the smallest path, so a shared destination gets repeatable bytes."""
    return labelled.groupBy("destination").agg(
        F.min("path").alias("path"),
        F.first("dx_label").alias("dx_label"),
        F.first("base_name").alias("base_name"),
        F.count("*").alias("n_sources"),
    )


def class_index(labelled: DataFrame, mapping: DataFrame) -> DataFrame:
    """Class folders (decimal text of the codes) numbered in string order, as a folder loader does."""
    folders = labelled.select(F.col("dx_label").cast("string").alias("class_folder")).distinct()
    indexed = folders.withColumn("class_index", (F.row_number().over(Window.orderBy("class_folder")) - 1).cast("int"))
    names = mapping.select(F.col("dx_label").cast("string").alias("class_folder"), "dx_name")
    return indexed.join(names, "class_folder", "left")


def stratified_split(items: DataFrame, label_col: str, order_cols: list[str],
                     fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """Per class, the first ``floor(fraction * n)`` items under ``order_cols`` are 'validation'.

    The product is taken in double. ``order_cols`` must order the items of a class totally. Only classes and
    order columns are ranked, by range partitioning, so a class holding most of the items is ranked by many
    tasks. That gives each class its first training item, with which all items are compared where they are.
    """
    ranked = rank_within_groups(items.select(label_col, *order_cols), [label_col], order_cols, rank_col="_rank", size_col="_n")
    cut = F.floor(F.lit(float(fraction)) * F.col("_n").cast("double"))
    cuts = ranked.where(F.col("_rank") == cut).select(F.col(label_col).alias("_class"), F.struct(*order_cols).alias("_first"))
    joined = items.join(broadcast_checked(cuts), items[label_col].eqNullSafe(F.col("_class")), "left")
    return joined.withColumn(
        "subset", F.when(F.struct(*order_cols) < F.col("_first"), F.lit("validation")).otherwise(F.lit("training"))
    ).drop("_class", "_first")


def split_items(labelled: DataFrame) -> DataFrame:
    """The filed image set: one item per distinct destination, with its class and base name."""
    return destination_winners(labelled).select("destination", "dx_label", "base_name", "path", "n_sources")


def split_filed_images(labelled: DataFrame, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    return stratified_split(split_items(labelled), "dx_label", ["base_name", "destination"], fraction)


def split_counts(split: DataFrame, label_col: str = "dx_label") -> DataFrame:
    return split.agg(
        F.count_if(F.col("subset") == "training").alias("n_training"),
        F.count_if(F.col("subset") == "validation").alias("n_validation"),
        F.count_distinct(label_col).alias("n_classes"),
    )


def class_file_counts(mapping: DataFrame, cleaned: DataFrame, labelled: DataFrame, split: DataFrame) -> DataFrame:
    """Per class of the mapping: cleaned records, labelled files, filed items and validation items."""
    records = cleaned.groupBy(F.col("dx_label").cast("int").alias("dx_label")).agg(F.count("*").alias("records"))
    files = labelled.groupBy("dx_label").agg(F.count("*").alias("files"))
    items = split.groupBy("dx_label").agg(
        F.count("*").alias("items"), F.count_if(F.col("subset") == "validation").alias("validation")
    )
    out = mapping.select("dx_name", F.col("dx_label").cast("int").alias("dx_label"))
    for part in (records, files, items):
        out = out.join(part, "dx_label", "left")
    return out.select(
        "dx_name",
        "dx_label",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("records", "files", "items", "validation")],
    )


def scan_class_folders(objects: DataFrame, root: str, extensions=paths.LOADER_EXTENSIONS) -> DataFrame:
    """Files of a folder-per-class dataset under ``root``: the first folder below it is the class."""
    root = root.rstrip("/") + "/"
    below = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    files = objects.where(F.col("path").startswith(root)).select("path", below.alias("_rel"))
    files = files.where(F.col("_rel").contains("/") & paths.has_extension(paths.base_name("_rel"), extensions))
    files = files.select(
        "path",
        F.substring_index("_rel", "/", 1).alias("class_name"),
        F.expr("substring(_rel, instr(_rel, '/') + 1)").alias("file_name"),
    )
    classes = files.select("class_name").distinct()
    classes = classes.withColumn("class_index", (F.row_number().over(Window.orderBy("class_name")) - 1).cast("int"))
    return files.join(broadcast_checked(classes), "class_name").select("path", "class_name", "class_index", "file_name")
