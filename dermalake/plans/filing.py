"""Image filing: label raw image files from cleaned metadata, copy them into class folders, split them.

DuckDB SQL computing the same rows sits beside the queries with fixed answers as ``*_SQL`` constants.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.functions import paths
from dermalake.functions.ranking import broadcast_checked
from dermalake.operators import clean as C
from dermalake.operators import files as FL
from dermalake.operators import upload as U
from dermalake.operators.images import spread
from dermalake.plans.cleaning import CLEANED_METADATA_SQL
from dermalake.session import scratch_path, shared_dir
from dermalake.sources import objects as OBJ
from dermalake.sources.tables import read_table

EXTERNAL_DATASET_ROOT = "external/derm_set_b/"
LOG = logging.getLogger("dermalake.filing")


def store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_objects")


def labels(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table's ``(image_id, dx, dx_label)``: all that filing needs from it."""
    return C.class_labels(read_table(spark, root, "lesion_meta"))


def filing_status(spark: SparkSession, root: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Every raw image candidate with its class code, destination and status."""
    cleaned = cleaned if cleaned is not None else labels(spark, root)
    return FL.file_status(FL.candidate_files(store(spark, root)), cleaned)


@dataclass
class OrganizeResult:
    status: DataFrame      # one row per candidate
    copies: DataFrame      # one row per destination written
    strays: DataFrame      # objects in the class folders that are no file's destination
    processed: int         # labelled files
    skipped: int           # orphan files
    failed: int            # destinations that could not be written


def organize_images(objects: DataFrame, cleaned: DataFrame, store_root: str, report_root: str,
                    raw_root: str | None = None) -> OrganizeResult:
    """File every labelled raw image under ``cleaned/img/<code>/<base name>`` of ``store_root``.

    Keys and labels are joined without bytes; one source per destination is chosen (the smallest
    path). With ``raw_root`` (the raw zone as a folder every executor mounts) each copy task reads its
    source by key, so bytes never cross a shuffle; otherwise the winners' bytes are taken from the
    ``content`` column of ``objects`` with a key join (the key list is broadcast when its size allows).
    Writes are atomic and skip objects that already hold the right bytes, so the job can be rerun
    after a stop; raw objects are only read. Both roots may be folders or object-store addresses; one of an
    unknown kind is refused before any work.

    Nothing is deleted: what else lies in the class folders is listed in ``report_root``/strays, for the owner
    of the store to remove.
    """
    for address in (store_root, raw_root or store_root):
        OBJ.check_address(address)
    status = FL.file_status(FL.candidate_files(objects), cleaned)
    status.write.mode("overwrite").parquet(f"{report_root}/status")
    status = objects.sparkSession.read.parquet(f"{report_root}/status")
    winners = FL.destination_winners(FL.labelled_files(status)).select("path", "destination", "n_sources")
    if raw_root is not None:
        base = raw_root.rstrip("/") + "/"
        cores = objects.sparkSession.sparkContext.defaultParallelism
        sources = winners.withColumn("source", F.concat(F.lit(base), F.col("path"))).repartition(cores)
        results, staging = OBJ.store_objects(sources, store_root, key_col="destination", content_col=None,
                                             source_col="source")
    else:
        payload = spread(objects.where(FL.is_candidate()).select("path", "content").join(broadcast_checked(winners), "path"))
        results, staging = OBJ.store_objects(payload, store_root, key_col="destination", content_col="content")
    try:
        results.write.mode("overwrite").parquet(f"{report_root}/copies")
    finally:
        OBJ.finish_store(staging)
    copies = objects.sparkSession.read.parquet(f"{report_root}/copies")
    listed = OBJ.list_store(objects.sparkSession, store_root, FL.CLEANED_IMAGE_PREFIX)
    strays = listed.join(copies.select("key"), "key", "left_anti")
    strays.write.mode("overwrite").parquet(f"{report_root}/strays")
    strays = objects.sparkSession.read.parquet(f"{report_root}/strays")
    if n_strays := strays.count():
        LOG.warning("filing: %d stray object(s) in the class folders, see %s/strays", n_strays, report_root)
    counts = status.groupBy("status").count().collect()
    by_status = {r["status"]: r["count"] for r in counts}
    failed = copies.where(~F.col("written")).count()
    LOG.info("filing: %d processed (labelled), %d skipped (orphan), %d destinations failed",
             by_status.get("labelled", 0), by_status.get("orphan", 0), failed)
    return OrganizeResult(status, copies, strays, by_status.get("labelled", 0), by_status.get("orphan", 0), failed)


def organize_images_job(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "organize_images_job")
    result = organize_images(store(spark, root), labels(spark, root), f"{work}/store", f"{work}/reports")
    return result.status.select("path", "image_id", "dx_label", "destination", "status")


def resume_report(result: OrganizeResult) -> DataFrame:
    """Per destination after a (re)run: how many files map to it and the stored length."""
    n_sources = FL.labelled_files(result.status).groupBy("destination").agg(F.count("*").alias("n_sources"))
    stored = result.copies.select(F.col("key").alias("destination"), "size_bytes")
    return n_sources.join(stored, "destination", "left")


def store_labelled_table(labelled: DataFrame, contents: DataFrame, target: str) -> DataFrame:
    """Store labelled images as rows of a table partitioned by class code; one status row per file.

    Each destination gets one row, with the bytes of its smallest source path; its other sources count as
    written with it. The table write is one Spark job with a commit protocol (task retries and speculation
    never leave duplicate rows); a destination without content is reported as not written.
    """
    winners = FL.destination_winners(labelled).select("path", "destination", "dx_label")
    rows = contents.select("path", "content").where(F.col("content").isNotNull()).join(winners, "path")
    rows.write.mode("overwrite").partitionBy("dx_label").parquet(target)
    stored = rows.sparkSession.read.parquet(target).select("destination", F.lit(True).alias("stored"))
    written = F.coalesce("stored", F.lit(False))
    return labelled.join(stored, "destination", "left").select(
        "path", "destination", written.alias("written"), F.when(written, F.col("size_bytes")).alias("size_bytes"))


def write_labelled_files(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled image stored in a table by class, with one status row per file."""
    labelled = FL.labelled_files(filing_status(spark, root))
    return store_labelled_table(labelled, store(spark, root), scratch_path(spark, "labelled_images"))


def raw_purge_check(spark: SparkSession, root: str) -> DataFrame:
    """Which raw objects may be deleted: those whose own bytes are kept at their destination.

    A shared destination holds the bytes of its smallest source path. Contents are read once and compared
    by their SHA-256 digest; only digests take part in the joins. Nothing is deleted.
    """
    shared_dir(spark)
    raw = store(spark, root).where(F.col("path").startswith("raw/"))
    candidate = F.coalesce(FL.is_candidate(), F.lit(False))
    files = raw.where(candidate).select(
        "path", "size_bytes", paths.file_id("path").alias("image_id"), F.sha2("content", 256).alias("digest"))
    code = F.col("dx_label").cast("int")
    filed = files.join(labels(spark, root), "image_id", "left").select(
        "path", "size_bytes", "digest",
        F.when(code.isNotNull(), paths.destination_path(code, paths.base_name("path"))).alias("destination"),
    ).checkpoint()
    labelled = filed.where(F.col("destination").isNotNull())
    held = labelled.groupBy("destination").agg(F.min_by("digest", "path").alias("held"))
    same = F.col("digest").eqNullSafe(F.col("held"))
    checked = labelled.join(held, "destination").select(
        "path", "size_bytes", "destination", F.when(same, "kept").otherwise("overwritten").alias("verdict"))
    nowhere = F.lit(None).cast("string").alias("destination")
    orphans = filed.where(F.col("destination").isNull()).select("path", "size_bytes", nowhere, F.lit("orphan").alias("verdict"))
    others = raw.where(~candidate).select(
        "path", "size_bytes", nowhere, F.when(F.col("path").endswith("/"), "folder").otherwise("not_filed").alias("verdict"))
    return checked.unionByName(orphans).unionByName(others)


def lesion_safe_split(items: DataFrame) -> DataFrame:
    """Add ``subset`` to filed images (``lesion``, ``dx_label``) so that no lesion is in both subsets.

    A lesion belongs to the class that most of its images carry (ties: the lower code). Per class, the first
    fifth of the lesions by name is validation, with all their images.
    """
    votes = items.groupBy("lesion", "dx_label").agg(F.count("*").alias("n"))
    lesions = votes.groupBy("lesion").agg(F.max_by("dx_label", F.struct("n", -F.col("dx_label"))).alias("class"))
    subsets = FL.stratified_split(lesions, "class", ["lesion"]).select("lesion", "subset")
    return items.join(subsets, "lesion")


def lesion_safe_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the table of filed images, split so that validation holds no lesion seen in training."""
    known = C.class_labels(read_table(spark, root, "lesion_meta"), extra=("lesion_id",))
    files = FL.candidate_files(store(spark, root)).join(known, "image_id")
    code = F.col("dx_label").cast("int")
    # All sources of a destination share its file name, hence its metadata.
    items = files.select(
        paths.destination_path(code, F.col("base_name")).alias("destination"), "image_id",
        F.coalesce("lesion_id", "image_id").alias("lesion"), "dx", code.alias("dx_label"),
    ).distinct()
    target = scratch_path(spark, "lesion_safe_training_set")
    lesion_safe_split(items).select("destination", "image_id", "lesion", "dx", "dx_label", "subset").write.mode(
        "overwrite").parquet(target)
    return spark.read.parquet(target)


def list_raw_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under the raw image prefix (markers and hidden names too), without bytes."""
    return FL.list_objects(store(spark, root), FL.RAW_IMAGE_PREFIX)


def filter_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Image files inside an '/img/' folder: no markers, image extension in any case."""
    return FL.filter_image_files(store(spark, root))


def file_id(spark: SparkSession, root: str) -> DataFrame:
    """Every object key with the id derived from its file name."""
    return store(spark, root).select("path", paths.file_id("path").alias("file_id"))


def label_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw image files whose id has a cleaned row, with class name, code and destination."""
    return FL.labelled_files(filing_status(spark, root)).select("path", "image_id", "dx", "dx_label", "destination")


def orphan_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw image files whose id has no cleaned row."""
    return FL.orphan_files(FL.candidate_files(store(spark, root)), labels(spark, root))


def file_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files per outcome under the raw image prefix: 'labelled', 'orphan' and 'ignored'."""
    under = FL.list_objects(store(spark, root), FL.RAW_IMAGE_PREFIX)
    return FL.outcome_counts(under, filing_status(spark, root))


def destination_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Class-folder destinations that several source files map to."""
    return FL.destination_collisions(FL.labelled_files(filing_status(spark, root)))


def class_index(spark: SparkSession, root: str) -> DataFrame:
    """Class folders numbered in string order, with the class name each holds."""
    lab = labels(spark, root).persist()
    labelled = FL.labelled_files(FL.file_status(FL.candidate_files(store(spark, root)), lab))
    mapping = lab.groupBy(F.col("dx").alias("dx_name")).agg(F.first(F.col("dx_label").cast("long")).alias("dx_label"))
    return FL.class_index(labelled, mapping)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """The filed images split per class: the first fifth by file name is validation."""
    split = FL.split_filed_images(FL.labelled_files(filing_status(spark, root)))
    return split.select("destination", "dx_label", "subset")


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Training size, validation size and class count of the split."""
    return FL.split_counts(FL.split_filed_images(FL.labelled_files(filing_status(spark, root))))


def class_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per class: cleaned records, labelled files, filed items and validation items."""
    lab = labels(spark, root).persist()
    labelled = FL.labelled_files(FL.file_status(FL.candidate_files(store(spark, root)), lab)).persist()
    split = FL.split_filed_images(labelled)
    mapping = lab.groupBy(F.col("dx").alias("dx_name")).agg(F.first(F.col("dx_label").cast("long")).alias("dx_label"))
    return FL.class_file_counts(mapping, lab, labelled, split)


def scan_class_folders(spark: SparkSession, root: str) -> DataFrame:
    """Files of an outside folder-per-class dataset with their class and class index."""
    return FL.scan_class_folders(store(spark, root), EXTERNAL_DATASET_ROOT)


def upload_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Per local file: the raw-zone key it is uploaded to and whether that key collides."""
    listing = read_table(spark, root, "upload_listing")
    return U.upload_manifest(listing).select("folder", "rel_path", "dest_key", "collides")


# ---------------------------------------------------------------------------------------------
# Cross-check SQL (DuckDB)

_CANDIDATES_SQL = """
SELECT path, split_part(base, '.', 1) AS image_id, base, size_bytes FROM (
  SELECT path, size_bytes, string_split(path, '/')[-1] AS base FROM store_objects)
WHERE starts_with(path, 'raw/img/') AND NOT ends_with(path, '/')
  AND (ends_with(lower(base), '.jpg') OR ends_with(lower(base), '.jpeg')
       OR ends_with(lower(base), '.png') OR ends_with(lower(base), '.bmp'))
"""

FILING_STATUS_SQL = f"""
WITH cleaned AS ({CLEANED_METADATA_SQL}), cand AS ({_CANDIDATES_SQL})
SELECT c.path, c.image_id, m.dx, CAST(m.dx_label AS INTEGER) AS dx_label, c.base,
       CASE WHEN m.dx_label IS NULL THEN NULL
            ELSE 'cleaned/img/' || CAST(CAST(m.dx_label AS INTEGER) AS VARCHAR) || '/' || c.base END AS destination,
       CASE WHEN m.dx_label IS NULL THEN 'orphan' ELSE 'labelled' END AS status
FROM cand c LEFT JOIN cleaned m USING (image_id)
"""

ORGANIZED_FILES_SQL = f"SELECT path, image_id, dx_label, destination, status FROM ({FILING_STATUS_SQL})"

LABELLED_FILES_SQL = f"""
SELECT path, image_id, dx, dx_label, destination FROM ({FILING_STATUS_SQL}) WHERE status = 'labelled'
"""

ORPHAN_FILES_SQL = f"SELECT path, image_id FROM ({FILING_STATUS_SQL}) WHERE status = 'orphan'"

RAW_OBJECTS_SQL = "SELECT path, size_bytes, modified_at FROM store_objects WHERE starts_with(path, 'raw/img/')"

IMAGE_FILES_SQL = """
SELECT path, size_bytes FROM store_objects
WHERE NOT ends_with(path, '/') AND contains(path, '/img/')
  AND (ends_with(lower(string_split(path, '/')[-1]), '.jpg') OR ends_with(lower(string_split(path, '/')[-1]), '.jpeg')
       OR ends_with(lower(string_split(path, '/')[-1]), '.png') OR ends_with(lower(string_split(path, '/')[-1]), '.bmp'))
"""

FILE_IDS_SQL = "SELECT path, split_part(string_split(path, '/')[-1], '.', 1) AS file_id FROM store_objects"

FILE_OUTCOME_COUNTS_SQL = f"""
WITH s AS ({FILING_STATUS_SQL}),
under AS (SELECT path FROM store_objects WHERE starts_with(path, 'raw/img/')),
counts AS (
  SELECT status, count(*) AS files FROM s GROUP BY status
  UNION ALL SELECT 'ignored', count(*) FROM under WHERE path NOT IN (SELECT path FROM s))
SELECT k.status, CAST(coalesce(sum(c.files), 0) AS BIGINT) AS files
FROM (VALUES ('labelled'), ('orphan'), ('ignored')) k(status) LEFT JOIN counts c USING (status)
GROUP BY k.status
"""

DESTINATION_COLLISIONS_SQL = f"""
SELECT destination, count(*) AS n_files, list_sort(list(path)) AS paths
FROM ({FILING_STATUS_SQL}) WHERE status = 'labelled' GROUP BY destination HAVING count(*) >= 2
"""

CLASS_INDEX_SQL = f"""
WITH folders AS (SELECT DISTINCT CAST(dx_label AS VARCHAR) AS class_folder, dx AS dx_name
                 FROM ({FILING_STATUS_SQL}) WHERE status = 'labelled')
SELECT class_folder, CAST(row_number() OVER (ORDER BY class_folder) - 1 AS INTEGER) AS class_index, dx_name FROM folders
"""

SPLIT_SQL = f"""
WITH items AS (SELECT destination, min(dx_label) AS dx_label, min(base) AS base
               FROM ({FILING_STATUS_SQL}) WHERE status = 'labelled' GROUP BY destination)
SELECT destination, dx_label,
       CASE WHEN row_number() OVER (PARTITION BY dx_label ORDER BY base, destination) - 1
                 < floor(CAST(0.2 AS DOUBLE) * count(*) OVER (PARTITION BY dx_label))
            THEN 'validation' ELSE 'training' END AS subset
FROM items
"""

SPLIT_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE subset = 'training') AS n_training,
       count(*) FILTER (WHERE subset = 'validation') AS n_validation,
       count(DISTINCT dx_label) AS n_classes
FROM ({SPLIT_SQL})
"""

CLASS_FILE_COUNTS_SQL = f"""
WITH cleaned AS ({CLEANED_METADATA_SQL}),
mapping AS (SELECT DISTINCT dx AS dx_name, CAST(dx_label AS INTEGER) AS dx_label FROM cleaned),
records AS (SELECT CAST(dx_label AS INTEGER) AS dx_label, count(*) AS records FROM cleaned GROUP BY 1),
files AS (SELECT dx_label, count(*) AS files FROM ({FILING_STATUS_SQL}) WHERE status = 'labelled' GROUP BY 1),
items AS (SELECT dx_label, count(*) AS items, count(*) FILTER (WHERE subset = 'validation') AS validation
          FROM ({SPLIT_SQL}) GROUP BY 1)
SELECT m.dx_name, m.dx_label, coalesce(r.records, 0) AS records, coalesce(f.files, 0) AS files,
       coalesce(i.items, 0) AS items, coalesce(i.validation, 0) AS validation
FROM mapping m LEFT JOIN records r USING (dx_label) LEFT JOIN files f USING (dx_label) LEFT JOIN items i USING (dx_label)
"""

RAW_PURGE_CHECK_SQL = f"""
WITH s AS (SELECT f.*, o.content FROM ({FILING_STATUS_SQL}) f JOIN store_objects o USING (path)),
held AS (SELECT destination, arg_min(content, path) AS held FROM s WHERE status = 'labelled' GROUP BY destination)
SELECT o.path, o.size_bytes, s.destination,
       CASE WHEN s.status = 'orphan' THEN 'orphan' WHEN s.content = h.held THEN 'kept'
            WHEN s.status = 'labelled' THEN 'overwritten' WHEN ends_with(o.path, '/') THEN 'folder'
            ELSE 'not_filed' END AS verdict
FROM store_objects o LEFT JOIN s USING (path) LEFT JOIN held h ON h.destination = s.destination
WHERE starts_with(o.path, 'raw/')
"""

LESION_SAFE_SPLIT_SQL = f"""
WITH items AS (SELECT DISTINCT f.destination, f.image_id, coalesce(m.lesion_id, f.image_id) AS lesion, f.dx, f.dx_label
               FROM ({FILING_STATUS_SQL}) f JOIN ({CLEANED_METADATA_SQL}) m USING (image_id) WHERE f.status = 'labelled'),
votes AS (SELECT lesion, dx_label, count(*) AS n FROM items GROUP BY ALL),
lesions AS (SELECT lesion, dx_label AS c FROM votes
            QUALIFY row_number() OVER (PARTITION BY lesion ORDER BY n DESC, dx_label) = 1),
subsets AS (SELECT lesion, CASE WHEN row_number() OVER (PARTITION BY c ORDER BY lesion) - 1
                                     < floor(CAST(0.2 AS DOUBLE) * count(*) OVER (PARTITION BY c))
                                THEN 'validation' ELSE 'training' END AS subset FROM lesions)
SELECT destination, image_id, lesion, dx, dx_label, subset FROM items JOIN subsets USING (lesion)
"""

CLASS_FOLDER_SCAN_SQL = """
WITH f AS (
  SELECT path, substr(path, length('external/derm_set_b/') + 1) AS rel FROM store_objects
  WHERE starts_with(path, 'external/derm_set_b/')),
g AS (
  SELECT path, split_part(rel, '/', 1) AS class_name, substr(rel, strpos(rel, '/') + 1) AS file_name FROM f
  WHERE contains(rel, '/') AND (
    ends_with(lower(string_split(rel, '/')[-1]), '.png') OR ends_with(lower(string_split(rel, '/')[-1]), '.jpg')
    OR ends_with(lower(string_split(rel, '/')[-1]), '.jpeg') OR ends_with(lower(string_split(rel, '/')[-1]), '.bmp')
    OR ends_with(lower(string_split(rel, '/')[-1]), '.ppm') OR ends_with(lower(string_split(rel, '/')[-1]), '.tif')
    OR ends_with(lower(string_split(rel, '/')[-1]), '.tiff'))),
c AS (SELECT class_name, CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS class_index
      FROM (SELECT DISTINCT class_name FROM g))
SELECT path, class_name, class_index, file_name FROM g JOIN c USING (class_name)
"""

UPLOAD_DESTINATIONS_SQL = """
WITH k AS (
  SELECT folder, rel_path,
         CASE WHEN contains(rel_path, '/') AND split_part(rel_path, '/', 1) = 'img'
              THEN 'raw/img/' ELSE 'raw/' END || string_split(rel_path, '/')[-1] AS dest_key
  FROM upload_listing)
SELECT folder, rel_path, dest_key, count(*) OVER (PARTITION BY folder, dest_key) > 1 AS collides FROM k
"""

UPLOAD_REPORT_SQL = f"""
WITH m AS ({UPLOAD_DESTINATIONS_SQL}), k AS (SELECT folder, dest_key, count(*) AS n FROM m GROUP BY 1, 2)
SELECT folder, CAST(sum(n) AS BIGINT) AS files, count(*) AS destinations,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS colliding_files, true AS ok
FROM k GROUP BY folder
"""


# ---------------------------------------------------------------------------------------------
# Upload of local folders into the raw zone


def upload_folders(listing: DataFrame, store_root: str, report_root: str) -> DataFrame:
    """Copy every listed file into the raw zone and report per folder.

    ``listing`` has ``folder, rel_path, size_bytes``, ``source_path`` (the file's location on a mount
    every executor sees) and optionally ``folder_path`` (the upload folder's location there). Folders
    that do not exist are rejected before anything is copied. One source
    per destination key is copied (the smallest folder and path). The manifest of stored objects keeps each
    file's original name and, as ``stored_folder`` and ``stored_rel_path``, the file whose bytes are at its
    key; keys that several folders share are logged. Failures are counted without stopping, and the run fails at the
    end if any file failed.
    """
    import os

    from dermalake.session import local_path

    spark = listing.sparkSession
    OBJ.check_address(store_root)
    roots = listing.select("folder", "folder_path").distinct().collect() if "folder_path" in listing.columns else []
    missing = [r["folder"] for r in roots if not os.path.isdir(local_path(r["folder_path"]))]
    if missing:
        raise FileNotFoundError(f"upload folders do not exist: {sorted(missing)[:10]}")
    manifest = U.upload_manifest(listing).persist()
    winners = manifest.groupBy("dest_key").agg(F.min(F.struct("folder", "rel_path", "source_path")).alias("_w"))
    copies_in = winners.select("dest_key", F.col("_w.source_path").alias("source_path"))
    results, staging = OBJ.store_objects(copies_in, store_root, key_col="dest_key", content_col=None, source_col="source_path")
    try:
        results.write.mode("overwrite").parquet(f"{report_root}/copies")
    finally:
        OBJ.finish_store(staging)
    copies = spark.read.parquet(f"{report_root}/copies")
    sources = winners.select("dest_key", F.col("_w.folder").alias("stored_folder"), F.col("_w.rel_path").alias("stored_rel_path"))
    stored = manifest.join(copies.select(F.col("key").alias("dest_key"), "written"), "dest_key", "left")
    stored = stored.join(sources, "dest_key").select(
        "folder", "rel_path", "dest_key", F.coalesce(F.col("written"), F.lit(False)).alias("written"),
        paths.base_name("rel_path").alias("original_name"), "stored_folder", "stored_rel_path",
    )
    stored.write.mode("overwrite").parquet(f"{report_root}/manifest")
    elsewhere = spark.read.parquet(f"{report_root}/manifest").where("folder <> stored_folder").count()
    if elsewhere:
        LOG.warning("upload: %d file(s) share their key with a file of another folder, which was stored", elsewhere)
    report = U.upload_report(manifest, spark.read.parquet(f"{report_root}/manifest"))
    report.write.mode("overwrite").parquet(f"{report_root}/report")
    report = spark.read.parquet(f"{report_root}/report")
    failed = report.where(~F.col("ok")).count()
    if failed:
        raise RuntimeError(f"{failed} upload folder(s) had files that could not be stored; see {report_root}")
    return report
