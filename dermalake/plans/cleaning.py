"""The metadata cleaning job and the queries that look at its steps.

Cross-check SQL (DuckDB dialect, tables registered as views under their names) sits beside each query
as a ``*_SQL`` constant; the tests compare the Spark result with it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dermalake.operators import clean as C
from dermalake.operators import profile as P
from dermalake.operators import quantiles as Q
from dermalake.session import scratch_path
from dermalake.sources import csv as csv_io
from dermalake.sources.tables import read_table

LOG = logging.getLogger("dermalake.cleaning")

# Cutoff between the lines a saved encoding is fitted on and the lines it is applied to.
SAVED_ENCODING_CUTOFF = "2026-01-01T00:00:00Z"


def raw_metadata(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lesion_meta")


@dataclass
class CleaningOutputs:
    cleaned: DataFrame          # the cleaned table, read back from its written folder
    label_mapping: DataFrame    # (dx_name, dx_label)
    raw_rows: int
    cleaned_rows: int
    folders: dict
    deduplicated_rows: int = 0
    age_fill: float | None = None


def check_output_folders(inputs: list[str], outputs: dict) -> None:
    """Refuse outputs nested inside an input or inside each other (sibling folders only)."""
    def plain(path: str) -> str:  # file:/a, file:///a and /a are the same folder
        return "/" + path.removeprefix("file:").strip("/") + "/" if path.startswith(("file:", "/")) else path.rstrip("/") + "/"

    norm = {k: plain(v) for k, v in outputs.items()}
    for name, out in norm.items():
        for src in map(plain, inputs):
            if out.startswith(src) or src.startswith(out):
                raise ValueError(f"output {name} ({out}) overlaps input {src}")
        for other, o in norm.items():
            if other != name and (out.startswith(o) or o.startswith(out)):
                raise ValueError(f"output {name} ({out}) overlaps output {other} ({o})")


def run_cleaning_job(raw: DataFrame, out_root: str, input_paths: list[str] | None = None,
                     order_by: list[str] = C.DEDUP_ORDER) -> CleaningOutputs:
    """Clean raw metadata lines and write the results as sibling folders under ``out_root``.

    Of the lines with one image id, the first by ``order_by`` is kept. Further columns are passed through.

    Folders: ``cleaned`` (Parquet, replaced on rerun), ``cleaned_csv`` (one headered CSV file),
    ``label_mapping`` (one headered CSV file), ``quarantine`` (dropped lines with their reason).
    Line counts before and after cleaning are observed while the data is written, not by extra scans.
    Inputs are only read.
    """
    root = out_root.rstrip("/")
    folders = {k: f"{root}/{k}" for k in ("cleaned", "cleaned_csv", "label_mapping", "quarantine")}
    check_output_folders(input_paths or [], folders)
    raw_obs = Observation("raw_lines")
    observed = raw.observe(raw_obs, F.count(F.lit(1)).alias("n"))
    dedup = C.dedup_metadata(observed, order_by).persist()
    cleaned, model = C.clean_deduplicated(dedup)
    cleaned.write.mode("overwrite").parquet(folders["cleaned"])
    written = cleaned.sparkSession.read.parquet(folders["cleaned"])
    mapping = model.label_mapping()
    csv_io.write_single_csv(mapping.orderBy("dx_label"), folders["label_mapping"])
    csv_io.write_single_csv(written, folders["cleaned_csv"])
    C.quarantine(raw, dedup).write.mode("overwrite").parquet(folders["quarantine"])
    cleaned_rows = written.count()  # Parquet footer metadata; no data scan
    deduplicated_rows = dedup.count()  # already cached by the cleaning steps
    LOG.info("cleaning: %d lines read, %d cleaned rows written to %s", raw_obs.get["n"], cleaned_rows, folders["cleaned"])
    return CleaningOutputs(written, mapping, int(raw_obs.get["n"]), int(cleaned_rows), folders,
                           int(deduplicated_rows), model.age_fill)


# ---------------------------------------------------------------------------------------------
# Named queries


def clean_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole cleaning job over ``lesion_meta``; returns the written cleaned table."""
    return run_cleaning_job(raw_metadata(spark, root), scratch_path(spark, "clean_metadata_job"), [root]).cleaned


def clean_csv_files(spark: SparkSession, folder: str, out_root: str) -> CleaningOutputs:
    """The cleaning job straight from the headered CSV files below ``folder``.

    The files carry ``source_file`` and ``line_no`` themselves. Columns are matched by header name, in any
    order, and columns that cleaning doesn't know are passed through.
    """
    lines, _ = csv_io.union_csv(spark, folder, csv_io.METADATA_TYPES | {"source_file": "string", "line_no": "int"},
                                numbered=False)
    return run_cleaning_job(lines, out_root, [folder], order_by=["source_file", "line_no"])


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per cleaning run: lines at each stage, dropped lines by reason, and the age fill value."""
    out = run_cleaning_job(raw_metadata(spark, root), scratch_path(spark, "cleaning_report"))
    dropped = spark.read.parquet(out.folders["quarantine"])
    return dropped.agg(
        F.lit(out.raw_rows).cast("long").alias("raw_rows"),
        F.lit(out.deduplicated_rows).cast("long").alias("deduplicated_rows"),
        F.lit(out.cleaned_rows).cast("long").alias("cleaned_rows"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("missing_image_id", "duplicate", "missing_dx")],
        F.lit(out.age_fill).cast("double").alias("age_fill"),
    )


def cleaned_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table without writing it (used by queries that build on it)."""
    cleaned, _ = C.clean_metadata(raw_metadata(spark, root))
    return cleaned


def dedup_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One whole line per image_id (null is one key): earliest load, then file, then line."""
    return C.dedup_metadata(raw_metadata(spark, root))


def require_values(spark: SparkSession, root: str) -> DataFrame:
    """Lines (not de-duplicated) that carry a non-empty image id and a diagnosis."""
    return C.require_values(raw_metadata(spark, root)).select("source_file", "line_no", "image_id", "dx")


def impute_median_age(spark: SparkSession, root: str) -> DataFrame:
    """Every line with a null age replaced by the exact lower median of the known ages."""
    filled, _ = C.impute_median(raw_metadata(spark, root).select("source_file", "line_no", "age"), "age", exact=True)
    return filled.select("source_file", "line_no", F.col("age").cast("double"))


def approx_median_age(spark: SparkSession, root: str) -> DataFrame:
    """Count of known ages and a median within 1% rank error, from one sketch for each month."""
    found = Q.sketched_median(Q.monthly_sketches(raw_metadata(spark, root), "age"))
    return found.select(F.col("n").alias("n_ages"), F.col("median").alias("median_age"))


def fill_unknown_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every line with null sex, site and diagnosis type replaced by 'unknown'."""
    return C.fill_constant(raw_metadata(spark, root)).select("source_file", "line_no", "sex", "localization", "dx_type")


def label_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Class dictionary of the cleaned rows: most frequent diagnosis is 0, ties by code point."""
    valid = C.validated(raw_metadata(spark, root))
    dictionaries = C.fit_dictionaries(valid, ["dx"])
    return C.label_mapping_from(dictionaries)


def encode_dx(spark: SparkSession, root: str) -> DataFrame:
    """Every line with a diagnosis and its frequency-ranked code over those lines."""
    lines = raw_metadata(spark, root).where(F.col("dx").isNotNull()).select("source_file", "line_no", "dx")
    dictionaries = C.fit_dictionaries(lines, ["dx"])
    return C.apply_dictionary(lines, dictionaries, "dx", "dx_label")


def encode_categoricals(spark: SparkSession, root: str) -> DataFrame:
    """Independent frequency-ranked codes for sex, site and diagnosis type after the 'unknown' fill."""
    lines = C.fill_constant(raw_metadata(spark, root)).select("source_file", "line_no", "sex", "localization", "dx_type")
    dictionaries = C.fit_dictionaries(lines, ["sex", "localization", "dx_type"])
    encoded = C.encode(lines, dictionaries, C.ENCODINGS[1:])
    return encoded.select("source_file", "line_no", "sex_encoded", "localization_encoded", "dx_type_encoded")


def cleaning_counts(spark: SparkSession, root: str) -> DataFrame:
    """Line counts before cleaning, after de-duplication and after validation."""
    raw = raw_metadata(spark, root)
    raw_rows = raw.count()
    dedup = C.dedup_metadata(raw.select("image_id", "dx", *C.DEDUP_ORDER))
    ok = F.col("image_id").isNotNull() & (F.col("image_id") != "") & F.col("dx").isNotNull()
    return dedup.agg(
        F.lit(raw_rows).cast("long").alias("raw_rows"),
        F.count("*").alias("deduplicated_rows"),
        F.count_if(ok).alias("cleaned_rows"),
    )


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered on several lines, with their number of versions and disagreeing columns."""
    return C.duplicate_conflicts(raw_metadata(spark, root))


def quarantine_invalid_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Every dropped line with its reason, as the cleaning job writes it beside the cleaned table."""
    out = run_cleaning_job(raw_metadata(spark, root), scratch_path(spark, "quarantine_invalid_metadata"))
    return spark.read.parquet(out.folders["quarantine"]).select("source_file", "line_no", "image_id", "reason")


def fit_saved_encoding(raw: DataFrame, out_root: str, cutoff: str = SAVED_ENCODING_CUTOFF) -> C.CleaningModel:
    """Fit the fill value and dictionaries on lines loaded before ``cutoff`` and save them as tables."""
    before = raw.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp"))
    _, model = C.fit_cleaning(C.validated(before).persist(), exact_median=True)
    spark = raw.sparkSession
    spark.createDataFrame([(model.age_fill,)], "age_fill double").write.mode("overwrite").parquet(f"{out_root}/age_fill")
    model.dictionaries.write.mode("overwrite").parquet(f"{out_root}/dictionaries")
    return load_saved_encoding(spark, out_root)


def load_saved_encoding(spark: SparkSession, model_root: str) -> C.CleaningModel:
    fill = spark.read.parquet(f"{model_root}/age_fill").first()["age_fill"]
    return C.CleaningModel(fill, spark.read.parquet(f"{model_root}/dictionaries"))


def unseen_categories(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """(column, value) pairs of ``df`` missing from the saved dictionaries."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c, _ in C.ENCODINGS])).alias("cv")
    ).select("cv.column", "cv.value").where(F.col("value").isNotNull()).distinct()
    return long.join(dictionaries.select("column", "value"), ["column", "value"], "left_anti")


def apply_saved_encoding_job(raw: DataFrame, model: C.CleaningModel, out_path: str, cutoff: str = SAVED_ENCODING_CUTOFF) -> DataFrame:
    """Clean lines loaded at or after ``cutoff`` with a saved model; fail before writing on unseen values."""
    new = raw.where(F.col("loaded_at") >= F.lit(cutoff).cast("timestamp"))
    filled = C.fill_constant(C.fill_value(C.validated(new), "age", model.age_fill)).persist()
    unseen = unseen_categories(filled, model.dictionaries).limit(20).collect()
    if unseen:
        listed = ", ".join(f"{r['column']}={r['value']!r}" for r in unseen)
        raise ValueError(f"values missing from the saved dictionaries: {listed}")
    C.encode(filled, model.dictionaries, strict=True).write.mode("overwrite").parquet(out_path)
    return raw.sparkSession.read.parquet(out_path)


def apply_saved_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Fit on lines loaded before the cutoff, save the model, and clean the later lines with it."""
    raw = raw_metadata(spark, root)
    work = scratch_path(spark, "apply_saved_encoding")
    model = fit_saved_encoding(raw, f"{work}/model")
    return apply_saved_encoding_job(raw, model, f"{work}/cleaned")


def class_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per class of the cleaned table: code, record count and mean age."""
    return P.class_profile(cleaned_metadata(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of diagnosis, sex and site in the cleaned table."""
    return P.value_counts(C.fill_constant(C.validated(raw_metadata(spark, root))))


def age_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample standard deviation, minimum and maximum age of the cleaned table."""
    return P.age_summary(C.impute_median(C.validated(raw_metadata(spark, root)).persist(), "age")[0])


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """The one-record profile of the cleaned table stored with each training run."""
    return P.dataset_summary(cleaned_metadata(spark, root))


def class_balance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per month of loading, each class's share of the cleaned records, to spot shifts in intake."""
    return P.class_balance_by_month(C.validated(raw_metadata(spark, root)))


def preview_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The first five lines in file order."""
    return P.preview(raw_metadata(spark, root))


CLEANED_SCHEMA = (
    "lesion_id string, image_id string, dx string, dx_type string, age double, sex string, localization string, "
    "source_file string, line_no int, loaded_at timestamp, dx_label double, sex_encoded double, "
    "localization_encoded double, dx_type_encoded double"
)


def write_cleaned_csv_folder(cleaned: DataFrame, target: str, inputs: list[str], other_outputs: list[str]) -> DataFrame:
    """Write the cleaned table as headered CSV parts into ``target`` (replacing it) and read it back."""
    check_output_folders(inputs, {"target": target, **{f"other{i}": o for i, o in enumerate(other_outputs)}})
    csv_io.write_csv(cleaned, target)
    return csv_io.read_csv(cleaned.sparkSession, target, CLEANED_SCHEMA)


def write_cleaned_csv(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "write_cleaned_csv")
    out = run_cleaning_job(raw_metadata(spark, root), f"{work}/job")
    return write_cleaned_csv_folder(out.cleaned, f"{work}/cleaned_csv_parts", [root], list(out.folders.values()))


def write_single_csv(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job's single-file outputs: the label mapping read back from its one CSV file."""
    out = run_cleaning_job(raw_metadata(spark, root), scratch_path(spark, "write_single_csv"))
    return csv_io.read_csv(spark, out.folders["label_mapping"], "dx_name string, dx_label bigint")


# ---------------------------------------------------------------------------------------------
# Cross-check SQL (DuckDB)

DEDUPLICATED_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY loaded_at, source_file, line_no) AS rn
  FROM lesion_meta) WHERE rn = 1
"""

# The lines kept where files carry no load time.
FIRST_LINES_BY_FILE_SQL = """
SELECT * EXCLUDE (loaded_at) FROM lesion_meta
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY source_file, line_no) = 1
"""

# The cleaned table: dedup -> validate -> exact lower-median age fill -> 'unknown' fill -> codes.
CLEANED_METADATA_SQL = f"""
WITH dedup AS ({DEDUPLICATED_LINES_SQL}),
valid AS (SELECT * FROM dedup WHERE image_id IS NOT NULL AND image_id <> '' AND dx IS NOT NULL),
ages AS (SELECT age, count(*) AS c FROM valid WHERE age IS NOT NULL AND NOT isnan(age) GROUP BY age),
med AS (SELECT min(age) AS m FROM (
  SELECT age, sum(c) OVER (ORDER BY age) AS cs, sum(c) OVER () AS tot FROM ages) WHERE cs * 2 >= tot),
filled AS (
  SELECT lesion_id, image_id, dx, coalesce(dx_type, 'unknown') AS dx_type,
         coalesce(age, (SELECT m FROM med)) AS age, coalesce(sex, 'unknown') AS sex,
         coalesce(localization, 'unknown') AS localization, source_file, line_no, loaded_at
  FROM valid),
dict AS (
  SELECT col, val, row_number() OVER (PARTITION BY col ORDER BY n DESC, val) - 1 AS code FROM (
    SELECT col, val, count(*) AS n FROM (
      SELECT 'dx' AS col, dx AS val FROM filled
      UNION ALL SELECT 'sex', sex FROM filled
      UNION ALL SELECT 'localization', localization FROM filled
      UNION ALL SELECT 'dx_type', dx_type FROM filled)
    GROUP BY col, val))
SELECT f.*, CAST(d1.code AS DOUBLE) AS dx_label, CAST(d2.code AS DOUBLE) AS sex_encoded,
       CAST(d3.code AS DOUBLE) AS localization_encoded, CAST(d4.code AS DOUBLE) AS dx_type_encoded
FROM filled f
JOIN dict d1 ON d1.col = 'dx' AND d1.val = f.dx
JOIN dict d2 ON d2.col = 'sex' AND d2.val = f.sex
JOIN dict d3 ON d3.col = 'localization' AND d3.val = f.localization
JOIN dict d4 ON d4.col = 'dx_type' AND d4.val = f.dx_type
"""

CLEANED_CSV_FILES_SQL = CLEANED_METADATA_SQL.replace(DEDUPLICATED_LINES_SQL, FIRST_LINES_BY_FILE_SQL).replace(
    "line_no, loaded_at", "line_no")

REQUIRED_VALUES_SQL = """
SELECT source_file, line_no, image_id, dx FROM lesion_meta
WHERE image_id IS NOT NULL AND image_id <> '' AND dx IS NOT NULL
"""

MEDIAN_FILLED_AGE_SQL = """
WITH ages AS (SELECT age, count(*) AS c FROM lesion_meta WHERE age IS NOT NULL AND NOT isnan(age) GROUP BY age),
med AS (SELECT min(age) AS m FROM (
  SELECT age, sum(c) OVER (ORDER BY age) AS cs, sum(c) OVER () AS tot FROM ages) WHERE cs * 2 >= tot)
SELECT source_file, line_no, coalesce(age, (SELECT m FROM med)) AS age FROM lesion_meta
"""

UNKNOWN_FILLED_CATEGORIES_SQL = """
SELECT source_file, line_no, coalesce(sex, 'unknown') AS sex, coalesce(localization, 'unknown') AS localization,
       coalesce(dx_type, 'unknown') AS dx_type
FROM lesion_meta
"""

LABEL_MAPPING_SQL = f"""
WITH dedup AS ({DEDUPLICATED_LINES_SQL}),
valid AS (SELECT * FROM dedup WHERE image_id IS NOT NULL AND image_id <> '' AND dx IS NOT NULL)
SELECT dx AS dx_name, row_number() OVER (ORDER BY count(*) DESC, dx) - 1 AS dx_label
FROM valid GROUP BY dx
"""

ENCODED_DX_SQL = """
WITH lines AS (SELECT source_file, line_no, dx FROM lesion_meta WHERE dx IS NOT NULL),
codes AS (SELECT dx, row_number() OVER (ORDER BY count(*) DESC, dx) - 1 AS code FROM lines GROUP BY dx)
SELECT l.source_file, l.line_no, l.dx, CAST(c.code AS DOUBLE) AS dx_label FROM lines l JOIN codes c USING (dx)
"""

ENCODED_CATEGORICALS_SQL = f"""
WITH f AS ({UNKNOWN_FILLED_CATEGORIES_SQL}),
s AS (SELECT sex, row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS c FROM f GROUP BY sex),
l AS (SELECT localization, row_number() OVER (ORDER BY count(*) DESC, localization) - 1 AS c FROM f GROUP BY localization),
t AS (SELECT dx_type, row_number() OVER (ORDER BY count(*) DESC, dx_type) - 1 AS c FROM f GROUP BY dx_type)
SELECT f.source_file, f.line_no, CAST(s.c AS DOUBLE) AS sex_encoded, CAST(l.c AS DOUBLE) AS localization_encoded,
       CAST(t.c AS DOUBLE) AS dx_type_encoded
FROM f JOIN s USING (sex) JOIN l USING (localization) JOIN t USING (dx_type)
"""

CLEANING_COUNTS_SQL = f"""
WITH dedup AS ({DEDUPLICATED_LINES_SQL})
SELECT (SELECT count(*) FROM lesion_meta) AS raw_rows, count(*) AS deduplicated_rows,
       count(*) FILTER (WHERE image_id IS NOT NULL AND image_id <> '' AND dx IS NOT NULL) AS cleaned_rows
FROM dedup
"""

DUPLICATE_CONFLICTS_SQL = """
WITH lines AS (SELECT * FROM lesion_meta WHERE image_id IS NOT NULL),
ids AS (SELECT image_id, count(*) AS n_lines,
               count(DISTINCT (lesion_id, dx, dx_type, age, sex, localization)) AS n_versions,
               count(DISTINCT lesion_id) + max(CASE WHEN lesion_id IS NULL THEN 1 ELSE 0 END) AS d1,
               count(DISTINCT dx) + max(CASE WHEN dx IS NULL THEN 1 ELSE 0 END) AS d2,
               count(DISTINCT dx_type) + max(CASE WHEN dx_type IS NULL THEN 1 ELSE 0 END) AS d3,
               count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS d4,
               count(DISTINCT sex) + max(CASE WHEN sex IS NULL THEN 1 ELSE 0 END) AS d5,
               count(DISTINCT localization) + max(CASE WHEN localization IS NULL THEN 1 ELSE 0 END) AS d6
        FROM lines GROUP BY image_id HAVING count(*) > 1)
SELECT image_id, n_lines, n_versions,
       list_sort(list_filter([CASE WHEN d4 > 1 THEN 'age' END, CASE WHEN d2 > 1 THEN 'dx' END,
                              CASE WHEN d3 > 1 THEN 'dx_type' END, CASE WHEN d1 > 1 THEN 'lesion_id' END,
                              CASE WHEN d6 > 1 THEN 'localization' END, CASE WHEN d5 > 1 THEN 'sex' END],
                             lambda x: x IS NOT NULL)) AS differing
FROM ids
"""

QUARANTINED_LINES_SQL = f"""
WITH kept AS (SELECT source_file, line_no, dx FROM ({DEDUPLICATED_LINES_SQL}))
SELECT m.source_file, m.line_no, m.image_id,
       CASE WHEN m.image_id IS NULL OR m.image_id = '' THEN 'missing_image_id'
            WHEN k.source_file IS NULL THEN 'duplicate'
            ELSE 'missing_dx' END AS reason
FROM lesion_meta m LEFT JOIN kept k USING (source_file, line_no)
WHERE m.image_id IS NULL OR m.image_id = '' OR k.source_file IS NULL OR k.dx IS NULL
"""

CLASS_PROFILE_SQL = f"""
SELECT dx, CAST(min(dx_label) AS INTEGER) AS dx_label, count(*) AS records,
       avg(CASE WHEN isnan(age) THEN NULL ELSE age END) AS mean_age
FROM ({CLEANED_METADATA_SQL}) GROUP BY dx
"""

VALUE_COUNTS_SQL = f"""
WITH c AS ({CLEANED_METADATA_SQL})
SELECT 'dx' AS column_name, dx AS value, count(*) AS n FROM c WHERE dx IS NOT NULL GROUP BY dx
UNION ALL SELECT 'sex', sex, count(*) FROM c WHERE sex IS NOT NULL GROUP BY sex
UNION ALL SELECT 'localization', localization, count(*) FROM c WHERE localization IS NOT NULL GROUP BY localization
"""

AGE_SUMMARY_SQL = f"""
WITH a AS (SELECT CASE WHEN isnan(age) THEN NULL ELSE age END AS age FROM ({CLEANED_METADATA_SQL}))
SELECT avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min, max(age) AS max FROM a
"""

PREVIEW_SQL = """
SELECT * FROM lesion_meta ORDER BY source_file, line_no LIMIT 5
"""

CLEANING_REPORT_SQL = f"""
WITH q AS ({QUARANTINED_LINES_SQL}),
dedup AS ({DEDUPLICATED_LINES_SQL}),
valid AS (SELECT * FROM dedup WHERE image_id IS NOT NULL AND image_id <> '' AND dx IS NOT NULL),
ages AS (SELECT age, count(*) AS c FROM valid WHERE age IS NOT NULL AND NOT isnan(age) GROUP BY age),
med AS (SELECT min(age) AS m FROM (
  SELECT age, sum(c) OVER (ORDER BY age) AS cs, sum(c) OVER () AS tot FROM ages) WHERE cs * 2 >= tot)
SELECT (SELECT count(*) FROM lesion_meta) AS raw_rows, (SELECT count(*) FROM dedup) AS deduplicated_rows,
       (SELECT count(*) FROM valid) AS cleaned_rows,
       (SELECT count(*) FROM q WHERE reason = 'missing_image_id') AS missing_image_id,
       (SELECT count(*) FROM q WHERE reason = 'duplicate') AS duplicate,
       (SELECT count(*) FROM q WHERE reason = 'missing_dx') AS missing_dx,
       (SELECT m FROM med) AS age_fill
"""

CLASS_BALANCE_DRIFT_SQL = f"""
WITH c AS ({CLEANED_METADATA_SQL}),
m AS (SELECT strftime(timezone('UTC', loaded_at), '%Y-%m') AS month, dx, count(*) AS records FROM c GROUP BY ALL)
SELECT month, dx, records, records / sum(records) OVER (PARTITION BY month) AS share FROM m
"""
