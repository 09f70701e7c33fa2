"""The workflow's input tables, stored as Parquet under one folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dermalake.session import scratch_path

# Schemas of the raw inputs, as DDL strings. Declaring them avoids a schema-inference pass and pins
# types (age is always double, line numbers int, times are UTC instants).
LESION_META = (
    "lesion_id string, image_id string, dx string, dx_type string, age double, sex string, "
    "localization string, source_file string, line_no int, loaded_at timestamp"
)
STORE_OBJECTS = "path string, size_bytes bigint, modified_at timestamp, content binary"
PHOTO_FILES = "path string, modified_at timestamp, content binary"
UPLOAD_LISTING = "folder string, rel_path string, size_bytes bigint, modified_at timestamp"
IMAGE_FEATURES = "image_id string, dx string, extractor string, features array<float>, extracted_at timestamp"
PREDICTIONS = (
    "pred_id bigint, run_id string, image_id string, label int, probability array<double>, scored_at timestamp"
)
RUN_FILES = "path string, body string, modified_at timestamp"

SCHEMAS = {
    "lesion_meta": LESION_META,
    "store_objects": STORE_OBJECTS,
    "photo_files": PHOTO_FILES,
    "upload_listing": UPLOAD_LISTING,
    "image_features": IMAGE_FEATURES,
    "predictions": PREDICTIONS,
    "run_files": RUN_FILES,
}

# The raw metadata columns that a CSV line carries (the rest are added at ingest).
METADATA_CSV_COLUMNS = ["lesion_id", "image_id", "dx", "dx_type", "age", "sex", "localization"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    This cuts the lineage, survives lost executors, and tells the planner the true size of the table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
