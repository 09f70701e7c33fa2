"""Versioned tables for ``foreachBatch`` upserts.

Each micro-batch writes a complete new version of the table into a folder of its own, and then a commit marker
that names the folder; readers take the newest committed version. A batch that is replayed after a failure
writes another folder and replaces the marker, so a committed version is never seen half-written, and the
result is the same as after a single successful run (idempotent per batch id).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dermalake.sources.runs import _fs, read_text, write_text

COMMITTED = "_committed"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, path = _fs(spark, f"{root.rstrip('/')}/{COMMITTED}")
    if not fs.exists(path):
        return []
    # A stop while a marker is written leaves a temporary file beside the markers.
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    return sorted(int(name) for name in names if name.isdigit())


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def version_path(spark: SparkSession, root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{read_text(spark, f'{root.rstrip('/')}/{COMMITTED}/{version}')}"


def read_latest(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    v = latest_version(spark, root, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(spark, root, v))


def commit_version(df: DataFrame, root: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version``, mark it committed (the marker is written last) and read it back."""
    folder = f"v={version:012d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{root.rstrip('/')}/{folder}")
    write_text(df.sparkSession, f"{root.rstrip('/')}/{COMMITTED}/{version}", folder)
    return df.sparkSession.read.schema(df.schema).parquet(f"{root.rstrip('/')}/{folder}")
