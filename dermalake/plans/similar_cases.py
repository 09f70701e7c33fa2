"""Diagnosed images that look like an image without a diagnosis, for a doctor to compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.operators.neighbours import nearest_images
from dermalake.plans.training import features
from dermalake.sources.tables import stored

CASES = 10
N_FEATURES = 32


def cases_like_open_images(rows: DataFrame, n_features: int = N_FEATURES, k: int = CASES) -> DataFrame:
    """The ``k`` diagnosed images nearest to each image that has no diagnosis on any of its feature rows.

    Vectors of another length, or with values that are null or not finite, take no part. A case with several
    diagnoses shows the first by name.
    """
    diagnoses = rows.where(F.col("image_id").isNotNull()).groupBy("image_id").agg(F.min("dx").alias("case_dx"))
    finite = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where((F.size("features") == n_features) & finite & F.col("extractor").isNotNull())
    vectors = stored(usable.select("image_id", "extractor", "features").distinct().join(diagnoses, "image_id"), "vectors")
    is_open, columns = F.col("case_dx").isNull(), ["image_id", "extractor", "features"]
    found = nearest_images(vectors.where(is_open).select(*columns), vectors.where(~is_open).select(*columns), k)
    return found.join(diagnoses.withColumnRenamed("image_id", "case_id"), "case_id").select(
        "image_id", "case_id", "case_dx", "distance", "rank")


def similar_cases(spark: SparkSession, root: str) -> DataFrame:
    """For every image without a diagnosis, the ten diagnosed images that look most alike."""
    return cases_like_open_images(features(spark, root))
