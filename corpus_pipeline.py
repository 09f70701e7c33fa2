"""From raw documents to training shards: the corpus pipeline and its stages.

Each stage is written as Parquet to the cluster's shared folder and read back, so a lost executor costs at
most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.llm import contamination, language, mixing, sharding, simhash
from dermalake.llm.text import read_documents
from dermalake.sources.tables import stored

LEAST_SCORE = 0.1  # below it, no language fits a text


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that look like none of the labelled languages.

    Where no language can be learned, as without any label, every document with a letter stays.
    """
    model = language.train_on_folds(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(model, F.col("text"))
    marked = docs.select(F.struct("*").alias("row"), found.alias("found"))
    known = (F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_SCORE)
    return marked.where(known).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return contamination.without_benchmark_items(docs, contamination.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed(docs)


def place_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the training shard that each document belongs to."""
    return sharding.place_on_shards(docs, sharding.shard_names())


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", place_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
