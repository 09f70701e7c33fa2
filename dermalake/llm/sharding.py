"""Placement of documents on training shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table. The shards take turns;
each claims the first slot of its order that is still free, until the table is full. A document's key is
hashed to a slot, so placing it is one lookup. Shards own equal numbers of slots (give or take one), and
when a shard joins or leaves, few documents move between the shards that stay.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.llm.text import read_documents

SHARDS = 64
SLOTS_PER_SHARD = 100  # at least; bounds the table, whatever the number of documents


def next_prime(n: int) -> int:
    n = max(n, 2)
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def preference(name: str, size: int) -> tuple[int, int]:
    """First slot and step of a shard's order; the steps reach every slot because ``size`` is prime."""
    digest = hashlib.sha256(name.encode()).digest()
    return int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1


def fill_slots(names: list[str], size: int) -> list[int]:
    """Index into ``names`` of the owner of each slot. ``size`` must be a prime above ``len(names)``."""
    orders = [preference(name, size) for name in names]
    tried = [0] * len(names)
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(names)
        first, step = orders[shard]
        while owner[slot := (first + tried[shard] * step) % size] >= 0:
            tried[shard] += 1
        owner[slot] = shard
    return owner


def slot_table(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows (slot, shard) for the given shard names; shards are numbered in the given order."""
    if not names or len(set(names)) != len(names):
        raise ValueError("shards need distinct names")
    owner = fill_slots(names, next_prime(SLOTS_PER_SHARD * len(names) + 1))
    slots = F.from_json(F.lit(json.dumps(owner)), "array<int>")
    return spark.range(1).select(F.posexplode(slots).alias("slot", "shard"))


def place_on_shards(
    docs: DataFrame, names: list[str], key: str = "doc_id", text: str = "text", shard_col: str = "shard"
) -> DataFrame:
    """All rows and columns of ``docs`` plus ``shard_col``, the number of the shard that holds the row.

    Rows with equal keys share a shard. A row without a key is placed by its text, so rows without keys
    don't pile up; a row with neither goes to one fixed shard. A column of the input that is already
    called ``shard_col`` is replaced. The slot table has a fixed size of about a hundred rows per shard,
    so it is always broadcast.
    """
    table = slot_table(docs.sparkSession, names)
    size = next_prime(SLOTS_PER_SHARD * len(names) + 1)
    digest = F.coalesce(F.xxhash64(F.col(key).cast("string")), F.lit(0))
    placed_by = F.when(F.col(key).isNull(), F.xxhash64(F.col(text))).otherwise(digest)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != shard_col]).alias("row"),
                       F.pmod(placed_by, F.lit(size)).cast("int").alias("slot"))
    return rows.join(F.broadcast(table), "slot").select("row.*", F.col("shard").alias(shard_col))


def shard_names(n: int = SHARDS) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n)]


def write_shards(placed: DataFrame, folder: str, shard_col: str = "shard") -> None:
    """Write one folder per shard below ``folder``, which must not exist yet."""
    placed.repartition(shard_col).write.partitionBy(shard_col).parquet(folder)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the shard that a training run finds it on."""
    return place_on_shards(read_documents(spark, root), shard_names())
