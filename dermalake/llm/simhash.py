"""Near-duplicate groups of documents by SimHash fingerprints and vantage-point trees.

Equal fingerprints are merged first, so thousands of exact copies cost one. Of ``r + 2`` blocks of bits, two
fingerprints that differ in at most ``r`` bits share at least two. Each pair of blocks with its value is a
shard, and a fingerprint is sent to its shard for every pair. With a reach of 4 bits a pair has about 21 bits,
so shards stay small up to billions of fingerprints. Inside a shard, vantage-point trees find the pairs: a node
splits its fingerprints by their Hamming distance to one of them, and by the triangle inequality only those
near the boundary have to be looked at on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.llm.text import read_documents
from dermalake.operators.components import connected_components
from dermalake.sources.tables import stored

SHINGLE = 4  # words
MAX_DISTANCE = 4  # bits
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LEAF = 256  # fingerprints that a tree node compares directly


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles; 0 without words."""
    found = (text or "").encode().translate(LOWER).split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*[found[k:] for k in range(shingle)])) if len(found) >= shingle else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):  # bounds the memory that a very long text takes
        block = hashes[start:start + 65536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of_texts(text)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def flood(codes: np.ndarray, rows: np.ndarray, reach: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links (row, first row of its group) that join all ``rows`` whose codes are within ``reach``.

    Rows leave the search as soon as they are reached, so a tight group costs little more than its size.
    """
    if len(rows) <= LEAF and (distances(codes[rows, None], codes[rows]) <= reach).sum() == len(rows):
        return []
    links, open_rows = [], rows
    while len(open_rows):
        root, open_rows = open_rows[:1], open_rows[1:]
        frontier = root
        while len(frontier) and len(open_rows):
            block, frontier = frontier[:64], frontier[64:]
            near = np.zeros(len(open_rows), bool)
            for code in codes[block]:
                near |= distances(code, codes[open_rows]) <= reach
            found, open_rows = open_rows[near], open_rows[~near]
            if len(found):
                links.append((found, np.repeat(root, len(found))))
                frontier = np.concatenate([frontier, found])
    return links


def near_links(codes: np.ndarray, reach: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between positions of ``codes`` that connect every pair within ``reach``, found by a tree.

    A pair with a member at most ``cut`` from the vantage point lies wholly within ``cut + reach``; every
    other pair lies beyond ``cut``. The cut is where these two overlapping parts cost the least; where no
    cut saves a fifth of the comparisons, the node is a leaf.
    """
    links, nodes = [], [np.arange(len(codes))]
    while nodes:
        rows = nodes.pop()
        if len(rows) > LEAF:
            away = distances(codes[rows[len(rows) // 2]], codes[rows])
            upto = np.cumsum(np.bincount(away, minlength=65 + reach)).astype(float)
            cost = upto[reach:] ** 2 + (len(rows) - upto[:len(upto) - reach]) ** 2
            cut = int(cost.argmin())
            if cost[cut] < 0.8 * len(rows) ** 2:
                nodes += [rows[away <= cut + reach], rows[away > cut]]
                continue
        links += flood(codes, rows, reach)
    return links


def block_pairs(code: Column, reach: int) -> Column:
    """A shard for each two of ``reach + 2`` blocks of bits: a hash of the pair's number and its bits."""
    edges = [64 * k // (reach + 2) for k in range(reach + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(masks, 2)]
    return F.array(*[F.xxhash64(F.lit(k), code.bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)])


def shard_links(reach: int):
    """Task function over rows (shard, code), sorted by shard: links (a, b) between codes."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in with_end(frames):
            rest = frame if rest is None else rest if frame is None else pd.concat([rest, frame])
            if rest is None:
                return
            shard = rest["shard"].to_numpy()
            starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.array([], int)
            # The last shard may go on in the next batch.
            done = len(shard) if frame is None else int(starts[-1]) if len(starts) else 0
            codes = rest["code"].to_numpy()
            found = []
            for low, high in zip(starts, np.r_[starts[1:], len(shard)]):
                if high <= done and high - low > 1:
                    part = codes[low:high]
                    found += [(part[a], part[b]) for a, b in near_links(part.view(np.uint64), reach)]
            if found:
                yield pd.DataFrame({"a": np.concatenate([x[0] for x in found]), "b": np.concatenate([x[1] for x in found])})
            rest = rest.iloc[done:]

    return search


def with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from frames
    yield None


def fingerprint_groups(marked: DataFrame, reach: int) -> DataFrame:
    """Rows (code, first) for each fingerprint of ``marked`` (key, text_id, code).

    ``first`` is the row of the fingerprint's group with the least key, then the least text hash; rows without a
    key come last.
    """
    row = F.struct(F.col("key").isNull().alias("keyless"), "key", "text_id")
    codes = stored(marked.groupBy("code").agg(F.min(row).alias("first")), "codes")
    sent = codes.select("code", F.explode(block_pairs(F.col("code"), reach)).alias("shard"))
    links = sent.repartition("shard").sortWithinPartitions("shard").mapInPandas(shard_links(reach), "a long, b long")
    linked = connected_components(links)
    grouped = codes.join(linked, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("component", "code").alias("group"))
    grouped = stored(grouped, "groups")
    return grouped.drop("first").join(grouped.groupBy("group").agg(F.min("first").alias("first")), "group").drop("group")


def marked_rows(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    return stored(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"),
                              fingerprint_column(F.col(text), shingle).alias("code")), "fingerprints")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, reach: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: key, ``fingerprint`` (long) and ``component_id``, the least key of its group.

    Documents are linked when their fingerprints differ in at most ``reach`` bits; groups follow the links
    to any length. Null and wordless texts have fingerprint 0 and are linked like others. Rows without a key
    link others too, but have no ``component_id`` themselves.
    """
    marked = marked_rows(docs, key, text, shingle)
    groups = fingerprint_groups(marked, reach).select(F.col("code").alias("_code"), F.col("first.key").alias("least"))
    return marked.join(groups, F.col("code") == F.col("_code")).select(
        F.col("key").alias(key), F.col("code").alias("fingerprint"),
        F.when(F.col("key").isNotNull(), F.col("least")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                            reach: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the least key, then the least text hash.

    Groups depend on texts alone: different texts that share a key are kept apart, and copies without any key
    are copies. Null and wordless texts are one group.
    """
    groups = fingerprint_groups(marked_rows(docs, key, text, shingle), reach)
    first = groups.select(F.col("first.key").alias("_key"), F.col("first.text_id").alias("_text_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("text_id"))
    chosen = rows.join(first, F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_id") == F.col("_text_id")), "left_semi")
    return chosen.dropDuplicates(["key", "text_id"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near-duplicates it belongs to."""
    code = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return near_duplicate_groups(read_documents(spark, root)).select("doc_id", code, "component_id")
