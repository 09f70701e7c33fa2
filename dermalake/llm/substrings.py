"""Removal of long passages that occur more than once anywhere in a corpus.

A passage is repeated if a window of 35 words also starts elsewhere. Grouping every window would shuffle
many times the corpus, so count-min sketches come first: each partition counts, in a few rows of cells, one
anchor for each window (the window's smallest hash of eight words, so that neighbouring windows mostly
share it), and the sketches are merged. A merged count is never too low, so a window whose anchor was
counted once is unique. Only the others are grouped exactly. Groups of one are the sketch's errors; they
are handed back to their text, and what remains there is repeated.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.llm.text import read_documents
from dermalake.sources.tables import stored

WINDOW = 35  # words
ANCHOR = 8  # words
ROWS = 2  # of the sketch
SEGMENT_BITS = 20  # cells of the sketch that are merged together: 1,048,576
MOST_BITS = 31  # cells in a row of the largest sketch, whose bitmaps take 256 MB a row


@functools.cache
def byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@functools.lru_cache(4)
def powers(seed: int, inverse: bool, bits: int) -> np.ndarray:
    """0th to (2 ** bits)th power of an odd number, or of its inverse, modulo 2 ** 64."""
    base = int(np.random.default_rng([seed, 7]).integers(2**62, 2**63)) | 5
    steps = np.full(2**bits + 1, pow(base, -1, 2**64) if inverse else base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Words:
    """The words of one text, joined by single blanks, and hashes of any run of them."""

    def __init__(self, text: str | None):
        self.data = b" ".join((text or "").encode().split())
        self.codes = np.frombuffer(self.data, np.uint8)
        blanks = np.flatnonzero(self.codes == 32)
        self.starts = np.r_[0, blanks + 1] if len(self.codes) else blanks
        self.ends = np.r_[blanks, len(self.codes)] if len(self.codes) else blanks
        self.sums: dict[int, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, width: int, seed: int) -> np.ndarray:
        """Hash of each run of ``width`` words; equal runs have equal hashes, wherever they stand."""
        bits = max(16, int(len(self.codes)).bit_length())
        if seed not in self.sums:
            terms = byte_values(seed)[self.codes] * powers(seed, True, bits)[:len(self.codes)]
            self.sums[seed] = np.r_[np.uint64(0), np.cumsum(terms, dtype=np.uint64)]
        first, end = self.starts[:len(self) - width + 1], self.ends[width - 1:]
        found = (self.sums[seed][end] - self.sums[seed][first]) * powers(seed, False, bits)[first]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over each ``width`` neighbours, in log(width) steps."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def anchors(words: Words) -> np.ndarray:
    """For each window the smallest hash of ``ANCHOR`` words inside it."""
    return sliding(words.hashes(ANCHOR, 0), WINDOW - ANCHOR + 1, np.minimum)


def cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (hashes * np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)[row])) >> np.uint64(64 - bits)


def anchor_places(words: Words) -> np.ndarray:
    """Hashes at the places that are the anchor of a window around them, each place once."""
    span = WINDOW - ANCHOR + 1
    least = np.pad(anchors(words), span - 1)  # padding never exceeds a real hash
    here = words.hashes(ANCHOR, 0)
    return here[sliding(least, span, np.maximum) == here]


def partition_sketches(bits: int):
    """Task function over rows (text): the partition's counts as (segment, once, often) of cell numbers."""

    def packed(hashes: np.ndarray) -> Iterator[dict]:
        for row in range(ROWS):
            found, n = np.unique(cells(hashes, row, bits), return_counts=True)
            segment = (found >> np.uint64(SEGMENT_BITS)).astype(np.int64)
            offset = (found & np.uint64(2**SEGMENT_BITS - 1)).astype(np.uint32)
            starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]]) if len(found) else []
            for low, high in zip(starts, np.r_[starts[1:], len(found)].astype(int)):
                part, often = offset[low:high], n[low:high] > 1
                yield {"segment": (row << (bits - SEGMENT_BITS)) + int(segment[low]),
                       "once": part[~often].tobytes(), "often": part[often].tobytes()}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for frame in frames:
            for text in frame["text"]:
                words = Words(text)
                if len(words) >= WINDOW:
                    waiting.append(anchor_places(words))
                    size += len(waiting[-1])
                if size > 4_000_000:
                    yield pd.DataFrame(packed(np.concatenate(waiting)))
                    waiting, size = [], 0
        if waiting:
            yield pd.DataFrame(packed(np.concatenate(waiting)))

    return count


def merge_sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by segment in; one bitmap of the cells counted more than once per segment out."""
    at, seen, often = None, None, None
    ended = lambda: pd.DataFrame({"segment": [at], "often": [np.packbits(often, bitorder="little").tobytes()]})
    for frame in frames:
        for row in frame.itertuples():
            if row.segment != at:
                if at is not None:
                    yield ended()
                at, seen, often = row.segment, np.zeros(2**SEGMENT_BITS, bool), np.zeros(2**SEGMENT_BITS, bool)
            once = np.frombuffer(row.once, np.uint32)
            often[once[seen[once]]] = True
            often[np.frombuffer(row.often, np.uint32)] = True
            seen[once] = True
            seen[np.frombuffer(row.often, np.uint32)] = True
    if at is not None:
        yield ended()


def repeated_cells(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """Size of the sketch's rows in bits, and a bitmap of the cells that hold more than one anchor.

    A row has about four cells for each anchor of the corpus, up to a fixed limit. Beyond it the sketch
    errs more often, which costs time in the exact grouping, but no repeats.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = min(MOST_BITS, max(SEGMENT_BITS, int(size // 22).bit_length()))
    sketches = docs.select(F.col(text).alias("text")).mapInPandas(
        partition_sketches(bits), "segment long, once binary, often binary")
    merged = sketches.repartition("segment").sortWithinPartitions("segment").mapInPandas(
        merge_sketches, "segment long, often binary")
    bitmap = np.zeros((ROWS << (bits - SEGMENT_BITS), 2**SEGMENT_BITS // 8), np.uint8)
    for row in merged.toLocalIterator():
        bitmap[row["segment"]] = np.frombuffer(row["often"], np.uint8)
    return bits, bitmap.reshape(-1)


def maybe_repeated(words: Words, bits: int, bitmap: np.ndarray) -> np.ndarray:
    """Starts of the windows whose anchor the sketch has counted more than once."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64)
    least = anchors(words)
    often = np.ones(len(least), bool)
    for row in range(ROWS):
        cell = cells(least, row, bits) + np.uint64(row << bits)
        often &= (bitmap[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) % 2 == 1
    return np.flatnonzero(often)


def candidate_windows(bits: int, sketch):
    """Task function over rows (text_id, text): 128-bit hash and place of each window not known to be unique."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            waiting, size = [], 0
            for text_id, text in zip(frame["text_id"], frame["text"]):
                words = Words(text)
                at = maybe_repeated(words, bits, sketch.value)
                if len(at):
                    a, b = (words.hashes(WINDOW, seed)[at].view(np.int64) for seed in (0, 1))
                    waiting.append(pd.DataFrame({"a": a, "b": b, "text_id": text_id, "start": at.astype(np.int32)}))
                    size += len(at)
                if size > 200_000:
                    yield pd.concat(waiting)
                    waiting, size = [], 0
            if waiting:
                yield pd.concat(waiting)

    return find


def cut_repeats(bits: int, sketch):
    """Task function over rows (key, text, unique): the text without its repeated passages, and counts."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for key, text, unique in zip(frame["key"], frame["text"], frame["unique"]):
                words = Words(text)
                at = maybe_repeated(words, bits, sketch.value)
                if unique is not None:
                    at = np.setdiff1d(at, unique)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
                left = edges.cumsum()[:-1] == 0
                kept = words.data if left.all() else b" ".join(w for w, stays in zip(words.data.split(), left) if stays)
                out.append((key, len(words), int((~left).sum()), kept.decode()))
            yield pd.DataFrame(out, columns=["key", "n_words", "n_removed", "kept_text"])

    return cut


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_words``, ``n_removed``, ``kept_text`` (words joined by single blanks).

    Every word inside a window that also starts anywhere else, in the same text or another, is removed, so
    exact copies of a text lose all of it. Null texts have no words.
    """
    spark = docs.sparkSession
    bits, bitmap = repeated_cells(docs, text)
    sketch = spark.sparkContext.broadcast(bitmap)
    # A text with a unique window stands in one row only, so its hash names it.
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    windows = texts.select("text_id", "text").mapInPandas(
        candidate_windows(bits, sketch), "a long, b long, text_id long, start int")
    alone = (
        windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("text_id").alias("text_id"), F.min("start").alias("start"))
        .where("n = 1").groupBy("text_id").agg(F.collect_list("start").alias("unique"))
    )
    rows = texts.join(stored(alone, "unique-windows"), "text_id", "left").select("key", "text", "unique")
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInPandas(
        cut_repeats(bits, sketch), f"key {kind}, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a digest of what is kept."""
    cut = remove_repeated_passages(read_documents(spark, root))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
