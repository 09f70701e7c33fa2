"""Language identification with string kernels.

Two texts are as similar as the sets of one- to three-letter sequences they share (a blended-spectrum
kernel on presence, normalised). A bounded sample of labelled texts serves as landmarks; the Nyström method
turns similarities to them into features, on which one ridge regression per language is fitted. Texts are
scored whole, in batches of matrix products.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dermalake.llm.text import read_documents
from dermalake.sources.tables import stored

UNKNOWN = "und"
LONGEST = 3  # letters in a sequence
BUCKETS = 8192  # for hashed sequences
PER_LANGUAGE = 300  # labelled texts that the model is fitted on, at most
LANDMARKS = 128
PENALTY = 0.1
BATCH = 256  # texts per matrix product


@functools.cache
def letters() -> np.ndarray:
    """Each code point's lower-case letter; 32 for anything but letters."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def sequences(text: str | None) -> np.ndarray | None:
    """Which buckets hold a sequence of the text; None without a letter."""
    codes = letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    words = codes != 32
    if not words.any():
        return None
    # One blank between words, and at both ends.
    codes = np.r_[np.uint32(32), codes[words | np.r_[False, words[:-1]]], np.uint32(32)]
    present = np.zeros(BUCKETS, bool)
    rolled = np.zeros(len(codes), np.uint32)
    for width in range(1, LONGEST + 1):
        rolled = (rolled[:-1] if width > 1 else rolled) * np.uint32(0x01000193) + codes[width - 1:]
        present[(rolled * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)] = True
    return present


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared sequences over the geometric mean of the two texts' numbers of sequences."""
    a, b = a.astype(np.float32), b.astype(np.float32)
    return (a @ b.T) / np.sqrt(np.outer(a.sum(1), b.sum(1)))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its regression value, held to 0 to 1."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts), BATCH):
            rows = [(i, x) for i, t in enumerate(texts[start:start + BATCH], start) if (x := sequences(t)) is not None]
            if rows and self.languages:
                values = kernel(np.stack([x for _, x in rows]), self.landmarks) @ self.weights
                for (i, _), best, value in zip(rows, values.argmax(1), values.max(1)):
                    names[i], scores[i] = self.languages[best], min(1.0, max(0.0, float(value)))
        return names, scores


def fit(present: np.ndarray, labels: list[str]) -> LanguageModel:
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), bool), np.zeros((0, 0)))
    marks = present[:LANDMARKS]
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(float))
    use = values > 1e-6 * values.max()
    root = vectors[:, use] / np.sqrt(values[use])
    features = kernel(present, marks) @ root
    wanted = np.array([[label == language for language in languages] for label in labels], float)
    solved = np.linalg.solve(features.T @ features + PENALTY * np.eye(features.shape[1]), features.T @ wanted)
    return LanguageModel(languages, marks, (root @ solved).astype(np.float32))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on at most ``PER_LANGUAGE`` rows of each language, chosen by a hash of their key.

    Only the sampled texts' presence bits (1 KB each) reach the driver. Rows without a label or a letter
    are not learned from.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([None if (x := sequences(t)) is None else np.packbits(x).tobytes() for t in texts], dtype=object)

    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key"))
    chosen = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang")).withColumn("at", order)
    chosen = stored(chosen.where(F.col("at") <= PER_LANGUAGE), "language-sample").withColumnRenamed("lang", "label")
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
    found = rows.select("at", "label", packed("text").alias("bits")).where("bits is not null").toPandas()
    found = found.sort_values(["at", "label", "bits"])  # languages take turns, so all are among the landmarks
    present = np.unpackbits(np.frombuffer(b"".join(found["bits"]), np.uint8)).reshape(len(found), BUCKETS)
    return fit(present.astype(bool), list(found["label"]))


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) of a text: ``und`` and 0 if it is null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(list(texts))
        return pd.DataFrame({"lang": names, "score": scores})

    return predicted(text)


def fold(key: Column) -> Column:
    """0, 1 or 2 by the key; fold 1 is held out from training."""
    return F.crc32(key.cast("string").cast("binary")) % 3


def train_on_folds(docs: DataFrame) -> LanguageModel:
    return train(docs.where(F.coalesce(fold(F.col("doc_id")) != 1, F.lit(True))))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the two thirds that aren't held out."""
    docs = read_documents(spark, root)
    found = identify(train_on_folds(docs), F.col("text"))
    return docs.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
