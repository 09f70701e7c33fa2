"""Scoring texts by masked pseudo-likelihood.

The score of a text is the sum, over all of its words, of the log-probability of the word given the words on
both sides of it. That probability is the word's frequency, counted over all texts, times what its surroundings
make of it. The second factor comes from a small network, trained with numpy to tell words in their place from
words drawn by frequency (noise-contrastive estimation), so it needs no sum over the whole vocabulary.

The vocabulary grows with the corpus. Beyond its limit the rarest words share the frequency that is left to
them, but keep their own vectors: a word's vector is the sum of two rows, picked by its hash, of a fixed table.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.llm.text import read_documents, words
from dermalake.sources.tables import stored

MOST_WORDS = 2**21  # with a frequency of their own: 24 MB
SIDE = 2  # words on each side
TABLE = 2**14  # rows that vectors are put together from
WIDTH = 16
START = 500_000  # words that all tasks' training starts from
NOISE = 5  # draws for each word
GROUP, DRAWN = 64, 32  # neighbouring words, and the words drawn for all of them
BATCH = 4_096  # words in one step of the start
LARGE_BATCH = 16_384  # afterwards
PASSES = 2  # over the words of the start
TASK_BYTES = 2**26  # of text, at least, where there are more tasks than cores
PARTS = 128  # that a network is cut into to be merged
CHUNK = 200_000  # words handled at once
EDGE = np.int64(0)  # stands before and after a text


class Frequencies(NamedTuple):
    """Log-frequency of each word; ``rare`` is that of any word that isn't listed."""

    hashes: np.ndarray
    logs: np.ndarray
    rare: float

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), self.rare, np.float32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.logs[at], np.float32(self.rare))

    def drawing(self, seed: int = 0) -> Callable[[int], np.ndarray]:
        """Draws words by frequency. For those that aren't listed stands any hash, as theirs may be any."""
        rng, upto, hashes = np.random.default_rng(seed), np.exp(self.logs.astype(float)).cumsum(), np.r_[self.hashes, EDGE]

        def draw(n: int) -> np.ndarray:
            at = np.searchsorted(upto, rng.random(n))
            return np.where(at < len(upto), hashes[at], rng.integers(-2**63, 2**63 - 1, n))

        return draw


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def frequencies(docs: DataFrame, text: str, most: int = MOST_WORDS) -> Frequencies:
    """Count every word of every text; the ``most`` most frequent ones, with ties left out, are listed."""
    each = docs.select(F.explode(word_hashes(F.col(text))).alias("word"))
    counts = stored(each.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    grade = F.floor(16 * F.log2("n")).alias("grade")  # few, whatever the counts
    grades = counts.groupBy(grade).agg(F.count("*").alias("kinds"), F.sum("n").alias("n"), F.min("n").alias("least"))
    total, kinds, n, least = 0, 0, 0, 1
    rows = sorted(grades.collect(), reverse=True)
    total = sum(r["n"] for r in rows)
    for row in rows:
        if kinds + row["kinds"] > most:
            break
        kinds, n, least = kinds + row["kinds"], n + row["n"], row["least"]
    left = sum(r["kinds"] for r in rows) - kinds

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"words": [frame["word"].to_numpy(np.int64).tobytes()], "counts": [frame["n"].to_numpy(np.int64).tobytes()]})

    listed = counts.where(F.col("n") >= least) if kinds else counts.limit(0)
    packed = listed.mapInPandas(pack, "words binary, counts binary").collect()
    hashes, counted = (np.frombuffer(b"".join(r[c] for r in packed), np.int64) for c in ("words", "counts"))
    by = np.argsort(hashes)
    # Words never seen count like one rare word more.
    rare = np.log((total - n + 1) / (left + 1) / (total + 1))
    return Frequencies(hashes[by], np.log(counted[by] / (total + 1)).astype(np.float32), float(rare))


class Network:
    """How much more likely a word is in its place than anywhere, as a logarithm."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.around = rng.normal(0, 0.3, (TABLE, WIDTH)).astype(np.float32)
        self.middle = np.zeros((TABLE, WIDTH + 1), np.float32)  # the last column is a word's own weight
        self.place = np.ones((2 * SIDE, WIDTH), np.float32)
        self.speeds = {k: np.full_like(getattr(self, k), 1e-2) for k in ("around", "middle", "place")}

    @staticmethod
    def rows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = hashes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(50)).astype(np.int64), (mixed >> np.uint64(36)).astype(np.int64) % TABLE

    def inputs(self, hashes: np.ndarray) -> np.ndarray:
        first, second = self.rows(hashes)
        return self.around.take(first, 0) + self.around.take(second, 0)

    def gains(self, hidden: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        first, second = self.rows(hashes)
        vectors = self.middle.take(first, 0) + self.middle.take(second, 0)
        return (hidden * vectors[:, :-1]).sum(1) + vectors[:, -1]

    def move(self, name: str, slope: np.ndarray, *rows: np.ndarray) -> None:
        """One step of Adagrad. Each line of ``slope`` is for one row of each of ``rows``, which may repeat."""
        every = np.concatenate(rows).astype(np.uint16)
        order = np.argsort(every, kind="stable")
        every = every[order]
        starts = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
        rows, slope = every[starts].astype(np.int64), np.add.reduceat(slope.take(order % len(slope), 0), starts, axis=0)
        speed = self.speeds[name][rows] + slope**2
        self.speeds[name][rows] = speed
        getattr(self, name)[rows] += 0.3 * slope / np.sqrt(speed)

    def fit(self, text: np.ndarray, draw: Callable[[int], np.ndarray], batch: int = BATCH) -> None:
        """Train once on every word of ``text``, which starts and ends with ``SIDE`` edges.

        ``GROUP`` neighbouring words are told from the same ``DRAWN`` words, each of which counts for several draws.
        """
        text = np.r_[text, np.full(-(len(text) - 2 * SIDE) % GROUP, EDGE)]
        beside = [step for step in range(2 * SIDE + 1) if step != SIDE]
        for low in range(0, len(text) - 2 * SIDE, batch):
            near = text[low:low + batch + 2 * SIDE]
            here = near[SIDE:-SIDE]
            n, real = len(here), (here != EDGE).astype(np.float32)[:, None]
            one, two = self.rows(near)
            inputs = self.around.take(one, 0) + self.around.take(two, 0)
            hidden = np.tanh(sum(inputs[step:step + n] * self.place[i] for i, step in enumerate(beside)))
            drawn = draw(n // GROUP * DRAWN)
            first, second = (np.concatenate([a[SIDE:-SIDE], b]) for a, b in zip((one, two), self.rows(drawn)))
            vectors = self.middle.take(first, 0) + self.middle.take(second, 0)
            own, others = vectors[:n], vectors[n:].reshape(-1, DRAWN, WIDTH + 1)
            odds = (hidden * own[:, :-1]).sum(1, keepdims=True) + own[:, -1:]
            right = real * (1 - likely(odds))
            grouped = hidden.reshape(-1, GROUP, WIDTH)
            odds = grouped @ others[:, :, :-1].transpose(0, 2, 1) + others[:, None, :, -1]
            wrong = likely(odds) * real.reshape(-1, GROUP, 1) * np.float32(-NOISE / DRAWN)
            back = (right * own[:, :-1] + (wrong @ others[:, :, :-1]).reshape(n, WIDTH)) * (1 - hidden**2)
            slope = np.empty((len(first), WIDTH + 1), np.float32)
            slope[:n, :-1], slope[:n, -1:] = hidden * right, right
            slope[n:, :-1], slope[n:, -1] = (wrong.transpose(0, 2, 1) @ grouped).reshape(-1, WIDTH), wrong.sum(1).ravel()
            spread = np.zeros_like(inputs)
            for i, step in enumerate(beside):
                spread[step:step + n] += back * self.place[i]
            place = np.array([(back * inputs[step:step + n]).sum(0) for step in beside])
            self.move("middle", slope, first, second)
            self.move("around", spread, one, two)
            self.move("place", place, np.arange(2 * SIDE))


def likely(gain: np.ndarray) -> np.ndarray:
    """Probability that a word was found in its place and not drawn."""
    return 1 / (1 + np.exp(np.clip(np.float32(np.log(NOISE)) - gain, -30, 30)))


class Model(NamedTuple):
    frequencies: Frequencies
    network: Network

    def score(self, text: np.ndarray) -> np.ndarray:
        """Log-probability of each word; edges have none. ``text`` starts and ends with ``SIDE`` edges."""
        result = np.zeros(len(text))
        for low in range(SIDE, len(text) - SIDE, CHUNK):
            high = min(low + CHUNK, len(text) - SIDE)
            inputs = self.network.inputs(text[low - SIDE:high + SIDE])
            beside = [step for step in range(2 * SIDE + 1) if step != SIDE]
            hidden = np.tanh(sum(inputs[step:step + high - low] * self.network.place[i] for i, step in enumerate(beside)))
            here = text[low:high]
            result[low:high] = np.minimum(self.frequencies.of(here) + self.network.gains(hidden, here), 0) * (here != EDGE)
        return result


def joined(texts: list[np.ndarray]) -> np.ndarray:
    edges = np.full(SIDE, EDGE)
    return np.concatenate([edges, *(part for text in texts for part in (text, edges))])


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count the words of all texts, and train the network on all of them.

    Training starts with about ``START`` words of texts picked by chance, so that the tasks, each of which then goes
    on with its own texts, end up with networks that can be merged.
    """
    known = frequencies(docs, text)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    hashed = docs.select(word_hashes(F.col(text)).alias("words"))
    # The first texts are cut off only where long ones exceed the start.
    some = hashed.sample(min(1.0, 6 * START / max(total, 1)), seed=3)
    first, size = [], 0
    for row in some.where(F.size("words") > 0).toLocalIterator():
        first.append(np.array(row["words"], np.int64)[:START - size])
        size += len(first[-1])
        if size >= START:
            break
    network, draw = Network(), known.drawing()
    for _ in range(PASSES):
        network.fit(joined(first), draw)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES)
    return Model(known, trained_on_all(hashed.coalesce(tasks), known, network))


def trained_on_all(hashed: DataFrame, known: Frequencies, start: Network) -> Network:
    """Every task trains ``start`` on all of its texts; then each row of the tables moves as in the tasks' mean.

    A task counts by how much it has learned about the row, so rare words aren't held back by tasks without them.
    """
    shared = hashed.sparkSession.sparkContext.broadcast((known, start))

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, start = shared.value
        task = TaskContext.get().partitionId()
        network, draw, waiting = copy.deepcopy(start), known.drawing(task + 1), []
        for frame in frames:
            for words in frame["words"]:
                waiting.append(np.asarray(words, np.int64))
                if sum(map(len, waiting[-1:])) > CHUNK or len(waiting) == 1_000:
                    network.fit(joined(waiting), draw, LARGE_BATCH)
                    waiting = []
        network.fit(joined(waiting), draw, LARGE_BATCH)
        for name, speed in network.speeds.items():
            weight = (speed - start.speeds[name]).sum(1)
            moved = (getattr(network, name) - getattr(start, name)) * weight[:, None]
            for part, rows in enumerate(np.array_split(np.c_[weight, moved].astype(np.float32), PARTS)):
                if rows.any():
                    yield pd.DataFrame({"name": [name], "part": [part], "task": [task], "sums": [rows.tobytes()]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(s, np.float32).astype(float) for s in frame.sort_values("task")["sums"])
        return frame[["name", "part"]].head(1).assign(sums=[sums.tobytes()])

    moves = hashed.where(F.size("words") > 0).mapInPandas(learn, "name string, part int, task int, sums binary")
    merged = copy.deepcopy(start)
    for row in moves.groupBy("name", "part").applyInPandas(add, "name string, part int, sums binary").collect():
        rows = np.array_split(getattr(merged, row["name"]), PARTS)[row["part"]]  # a view
        sums = np.frombuffer(row["sums"]).reshape(len(rows), -1)
        rows += sums[:, 1:] / np.maximum(sums[:, :1], 1e-30)
    return merged


def pseudo_likelihood(docs: DataFrame, model: Model, text: Column) -> Column:
    """Struct (n_words, log_likelihood) of a text; 0 and 0.0 for a null text or one without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_words long, log_likelihood double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        sizes, sums, waiting = texts.map(len).to_numpy(), [], []
        for i, hashes in enumerate(texts):
            waiting.append(np.asarray(hashes, np.int64))
            if i + 1 == len(texts) or sum(map(len, waiting[-1:])) > CHUNK or len(waiting) == 200:
                ends = np.cumsum([0, *(len(w) + SIDE for w in waiting)])
                upto = np.r_[0, shared.value.score(joined(waiting)).cumsum()]
                sums += list(upto[ends[1:]] - upto[ends[:-1]])
                waiting = []
        return pd.DataFrame({"n_words": sizes, "log_likelihood": np.array(sums, float)})

    return scored(word_hashes(text))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-likelihood, in all and per word, under a model of the whole corpus."""
    docs = read_documents(spark, root)
    found = docs.select("doc_id", pseudo_likelihood(docs, train(docs), F.col("text")).alias("found"))
    mean = F.when(F.col("found.n_words") > 0, F.col("found.log_likelihood") / F.col("found.n_words"))
    return found.select("doc_id", "found.*", mean.alias("per_word"))
