"""Scores of texts against a plain version and against shuffled words, on made-up languages."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dermalake.llm import likelihood as lm
from tests.llm import brute


def speaker(alphabet, seed, vocabulary=60):
    """Invented language in which three words can follow each word."""
    rng = random.Random(seed)
    names = ["".join(rng.choices(alphabet, k=5)) for _ in range(vocabulary)]
    follow = [rng.sample(range(vocabulary), 3) for _ in names]

    def say(n):
        at, out = 0, []
        for _ in range(n):
            at = rng.choice(follow[at])
            out.append(names[at])
        return " ".join(out)

    return say


@pytest.fixture(scope="module")
def corpus():
    latin, han = speaker("abcdefghi", 1), speaker("天地玄黃宇宙洪荒日月盈昃", 2)
    return latin, han, {i: (latin, han)[i % 2](200) for i in range(600)} | {900: None, 901: " \n", 902: latin(30_000)}


def scores(docs, model):
    return {r["doc_id"]: tuple(r["s"]) for r in docs.select("doc_id", lm.pseudo_likelihood(docs, model, F.col("text")).alias("s")).collect()}


def test_prose_beats_shuffled_words_in_any_script(documents, corpus):
    latin, han, texts = corpus
    model = lm.train(documents(texts))
    asked = {}
    for i, say in enumerate((latin, han)):
        prose = say(300).split()
        asked |= {10 * i: " ".join(prose), 10 * i + 1: " ".join(random.Random(i).sample(prose, 300))}
    got = scores(documents(asked | {50: None, 51: "", 52: "never seen"}), model)
    assert all(got[k][1] / 300 > got[k + 1][1] / 300 + 2 for k in (0, 10))
    assert got[50] == got[51] == (0, 0.0) and got[52][0] == 2 and got[52][1] < 0


def test_network_learns_from_all_texts(documents, monkeypatch):
    """Training starts with a few words of the first language; the second one stands in other texts only."""
    monkeypatch.setattr(lm, "START", 300)
    monkeypatch.setattr(lm, "LARGE_BATCH", 512)
    first, second = speaker("abcdefghi", 1), speaker("天地玄黃宇宙洪荒日月盈昃", 2)
    model = lm.train(documents({i: (first if i < 300 else second)(200) for i in range(1500)}))
    prose = second(300).split()
    got = scores(documents({0: " ".join(prose), 1: " ".join(random.Random(0).sample(prose, 300))}), model)
    assert got[0][1] / 300 > got[1][1] / 300 + 2


def test_score_equals_plain_version(documents, corpus):
    latin, _, texts = corpus
    docs = documents(texts)
    known, net = model = lm.train(docs)
    counts = Counter(w for t in texts.values() for w in brute.words(t))
    total = counts.total() + 1
    text = latin(40) + " unseen"
    hashes = documents({1: text}).select(lm.word_hashes(F.col("text")).alias("h")).first()["h"]
    around, want = [0, 0, *hashes, 0, 0], 0.0
    table = lambda rows, h: rows[(h % 2**64 * 0x9E3779B97F4A7C15 % 2**64) >> 50] + rows[((h % 2**64 * 0x9E3779B97F4A7C15 % 2**64) >> 36) % lm.TABLE]
    for i, word in enumerate(text.split()):
        beside = [around[i], around[i + 1], around[i + 3], around[i + 4]]
        hidden = [math.tanh(sum(table(net.around, h)[k] * net.place[j, k] for j, h in enumerate(beside))) for k in range(lm.WIDTH)]
        own = table(net.middle, around[i + 2])
        want += min(0, math.log(max(counts[word], 1) / total) + sum(h * o for h, o in zip(hidden, own)) + own[-1])
    assert scores(documents({1: text}), model)[1] == (41, pytest.approx(want, rel=1e-4))


def test_vocabulary_grows_up_to_its_limit(documents, corpus):
    docs = documents(corpus[2])
    counts = Counter(w for t in corpus[2].values() for w in brute.words(t))
    assert len(lm.frequencies(docs, "text").hashes) == len(counts)
    some = lm.frequencies(docs, "text", most=50)
    assert 0 < len(some.hashes) <= 50
    listed = lm.np.exp(some.logs.astype(float)).sum()
    assert listed + (len(counts) - len(some.hashes) + 1) * math.exp(some.rare) == pytest.approx(1, abs=1e-3)
    assert some.logs.min() > some.rare


def test_long_texts_are_scored_whole(documents, corpus, monkeypatch):
    model = lm.train(documents(corpus[2]))
    text = lm.np.random.default_rng(1).integers(1, 99, 1000)
    whole = model.score(lm.joined([text, text[:5]]))
    monkeypatch.setattr(lm, "CHUNK", 7)
    assert lm.np.allclose(model.score(lm.joined([text, text[:5]])), whole, atol=1e-4)
