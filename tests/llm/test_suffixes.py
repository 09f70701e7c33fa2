"""Removal of repeated strings against a plain version, on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from dermalake.llm import suffixes
from tests.llm import brute
from tests.llm.test_documents import COPIED, LONG, TEXTS, prose


def found(docs):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], brute.hashlib.sha256(r["kept"]).hexdigest())
            for r in suffixes.remove_repeated_strings(docs).collect()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passage = prose(70, 40)
    near = [COPIED[:p] + rng.choice("äxyz") + COPIED[p + 1:] for p in rng.sample(range(len(COPIED)), 30)]
    return TEXTS | {
        20: "é" * 49 + "aa", 21: "é" * 60, 22: "ab" * 300, 23: "ba" * 300, 24: "x" * 99, 25: "x" * 100, 26: "x" * 101, 27: "\0" * 150,
        -5: LONG[500:599], -6: LONG[700:800], -7: passage[:120] + "." + passage[100:],
    } | {100 + i: text for i, text in enumerate(near)} | {200 + i: prose(200 + i, 30) + passage + prose(300 + i, 9) for i in range(20)}


def test_equal_to_plain_version(documents, texts):
    assert found(documents(texts)) == brute.without_earlier_strings(texts)


def test_small_blocks_and_pieces(documents, texts, monkeypatch):
    # Task functions are rebuilt from these numbers, so that texts and tokens cross their limits.
    for name, value in {"BLOCK": 512, "ROWS": 7}.items():
        monkeypatch.setattr(suffixes, name, value)
    cuts = suffixes.splitters(documents(texts).select(F.coalesce("text", F.lit("")).cast("binary").alias("data")))
    want = brute.without_earlier_strings(texts)
    rows = sorted((k, i, (t or "").encode()) for i, (k, t) in enumerate(texts.items()))
    batch = lambda some: suffixes.pa.RecordBatch.from_arrays(
        [suffixes.pa.array(c, t) for c, t in zip(zip(*some), ("int64", "int32", "binary"))], ["key", "text_id", "data"])
    seen, places = brute.Counter(), {}
    for row in suffixes.pa.Table.from_batches(list(suffixes.token_places(iter([batch(rows[::3]), batch(rows[1::3]), batch(rows[2::3])])))).to_pylist():
        seen[row["token"]] += 1
        places.setdefault(row["key"], []).append((row["token"], row["place"]))
    again = {k: [p for token, p in found if p is not None and (token is None or seen[token] > 1)] for k, found in places.items()}
    rows = [(*row, again.get(row[0], [])) for row in rows]
    batch = lambda some: suffixes.pa.RecordBatch.from_arrays(
        [suffixes.pa.array(c, t) for c, t in zip(zip(*some), ("int64", "int32", "binary", suffixes.pa.list_(suffixes.pa.int64())))],
        ["key", "text_id", "data", "places"])
    table = suffixes.pa.Table.from_batches(list(suffixes.suffixes(cuts)(iter([batch(rows[::2]), batch(rows[1::2])]))))
    ordered = table.sort_by([("suffix", "ascending")])
    spans = {}
    for out in suffixes.repeats(iter(ordered.to_batches(max_chunksize=5))):
        for r in out.to_pylist():
            spans.setdefault(r["key"], []).append(r)
    for key, _, data, _ in rows:
        gone = {i for s in spans.get(key, []) for i in range(s["start"], s["stop"])}
        assert len(gone) == want[key][1]


def test_rows_without_id_and_repeated_ids(documents):
    # Made-up ids: missing, repeated with the same text, repeated with another text
    docs = documents([(None, COPIED, "en", "s"), (7, COPIED, "en", "s"), (7, COPIED, None, None), (8, LONG, "en", "s"), (8, LONG[:300], "en", "s")])
    rows = suffixes.remove_repeated_strings(docs.withColumn("spans", F.lit("mine"))).collect()
    left = sorted((r["doc_id"] is None, r["doc_id"], len(r["kept"])) for r in rows if r["doc_id"] != 8)
    assert left == [(False, 7, len(COPIED)), (False, 7, len(COPIED)), (True, None, 0)]
    assert sum(len(r["kept"]) for r in rows if r["doc_id"] == 8) in (len(LONG), len(LONG) + 300 - 300)


def test_no_documents(documents):
    assert suffixes.remove_repeated_strings(documents([])).collect() == []
