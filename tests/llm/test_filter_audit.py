"""The filter audit against runs of all 120 orders, on small made-up documents."""

import random

from pyspark.sql import functions as F

from dermalake.llm import filter_audit
from tests.llm import brute
from tests.llm.test_documents import TEXTS, prose


def test_equal_to_running_every_order(documents):
    rng = random.Random(4)
    texts = list(TEXTS.values()) + [prose(i, rng.choice([150, 250]), rng.choice([40, 3000])) + rng.choice(["", " #", " ABC" * 30]) for i in range(60)]
    rows = [(i, t, rng.choice(["a", "b", "", None]), rng.random() < 0.4, rng.random() < 0.2) for i, t in enumerate(texts + texts[::3])]
    docs = documents([(k, t, None, part) for k, t, part, _, _ in rows])
    marks = {k: (good, toxic) for k, _, _, good, toxic in rows}
    labels = docs.sparkSession.createDataFrame([(k, *v) for k, v in marks.items()], "doc_id long, good boolean, toxic boolean")
    got = filter_audit.audit_filters(filter_audit.failed_filters(docs).join(labels, "doc_id"), "ABCDE").collect()
    want = brute.audited_filters(rows)
    assert len(got) == len(want) == 3 * 600 and {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def test_shares_of_any_number_of_filters():
    # Worked out by hand: both filters remove the same 4 documents, the second 2 more.
    fails = {0b11: (4, 0, 0), 0b10: (2, 1, 0), 0: (5, 0, 0)}
    assert {row[0]: row[-1] for row in filter_audit.steps("xy", fails) if row[1] == 1} == {"xy": 4, "yx": 8}
    # A filter that adds 1 whenever it joins gets 1, the others nothing.
    assert [sum(w[s] for s in range(16) if s & 2) for w in filter_audit.fair_share_weights(4)] == [0, 1, 0, 0]


def test_copies_without_ids_or_with_one_id(documents):
    docs = documents([(None, "same", None, "s"), (3, "same", None, "s"), (3, "same", None, "s"), (4, "same", None, "s"), (None, "x", None, "s"), (None, "x", None, "s")])
    copied = sorted((r["doc_id"] or 0, r["failed"] >> 4) for r in filter_audit.failed_filters(docs.withColumn("part", F.lit(1))).collect())
    assert copied == [(0, 0), (0, 0), (0, 1), (3, 0), (3, 0), (4, 1)]


def test_no_documents(documents):
    nothing = filter_audit.failed_filters(documents([])).withColumns({"good": F.lit(True), "toxic": F.lit(True)})
    assert filter_audit.audit_filters(nothing, "ABCDE").count() == 0
