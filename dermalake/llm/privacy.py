"""Personal data in texts: patterns, and a skip-chain conditional random field over what they leave open.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. People also write the same
number without its prefix, or only the name part of an address. Such strings are nodes of a graph, beside
the pattern matches: neighbours in the text are linked, and so are distant strings that repeat or resemble
each other: each to a clear mention where there is one, so that its label reaches all of them alike. Linked
nodes prefer equal labels, and loopy message passing finds the labels of a document together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermalake.llm.text import read_documents

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match begins at the start of a run of digits, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD_START, WORD_GOES_ON = re.compile(r"(?<![\w@.])[A-Za-z0-9]"), re.compile(r"[\w@]")
NUMBER = re.compile(r"[0-9](?:(?:[\x20.-]|\)\x20?|\x20?\()?[0-9]){6,}")  # single separators, or a bracket
NEIGHBOURS = 1.0  # log-potential of equal labels side by side
REPEATS = 4.0  # and of equal labels on repeated or similar strings
DOUBT = 3.0  # largest log-odds that a string's own look has against a label
CERTAIN = 1e9  # log-potential of a pattern's own label, above all that any number of repeats can send
SETTLED = 1e-4  # largest change of a message in the last round
ROUNDS = 2000  # only messages that swing in a loop without end take so many

Span = tuple[int, int, int]  # kind, start, end


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a name, @ and a dotted domain, found from the @ so that long runs stay linear."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Matches by kind and start. Candidates that fail their check are dropped, not retried."""
    found = [(0, *span) for span in emails(text)]
    small = lambda part: len(part) < 4 and int(part or 0) < 256
    found += [(1, *m.span()) for m in IP.finditer(text) if all(small(p.lstrip("0")) for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(n := digits(m[0])) <= 19 and passes_luhn(n)]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]


def open_strings(text: str, base: list[Span]) -> list[tuple[int, int, str]]:
    """Further nodes (start, end, key): long numbers, and the name parts of the text's own addresses."""
    taken = np.zeros(len(text) + 1, bool)
    for _, start, end in base:
        taken[start:end] = True
    found = [(*m.span(), digits(m[0])[-7:]) for m in NUMBER.finditer(text)]
    names = {name_part(text[start:end]) for kind, start, end in base if kind == 0} - {""}
    lengths = sorted({len(name) for name in names})
    for m in WORD_START.finditer(text) if names else ():
        for end in (m.start() + n for n in lengths):
            if (name := text[m.start():end]) in names and not WORD_GOES_ON.match(text, end):
                found.append((m.start(), end, name))
    free = []
    for start, end, key in sorted(found):
        if not taken[start:end].any():
            taken[start:end] = True
            free.append((start, end, key))
    return free


def name_part(address: str) -> str:
    """What stands before the @, if it is long and odd enough to point to one person."""
    name = address.partition("@")[0].strip(".-_%+")
    return name if len(name) >= 6 and not name.isalpha() else ""


def look(value: str) -> int:
    """A number's or name's look as a small code: length of its digits, dots, and whether it has letters."""
    return min(len(digits(value)), 20) * 8 + min(value.count("."), 3) * 2 + any(c.isalpha() for c in value)


def key_of(kind: int, value: str) -> str:
    return name_part(value) if kind == 0 else digits(value)[-7:]


def label_counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often strings of each look are matched by each pattern or by none, over all texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((21 * 8, len(KINDS) + 1), np.int64)
        for frame in frames:
            for body in frame["text"]:
                if body and (base := pattern_spans(body)):
                    for kind, start, end in base:
                        total[look(body[start:end]), kind + 1] += 1
                if body:
                    for m in NUMBER.finditer(body):
                        total[look(m[0]), 0] += 1
        looks, labels = total.nonzero()
        yield pd.DataFrame({"look": looks, "label": labels, "n": total[looks, labels]})

    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, "look int, label int, n long")
    found = np.zeros((21 * 8, len(KINDS) + 1))
    for row in rows.groupBy("look", "label").agg(F.sum("n").alias("n")).collect():
        found[row["look"], row["label"]] = row["n"]
    return found


def potentials(counts: np.ndarray) -> np.ndarray:
    """Log-potential of each label for each look: smoothed log-odds against no label, within ``DOUBT``."""
    odds = np.log(counts + 0.5) - np.log(counts[:, :1] + 50.0)
    odds[:, 0] = 0
    return np.clip(odds, -DOUBT, DOUBT)


def best_labels(own: np.ndarray, links: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Most likely label of each node after loopy message passing.

    ``own``: log-potentials by node and label; ``links``: pairs of nodes; ``strength``: gain of equal labels.
    """
    a, b = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
    reverse = np.r_[np.arange(len(links)) + len(links), np.arange(len(links))]
    gain = np.expm1(np.r_[strength, strength])[:, None]
    messages = np.zeros((len(a), own.shape[1]))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, b, messages)
        sent = belief[a] - messages[reverse]
        sent = np.exp(sent - sent.max(1, keepdims=True))
        new = np.log(sent.sum(1, keepdims=True) + gain * sent)
        change = 0.5 * (new - new.mean(1, keepdims=True) - messages)
        messages += change
        if np.abs(change).max() < SETTLED:
            break
    belief = own.copy()
    np.add.at(belief, b, messages)
    return belief.argmax(1)


def linked_spans(text: str, base: list[Span], table: np.ndarray) -> list[Span]:
    """Spans that the field adds to the patterns' spans."""
    free = open_strings(text, base)
    if not free:
        return []
    nodes = sorted([(s, e, key_of(k, text[s:e]), k) for k, s, e in base] + [(s, e, key, -1) for s, e, key in free])
    own = np.array([table[look(text[s:e])] if k < 0 else np.eye(len(KINDS) + 1)[k + 1] * CERTAIN for s, e, _, k in nodes])
    links, strength, last = [], [], {}
    clear = {key: i for i, (_, _, key, kind) in reversed([*enumerate(nodes)]) if kind >= 0}  # first clear mention
    for i, (start, _, key, kind) in enumerate(nodes):
        if i and start - nodes[i - 1][1] <= 2:
            links.append((i - 1, i))
            strength.append(NEIGHBOURS)
        if kind >= 0:
            clear[key] = i
        elif (like := clear.get(key, last.get(key))) is not None:  # one link each, so many repeats need few
            links.append((like, i))
            strength.append(REPEATS)
        last[key] = i
    labels = best_labels(own, np.array(links).reshape(-1, 2), np.array(strength)) if links else own.argmax(1)
    return [(int(label) - 1, s, e) for label, (s, e, _, k) in zip(labels, nodes) if k < 0 and label > 0]


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``base`` and ``spans``, arrays of (kind, start, end) by kind and start.

    ``base`` holds the patterns' matches; ``spans`` also what the field adds. Positions count code points,
    ends are exclusive. A null text holds nothing.
    """
    table = potentials(label_counts(docs, text))
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"base {span}, spans {span}")
    def found(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in sorted(spans)]
        rows = []
        for body in texts:
            base = pattern_spans(body or "")
            rows.append((named(base), named(base + linked_spans(body or "", base, table))))
        return pd.DataFrame(rows, columns=["base", "spans"])

    return docs.select(F.col(key).alias(key), found(text).alias("found")).select(key, "found.*")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are merged."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many addresses and numbers each document holds, and where."""
    found = find_personal_data(read_documents(spark, root))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
