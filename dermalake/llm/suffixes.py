"""Removal of strings of 100 bytes that also start earlier in a corpus, with a distributed suffix array.

Sorting the suffix at every byte would move each byte a hundred times. Instead, each string of 100 bytes is
filed under one token inside it: the 24 bytes with the smallest hash. Equal strings pick the same token, and
neighbouring strings mostly share theirs, so one row carries about forty of them: the suffix that starts with
the token, and the bytes before it. Hashes of the tokens tell which ones occur again; only their suffixes are
sorted. Splitters sampled from the corpus cut them into ranges by token, Spark sorts each range, and strings
under one token are compared by multikey quicksort: word by word, where only ties go on. What is left tied is
equal, and all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dermalake.llm.substrings import sliding
from dermalake.llm.text import read_documents
from dermalake.session import shuffle_partitions

LENGTH = 100  # bytes of a string
TOKEN = 24  # bytes, a multiple of 8
BLOCK = 2**20  # bytes of text that are looked at together
PLACES = np.uint64(2 * BLOCK - 1)  # low bits of a hash that hold its place instead
TOGETHER = 32  # blocks whose copied rows leave them together
ROWS = 25_000  # suffixes that are compared together
LAST = 2**63 - 1  # stands for a missing key: such documents come last

TOKENS = "token long, text int, key long, text_id int, place long"
SUFFIXES = "bucket int, key long, text_id int, start long, stop long, before binary, suffix binary"
REPEATS = "key long, text_id int, start long, stop long"


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as a number that sorts like them."""
    return np.ndarray(max(0, len(data) - 7), ">u8", data, 0, (1,))


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first[0], first[0] + 1, ... (size[0] of them), first[1], ..."""
    return np.arange(size.sum()) + np.repeat(first - (size.cumsum() - size), size)


def tokens(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the token at each position, and for each string the position of its token."""
    n = len(data) - TOKEN + 1
    word, hashes = words_at(data).astype(np.uint64), np.zeros(n, np.uint64)
    for step in range(0, TOKEN, 8):
        hashes = (hashes ^ word[step:step + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    least = sliding(hashes & ~PLACES | np.arange(n, dtype=np.uint64), LENGTH - TOKEN + 1, np.minimum)
    return hashes, (least & PLACES).astype(np.int64)


def later_copies(data: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which of the strings at ``starts`` equal one of lower ``order``."""
    word, later = words_at(data), np.zeros(len(starts), bool)
    tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        if not len(tied):
            return later
        key = word[starts[tied] + depth].astype(np.uint64)
        same = group[1:] == group[:-1]
        splits = np.zeros(group[-1] + 1, bool)
        splits[group[1:][same & (key[1:] != key[:-1])]] = True
        part = np.flatnonzero(splits[group])  # groups that share this word too need no sorting
        by = part[np.lexsort((key[part], group[part]))]
        tied[part], key[part] = tied[by], key[by]
        new = np.r_[True, ~same | (key[1:] != key[:-1])]
        stays = ~(new & np.r_[new[1:], True])
        tied, group = tied[stays], (np.cumsum(new) - 1)[stays]
    if len(tied):
        heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        least = np.minimum.reduceat(order[tied], heads)
        later[tied] = order[tied] > np.repeat(least, np.diff(np.r_[heads, len(tied)]))
    return later


def ranks(key: np.ndarray, text_id: np.ndarray) -> np.ndarray:
    """Order of the texts; rows of one text with one key share theirs."""
    by = np.lexsort((text_id, key))
    new = (np.diff(key[by]) != 0) | (np.diff(text_id[by]) != 0)
    found = np.zeros(len(by), np.int64)
    found[by] = np.r_[0, np.cumsum(new)][:len(by)]
    return found


def copies(rows: list[bytes], order: np.ndarray) -> np.ndarray:
    """Which rows equal one of lower ``order``."""
    earliest: dict[bytes, int] = {}
    for row, place in zip(rows, order.tolist()):
        if place < earliest.get(row, LAST):
            earliest[row] = place
    return np.array([earliest[row] < place for row, place in zip(rows, order.tolist())], bool)


def repeated_strings(rows: list[bytes], order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings in ``rows`` that also stand in one of lower ``order``, where ``order`` is that of a row's first string.

    Returns the number of the row and the range of its strings for each run of them, and for each row whether
    a string is left. Rows that repeat an earlier one as a whole needn't be taken apart.
    """
    left = ~copies(rows, order)
    size = np.fromiter(map(len, rows), np.int64, len(rows)) - LENGTH + 1
    some, whole = np.flatnonzero(left), np.flatnonzero(~left)
    data, lengths = b"".join([rows[i] for i in some]), size[some] + LENGTH - 1
    of, within = np.repeat(some, size[some]), ranges(np.zeros(len(some), np.int64), size[some])
    later = later_copies(np.frombuffer(data, np.uint8), ranges(lengths.cumsum() - lengths, size[some]), order[of] + within)
    if len(some):
        left[some] = ~np.logical_and.reduceat(later, size[some].cumsum() - size[some])
    new = np.flatnonzero(np.r_[True, (np.diff(within[later]) != 1) | (np.diff(of[later]) != 0)][:later.sum()])
    last = np.r_[new[1:], later.sum()][:len(new)] - 1
    row, start, stop = of[later][new], within[later][new], within[later][last] + 1
    return np.r_[row, whole], np.r_[start, 0 * whole], np.r_[stop, size[whole]], left


def spans(text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of strings as ranges of bytes, those that follow each other in a text joined."""
    by = np.lexsort((start, text))
    text, start, stop = text[by], start[by], stop[by]
    new = np.flatnonzero(np.r_[True, (start[1:] != stop[:-1]) | (np.diff(text) != 0)][:len(text)])
    return text[new], start[new], stop[np.r_[new[1:], len(text)][:len(new)] - 1] + LENGTH - 1


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column, end to end, and where each value starts, with the end of the last."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), at


def filed_strings(data: np.ndarray, at: np.ndarray, low: int):
    """Strings that start in one block of the texts at ``at``, by token.

    Returns the block, hashes of its tokens, and for each token the first and last string and its own place.
    """
    block = data[low:min(low + BLOCK + LENGTH - 1, at[-1])]
    size = max(0, len(block) - LENGTH + 1)
    over = np.zeros(size + 1, np.int32)  # strings must not reach into the next text
    np.add.at(over, np.clip(np.maximum(at[:-1], at[1:] - LENGTH + 1) - low, 0, size), 1)
    np.add.at(over, np.clip(at[1:] - low, 0, size), -1)
    starts = np.flatnonzero(over.cumsum()[:size] == 0)
    if not len(starts):
        return block, *[starts] * 4
    hashes, place = tokens(block)
    place = place[starts]
    new = np.flatnonzero(np.r_[True, np.diff(place) != 0])
    return block, hashes, starts[new], starts[np.r_[new[1:], len(starts)] - 1], place[new]


def sampled_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = raw(batch.column("data"))
        for low in range(int(at[0]), int(at[-1]), BLOCK):
            block, _, _, _, place = filed_strings(data, at, low)
            text = block.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([text[p:p + TOKEN] for p in place.tolist()], pa.binary())], ["token"])


def splitters(docs: DataFrame) -> np.ndarray:
    """Tokens that cut the corpus into ranges of about equal size, two for each shuffle partition."""
    wanted = 64 * 2 * shuffle_partitions(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    part = min(1.0, wanted * (LENGTH - TOKEN) / 2 / max(size, 1))
    found = docs.sample(part, seed=1).select("data").mapInArrow(sampled_tokens, "token binary")
    return np.unique(np.array(sorted(bytes(r["token"]) for r in found.collect())[::64], f"S{TOKEN}"))


def token_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function over texts: hash and place of each token.

    Those that a block holds twice need no counting, so a token that a third of all texts share doesn't load one
    task: their rows have ``text`` in place of ``token``. One row without a place tells other blocks of them.
    """
    for batch in batches:
        data, at = raw(batch.column("data"))
        key, text_id = (batch.column(c).to_numpy() for c in ("key", "text_id"))
        for low in range(int(at[0]), int(at[-1]), BLOCK):
            _, hashes, _, _, place = filed_strings(data, at, low)
            row = np.searchsorted(at, place + low, "right") - 1
            token, one, name, n = np.unique(hashes[place].view(np.int64), return_index=True, return_inverse=True, return_counts=True)
            again, told = n[name] > 1, one[n > 1]
            row, place = np.r_[row, row[told]], np.r_[place + low - at[row], place[told]]
            again, signal = np.r_[again, np.zeros(len(told), bool)], np.arange(len(row)) >= len(again)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[token[name], token[n > 1]], mask=again), pa.array(text_id[row], mask=~again), pa.array(key[row]),
                 pa.array(text_id[row]), pa.array(place, mask=signal)], [c.split()[0] for c in TOKENS.split(", ")])


def repeated_tokens(texts: DataFrame) -> DataFrame:
    """Rows (key, text_id, places): where each text holds tokens that occur again anywhere."""
    found = texts.mapInArrow(token_places, TOKENS)
    often = F.count("*").over(Window.partitionBy("token", "text")) > 1
    again = found.withColumn("again", often | F.isnull("token")).where("again and place is not null")
    return again.groupBy("key", "text_id").agg(F.collect_list("place").alias("places"))


def suffixes(cuts: np.ndarray):
    """Task function over texts with ``places`` of tokens: suffixes to compare, and strings with an earlier copy
    close by.

    Strings that a task finds twice leave it about once, so a passage that a third of all texts share is shuffled
    once for each task. Rows of the second kind have no suffix.
    """

    def files(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray, order: np.ndarray) -> Iterator[tuple]:
        """For each block: text, first string, string after the last and place of each suffix, and its bytes."""
        places = batch.column("places")
        wanted = np.sort(places.flatten().to_numpy() + np.repeat(at[:-1], places.value_lengths().to_numpy()))
        for low in range(int(at[0]), int(at[-1]), BLOCK):
            block, hashes, first, last, place = filed_strings(data, at, low)
            shared = np.searchsorted(wanted, place + low, "right") > np.searchsorted(wanted, place + low)
            first, stop, place = first[shared], last[shared] + 1, place[shared]
            row = np.searchsorted(at, first + low, "right") - 1
            text, start = block.tobytes(), first + low - at[row]
            rows = [text[a:b] for a, b in zip(first.tolist(), (stop + LENGTH - 1).tolist())]
            _, name, n = np.unique(hashes[place], return_inverse=True, return_counts=True)
            again = np.flatnonzero(n[name] > 1)
            copied, begin, end, stays = repeated_strings([rows[i] for i in again], (order[row] << 33 | start)[again])
            gone = again[copied]
            left = np.ones(len(first), bool)
            left[again] = stays
            yield (row[gone], start[gone] + begin, start[gone] + end), (
                row[left], start[left], (start + stop - first)[left], (place - first)[left]), [rows[i] for i in np.flatnonzero(left)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = raw(batch.column("data"))
            key, text_id = (batch.column(c).to_numpy() for c in ("key", "text_id"))
            order, found = ranks(key, text_id), files(batch, data, at, ranks(key, text_id))
            while some := list(islice(found, TOGETHER)):
                gone, (row, start, stop, place) = (
                    [np.concatenate(column) for column in zip(*(part[i] for part in some))] for i in (0, 1))
                rows = [string for part in some for string in part[2]]
                late = copies(rows, order[row] << 33 | start)
                gone, begin, end = spans(*(np.r_[a, b[late]] for a, b in zip(gone, (row, start, stop))))
                kept = np.flatnonzero(~late)
                row, place, rows = row[kept], place[kept].tolist(), [rows[i] for i in kept]
                suffix = [string[at:] for string, at in zip(rows, place)]
                bucket = np.searchsorted(cuts, np.array(suffix, f"S{TOKEN}"), "right")
                before, none, row = [string[:at] for string, at in zip(rows, place)], [None] * len(gone), np.r_[row, gone]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[bucket, gone % (len(cuts) + 1)].astype(np.int32)), pa.array(key[row]), pa.array(text_id[row]),
                     pa.array(np.r_[start[kept], begin]), pa.array(np.r_[stop[kept], end]), pa.array(before + none, pa.binary()),
                     pa.array(suffix + none, pa.binary())], [c.split()[0] for c in SUFFIXES.split(", ")])

    return find


def compared(rows: pa.Table) -> tuple[pd.DataFrame, pa.Table]:
    """Repeats among suffixes in sorted order, and the rows under the last token that hold an earliest string.

    Those have to be compared with what follows beyond the end of ``rows``.
    """
    data, at = raw(rows["suffix"].combine_chunks())
    token = data[at[:-1, None] + np.arange(TOKEN)]
    new = np.r_[True, (token[1:] != token[:-1]).any(1)]
    again = np.flatnonzero(~(new & np.r_[new[1:], True]))
    some = rows.take(pa.array(again))
    strings = [a + b for a, b in zip(some["before"].to_pylist(), some["suffix"].to_pylist())]
    key, text_id, start = (some[c].to_numpy() for c in ("key", "text_id", "start"))
    text = ranks(key, text_id)
    row, begin, end, stays = repeated_strings(strings, text << 33 | start)
    waits = np.arange(len(rows)) >= np.flatnonzero(new)[-1]
    waits[again] &= stays
    one = np.zeros(len(some) + 1, np.int64)
    one[text] = np.arange(len(some))  # a row of each text
    text, begin, end = spans(text[row], start[row] + begin, start[row] + end)
    found = pd.DataFrame({"key": key[one[text]], "text_id": text_id[one[text]], "start": begin, "stop": end})
    return found, rows.filter(pa.array(waits))


def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function over suffixes in sorted order: byte ranges of texts that earlier ones hold."""
    out = lambda found: pa.RecordBatch.from_pandas(found, preserve_index=False)
    waiting, most = [], ROWS
    for batch in batches:
        known = pc.is_null(batch.column("suffix"))
        yield batch.filter(known).select(["key", "text_id", "start", "stop"])
        waiting.append(batch.filter(pc.invert(known)))
        if sum(map(len, waiting)) > most:
            found, left = compared(pa.Table.from_batches(waiting))
            yield out(found)
            waiting, most = left.to_batches(), max(ROWS, 2 * len(left))
    if sum(map(len, waiting)):
        yield out(compared(pa.Table.from_batches(waiting))[0])


def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Task function over rows (key, data, spans): each text without its spans, and counts."""
    for frame in frames:
        out = []
        for key, data, spans in zip(frame["key"], frame["data"], frame["spans"]):
            ends, left, n = 0, [], 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans) if spans is not None else ():
                if start > ends or not n:
                    left.append(data[ends:start])
                    n += 1
                ends = max(ends, stop)
            left = b"".join([*left, data[ends:]])
            out.append((key, len(data), len(data) - len(left), n, left))
        yield pd.DataFrame(out, columns=["key", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"key": "Int64"})


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    Texts count as UTF-8 bytes. Every byte inside a string of 100 bytes that also starts earlier is removed:
    in a document with a smaller integer ``key``, or further left in the same one. ``n_spans`` counts the gaps.
    Null texts are empty; documents without a key come after all others. Rows that repeat key and text are
    treated alike; different texts with one key are ordered by their hash.
    """
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("key"), F.hash(text).alias("text_id"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    some = texts.join(repeated_tokens(texts), ["key", "text_id"])
    found = some.mapInArrow(suffixes(splitters(texts)), SUFFIXES)
    spans = found.repartition("bucket").sortWithinPartitions("suffix").mapInArrow(repeats, REPEATS)
    spans = spans.groupBy("key", "text_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    rows = texts.join(spans, ["key", "text_id"], "left").select("key", "data", "spans")
    left = rows.mapInPandas(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    kind = docs.schema[key].dataType
    return left.withColumn("key", F.nullif("key", F.lit(LAST)).cast(kind)).withColumnRenamed("key", key)


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes each document loses to strings that earlier text holds, and a digest of the rest."""
    cut_texts = remove_repeated_strings(read_documents(spark, root))
    return cut_texts.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
