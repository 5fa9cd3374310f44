"""Removal of long word sequences that also stand earlier in the corpus, found by recompression.

Texts are recompressed round by round: first every run of one word, then, in
each round, every pair of neighbours of the two kinds that the round tells
apart, becomes one symbol. A symbol's name is worked out from the names of
what it replaces, so the same run or pair gets the same name in every task.
Equal passages thus have equal symbols inside, wherever they stand; only the
symbols at their ends depend on what is around them.

A window of consecutive words is filed under the widest symbol that its own
words determine. Successive windows mostly share it, so one name and a few
bytes for each window are all that is shuffled. Windows that agree in both are
equal, and all but the earliest are removed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored, text_or_empty
from quarry.sources.warehouse import read_table

WINDOW = 20
ROUNDS = 5
# How much text a task recompresses at once, and how much text's windows meet in one group.
SLICE_BYTES, BUCKET_BYTES = 4 << 20, 8 << 20
# A window's own check beside the name of its symbol.
CHECK_BYTES = 6
FACTOR = np.uint64(0x9E3779B97F4A7C15)

FILED = "bucket int, names binary, keys binary, marks binary, starts binary, counts binary, checks binary"
SPANS = "key long, mark int, span long"


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Values spread evenly over 64 bits, another way for each salt."""
    values = (values ^ np.uint64(salt * 0x632BE5AB)) * FACTOR
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _word_names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and the number of the text that each word is from."""
    words = [text.split() for text in texts]
    counts = [len(part) for part in words]
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, itertools.chain.from_iterable(words)), np.uint64, sum(counts))
    return names, np.repeat(np.arange(len(texts)), counts)


def _widest(low: np.ndarray, high: np.ndarray, names: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Of the symbols from ``low`` to before ``high`` the widest; equally wide ones go by a hash of their names, then by place."""
    order = ((np.uint64(255) - np.minimum(widths, 255).astype(np.uint64)) << np.uint64(56)) | (_mixed(names, 5) >> np.uint64(8))
    best, least = low.copy(), order[low]
    for step in range(1, int((high - low).max(initial=1))):
        other = np.minimum(low + step, high - 1)
        better = order[other] < least
        best[better], least[better] = other[better], order[other][better]
    return best


def window_symbols(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``words`` the name of the symbol that it is filed under, and the word at which this begins.

    Both depend on the window's words alone. What may be joined to something
    outside the window doesn't count, so a lone symbol never does; then the
    choice is made among the symbols of the round before.
    """
    n = max(0, len(words) - window + 1)
    first = np.ones(len(words), bool)
    first[1:] = words[1:] != words[:-1]
    starts, symbol = np.flatnonzero(first), np.cumsum(first) - 1
    widths = np.diff(np.append(starts, len(words)))
    names = np.where(widths > 1, _mixed(words[starts] + widths.astype(np.uint64) * FACTOR, 1), words[starts])
    # Windows of one or two runs have no symbol inside; their first and last words name them.
    chosen, begins = _mixed(words[:n], 2) + _mixed(words[window - 1:], 3)[:n], np.arange(n)
    low, high = symbol[:n] + 1, symbol[window - 1:][:n]
    left = np.flatnonzero(low < high)
    low, high = low[left], high[left]
    for turn in range(ROUNDS + 1):
        before = _mixed(names, 10 + turn) < np.uint64(1 << 63)
        next_low, next_high = low + ~before[low], high - before[high - 1]
        last = (next_low >= next_high) | (turn == ROUNDS)
        if last.any():
            best = _widest(low[last], high[last], names, widths)
            chosen[left[last]], begins[left[last]] = names[best], starts[best]
        left, low, high = left[~last], next_low[~last], next_high[~last]
        if not len(left):
            break
        joined = np.append(before[:-1] & ~before[1:], False)
        kept = np.append(True, ~joined[:-1])
        with_next = joined[kept]
        partner = np.minimum(np.flatnonzero(kept) + 1, len(names) - 1)
        symbol = np.cumsum(kept) - 1
        low, high = symbol[low], symbol[high - 1] + 1
        names = np.where(with_next, _mixed(names[kept] * FACTOR + names[partner], 30 + turn), names[kept])
        widths = np.where(with_next, widths[kept] + widths[partner], widths[kept])
        starts = starts[kept]
    return chosen, begins


def _window_checks(words: np.ndarray, window: int) -> np.ndarray:
    n = max(0, len(words) - window + 1)
    checks = np.zeros(n, np.uint64)
    for step in range(window):
        checks = checks * FACTOR + words[step:step + n]
    return _mixed(checks, 4)


def _blocks(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks begin and how long they are, given which items begin one."""
    begins = np.flatnonzero(new)
    return begins, np.diff(np.append(begins, len(new)))


def _file_windows(keys: np.ndarray, marks: np.ndarray, texts: list[bytes], window: int, buckets: int) -> Iterator[dict]:
    """The windows of some documents, dealt into buckets by symbol; those that stand earlier among them go apart, without names."""
    order = np.lexsort((marks, keys))
    order = order[np.append(True, (np.diff(keys[order]) != 0) | (np.diff(marks[order]) != 0))[:len(order)]]
    keys, marks = keys[order], marks[order]
    words, owner = _word_names([texts[i] for i in order])
    names, begins = window_symbols(words, window)
    checks = _window_checks(words, window)
    whole = np.flatnonzero(owner[:len(names)] == owner[window - 1:][:len(names)])
    _, first = np.unique((names * FACTOR + checks)[whole], return_index=True)
    earliest = np.zeros(len(whole), bool)
    earliest[first] = True
    text_starts = np.searchsorted(owner, np.arange(len(keys)))
    for known, places in ((False, whole[earliest]), (True, whole[~earliest])):
        if not len(places):
            continue
        new = np.append(True, (np.diff(places) != 1) | (np.diff(owner[places]) != 0) | (
            (np.diff(begins[places]) != 0) | (names[places][1:] != names[places][:-1])) & (not known))
        heads, counts = _blocks(new)
        head = places[heads]
        bucket = (_mixed(names[head], 40) % np.uint64(buckets)).astype(np.int32)
        if known:
            bucket[:] = bucket[0]
        by_bucket = np.argsort(bucket, kind="stable")
        cuts, lengths = _blocks(np.append(True, np.diff(bucket[by_bucket]) != 0))
        check_bytes = checks[places].view(np.uint8).reshape(-1, 8)[:, :CHECK_BYTES]
        for cut, length in zip(cuts, lengths):
            part = by_bucket[cut:cut + length]
            of = head[part]
            inside = np.repeat(heads[part] - np.cumsum(counts[part]) + counts[part], counts[part]) + np.arange(counts[part].sum())
            yield {"bucket": bucket[part[0]], "names": b"" if known else names[of].tobytes(), "keys": keys[owner[of]].tobytes(),
                   "marks": marks[owner[of]].tobytes(), "starts": (of - text_starts[owner[of]]).astype(np.int32).tobytes(),
                   "counts": counts[part].astype(np.int32).tobytes(), "checks": b"" if known else check_bytes[inside].tobytes()}


def _later_windows(filed: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, mark and place of all windows of a bucket that stand earlier, too."""
    read = lambda rows, name, kind: np.frombuffer(b"".join(rows[name]), kind)
    found = []
    for known, rows in filed.groupby(filed["names"].str.len() == 0):
        counts = read(rows, "counts", np.int32)
        block = np.repeat(np.arange(len(counts)), counts)
        places = read(rows, "starts", np.int32)[block] + np.arange(len(block)) - (np.cumsum(counts) - counts)[block]
        keys, marks = read(rows, "keys", np.int64)[block], read(rows, "marks", np.int32)[block]
        if not known:
            checks = np.zeros((len(block), 8), np.uint8)
            checks[:, :CHECK_BYTES] = read(rows, "checks", np.uint8).reshape(-1, CHECK_BYTES)
            checks = checks.view(np.uint64).ravel()
            names = read(rows, "names", np.uint64)[block]
            both = names * FACTOR + checks
            by_both = np.argsort(both)
            same = both[by_both][1:] == both[by_both][:-1]
            repeated = by_both[np.append(same, False) | np.append(False, same)]
            at = repeated[np.lexsort((places[repeated], marks[repeated], keys[repeated], checks[repeated], names[repeated]))]
            new = np.append(True, (names[at][1:] != names[at][:-1]) | (checks[at][1:] != checks[at][:-1]))[:len(at)]
            # Rows with one key and mark are copies of one document: its windows aren't earlier than themselves.
            first = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
            at = at[(keys[at] != keys[first]) | (marks[at] != marks[first]) | (places[at] != places[first])]
            keys, marks, places = keys[at], marks[at], places[at]
        found.append((keys, marks, places))
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of words covered by windows that stand earlier: key, mark and ``span``, its start times 2**32 plus its end.

    ``docs`` has key, mark and text. Documents go by key, then mark; the places
    within one by position.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in (
            "names", "keys", "marks", "starts", "counts", "checks"))])
        for batch in batches:
            keys, marks = (batch.column(i).to_numpy() for i in (0, 1))
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            slices = np.cumsum([len(text) for text in texts]) // SLICE_BYTES
            for one in np.unique(slices):
                rows = np.flatnonzero(slices == one)
                filed = list(_file_windows(keys[rows], marks[rows], [texts[i] for i in rows], window, buckets))
                if filed:
                    yield pa.RecordBatch.from_pylist(filed, schema)

    def compare(filed: pd.DataFrame) -> pd.DataFrame:
        keys, marks, places = _later_windows(filed)
        order = np.lexsort((places, marks, keys))
        keys, marks, places = keys[order], marks[order], places[order]
        other = np.append(True, (np.diff(keys) != 0) | (np.diff(marks) != 0))[:len(keys)]
        heads, counts = _blocks(other | np.append(True, np.diff(places) != 1)[:len(keys)])
        starts = places[heads].astype(np.int64)
        return pd.DataFrame({"key": keys[heads], "mark": marks[heads], "span": (starts << 32) + starts + counts + window - 1})

    filed = docs.select("key", "mark", "text").mapInArrow(file, FILED)
    return filed.groupBy("bucket").applyInPandas(compare, SPANS)


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, parts in zip(texts, spans):
        words = text.encode().split()
        n = len(words)
        if parts is not None and len(parts):
            edges = np.zeros(n + 1, np.int64)
            np.add.at(edges, parts >> 32, 1)
            np.add.at(edges, parts & 0xFFFFFFFF, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        rows.append((n, n - len(words), b" ".join(words).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words that are left, joined by spaces.

    A word goes if a window of ``window`` consecutive words of its document
    covers it and the same words also start earlier: in a document with a
    smaller doc_id, or further up in the same one. Windows are judged on the
    whole input, not on what is left of it. Null texts count as empty and a
    null doc_id as the smallest. Documents that share a doc_id go by a hash of
    their texts; equal rows count as one document and all get its result. No
    rows give none. Columns named like the new ones are replaced.
    """
    new = ["n_words", "n_removed", "kept_text"]
    without = F.pandas_udf(_without, "n_words long, n_removed long, kept_text string")
    key: Column = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"), text_or_empty("text").alias("text")).withColumn("mark", F.hash("text"))
    spans = stored(repeated_spans(rows, window), "repeated-spans").groupBy("key", "mark").agg(F.collect_list("span").alias("spans"))
    return (rows.join(spans, ["key", "mark"], "left").select("doc", without("text", "spans").alias("left"))
            .select(*[F.col("doc")[name].alias(name) for name in docs.columns if name not in new], "left.*"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, how many of them repeat earlier passages, and a digest of those that don't."""
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
