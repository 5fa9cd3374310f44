"""Near copies of texts by SimHash fingerprints in a Gray-order hierarchical index.

Equal fingerprints are one entry of the index. Fingerprints that differ in few
bits agree in one of some blocks of bits at least, so each is entered once per
block, under that block's value. A unit of such buckets is sorted by Gray rank,
which puts fingerprints with common bits side by side. Nodes over runs of them
hold the bits that all share; pairs of nodes whose shared bits already differ
too much are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.buckets import pair_units
from quarry.llm.components import connected_components, smallest_reachable
from quarry.llm.tables import stored
from quarry.sources.warehouse import read_table

FANOUT = 16
UNIT_ROWS = 16384


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: each bit as over half of their XXH64 hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    total = np.zeros(64, np.int64)
    for start in range(0, count, 65536):
        part = words[start:start + 65536 + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``code`` (the fingerprint as a signed long) of each row."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = np.array([fingerprint(text, shingle) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "code": codes.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(hashed, "doc_id long, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order in which neighbours differ by one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def linked_labels(codes: np.ndarray, distance: int, same: np.uint64) -> np.ndarray:
    """For each position the smallest one reachable over links of at most ``distance`` bits.

    ``codes`` are in Gray order. Only pairs that agree in all bits of ``same`` are compared.
    """
    levels = [(codes, codes)]
    while len(levels[-1][0]) > FANOUT:
        starts = np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], starts), np.bitwise_or.reduceat(levels[-1][1], starts)))
    labels = np.arange(len(codes))
    top = len(levels[-1][0])
    left, right = np.triu_indices(top)
    todo = [(len(levels) - 1, left, right)]
    while todo:
        level, left, right = todo.pop()
        if len(left) > 1 << 18:
            todo += [(level, x, y) for x, y in zip(np.array_split(left, 8), np.array_split(right, 8))]
            continue
        all_set, any_set = levels[level]
        shared = ~((all_set ^ any_set)[left] | (all_set ^ any_set)[right])
        differ = (all_set[left] ^ all_set[right]) & shared
        near = (np.bitwise_count(differ) <= distance) & (differ & same == 0)
        left, right = left[near], right[near]
        if level == 0:
            labels = smallest_reachable(len(codes), left, right, labels)
            continue
        below = len(levels[level - 1][0])
        steps = np.arange(FANOUT)
        x = np.repeat(left * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(steps, FANOUT), len(left))
        y = np.repeat(right * FANOUT, FANOUT * FANOUT) + np.tile(np.tile(steps, FANOUT), len(right))
        real = (x <= y) & (y < below) if level > 1 else (x < y) & (y < below)
        x, y = x[real], y[real]
        if level == 1:
            apart = labels[x] != labels[y]
            x, y = x[apart], y[apart]
        if len(x):
            todo.append((level - 1, x, y))
    return labels


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (``code``, ``other``) that connect all distinct codes within ``distance`` bits, not every such pair."""
    blocks = distance + 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    entries = codes.withColumn("block_no", F.explode(F.array(*map(F.lit, range(blocks)))))
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("code").bitwiseAND(F.get(F.array(*[F.lit(m).cast("long") for m in signed]), "block_no"))
    entries = entries.select(F.struct("block_no", value.alias("value")).alias("bucket"), F.col("code").alias("item"))
    units = pair_units(entries, UNIT_ROWS).select("unit", "item", F.col("bucket.block_no").alias("block_no"))

    def search(unit: pd.DataFrame) -> pd.DataFrame:
        found = []
        for number, part in unit.groupby("block_no"):
            # Turned so that the bits which must agree come first in the order.
            turn = np.uint64(64 - cuts[number + 1])
            codes = np.unique(part["item"].to_numpy(np.int64)).view(np.uint64)
            turned = codes if turn == 0 else (codes << turn) | (codes >> (np.uint64(64) - turn))
            order = np.argsort(gray_rank(turned))
            width = cuts[number + 1] - cuts[number]
            same = np.uint64(((1 << width) - 1) << (64 - width))
            labels = linked_labels(turned[order], distance, same)
            linked = labels != np.arange(len(labels))
            found.append(pd.DataFrame({"code": codes[order][linked].view(np.int64),
                                       "other": codes[order][labels[linked]].view(np.int64)}))
        return pd.concat(found)

    return units.groupBy("unit").applyInPandas(search, "code long, other long")


def near_copy_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row of ``docs`` (doc_id, text).

    Texts whose fingerprints differ in at most ``distance`` bits are linked, and
    component_id is the smallest doc_id reachable over links. Null, empty and
    blank texts have fingerprint zero and link like any other. Repeated rows
    stay; rows with a null doc_id stay and never name a component unless all of
    it is null. Other columns are left out. No rows give none.
    """
    hashed = stored(fingerprints(docs, shingle), "simhash")
    codes = stored(hashed.groupBy("code").agg(F.min("doc_id").alias("first")), "simhash-codes")
    groups = stored(connected_components(near_links(codes.select("code"), distance)), "simhash-groups")
    member = codes.join(groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first", F.coalesce("component", "code").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(member.join(smallest, "component").select("code", "component_id"), "simhash-names")
    return hashed.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are first by doc_id in their group of near copies.

    Repeated rows count once. Rows without a doc_id are dropped only if another of their group has one.
    """
    first = near_copy_groups(docs, shingle, distance).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = first.select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups over all documents: three-word shingles, three bits."""
    return near_copy_groups(read_table(spark, root, "documents"), shingle=3, distance=3)
