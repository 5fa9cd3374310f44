"""The prefix tree of conversations: which openings they share, and what storing those once would save.

Turns are numbered by a dictionary, so a conversation is a path of numbers.
Distinct paths are sorted into range shards. Each shard builds a ternary search
tree, inserting the median path first, then the medians of both halves, and so
on, which keeps it balanced. A traversal from the last node to the first adds
members, leaves and savings up. Only the nodes on a shard's first and last path
can also lie in other shards; they are merged by name at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored, text_or_empty
from quarry.operators.changes import consecutive_ids

# Turns in a shard, and how many conversation ids are joined into one piece of text.
SHARD_TURNS, PIECE_IDS = 500_000, 65_536
PATHS = "path array<long>, lengths array<int>, n long, least long, ends string"
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("conv_id long, depth long, " + ", ".join(f"{name} long" for name in SUMS)
         + ", ends string, name binary, parent_name binary, parent_conv_id long")


def _conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` of turn numbers and ``lengths`` of their texts."""
    role, text = text_or_empty("role"), text_or_empty("text")
    rows = turns.select("conv_id", "turn", F.length(text).alias("length"),
                        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"))
    rows = stored(rows, "prefix-turns")
    zero = turns.sparkSession.range(1).select(F.lit(0).cast("long").alias("_offset"))
    numbers = consecutive_ids(rows.select("digest").distinct(), ["digest"], "number", zero)
    numbered = rows.join(numbers, "digest").select("conv_id", F.struct("turn", "number", "length").alias("step"))
    ids = conversations.select("conv_id", F.lit(None).cast(numbered.schema["step"].dataType).alias("step"))
    steps = F.array_sort(F.collect_list("step"))
    return numbered.unionByName(ids).groupBy("conv_id").agg(steps.alias("steps")).select(
        "conv_id", F.col("steps.number").alias("path"), F.col("steps.length").alias("lengths"))


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Every path once, with its number of conversations, their smallest id and the digest of all ids.

    The ids of a path are joined in pieces first. One task then reads a path's
    pieces in order and hashes them as they come, so it holds one at a time.
    """
    pieces = paths.withColumn("piece", F.floor(F.col("conv_id") / PIECE_IDS)).groupBy("path", "lengths", "piece").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("n", pa.int64()),
                            ("least", pa.int64()), ("ends", pa.string())])
        current, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["path"] != current["path"]:
                    done += [current | {"ends": digest.hexdigest()}] if current else []
                    current, digest = row, hashlib.sha256(row["ids"].encode())
                    continue
                digest.update((("," if current["least"] is not None else "") + row["ids"]).encode())
                current["n"] += row["n"]
                current["least"] = row["least"] if current["least"] is None else current["least"]
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current | {"ends": digest.hexdigest()}], schema)

    return pieces.repartition("path").sortWithinPartitions("path", "piece").mapInArrow(joined, PATHS)


def _common(a: str, b: str) -> Column:
    """How many elements two different arrays begin with in common; null if one is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs > 0, differs - 1).when(differs == 0, F.size(a)).cast("int")


class SearchTree:
    """A ternary search tree over paths of numbers; node 0 stands for the empty path."""

    def __init__(self) -> None:
        self.turn, self.length, self.parent, self.depth = [0], [0], [-1], [0]
        self.lower, self.higher, self.deeper = [-1], [-1], [-1]

    def insert(self, path: list[int], lengths: list[int]) -> int:
        """The node at the end of a path, which is made where it is missing."""
        node = 0
        for turn, length in zip(path, lengths):
            links, at = self.deeper, node
            while (found := links[at]) >= 0 and self.turn[found] != turn:
                links, at = (self.lower if turn < self.turn[found] else self.higher), found
            if found < 0:
                found = links[at] = len(self.turn)
                for values, value in ((self.turn, turn), (self.length, length), (self.parent, node),
                                      (self.depth, self.depth[node] + 1), (self.lower, -1), (self.higher, -1), (self.deeper, -1)):
                    values.append(value)
            node = found
        return node

    def above(self, node: int) -> list[int]:
        """A node and all nodes above it, from the top."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def _medians_first(n: int) -> Iterator[int]:
    """Places 0 to n - 1, the middle one of each stretch before those on either side."""
    stretches = [(0, n)]
    for low, high in stretches:
        if low < high:
            yield (middle := (low + high) // 2)
            stretches += [(low, middle), (middle + 1, high)]


def _shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """Sums of all nodes of a shard. Nodes that other shards may have, too, get a name."""
    shard = shard.sort_values("place", ignore_index=True)
    before, after = shard["before"].iloc[0], shard["after"].iloc[0]
    tree, ends = SearchTree(), [0] * len(shard)
    for row in _medians_first(len(shard)):
        ends[row] = tree.insert(shard["path"][row].tolist(), shard["lengths"][row].tolist())
    size = len(tree.turn)
    n, leaves, children, saved = (np.zeros(size, np.int64).tolist() for _ in range(4))
    least, digests, ours = [None] * size, [None] * size, [True] * size
    for row, node in enumerate(ends):
        n[node], least[node], digests[node] = int(shard["n"][row]), shard["least"][row], shard["ends"][row]
    first, last = tree.above(ends[0]), tree.above(ends[-1])
    earlier = first[:0 if pd.isna(before) else int(before) + 1]
    later = last[:0 if pd.isna(after) else int(after) + 1]
    for node in earlier:
        ours[node] = False
    goes_on = last[-1] if len(later) == len(last) else -1
    names = {}
    for path in (earlier, later):
        digest = hashlib.blake2b(digest_size=16)
        for node in path:
            digest.update(tree.turn[node].to_bytes(8, "little"))
            names[node] = digest.digest()
    # Nodes are made after those above them, so this order ends each subtree before the node above it.
    for node in range(size - 1, -1, -1):
        leaves[node] += tree.deeper[node] < 0 and node != goes_on
        saved[node] += (n[node] - ours[node]) * tree.length[node]
        if node:
            above = tree.parent[node]
            n[above] += n[node]
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            children[above] += ours[node]
            known = [x for x in (least[above], least[node]) if x is not None and not pd.isna(x)]
            least[above] = min(known, default=None)
    parents = [names.get(above) for above in tree.parent]
    return pd.DataFrame({
        "conv_id": pd.array(least, "Int64"), "depth": tree.depth, "n_convs": n, "n_children": children, "n_leaves": leaves,
        "saved_tokens": saved, "ends": digests, "name": [names.get(node) for node in range(size)], "parent_name": parents,
        "parent_conv_id": pd.array([None if above < 0 or name else least[above] for above, name in zip(tree.parent, parents)], "Int64")})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for the first ``depth`` turns (role and text) of its members;
    the top, at depth 0, for no turns. Columns: ``conv_id``, the smallest
    member, which with the depth tells nodes apart; ``parent_conv_id``, the
    parent's; ``n_convs`` members; ``n_children``; ``n_leaves``, nodes without children in the subtree;
    ``saved_tokens``, the characters that need not be stored again for the
    subtree's turns; ``ends_sha256``, a digest of the ids, in order and joined by commas, of the members that end here.

    ``conversations`` names more conversations, such as those without turns.
    Turns go by number, null first, and equal numbers by a hash of their content; null roles
    and texts are empty. Rows with a null conv_id form one conversation that is counted but not named. The turn
    numbers of one conversation must fit into a task; its texts need not.
    Without conversations there are no nodes. Other columns are left out.
    """
    paths = _conversation_paths(turns, turns.select("conv_id") if conversations is None else conversations)
    paths = stored(_distinct_paths(paths), "prefix-paths")
    shards = int((paths.agg(F.sum(F.size("path") + 1)).head()[0] or 0) // SHARD_TURNS) + 1
    sorted_paths = stored(paths.repartitionByRange(shards, "path").sortWithinPartitions("path")
                          .withColumns({"shard": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "prefix-shards")
    # One row for each shard.
    by_shard = Window.orderBy("shard")
    borders = (sorted_paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .withColumns({"previous": F.lag("last").over(by_shard), "next": F.lead("first").over(by_shard)})
               .select("shard", _common("first", "previous").alias("before"), _common("last", "next").alias("after")))
    nodes = stored(sorted_paths.join(F.broadcast(borders), "shard").groupBy("shard").applyInPandas(_shard_nodes, NODES), "prefix-nodes")
    merged = stored(nodes.filter("name is not null").groupBy("name", "depth", "parent_name").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in SUMS], F.max("ends").alias("ends")), "prefix-merged")
    kept = ["conv_id", "depth", *SUMS, "ends"]
    below = nodes.filter("name is null and parent_name is not null").select(*kept, "parent_name").unionByName(
        merged.select(*kept, "parent_name")).join(
        merged.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id")), "parent_name", "left")
    inner = nodes.filter("name is null and parent_name is null")
    return inner.select(*kept, "parent_conv_id").unionByName(below.drop("parent_name")).select(
        "conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
