"""Tokenised documents packed into few sequences by a grouping genetic algorithm.

Documents are cut into pieces of at most one sequence. Pieces are dealt into
blocks, and several islands work on each block: a population of packings
evolves by taking over whole well-filled sequences from another parent,
removing what is then double and best-fitting the displaced pieces. After each
epoch an island gets the best packing of its neighbour.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.sources.warehouse import read_table

BLOCK_PIECES = 20_000
CACHED_WORDS = 500_000

# How the byte-level vocabulary expects text to be split before its merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_SPACE = re.compile(r"\s ")
# The vocabulary's one added token, which stands for itself wherever a text holds it; its id follows those of the merges.
END_OF_TEXT = "<|endoftext|>"


class WordIds(dict):
    """Token ids, as bytes, of a text's words, computed on first use.

    The split pattern begins a new token before every single space, so a word
    with the space before it has the same ids in any text. A text with more
    white space before a word is tokenised as a whole.
    """

    def __init__(self, vocabulary: bytes):
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoder = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = array("I", [len(ranks)]).tobytes()

    def __missing__(self, text: str) -> bytes:
        ids = self[text] = array("I", self.encoder.encode_ordinary(text)).tobytes()
        return ids

    def of(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self.of, text.split(END_OF_TEXT)))
        if not text:
            return b""
        if len(self) > CACHED_WORDS:
            self.clear()
        if "\0" in text or WIDE_SPACE.search(text):
            return array("I", self.encoder.encode_ordinary(text)).tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))


def token_pieces(docs: DataFrame, vocabulary: bytes, length: int) -> DataFrame:
    """Pieces of at most ``length`` tokens: doc_id, piece, start, length and ids_crc32.

    Each document ends with id 0. Only longer ones are cut, the first piece being the shorter one.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.of(text or "") + bytes(4)
                total = len(ids) // 4
                end = total % length or length
                starts = [0, *range(end, total, length)]
                rows += [(doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], items: list[int], bins: list[list[int]], length: int) -> list[list[int]]:
    """``bins`` with ``items`` added in their order, each where it leaves the least room."""
    bins = [list(one) for one in bins]
    by_room: dict[int, list[int]] = {}
    rooms = 0  # one bit for each room that a bin has
    for number, one in enumerate(bins):
        room = length - sum(sizes[i] for i in one)
        by_room.setdefault(room, []).append(number)
        rooms |= 1 << room
    for item in items:
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = length, len(bins)
            bins.append([])
        bins[number].append(item)
        by_room.setdefault(room - size, []).append(number)
        rooms |= 1 << (room - size)
    return bins


def crossover(sizes: list[int], parent: list[list[int]], other: list[list[int]], length: int,
              random: np.random.Generator) -> list[list[int]]:
    """``parent`` with some of the fullest sequences of ``other``; displaced pieces are best-fitted, largest first."""
    fill = np.array([sum(sizes[i] for i in one) for one in other])
    full = np.argsort(-fill, kind="stable")[:max(1, len(other) // 2)]
    injected = [other[i] for i in random.choice(full, max(1, len(full) // 2), replace=False)]
    taken = {item for one in injected for item in one}
    kept, displaced = [], []
    for one in parent:
        if taken.isdisjoint(one):
            kept.append(one)
        else:
            displaced += [item for item in one if item not in taken]
    displaced.sort(key=lambda i: -sizes[i])
    return best_fit(sizes, displaced, injected + kept, length)


def evolve(sizes: list[int], elites: list[list[list[int]]], length: int, seed: int, generations: int = 12,
           population: int = 4) -> list[list[int]]:
    """The packing with the fewest sequences after some generations, or as soon as no better one can exist."""
    random = np.random.default_rng(seed)
    fewest = -(-sum(sizes) // length)

    def rank(bins: list[list[int]]) -> tuple[int, int]:
        return len(bins), -sum(sum(sizes[i] for i in one) ** 2 for one in bins)

    people = list(elites) or [best_fit(sizes, sorted(range(len(sizes)), key=lambda i: -sizes[i]), [], length)]
    while len(people) < population and min(map(len, people)) > fewest:
        noise = random.uniform(0.8, 1.2, len(sizes))
        people.append(best_fit(sizes, sorted(range(len(sizes)), key=lambda i: -sizes[i] * noise[i]), [], length))
    people.sort(key=rank)
    for _ in range(generations):
        if len(people[0]) <= fewest:
            break
        a, b = random.choice(len(people), 2, replace=False)
        people = sorted([*people, crossover(sizes, people[a], people[b], length, random)], key=rank)[:population]
    return people[0]


def pack(pieces: DataFrame, length: int, islands: int = 2, epochs: int = 2) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ids_crc32) with ``sequence_id`` and ``offset``.

    No sequence holds over ``length`` tokens, and offsets are gapless from 0.
    Pieces that fill a sequence have it to themselves. Equal pieces are packed
    one by one.
    """
    # The numbers are written with the rows, so they stay the same in every later read.
    rows = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "packing-pieces")
    short = rows.filter(F.col("length") < length)
    blocks = max(1, round(short.count() / BLOCK_PIECES))
    state = short.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                         F.lit(-1).alias("origin"), F.lit(-1).alias("bin"), F.lit(0).alias("bins"))

    def epoch(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        elites = []
        for _, own in group.groupby("origin"):
            own = own.sort_values("row")
            if own["bin"].iloc[0] >= 0:
                bins = [[] for _ in range(own["bins"].iloc[0])]
                for item, number in enumerate(own["bin"]):
                    bins[number].append(item)
                elites.append(bins)
        best = evolve(own["length"].tolist(), elites, length, seed=int(key[0]) * islands + int(key[1]))
        numbers = np.empty(len(own), np.int32)
        for number, one in enumerate(best):
            numbers[one] = number
        return pd.DataFrame({"row": own["row"], "length": own["length"], "block": key[0], "island": key[1],
                             "origin": key[1], "bin": numbers, "bins": len(best)})

    for _ in range(epochs):
        state = stored(state.groupBy("block", "island").applyInPandas(
            epoch, "row long, length long, block long, island int, origin int, bin int, bins int"), "packing-epoch")
        best = state
        state = state.unionByName(state.withColumn("island", (F.col("island") + 1) % islands)) if islands > 1 else state
    winners = best.groupBy("block").agg(F.min(F.struct("bins", "island")).alias("winner"))
    packed = best.join(winners, "block").filter("island = winner.island").select(
        "row", F.expr(f"bin * bigint({blocks}) + block").alias("sequence_id"))
    placed = rows.filter(F.col("length") < length).join(packed, "row")
    before = Window.partitionBy("sequence_id").orderBy("row")
    placed = placed.withColumn("offset", F.sum("length").over(before) - F.col("length"))
    alone = rows.filter(F.col("length") >= length).withColumn("sequence_id", -1 - F.col("row")).withColumn(
        "offset", F.lit(0).cast("long"))
    return placed.unionByName(alone).drop("row")


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, length: int = 2048) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) and their places in sequences of at most ``length`` tokens.

    ``vocabulary_path`` names a file of byte-level tokens and ranks on the driver,
    by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR. A null text
    is one piece that holds only the end mark. Repeated rows and null doc_ids are
    documents like any other; other columns are left out; no rows give none.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = file.read()
    return pack(token_pieces(docs, vocabulary, length), length)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
