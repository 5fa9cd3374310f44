"""Near-equal vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned so that the signs of the rotated components make balanced
binary codes. The codes are cut into keys, and each key has a Hamming table:
vectors that agree in one key at least are compared, by their cosine in double
precision. Equal vectors are compared once for all their copies. More vectors
get longer keys and more tables, so a vector meets about as many others as before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.buckets import pair_units
from quarry.llm.components import connected_components, smallest_reachable
from quarry.llm.tables import stored
from quarry.sources.warehouse import read_table

UNIT_ROWS = 2048
SAMPLE_ROWS = 20_000
LEAST_KEY_BITS = 8
MISSED_LINKS = 0.001
# So many lengths of vectors get learned codes; vectors of further lengths get random ones, which find as much.
LEARNED_SIZES = 100


def table_shape(rows: int, least: float) -> tuple[int, int]:
    """Bits of a key, and tables that miss at most MISSED_LINKS of the pairs whose cosine is just ``least``.

    The directions of two vectors are on different sides of a random plane as
    often as their angle is a part of the half circle.
    """
    bits = max(LEAST_KEY_BITS, math.ceil(math.log2(max(rows, 1) / 256)))
    agreeing = min((1 - math.acos(least) / math.pi) ** bits, 1 - MISSED_LINKS)
    return bits, math.ceil(math.log(MISSED_LINKS) / math.log(1 - agreeing) - 1e-9)


def learn_rotations(sample: np.ndarray, bits: int, turns: int = 30, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projections (one column a bit) learned from ``sample``, which are unit vectors.

    The principal components are rotated until their signs fit them best. If a
    vector has fewer components than ``bits``, several rotations are joined.
    """
    random = np.random.default_rng(seed)
    size = sample.shape[1]
    mean = sample.mean(0)
    _, vectors = np.linalg.eigh((sample - mean).T @ (sample - mean))
    width = min(bits, size)
    axes = vectors[:, ::-1][:, :width]
    reduced = (sample - mean) @ axes
    parts = []
    while len(parts) * width < bits:
        rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
        for _ in range(turns):
            u, _, v = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
            rotation = (u @ v).T
        parts.append(axes @ rotation)
    return mean, np.hstack(parts)[:, :bits]


def _keys(units: np.ndarray, mean: np.ndarray, axes: np.ndarray, bits: int) -> np.ndarray:
    """A key of so many bits for each table."""
    return ((units - mean) @ axes >= 0).reshape(len(units), -1, bits) @ (1 << np.arange(bits))


def learn_tables(sample: np.ndarray, bits: int, tables: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projections of as many tables as it takes to find the pairs whose cosine is just ``least``.

    Vectors that share a direction lie close to their mean, from where near
    ones look further apart. So links are tried out: every vector of the sample
    gets a neighbour at just that cosine, and tables are added until at most
    twice MISSED_LINKS of these pairs have no key in common. If eight times as
    many don't do, planes through the origin are used, for which ``tables`` are
    enough whatever the vectors are; they leave more of them to compare.
    """
    random = np.random.default_rng(1)
    aside = random.standard_normal(sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    lengths = np.linalg.norm(aside, axis=1, keepdims=True)
    neighbours = least * sample + math.sqrt(1 - least**2) * aside / np.where(lengths > 0, lengths, 1)
    for times in (1, 2, 4, 8):
        mean, axes = learn_rotations(sample, bits * tables * times)
        met = (_keys(sample, mean, axes, bits) == _keys(neighbours, mean, axes, bits)).any(1)
        if (~met).mean() <= 2 * MISSED_LINKS:
            return mean, axes
    return np.zeros(sample.shape[1]), learn_rotations(np.eye(sample.shape[1]), bits * tables)[1]


def _unit_matrix(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _coded(classes: DataFrame, bits: int, tables: int, least: float) -> DataFrame:
    """``classes`` (item, label, size, copies, vector) with ``codes``: a key of so many bits for each table."""
    sizes = [row[0] for row in classes.groupBy("size").count().orderBy(F.desc("count"), "size").limit(LEARNED_SIZES).collect()]
    learned = {}
    for size in sizes:
        sample = (classes.filter(F.col("size") == size).orderBy(F.xxhash64("item"), "item").limit(SAMPLE_ROWS)
                  .select("vector").toArrow()["vector"])
        sample = sample.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        learned[size] = learn_tables(sample / np.linalg.norm(sample, axis=1, keepdims=True), bits, tables, least)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                mean, axes = learned.get(size) or (np.zeros(size), learn_rotations(np.eye(size), bits * tables)[1])
                yield part.assign(codes=list(_keys(_unit_matrix(part["vector"]), mean, axes, bits)))

    return classes.mapInPandas(code, "item long, label int, size int, copies long, vector array<double>, codes array<long>")


def _compare(unit: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of each item in this unit, with one item it is connected to.

    A pair is counted in the first table in which it meets.
    """
    found = []
    for (_, table), part in unit.groupby(["bucket_id", "table"]):
        if len(part) < 2:
            continue
        items, copies = part["item"].to_numpy(), part["copies"].to_numpy()
        blocks = part["block"].to_numpy()
        vectors, codes = _unit_matrix(part["vector"]), np.array(part["codes"].tolist())
        links, labels = np.zeros(len(part), np.int64), np.arange(len(part))
        order = np.argsort(items)
        items, copies, blocks, vectors, codes = items[order], copies[order], blocks[order], vectors[order], codes[order]
        across = blocks.min() != blocks.max()
        for start in range(0, len(part), 512):
            rows = slice(start, start + 512)
            near = vectors[rows] @ vectors.T >= least
            left, right = np.nonzero(near)
            left += start
            real = (left != right) & ((blocks[left] != blocks[right]) | (not across))
            real[real] = ~(codes[left[real], :table] == codes[right[real], :table]).any(1)
            left, right = left[real], right[real]
            links += np.bincount(left, weights=copies[right], minlength=len(part)).astype(np.int64)
            labels = smallest_reachable(len(part), left, right, labels)
        linked = links > 0
        found.append(pd.DataFrame({"item": items[linked], "links": links[linked], "other": items[labels[linked]]}))
    return pd.concat(found) if found else pd.DataFrame({"item": [], "links": [], "other": []}, dtype="int64")


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors link if their labels are equal and not null, they have equally
    many components and their cosine is at least ``least``. Vectors that are
    null, empty, all zero or hold a null or non-finite component link with
    nothing. component_id is the smallest vec_id reachable over links. Repeated
    rows are vectors like any other. A null vec_id links with nothing. Other
    columns are left out. No rows give none.
    """
    vector = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.select("vec_id", F.col("label").cast("int").alias("label"), vector.alias("vector"))
    sound = F.size("vector") > 0
    sound &= F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound &= F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    keyed = stored(rows.withColumn("usable", usable).withColumn(
        "copy_of", F.when(F.col("usable"), F.sha2(F.to_json(F.struct("label", "vector")), 256))), "vectors")
    classes = stored(
        keyed.filter("usable").groupBy("copy_of").agg(
            F.min("vec_id").alias("item"), F.first("label").alias("label"), F.first(F.size("vector")).alias("size"),
            F.count("*").alias("copies"), F.first("vector").alias("vector")), "vector-classes")
    coded = stored(_coded(classes.drop("copy_of"), *table_shape(classes.count(), least), least), "vector-codes")
    entries = coded.select("item", "copies", "vector", "codes", "label", "size", F.posexplode("codes").alias("table", "key"))
    entries = entries.select(F.struct("label", "size", "table", "key").alias("bucket"), "item", "copies", "vector",
                             "codes", "table")
    units = pair_units(entries, UNIT_ROWS).withColumn("bucket_id", F.xxhash64("bucket")).drop("bucket")
    found = stored(units.groupBy("unit").applyInPandas(lambda unit: _compare(unit, least), "item long, links long, other long"),
                   "vector-links")
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("item", "other")).withColumnRenamed("node", "item")
    named = stored(classes.select("copy_of", "item", "copies").join(links, "item", "left").join(groups, "item", "left").select(
        "copy_of", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "item").alias("component_id")), "vector-names")
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "copy_of").join(named, "copy_of", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups among all embeddings of equal label, from cosine 0.98."""
    return near_vectors(read_table(spark, root, "embeddings"), least=0.98)
