"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored


def _nearest_to_root(links: DataFrame) -> DataFrame:
    return stored(links.groupBy("node").agg(F.min("other").alias("root")), "components-roots")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node that isn't its own component.

    ``edges`` has two columns of node ids; direction, order and repeats don't
    matter, and rows with a null or with the same node twice are left out.
    Each turn hangs all larger neighbours of a node onto its smallest one,
    then does the same for the smaller ones, until every component is a star.
    Written tables on both sides let Spark split the joins at a hub node.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"), F.col(a).isNotNull()
                         & F.col(b).isNotNull() & (F.col(a) != F.col(b))).toDF("node", "other", "real")
    stars, known = stored(edges.filter("real").drop("real").distinct(), "components"), None
    while True:
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).head()
        if state == known or not state[0]:
            return stars.select("node", F.col("other").alias("component"))
        known = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        roots = _nearest_to_root(both)
        large = stored(both.join(roots, "node").filter("other > node")
                       .select(F.col("other").alias("node"), F.least("root", "node").alias("other")).distinct(),
                       "components-large")
        roots = _nearest_to_root(large)
        small = large.join(roots, "node").select(F.explode(F.array(
            F.struct("node", F.col("root").alias("other")), F.struct(F.col("other").alias("node"),
                                                                    F.col("root").alias("other")))).alias("edge"))
        stars = stored(small.select("edge.*").filter("node > other").distinct(), "components")


def smallest_reachable(n: int, left: np.ndarray, right: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """For positions 0 to n - 1 the smallest position each can reach, given linked positions and earlier labels."""
    labels = np.arange(n) if labels is None else labels.copy()
    while len(left):
        a, b = labels[left], labels[right]
        differ = a != b
        if not differ.any():
            break
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
