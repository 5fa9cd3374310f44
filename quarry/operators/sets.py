"""Set operations over key columns.

Both sides are made distinct before they meet, so repeated rows aren't shuffled
to one task by the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Positional union keeping duplicates (UNION ALL)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).distinct()


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (EXCEPT)."""
    return a.distinct().subtract(b.distinct())


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.distinct().intersect(b.distinct())


def venn(df: DataFrame, key: str, in_a: Column, in_b: Column, labels=("both", "only_a", "only_b"),
         dp: int = 1) -> DataFrame:
    """Counts of keys in both sets, only A and only B, and their share of all
    distinct keys. Always three rows, even when a count is 0."""
    from quarry.functions.numeric import half_up

    flags = df.groupBy(key).agg(F.bool_or(in_a).alias("_a"), F.bool_or(in_b).alias("_b"))
    counts = flags.agg(
        F.count_if(F.col("_a") & F.col("_b")).alias("c0"),
        F.count_if(F.col("_a") & ~F.col("_b")).alias("c1"),
        F.count_if(~F.col("_a") & F.col("_b")).alias("c2"),
        F.count(F.lit(1)).alias("_all"),
    )
    stacked = counts.select(F.col("_all"), F.inline(F.array(
        *[F.struct(F.lit(label).alias("group"), F.col(f"c{i}").alias("operators"), F.lit(i).alias("_o"))
          for i, label in enumerate(labels)])))
    return stacked.select("group", "operators",
                          F.coalesce(half_up(F.try_divide(F.col("operators") * 100, F.col("_all")), dp),
                                     F.lit(0.0)).alias("pct"))
