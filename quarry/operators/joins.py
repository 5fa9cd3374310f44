"""Joins, semi/anti joins and per-parent lookups.

None of these emits all pairs of a group or broadcasts a side of unknown
size: one-row aggregates are the only sides hinted for broadcast, and every
other join is left to adaptive execution, which broadcasts a side only when
its measured size is under the threshold and otherwise sort-merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def semi(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` with a match in ``right`` (IN / EXISTS). Keys are made
    distinct before the join, so a key with many rows costs one."""
    return left.join(right.select(*_keys(keys)).distinct(), _keys(keys), "left_semi")


def anti(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Rows of ``left`` without a match in ``right`` (NOT EXISTS)."""
    return left.join(right.select(*_keys(keys)).distinct(), _keys(keys), "left_anti")


def not_in(left: DataFrame, right: DataFrame, key: str, drop_nulls: bool = True) -> DataFrame:
    """SQL ``NOT IN`` semantics.

    With ``drop_nulls`` the NULL keys of ``right`` are ignored (the usual
    intent). Without it, one NULL in ``right`` empties the result and a NULL
    key on the left never qualifies unless ``right`` is empty -- the
    three-valued rule. The NULL test is a one-row aggregate.
    """
    right_keys = right.select(F.col(key))
    if drop_nulls:
        return left.filter(F.col(key).isNotNull()).join(
            right_keys.filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    stats = right_keys.agg(F.count(F.lit(1)).alias("_n"), F.count(F.col(key)).alias("_nn"))
    kept = left.join(right_keys.filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return (kept.crossJoin(F.broadcast(stats))
            .filter((F.col("_n") == 0) | ((F.col("_n") == F.col("_nn")) & F.col(key).isNotNull()))
            .drop("_n", "_nn"))


def greater_than_all(df: DataFrame, value: str, others: DataFrame, other_value: str) -> DataFrame:
    """Rows whose ``value`` exceeds every value of ``others`` (``> ALL``).

    An empty set passes every row; a NULL in the set passes none.
    """
    stats = others.agg(F.count(F.lit(1)).alias("_n"), F.count(F.col(other_value)).alias("_nn"),
                       F.max(F.col(other_value)).alias("_max"))
    return (df.crossJoin(F.broadcast(stats))
            .filter((F.col("_n") == 0) | ((F.col("_n") == F.col("_nn")) & (F.col(value) > F.col("_max"))))
            .drop("_n", "_nn", "_max"))


def with_match_count(dim: DataFrame, fact: DataFrame, key: str, predicate: Column | None = None,
                     name: str = "matches") -> DataFrame:
    """Dimension rows that have matching facts, with how many (EXISTS + COUNT)."""
    if predicate is not None:
        fact = fact.filter(predicate)
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return dim.join(counts, key, "inner")


def latest_per_key(parent: DataFrame, child: DataFrame, key: str, order: list[str],
                   columns: list[str]) -> DataFrame:
    """For every parent row, the child row with the greatest ``order`` tuple,
    NULLs when there is none (LEFT JOIN LATERAL ... ORDER BY ... LIMIT 1).

    Each key's greatest value of the first order column is found by a hashed
    partial aggregate; only the rows that have it are then compared in full.
    """
    latest = child.groupBy(F.col(key).alias("_key")).agg(F.max(order[0]).alias("_latest"))
    last_rows = child.join(latest, (F.col(key) == F.col("_key")) & F.col(order[0]).eqNullSafe(F.col("_latest")),
                           "left_semi")
    picked = (last_rows.groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in columns]),
                            F.struct(*[F.col(c) for c in order])).alias("_last")))
    return parent.join(picked, key, "left").select(
        *[F.col(c) for c in parent.columns], *[F.col(f"_last.{c}").alias(c) for c in columns])


def top_n_per_group(df: DataFrame, group, order: list[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with their 1-based position.

    ``row_number() <= n`` is planned as a window group limit, which keeps
    only ``n`` rows per group before and after the shuffle.
    """
    w = Window.partitionBy(*_keys(group)).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


def rows_at_latest(df: DataFrame, key: str, order: str) -> DataFrame:
    """Every row on each key's greatest ``order`` value; ties are kept.

    ``rank() == 1`` is planned as a window group limit, so older rows are
    dropped before the shuffle.
    """
    latest_first = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (df.filter(F.col(key).isNotNull() & F.col(order).isNotNull())
            .withColumn("_rank", F.rank().over(latest_first)).filter(F.col("_rank") == 1).drop("_rank"))
