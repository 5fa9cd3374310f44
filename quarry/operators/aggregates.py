"""Aggregations: grouped measures, exact percentiles, grouping sets, pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """COUNT/SUM/AVG/MIN/MAX over keys; Spark plans partial + final aggregation."""
    return df.groupBy(*keys).agg(*measures)


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (keys, value) over non-NULL values, with running positions.

    ``start`` is the 0-based index of a value's first copy in its group's
    ascending order, ``end`` one past its last, ``n`` the group's size. The
    window runs over distinct values, not rows, so a hot group stays small.
    """
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("_c")))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    return (counts
            .withColumn("end", F.sum("_c").over(ordered))
            .withColumn("n", F.sum("_c").over(whole))
            .withColumn("start", F.col("end") - F.col("_c"))
            .drop("_c"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, ps: dict[str, float],
                      count_name: str | None = "n") -> DataFrame:
    """Continuous (linearly interpolated) percentiles per group, exactly.

    The value at position p x (n - 1) of the ascending list is interpolated
    between its neighbours. Computed from a value histogram instead of
    holding every row of a group in one task, so a group with a third of all
    rows costs no more than its number of distinct values.
    """
    h = value_histogram(df, keys, value)
    aggs = [F.first("n").alias("_n")]
    for name, p in ps.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when(F.col("start") <= lo, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("start") <= hi, F.col(value))).alias(f"_{name}_hi"))
    g = h.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    if count_name:
        out.append(F.col("_n").alias(count_name))
    for name, p in ps.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo = F.col(f"_{name}_lo").cast("double")
        hi = F.col(f"_{name}_hi").cast("double")
        out.append((lo + (hi - lo) * frac).alias(name))
    return g.select(*out)


def widen(df: DataFrame, key: str, name: str, value: str, names: list[str]) -> DataFrame:
    """Long (key, name, value) rows to one row per key; a missing name is NULL."""
    return df.groupBy(key).pivot(name, names).agg(F.max(value))
