"""Data-quality operators: completeness, functional dependency strength and
column profiles. Each is one aggregation pass over the table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def completeness(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows and non-NULL counts of each column from one pass, as one row per
    (table, column)."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_f{i}") for i, c in enumerate(columns)])
    stacked = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("filled")) for i, c in enumerate(columns)])))
    return stacked.select(F.lit(table).alias("table_name"), "column_name", F.col("_rows").alias("rows"), "filled")


def dependency_strength(df: DataFrame, a: str, b: str) -> DataFrame:
    """How strongly ``a`` determines ``b``: the share of rows (with non-NULL
    ``a``) whose ``a`` value has a single ``b`` value, NULL counting as one.

    Two grouped passes, both partial aggregates: rows per (a, b), then
    distinct b per a.
    """
    pairs = df.filter(F.col(a).isNotNull()).groupBy(a, b).agg(F.count(F.lit(1)).alias("_n"))
    per_a = pairs.groupBy(a).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_b"))
    return per_a.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                     F.sum(F.when(F.col("_b") == 1, F.col("_n")).otherwise(0)).alias("_functional"))


# Quantiles among which a value is placed for a rank correlation.
RANK_CUTS = 255


def places_among(numbers: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """Each value's place among its column's sorted ``cuts``; one equal to several cuts is in their middle."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({c: ((np.searchsorted(known, batch[c], "left") + np.searchsorted(known, batch[c], "right"))
                                    / 2) for c, known in cuts.items()}).where(batch.notna())

    return numbers.mapInPandas(place, numbers.schema)


def column_profile(df: DataFrame, columns: Sequence[str], order: str, relative_error: float = 0.02) -> DataFrame:
    """Per column: approximate distinct values, NULL fraction, and the rank
    correlation of its values with the stored order column (text and booleans
    give NULL).

    Two passes whatever the size: distinct counts and quantiles come from
    fixed-size sketches, and ranks are places among the quantiles, so no
    column is ever sorted.
    """
    def as_number(c):
        t = df.schema[c].dataType.typeName()
        if t == "date":
            return F.unix_date(F.col(c)).cast("double")
        if t.startswith("timestamp"):
            return F.unix_micros(F.col(c).cast("timestamp")).cast("double")
        return F.col(c).cast("double")

    numeric = [c for c in dict.fromkeys([*columns, order]) if df.schema[c].dataType.typeName() not in (
        "string", "boolean", "binary", "array", "map", "struct")]
    shares = F.expr(f"array({', '.join(f'{(i + 1) / (RANK_CUTS + 1)}D' for i in range(RANK_CUTS))})")
    known = df.agg(F.count("*").alias("rows"),
                   *[F.percentile_approx(as_number(c), shares, 1000).alias(f"q_{c}") for c in numeric],
                   *[F.approx_count_distinct(c, relative_error).alias(f"d_{c}") for c in columns],
                   *[F.count(c).alias(f"n_{c}") for c in columns]).first()
    places = places_among(df.select(*[as_number(c).alias(c) for c in numeric]), {c: known[f"q_{c}"] or [] for c in numeric})
    correlations = places.agg(*[F.round(F.corr(c, order), 4).alias(c) for c in numeric])
    nulls = {c: (known["rows"] - known[f"n_{c}"]) / known["rows"] if known["rows"] else None for c in columns}
    return correlations.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(known[f"d_{c}"]).cast("bigint").alias("distinct_values"),
                 F.lit(nulls[c]).cast("double").alias("null_fraction"),
                 (F.col(c) if c in numeric else F.lit(None)).cast("double").alias("order_correlation"))
        for c in columns])))


# Columns of the error log, in order.
ERROR_LOG_COLUMNS = ["log_id", "log_time", "severity", "source", "sqlstate", "message", "detail", "hint", "context",
                     "username", "parameters"]


def error_log_entries(failed: DataFrame, source: str, sqlstate, message, params: Sequence[str], now, user: str,
                      severity: str = "ERROR", detail=None, hint=None, context: str | None = None) -> DataFrame:
    """One error-log row per failed row: time, severity, source, SQLSTATE,
    message, optional detail, hint and context, the user, and the row's
    ``params`` columns as a JSON object (NULL fields kept). ``sqlstate``,
    ``message``, ``detail`` and ``hint`` are columns or literal text. The
    ``log_id`` is added when the rows are appended (``append_error_log``)."""
    def text(v):
        return F.lit(None).cast("string") if v is None else (F.lit(v) if isinstance(v, str) else v)

    return failed.select(
        F.lit(now).cast("timestamp_ntz").alias("log_time"), F.lit(severity).alias("severity"),
        F.lit(source).alias("source"), text(sqlstate).alias("sqlstate"), text(message).alias("message"),
        text(detail).alias("detail"), text(hint).alias("hint"), text(context).alias("context"),
        F.lit(user).alias("username"),
        F.to_json(F.struct(*[F.col(c) for c in params]), {"ignoreNullFields": "false"}).alias("parameters"),
        *[F.col(c).alias(f"_order_{i}") for i, c in enumerate(params)])


def append_error_log(spark, entries: DataFrame, path: str) -> DataFrame:
    """Append entries to the error log at ``path`` with serial ids following
    the log's current maximum (one scalar), numbered in the order of the
    entries' parameters; returns the rows appended by this call."""
    from quarry.operators import store
    from quarry.operators.changes import consecutive_ids

    last = 0
    if store.path_exists(spark, path):
        last = spark.read.parquet(path).agg(F.max("log_id")).first()[0] or 0
    order = [c for c in entries.columns if c.startswith("_order_")]
    start = spark.range(1).select(F.lit(last).cast("bigint").alias("_offset"))
    numbered = consecutive_ids(entries, [F.col("source"), *[F.col(c).asc_nulls_first() for c in order]], "log_id",
                               start)
    numbered.select(*ERROR_LOG_COLUMNS).write.mode("append").parquet(path)
    return spark.read.parquet(path).filter(F.col("log_id") > last)
