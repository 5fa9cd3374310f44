"""Window operators: shares, running totals, moving frames, ranks, gaps.

Each window is partitioned by a key; windows with no partition are applied
only to small aggregates (one row per day or per reason), never to raw
fact rows, because an unpartitioned window runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import col_of
from quarry.operators.aggregates import value_histogram


def _part(keys) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def running(keys, order: Sequence) -> Window:
    """The frame from the start of the partition to the current row."""
    return Window.partitionBy(*_part(keys)).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def trailing(keys, order: Sequence, size: int) -> Window:
    """This row and the ``size - 1`` rows before it."""
    return Window.partitionBy(*_part(keys)).orderBy(*order).rowsBetween(-(size - 1), 0)


def earlier(keys, order: Sequence) -> Window:
    """All rows before the current one."""
    return Window.partitionBy(*_part(keys)).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def attach_total(df: DataFrame, value: str, name: str = "_total") -> DataFrame:
    """Attach the column total of ``value`` to every row via a one-row broadcast."""
    total = df.agg(F.sum(value).alias(name))
    return df.crossJoin(F.broadcast(total))


def with_partition_totals(df: DataFrame, key: str, value: str, count_name: str = "key_count",
                          sum_name: str = "key_total") -> DataFrame:
    """Detail rows carrying their key's row count and total.

    The totals are a grouped partial aggregate joined back rather than a
    window over ``key``: a window would shuffle every row of a busy key into
    one task, while the per-key totals are small enough for adaptive
    execution to broadcast them to the detail rows.
    """
    totals = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), F.sum(value).alias(sum_name))
    return df.join(totals, key, "left")


def running_total(df: DataFrame, keys, order: Sequence, value: str, name: str = "running") -> DataFrame:
    return df.withColumn(name, F.sum(value).over(running(keys, order)))


def ntile_of(position, size, tiles: int) -> Column:
    """The NTILE(``tiles``) bucket of the row at 1-based ``position`` in a
    group of ``size`` rows: the first ``size % tiles`` buckets hold one row
    more than the others, as NTILE numbers them."""
    p, n = col_of(position), col_of(size)
    small = F.floor(n / tiles)
    extra = n % tiles
    big = small + 1
    in_big = p <= extra * big
    return F.when(in_big, F.floor((p - 1) / big) + 1).otherwise(
        extra + F.floor((p - 1 - extra * big) / small) + 1).cast("int")


def leaderboard(df: DataFrame, group: str, value: str, tie: str, tiles: int = 4, top: int | None = None) -> DataFrame:
    """Rank (with gaps), dense rank and equal-size tiles within each group.

    Ranks keep ties; only the tile numbering breaks them, by ``tie``. With
    ``top``, only rows ranked up to ``top`` are returned, and the group is
    never sorted whole: the rank filter is planned as a window group limit
    (each partition keeps its best rows before the shuffle), the kept rows
    are a prefix of the group's order so their dense ranks and positions are
    exact, and the tile follows from the position and the group's size.
    """
    by_value = Window.partitionBy(group).orderBy(F.col(value).desc())
    if top is None:
        by_value_tie = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tie).asc())
        return (df.withColumn("rnk", F.rank().over(by_value))
                  .withColumn("dense_rnk", F.dense_rank().over(by_value))
                  .withColumn("quartile", F.ntile(tiles).over(by_value_tie)))
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    best = df.withColumn("rnk", F.rank().over(by_value)).filter(F.col("rnk") <= top)
    in_order = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tie).asc())
    placed = (best.withColumn("dense_rnk", F.dense_rank().over(by_value))
              .withColumn("_pos", F.row_number().over(in_order)))
    return (placed.join(sizes, group).withColumn("quartile", ntile_of("_pos", "_size", tiles))
            .drop("_pos", "_size"))


def _halo_from_tails(tails: DataFrame, key: str, day: str, order: Sequence[str], n: int,
                     columns: list[str]) -> DataFrame:
    """For every (key, day) that has rows, the ``n`` rows of earlier days that
    precede it, tagged with ``_chunk`` = that day. ``tails`` holds the last
    ``n`` rows of each (key, day), so the rows a day needs are the ``n`` tail
    rows before its first one: each tail row belongs to the days that start
    within the ``n`` tail rows after it. Rows with a null key or day precede
    nothing."""
    following = Window.partitionBy(key).orderBy(*order).rowsBetween(1, n)
    later = F.array_remove(F.collect_set(day).over(following), F.col(day))
    return (tails.withColumn("_later", F.when(F.col(key).isNotNull(), later))
            .select(*columns, F.explode("_later").alias("_chunk")))


def with_previous_rows(df: DataFrame, key: str, day: str, order: Sequence[str], n: int) -> DataFrame:
    """Split a long ordered series into day chunks that each carry the ``n``
    rows before them.

    Returns the rows of ``df`` with ``_chunk`` (their own ``day``) and
    ``_halo`` false, plus for every (key, day) the ``n`` rows of the same key
    that precede the day's first row in ``order`` (``day`` must lead
    ``order``), tagged ``_halo`` true and ``_chunk`` = that day. A trailing
    frame of up to ``n`` preceding rows, or a ``lag`` of up to ``n``, computed
    over ``partitionBy(key, "_chunk")`` then equals the frame over the whole
    series for the non-halo rows, while no window holds more than one key-day
    (plus ``n`` rows). A busy key is thus spread over its days instead of
    being sorted in one task.

    The rows are dealt out by key and day once, both for the chunks and to
    find the last ``n`` of each day, and windows over ``partitionBy(key,
    "_chunk")`` need no further shuffle.
    """
    chunks = df.withColumn("_chunk", F.col(day)).repartition(key, "_chunk")
    backwards = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c).desc() for c in order])
    tails = chunks.withColumn("_r", F.row_number().over(backwards)).filter(F.col("_r") <= n).drop("_r")
    halo = _halo_from_tails(tails, key, "_chunk", order, n, df.columns).repartition(key, "_chunk")
    return chunks.withColumn("_halo", F.lit(False)).unionByName(halo.withColumn("_halo", F.lit(True)))


def percent_rank_by_histogram(df: DataFrame, key: str, value: str, name: str = "pct_rank") -> DataFrame:
    """PERCENT_RANK of ``value`` within ``key`` for every distinct (key,
    value): (rows of the key with a smaller value) / (rows of the key - 1),
    0 for a key with one row; NULL values are not ranked.

    Counted from the key's value histogram (``value_histogram``), so the
    ranking window holds one row per distinct value of a key rather than
    every row of it. Join the result back on (key, value).
    """
    h = value_histogram(df, [key], value)
    return h.select(key, value, F.when(F.col("n") > 1, F.col("start") / (F.col("n") - 1))
                    .otherwise(F.lit(0.0)).cast("double").alias(name))
