"""Micro-batches stored as folders of a table, and lookups in earlier ones.

Every micro-batch writes its rows to ``<table>/batch_id=<n>`` with an
overwrite of that one folder, so a batch that is replayed after a failure
replaces its own output instead of adding to it. A marker beside the data
names the batch's range of days, and a lookup opens only earlier batches with
rows on the days it asks for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import store


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def day_runs(df: DataFrame, day: str = "date_id") -> list[tuple[int, int]]:
    """The days that occur in ``df`` as runs of consecutive numbers.

    One late row adds a run of its own day instead of stretching the range.
    The driver gets distinct days only, never more than the calendar has.
    """
    runs: list[tuple[int, int]] = []
    for number in sorted(row[0] for row in df.select(day).distinct().collect()):
        if runs and number - runs[-1][1] <= 1:
            runs[-1] = (runs[-1][0], number)
        else:
            runs.append((number, number))
    return runs


def earlier_batches(spark: SparkSession, path: str, batch_id: int, runs: list[tuple[int, int]], columns: list[str],
                    first: str = "date_id", last: str = "date_id") -> DataFrame | None:
    """Stored rows of batches before ``batch_id`` that lie on the days of ``runs``.

    A row covers the days from column ``first`` to ``last``. The day filter
    reaches the scan, which skips row groups since batches are sorted by day.
    """
    wanted = []
    for name in store.names(spark, f"{path}/_days"):
        n, lo, hi = (int(x) for x in name.split("-"))
        if n < batch_id and any(lo <= b and hi >= a for a, b in runs):
            wanted.append(f"{path}/batch_id={n}")
    if not wanted:
        return None
    on_days = F.lit(False)
    for a, b in runs:
        on_days |= (F.col(first) <= b) & (F.col(last) >= a)
    return spark.read.option("basePath", path).parquet(*wanted).filter(on_days).select(*columns)


def write_batch(spark: SparkSession, df: DataFrame, path: str, batch_id: int, first: str = "date_id",
                last: str = "date_id") -> DataFrame:
    """Store a micro-batch's rows, sorted by day, and mark their range of days.

    The marker follows the data, so a batch without one is incomplete and is
    never looked up. Returns the stored rows.
    """
    folder = f"{path}/batch_id={batch_id}"
    df.sortWithinPartitions(first).write.mode("overwrite").parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder)
    lo, hi = written.agg(F.min(first), F.max(last)).first()
    if lo is not None:
        store.mark(spark, f"{path}/_days/{batch_id}-{lo}-{hi}")
    return written
