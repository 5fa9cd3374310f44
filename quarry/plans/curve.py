"""One stored copy of a table in which a filter on any of several columns skips most of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.warehouse import as_key, read_table

# Bits of a place on a column's scale; rows of a small table's files, and how many files it gets at most.
CURVE_BITS, PIECE_ROWS, PIECES = 6, 200, 256


def on_curve(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``df`` with ``name``, where a row lies on a curve that runs through all ``columns`` evenly.

    Each value is placed by the share of rows below it, so every column has its
    say, whether it has three values or thousands. The bits of the places are
    interleaved: rows near each other on the curve are near in each column.
    """
    steps = 2**CURVE_BITS
    marks = df.agg(*[F.approx_percentile(c, [i / steps for i in range(1, steps)], 10_000).alias(c) for c in columns]).head()
    places = {f"{name}_{c}": sum((F.coalesce(F.col(c) > mark, F.lit(False)).cast("int") for mark in marks[c] or []), F.lit(0))
              for c in columns}
    bits = [F.shiftleft(F.shiftright(place, bit).bitwiseAND(1), bit * len(columns) + i)
            for i, place in enumerate(places) for bit in range(CURVE_BITS)]
    return df.withColumns(places).withColumn(name, sum(bits[1:], bits[0])).drop(*places)


def cluster_evenly(df: DataFrame, columns: list[str], path: str) -> None:
    """Write ``df`` along a curve through ``columns``, so a filter on any of them skips most files."""
    rows = df.count()
    # A large table gets files of about a million rows.
    files = max(1, min(PIECES, rows // PIECE_ROWS), rows // 1_000_000)
    (on_curve(df, columns, "_place").repartitionByRange(files, "_place", *columns).drop("_place")
     .sortWithinPartitions(*columns).write.mode("overwrite").parquet(path))


def production_any_filter(spark: SparkSession, root: str, mine_id: int = 1, start: str = "2024-02-01", end: str = "2024-02-29",
                          shift_id: int = 1, store_path: str | None = None) -> DataFrame:
    """Rows and tons by mine, by period, by shift and by all three from one stored copy of production.

    ``read_share`` is the share of the copy's rows in files whose lowest and
    highest values don't rule the filter out.
    """
    base = store_path or fresh_dir(spark, "production_any_filter")
    path, columns = f"{base}/fact_production", ["mine_id", "date_id", "shift_id"]
    cluster_evenly(read_table(spark, root, "fact_production"), columns, path)
    copy = spark.read.parquet(path)
    files = copy.groupBy("_metadata.file_path").agg(F.count("*").alias("rows"), *[
        f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))])
    wanted = {"mine": {"mine_id": (mine_id, mine_id)}, "date": {"date_id": (as_key(start), as_key(end))}, "shift": {"shift_id": (shift_id, shift_id)}}
    wanted["all"] = {column: span for one in list(wanted.values()) for column, span in one.items()}
    shares, found = [F.sum("rows").alias("rows")], []
    for name, spans in wanted.items():
        open_files = F.lit(True)
        rows = copy
        for column, (low, high) in spans.items():
            open_files &= (F.col(f"low_{column}") <= high) & (F.col(f"high_{column}") >= low)
            rows = rows.filter(F.col(column).between(low, high))
        shares.append(F.sum(F.when(open_files, F.col("rows")).otherwise(0)).alias(name))
        found.append(rows.agg(F.lit(name).alias("filter_name"), F.count("*").alias("matching_rows"),
                              F.coalesce(F.sum("tons_mined"), F.lit(0)).cast("decimal(28,2)").alias("tons")))
    matching = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
    read = files.agg(*shares).select(F.explode(F.create_map(*[x for name in wanted for x in (
        F.lit(name), F.coalesce(F.try_divide(name, "rows"), F.lit(0.0)))])).alias("filter_name", "read_share"))
    return matching.join(F.broadcast(read), "filter_name")
