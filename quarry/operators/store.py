"""Writing job outputs as Parquet tables and reading them back.

A written table is also how a long plan's lineage is cut: later steps read
the files instead of recomputing the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_by_day(df: DataFrame, path: str, day: str, cluster: list[str]) -> None:
    """Write ``df`` laid out in one folder per ``day`` value, rows sorted by
    ``cluster`` inside each file.

    Rows are range-partitioned on (day, *cluster) rather than hashed on the
    day alone, so a large day is split over several tasks and files of
    similar size instead of landing in one task, and each task writes a
    contiguous run of days.
    """
    keys = [day, *cluster]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").partitionBy(day).parquet(path))


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite), so a
    rerun of the same step replaces its own output instead of adding to it."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the cluster's file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=<value>`` folders directly under ``path`` (one
    listing of one folder level), so a reader can open only the partitions
    it needs instead of listing a whole table."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    return [s.getPath().getName()[len(prefix):] for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def mark(spark: SparkSession, path: str) -> None:
    """Create (or replace) an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (one folder listing)."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the ``version=<n>`` folders under ``path`` that carry a
    ``_SUCCESS`` marker, in order, so a write that stopped half-way is ignored."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = [status.getPath() for status in fs.listStatus(p)]
    return sorted(int(f.getName()[8:]) for f in found
                  if f.getName().startswith("version=") and f.getName()[8:].isdigit()
                  and fs.exists(marker(f, "_SUCCESS")))


def latest_version(spark: SparkSession, path: str) -> int:
    """The highest complete version under ``path``, 0 when none exists.

    A keyed table that is upserted is stored as numbered versions: each
    upsert writes the full next state into a new folder, since Spark cannot
    overwrite files it is reading.
    """
    return max(complete_versions(spark, path), default=0)


def read_latest(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest complete version of a versioned table, or an empty frame."""
    v = latest_version(spark, path)
    if v == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={v}")


def write_next_version(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of a versioned table; returns its folder."""
    target = f"{path}/version={latest_version(spark, path) + 1}"
    df.write.mode("overwrite").parquet(target)
    return target


def current(spark: SparkSession, path: str, original: DataFrame) -> DataFrame:
    """The newest complete version of a versioned table, or ``original`` while
    none is stored, so that a change builds on those made before it."""
    version = latest_version(spark, path)
    return spark.read.schema(original.schema).parquet(f"{path}/version={version}") if version else original


def move_rows(spark: SparkSession, original: DataFrame, moves: Column, path: str, archive: str,
              stamp: Column) -> tuple[DataFrame, DataFrame]:
    """Move the rows of a versioned table for which ``moves`` is true into an
    archive, stamped in ``archived_at``. Returns the rows moved and those left.

    The archive gets a folder with the number of the version that the move
    makes. It is written first, so a run that stopped in between writes the
    same folder again, and rows that have been moved are never moved twice.
    """
    rows = current(spark, path, original)
    hit = F.coalesce(moves, F.lit(False))
    folder = f"version={latest_version(spark, path) + 1}"
    overwrite(rows.filter(hit).withColumn("archived_at", stamp), f"{archive}/{folder}")
    overwrite(rows.filter(~hit), f"{path}/{folder}")
    return read(spark, f"{archive}/{folder}"), read(spark, f"{path}/{folder}")
