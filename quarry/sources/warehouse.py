"""Warehouse tables stored as Parquet under one root folder.

A table ``name`` lives at ``<root>/<name>.parquet``: either one file or a
folder of part files. Reads are lazy, so Catalyst prunes columns and pushes
period filters on ``date_id`` into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The warehouse's tables: dimensions, facts and staging areas.
TABLES = (
    "dim_mine", "dim_downtime_reason", "dim_equipment", "dim_operator", "dim_sensor",
    "dim_location", "fact_production", "fact_equipment_downtime",
    "fact_equipment_telemetry", "fact_ore_quality", "staging_daily_production",
    "staging_lab_results", "staging_equipment_status", "staging_lab_sheets", "fact_sensor_checks",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table, optionally limited to some columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as a stream of files.

    A folder table streams its part files. A single-file table streams from
    its parent folder with a file-name filter, since a file source watches
    folders.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    local = path[5:] if path.startswith("file:") else path
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def as_key(day: dt.date | str | int) -> int:
    """A calendar day as the warehouse's integer key YYYYMMDD."""
    if isinstance(day, int):
        return day
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.year * 10000 + day.month * 100 + day.day


def as_date(day: dt.date | str | int) -> dt.date:
    if isinstance(day, dt.date):
        return day
    if isinstance(day, int):
        return dt.date(day // 10000, day // 100 % 100, day % 100)
    return dt.date.fromisoformat(day)


def date_key_between(start, end, column: str = "date_id") -> Column:
    """Inclusive period filter on the integer date key; pushed to the scan."""
    return F.col(column).between(as_key(start), as_key(end))
