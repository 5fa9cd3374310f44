"""Physical layouts that make common lookups read less.

Each job rewrites a table (or a narrow extract of it) so that one kind of
lookup reaches only the files or row groups it needs, then runs that lookup
on the new layout. A layout is correct when the lookup returns the same rows
as on the original table; ``.explain()`` of the lookup shows the partition
filter or pushed filter that does the skipping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import key_to_date
from quarry.operators import store
from quarry.session import fresh_dir
from quarry.sources.warehouse import as_date, as_key, read_table

PRODUCTION_LOOKUP_COLUMNS = ["production_id", "date_id", "shift_id", "equipment_id", "operator_id", "tons_mined",
                             "operating_hours", "fuel_consumed_l"]


def cluster(df: DataFrame, columns: list[str], path: str) -> None:
    """Write ``df`` range-partitioned and sorted on ``columns``, so files and
    row groups hold narrow ranges of them and min/max statistics let a
    filter on the leading columns skip the rest. A busy leading value is
    split across files by the following columns."""
    df.repartitionByRange(*columns).sortWithinPartitions(*columns).write.mode("overwrite").parquet(path)


def machine_period_lookup(spark: SparkSession, root: str, equipment_id: int = 1, start: str = "2024-01-01",
                          end: str = "2024-01-31", store_path: str | None = None) -> DataFrame:
    """Production of one machine in a period, read from a copy of the fact
    clustered on (machine, date)."""
    base = store_path or fresh_dir(spark, "machine_period_lookup")
    path = f"{base}/fact_production_by_machine"
    cluster(read_table(spark, root, "fact_production", PRODUCTION_LOOKUP_COLUMNS), ["equipment_id", "date_id"], path)
    return (spark.read.parquet(path)
            .filter((F.col("equipment_id") == equipment_id)
                    & F.col("date_id").between(as_key(start), as_key(end))))


MACHINE_PERIOD_LOOKUP_SQL = """
SELECT production_id, date_id, shift_id, equipment_id, operator_id, tons_mined, operating_hours, fuel_consumed_l
FROM fact_production WHERE equipment_id = 1 AND date_id BETWEEN 20240101 AND 20240131
"""

ALARM_COLUMNS = ["telemetry_id", "date_id", "time_id", "equipment_id", "sensor_id", "sensor_value"]


def period_alarms_extract(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-01-31",
                          store_path: str | None = None) -> DataFrame:
    """Alarm readings of a period, read from a narrow extract of alarm
    readings laid out by day (the partial, covering copy of telemetry), so
    only the period's day folders are listed and read."""
    base = store_path or fresh_dir(spark, "period_alarms_extract")
    path = f"{base}/alarm_readings"
    alarms = read_table(spark, root, "fact_equipment_telemetry", [*ALARM_COLUMNS, "is_alarm"]).filter(
        F.col("is_alarm")).select(*ALARM_COLUMNS)
    store.overwrite_by_day(alarms, path, "date_id", ["sensor_id", "time_id"])
    return (spark.read.parquet(path).filter(F.col("date_id").between(as_key(start), as_key(end)))
            .select(*ALARM_COLUMNS))


PERIOD_ALARMS_EXTRACT_SQL = """
SELECT telemetry_id, date_id, time_id, equipment_id, sensor_id, sensor_value
FROM fact_equipment_telemetry WHERE is_alarm AND date_id BETWEEN 20240101 AND 20240131
"""


def period_by_stored_date(spark: SparkSession, root: str, start: str = "2024-02-01", end: str = "2024-02-29",
                          store_path: str | None = None) -> DataFrame:
    """Production of a period selected by a real date column that is stored
    with the rows. A filter on a date derived from ``date_id`` at query time
    cannot reach the scan; a stored column can, so row groups outside the
    period are skipped by their statistics."""
    base = store_path or fresh_dir(spark, "period_by_stored_date")
    path = f"{base}/fact_production_dated"
    dated = read_table(spark, root, "fact_production", PRODUCTION_LOOKUP_COLUMNS).withColumn(
        "production_date", key_to_date("date_id"))
    cluster(dated, ["production_date"], path)
    return (spark.read.parquet(path)
            .filter(F.col("production_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
            .select(*PRODUCTION_LOOKUP_COLUMNS, "production_date"))


PERIOD_BY_STORED_DATE_SQL = """
SELECT production_id, date_id, shift_id, equipment_id, operator_id, tons_mined, operating_hours, fuel_consumed_l,
       CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS production_date
FROM fact_production WHERE date_id BETWEEN 20240201 AND 20240229
"""
