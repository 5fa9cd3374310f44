"""Sensors that fall silent, and their return, while telemetry arrives as a stream.

A sensor's readings are kept as stretches in which no two neighbours are
further apart than the allowed silence. A reading that arrives late, in any
order, widens or joins stretches; what lies between them are the silences. The
stored stretches are few, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import reading_time
from quarry.operators import store
from quarry.session import fresh_dir
from quarry.sources.warehouse import stream_table
from quarry.streaming.batches import run_to_end

SILENCE_HOURS, LATENESS = 72, "30 days"
STRETCHES = "sensor_id bigint, began timestamp_ntz, ended timestamp_ntz"


def _later(time: str | Column, hours: int) -> Column:
    return (F.col(time) if isinstance(time, str) else time) + F.expr(f"INTERVAL {hours} HOURS")


def join_stretches(parts: DataFrame, hours: int) -> DataFrame:
    """Stretches (sensor_id, began, ended) joined where less than a silence lies between them."""
    in_order = Window.partitionBy("sensor_id").orderBy("began", "ended")
    before = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("began") > _later(before, hours), F.lit(True))
    return (parts.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(in_order))
            .groupBy("sensor_id", "stretch").agg(F.min("began").alias("began"), F.max("ended").alias("ended")).drop("stretch"))


def silences(stretches: DataFrame, hours: int) -> DataFrame:
    """What lies between the stretches, and after the last one if other sensors have been heard for long enough since."""
    newest = stretches.agg(F.max("ended").alias("newest"))
    back = F.lead("began").over(Window.partitionBy("sensor_id").orderBy("began"))
    spans = stretches.withColumn("returned_at", back).crossJoin(F.broadcast(newest))
    until = F.coalesce("returned_at", "newest")
    length = F.timestamp_diff("SECOND", F.col("ended"), until) / 3600
    return spans.filter(until > _later("ended", hours)).select(
        "sensor_id", F.col("ended").alias("silent_since"), "returned_at", length.alias("silent_hours"))


def silence_handler(spark: SparkSession, base: str, hours: int, lateness: str) -> Callable[[DataFrame, int], None]:
    """Adds a batch's readings to the stretches, as version batch + 1, and reports silences and returns that are new."""
    path = f"{base}/stretches"

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = batch.select("sensor_id", "loaded_at", reading_time().alias("at")).filter(
            F.col("loaded_at") <= F.col("at") + F.expr(f"INTERVAL {lateness}"))
        # Readings within an hour are never a silence apart.
        parts = readings.groupBy("sensor_id", F.date_trunc("hour", "at").alias("hour")).agg(
            F.min("at").alias("began"), F.max("at").alias("ended")).drop("hour")
        earlier = [version for version in store.complete_versions(spark, path) if version <= batch_id]
        known = spark.read.schema(STRETCHES).parquet(f"{path}/version={earlier[-1]}") if earlier else spark.createDataFrame([], STRETCHES)
        store.overwrite(join_stretches(known.unionByName(parts), hours), f"{path}/version={batch_id + 1}")
        now = silences(spark.read.schema(STRETCHES).parquet(f"{path}/version={batch_id + 1}"), hours)
        told = silences(known, hours).select("sensor_id", "silent_since", F.col("returned_at").isNotNull().alias("back"), F.lit(True).alias("told"))
        news = now.withColumn("back", F.col("returned_at").isNotNull()).join(told, ["sensor_id", "silent_since", "back"], "left").filter("told is null")
        store.overwrite(news.select("sensor_id", F.when(F.col("back"), "returned").otherwise("silent").alias("event"), "silent_since",
                                    "returned_at"), f"{base}/silence_reports/batch_id={batch_id}")

    return handle


def silent_sensors_stream(spark: SparkSession, root: str, hours: int = SILENCE_HOURS, lateness: str = LATENESS,
                          store_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """All silences of over ``hours`` in telemetry read as a stream, each with the sensor's return.

    Every batch also stores a report for each sensor that has just fallen
    silent or come back. Pass ``store_path`` to go on from the stored progress.
    Readings that arrive later than ``lateness`` after their time are ignored.
    """
    base = store_path or fresh_dir(spark, "silent_sensors_stream")
    stream = stream_table(spark, root, "fact_equipment_telemetry", max_files).select("sensor_id", "date_id", "time_id", "loaded_at")
    run_to_end(stream, silence_handler(spark, base, hours, lateness), f"{base}/_checkpoints/silence")
    return silences(store.read_latest(spark, f"{base}/stretches", STRETCHES), hours)


SILENT_SENSORS_STREAM_SQL = """
WITH r AS (SELECT sensor_id, loaded_at, make_timestamp(date_id // 10000, date_id // 100 % 100, date_id % 100,
                                                       time_id // 100, time_id % 100, 0) AS taken_at FROM fact_equipment_telemetry),
t AS (SELECT DISTINCT sensor_id, taken_at FROM r WHERE loaded_at <= taken_at + INTERVAL 30 DAY),
g AS (SELECT *, LEAD(taken_at) OVER (PARTITION BY sensor_id ORDER BY taken_at) AS returned_at, MAX(taken_at) OVER () AS newest FROM t)
SELECT sensor_id, taken_at AS silent_since, returned_at,
       (epoch(COALESCE(returned_at, newest)) - epoch(taken_at)) / 3600 AS silent_hours
FROM g WHERE COALESCE(returned_at, newest) > taken_at + INTERVAL 72 HOUR
"""
