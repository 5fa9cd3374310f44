"""Alarms matched with the unplanned stops that follow them, while both arrive as streams.

Both tables are read as one stream, so either may be ahead. A batch's alarms
look for stops on the days after them, its stops for alarms on the days
before; rows of other days are never opened again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import clock_micros, reading_time
from quarry.operators import store
from quarry.session import fresh_dir
from quarry.sources.warehouse import stream_table
from quarry.streaming.batches import day_runs, earlier_batches, run_to_end, write_batch

WITHIN_HOURS, LATENESS = 24, "30 days"
ALARM = ["equipment_id", "sensor_id", "alarm_at"]
STOP = ["equipment_id", "downtime_id", "start_time"]
OUTCOME = "equipment_id bigint, sensor_id bigint, alarm_at timestamp_ntz, downtime_id bigint, minutes_ahead double"


def followed(alarms: DataFrame, stops: DataFrame, hours: int) -> DataFrame:
    """Alarms with each stop of their machine that starts after them, at most ``hours`` later.

    Machines are compared day by day, so a busy one is spread over many tasks.
    """
    days = F.explode(F.sequence(F.col("day"), F.unix_date(F.to_date(F.col("alarm_at") + F.expr(f"INTERVAL {hours} HOURS")))))
    pairs = alarms.select(*ALARM, "day", days.alias("stop_day")).join(
        stops.select(*STOP, F.col("day").alias("stop_day")), ["equipment_id", "stop_day"])
    return pairs.filter((F.col("start_time") > F.col("alarm_at")) & (
        F.col("start_time") <= F.col("alarm_at") + F.expr(f"INTERVAL {hours} HOURS"))).select(*ALARM, "downtime_id", "start_time", "day")


def outcome_handler(spark: SparkSession, base: str, hours: int, lateness: str) -> Callable[[DataFrame, int], None]:
    paths = {name: f"{base}/{name}" for name in ("alarms", "stops", "matches")}
    reach = -(-hours // 24)

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = []
        alarms = (batch.filter("downtime_id is null").filter(F.col("loaded_at") <= F.col("at") + F.expr(f"INTERVAL {lateness}"))
                  .withColumnRenamed("at", "alarm_at").select(*ALARM, F.unix_date(F.to_date("alarm_at")).alias("day")).distinct())
        stops = (batch.filter("downtime_id is not null").withColumnRenamed("at", "start_time")
                 .select(*STOP, F.unix_date(F.to_date("start_time")).alias("day")))
        alarm_days, stop_days = day_runs(alarms, "day"), day_runs(stops, "day")
        if alarm_days:
            known = earlier_batches(spark, paths["alarms"], batch_id, alarm_days, ALARM, "day", "day")
            alarms = write_batch(spark, alarms if known is None else alarms.join(known, ALARM, "left_anti"), paths["alarms"], batch_id, "day", "day")
            near = [(a, b + reach) for a, b in alarm_days]
            found.append((alarms, earlier_batches(spark, paths["stops"], batch_id, near, [*STOP, "day"], "day", "day")))
        if stop_days:
            stops = write_batch(spark, stops, paths["stops"], batch_id, "day", "day")
            near = [(a - reach, b) for a, b in stop_days]
            found.append((earlier_batches(spark, paths["alarms"], batch_id, near, [*ALARM, "day"], "day", "day"), stops))
        if alarm_days and stop_days:
            found.append((alarms, stops))
        matches = [followed(a, s, hours) for a, s in found if a is not None and s is not None]
        if matches:
            together = matches[0]
            for more in matches[1:]:
                together = together.unionByName(more)
            write_batch(spark, together, paths["matches"], batch_id, "day", "day")

    return handle


def alarm_outcomes_stream(spark: SparkSession, root: str, hours: int = WITHIN_HOURS, lateness: str = LATENESS,
                          store_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every alarm with the unplanned stops of its machine in the ``hours`` after it, or none if it was false.

    Alarms of one sensor at one time are one. Alarms that arrive later than
    ``lateness`` after their time are ignored; no stop is too late. Pass
    ``store_path`` to go on from the stored progress.
    """
    base = store_path or fresh_dir(spark, "alarm_outcomes_stream")
    alarms = stream_table(spark, root, "fact_equipment_telemetry", max_files).filter("is_alarm").select(
        "equipment_id", "sensor_id", F.lit(None).cast("bigint").alias("downtime_id"), reading_time().alias("at"), "loaded_at")
    stops = stream_table(spark, root, "fact_equipment_downtime", max_files).filter("is_planned = false").select(
        "equipment_id", F.lit(None).cast("bigint").alias("sensor_id"), "downtime_id", F.col("start_time").alias("at"),
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    run_to_end(alarms.unionByName(stops), outcome_handler(spark, base, hours, lateness), f"{base}/_checkpoints/outcomes")
    if not store.path_exists(spark, f"{base}/alarms"):
        return spark.createDataFrame([], OUTCOME)
    every = store.read(spark, f"{base}/alarms", ALARM)
    if not store.path_exists(spark, f"{base}/matches"):
        return every.withColumns({"downtime_id": F.lit(None).cast("bigint"), "minutes_ahead": F.lit(None).cast("double")})
    matches = store.read(spark, f"{base}/matches", [*ALARM, "downtime_id", "start_time"])
    ahead = (clock_micros("start_time") - clock_micros("alarm_at")) / 60_000_000
    return every.join(matches, ALARM, "left").select(*ALARM, "downtime_id", ahead.alias("minutes_ahead"))


ALARM_OUTCOMES_STREAM_SQL = """
WITH r AS (SELECT equipment_id, sensor_id, loaded_at,
                  make_timestamp(date_id // 10000, date_id // 100 % 100, date_id % 100, time_id // 100, time_id % 100, 0) AS alarm_at
           FROM fact_equipment_telemetry WHERE is_alarm),
a AS (SELECT DISTINCT equipment_id, sensor_id, alarm_at FROM r WHERE loaded_at <= alarm_at + INTERVAL 30 DAY)
SELECT a.equipment_id, a.sensor_id, a.alarm_at, s.downtime_id, (epoch(s.start_time) - epoch(a.alarm_at)) / 60 AS minutes_ahead
FROM a LEFT JOIN fact_equipment_downtime s ON s.equipment_id = a.equipment_id AND s.is_planned = FALSE
                 AND s.start_time > a.alarm_at AND s.start_time <= a.alarm_at + INTERVAL 24 HOUR
"""
