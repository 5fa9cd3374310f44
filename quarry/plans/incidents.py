"""Time that machines stood still, and the alarms that came before stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import clock_micros, reading_time
from quarry.plans.common import downtime, telemetry

SHIFT_MICROS = 8 * 3600 * 1_000_000


def downtime_by_shift(spark: SparkSession, root: str) -> DataFrame:
    """Minutes each machine stood still in every shift, from the times of its stops.

    A stop is cut at shift borders, so a long one is spread over the shifts it
    covers. Within a machine's shift a stop adds only the time after all
    earlier-starting ones, so overlapping stops count once. Stops without an
    end, or with one not after the start, are left out. Windows hold the stops
    of one machine and shift.
    """
    stops = (downtime(spark, root, ["equipment_id", "start_time", "end_time", "is_planned"])
             .filter(F.col("end_time") > F.col("start_time"))
             .select("equipment_id", F.coalesce(~F.col("is_planned"), F.lit(False)).alias("unplanned"),
                     clock_micros("start_time").alias("start"), clock_micros("end_time").alias("end")))
    pieces = stops.withColumn("shift", F.explode(F.expr(
        f"sequence(start div {SHIFT_MICROS}, (end - 1) div {SHIFT_MICROS})"))).select(
        "equipment_id", "unplanned", "shift", F.greatest("start", F.col("shift") * SHIFT_MICROS).alias("start"),
        F.least("end", (F.col("shift") + 1) * SHIFT_MICROS).alias("end"))
    before = (Window.partitionBy("equipment_id", "shift").orderBy("start", "end")
              .rowsBetween(Window.unboundedPreceding, -1))

    def added(reached):
        return F.greatest(F.col("end") - F.greatest("start", F.max(reached).over(before)), F.lit(0))

    unplanned_end = F.when(F.col("unplanned"), F.col("end"))
    covered = pieces.withColumns({"down": added(F.col("end")), "down_unplanned": F.when(
        F.col("unplanned"), added(unplanned_end)).otherwise(0)})
    return covered.groupBy("equipment_id", "shift").agg(
        (F.sum("down") / 60e6).alias("down_minutes"), (F.sum("down_unplanned") / 60e6).alias("unplanned_minutes"),
        F.count("*").alias("stops")).select(
        "equipment_id", F.date_from_unix_date(F.expr("int(shift div 3)")).alias("day"),
        (F.col("shift") % 3 + 1).cast("int").alias("shift_id"), "down_minutes", "unplanned_minutes", "stops")


# Merges overlapping stops into islands first and cuts these at shift borders.
DOWNTIME_BY_SHIFT_SQL = """
WITH s AS (SELECT equipment_id, start_time, end_time, NOT is_planned AS unplanned FROM fact_equipment_downtime
           WHERE end_time > start_time),
k AS (SELECT 'all' AS kind, * FROM s UNION ALL SELECT 'unplanned', * FROM s WHERE unplanned),
m AS (SELECT *, MAX(end_time) OVER (PARTITION BY kind, equipment_id ORDER BY start_time, end_time
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM k),
n AS (SELECT *, SUM(CASE WHEN start_time <= reached THEN 0 ELSE 1 END) OVER (
        PARTITION BY kind, equipment_id ORDER BY start_time, end_time ROWS UNBOUNDED PRECEDING) AS island FROM m),
i AS (SELECT kind, equipment_id, MIN(start_time) AS a, MAX(end_time) AS b FROM n GROUP BY kind, equipment_id, island
      UNION ALL SELECT 'stop', equipment_id, start_time, end_time FROM s),
c AS (SELECT kind, equipment_id, a, b, unnest(generate_series(
        date_trunc('day', a) + INTERVAL 8 HOUR * (hour(a) // 8), b - INTERVAL 1 MICROSECOND, INTERVAL 8 HOUR)) AS shift
      FROM i),
t AS (SELECT kind, equipment_id, shift,
             (epoch_us(LEAST(b, shift + INTERVAL 8 HOUR)) - epoch_us(GREATEST(a, shift))) / 60e6 AS minutes FROM c)
SELECT equipment_id, CAST(shift AS DATE) AS day, CAST(hour(shift) // 8 + 1 AS INTEGER) AS shift_id,
       SUM(minutes) FILTER (WHERE kind = 'all') AS down_minutes,
       COALESCE(SUM(minutes) FILTER (WHERE kind = 'unplanned'), 0) AS unplanned_minutes,
       COUNT(*) FILTER (WHERE kind = 'stop') AS stops
FROM t GROUP BY equipment_id, shift
"""


def alarms_before_stops(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """For each unplanned stop, its machine's alarms in the ``hours`` before it.

    Alarms are reduced to distinct sensors and times before they meet the
    stops. Both sides meet on machine and day, each stop on the days its
    period touches, so a busy machine is spread over its days.
    """
    stops = downtime(spark, root, ["downtime_id", "equipment_id", "start_time", "is_planned"]).filter(
        ~F.col("is_planned")).drop("is_planned")
    alarms = (telemetry(spark, root, ["equipment_id", "sensor_id", "date_id", "time_id", "is_alarm"]).filter("is_alarm")
              .select("equipment_id", "sensor_id", reading_time().alias("at")).distinct()
              .withColumn("day", F.to_date("at")))
    since = F.col("start_time") - F.expr(f"INTERVAL {hours} HOURS")
    wanted = stops.withColumn("since", since).withColumn(
        "day", F.explode(F.sequence(F.to_date("since"), F.to_date("start_time"))))
    met = wanted.join(alarms, ["equipment_id", "day"]).filter("at >= since and at < start_time")
    by_sensor = met.groupBy("downtime_id", "sensor_id").agg(F.count("*").alias("alarms"), F.max("at").alias("at"))
    by_stop = by_sensor.groupBy("downtime_id").agg(
        F.sum("alarms").alias("alarms"), F.count("*").alias("sensors"),
        F.max(F.struct("at", (-F.col("sensor_id")).alias("minus_sensor"))).alias("last"))
    return stops.join(by_stop, "downtime_id", "left").select(
        "downtime_id", "equipment_id", F.coalesce("alarms", F.lit(0)).cast("bigint").alias("alarms"),
        F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors"), F.col("last.at").alias("last_alarm_at"),
        (-F.col("last.minus_sensor")).alias("last_sensor_id"))


ALARMS_BEFORE_STOPS_SQL = """
WITH a AS (SELECT DISTINCT equipment_id, sensor_id, make_timestamp(
             date_id // 10000, date_id // 100 % 100, date_id % 100, time_id // 100, time_id % 100, 0) AS at
           FROM fact_equipment_telemetry WHERE is_alarm)
SELECT s.downtime_id, s.equipment_id, COUNT(a.at) AS alarms, COUNT(DISTINCT a.sensor_id) AS sensors,
       MAX(a.at) AS last_alarm_at, FIRST(a.sensor_id ORDER BY a.at DESC, a.sensor_id) AS last_sensor_id
FROM fact_equipment_downtime s
LEFT JOIN a ON a.equipment_id = s.equipment_id AND a.at >= s.start_time - INTERVAL 24 HOUR AND a.at < s.start_time
WHERE NOT s.is_planned GROUP BY s.downtime_id, s.equipment_id
"""
