"""Alarm episodes kept up to date while telemetry arrives as a stream.

Alarms of one machine that follow each other closely are one incident. A batch
sums up its new alarms per machine-day first, so no task ever sorts all alarms
of a busy machine, and then joins these parts with the stored episodes near
them. Only episodes that changed are written; the newest batch that names an
episode holds its state, and one without alarms has become part of another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import reading_time
from quarry.operators import store
from quarry.session import fresh_dir
from quarry.sources.warehouse import stream_table
from quarry.streaming.batches import day_runs, earlier_batches, run_to_end, write_batch

GAP_HOURS = 8
LATENESS = "30 days"
ALARM_KEY = ["equipment_id", "sensor_id", "at"]
EPISODE = ["equipment_id", "started_at", "ended_at", "alarms", "sensor_ids"]


def day_parts(alarms: DataFrame, gap_hours: int) -> DataFrame:
    """Episodes within each machine-day of distinct ``alarms`` (equipment_id, sensor_id, at, day)."""
    in_day = Window.partitionBy("equipment_id", "day").orderBy("at")
    gap = F.expr(f"INTERVAL {gap_hours} HOURS")
    starts = (F.col("at") > F.lag("at").over(in_day) + gap).cast("int")
    numbered = alarms.withColumn("starts", F.coalesce(starts, F.lit(0))).withColumn("part", F.sum("starts").over(in_day))
    return numbered.groupBy("equipment_id", "day", "part").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("alarms"),
        F.collect_set("sensor_id").alias("sensor_ids")).select(*EPISODE)


def join_parts(parts: DataFrame, gap_hours: int) -> DataFrame:
    """Episodes made of ``parts`` that lie at most ``gap_hours`` apart.

    ``stored`` tells parts that are stored episodes from new ones. Returns the
    episodes with a new part and, with 0 alarms, the stored ones that these
    have taken in. A machine has a few parts a day at most.
    """
    in_order = Window.partitionBy("equipment_id").orderBy("started_at", "ended_at")
    reach = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = (F.col("started_at") > reach + F.expr(f"INTERVAL {gap_hours} HOURS")).cast("int")
    numbered = parts.withColumn("starts", F.coalesce(starts, F.lit(0))).withColumn(
        "episode", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy("equipment_id", "episode").agg(
        F.min("started_at").alias("first_at"), F.max("ended_at").alias("ended_at"), F.sum("alarms").alias("total"),
        F.array_distinct(F.flatten(F.collect_list("sensor_ids"))).alias("sensor_ids"),
        F.collect_set(F.when(F.col("stored"), F.col("started_at"))).alias("known"), F.every("stored").alias("unchanged"))
    named = whole.filter(~F.col("unchanged")).withColumn(
        "started_at", F.explode(F.array_union(F.array("first_at"), "known")))
    alarms = F.when(F.col("started_at") == F.col("first_at"), F.col("total")).otherwise(0)
    return named.withColumn("alarms", alarms).select(*EPISODE)


def newest_state(versions: DataFrame) -> DataFrame:
    """The episodes that still exist among stored ``versions`` (EPISODE columns and batch_id)."""
    state = versions.groupBy("equipment_id", "started_at").agg(
        F.max_by(F.struct("ended_at", "alarms", "sensor_ids"), "batch_id").alias("state"))
    return state.select("equipment_id", "started_at", "state.*").filter("alarms > 0")


def episode_handler(spark: SparkSession, base: str, gap_hours: int, lateness: str) -> Callable[[DataFrame, int], None]:
    alarms_path, episodes_path = f"{base}/episode_alarms", f"{base}/episodes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        alarms = (batch.filter("is_alarm").withColumn("at", reading_time())
                  .filter(F.col("loaded_at") <= F.col("at") + F.expr(f"INTERVAL {lateness}"))
                  .select(*ALARM_KEY, F.unix_date(F.to_date("at")).alias("day")).distinct())
        days = day_runs(alarms, "day")
        if not days:
            return
        known = earlier_batches(spark, alarms_path, batch_id, days, ALARM_KEY, "day", "day")
        if known is not None:
            alarms = alarms.join(known, ALARM_KEY, "left_anti")
        new = write_batch(spark, alarms, alarms_path, batch_id, "day", "day")
        parts = day_parts(new, gap_hours).withColumn("stored", F.lit(False))
        margin = -(-gap_hours // 24)
        near = [(a - margin, b + margin) for a, b in days]
        versions = earlier_batches(spark, episodes_path, batch_id, near, [*EPISODE, "batch_id"], "first_day", "last_day")
        if versions is not None:
            parts = parts.unionByName(newest_state(versions).withColumn("stored", F.lit(True)))
        changed = join_parts(parts, gap_hours).withColumns({
            "first_day": F.unix_date(F.to_date("started_at")), "last_day": F.unix_date(F.to_date("ended_at"))})
        write_batch(spark, changed, episodes_path, batch_id, "first_day", "last_day")

    return handle


def alarm_episodes_stream(spark: SparkSession, root: str, gap_hours: int = GAP_HOURS, lateness: str = LATENESS,
                          store_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Episodes of each machine's alarms from telemetry read as a stream.

    An alarm at most ``gap_hours`` after the one before belongs to the same
    episode, however late it arrives within ``lateness``. A reading stored
    again counts once. Pass ``store_path`` to go on from the stored progress.
    """
    base = store_path or fresh_dir(spark, "alarm_episodes_stream")
    stream = stream_table(spark, root, "fact_equipment_telemetry", max_files).select(
        "date_id", "time_id", "equipment_id", "sensor_id", "is_alarm", "loaded_at")
    run_to_end(stream, episode_handler(spark, base, gap_hours, lateness), f"{base}/_checkpoints/episodes")
    if not store.path_exists(spark, f"{base}/episodes"):
        return spark.createDataFrame([], "equipment_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
                                         "alarms bigint, sensors bigint")
    return newest_state(spark.read.parquet(f"{base}/episodes")).select(
        "equipment_id", "started_at", "ended_at", "alarms", F.size("sensor_ids").cast("bigint").alias("sensors"))


ALARM_EPISODES_STREAM_SQL = """
WITH r AS (SELECT equipment_id, sensor_id, loaded_at,
                  make_timestamp(date_id // 10000, date_id // 100 % 100, date_id % 100, time_id // 100, time_id % 100,
                                 0) AS taken_at
           FROM fact_equipment_telemetry WHERE is_alarm),
a AS (SELECT DISTINCT equipment_id, sensor_id, taken_at FROM r WHERE loaded_at <= taken_at + INTERVAL 30 DAY),
g AS (SELECT *, CASE WHEN taken_at > LAG(taken_at) OVER (PARTITION BY equipment_id ORDER BY taken_at, sensor_id) + INTERVAL 8 HOUR
                     THEN 1 ELSE 0 END AS starts FROM a),
e AS (SELECT *, SUM(starts) OVER (PARTITION BY equipment_id ORDER BY taken_at, sensor_id) AS episode FROM g)
SELECT equipment_id, MIN(taken_at) AS started_at, MAX(taken_at) AS ended_at, COUNT(*) AS alarms, COUNT(DISTINCT sensor_id) AS sensors
FROM e GROUP BY equipment_id, episode
"""
