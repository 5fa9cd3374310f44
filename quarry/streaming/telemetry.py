"""Structured Streaming jobs over telemetry.

Both jobs read telemetry as a file stream and handle each micro-batch with
``foreachBatch`` as an ordinary batch job. Their state is kept in their own
output tables (see ``quarry.streaming.batches``) rather than in the streaming
state store:

* a replayed batch replaces its own output (exactly-once output with the
  checkpoint's batch ids);
* a batch compares its rows only with rows of earlier batches on the days
  that occur in it, so a late row opens its own day and not all days since;
* the stream's progress lives in a checkpoint folder, so a restarted query
  resumes after the last committed batch.

The tables therefore grow only with the data, and nothing is held per key in
executor memory between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from quarry.functions.dates import reading_time
from quarry.operators import store
from quarry.session import fresh_dir
from quarry.sources.warehouse import stream_table
from quarry.streaming.batches import day_runs, earlier_batches, run_to_end, write_batch

READING_KEY = ["sensor_id", "date_id", "time_id"]
TELEMETRY_COLUMNS = ["telemetry_id", "date_id", "time_id", "equipment_id", "sensor_id", "sensor_value",
                     "is_alarm", "quality_flag", "loaded_at"]


# ---------------------------------------------------------------- dedup

def first_arrivals(batch: DataFrame) -> DataFrame:
    """One row per reading key: the earliest loaded, then the lowest id.

    ``min_by`` is a partial aggregate, so a busy sensor's rows are reduced
    map-side before the shuffle.
    """
    return (batch.groupBy(*READING_KEY)
            .agg(F.min_by(F.struct(*TELEMETRY_COLUMNS), F.struct("loaded_at", "telemetry_id")).alias("_r"))
            .select("_r.*"))


def dedup_handler(spark: SparkSession, clean_path: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        days = day_runs(batch)
        if not days:
            return
        survivors = first_arrivals(batch)
        earlier = earlier_batches(spark, clean_path, batch_id, days, READING_KEY)
        if earlier is not None:
            survivors = survivors.join(earlier, READING_KEY, "left_anti")
        write_batch(spark, survivors, clean_path, batch_id)
    return handle


def stream_dedup(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Append the first arrival of every reading key to ``<base>/clean``;
    later repeats are dropped however late they come. Returns the clean
    table."""
    clean = f"{base}/telemetry_clean"
    run_to_end(stream.select(*TELEMETRY_COLUMNS), dedup_handler(spark, clean), f"{base}/_checkpoints/dedup")
    if not store.path_exists(spark, clean):
        return spark.createDataFrame([], stream.select(*TELEMETRY_COLUMNS).schema)
    return spark.read.parquet(clean).select(*TELEMETRY_COLUMNS)


def telemetry_stream_dedup(spark: SparkSession, root: str, store_path: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Read telemetry as a stream, drop repeated readings of a sensor, date
    and time (the first arrival is kept), and append the survivors to a
    clean telemetry table with checkpointed progress."""
    base = store_path or fresh_dir(spark, "telemetry_stream_dedup")
    return stream_dedup(spark, stream_table(spark, root, "fact_equipment_telemetry", max_files), base)


TELEMETRY_STREAM_DEDUP_SQL = """
SELECT telemetry_id, date_id, time_id, equipment_id, sensor_id, sensor_value, is_alarm, quality_flag, loaded_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sensor_id, date_id, time_id ORDER BY loaded_at, telemetry_id) AS rn
      FROM fact_equipment_telemetry)
WHERE rn = 1
"""


# ---------------------------------------------------------- alarm counts

# Readings loaded more than this long after they were taken are ignored.
LATENESS = "30 days"
WINDOW_COLUMNS = ["equipment_id", "window_start"]


def timely_readings(batch: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Readings with their time and hour window; those loaded later than
    ``lateness`` after the reading time are dropped."""
    return (batch.withColumn("reading_ts", reading_time())
            .filter(F.col("loaded_at") <= F.col("reading_ts") + F.expr(f"INTERVAL {lateness}"))
            .withColumn("window_start", F.date_trunc("hour", "reading_ts")))


def by_reading(df: DataFrame) -> GroupedData:
    """Rows grouped by reading, in order of days.

    Few readings repeat, so an aggregate before the shuffle would hold nearly
    all rows and save none. The rows are shuffled as they are instead, and one
    sort serves both the groups and the order of the stored batch. A stuck
    clock repeats one reading only until its rows count as too late.
    """
    key = ["date_id", "time_id", "sensor_id"]
    return df.repartition(*key).groupBy(*key)


def latest_readings(df: DataFrame) -> DataFrame:
    """The highest-id reading of every key."""
    latest = F.max_by(F.struct("telemetry_id", *WINDOW_COLUMNS, "is_alarm"), "telemetry_id")
    return by_reading(df).agg(latest.alias("_r")).select(*READING_KEY, "_r.*")


def reading_changes(mine: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """What each reading adds to a machine-hour's counts, with a batch and before it.

    ``mine`` holds the batch's readings, one per key, and ``earlier`` all those
    stored before on the same days. A repeat can name another machine: then
    the reading counts there, and before it counted at the old one.
    """
    def counts(reading: str, alarms: Column, readings: int, alarms_before: Column, readings_before: int) -> Column:
        return F.struct(F.col(f"{reading}.window_start").alias("window_start"),
                        F.col(f"{reading}.equipment_id").alias("equipment_id"),
                        alarms.alias("alarms"), F.lit(readings).alias("readings"),
                        alarms_before.alias("alarms_before"), F.lit(readings_before).alias("readings_before"))

    reading = F.struct(*WINDOW_COLUMNS, F.col("is_alarm").eqNullSafe(True).cast("int").alias("alarm"))
    added = counts("now", F.col("now.alarm"), 1, F.lit(0), 0)
    if earlier is None:
        return mine.select(reading.alias("now")).select(added.alias("_c")).select("_c.*")
    versions = mine.withColumn("stored", F.lit(False)).unionByName(earlier.withColumn("stored", F.lit(True)))
    states = by_reading(versions).agg(
        F.max_by(reading, "telemetry_id").alias("now"),
        F.max_by(reading, F.when(F.col("stored"), F.col("telemetry_id"))).alias("before"))
    counted = counts("before", F.lit(0), 0, F.col("before.alarm"), 1)
    return states.select(F.inline(F.when(F.col("before").isNull(), F.array(added)).otherwise(F.array(added, counted))))


def changed_counts(changes: DataFrame) -> DataFrame:
    """New counts of the machine-hours that changed and have alarms or had some."""
    return (changes.groupBy(*WINDOW_COLUMNS)
            .agg(*[F.sum(c).alias(c) for c in ("alarms", "readings", "alarms_before", "readings_before")])
            .filter("(alarms > 0 OR alarms_before > 0) AND (alarms <> alarms_before OR readings <> readings_before)")
            .select(*WINDOW_COLUMNS, "alarms", "readings",
                    F.date_format("window_start", "yyyyMMdd").cast("int").alias("date_id")))


def alarm_handler(spark: SparkSession, readings_path: str, counts_path: str,
                  lateness: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = write_batch(spark, latest_readings(timely_readings(batch, lateness)), readings_path, batch_id)
        days = day_runs(mine)
        if not days:
            return
        cols = [*READING_KEY, "telemetry_id", *WINDOW_COLUMNS, "is_alarm"]
        earlier = earlier_batches(spark, readings_path, batch_id, days, cols)
        write_batch(spark, changed_counts(reading_changes(mine.select(*cols), earlier)), counts_path, batch_id)
    return handle


def stream_alarm_counts(spark: SparkSession, stream: DataFrame, base: str, lateness: str = LATENESS) -> DataFrame:
    """Hourly alarm and reading counts per machine from a telemetry stream.

    Each micro-batch keeps the highest-id reading per key, recounts the days
    it touches (with their stored readings) and writes the counts that
    changed, leaving out machine-hours that never had an alarm; the answer for
    a machine-hour is its count from the latest batch that names it. Returns
    the machine-hours with at least one alarm.
    """
    readings = f"{base}/alarm_readings"
    counts = f"{base}/alarm_counts"
    run_to_end(stream.select(*TELEMETRY_COLUMNS), alarm_handler(spark, readings, counts, lateness),
               f"{base}/_checkpoints/alarms")
    schema = "equipment_id bigint, window_start timestamp_ntz, alarms bigint, readings bigint"
    if not store.path_exists(spark, counts):
        return spark.createDataFrame([], schema)
    latest = (spark.read.parquet(counts).groupBy(*WINDOW_COLUMNS)
              .agg(F.max_by("alarms", "batch_id").alias("alarms"), F.max_by("readings", "batch_id").alias("readings")))
    return (latest.filter("alarms > 0")
            .select("equipment_id", F.col("window_start").cast("timestamp_ntz").alias("window_start"), "alarms", "readings"))


def alarm_stream_counts(spark: SparkSession, root: str, store_path: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Hourly alarm counts per machine from telemetry read as a stream;
    readings loaded more than 30 days after they were taken are ignored and
    repeated readings count once (the highest id)."""
    base = store_path or fresh_dir(spark, "alarm_stream_counts")
    return stream_alarm_counts(spark, stream_table(spark, root, "fact_equipment_telemetry", max_files), base)


ALARM_STREAM_COUNTS_SQL = """
WITH r AS (SELECT *, make_timestamp(date_id // 10000, date_id // 100 % 100, date_id % 100, time_id // 100,
                                    time_id % 100, 0) AS ts
           FROM fact_equipment_telemetry),
f AS (SELECT * FROM r WHERE loaded_at <= ts + INTERVAL 30 DAY),
d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sensor_id, date_id, time_id
                                                  ORDER BY telemetry_id DESC) AS rn FROM f) WHERE rn = 1)
SELECT equipment_id, date_trunc('hour', ts) AS window_start, COUNT(*) FILTER (WHERE is_alarm) AS alarms,
       COUNT(*) AS readings
FROM d GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE is_alarm) > 0
"""
