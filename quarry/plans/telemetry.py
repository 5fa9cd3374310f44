"""Sensor telemetry: latest readings, activity, range checks, risk windows,
deduplication, approximate quantiles, date layout and archiving.

Telemetry is the largest fact and one machine's sensors carry a large share
of it, so per-sensor results use partial aggregates (``max_by``, counts per
value) wherever the semantics allow, and only the rolling-window job sorts a
sensor's readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import half_up
from quarry.operators import joins, store, windows
from quarry.plans.common import dim, telemetry
from quarry.session import fresh_dir
from quarry.sources.warehouse import as_key, date_key_between, read_table

TELEMETRY_COLUMNS = ["telemetry_id", "date_id", "time_id", "equipment_id", "sensor_id", "sensor_value",
                     "is_alarm", "quality_flag", "loaded_at"]

# Inclusive allowed value ranges per sensor type (type, low, high).
SENSOR_LIMITS = [
    ("temperature", -40, 200),
    ("pressure", 0, 500),
    ("vibration", 0, 100),
    ("speed", 0, 50),
]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


def latest_alarms(spark: SparkSession, root: str, equipment_id: int = 1, k: int = 20) -> DataFrame:
    """The ``k`` most recent alarm readings of one machine (a top-k sort)."""
    return (telemetry(spark, root, ["telemetry_id", "date_id", "time_id", "equipment_id", "sensor_id",
                                    "sensor_value", "is_alarm"])
            .filter((F.col("equipment_id") == equipment_id) & F.col("is_alarm"))
            .orderBy(F.col("date_id").desc(), F.col("time_id").desc(), F.col("telemetry_id").desc())
            .limit(k)
            .select("telemetry_id", "date_id", "time_id", "sensor_id", "sensor_value"))


LATEST_ALARMS_SQL = """
SELECT telemetry_id, date_id, time_id, sensor_id, sensor_value FROM fact_equipment_telemetry
WHERE equipment_id = 1 AND is_alarm ORDER BY date_id DESC, time_id DESC, telemetry_id DESC LIMIT 20
"""


def latest_reading_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """The last reading of every active sensor; NULLs for sensors without one."""
    sensors = dim(spark, root, "sensor", ["sensor_id", "status"]).filter(F.col("status") == "active") \
        .select("sensor_id")
    readings = telemetry(spark, root, ["telemetry_id", "date_id", "time_id", "equipment_id", "sensor_id",
                                       "sensor_value"])
    return joins.latest_per_key(sensors, readings, "sensor_id", ["date_id", "time_id", "telemetry_id"],
                                ["telemetry_id", "date_id", "time_id", "equipment_id", "sensor_value"])


LATEST_READING_PER_SENSOR_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sensor_id ORDER BY date_id DESC, time_id DESC,
                                        telemetry_id DESC) AS rn FROM fact_equipment_telemetry)
SELECT s.sensor_id, r.telemetry_id, r.date_id, r.time_id, r.equipment_id, r.sensor_value
FROM dim_sensor s LEFT JOIN r ON r.sensor_id = s.sensor_id AND r.rn = 1 WHERE s.status = 'active'
"""


def sensor_activity(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-01-31") -> DataFrame:
    """Per sensor type: sensors, readings in the period, integer readings per
    sensor and an activity status."""
    counts = (telemetry(spark, root, ["sensor_id"], start, end).groupBy("sensor_id")
              .agg(F.count(F.lit(1)).alias("_r")))
    per_type = (dim(spark, root, "sensor", ["sensor_id", "sensor_type"]).join(counts, "sensor_id", "left")
                .groupBy("sensor_type")
                .agg(F.count(F.lit(1)).alias("sensors"),
                     F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("readings")))
    per = F.when(F.col("sensors") > 0, F.expr("readings div sensors")).otherwise(F.lit(0)).cast("bigint")
    status = (F.when(F.col("sensors") == 0, "no sensors").when(F.col("readings") == 0, "no data")
              .when(F.col("per_sensor") > 1000, "active").when(F.col("per_sensor") >= 100, "normal")
              .when(F.col("per_sensor") >= 1, "rare").otherwise("no data"))
    return per_type.withColumn("per_sensor", per).withColumn("status", status)


SENSOR_ACTIVITY_SQL = """
WITH c AS (SELECT sensor_id, COUNT(*) AS r FROM fact_equipment_telemetry
           WHERE date_id BETWEEN 20240101 AND 20240131 GROUP BY 1),
t AS (SELECT s.sensor_type, COUNT(*) AS sensors, CAST(COALESCE(SUM(c.r), 0) AS BIGINT) AS readings
      FROM dim_sensor s LEFT JOIN c USING (sensor_id) GROUP BY 1)
SELECT sensor_type, sensors, readings, readings // sensors AS per_sensor,
  CASE WHEN sensors = 0 THEN 'no sensors' WHEN readings = 0 THEN 'no data'
       WHEN readings // sensors > 1000 THEN 'active' WHEN readings // sensors >= 100 THEN 'normal'
       WHEN readings // sensors >= 1 THEN 'rare' ELSE 'no data' END AS status
FROM t
"""


def sensor_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Label each reading OK, S0001 (sensor type without agreed limits or an
    unknown sensor) or S0002 (value outside its type's inclusive limits).

    The limits are a fixed four-row table, so broadcasting it is safe.
    """
    limits = F.broadcast(spark.createDataFrame(SENSOR_LIMITS, "sensor_type string, _lo int, _hi int"))
    readings = telemetry(spark, root, ["telemetry_id", "sensor_id", "sensor_value"])
    typed = (readings.join(dim(spark, root, "sensor", ["sensor_id", "sensor_type"]), "sensor_id", "left")
             .join(limits, "sensor_type", "left"))
    v = F.col("sensor_value")
    outside = v.isNotNull() & ((v < F.col("_lo")) | (v > F.col("_hi")))
    code = F.when(F.col("_lo").isNull(), "S0001").when(outside, "S0002").otherwise("OK")
    hint = (F.when(F.col("_lo").isNull(),
                   F.concat(F.lit("no agreed limits for sensor type "), F.coalesce("sensor_type", F.lit("(unknown)"))))
            .when(outside, F.format_string("value %s outside %d..%d", v.cast("string"), F.col("_lo"), F.col("_hi")))
            .otherwise(F.lit(None).cast("string")))
    return typed.select("telemetry_id", "sensor_type", code.alias("code"), hint.alias("hint"))


SENSOR_RANGE_CHECK_SQL = """
WITH l(sensor_type, lo, hi) AS (VALUES ('temperature', -40, 200), ('pressure', 0, 500), ('vibration', 0, 100),
                                       ('speed', 0, 50))
SELECT t.telemetry_id, s.sensor_type,
  CASE WHEN l.lo IS NULL THEN 'S0001'
       WHEN t.sensor_value IS NOT NULL AND (t.sensor_value < l.lo OR t.sensor_value > l.hi) THEN 'S0002'
       ELSE 'OK' END AS code,
  CASE WHEN l.lo IS NULL THEN 'no agreed limits for sensor type ' || COALESCE(s.sensor_type, '(unknown)')
       WHEN t.sensor_value IS NOT NULL AND (t.sensor_value < l.lo OR t.sensor_value > l.hi)
       THEN printf('value %s outside %d..%d', CAST(t.sensor_value AS VARCHAR), l.lo, l.hi) END AS hint
FROM fact_equipment_telemetry t LEFT JOIN dim_sensor s USING (sensor_id) LEFT JOIN l ON l.sensor_type = s.sensor_type
"""


def sensor_risk(spark: SparkSession, root: str, warning: float = 0.85, danger: float = 0.95) -> DataFrame:
    """Per reading: 8-row mean and sample deviation, change from the previous
    reading and percent rank among the sensor's values; readings above the
    warning rank are kept and labelled.

    A sensor's series is processed in month chunks carrying the 7 readings
    before each month, and the percent rank comes from the sensor's value
    histogram, so no task sorts a whole sensor's history. Readings below the
    lowest value above the warning rank are dropped while they still lie by
    sensor and month, before the rest are shuffled to their ranks.
    """
    readings = (telemetry(spark, root, ["telemetry_id", "sensor_id", "date_id", "time_id", "sensor_value"])
                .filter(F.col("sensor_value").isNotNull()))
    order = ["date_id", "time_id", "telemetry_id"]
    by_month = readings.withColumn("_month", F.floor(F.col("date_id") / 100))
    chunked = windows.with_previous_rows(by_month, "sensor_id", "_month", order, 7)
    seq = Window.partitionBy("sensor_id", "_chunk").orderBy(*order)
    w8 = seq.rowsBetween(-7, 0)
    framed = chunked.select(
        "telemetry_id", "sensor_id", "sensor_value", "_chunk", "_halo",
        F.avg("sensor_value").over(w8).alias("_mean"), F.stddev_samp("sensor_value").over(w8).alias("_sd"),
        (F.col("sensor_value") - F.lag("sensor_value").over(seq)).alias("delta")).filter(~F.col("_halo"))
    ranks = windows.percent_rank_by_histogram(readings, "sensor_id", "sensor_value", "_pr").filter(
        F.col("_pr") > warning)
    lowest = ranks.groupBy("sensor_id").agg(F.min("sensor_value").alias("_lowest"))
    months = by_month.select("sensor_id", F.col("_month").alias("_chunk")).distinct().join(lowest, "sensor_id")
    high = framed.join(months, ["sensor_id", "_chunk"], "left").filter(
        (F.col("sensor_value") >= F.col("_lowest")) | F.col("_chunk").isNull())
    return (high.join(ranks, ["sensor_id", "sensor_value"])
            .select("telemetry_id", "sensor_id", "sensor_value", half_up("_mean", 2).alias("mean8"),
                    half_up("_sd", 2).alias("sd8"), "delta", half_up("_pr", 4).alias("pct_rank"),
                    F.when(F.col("_pr") > danger, "danger").otherwise("warning").alias("label")))


SENSOR_RISK_SQL = """
WITH f AS (SELECT telemetry_id, sensor_id, sensor_value,
  AVG(sensor_value) OVER w8 AS m, STDDEV_SAMP(sensor_value) OVER w8 AS sd,
  sensor_value - LAG(sensor_value) OVER w AS delta,
  PERCENT_RANK() OVER (PARTITION BY sensor_id ORDER BY sensor_value) AS pr
  FROM fact_equipment_telemetry WHERE sensor_value IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY date_id, time_id, telemetry_id),
         w8 AS (PARTITION BY sensor_id ORDER BY date_id, time_id, telemetry_id ROWS BETWEEN 7 PRECEDING AND CURRENT ROW))
SELECT telemetry_id, sensor_id, sensor_value, CAST(ROUND(CAST(m AS DECIMAL(38,8)), 2) AS DOUBLE) AS mean8,
  CAST(ROUND(CAST(sd AS DECIMAL(38,8)), 2) AS DOUBLE) AS sd8, delta,
  CAST(ROUND(CAST(pr AS DECIMAL(38,10)), 4) AS DOUBLE) AS pct_rank,
  CASE WHEN pr > 0.95 THEN 'danger' ELSE 'warning' END AS label
FROM f WHERE pr > 0.85
"""


def dedup_latest(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep the row with the greatest ``order`` per key.

    Repeats are combined before the shuffle, so a key that holds a large share
    of the rows doesn't land in one task. Equal ``order`` is settled by the
    other columns.
    """
    latest = F.max(F.struct(order, *[c for c in df.columns if c != order])).alias("_latest")
    return df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(latest).select("_latest.*").select(*df.columns)


def telemetry_dedup_latest(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Write telemetry without repeated readings (highest id per sensor, date
    and time) and report rows before and after, duplicates and their share."""
    readings = read_table(spark, root, "fact_equipment_telemetry", TELEMETRY_COLUMNS)
    path = output_path or fresh_dir(spark, "telemetry_dedup")
    store.overwrite(dedup_latest(readings, ["sensor_id", "date_id", "time_id"], "telemetry_id"), path)
    before = readings.agg(F.count(F.lit(1)).alias("rows_before"))
    after = store.read(spark, path, ["telemetry_id"]).agg(F.count(F.lit(1)).alias("rows_after"))
    dup = F.col("rows_before") - F.col("rows_after")
    return (before.crossJoin(after)
            .select("rows_before", "rows_after", dup.alias("duplicates"),
                    half_up(F.try_divide(dup * 100, F.col("rows_before")), 2).alias("duplicate_pct")))


TELEMETRY_DEDUP_LATEST_SQL = """
WITH k AS (SELECT COUNT(*) AS b, COUNT(DISTINCT (sensor_id, date_id, time_id)) AS a FROM fact_equipment_telemetry)
SELECT b AS rows_before, a AS rows_after, b - a AS duplicates,
       CAST(ROUND(CAST((b - a) * 100.0 / NULLIF(b, 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS duplicate_pct
FROM k
"""


def approx_sensor_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of readings per sensor type.

    ``percentile_approx`` keeps a fixed-size sketch per group; with
    ``accuracy`` 10000 the rank error is at most n / 10000, well inside 1%.
    """
    readings = (telemetry(spark, root, ["sensor_id", "sensor_value"]).filter(F.col("sensor_value").isNotNull())
                .join(dim(spark, root, "sensor", ["sensor_id", "sensor_type"]), "sensor_id"))
    return (readings.groupBy("sensor_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("sensor_value", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("sensor_value", 0.95, accuracy).alias("p95")))


def layout_partitioned_telemetry(spark: SparkSession, root: str, start: str = "2024-01-01",
                                 end: str = "2024-01-31", output_path: str | None = None) -> DataFrame:
    """Rewrite telemetry partitioned by date and read one period back.

    Rows are range-partitioned by date, sensor and time and sorted the same
    way, so a period query lists only its own folders
    (``PartitionFilters`` in the plan) and sensor filters skip row groups.
    """
    readings = read_table(spark, root, "fact_equipment_telemetry", TELEMETRY_COLUMNS)
    path = output_path or fresh_dir(spark, "telemetry_by_date")
    store.overwrite_by_day(readings, path, "date_id", ["sensor_id", "time_id"])
    return (spark.read.parquet(path).filter(date_key_between(start, end)).select(*TELEMETRY_COLUMNS))


LAYOUT_PARTITIONED_TELEMETRY_SQL = """
SELECT telemetry_id, date_id, time_id, equipment_id, sensor_id, sensor_value, is_alarm, quality_flag, loaded_at
FROM fact_equipment_telemetry WHERE date_id BETWEEN 20240101 AND 20240131
"""


def archive_bad_telemetry(spark: SparkSession, root: str, run_time: dt.datetime | None = None,
                          store_path: str | None = None) -> DataFrame:
    """Move readings flagged ERROR to an archive stamped with the run time.

    The live table and the archive are kept in ``store_path`` (a fresh run
    folder by default); a further run there goes on from what is live. A NULL
    flag is not ERROR and stays live. Returns the readings moved.
    """
    base = store_path or fresh_dir(spark, "archive_bad_telemetry")
    return _archive(spark, root, base, F.col("quality_flag") == "ERROR", run_time)[0]


def _archive(spark: SparkSession, root: str, base: str, moves: Column,
             run_time: dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    readings = read_table(spark, root, "fact_equipment_telemetry", TELEMETRY_COLUMNS)
    return store.move_rows(spark, readings, moves, f"{base}/fact_equipment_telemetry", f"{base}/telemetry_archive",
                           F.lit(run_time or _now()).cast("timestamp_ntz"))


ARCHIVE_BAD_TELEMETRY_SQL = """
SELECT telemetry_id, date_id, time_id, equipment_id, sensor_id, sensor_value, is_alarm, quality_flag, loaded_at
FROM fact_equipment_telemetry WHERE quality_flag = 'ERROR'
"""


def archive_telemetry_retention(spark: SparkSession, root: str, cutoff: str = "2024-01-01",
                                run_time: dt.datetime | None = None, store_path: str | None = None) -> DataFrame:
    """Move all telemetry before the cut-off date into the archive and report
    archived, deleted and kept counts.

    A further run on the same ``store_path`` goes on from the live table that
    the last one left, so a later cut-off archives only what is still there,
    and the same cut-off nothing.
    """
    base = store_path or fresh_dir(spark, "telemetry_retention")
    moved, left = _archive(spark, root, base, F.col("date_id") < as_key(cutoff), run_time)
    archived = moved.agg(F.count(F.lit(1)).alias("archived"))
    kept = left.agg(F.count(F.lit(1)).alias("kept"))
    return archived.crossJoin(kept).select(F.lit(dt.date.fromisoformat(cutoff)).alias("cutoff"), "archived",
                                           F.col("archived").alias("deleted"), "kept")


ARCHIVE_TELEMETRY_RETENTION_SQL = """
SELECT DATE '2024-01-01' AS cutoff, COUNT(*) FILTER (WHERE date_id < 20240101) AS archived,
       COUNT(*) FILTER (WHERE date_id < 20240101) AS deleted, COUNT(*) FILTER (WHERE date_id >= 20240101) AS kept
FROM fact_equipment_telemetry
"""
