"""Stored summary tables that are refreshed, upserted or backfilled.

Each summary is small (one row per mine, shift or day), while the facts it
is computed from are large. A refresh therefore aggregates the facts of the
requested day or month first -- a pruned scan and a partial aggregate -- and
only then meets the stored summary in a keyed full outer join.

A stored summary is a versioned table (``quarry.operators.store``): every
refresh writes the full next state into a new ``version=<n>`` folder and
readers take the newest complete one. A stopped refresh leaves no half
state, and a rerun simply writes one more version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import half_up
from quarry.operators import store
from quarry.plans.common import dim, downtime, production, samples
from quarry.session import fresh_dir
from quarry.sources.warehouse import as_date, as_key

# Planned hours per machine and shift-day in the utilisation figures below.
PLANNED_HOURS = 12


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


def _utilisation(hours: Column, machines: Column, dp: int) -> Column:
    """Summed hours over (machines x planned hours) in %, rounded; 0 when
    there are no hours."""
    return F.coalesce(half_up(F.try_divide(hours * F.lit(100), machines * F.lit(PLANNED_HOURS)), dp), F.lit(0.0))


def _upsert_state(old: DataFrame, new: DataFrame, keys: list[str], take_new: Column | None = None) -> DataFrame:
    """Next state of a keyed table: rows of ``new`` replace rows of ``old``
    with the same key, other old rows stay. Where ``take_new`` is false for a
    matched key, the old row is kept with the new row's ``status`` and
    ``error_detail``."""
    marked = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in new.columns if c not in keys],
                        F.lit(True).alias("_in_new"))
    j = old.withColumn("_in_old", F.lit(True)).join(marked, keys, "full_outer")
    replace = F.col("_in_new").isNotNull()
    if take_new is not None:
        replace = replace & (take_new | F.col("_in_old").isNull())
    cols = []
    for c in old.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in ("status", "error_detail") and take_new is not None:
            cols.append(F.when(F.col("_in_new").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(replace, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
    return j.select(*cols)


# ---------------------------------------------------------------- daily KPI

DAILY_KPI_SCHEMA = ("mine_id bigint, date_id int, tons_mined decimal(28,2), oee_percent double, "
                    "downtime_hours double, quality_score double, status string, error_detail string, "
                    "updated_at timestamp_ntz")


def daily_kpi_rows(spark: SparkSession, root: str, day) -> DataFrame:
    """One KPI row per mine for ``day``: tons, 12-hour utilisation, downtime
    hours of the mine's machines and mean Fe, 0 when absent; status ERROR
    (measures NULL) when the tons are negative."""
    key = as_key(day)
    prod = (production(spark, root, ["mine_id", "equipment_id", "tons_mined", "operating_hours"], key, key)
            .groupBy("mine_id")
            .agg(F.sum("tons_mined").alias("_tons"), F.sum("operating_hours").alias("_hours"),
                 F.count_distinct("equipment_id").alias("_machines")))
    machines = dim(spark, root, "equipment", ["equipment_id", "mine_id"])
    stops = (downtime(spark, root, ["equipment_id", "duration_min"], key, key).join(machines, "equipment_id")
             .groupBy("mine_id").agg(F.sum("duration_min").alias("_minutes")))
    fe = (samples(spark, root, ["mine_id", "fe_content"], key, key)
          .groupBy("mine_id").agg(F.avg("fe_content").alias("_fe")))
    j = (dim(spark, root, "mine", ["mine_id"]).join(prod, "mine_id", "left")
         .join(stops, "mine_id", "left").join(fe, "mine_id", "left"))
    tons = F.coalesce(F.col("_tons"), F.lit(0).cast("decimal(28,2)"))
    error = tons < 0

    def measure(c: Column) -> Column:
        return F.when(~error, c)

    return j.select(
        "mine_id", F.lit(key).alias("date_id"),
        measure(tons).cast("decimal(28,2)").alias("tons_mined"),
        measure(_utilisation(F.col("_hours"), F.col("_machines"), 2)).alias("oee_percent"),
        measure(F.coalesce(half_up(F.col("_minutes") / F.lit(60), 2), F.lit(0.0))).alias("downtime_hours"),
        measure(F.coalesce(half_up(F.col("_fe"), 2), F.lit(0.0))).alias("quality_score"),
        F.when(error, "ERROR").otherwise("OK").alias("status"),
        F.when(error, F.format_string("negative tons_mined: %s", tons.cast("string"))).alias("error_detail"))


def refresh_kpi(spark: SparkSession, root: str, day=20240315, store_path: str | None = None,
                run_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert the day's KPI rows into the stored ``daily_kpi`` table.

    On ERROR the stored measures of that mine and day are kept and only the
    status and detail change. Returns (the day's rows, one row of inserted,
    updated and error counts).
    """
    stamp = run_time or _now()
    base = store_path or fresh_dir(spark, "refresh_daily_kpi")
    path = f"{base}/daily_kpi"
    rows_path = f"{base}/daily_kpi_runs/{uuid.uuid4().hex}"
    store.overwrite(daily_kpi_rows(spark, root, day).withColumn("updated_at", F.lit(stamp).cast("timestamp_ntz")),
                    rows_path)
    rows = store.read(spark, rows_path)
    old = store.read_latest(spark, path, DAILY_KPI_SCHEMA)
    state = _upsert_state(old, rows, ["mine_id", "date_id"], F.col("_n_status") == "OK")
    store.write_next_version(spark, state, path)
    existing = old.select("mine_id", "date_id", F.lit(True).alias("_had"))
    counts = (rows.join(existing, ["mine_id", "date_id"], "left")
              .agg(F.count_if(F.col("_had").isNull()).alias("inserted"),
                   F.count_if(F.col("_had").isNotNull()).alias("updated"),
                   F.count_if(F.col("status") == "ERROR").alias("errors")))
    counts_path = f"{rows_path}_counts"
    store.overwrite(counts, counts_path)
    return rows.drop("updated_at"), store.read(spark, counts_path)


def refresh_daily_kpi(spark: SparkSession, root: str, day=20240315, store_path: str | None = None) -> DataFrame:
    """The KPI rows upserted for ``day``, one per mine."""
    return refresh_kpi(spark, root, day, store_path)[0]


REFRESH_DAILY_KPI_SQL = """
WITH p AS (SELECT mine_id, SUM(tons_mined) AS tons, SUM(operating_hours) AS hours,
                  COUNT(DISTINCT equipment_id) AS machines
           FROM fact_production WHERE date_id = 20240315 GROUP BY mine_id),
d AS (SELECT e.mine_id, SUM(d.duration_min) AS minutes FROM fact_equipment_downtime d
      JOIN dim_equipment e ON d.equipment_id = e.equipment_id WHERE d.date_id = 20240315 GROUP BY e.mine_id),
q AS (SELECT mine_id, AVG(fe_content) AS fe FROM fact_ore_quality WHERE date_id = 20240315 GROUP BY mine_id),
j AS (SELECT m.mine_id, COALESCE(p.tons, 0) AS tons, p.hours, p.machines, d.minutes, q.fe
      FROM dim_mine m LEFT JOIN p ON m.mine_id = p.mine_id LEFT JOIN d ON m.mine_id = d.mine_id
      LEFT JOIN q ON m.mine_id = q.mine_id)
SELECT mine_id, 20240315 AS date_id,
  CASE WHEN tons >= 0 THEN CAST(tons AS DECIMAL(28,2)) END AS tons_mined,
  CASE WHEN tons >= 0 THEN COALESCE(CAST(ROUND(CAST(CAST(hours * 100 AS DOUBLE) / (machines * 12)
       AS DECIMAL(28,8)), 2) AS DOUBLE), 0) END AS oee_percent,
  CASE WHEN tons >= 0 THEN COALESCE(CAST(ROUND(CAST(CAST(minutes AS DOUBLE) / 60 AS DECIMAL(28,8)), 2)
       AS DOUBLE), 0) END AS downtime_hours,
  CASE WHEN tons >= 0 THEN COALESCE(CAST(ROUND(CAST(fe AS DECIMAL(28,8)), 2) AS DOUBLE), 0) END AS quality_score,
  CASE WHEN tons < 0 THEN 'ERROR' ELSE 'OK' END AS status,
  CASE WHEN tons < 0 THEN 'negative tons_mined: ' || CAST(CAST(tons AS DECIMAL(28,2)) AS VARCHAR) END
    AS error_detail
FROM j
"""


# ------------------------------------------------------------ shift summary

SHIFT_SUMMARY_SCHEMA = ("date_id int, shift_id int, mine_id bigint, total_tons decimal(28,2), total_trips bigint, "
                        "oee_percent double, version int, updated_at timestamp_ntz, updated_by string")
SHIFT_KEY = ["date_id", "shift_id", "mine_id"]


def refresh_shifts(spark: SparkSession, root: str, day=20240315, store_path: str | None = None,
                   run_time: dt.datetime | None = None, user: str = "quarry") -> DataFrame:
    """Upsert per date, shift and mine of ``day`` the tons, trips and
    12-hour utilisation into the stored ``shift_summary``.

    The version is 1 for a key seen the first time and rises by one on every
    later refresh of that key; rows are stamped with the time and the user.
    Returns the refreshed rows.
    """
    key = as_key(day)
    stamp = run_time or _now()
    base = store_path or fresh_dir(spark, "refresh_shift_summary")
    path = f"{base}/shift_summary"
    fresh = (production(spark, root, [*SHIFT_KEY, "equipment_id", "tons_mined", "trips_count", "operating_hours"],
                        key, key)
             .groupBy(*SHIFT_KEY)
             .agg(F.sum("tons_mined").cast("decimal(28,2)").alias("total_tons"),
                  F.sum("trips_count").cast("bigint").alias("total_trips"),
                  _utilisation(F.sum("operating_hours"), F.count_distinct("equipment_id"), 1).alias("oee_percent")))
    old = store.read_latest(spark, path, SHIFT_SUMMARY_SCHEMA)
    versioned = (fresh.join(old.select(*SHIFT_KEY, F.col("version").alias("_v")), SHIFT_KEY, "left")
                 .withColumn("version", (F.coalesce(F.col("_v"), F.lit(0)) + 1).cast("int")).drop("_v")
                 .withColumn("updated_at", F.lit(stamp).cast("timestamp_ntz"))
                 .withColumn("updated_by", F.lit(user)))
    run_path = f"{base}/shift_summary_runs/{uuid.uuid4().hex}"
    store.overwrite(versioned, run_path)
    refreshed = store.read(spark, run_path)
    store.write_next_version(spark, _upsert_state(old, refreshed, SHIFT_KEY), path)
    return refreshed.select(*SHIFT_KEY, "total_tons", "total_trips", "oee_percent", "version")


def refresh_shift_summary(spark: SparkSession, root: str, day=20240315, store_path: str | None = None) -> DataFrame:
    """Shift summary rows of ``day`` after one refresh."""
    return refresh_shifts(spark, root, day, store_path)


REFRESH_SHIFT_SUMMARY_SQL = """
SELECT date_id, shift_id, mine_id, CAST(SUM(tons_mined) AS DECIMAL(28,2)) AS total_tons,
       CAST(SUM(trips_count) AS BIGINT) AS total_trips,
       COALESCE(CAST(ROUND(CAST(CAST(SUM(operating_hours) * 100 AS DOUBLE) / (COUNT(DISTINCT equipment_id) * 12)
         AS DECIMAL(28,8)), 1) AS DOUBLE), 0) AS oee_percent,
       1 AS version
FROM fact_production WHERE date_id = 20240315 GROUP BY date_id, shift_id, mine_id
"""


# ------------------------------------------------------ report once per date

DAILY_REPORT_SCHEMA = "report_date date, total_tons decimal(28,2), avg_oee double, equipment_count bigint, run_id string"
FIRST_WEEK_OF_MARCH_2024 = [dt.date(2024, 3, d) for d in range(1, 8)]


def daily_report_rows(spark: SparkSession, root: str, dates: DataFrame, start=None, end=None) -> DataFrame:
    """Per date of ``dates`` (a ``report_date`` column): tons, the mean over
    machines of their hours / 12 in %, and the machine count; 0 when idle.
    With ``start`` and ``end``, which must enclose the dates, only that period is read."""
    keyed = dates.withColumn("date_id", F.date_format("report_date", "yyyyMMdd").cast("int"))
    prod = (production(spark, root, ["date_id", "equipment_id", "tons_mined", "operating_hours"], start, end)
            .join(keyed.select("date_id"), "date_id", "left_semi"))
    per_machine = (prod.groupBy("date_id", "equipment_id")
                   .agg(F.sum("tons_mined").alias("_tons"), F.sum("operating_hours").alias("_hours")))
    per_day = per_machine.groupBy("date_id").agg(
        F.sum("_tons").alias("_tons"), F.avg(F.col("_hours") * F.lit(100) / F.lit(PLANNED_HOURS)).alias("_oee"),
        F.count(F.lit(1)).alias("_machines"))
    return keyed.join(per_day, "date_id", "left").select(
        "report_date", F.coalesce("_tons", F.lit(0)).cast("decimal(28,2)").alias("total_tons"),
        F.coalesce(half_up(F.col("_oee"), 1), F.lit(0.0)).alias("avg_oee"),
        F.coalesce("_machines", F.lit(0)).cast("bigint").alias("equipment_count"))


def report_new_dates(spark: SparkSession, root: str, dates=None, store_path: str | None = None) -> DataFrame:
    """Append the daily production report for the listed dates that are not
    reported yet; returns the rows appended by this run (none when every
    date is already in the stored report)."""
    base = store_path or fresh_dir(spark, "report_new_dates")
    path = f"{base}/daily_report"
    run_id = uuid.uuid4().hex
    days = [as_date(d) for d in dates or FIRST_WEEK_OF_MARCH_2024]
    wanted = spark.createDataFrame([(day,) for day in days], "report_date date").distinct()
    if store.path_exists(spark, path):
        reported = spark.read.schema(DAILY_REPORT_SCHEMA).parquet(path).select("report_date")
        wanted = wanted.join(reported, "report_date", "left_anti")
    store.append(daily_report_rows(spark, root, wanted, min(days), max(days)).withColumn("run_id", F.lit(run_id)), path)
    return (spark.read.schema(DAILY_REPORT_SCHEMA).parquet(path).filter(F.col("run_id") == run_id)
            .drop("run_id"))


REPORT_NEW_DATES_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS report_date
           FROM range(DATE '2024-03-01', DATE '2024-03-08', INTERVAL 1 DAY)),
m AS (SELECT date_id, equipment_id, SUM(tons_mined) AS tons, SUM(operating_hours) AS hours
      FROM fact_production WHERE date_id BETWEEN 20240301 AND 20240307 GROUP BY date_id, equipment_id),
g AS (SELECT date_id, SUM(tons) AS tons, AVG(hours * 100 / 12) AS oee, COUNT(*) AS machines
      FROM m GROUP BY date_id)
SELECT d.report_date, CAST(COALESCE(g.tons, 0) AS DECIMAL(28,2)) AS total_tons,
       COALESCE(CAST(ROUND(CAST(g.oee AS DECIMAL(28,8)), 1) AS DOUBLE), 0) AS avg_oee,
       CAST(COALESCE(g.machines, 0) AS BIGINT) AS equipment_count
FROM d LEFT JOIN g ON CAST(strftime(d.report_date, '%Y%m%d') AS INTEGER) = g.date_id
"""


# ---------------------------------------------------------- month backfill

MONTH_REPORT_SCHEMA = "report_date date, records_count bigint, total_tons decimal(28,2), avg_tons_per_equip double"


def month_report_rows(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """One row per calendar day of the month: production rows, tons and tons
    per record, zeros on days without production."""
    first = dt.date(year, month, 1)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.last_day(F.lit(first)))).alias("report_date"))
    start, end = as_key(first), year * 10000 + month * 100 + 31
    per_day = (production(spark, root, ["tons_mined"], start, end)
               .groupBy("date_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("tons_mined").alias("_tons")))
    keyed = days.withColumn("date_id", F.date_format("report_date", "yyyyMMdd").cast("int"))
    return keyed.join(per_day, "date_id", "left").select(
        "report_date", F.coalesce("_n", F.lit(0)).cast("bigint").alias("records_count"),
        F.coalesce("_tons", F.lit(0)).cast("decimal(28,2)").alias("total_tons"),
        F.coalesce(half_up(F.try_divide(F.col("_tons"), F.col("_n")), 2), F.lit(0.0)).alias("avg_tons_per_equip"))


def backfill_month_report(spark: SparkSession, root: str, year: int = 2024, month: int = 2,
                          store_path: str | None = None) -> DataFrame:
    """Upsert the whole month into the stored daily report in one write;
    rerunning the month leaves one row per day. Returns the month's rows."""
    base = store_path or fresh_dir(spark, "backfill_month_report")
    path = f"{base}/month_report"
    rows_path = f"{base}/month_report_runs/{uuid.uuid4().hex}"
    store.overwrite(month_report_rows(spark, root, year, month), rows_path)
    rows = store.read(spark, rows_path)
    old = store.read_latest(spark, path, MONTH_REPORT_SCHEMA)
    store.write_next_version(spark, _upsert_state(old, rows, ["report_date"]), path)
    return rows


BACKFILL_MONTH_REPORT_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS report_date
           FROM range(DATE '2024-02-01', DATE '2024-03-01', INTERVAL 1 DAY)),
g AS (SELECT date_id, COUNT(*) AS n, SUM(tons_mined) AS tons FROM fact_production
      WHERE date_id BETWEEN 20240201 AND 20240229 GROUP BY date_id)
SELECT d.report_date, CAST(COALESCE(g.n, 0) AS BIGINT) AS records_count,
       CAST(COALESCE(g.tons, 0) AS DECIMAL(28,2)) AS total_tons,
       COALESCE(CAST(ROUND(CAST(CAST(g.tons AS DOUBLE) / g.n AS DECIMAL(28,8)), 2) AS DOUBLE), 0)
         AS avg_tons_per_equip
FROM d LEFT JOIN g ON CAST(strftime(d.report_date, '%Y%m%d') AS INTEGER) = g.date_id
"""
