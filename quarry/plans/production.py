"""Production reports: summaries, rankings, time series and grouping sets.

Facts are reduced to the grain of the report before any join, so the joins
meet per-machine or per-day aggregates rather than raw rows. Windows are
partitioned by a key or applied to small daily aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import key_to_date, key_month
from quarry.functions.numeric import dec_zero, half_up, safe_rate
from quarry.operators import joins, sets, windows
from quarry.plans.common import dim, production, samples
from quarry.sources.warehouse import as_date

Q1_2024 = ("2024-01-01", "2024-03-31")
JAN_2024 = ("2024-01-01", "2024-01-31")


def daily_summary_view(spark: SparkSession, root: str, view_name: str | None = None) -> DataFrame:
    """Rows, tons, fuel and mean trips per date, mine and shift.

    With ``view_name`` the result is also registered as a temporary view,
    which callers filter like any table.
    """
    df = (production(spark, root, ["date_id", "mine_id", "shift_id", "tons_mined", "fuel_consumed_l",
                                   "trips_count"])
          .groupBy("date_id", "mine_id", "shift_id")
          .agg(F.count(F.lit(1)).alias("records"), F.sum("tons_mined").alias("tons"),
               F.sum("fuel_consumed_l").alias("fuel"), half_up(F.avg("trips_count"), 1).alias("avg_trips")))
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


DAILY_SUMMARY_VIEW_SQL = """
SELECT date_id, mine_id, shift_id, COUNT(*) AS records, SUM(tons_mined) AS tons,
       SUM(fuel_consumed_l) AS fuel,
       CAST(ROUND(CAST(AVG(trips_count) AS DECIMAL(38,8)), 1) AS DOUBLE) AS avg_trips
FROM fact_production GROUP BY date_id, mine_id, shift_id
"""


def shift_stats(spark: SparkSession, root: str, start: str = Q1_2024[0], end: str = Q1_2024[1]) -> DataFrame:
    """Per shift: rows, tons, mean tons and the exact count of distinct operators."""
    return (production(spark, root, ["shift_id", "tons_mined", "operator_id"], start, end)
            .groupBy("shift_id")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("tons_mined").alias("tons"),
                 half_up(F.avg("tons_mined"), 2).alias("avg_tons"),
                 F.count_distinct("operator_id").alias("operators")))


SHIFT_STATS_SQL = """
SELECT shift_id, COUNT(*) AS records, SUM(tons_mined) AS tons,
       CAST(ROUND(CAST(AVG(tons_mined) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_tons,
       COUNT(DISTINCT operator_id) AS operators
FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240331 GROUP BY shift_id
"""


def equipment_daily_summary(spark: SparkSession, root: str, equipment_id: int = 1,
                            start: str = Q1_2024[0], end: str = Q1_2024[1]) -> DataFrame:
    """One machine's daily tons, trips, hours, fuel and safe tons per hour."""
    return (production(spark, root, ["equipment_id", "tons_mined", "trips_count", "operating_hours",
                                     "fuel_consumed_l"], start, end)
            .filter(F.col("equipment_id") == equipment_id)
            .groupBy("date_id")
            .agg(F.sum("tons_mined").alias("tons"), F.sum("trips_count").alias("trips"),
                 F.sum("operating_hours").alias("hours"), F.sum("fuel_consumed_l").alias("fuel"))
            .withColumn("rate", safe_rate("tons", "hours", 2)))


EQUIPMENT_DAILY_SUMMARY_SQL = """
WITH d AS (
  SELECT date_id, SUM(tons_mined) AS tons, SUM(trips_count) AS trips, SUM(operating_hours) AS hours,
         SUM(fuel_consumed_l) AS fuel
  FROM fact_production WHERE equipment_id = 1 AND date_id BETWEEN 20240101 AND 20240331
  GROUP BY date_id)
SELECT date_id, tons, CAST(trips AS BIGINT) AS trips, hours, fuel,
       CASE WHEN tons IS NULL OR hours IS NULL THEN NULL WHEN hours = 0 THEN 0.0
            ELSE CAST(ROUND(CAST(tons / hours AS DECIMAL(38,8)), 2) AS DOUBLE) END AS rate
FROM d
"""

REPORT_GROUPS = ("mine", "shift", "operator", "equipment", "equipment_type")
REPORT_ORDERS = ("tons desc", "tons asc", "name")


def production_report_by(spark: SparkSession, root: str, group_by: str = "mine",
                         start: str = Q1_2024[0], end: str = Q1_2024[1],
                         order: str = "tons desc") -> DataFrame:
    """Tons, trips and tons per hour by the display name of a chosen dimension.

    Unknown options are refused before any job runs. Production is first
    reduced to the dimension's key, so the join meets one row per key.
    """
    if group_by not in REPORT_GROUPS:
        raise ValueError(f"group_by must be one of {REPORT_GROUPS}, not {group_by!r}")
    if order not in REPORT_ORDERS:
        raise ValueError(f"order must be one of {REPORT_ORDERS}, not {order!r}")
    key = {"mine": "mine_id", "shift": "shift_id", "operator": "operator_id",
           "equipment": "equipment_id", "equipment_type": "equipment_id"}[group_by]
    facts = (production(spark, root, [key, "tons_mined", "trips_count", "operating_hours"], start, end)
             .groupBy(key)
             .agg(F.sum("tons_mined").alias("t"), F.sum("trips_count").alias("r"),
                  F.sum("operating_hours").alias("h")))
    if group_by == "mine":
        named = facts.join(dim(spark, root, "mine", ["mine_id", "mine_name"]), key)
        name = F.col("mine_name")
    elif group_by == "shift":
        named = facts.filter(F.col("shift_id").isNotNull())
        name = F.concat(F.lit("Смена "), F.col("shift_id").cast("string"))
    elif group_by == "operator":
        named = facts.join(dim(spark, root, "operator", ["operator_id", "last_name", "first_name"]), key)
        name = F.concat(F.col("last_name"), F.lit(" "), F.col("first_name"))
    elif group_by == "equipment":
        named = facts.join(dim(spark, root, "equipment", ["equipment_id", "equipment_name"]), key)
        name = F.col("equipment_name")
    else:
        named = facts.join(dim(spark, root, "equipment", ["equipment_id", "type_name"]), key)
        name = F.col("type_name")
    out = (named.groupBy(name.alias("name"))
           .agg(F.sum("t").cast("decimal(28,2)").alias("tons"), F.sum("r").alias("trips"), F.sum("h").alias("hours"))
           .select("name", "tons", "trips", half_up(F.try_divide(F.col("tons"), F.col("hours")), 2)
                   .alias("tons_per_hour")))
    if order == "tons desc":
        return out.orderBy(F.col("tons").desc_nulls_last(), "name")
    if order == "tons asc":
        return out.orderBy(F.col("tons").asc_nulls_last(), "name")
    return out.orderBy("name")


PRODUCTION_REPORT_BY_SQL = """
SELECT m.mine_name AS name, SUM(p.tons_mined) AS tons, CAST(SUM(p.trips_count) AS BIGINT) AS trips,
       CAST(ROUND(CAST(SUM(p.tons_mined) / NULLIF(SUM(p.operating_hours), 0) AS DECIMAL(38,8)), 2) AS DOUBLE)
         AS tons_per_hour
FROM fact_production p JOIN dim_mine m ON m.mine_id = p.mine_id
WHERE p.date_id BETWEEN 20240101 AND 20240331
GROUP BY m.mine_name
"""


def operators_above_average(spark: SparkSession, root: str) -> DataFrame:
    """Operators whose total tons exceed the mean of all operator totals.

    The comparison is made exactly as total x count > sum of totals.
    """
    totals = (production(spark, root, ["operator_id", "tons_mined"])
              .filter(F.col("operator_id").isNotNull())
              .groupBy("operator_id").agg(F.sum("tons_mined").alias("tons")))
    stats = totals.agg(F.sum("tons").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return (totals.crossJoin(F.broadcast(stats))
            .filter(F.col("tons") * F.col("_n") > F.col("_sum"))
            .select("operator_id", "tons", half_up(F.col("_sum") / F.col("_n"), 2).alias("mean_tons")))


OPERATORS_ABOVE_AVERAGE_SQL = """
WITH t AS (SELECT operator_id, SUM(tons_mined) AS tons FROM fact_production
           WHERE operator_id IS NOT NULL GROUP BY operator_id),
m AS (SELECT AVG(tons) AS mean_tons FROM t)
SELECT operator_id, tons, CAST(ROUND(CAST(mean_tons AS DECIMAL(38,8)), 2) AS DOUBLE) AS mean_tons
FROM t, m WHERE tons > mean_tons
"""


def below_mine_mean(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The ``n`` production rows furthest below their mine's mean tons.

    These are among the ``n`` lowest rows of each mine, so only those meet the means.
    """
    rows = production(spark, root, ["production_id", "mine_id", "tons_mined"])
    means = rows.groupBy("mine_id").agg(F.sum("tons_mined").alias("_sum"), F.count("tons_mined").alias("_n"))
    lowest = joins.top_n_per_group(rows.filter(F.col("tons_mined").isNotNull()), "mine_id",
                                   [F.col("tons_mined").asc(), F.col("production_id").asc()], n)
    j = lowest.join(means, "mine_id").filter(F.col("tons_mined") * F.col("_n") < F.col("_sum"))
    mean = F.col("_sum").cast("decimal(38,2)") / F.col("_n")
    return (j.select("production_id", "mine_id", "tons_mined", mean.alias("_mean"),
                     (mean - F.col("tons_mined")).alias("_short"))
            .orderBy(F.col("_short").desc(), F.col("production_id").asc())
            .limit(n)
            .select("production_id", "mine_id", "tons_mined", half_up("_mean", 2).alias("mine_mean"),
                    half_up("_short", 2).alias("shortfall")))


BELOW_MINE_MEAN_SQL = """
WITH m AS (SELECT mine_id, AVG(tons_mined) AS mean_t FROM fact_production GROUP BY mine_id)
SELECT p.production_id, p.mine_id, p.tons_mined,
       CAST(ROUND(CAST(m.mean_t AS DECIMAL(38,8)), 2) AS DOUBLE) AS mine_mean,
       CAST(ROUND(CAST(m.mean_t - p.tons_mined AS DECIMAL(38,8)), 2) AS DOUBLE) AS shortfall
FROM fact_production p JOIN m USING (mine_id)
WHERE p.tons_mined < m.mean_t
ORDER BY m.mean_t - p.tons_mined DESC, p.production_id LIMIT 15
"""


def latest_production_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every production row on each machine's latest production date, ties kept."""
    rows = production(spark, root, ["production_id", "equipment_id", "date_id", "shift_id", "tons_mined"])
    return joins.rows_at_latest(rows, "equipment_id", "date_id")


LATEST_PRODUCTION_ROWS_SQL = """
SELECT production_id, equipment_id, date_id, shift_id, tons_mined FROM fact_production p
WHERE date_id = (SELECT MAX(date_id) FROM fact_production q WHERE q.equipment_id = p.equipment_id)
"""


def machines_never_produced(spark: SparkSession, root: str) -> DataFrame:
    """Machines of the equipment dimension with no production row at all."""
    machines = dim(spark, root, "equipment", ["equipment_id", "equipment_name", "status"])
    return joins.not_in(machines, production(spark, root, ["equipment_id"]), "equipment_id")


MACHINES_NEVER_PRODUCED_SQL = """
SELECT equipment_id, equipment_name, status FROM dim_equipment
WHERE equipment_id NOT IN (SELECT equipment_id FROM fact_production WHERE equipment_id IS NOT NULL)
"""


def idle_workdays(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Monday-to-Friday days of the period on which an active mine produced nothing.

    The calendar is expanded per mine with ``sequence``; both sides are
    bounded by the period and the mine list.
    """
    s, e = as_date(start), as_date(end)
    grid = (dim(spark, root, "mine", ["mine_id", "status"]).filter(F.col("status") == "active")
            .select("mine_id", F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("day"))
            .filter(~F.dayofweek("day").isin(1, 7)))
    worked = (production(spark, root, ["mine_id"], start, end)
              .select("mine_id", key_to_date("date_id").alias("day")).distinct())
    return (grid.join(worked, ["mine_id", "day"], "left_anti")
            .select("mine_id", "day", F.date_format("day", "EEEE").alias("weekday")))


IDLE_WORKDAYS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
grid AS (SELECT m.mine_id, days.day FROM dim_mine m, days
         WHERE m.status = 'active' AND dayofweek(days.day) NOT IN (0, 6))
SELECT g.mine_id, g.day, dayname(g.day) AS weekday FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM fact_production p WHERE p.mine_id = g.mine_id
                  AND p.date_id = CAST(strftime(g.day, '%Y%m%d') AS INTEGER))
"""


def machines_without_samples(spark: SparkSession, root: str, start: str = "2024-08-01",
                             end: str = "2024-08-31") -> DataFrame:
    """Mines with production in the period but no lab sample in it."""
    produced = production(spark, root, ["mine_id"], start, end).select("mine_id")
    sampled = samples(spark, root, ["mine_id"], start, end).select("mine_id")
    return sets.difference(produced, sampled)


MACHINES_WITHOUT_SAMPLES_SQL = """
SELECT mine_id FROM fact_production WHERE date_id BETWEEN 20240801 AND 20240831
EXCEPT
SELECT mine_id FROM fact_ore_quality WHERE date_id BETWEEN 20240801 AND 20240831
"""


def daily_tons(spark: SparkSession, root: str, keys: list[str], start=None, end=None) -> DataFrame:
    return (production(spark, root, keys + ["date_id", "tons_mined"], start, end)
            .groupBy(*keys, "date_id").agg(F.sum("tons_mined").alias("tons")))


def top_days(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` best production days per machine and their gap to the best day."""
    days = daily_tons(spark, root, ["equipment_id"])
    top = joins.top_n_per_group(days, "equipment_id", [F.col("tons").desc(), F.col("date_id").asc()], n)
    best = F.max("tons").over(Window.partitionBy("equipment_id"))
    return top.select("equipment_id", "position", "date_id", "tons", (best - F.col("tons")).cast("decimal(28,2)").alias("gap_to_best"))


TOP_DAYS_SQL = """
WITH d AS (SELECT equipment_id, date_id, SUM(tons_mined) AS tons FROM fact_production GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY equipment_id ORDER BY tons DESC, date_id) AS position,
             MAX(tons) OVER (PARTITION BY equipment_id) AS best FROM d)
SELECT equipment_id, CAST(position AS INTEGER) AS position, date_id, tons, best - tons AS gap_to_best
FROM r WHERE position <= 3
"""


def running_tons(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative daily tons per mine in date order."""
    days = daily_tons(spark, root, ["mine_id"]).withColumnRenamed("tons", "day_tons")
    return windows.running_total(days, "mine_id", ["date_id"], "day_tons", "running_tons")


RUNNING_TONS_SQL = """
WITH d AS (SELECT mine_id, date_id, SUM(tons_mined) AS day_tons FROM fact_production GROUP BY 1, 2)
SELECT mine_id, date_id, day_tons,
       SUM(day_tons) OVER (PARTITION BY mine_id ORDER BY date_id ROWS UNBOUNDED PRECEDING) AS running_tons
FROM d
"""


def moving_anomaly(spark: SparkSession, root: str, size: int = 7, threshold_pct: float = 20.0) -> DataFrame:
    """Days whose tonnage deviates from the trailing mean of ``size`` rows, per mine.

    The deviation is computed from the frame's sum and count, so it is exact
    in decimals before the final rounding.
    """
    days = daily_tons(spark, root, ["mine_id"])
    w = windows.trailing("mine_id", ["date_id"], size)
    framed = days.select("mine_id", "date_id", "tons", F.sum("tons").over(w).alias("_s"),
                         F.count("tons").over(w).alias("_c"), F.max("tons").over(w).alias("max7"))
    dev = F.try_divide((F.col("tons") * F.col("_c") - F.col("_s")) * 100, F.col("_s"))
    return framed.select(
        "mine_id", "date_id", "tons", half_up(F.col("_s") / F.col("_c"), 2).alias("ma7"), "max7",
        half_up(dev, 2).alias("dev_pct"),
        F.coalesce(F.abs(dev) > F.lit(threshold_pct), F.lit(False)).alias("is_anomaly"))


MOVING_ANOMALY_SQL = """
WITH d AS (SELECT mine_id, date_id, SUM(tons_mined) AS tons FROM fact_production GROUP BY 1, 2),
w AS (SELECT *, AVG(tons) OVER f AS ma, MAX(tons) OVER f AS max7 FROM d
      WINDOW f AS (PARTITION BY mine_id ORDER BY date_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT mine_id, date_id, tons, CAST(ROUND(CAST(ma AS DECIMAL(38,8)), 2) AS DOUBLE) AS ma7, max7,
       CAST(ROUND(CAST((tons - ma) * 100 / NULLIF(ma, 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS dev_pct,
       COALESCE(ABS((tons - ma) * 100 / NULLIF(ma, 0)) > 20, false) AS is_anomaly
FROM w
"""


def moving_fuel(spark: SparkSession, root: str, equipment_id: int = 1) -> DataFrame:
    """Trailing 7- and 14-row means of one machine's daily fuel (rows, not days)."""
    days = (production(spark, root, ["equipment_id", "date_id", "fuel_consumed_l"])
            .filter(F.col("equipment_id") == equipment_id)
            .groupBy("date_id").agg(F.sum("fuel_consumed_l").alias("fuel")))
    return days.select("date_id", "fuel",
                       half_up(F.avg("fuel").over(windows.trailing(None, ["date_id"], 7)), 2).alias("ma7"),
                       half_up(F.avg("fuel").over(windows.trailing(None, ["date_id"], 14)), 2).alias("ma14"))


MOVING_FUEL_SQL = """
WITH d AS (SELECT date_id, SUM(fuel_consumed_l) AS fuel FROM fact_production WHERE equipment_id = 1 GROUP BY 1)
SELECT date_id, fuel,
  CAST(ROUND(CAST(AVG(fuel) OVER (ORDER BY date_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,8)), 2)
       AS DOUBLE) AS ma7,
  CAST(ROUND(CAST(AVG(fuel) OVER (ORDER BY date_id ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS DECIMAL(38,8)), 2)
       AS DOUBLE) AS ma14
FROM d
"""


def best_operator_per_shift(spark: SparkSession, root: str) -> DataFrame:
    """The operator with the most tons in each shift; ties to the lowest id."""
    totals = (production(spark, root, ["shift_id", "operator_id", "tons_mined"])
              .filter(F.col("operator_id").isNotNull())
              .groupBy("shift_id", "operator_id").agg(F.sum("tons_mined").alias("tons")))
    best = joins.top_n_per_group(totals, "shift_id", [F.col("tons").desc(), F.col("operator_id").asc()], 1)
    return best.select("shift_id", "operator_id", "tons")


BEST_OPERATOR_PER_SHIFT_SQL = """
WITH t AS (SELECT shift_id, operator_id, SUM(tons_mined) AS tons FROM fact_production
           WHERE operator_id IS NOT NULL GROUP BY 1, 2)
SELECT shift_id, operator_id, tons FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY shift_id ORDER BY tons DESC, operator_id) AS rn FROM t) WHERE rn = 1
"""


def shift_compare(spark: SparkSession, root: str) -> DataFrame:
    """Per date and shift: tons, the same shift's previous value, share of the
    day and a trailing 7-row mean of that shift."""
    days = daily_tons(spark, root, ["shift_id"])
    by_shift = Window.partitionBy("shift_id").orderBy("date_id")
    day_total = F.sum("tons").over(Window.partitionBy("date_id"))
    return days.select(
        "date_id", "shift_id", "tons", F.lag("tons").over(by_shift).alias("prev_tons"),
        half_up(F.try_divide(F.col("tons") * 100, day_total), 1).alias("day_pct"),
        half_up(F.avg("tons").over(windows.trailing("shift_id", ["date_id"], 7)), 1).alias("ma7"))


SHIFT_COMPARE_SQL = """
WITH d AS (SELECT date_id, shift_id, SUM(tons_mined) AS tons FROM fact_production GROUP BY 1, 2)
SELECT date_id, shift_id, tons, LAG(tons) OVER (PARTITION BY shift_id ORDER BY date_id) AS prev_tons,
  CAST(ROUND(CAST(tons * 100 / NULLIF(SUM(tons) OVER (PARTITION BY date_id), 0) AS DECIMAL(38,8)), 1) AS DOUBLE)
    AS day_pct,
  CAST(ROUND(CAST(AVG(tons) OVER (PARTITION BY shift_id ORDER BY date_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
       AS DECIMAL(38,8)), 1) AS DOUBLE) AS ma7
FROM d
"""


def daily_dashboard(spark: SparkSession, root: str, start: str = Q1_2024[0], end: str = Q1_2024[1]) -> DataFrame:
    """Daily tons with previous day, change, 7-row mean, running total, rank,
    tercile, median and a trend label.

    The windows run over one row per day of the period, which is small; the
    median is an exact percentile of those daily totals.
    """
    days = daily_tons(spark, root, [], start, end)
    seq = Window.orderBy("date_id")
    median = days.agg(F.percentile(F.col("tons").cast("double"), 0.5).alias("median"))
    prev = F.lag("tons").over(seq)
    framed = days.select(
        "date_id", "tons", prev.alias("prev"),
        F.avg("tons").over(windows.trailing(None, ["date_id"], 7)).alias("_ma7"),
        F.sum("tons").over(windows.running(None, ["date_id"])).alias("running"),
        F.rank().over(Window.orderBy(F.col("tons").desc())).alias("rnk"),
        F.ntile(3).over(Window.orderBy(F.col("tons").desc(), F.col("date_id"))).alias("tercile"))
    j = framed.crossJoin(F.broadcast(median))
    change = F.col("tons") - F.col("prev")
    return j.select(
        "date_id", "tons", "prev",
        half_up(F.try_divide(change * 100, F.col("prev")), 1).alias("chg_pct"),
        half_up("_ma7", 1).alias("ma7"), "running", "rnk", "tercile", "median",
        half_up(F.try_divide((F.col("tons").cast("double") - F.col("median")) * 100, F.col("median")), 1)
        .alias("off_median_pct"),
        F.when(change * 20 > F.col("tons"), "up").when(-change * 20 > F.col("tons"), "down")
        .otherwise("stable").alias("trend"))


DAILY_DASHBOARD_SQL = """
WITH d AS (SELECT date_id, SUM(tons_mined) AS tons FROM fact_production
           WHERE date_id BETWEEN 20240101 AND 20240331 GROUP BY 1),
m AS (SELECT quantile_cont(CAST(tons AS DOUBLE), 0.5) AS median FROM d),
w AS (SELECT d.*, LAG(tons) OVER (ORDER BY date_id) AS prev,
        AVG(tons) OVER (ORDER BY date_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma,
        SUM(tons) OVER (ORDER BY date_id ROWS UNBOUNDED PRECEDING) AS running,
        RANK() OVER (ORDER BY tons DESC) AS rnk,
        NTILE(3) OVER (ORDER BY tons DESC, date_id) AS tercile FROM d)
SELECT date_id, tons, prev,
  CAST(ROUND(CAST((tons - prev) * 100 / NULLIF(prev, 0) AS DECIMAL(38,8)), 1) AS DOUBLE) AS chg_pct,
  CAST(ROUND(CAST(ma AS DECIMAL(38,8)), 1) AS DOUBLE) AS ma7, running,
  CAST(rnk AS INTEGER) AS rnk, CAST(tercile AS INTEGER) AS tercile, median,
  CAST(ROUND(CAST((tons - median) * 100 / NULLIF(median, 0) AS DECIMAL(38,8)), 1) AS DOUBLE) AS off_median_pct,
  CASE WHEN (tons - prev) * 20 > tons THEN 'up' WHEN (prev - tons) * 20 > tons THEN 'down' ELSE 'stable' END
    AS trend
FROM w, m
"""


def daily_records(spark: SparkSession, root: str, start: str = "2024-03-01", end: str = "2024-03-14") -> DataFrame:
    """Zero-filled daily tons with a running total, record days (above the mean
    of all earlier days) and the earliest best day."""
    s, e = as_date(start), as_date(end)
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("day"))
    tons = daily_tons(spark, root, [], start, end).select(key_to_date("date_id").alias("day"), "tons")
    days = spine.join(tons, "day", "left").select("day", dec_zero("tons").alias("tons"))
    before = windows.earlier(None, ["day"])
    return days.select(
        "day", "tons", F.sum("tons").over(windows.running(None, ["day"])).alias("running"),
        F.coalesce(F.col("tons") * F.count("tons").over(before) > F.sum("tons").over(before), F.lit(False))
        .alias("is_record"),
        (F.row_number().over(Window.orderBy(F.col("tons").desc(), F.col("day"))) == 1).alias("is_best"))


DAILY_RECORDS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-03-01', DATE '2024-03-15', INTERVAL 1 DAY) t(d)),
t AS (SELECT date_id, SUM(tons_mined) AS tons FROM fact_production WHERE date_id BETWEEN 20240301 AND 20240314
      GROUP BY 1),
d AS (SELECT days.day, CAST(COALESCE(t.tons, 0) AS DECIMAL(28,2)) AS tons FROM days
      LEFT JOIN t ON t.date_id = CAST(strftime(days.day, '%Y%m%d') AS INTEGER))
SELECT day, tons, SUM(tons) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS running,
  COALESCE(tons > AVG(tons) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
    AS is_record,
  ROW_NUMBER() OVER (ORDER BY tons DESC, day) = 1 AS is_best
FROM d
"""


def productivity_mix(spark: SparkSession, root: str, start: str = JAN_2024[0], end: str = JAN_2024[1]) -> DataFrame:
    """Per machine, idle ones included: shifts above 100 t, 50-100 t, below 50 t."""
    t = F.col("tons_mined")
    counts = (production(spark, root, ["equipment_id", "tons_mined"], start, end)
              .groupBy("equipment_id")
              .agg(F.count_if(t > 100).alias("_h"), F.count_if(t.between(50, 100)).alias("_m"),
                   F.count_if(t < 50).alias("_l"), F.count(F.lit(1)).alias("_s")))
    j = dim(spark, root, "equipment", ["equipment_id"]).join(counts, "equipment_id", "left")
    z = [F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("_h", "_m", "_l", "_s")]
    return j.select("equipment_id", z[0].alias("high"), z[1].alias("mid"), z[2].alias("low"),
                    z[3].alias("shifts"), half_up(F.try_divide(z[0] * 100, z[3]), 1).alias("high_pct"))


PRODUCTIVITY_MIX_SQL = """
WITH p AS (SELECT equipment_id, COUNT(*) FILTER (WHERE tons_mined > 100) AS h,
                  COUNT(*) FILTER (WHERE tons_mined BETWEEN 50 AND 100) AS m,
                  COUNT(*) FILTER (WHERE tons_mined < 50) AS l, COUNT(*) AS s
           FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240131 GROUP BY 1)
SELECT e.equipment_id, COALESCE(h, 0) AS high, COALESCE(m, 0) AS mid, COALESCE(l, 0) AS low,
       COALESCE(s, 0) AS shifts,
       CAST(ROUND(CAST(h * 100.0 / NULLIF(s, 0) AS DECIMAL(38,8)), 1) AS DOUBLE) AS high_pct
FROM dim_equipment e LEFT JOIN p USING (equipment_id)
"""


def fuel_kpi(spark: SparkSession, root: str, start: str = JAN_2024[0], end: str = JAN_2024[1]) -> DataFrame:
    """Per machine, idle ones included: tons per litre with a 0.1 l fuel floor
    and a tonnage class."""
    sums = (production(spark, root, ["equipment_id", "tons_mined", "fuel_consumed_l"], start, end)
            .groupBy("equipment_id")
            .agg(F.sum("tons_mined").alias("_t"), F.sum("fuel_consumed_l").alias("_f")))
    j = dim(spark, root, "equipment", ["equipment_id"]).join(sums, "equipment_id", "left")
    tons, fuel = dec_zero("_t"), dec_zero("_f")
    return j.select(
        "equipment_id", tons.alias("tons"), fuel.alias("fuel"),
        half_up(tons / F.greatest(fuel, F.lit(0.1).cast("decimal(28,2)")), 2).alias("tons_per_litre"),
        F.when(tons > 1000, "high").when(tons > 500, "medium").otherwise("low").alias("tons_class"))


FUEL_KPI_SQL = """
WITH p AS (SELECT equipment_id, SUM(tons_mined) AS t, SUM(fuel_consumed_l) AS f FROM fact_production
           WHERE date_id BETWEEN 20240101 AND 20240131 GROUP BY 1)
SELECT e.equipment_id, CAST(COALESCE(t, 0) AS DECIMAL(28,2)) AS tons, CAST(COALESCE(f, 0) AS DECIMAL(28,2)) AS fuel,
  CAST(ROUND(CAST(COALESCE(t, 0) / GREATEST(COALESCE(f, 0), 0.1) AS DECIMAL(38,8)), 2) AS DOUBLE) AS tons_per_litre,
  CASE WHEN COALESCE(t, 0) > 1000 THEN 'high' WHEN COALESCE(t, 0) > 500 THEN 'medium' ELSE 'low' END AS tons_class
FROM dim_equipment e LEFT JOIN p USING (equipment_id)
"""


def approx_distinct_operators(spark: SparkSession, root: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct operators per mine and month (HyperLogLog++).

    The sketch is a fixed-size partial aggregate, so memory does not grow
    with the number of operators in a group.
    """
    return (production(spark, root, ["mine_id", "date_id", "operator_id"])
            .groupBy("mine_id", key_month("date_id").alias("month"))
            .agg(F.approx_count_distinct("operator_id", relative_error).alias("operators")))
