"""Downtime reports: time profiles, classes, Pareto, pivots, gaps, trends.

Stops are reduced per machine, reason or day before they are joined or
windowed; windows without a partition run only over those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import key_to_date, weekday_sunday0
from quarry.functions.numeric import dec_zero, half_up
from quarry.operators import joins
from quarry.plans.common import dim, downtime, production
from quarry.sources.warehouse import as_date, as_key



def _unplanned():
    return F.col("is_planned") == F.lit(False)


def downtime_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Stops and mean minutes by weekday of start (Sunday = 0) and by hour of
    start, with the busiest hour(s) flagged."""
    stops = downtime(spark, root, ["start_time", "duration_min"])
    by_day = (stops.groupBy(weekday_sunday0("start_time").alias("slot"))
              .agg(F.count(F.lit(1)).alias("stops"), half_up(F.avg("duration_min"), 1).alias("avg_minutes"))
              .select(F.lit("weekday").alias("unit"), "slot", "stops", "avg_minutes", F.lit(False).alias("is_peak")))
    by_hour = (stops.groupBy(F.hour("start_time").cast("int").alias("slot"))
               .agg(F.count(F.lit(1)).alias("stops"), half_up(F.avg("duration_min"), 1).alias("avg_minutes")))
    peak = by_hour.agg(F.max("stops").alias("_peak"))
    by_hour = (by_hour.crossJoin(F.broadcast(peak))
               .select(F.lit("hour").alias("unit"), "slot", "stops", "avg_minutes",
                       (F.col("stops") == F.col("_peak")).alias("is_peak")))
    return by_day.unionByName(by_hour)


DOWNTIME_TIME_PROFILE_SQL = """
WITH h AS (SELECT hour(start_time) AS slot, COUNT(*) AS stops,
                  CAST(ROUND(CAST(AVG(duration_min) AS DECIMAL(38,8)), 1) AS DOUBLE) AS avg_minutes
           FROM fact_equipment_downtime GROUP BY 1)
SELECT 'weekday' AS unit, CAST(dayofweek(start_time) AS INTEGER) AS slot, COUNT(*) AS stops,
       CAST(ROUND(CAST(AVG(duration_min) AS DECIMAL(38,8)), 1) AS DOUBLE) AS avg_minutes, false AS is_peak
FROM fact_equipment_downtime GROUP BY 2
UNION ALL
SELECT 'hour', CAST(slot AS INTEGER), stops, avg_minutes, stops = (SELECT MAX(stops) FROM h) FROM h
"""


def downtime_class(minutes) -> F.Column:
    """Class of a stop by its duration rounded half away from zero to whole
    minutes: <15 micro, 15-60 short, 61-240 medium, 241-480 long, above 480
    critical, NULL unknown."""
    m = F.round(minutes, 0)
    return (F.when(m.isNull(), "unknown").when(m < 15, "micro").when(m <= 60, "short")
            .when(m <= 240, "medium").when(m <= 480, "long").otherwise("critical"))


def downtime_classes(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean minutes and share of stops per duration class."""
    per_class = (downtime(spark, root, ["duration_min"])
                 .groupBy(downtime_class(F.col("duration_min")).alias("class"))
                 .agg(F.count(F.lit(1)).alias("stops"), half_up(F.avg("duration_min"), 1).alias("avg_minutes")))
    total = per_class.agg(F.sum("stops").alias("_all"))
    return (per_class.crossJoin(F.broadcast(total))
            .select("class", "stops", "avg_minutes", half_up(F.col("stops") * 100 / F.col("_all"), 1).alias("pct")))


DOWNTIME_CLASSES_SQL = """
WITH c AS (SELECT CASE WHEN ROUND(duration_min, 0) IS NULL THEN 'unknown' WHEN ROUND(duration_min, 0) < 15 THEN 'micro'
                       WHEN ROUND(duration_min, 0) <= 60 THEN 'short' WHEN ROUND(duration_min, 0) <= 240 THEN 'medium'
                       WHEN ROUND(duration_min, 0) <= 480 THEN 'long' ELSE 'critical' END AS class, duration_min
           FROM fact_equipment_downtime)
SELECT class, COUNT(*) AS stops, CAST(ROUND(CAST(AVG(duration_min) AS DECIMAL(38,8)), 1) AS DOUBLE) AS avg_minutes,
  CAST(ROUND(CAST(COUNT(*) * 100.0 / (SELECT COUNT(*) FROM c) AS DECIMAL(38,8)), 1) AS DOUBLE) AS pct
FROM c GROUP BY class
"""


def downtime_pareto(spark: SparkSession, root: str, a_cut: float = 80.0, b_cut: float = 95.0) -> DataFrame:
    """Hours, share and cumulative share per reason, classed A/B/C by the
    unrounded cumulative share; tied reasons share one cumulative value."""
    per_reason = (downtime(spark, root, ["reason_id", "duration_min"]).groupBy("reason_id")
                  .agg(F.sum("duration_min").alias("_m")))
    named = (per_reason.join(dim(spark, root, "downtime_reason", ["reason_id", "reason_name"]),
                             "reason_id")
             .groupBy("reason_name").agg(F.sum("_m").alias("_m")))
    total = named.agg(F.sum("_m").alias("_all"))
    ranked = Window.orderBy(F.col("_m").desc())
    j = named.crossJoin(F.broadcast(total))
    share = F.try_divide(F.col("_m") * 100, F.col("_all"))
    cum = F.try_divide(F.sum("_m").over(ranked) * 100, F.col("_all"))
    framed = j.select("reason_name", "_m", share.alias("_share"), cum.alias("_cum"))
    return framed.select(
        "reason_name", half_up(F.col("_m") / 60, 2).alias("hours"), half_up("_share", 2).alias("share"),
        half_up("_cum", 2).alias("cum_share"),
        F.when(F.col("_cum") <= a_cut, "A").when(F.col("_cum") <= b_cut, "B").otherwise("C").alias("class"))


DOWNTIME_PARETO_SQL = """
WITH r AS (SELECT n.reason_name, SUM(d.duration_min) AS m FROM fact_equipment_downtime d
           JOIN dim_downtime_reason n USING (reason_id) GROUP BY n.reason_name),
w AS (SELECT *, m * 100.0 / SUM(m) OVER () AS share,
             SUM(m) OVER (ORDER BY m DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100.0
               / SUM(m) OVER () AS cum FROM r)
SELECT reason_name, CAST(ROUND(CAST(m / 60.0 AS DECIMAL(38,8)), 2) AS DOUBLE) AS hours,
  CAST(ROUND(CAST(share AS DECIMAL(38,8)), 2) AS DOUBLE) AS share,
  CAST(ROUND(CAST(cum AS DECIMAL(38,8)), 2) AS DOUBLE) AS cum_share,
  CASE WHEN cum <= 80 THEN 'A' WHEN cum <= 95 THEN 'B' ELSE 'C' END AS class
FROM w
"""


def downtime_pivot_top_reasons(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Downtime hours per machine over the ``k`` reasons with the most hours,
    one column per reason code (zero-filled) and a total of the rounded cells.

    Only the ``k`` reason codes are brought to the driver, to name the
    columns; the pivot itself runs as one aggregation.
    """
    per = (downtime(spark, root, ["equipment_id", "reason_id", "duration_min"])
           .groupBy("equipment_id", "reason_id").agg(F.sum("duration_min").alias("_m")))
    reasons = dim(spark, root, "downtime_reason", ["reason_id", "reason_code"])
    top = (per.groupBy("reason_id").agg(F.sum("_m").alias("_t")).join(reasons, "reason_id")
           .filter(F.col("_t").isNotNull()).orderBy(F.col("_t").desc(), F.col("reason_code")).limit(k))
    codes = [r.reason_code for r in top.select("reason_code").collect()]
    cells = (per.join(reasons, "reason_id").filter(F.col("reason_code").isin(codes))
             .groupBy("equipment_id").pivot("reason_code", codes)
             .agg(F.round(F.sum("_m") / 60, 1)))
    rounded = [F.coalesce(F.col(f"`{c}`"), F.lit(0).cast("decimal(38,1)")) for c in codes]
    total = sum(rounded[1:], rounded[0]) if rounded else F.lit(0)
    return cells.select("equipment_id", *[r.cast("double").alias(c) for r, c in zip(rounded, codes)],
                        total.cast("double").alias("total_hours"))


def reasons_per_machine(spark: SparkSession, root: str) -> DataFrame:
    """Per machine with stops of known reasons: its distinct reason names and
    stop count; for its mine, all machine names and the distinct makers."""
    stops = (downtime(spark, root, ["equipment_id", "reason_id"])
             .join(dim(spark, root, "downtime_reason", ["reason_id", "reason_name"]), "reason_id"))
    per_machine = (stops.groupBy("equipment_id")
                   .agg(F.expr("listagg(DISTINCT reason_name, ', ') WITHIN GROUP (ORDER BY reason_name)")
                        .alias("reasons"), F.count(F.lit(1)).alias("stop_count")))
    equipment = dim(spark, root, "equipment", ["equipment_id", "mine_id", "equipment_name", "manufacturer"])
    per_mine = (equipment.groupBy("mine_id")
                .agg(F.expr("listagg(equipment_name, ', ') WITHIN GROUP (ORDER BY equipment_name)")
                     .alias("mine_machines"),
                     F.expr("listagg(DISTINCT manufacturer, ', ') WITHIN GROUP (ORDER BY manufacturer)")
                     .alias("mine_makers")))
    mine_of = equipment.select("equipment_id", "mine_id")
    return (per_machine.join(mine_of, "equipment_id", "left").join(per_mine, "mine_id", "left")
            .select("equipment_id", "reasons", "stop_count", "mine_machines", "mine_makers"))


REASONS_PER_MACHINE_SQL = """
WITH s AS (SELECT d.equipment_id, string_agg(DISTINCT r.reason_name, ', ' ORDER BY r.reason_name) AS reasons,
                  COUNT(*) AS stop_count
           FROM fact_equipment_downtime d JOIN dim_downtime_reason r USING (reason_id) GROUP BY 1),
m AS (SELECT mine_id, string_agg(equipment_name, ', ' ORDER BY equipment_name) AS mine_machines,
             string_agg(DISTINCT manufacturer, ', ' ORDER BY manufacturer) AS mine_makers
      FROM dim_equipment GROUP BY 1)
SELECT s.equipment_id, s.reasons, s.stop_count, m.mine_machines, m.mine_makers
FROM s LEFT JOIN dim_equipment e USING (equipment_id) LEFT JOIN m ON m.mine_id = e.mine_id
"""


def top_stops_per_mine(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` longest unplanned stops of each active mine."""
    stops = (downtime(spark, root, ["downtime_id", "equipment_id", "duration_min", "is_planned"])
             .filter(_unplanned() & F.col("duration_min").isNotNull())
             .join(dim(spark, root, "equipment", ["equipment_id", "mine_id"]), "equipment_id")
             .join(dim(spark, root, "mine", ["mine_id", "status"]).filter(F.col("status") == "active"),
                   "mine_id"))
    top = joins.top_n_per_group(stops, "mine_id", [F.col("duration_min").desc(), F.col("downtime_id").asc()], n)
    return top.select("mine_id", "position", "downtime_id", "equipment_id", "duration_min")


TOP_STOPS_PER_MINE_SQL = """
WITH s AS (SELECT e.mine_id, d.downtime_id, d.equipment_id, d.duration_min,
                  ROW_NUMBER() OVER (PARTITION BY e.mine_id ORDER BY d.duration_min DESC, d.downtime_id) AS position
           FROM fact_equipment_downtime d JOIN dim_equipment e USING (equipment_id)
           JOIN dim_mine m ON m.mine_id = e.mine_id
           WHERE d.is_planned = false AND d.duration_min IS NOT NULL AND m.status = 'active')
SELECT mine_id, CAST(position AS INTEGER) AS position, downtime_id, equipment_id, duration_min FROM s
WHERE position <= 5
"""


def top_unplanned_machines(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` machines with the most unplanned minutes, with stop counts."""
    return (downtime(spark, root, ["equipment_id", "duration_min", "is_planned"]).filter(_unplanned())
            .groupBy("equipment_id")
            .agg(F.sum("duration_min").alias("minutes"), F.count(F.lit(1)).alias("incidents"))
            .orderBy(F.col("minutes").desc_nulls_last(), F.col("equipment_id")).limit(k))


TOP_UNPLANNED_MACHINES_SQL = """
SELECT equipment_id, SUM(duration_min) AS minutes, COUNT(*) AS incidents FROM fact_equipment_downtime
WHERE is_planned = false GROUP BY 1 ORDER BY minutes DESC NULLS LAST, equipment_id LIMIT 5
"""


def failure_gaps(spark: SparkSession, root: str) -> DataFrame:
    """For each unplanned stop: previous and next unplanned stop dates of the
    machine and the days since the previous.

    The neighbour of a stop is on the same day unless the stop is the day's
    first (previous) or last (next); then it is the machine's previous or
    next day with stops. So stops are only ordered within a machine-day, and
    the day-to-day neighbours come from a per-machine list of days, which is
    bounded by the calendar however busy the machine is.
    """
    stops = (downtime(spark, root, ["downtime_id", "equipment_id", "start_time", "is_planned"])
             .filter(_unplanned()).withColumn("stop_date", F.to_date("start_time")))
    in_day = Window.partitionBy("equipment_id", "stop_date").orderBy("start_time", "downtime_id")
    placed = stops.select("downtime_id", "equipment_id", "stop_date", F.row_number().over(in_day).alias("_rn"),
                          F.count(F.lit(1)).over(Window.partitionBy("equipment_id", "stop_date")).alias("_cnt"))
    by_day = Window.partitionBy("equipment_id").orderBy("stop_date")
    days = (stops.select("equipment_id", "stop_date").distinct()
            .select("equipment_id", "stop_date", F.lag("stop_date").over(by_day).alias("_prev_day"),
                    F.lead("stop_date").over(by_day).alias("_next_day")))
    j = placed.join(days, ["equipment_id", "stop_date"])
    prev_date = F.when(F.col("_rn") == 1, F.col("_prev_day")).otherwise(F.col("stop_date"))
    next_date = F.when(F.col("_rn") == F.col("_cnt"), F.col("_next_day")).otherwise(F.col("stop_date"))
    return j.select("downtime_id", "equipment_id", "stop_date", prev_date.alias("prev_date"),
                    next_date.alias("next_date"), F.datediff("stop_date", prev_date).alias("days_since"))


FAILURE_GAPS_SQL = """
SELECT downtime_id, equipment_id, CAST(start_time AS DATE) AS stop_date,
  LAG(CAST(start_time AS DATE)) OVER w AS prev_date, LEAD(CAST(start_time AS DATE)) OVER w AS next_date,
  CAST(CAST(start_time AS DATE) - LAG(CAST(start_time AS DATE)) OVER w AS INTEGER) AS days_since
FROM fact_equipment_downtime WHERE is_planned = false
WINDOW w AS (PARTITION BY equipment_id ORDER BY start_time, downtime_id)
"""


def mean_failure_gap(spark: SparkSession, root: str) -> DataFrame:
    """Mean days between consecutive unplanned stops per machine.

    Stops are ordered by start time, so their dates never decrease and the
    gaps telescope: their sum is last date - first date. The mean is
    therefore a plain aggregate, with no window over a machine's stops.
    """
    stops = (downtime(spark, root, ["equipment_id", "start_time", "is_planned"]).filter(_unplanned())
             .withColumn("_d", F.to_date("start_time")))
    per = (stops.groupBy("equipment_id")
           .agg((F.count(F.lit(1)) - 1).alias("gaps"), F.min("_d").alias("_first"), F.max("_d").alias("_last")))
    return (per.filter(F.col("gaps") >= 1)
            .select("equipment_id", "gaps",
                    half_up(F.datediff("_last", "_first") / F.col("gaps"), 1).alias("mean_gap_days")))


MEAN_FAILURE_GAP_SQL = """
WITH g AS (SELECT equipment_id,
             CAST(start_time AS DATE) - LAG(CAST(start_time AS DATE)) OVER (PARTITION BY equipment_id
               ORDER BY start_time, downtime_id) AS gap
           FROM fact_equipment_downtime WHERE is_planned = false)
SELECT equipment_id, COUNT(gap) AS gaps, CAST(ROUND(CAST(AVG(gap) AS DECIMAL(38,8)), 1) AS DOUBLE) AS mean_gap_days
FROM g GROUP BY 1 HAVING COUNT(gap) >= 1
"""


def threshold_crossing(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-01-31",
                       threshold_hours: float = 500.0) -> DataFrame:
    """Zero-filled daily downtime hours, accumulated up to and including the
    first day the total reaches the threshold (all days if it never does)."""
    s, e = as_date(start), as_date(end)
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("day"))
    daily = (downtime(spark, root, ["duration_min"], start, end)
             .groupBy(key_to_date("date_id").alias("day")).agg(F.sum("duration_min").alias("_m")))
    days = spine.join(daily, "day", "left").select("day", dec_zero("_m").alias("_m"))
    run_m = F.sum("_m").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    framed = days.select("day", "_m", run_m.alias("_run"))
    crossed = (F.col("_run") >= F.lit(threshold_hours * 60))
    cut = framed.agg(F.min(F.when(crossed, F.col("day"))).alias("_cut"))
    return (framed.crossJoin(F.broadcast(cut))
            .filter(F.col("_cut").isNull() | (F.col("day") <= F.col("_cut")))
            .select("day", (F.col("_m").cast("double") / 60).alias("hours"),
                    (F.col("_run").cast("double") / 60).alias("running_hours"),
                    F.coalesce(F.col("day") == F.col("_cut"), F.lit(False)).alias("reached")))


THRESHOLD_CROSSING_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) t(d)),
m AS (SELECT date_id, SUM(duration_min) AS m FROM fact_equipment_downtime
      WHERE date_id BETWEEN 20240101 AND 20240131 GROUP BY 1),
j AS (SELECT day, COALESCE(m.m, 0) AS m FROM days LEFT JOIN m ON m.date_id = CAST(strftime(day, '%Y%m%d') AS INTEGER)),
r AS (SELECT day, m, SUM(m) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS run FROM j),
c AS (SELECT MIN(day) FILTER (WHERE run >= 30000) AS cut FROM r)
SELECT day, CAST(m AS DOUBLE) / 60 AS hours, CAST(run AS DOUBLE) / 60 AS running_hours,
       COALESCE(day = cut, false) AS reached
FROM r, c WHERE cut IS NULL OR day <= cut
"""


def quarter_trend_report(spark: SparkSession, root: str, year: int = 2024, quarter: int = 1) -> DataFrame:
    """Per mine and overall: monthly tons and downtime hours of a quarter,
    quarter totals, month-on-month change and a trend label.

    Each fact is totalled on its own per machine and month, credited to the
    machine's mine, then both are stacked and rolled up, so a stop never
    repeats a shift's tons.
    """
    m0 = (quarter - 1) * 3 + 1
    start, end = as_key(f"{year}-{m0:02d}-01"), as_key(f"{year}-{m0 + 2:02d}-{[31, 30, 30, 31][quarter - 1]}")
    month = (F.floor(F.col("date_id") / 100) % 100).cast("int") - (m0 - 1)
    machines = dim(spark, root, "equipment", ["equipment_id", "mine_id"])
    prod = (production(spark, root, ["equipment_id", "tons_mined"], start, end)
            .groupBy("equipment_id", month.alias("_mo")).agg(F.sum("tons_mined").alias("_t"))
            .join(machines, "equipment_id")
            .select("mine_id", "_mo", "_t", F.lit(None).cast("decimal(28,2)").alias("_dm")))
    down = (downtime(spark, root, ["equipment_id", "duration_min"], start, end)
            .groupBy("equipment_id", month.alias("_mo")).agg(F.sum("duration_min").alias("_dm"))
            .join(machines, "equipment_id")
            .select("mine_id", "_mo", F.lit(None).cast("decimal(28,2)").alias("_t"), "_dm"))
    stacked = prod.unionByName(down)
    aggs = []
    for i in (1, 2, 3):
        aggs.append(F.sum(F.when(F.col("_mo") == i, F.col("_t"))).alias(f"_t{i}"))
        aggs.append(F.sum(F.when(F.col("_mo") == i, F.col("_dm"))).alias(f"_d{i}"))
    aggs.append(F.sum("_dm").alias("_dq"))
    rolled = stacked.rollup("mine_id").agg(F.grouping_id().alias("_g"), *aggs)
    t = [dec_zero(f"_t{i}") for i in (1, 2, 3)]
    chg = F.try_divide((t[2] - t[1]) * 100, t[1])
    out = rolled.select(
        "mine_id", *[c.cast("decimal(28,2)").alias(f"t{i + 1}") for i, c in enumerate(t)],
        (t[0] + t[1] + t[2]).cast("decimal(28,2)").alias("t_q"),
        *[half_up(dec_zero(f"_d{i}") / 60, 1).alias(f"d{i}") for i in (1, 2, 3)],
        half_up(dec_zero("_dq") / 60, 1).alias("d_q"), half_up(chg, 1).alias("chg_pct"),
        F.when(F.abs(half_up(chg, 1)) < 5, "stable").when(half_up(chg, 1) >= 5, "up").otherwise("down").alias("trend"))
    return out


QUARTER_TREND_REPORT_SQL = """
WITH p AS (SELECT e.mine_id, (f.date_id // 100) % 100 AS mo, SUM(f.tons_mined) AS t, NULL AS dm
           FROM fact_production f JOIN dim_equipment e USING (equipment_id)
           WHERE f.date_id BETWEEN 20240101 AND 20240331 GROUP BY 1, 2),
d AS (SELECT e.mine_id, (f.date_id // 100) % 100 AS mo, NULL AS t, SUM(f.duration_min) AS dm
      FROM fact_equipment_downtime f JOIN dim_equipment e USING (equipment_id)
      WHERE f.date_id BETWEEN 20240101 AND 20240331 GROUP BY 1, 2),
s AS (SELECT * FROM p UNION ALL SELECT * FROM d),
r AS (SELECT mine_id,
        COALESCE(SUM(t) FILTER (WHERE mo = 1), 0) AS t1, COALESCE(SUM(t) FILTER (WHERE mo = 2), 0) AS t2,
        COALESCE(SUM(t) FILTER (WHERE mo = 3), 0) AS t3,
        COALESCE(SUM(dm) FILTER (WHERE mo = 1), 0) AS d1, COALESCE(SUM(dm) FILTER (WHERE mo = 2), 0) AS d2,
        COALESCE(SUM(dm) FILTER (WHERE mo = 3), 0) AS d3, COALESCE(SUM(dm), 0) AS dq
      FROM s GROUP BY ROLLUP (mine_id)),
c AS (SELECT *, ROUND(CAST((t3 - t2) * 100.0 / NULLIF(t2, 0) AS DECIMAL(38,8)), 1) AS chg FROM r)
SELECT mine_id, CAST(t1 AS DECIMAL(28,2)) AS t1, CAST(t2 AS DECIMAL(28,2)) AS t2, CAST(t3 AS DECIMAL(28,2)) AS t3,
  CAST(t1 + t2 + t3 AS DECIMAL(28,2)) AS t_q,
  CAST(ROUND(CAST(d1 / 60.0 AS DECIMAL(38,8)), 1) AS DOUBLE) AS d1,
  CAST(ROUND(CAST(d2 / 60.0 AS DECIMAL(38,8)), 1) AS DOUBLE) AS d2,
  CAST(ROUND(CAST(d3 / 60.0 AS DECIMAL(38,8)), 1) AS DOUBLE) AS d3,
  CAST(ROUND(CAST(dq / 60.0 AS DECIMAL(38,8)), 1) AS DOUBLE) AS d_q,
  CAST(chg AS DOUBLE) AS chg_pct,
  CASE WHEN ABS(chg) < 5 THEN 'stable' WHEN chg >= 5 THEN 'up' ELSE 'down' END AS trend
FROM c
"""


def downtime_severity(spark: SparkSession, root: str, emergency_min: int = 120) -> DataFrame:
    """Per machine and kind of stop (planned, emergency, unplanned, other): its
    stops, their minutes and how many were critical (from 480 minutes), major
    (from 240), medium (from 60) or short.

    Stops are totalled per machine before they meet the machine list.
    """
    minutes = F.col("duration_min")
    kind = (F.when(F.col("category") == "planned", "planned")
            .when((F.col("category") == "unplanned") & (minutes > emergency_min), "emergency")
            .when(F.col("category") == "unplanned", "unplanned").otherwise("other"))
    severity = F.when(minutes >= 480, "critical").when(minutes >= 240, "major").when(minutes >= 60, "medium").otherwise("short")
    stops = downtime(spark, root, ["equipment_id", "reason_id", "duration_min"]).join(
        dim(spark, root, "downtime_reason", ["reason_id", "category"]), "reason_id")
    totals = (stops.withColumn("severity", severity).groupBy("equipment_id", kind.alias("downtime_type"))
              .agg(F.count(F.lit(1)).alias("stops"),
                   F.coalesce(F.sum("duration_min"), F.lit(0)).cast("decimal(28,2)").alias("minutes"),
                   *[F.count_if(F.col("severity") == s).alias(s) for s in ("critical", "major", "medium", "short")]))
    return joins.semi(totals, dim(spark, root, "equipment", ["equipment_id"]), "equipment_id")


DOWNTIME_SEVERITY_SQL = """
SELECT d.equipment_id,
       CASE WHEN r.category = 'planned' THEN 'planned' WHEN r.category = 'unplanned' AND d.duration_min > 120 THEN 'emergency'
            WHEN r.category = 'unplanned' THEN 'unplanned' ELSE 'other' END AS downtime_type,
       COUNT(*) AS stops, COALESCE(SUM(d.duration_min), 0) AS minutes,
       COUNT(*) FILTER (WHERE d.duration_min >= 480) AS critical,
       COUNT(*) FILTER (WHERE d.duration_min >= 240 AND d.duration_min < 480) AS major,
       COUNT(*) FILTER (WHERE d.duration_min >= 60 AND d.duration_min < 240) AS medium,
       COUNT(*) FILTER (WHERE COALESCE(d.duration_min < 60, TRUE)) AS short
FROM fact_equipment_downtime d JOIN dim_downtime_reason r USING (reason_id)
WHERE d.equipment_id IN (SELECT equipment_id FROM dim_equipment) GROUP BY 1, 2
"""
