"""Parameterised reports: a machine's stop list, ore-quality summaries,
filtered production, record counts, a month snapshot, per-machine daily
summaries, shares, OEE per machine-day and text renderings.

Optional parameters add a filter only when given, so Catalyst sees a plain
predicate it can push into the scan; options are checked on the driver
before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import key_to_date
from quarry.functions.numeric import half_up, oee, safe_rate
from quarry.functions.text import short_name
from quarry.operators import windows
from quarry.plans.common import dim, downtime, production, samples
from quarry.plans.ore import fe_grade
from quarry.sources.warehouse import as_key, read_table

JAN_2024 = ("2024-01-01", "2024-01-31")
Q1_2024 = ("2024-01-01", "2024-03-31")


def equipment_downtime_report(spark: SparkSession, root: str, equipment_id: int = 1, start: str = Q1_2024[0],
                              end: str = Q1_2024[1]) -> DataFrame:
    """One machine's stops in a period: date, reason, category, minutes,
    hours (1 dp), planned flag and comment."""
    stops = (downtime(spark, root, ["downtime_id", "equipment_id", "reason_id", "duration_min", "is_planned",
                                    "comment"], start, end)
             .filter(F.col("equipment_id") == equipment_id))
    reasons = dim(spark, root, "downtime_reason", ["reason_id", "reason_name", "category"])
    return stops.join(reasons, "reason_id", "left").select(
        "downtime_id", key_to_date("date_id").alias("stop_date"), "reason_name", "category", "duration_min",
        half_up(F.col("duration_min") / 60, 1).alias("duration_hours"), "is_planned", "comment")


EQUIPMENT_DOWNTIME_REPORT_SQL = """
SELECT d.downtime_id, CAST(strptime(CAST(d.date_id AS VARCHAR), '%Y%m%d') AS DATE) AS stop_date, r.reason_name,
       r.category, d.duration_min,
       CAST(ROUND(CAST(CAST(d.duration_min AS DOUBLE) / 60 AS DECIMAL(28,8)), 1) AS DOUBLE) AS duration_hours,
       d.is_planned, d.comment
FROM fact_equipment_downtime d LEFT JOIN dim_downtime_reason r ON d.reason_id = r.reason_id
WHERE d.equipment_id = 1 AND d.date_id BETWEEN 20240101 AND 20240331
"""

# Grades from richest to poorest, for ordering the summary.
GRADE_ORDER = ["rich", "medium", "poor", "off-balance"]


def ore_quality_summary(spark: SparkSession, root: str, mine_id: int | None = None, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Samples and mean Fe, SiO2 and moisture (2 dp) per mine and grade,
    richest grade first; every filter is optional."""
    rows = samples(spark, root, ["date_id", "mine_id", "fe_content", "sio2_content", "moisture"])
    if start is not None:
        rows = rows.filter(F.col("date_id") >= as_key(start))
    if end is not None:
        rows = rows.filter(F.col("date_id") <= as_key(end))
    if mine_id is not None:
        rows = rows.filter(F.col("mine_id") == mine_id)
    mines = dim(spark, root, "mine", ["mine_id", "mine_name"])
    graded = rows.join(mines, "mine_id").withColumn("grade", fe_grade(F.col("fe_content")))
    rank = F.array_position(F.array(*[F.lit(g) for g in GRADE_ORDER]), F.col("grade"))
    return (graded.groupBy("mine_id", "mine_name", "grade")
            .agg(F.count(F.lit(1)).alias("samples"), half_up(F.avg("fe_content"), 2).alias("avg_fe"),
                 half_up(F.avg("sio2_content"), 2).alias("avg_sio2"),
                 half_up(F.avg("moisture"), 2).alias("avg_moisture"))
            .withColumn("grade_rank", rank.cast("int")))


ORE_QUALITY_SUMMARY_SQL = """
WITH g AS (
  SELECT q.mine_id, m.mine_name, q.fe_content, q.sio2_content, q.moisture,
         CASE WHEN fe_content >= 65 THEN 'rich' WHEN fe_content >= 55 THEN 'medium' WHEN fe_content >= 45 THEN 'poor'
              ELSE 'off-balance' END AS grade
  FROM fact_ore_quality q JOIN dim_mine m ON q.mine_id = m.mine_id)
SELECT mine_id, mine_name, grade, COUNT(*) AS samples,
       CAST(ROUND(CAST(AVG(fe_content) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_fe,
       CAST(ROUND(CAST(AVG(sio2_content) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_sio2,
       CAST(ROUND(CAST(AVG(moisture) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_moisture,
       CASE grade WHEN 'rich' THEN 1 WHEN 'medium' THEN 2 WHEN 'poor' THEN 3 ELSE 4 END AS grade_rank
FROM g GROUP BY mine_id, mine_name, grade
"""


def production_filtered(spark: SparkSession, root: str, start: str = JAN_2024[0], end: str = JAN_2024[1],
                        mine_id: int | None = None, shift_id: int | None = None,
                        type_code: str | None = None) -> DataFrame:
    """Tons, trips and distinct machines per mine, shift and machine type; a
    filter left as None is not applied at all."""
    rows = production(spark, root, ["mine_id", "shift_id", "equipment_id", "tons_mined", "trips_count"], start, end)
    if mine_id is not None:
        rows = rows.filter(F.col("mine_id") == mine_id)
    if shift_id is not None:
        rows = rows.filter(F.col("shift_id") == shift_id)
    types = dim(spark, root, "equipment", ["equipment_id", "type_code"])
    if type_code is not None:
        types = types.filter(F.col("type_code") == type_code)
    return (rows.join(types, "equipment_id").groupBy("mine_id", "shift_id", "type_code")
            .agg(F.sum("tons_mined").alias("tons"), F.sum("trips_count").cast("bigint").alias("trips"),
                 F.count_distinct("equipment_id").alias("machines")))


PRODUCTION_FILTERED_SQL = """
SELECT p.mine_id, p.shift_id, e.type_code, SUM(p.tons_mined) AS tons, CAST(SUM(p.trips_count) AS BIGINT) AS trips,
       COUNT(DISTINCT p.equipment_id) AS machines
FROM fact_production p JOIN dim_equipment e ON p.equipment_id = e.equipment_id
WHERE p.date_id BETWEEN 20240101 AND 20240131
GROUP BY p.mine_id, p.shift_id, e.type_code
"""

# Fact tables whose rows may be counted by name.
COUNTABLE_FACTS = ("fact_production", "fact_equipment_downtime", "fact_equipment_telemetry", "fact_ore_quality")


def fact_record_count(spark: SparkSession, root: str, table: str = "fact_production", start: str = JAN_2024[0],
                      end: str = JAN_2024[1]) -> DataFrame:
    """Rows of a fact table, chosen by name, in a period. Only the listed
    fact tables are accepted; any other name is refused before a job runs."""
    if table not in COUNTABLE_FACTS:
        raise ValueError(f"not a countable fact table: {table!r}")
    rows = read_table(spark, root, table, ["date_id"]).filter(F.col("date_id").between(as_key(start), as_key(end)))
    return rows.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("records"))


FACT_RECORD_COUNT_SQL = """
SELECT 'fact_production' AS table_name, COUNT(*) AS records FROM fact_production
WHERE date_id BETWEEN 20240101 AND 20240131
"""


def month_snapshot(spark: SparkSession, root: str, year: int = 2024, month: int = 1) -> DataFrame:
    """One row for a month: number of mines, tons, mean Fe (1 dp) and number
    of stops, each 0 when there is nothing. Four one-row aggregates."""
    lo, hi = year * 10000 + month * 100 + 1, year * 10000 + month * 100 + 31
    mines = dim(spark, root, "mine", ["mine_id"]).agg(F.count(F.lit(1)).alias("mines"))
    tons = production(spark, root, ["tons_mined"], lo, hi).agg(
        F.coalesce(F.sum("tons_mined"), F.lit(0)).cast("decimal(28,2)").alias("tons"))
    fe = samples(spark, root, ["fe_content"], lo, hi).agg(
        F.coalesce(half_up(F.avg("fe_content"), 1), F.lit(0.0)).alias("avg_fe"))
    stops = downtime(spark, root, ["downtime_id"], lo, hi).agg(F.count(F.lit(1)).alias("stops"))
    return mines.crossJoin(tons).crossJoin(fe).crossJoin(stops)


MONTH_SNAPSHOT_SQL = """
SELECT (SELECT COUNT(*) FROM dim_mine) AS mines,
       (SELECT CAST(COALESCE(SUM(tons_mined), 0) AS DECIMAL(28,2)) FROM fact_production
        WHERE date_id BETWEEN 20240101 AND 20240131) AS tons,
       (SELECT COALESCE(CAST(ROUND(CAST(AVG(fe_content) AS DECIMAL(38,8)), 1) AS DOUBLE), 0) FROM fact_ore_quality
        WHERE date_id BETWEEN 20240101 AND 20240131) AS avg_fe,
       (SELECT COUNT(*) FROM fact_equipment_downtime WHERE date_id BETWEEN 20240101 AND 20240131) AS stops
"""


def mine_machine_daily(spark: SparkSession, root: str, mine_id: int = 1, start: str = JAN_2024[0],
                       end: str = JAN_2024[1]) -> DataFrame:
    """The daily summary of every machine of one mine: tons, trips, hours,
    fuel and tons per hour (0 without hours). One aggregate by machine and
    day, semi-joined to the mine's machines, instead of a call per machine."""
    machines = dim(spark, root, "equipment", ["equipment_id", "mine_id"]).filter(F.col("mine_id") == mine_id)
    rows = production(spark, root, ["equipment_id", "tons_mined", "trips_count", "operating_hours",
                                    "fuel_consumed_l"], start, end).join(machines, "equipment_id", "left_semi")
    return (rows.groupBy("equipment_id", "date_id")
            .agg(F.sum("tons_mined").alias("tons"), F.sum("trips_count").cast("bigint").alias("trips"),
                 F.sum("operating_hours").alias("hours"), F.sum("fuel_consumed_l").alias("fuel"))
            .withColumn("tons_per_hour", safe_rate("tons", "hours")))


MINE_MACHINE_DAILY_SQL = """
SELECT p.equipment_id, p.date_id, SUM(tons_mined) AS tons, CAST(SUM(trips_count) AS BIGINT) AS trips,
       SUM(operating_hours) AS hours, SUM(fuel_consumed_l) AS fuel,
       CASE WHEN SUM(tons_mined) IS NULL OR SUM(operating_hours) IS NULL THEN NULL
            WHEN SUM(operating_hours) = 0 THEN 0.0
            ELSE CAST(ROUND(CAST(CAST(SUM(tons_mined) AS DOUBLE) / SUM(operating_hours) AS DECIMAL(38,8)), 2)
                 AS DOUBLE) END AS tons_per_hour
FROM fact_production p WHERE p.date_id BETWEEN 20240101 AND 20240131
  AND p.equipment_id IN (SELECT equipment_id FROM dim_equipment WHERE mine_id = 1)
GROUP BY p.equipment_id, p.date_id
"""


def stops_with_machine_totals(spark: SparkSession, root: str, start: str = Q1_2024[0],
                              end: str = Q1_2024[1]) -> DataFrame:
    """Every stop of a period with its machine's number of stops and total
    minutes in that period."""
    stops = downtime(spark, root, ["downtime_id", "equipment_id", "duration_min"], start, end)
    return windows.with_partition_totals(stops, "equipment_id", "duration_min", "machine_stops",
                                         "machine_minutes").select(
        "downtime_id", "equipment_id", "date_id", "duration_min", "machine_stops", "machine_minutes")


STOPS_WITH_MACHINE_TOTALS_SQL = """
SELECT downtime_id, equipment_id, date_id, duration_min,
       COUNT(*) OVER (PARTITION BY equipment_id) AS machine_stops,
       SUM(duration_min) OVER (PARTITION BY equipment_id) AS machine_minutes
FROM fact_equipment_downtime WHERE date_id BETWEEN 20240101 AND 20240331
"""


def mine_tons_share(spark: SparkSession, root: str, start: str = Q1_2024[0], end: str = Q1_2024[1]) -> DataFrame:
    """Each mine's tons in a period and its share of all tons in % (1 dp).
    The total is a one-row aggregate broadcast to the per-mine rows."""
    per_mine = (production(spark, root, ["mine_id", "tons_mined"], start, end)
                .groupBy("mine_id").agg(F.sum("tons_mined").alias("tons")))
    return windows.attach_total(per_mine, "tons").select(
        "mine_id", "tons", half_up(F.try_divide(F.col("tons") * 100, F.col("_total")), 1).alias("share_pct"))


MINE_TONS_SHARE_SQL = """
WITH m AS (SELECT mine_id, SUM(tons_mined) AS tons FROM fact_production
           WHERE date_id BETWEEN 20240101 AND 20240331 GROUP BY mine_id)
SELECT mine_id, tons,
       CAST(ROUND(CAST(CAST(tons * 100 AS DOUBLE) / NULLIF(SUM(tons) OVER (), 0) AS DECIMAL(28,8)), 1) AS DOUBLE)
         AS share_pct
FROM m
"""

# Planned hours per machine-day and target tons per machine-day of the
# machine-day OEE figure.
OEE_PLANNED_HOURS = 24
OEE_TARGET_TONS = 150


def machine_day_oee(spark: SparkSession, root: str, start: str = JAN_2024[0], end: str = JAN_2024[1]) -> DataFrame:
    """Per machine and day: hours, tons and OEE = (hours / 24) x (tons / 150)
    x 100 (1 dp); NULL when a measure is missing."""
    per_day = (production(spark, root, ["equipment_id", "tons_mined", "operating_hours"], start, end)
               .groupBy("equipment_id", "date_id")
               .agg(F.sum("operating_hours").alias("hours"), F.sum("tons_mined").alias("tons")))
    return per_day.withColumn("oee", oee(F.col("hours"), F.lit(OEE_PLANNED_HOURS), F.col("tons"),
                                         F.lit(OEE_TARGET_TONS)))


MACHINE_DAY_OEE_SQL = """
SELECT equipment_id, date_id, SUM(operating_hours) AS hours, SUM(tons_mined) AS tons,
       CAST(ROUND(CAST(CAST(SUM(operating_hours) AS DOUBLE) / 24 * (CAST(SUM(tons_mined) AS DOUBLE) / 150) * 100
            AS DECIMAL(38,8)), 1) AS DOUBLE) AS oee
FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240131 GROUP BY equipment_id, date_id
"""


def operator_short_names(spark: SparkSession, root: str) -> DataFrame:
    """Each operator's name as 'Last F.M.' and 'F.M. Last' (the middle
    initial only when there is one), in upper and lower case."""
    ops = dim(spark, root, "operator", ["operator_id", "last_name", "first_name", "middle_name"])

    def initial(c):
        return F.when(F.length(F.col(c)) > 0, F.concat(F.left(F.col(c), F.lit(1)), F.lit(".")))

    initials = F.concat_ws("", initial("first_name"), initial("middle_name"))
    short = short_name("last_name", "first_name", "middle_name")
    return ops.select("operator_id", short.alias("short_name"),
                      F.concat_ws(" ", initials, F.col("last_name")).alias("initials_first"),
                      F.upper(short).alias("upper_name"), F.lower(short).alias("lower_name"))


OPERATOR_SHORT_NAMES_SQL = """
WITH o AS (
  SELECT operator_id, last_name,
         COALESCE(CASE WHEN length(first_name) > 0 THEN left(first_name, 1) || '.' END, '')
         || COALESCE(CASE WHEN length(middle_name) > 0 THEN left(middle_name, 1) || '.' END, '') AS ini
  FROM dim_operator)
SELECT operator_id, last_name || ' ' || ini AS short_name, ini || ' ' || last_name AS initials_first,
       upper(last_name || ' ' || ini) AS upper_name, lower(last_name || ' ' || ini) AS lower_name
FROM o
"""


def production_date_formats(spark: SparkSession, root: str, start: str = JAN_2024[0],
                            end: str = JAN_2024[1]) -> DataFrame:
    """Six renderings of every production day of a period: dotted, long
    month (name padded to 9), ISO, year-quarter, day name, year-month."""
    days = production(spark, root, ["date_id"], start, end).select("date_id").distinct().withColumn(
        "day", key_to_date("date_id"))
    d = F.col("day")
    return days.select(
        "date_id", F.date_format(d, "dd.MM.yyyy").alias("dotted"),
        F.concat_ws(" ", F.date_format(d, "dd"), F.rpad(F.date_format(d, "MMMM"), 9, " "),
                    F.date_format(d, "yyyy")).alias("long_month"),
        F.date_format(d, "yyyy-MM-dd").alias("iso"),
        F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.date_format(d, "EEEE").alias("day_name"), F.date_format(d, "yyyy-MM").alias("year_month"))


PRODUCTION_DATE_FORMATS_SQL = """
WITH d AS (SELECT DISTINCT date_id, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS day
           FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240131)
SELECT date_id, strftime(day, '%d.%m.%Y') AS dotted,
       strftime(day, '%d') || ' ' || rpad(strftime(day, '%B'), 9, ' ') || ' ' || strftime(day, '%Y') AS long_month,
       strftime(day, '%Y-%m-%d') AS iso, strftime(day, '%Y') || '-Q' || CAST(quarter(day) AS VARCHAR) AS year_quarter,
       strftime(day, '%A') AS day_name, strftime(day, '%Y-%m') AS year_month
FROM d
"""


def daily_tons_text(spark: SparkSession, root: str, start: str = JAN_2024[0], end: str = JAN_2024[1]) -> DataFrame:
    """Daily tons as text with thousands separators and two decimals."""
    per_day = (production(spark, root, ["tons_mined"], start, end)
               .groupBy("date_id").agg(F.sum("tons_mined").alias("tons")))
    return per_day.select("date_id", "tons", F.format_number(F.round("tons", 2), 2).alias("tons_text"))


DAILY_TONS_TEXT_SQL = """
SELECT date_id, SUM(tons_mined) AS tons, format('{:,.2f}', CAST(SUM(tons_mined) AS DOUBLE)) AS tons_text
FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240131 GROUP BY date_id
"""

# The target Fe content that deviations are measured from, in percent.
FE_TARGET = 60


def fe_deviation_top(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` samples furthest from the Fe target: signed, absolute and
    squared deviation with a direction label (a top-k report; ties by id)."""
    rows = samples(spark, root, ["quality_id", "mine_id", "fe_content"]).filter(F.col("fe_content").isNotNull())
    dev = F.col("fe_content") - F.lit(FE_TARGET)
    out = rows.select("quality_id", "mine_id", "fe_content", dev.alias("deviation"), F.abs(dev).alias("abs_deviation"),
                      (dev * dev).alias("squared_deviation"),
                      F.when(dev > 0, "above").when(dev < 0, "below").otherwise("on target").alias("direction"))
    ranked = out.orderBy(F.col("abs_deviation").desc(), F.col("quality_id")).limit(n)
    return ranked.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("abs_deviation").desc(), "quality_id")))


FE_DEVIATION_TOP_SQL = """
SELECT quality_id, mine_id, fe_content, fe_content - 60 AS deviation, abs(fe_content - 60) AS abs_deviation,
       (fe_content - 60) * (fe_content - 60) AS squared_deviation,
       CASE WHEN fe_content > 60 THEN 'above' WHEN fe_content < 60 THEN 'below' ELSE 'on target' END AS direction,
       ROW_NUMBER() OVER (ORDER BY abs(fe_content - 60) DESC, quality_id) AS position
FROM fact_ore_quality WHERE fe_content IS NOT NULL
ORDER BY abs(fe_content - 60) DESC, quality_id LIMIT 10
"""


def operator_name_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Character lengths of each operator's surname, first name, middle name
    and personnel number, and their sum (NULL when any part is NULL)."""
    parts = ["last_name", "first_name", "middle_name", "tab_number"]
    ops = dim(spark, root, "operator", ["operator_id", *parts])
    lengths = [F.length(c).alias(f"{c}_len") for c in parts]
    total = F.length("last_name") + F.length("first_name") + F.length("middle_name") + F.length("tab_number")
    return ops.select("operator_id", *lengths, total.alias("total_len"))


OPERATOR_NAME_LENGTHS_SQL = """
SELECT operator_id, length(last_name) AS last_name_len, length(first_name) AS first_name_len,
       length(middle_name) AS middle_name_len, length(tab_number) AS tab_number_len,
       length(last_name) + length(first_name) + length(middle_name) + length(tab_number) AS total_len
FROM dim_operator
"""


def mine_machine_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Per mine: the sorted array of its machine ids, its length, and the
    first and last id by 1-based subscript."""
    per_mine = (dim(spark, root, "equipment", ["mine_id", "equipment_id"])
                .groupBy("mine_id").agg(F.sort_array(F.collect_set("equipment_id")).alias("machine_ids")))
    return per_mine.select("mine_id", "machine_ids", F.size("machine_ids").alias("machines"),
                           F.try_element_at("machine_ids", F.lit(1)).alias("first_id"),
                           F.try_element_at("machine_ids", F.size("machine_ids")).alias("last_id"))


MINE_MACHINE_ARRAYS_SQL = """
SELECT mine_id, list_sort(list(DISTINCT equipment_id)) AS machine_ids, COUNT(DISTINCT equipment_id) AS machines,
       MIN(equipment_id) AS first_id, MAX(equipment_id) AS last_id
FROM dim_equipment GROUP BY mine_id
"""


def operator_seniority(spark: SparkSession, root: str) -> DataFrame:
    """Operators from the longest-serving, with unknown hire dates last, and
    their position in that order. Positions are numbered per range
    partition, so the whole dimension is never ordered in one task."""
    from quarry.operators.changes import consecutive_ids

    ops = dim(spark, root, "operator", ["operator_id", "last_name", "hire_date"])
    start = spark.range(1).select(F.lit(0).cast("bigint").alias("_offset"))
    return consecutive_ids(ops, [F.col("hire_date").asc_nulls_last(), F.col("operator_id").asc()], "position",
                           start)


OPERATOR_SENIORITY_SQL = """
SELECT operator_id, last_name, hire_date,
       ROW_NUMBER() OVER (ORDER BY hire_date ASC NULLS LAST, operator_id) AS position
FROM dim_operator
"""
