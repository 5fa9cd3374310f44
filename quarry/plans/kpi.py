"""Mine KPIs in long and wide form, the data-quality check suite, column
completeness, and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import key_to_date
from quarry.functions.numeric import half_up
from quarry.operators import quality
from quarry.operators.aggregates import widen
from quarry.plans.common import dim, downtime, production, samples, telemetry
from quarry.sources.warehouse import as_date

KPI_NAMES = ["tons", "downtime_hours", "avg_fe", "alarms"]


def kpi_long(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-01-31") -> DataFrame:
    """Four mine KPIs of a period stacked as (mine_id, kpi, value) rows.

    Stops and telemetry reach their mine through the machine, after being
    reduced per machine; production and samples carry their own mine.
    """
    machines = dim(spark, root, "equipment", ["equipment_id", "mine_id"])
    tons = (production(spark, root, ["mine_id", "tons_mined"], start, end).groupBy("mine_id")
            .agg(F.sum("tons_mined").alias("_v")).select("mine_id", F.lit("tons").alias("kpi"), "_v"))
    down = (downtime(spark, root, ["equipment_id", "duration_min"], start, end).groupBy("equipment_id")
            .agg(F.sum("duration_min").alias("_m")).join(machines, "equipment_id")
            .groupBy("mine_id").agg((F.sum("_m") / 60).alias("_v"))
            .select("mine_id", F.lit("downtime_hours").alias("kpi"), "_v"))
    fe = (samples(spark, root, ["mine_id", "fe_content"], start, end).groupBy("mine_id")
          .agg(F.avg("fe_content").alias("_v")).select("mine_id", F.lit("avg_fe").alias("kpi"), "_v"))
    alarms = (telemetry(spark, root, ["equipment_id", "is_alarm"], start, end).filter("is_alarm")
              .groupBy("equipment_id").agg(F.count(F.lit(1)).alias("_a")).join(machines, "equipment_id")
              .groupBy("mine_id").agg(F.sum("_a").alias("_v"))
              .select("mine_id", F.lit("alarms").alias("kpi"), "_v"))
    parts = [p.select("mine_id", "kpi", half_up("_v", 2).alias("value")) for p in (tons, down, fe, alarms)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KPI_LONG_SQL = """
SELECT mine_id, 'tons' AS kpi, CAST(ROUND(CAST(SUM(tons_mined) AS DECIMAL(38,8)), 2) AS DOUBLE) AS value
FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240131 GROUP BY 1
UNION ALL
SELECT e.mine_id, 'downtime_hours', CAST(ROUND(CAST(SUM(d.duration_min) / 60.0 AS DECIMAL(38,8)), 2) AS DOUBLE)
FROM fact_equipment_downtime d JOIN dim_equipment e USING (equipment_id)
WHERE d.date_id BETWEEN 20240101 AND 20240131 GROUP BY 1
UNION ALL
SELECT mine_id, 'avg_fe', CAST(ROUND(CAST(AVG(fe_content) AS DECIMAL(38,8)), 2) AS DOUBLE)
FROM fact_ore_quality WHERE date_id BETWEEN 20240101 AND 20240131 GROUP BY 1
UNION ALL
SELECT e.mine_id, 'alarms', CAST(COUNT(*) AS DOUBLE)
FROM fact_equipment_telemetry t JOIN dim_equipment e USING (equipment_id)
WHERE t.is_alarm AND t.date_id BETWEEN 20240101 AND 20240131 GROUP BY 1
"""


def kpi_wide(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-01-31") -> DataFrame:
    """The long KPI rows turned into one row per mine; missing KPIs are NULL."""
    return widen(kpi_long(spark, root, start, end), "mine_id", "kpi", "value", KPI_NAMES)


KPI_WIDE_SQL = f"""
WITH l AS ({KPI_LONG_SQL})
SELECT mine_id, MAX(value) FILTER (WHERE kpi = 'tons') AS tons,
  MAX(value) FILTER (WHERE kpi = 'downtime_hours') AS downtime_hours,
  MAX(value) FILTER (WHERE kpi = 'avg_fe') AS avg_fe, MAX(value) FILTER (WHERE kpi = 'alarms') AS alarms
FROM l GROUP BY mine_id
"""

# The eight checks: id, name, severity, advice.
CHECKS = [
    (1, "negative tons", "ERROR", "correct or remove production rows with negative tons"),
    (2, "tons above 500", "WARNING", "confirm unusually large shift output"),
    (3, "tons without hours", "ERROR", "fill operating hours for rows that mined ore"),
    (4, "workdays without production", "WARNING", "check whether production was loaded for these days"),
    (5, "Fe outside 0..100", "ERROR", "re-check lab results with impossible Fe"),
    (6, "stops over a day", "WARNING", "verify stops longer than 1440 minutes"),
    (7, "active machines without telemetry", "WARNING", "check the sensors of these machines"),
    (8, "duplicate production groups", "ERROR", "deduplicate date x machine x shift groups"),
]


def quality_check_suite(spark: SparkSession, root: str, start: str = "2024-01-01",
                        end: str = "2024-03-31") -> DataFrame:
    """Eight fixed data-quality checks over a period, always eight rows.

    Checks 1-3 share one pass over production; every other count is one
    aggregate or anti join. The eight one-row results are stacked.
    """
    prod = production(spark, root, ["equipment_id", "shift_id", "tons_mined", "operating_hours"], start, end)
    t, h = F.col("tons_mined"), F.col("operating_hours")
    c123 = prod.agg(F.count_if(t < 0).alias("c1"), F.count_if(t > 500).alias("c2"),
                    F.count_if((t > 0) & (h == 0)).alias("c3"))
    s, e = as_date(start), as_date(end)
    workdays = (spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("day"))
                .filter(~F.dayofweek("day").isin(1, 7)))
    worked = prod.select(key_to_date("date_id").alias("day")).distinct()
    c4 = workdays.join(worked, "day", "left_anti").agg(F.count(F.lit(1)).alias("c4"))
    fe = F.col("fe_content")
    c5 = samples(spark, root, ["fe_content"], start, end).agg(
        F.count_if(fe.isNotNull() & ((fe < 0) | (fe > 100))).alias("c5"))
    c6 = downtime(spark, root, ["duration_min"], start, end).agg(F.count_if(F.col("duration_min") > 1440).alias("c6"))
    active = dim(spark, root, "equipment", ["equipment_id", "status"]).filter(F.col("status") == "active")
    c7 = (active.join(telemetry(spark, root, ["equipment_id"], start, end).distinct(), "equipment_id", "left_anti")
          .agg(F.count(F.lit(1)).alias("c7")))
    c8 = (prod.groupBy("date_id", "equipment_id", "shift_id").agg(F.count(F.lit(1)).alias("_n"))
          .agg(F.count_if(F.col("_n") > 1).alias("c8")))
    counts = c123.crossJoin(c4).crossJoin(c5).crossJoin(c6).crossJoin(c7).crossJoin(c8)
    period = f"{s.isoformat()}..{e.isoformat()}"
    rows = F.array(*[F.struct(F.lit(i).alias("check_id"), F.lit(name).alias("name"), F.lit(sev).alias("severity"),
                              F.col(f"c{i}").cast("bigint").alias("affected"),
                              F.concat(F.col(f"c{i}").cast("string"), F.lit(f" affected in {period}")).alias("details"),
                              F.lit(advice).alias("advice"))
                     for i, name, sev, advice in CHECKS])
    return counts.select(F.inline(rows))


QUALITY_CHECK_COUNTS_SQL = """
WITH p AS (SELECT * FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240331),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d))
SELECT 1 AS check_id, 'ERROR' AS severity, (SELECT COUNT(*) FROM p WHERE tons_mined < 0) AS affected
UNION ALL SELECT 2, 'WARNING', (SELECT COUNT(*) FROM p WHERE tons_mined > 500)
UNION ALL SELECT 3, 'ERROR', (SELECT COUNT(*) FROM p WHERE tons_mined > 0 AND operating_hours = 0)
UNION ALL SELECT 4, 'WARNING', (SELECT COUNT(*) FROM days WHERE dayofweek(day) NOT IN (0, 6)
  AND CAST(strftime(day, '%Y%m%d') AS INTEGER) NOT IN (SELECT date_id FROM p))
UNION ALL SELECT 5, 'ERROR', (SELECT COUNT(*) FROM fact_ore_quality WHERE date_id BETWEEN 20240101 AND 20240331
  AND fe_content IS NOT NULL AND (fe_content < 0 OR fe_content > 100))
UNION ALL SELECT 6, 'WARNING', (SELECT COUNT(*) FROM fact_equipment_downtime
  WHERE date_id BETWEEN 20240101 AND 20240331 AND duration_min > 1440)
UNION ALL SELECT 7, 'WARNING', (SELECT COUNT(*) FROM dim_equipment e WHERE e.status = 'active' AND NOT EXISTS (
  SELECT 1 FROM fact_equipment_telemetry t WHERE t.equipment_id = e.equipment_id
  AND t.date_id BETWEEN 20240101 AND 20240331))
UNION ALL SELECT 8, 'ERROR', (SELECT COUNT(*) FROM (SELECT 1 FROM p GROUP BY date_id, equipment_id, shift_id
  HAVING COUNT(*) > 1))
"""

QUALITY_CHECK_SUITE_SQL = f"""
WITH c AS ({QUALITY_CHECK_COUNTS_SQL}),
n(check_id, name, advice) AS (VALUES {", ".join(f"({i}, '{name}', '{advice}')" for i, name, _, advice in CHECKS)})
SELECT c.check_id, n.name, c.severity, c.affected,
       CAST(c.affected AS VARCHAR) || ' affected in 2024-01-01..2024-03-31' AS details, n.advice
FROM c JOIN n ON c.check_id = n.check_id
"""

# Columns checked for completeness, and the filled share a table needs for
# "minor gaps" rather than "major gaps".
COMPLETENESS_CHECKS = [
    ("fact_production", ["operator_id", "fuel_consumed_l", "operating_hours", "tons_transported"], 0.95),
    ("fact_ore_quality", ["fe_content", "sio2_content", "al2o3_content", "moisture"], 0.90),
]


def completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per checked column: rows, filled and NULL counts, NULL percent and a
    grade; one aggregation pass per table."""
    out = None
    for table, columns, minor in COMPLETENESS_CHECKS:
        df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").select(*columns)
        part = quality.completeness(df, table, columns).withColumn("_minor", F.lit(minor))
        out = part if out is None else out.unionByName(part)
    nulls = F.col("rows") - F.col("filled")
    grade = (F.when(nulls == 0, "complete")
             .when(F.col("filled") >= F.col("rows") * F.col("_minor"), "minor gaps").otherwise("major gaps"))
    return out.select("table_name", "column_name", "rows", "filled", nulls.alias("nulls"),
                      half_up(F.try_divide(nulls * 100, F.col("rows")), 2).alias("null_pct"), grade.alias("grade"))


COMPLETENESS_REPORT_SQL = """
WITH c AS (
  SELECT 'fact_production' AS table_name, u.column_name, u.rows, u.filled, 0.95 AS minor FROM (
    SELECT COUNT(*) AS rows, COUNT(operator_id) AS a, COUNT(fuel_consumed_l) AS b, COUNT(operating_hours) AS c,
           COUNT(tons_transported) AS d FROM fact_production) s,
  LATERAL (VALUES ('operator_id', s.rows, s.a), ('fuel_consumed_l', s.rows, s.b), ('operating_hours', s.rows, s.c),
                  ('tons_transported', s.rows, s.d)) u(column_name, rows, filled)
  UNION ALL
  SELECT 'fact_ore_quality', u.column_name, u.rows, u.filled, 0.90 FROM (
    SELECT COUNT(*) AS rows, COUNT(fe_content) AS a, COUNT(sio2_content) AS b, COUNT(al2o3_content) AS c,
           COUNT(moisture) AS d FROM fact_ore_quality) s,
  LATERAL (VALUES ('fe_content', s.rows, s.a), ('sio2_content', s.rows, s.b), ('al2o3_content', s.rows, s.c),
                  ('moisture', s.rows, s.d)) u(column_name, rows, filled))
SELECT table_name, column_name, rows, filled, rows - filled AS nulls,
  CAST(ROUND(CAST((rows - filled) * 100.0 / NULLIF(rows, 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS null_pct,
  CASE WHEN rows = filled THEN 'complete' WHEN filled >= rows * minor THEN 'minor gaps' ELSE 'major gaps' END AS grade
FROM c
"""


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile every production column: approximate distinct values, NULL
    fraction and rank correlation of its values with the stored id order."""
    df = spark.read.parquet(f"{root.rstrip('/')}/fact_production.parquet")
    return quality.column_profile(df, df.columns, "production_id")


# Functional dependencies measured: (table, determining column, determined column).
DEPENDENCIES = [
    ("fact_production", "equipment_id", "mine_id"),
    ("fact_production", "operator_id", "equipment_id"),
    ("dim_equipment", "type_code", "max_payload_tons"),
]


def profile_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Strength of each measured dependency A -> B: the share of rows whose A
    value maps to a single B value (NULL counts as a value)."""
    out = None
    for table, a, b in DEPENDENCIES:
        df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").select(a, b)
        part = quality.dependency_strength(df, a, b).select(
            F.lit(table).alias("table_name"), F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), "rows",
            half_up(F.try_divide(F.col("_functional"), F.col("rows")), 4).alias("strength"))
        out = part if out is None else out.unionByName(part)
    return out


PROFILE_DEPENDENCIES_SQL = """
WITH p1 AS (SELECT equipment_id AS a, COUNT(*) AS n, COUNT(DISTINCT COALESCE(CAST(mine_id AS VARCHAR), '<null>')) AS b
            FROM fact_production WHERE equipment_id IS NOT NULL GROUP BY 1),
p2 AS (SELECT operator_id AS a, COUNT(*) AS n, COUNT(DISTINCT COALESCE(CAST(equipment_id AS VARCHAR), '<null>')) AS b
       FROM fact_production WHERE operator_id IS NOT NULL GROUP BY 1),
p3 AS (SELECT type_code AS a, COUNT(*) AS n,
              COUNT(DISTINCT COALESCE(CAST(max_payload_tons AS VARCHAR), '<null>')) AS b
       FROM dim_equipment WHERE type_code IS NOT NULL GROUP BY 1)
SELECT 'fact_production' AS table_name, 'equipment_id' AS column_a, 'mine_id' AS column_b, SUM(n) AS rows,
  CAST(ROUND(CAST(COALESCE(SUM(n) FILTER (WHERE b = 1), 0) * 1.0 / SUM(n) AS DECIMAL(38,8)), 4) AS DOUBLE) AS strength FROM p1
UNION ALL SELECT 'fact_production', 'operator_id', 'equipment_id', SUM(n),
  CAST(ROUND(CAST(COALESCE(SUM(n) FILTER (WHERE b = 1), 0) * 1.0 / SUM(n) AS DECIMAL(38,8)), 4) AS DOUBLE) FROM p2
UNION ALL SELECT 'dim_equipment', 'type_code', 'max_payload_tons', SUM(n),
  CAST(ROUND(CAST(COALESCE(SUM(n) FILTER (WHERE b = 1), 0) * 1.0 / SUM(n) AS DECIMAL(38,8)), 4) AS DOUBLE) FROM p3
"""
