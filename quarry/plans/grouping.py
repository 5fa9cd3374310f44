"""Subtotals, cubes, grouping sets, dense grids and operator rankings.

Production is first reduced to one row per machine (and mine or shift), so
the join to the equipment dimension and the grouping-set expansion run over
that much smaller aggregate instead of raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import key_to_date
from quarry.functions.numeric import dec_zero, half_up
from quarry.operators import sets, store, windows
from quarry.plans.common import dim, production
from quarry.session import fresh_dir
from quarry.sources.warehouse import as_date

Q1_2024 = ("2024-01-01", "2024-03-31")


def tons_rollup(spark: SparkSession, root: str, start: str = Q1_2024[0], end: str = Q1_2024[1]) -> DataFrame:
    """Tons and distinct machines by mine and shift, with mine subtotals and a
    grand total that exists even when the period is empty."""
    rows = production(spark, root, ["mine_id", "shift_id", "equipment_id", "tons_mined"], start, end)
    totals = rows.groupBy("mine_id", "shift_id", "equipment_id").agg(F.sum("tons_mined").alias("_tons"))
    r = (totals.rollup("mine_id", "shift_id")
         .agg(F.sum("_tons").cast("decimal(28,2)").alias("tons"), F.count_distinct("equipment_id").alias("machines"),
              F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "mine total").otherwise("grand total")
    labelled = r.select("mine_id", "shift_id", level.alias("level"), "tons", "machines")
    grand = (spark.range(1).select(F.lit("grand total").alias("level"))
             .join(labelled.filter(F.col("level") == "grand total"), "level", "left")
             .select("mine_id", "shift_id", "level", dec_zero("tons").alias("tons"),
                     F.coalesce("machines", F.lit(0).cast("bigint")).alias("machines")))
    return labelled.filter(F.col("level") != "grand total").unionByName(grand)


TONS_ROLLUP_SQL = """
SELECT mine_id, shift_id,
  CASE GROUPING(mine_id, shift_id) WHEN 0 THEN 'detail' WHEN 1 THEN 'mine total' ELSE 'grand total' END AS level,
  CAST(COALESCE(SUM(tons_mined), 0) AS DECIMAL(28,2)) AS tons, COUNT(DISTINCT equipment_id) AS machines
FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240331
GROUP BY ROLLUP (mine_id, shift_id)
"""


def _machine_totals(spark, root, keys, start, end, measures=("tons_mined",)) -> DataFrame:
    """Production per (keys, machine) joined to the machine's type; unknown
    machines are dropped."""
    sums = (production(spark, root, keys + ["equipment_id", *measures], start, end)
            .groupBy(*keys, "equipment_id").agg(*[F.sum(m).alias(m) for m in measures]))
    return sums.join(dim(spark, root, "equipment", ["equipment_id", "type_code"]), "equipment_id")


def tons_cube(spark: SparkSession, root: str, start: str = Q1_2024[0], end: str = Q1_2024[1]) -> DataFrame:
    """Tons and tons per distinct machine for every combination of mine and
    machine type, with the grouping bitmask (1 = type rolled up, 2 = mine)."""
    base = _machine_totals(spark, root, ["mine_id"], start, end)
    c = (base.cube("mine_id", "type_code")
         .agg(F.grouping_id().cast("int").alias("grouping_level"), F.sum("tons_mined").alias("tons"),
              F.count_distinct("equipment_id").alias("machines")))
    return c.select("mine_id", "type_code", "grouping_level", F.col("tons").cast("decimal(28,2)").alias("tons"),
                    "machines",
                    half_up(F.try_divide(F.col("tons"), F.col("machines")), 2).alias("tons_per_machine"))


TONS_CUBE_SQL = """
SELECT p.mine_id, e.type_code, CAST(GROUPING(p.mine_id, e.type_code) AS INTEGER) AS grouping_level,
  SUM(p.tons_mined) AS tons, COUNT(DISTINCT p.equipment_id) AS machines,
  CAST(ROUND(CAST(SUM(p.tons_mined) / COUNT(DISTINCT p.equipment_id) AS DECIMAL(38,8)), 2) AS DOUBLE)
    AS tons_per_machine
FROM fact_production p JOIN dim_equipment e USING (equipment_id)
WHERE p.date_id BETWEEN 20240101 AND 20240331
GROUP BY CUBE (p.mine_id, e.type_code)
"""


def tons_slices(spark: SparkSession, root: str, start: str = Q1_2024[0], end: str = Q1_2024[1]) -> DataFrame:
    """Tons, trips and tons per trip by mine, by shift, by type and overall, as
    (dimension, value) rows, from one scan with grouping sets."""
    base = _machine_totals(spark, root, ["mine_id", "shift_id"], start, end, ("tons_mined", "trips_count"))
    g = (base.groupingSets([["mine_id"], ["shift_id"], ["type_code"], []], "mine_id", "shift_id", "type_code")
         .agg(F.grouping_id().alias("_g"), F.sum("tons_mined").alias("tons"),
              F.sum("trips_count").cast("bigint").alias("trips")))
    dimension = (F.when(F.col("_g") == 3, "mine").when(F.col("_g") == 5, "shift")
                 .when(F.col("_g") == 6, "type").otherwise("total"))
    value = (F.when(F.col("_g") == 3, F.col("mine_id").cast("string"))
             .when(F.col("_g") == 5, F.col("shift_id").cast("string"))
             .when(F.col("_g") == 6, F.col("type_code")))
    return g.select(dimension.alias("dimension"), value.alias("value"),
                    F.col("tons").cast("decimal(28,2)").alias("tons"), "trips",
                    half_up(F.try_divide(F.col("tons"), F.col("trips")), 2).alias("tons_per_trip"))


TONS_SLICES_SQL = """
WITH b AS (SELECT p.mine_id, p.shift_id, e.type_code, p.tons_mined, p.trips_count
           FROM fact_production p JOIN dim_equipment e USING (equipment_id)
           WHERE p.date_id BETWEEN 20240101 AND 20240331)
SELECT CASE GROUPING(mine_id, shift_id, type_code) WHEN 3 THEN 'mine' WHEN 5 THEN 'shift' WHEN 6 THEN 'type'
            ELSE 'total' END AS dimension,
  CASE GROUPING(mine_id, shift_id, type_code) WHEN 3 THEN CAST(mine_id AS VARCHAR)
       WHEN 5 THEN CAST(shift_id AS VARCHAR) WHEN 6 THEN type_code END AS value,
  SUM(tons_mined) AS tons, CAST(SUM(trips_count) AS BIGINT) AS trips,
  CAST(ROUND(CAST(SUM(tons_mined) / NULLIF(SUM(trips_count), 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS tons_per_trip
FROM b GROUP BY GROUPING SETS ((mine_id), (shift_id), (type_code), ())
"""


def shift_grid(spark: SparkSession, root: str, start: str = "2024-03-01", end: str = "2024-03-07",
               shifts: tuple[int, ...] = (1, 2, 3), report_path: str | None = None,
               created_at: dt.datetime | None = None) -> DataFrame:
    """Every date x shift x mine of the period with tons, machines used and
    hour utilisation (hours / (machines x 8)), zero-filled, appended to a
    stored report with its creation time.

    The grid is generated from the mine list by exploding the bounded period
    and shift list; the facts are aggregated once and left-joined to it.
    """
    s, e = as_date(start), as_date(end)
    grid = (dim(spark, root, "mine", ["mine_id"])
            .select("mine_id", F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("day"))
            .select("day", F.explode(F.array(*[F.lit(x) for x in shifts])).alias("shift_id"), "mine_id"))
    agg = (production(spark, root, ["shift_id", "mine_id", "equipment_id", "tons_mined", "operating_hours"],
                      start, end)
           .groupBy(key_to_date("date_id").alias("day"), "shift_id", "mine_id")
           .agg(F.sum("tons_mined").alias("_t"), F.count_distinct("equipment_id").alias("_m"),
                F.sum("operating_hours").alias("_h")))
    j = grid.join(agg, ["day", "shift_id", "mine_id"], "left")
    machines = F.coalesce(F.col("_m"), F.lit(0).cast("bigint"))
    out = j.select("day", "shift_id", "mine_id", dec_zero("_t").alias("tons"), machines.alias("machines"),
                   F.when(machines == 0, F.lit(0.0))
                   .otherwise(half_up(F.try_divide(F.col("_h") * 100, machines * 8), 1)).alias("efficiency"))
    path = report_path or fresh_dir(spark, "report_shift_summary")
    stamp = created_at or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    store.append(out.withColumn("created_at", F.lit(stamp).cast("timestamp_ntz")), path)
    return store.read(spark, path).filter(F.col("created_at") == F.lit(stamp).cast("timestamp_ntz")).drop("created_at")


SHIFT_GRID_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-03-01', DATE '2024-03-08', INTERVAL 1 DAY) t(d)),
grid AS (SELECT days.day, s.shift_id, m.mine_id FROM days, (VALUES (1), (2), (3)) s(shift_id), dim_mine m),
a AS (SELECT date_id, shift_id, mine_id, SUM(tons_mined) AS t, COUNT(DISTINCT equipment_id) AS m,
             SUM(operating_hours) AS h
      FROM fact_production WHERE date_id BETWEEN 20240301 AND 20240307 GROUP BY 1, 2, 3)
SELECT g.day, g.shift_id, g.mine_id, CAST(COALESCE(a.t, 0) AS DECIMAL(28,2)) AS tons,
  COALESCE(a.m, 0) AS machines,
  CASE WHEN COALESCE(a.m, 0) = 0 THEN 0.0
       ELSE CAST(ROUND(CAST(a.h * 100.0 / (a.m * 8) AS DECIMAL(38,8)), 1) AS DOUBLE) END AS efficiency
FROM grid g LEFT JOIN a ON a.date_id = CAST(strftime(g.day, '%Y%m%d') AS INTEGER)
  AND a.shift_id = g.shift_id AND a.mine_id = g.mine_id
"""


def operator_leaderboard(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Operators ranked by tons within machine type: rank, dense rank and
    quartile; ranks up to ``top`` with all ties."""
    per_machine = (production(spark, root, ["equipment_id", "operator_id", "tons_mined"])
                   .filter(F.col("operator_id").isNotNull())
                   .groupBy("equipment_id", "operator_id").agg(F.sum("tons_mined").alias("t")))
    totals = (per_machine.join(dim(spark, root, "equipment", ["equipment_id", "type_code"]), "equipment_id")
              .groupBy("type_code", "operator_id").agg(F.sum("t").cast("decimal(28,2)").alias("tons")))
    ranked = windows.leaderboard(totals, "type_code", "tons", "operator_id", 4, top)
    return ranked.select("type_code", "operator_id", "tons", "rnk", "dense_rnk",
                                                    "quartile")


OPERATOR_LEADERBOARD_SQL = """
WITH t AS (SELECT e.type_code, p.operator_id, SUM(p.tons_mined) AS tons
           FROM fact_production p JOIN dim_equipment e USING (equipment_id)
           WHERE p.operator_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY type_code ORDER BY tons DESC) AS rnk,
             DENSE_RANK() OVER (PARTITION BY type_code ORDER BY tons DESC) AS dense_rnk,
             NTILE(4) OVER (PARTITION BY type_code ORDER BY tons DESC, operator_id) AS quartile FROM t)
SELECT type_code, operator_id, tons, CAST(rnk AS INTEGER) AS rnk, CAST(dense_rnk AS INTEGER) AS dense_rnk,
       CAST(quartile AS INTEGER) AS quartile
FROM r WHERE rnk <= 5
"""


def operator_venn(spark: SparkSession, root: str) -> DataFrame:
    """Operators who ran both trucks and loaders, only trucks, only loaders,
    as counts and shares of all distinct operators."""
    pairs = (production(spark, root, ["operator_id", "equipment_id"])
             .filter(F.col("operator_id").isNotNull()).distinct()
             .join(dim(spark, root, "equipment", ["equipment_id", "type_code"]), "equipment_id"))
    return sets.venn(pairs, "operator_id", F.col("type_code") == "TRUCK", F.col("type_code") == "LHD",
                     ("both", "only_trucks", "only_loaders"))


OPERATOR_VENN_SQL = """
WITH o AS (SELECT p.operator_id, BOOL_OR(e.type_code = 'TRUCK') AS a, BOOL_OR(e.type_code = 'LHD') AS b
           FROM fact_production p JOIN dim_equipment e USING (equipment_id)
           WHERE p.operator_id IS NOT NULL GROUP BY 1),
c AS (SELECT COUNT(*) FILTER (WHERE a AND b) AS c0, COUNT(*) FILTER (WHERE a AND NOT b) AS c1,
             COUNT(*) FILTER (WHERE b AND NOT a) AS c2, COUNT(*) AS n FROM o)
SELECT g, cnt AS operators,
       COALESCE(CAST(ROUND(CAST(cnt * 100.0 / NULLIF(n, 0) AS DECIMAL(38,8)), 1) AS DOUBLE), 0.0) AS pct
FROM (SELECT 'both' AS g, c0 AS cnt, n FROM c UNION ALL SELECT 'only_trucks', c1, n FROM c
      UNION ALL SELECT 'only_loaders', c2, n FROM c)
"""
