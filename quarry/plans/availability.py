"""Machine and mine availability, efficiency and OEE components.

Every fact is reduced to one row per machine *before* it meets another
fact, so two facts never multiply each other's sums. Machine-level
aggregates are small; the join to the equipment dimension is left to
adaptive execution, which broadcasts whichever side proves small at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import dec_zero, half_up
from quarry.sources.warehouse import date_key_between, read_table


def production_by_machine(production: DataFrame) -> DataFrame:
    return production.groupBy("equipment_id").agg(
        F.sum("operating_hours").alias("op_hours_raw"),
        F.sum("tons_mined").alias("tons_raw"),
    )


def downtime_by_machine(downtime: DataFrame) -> DataFrame:
    return downtime.groupBy("equipment_id").agg(
        F.sum("duration_min").alias("down_min_raw"),
        F.sum(F.when(F.col("is_planned") == F.lit(False), F.col("duration_min"))).alias("unplanned_min_raw"),
    )


def availability(equipment: DataFrame, production: DataFrame, downtime: DataFrame) -> DataFrame:
    """Hours, downtime, tons and availability per machine of ``equipment``.

    Availability is op / (op + downtime) in percent, 0 when there were no
    operating hours. Computed in decimals as op*6000 / (op*60 + minutes).
    """
    j = (equipment.select("equipment_id")
         .join(production_by_machine(production), "equipment_id", "left")
         .join(downtime_by_machine(downtime), "equipment_id", "left"))
    op = dec_zero("op_hours_raw")
    down_min = dec_zero("down_min_raw")
    unplanned_min = dec_zero("unplanned_min_raw")
    return j.select(
        "equipment_id",
        half_up(op, 1).alias("op_hours"),
        half_up(down_min / 60, 1).alias("downtime_hours"),
        half_up(unplanned_min / 60, 1).alias("unplanned_hours"),
        dec_zero("tons_raw").alias("tons"),
        F.when(op == 0, F.lit(0.0))
        .otherwise(half_up(op * 6000 / (op * 60 + down_min), 1)).alias("availability_pct"),
    )


def equipment_availability(spark: SparkSession, root: str, start: str = "2024-01-01",
                           end: str = "2024-01-31") -> DataFrame:
    """Per active machine: operating hours, downtime, unplanned hours, tons, availability %."""
    period = date_key_between(start, end)
    equipment = read_table(spark, root, "dim_equipment", ["equipment_id", "status"]) \
        .filter(F.col("status") == "active")
    production = read_table(spark, root, "fact_production",
                            ["date_id", "equipment_id", "operating_hours", "tons_mined"]).filter(period)
    downtime = read_table(spark, root, "fact_equipment_downtime",
                          ["date_id", "equipment_id", "duration_min", "is_planned"]).filter(period)
    return availability(equipment, production, downtime)


EQUIPMENT_AVAILABILITY_SQL = """
WITH p AS (
  SELECT equipment_id, SUM(operating_hours) AS op, SUM(tons_mined) AS tons
  FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240131 GROUP BY equipment_id),
d AS (
  SELECT equipment_id, SUM(duration_min) AS dm,
         SUM(CASE WHEN is_planned = false THEN duration_min END) AS um
  FROM fact_equipment_downtime WHERE date_id BETWEEN 20240101 AND 20240131 GROUP BY equipment_id),
j AS (
  SELECT e.equipment_id, COALESCE(p.op, 0) AS op, COALESCE(p.tons, 0) AS tons,
         COALESCE(d.dm, 0) AS dm, COALESCE(d.um, 0) AS um
  FROM dim_equipment e LEFT JOIN p USING (equipment_id) LEFT JOIN d USING (equipment_id)
  WHERE e.status = 'active')
SELECT equipment_id,
       CAST(ROUND(CAST(op AS DECIMAL(38,8)), 1) AS DOUBLE) AS op_hours,
       CAST(ROUND(CAST(dm / 60.0 AS DECIMAL(38,8)), 1) AS DOUBLE) AS downtime_hours,
       CAST(ROUND(CAST(um / 60.0 AS DECIMAL(38,8)), 1) AS DOUBLE) AS unplanned_hours,
       CAST(tons AS DECIMAL(28,2)) AS tons,
       CASE WHEN op = 0 THEN 0.0
            ELSE CAST(ROUND(CAST(op * 6000.0 / (op * 60 + dm) AS DECIMAL(38,8)), 1) AS DOUBLE)
       END AS availability_pct
FROM j
"""


def mine_availability(spark: SparkSession, root: str, start: str = "2024-01-01",
                      end: str = "2024-03-31") -> DataFrame:
    """Per active mine: hours, downtime, tons and availability, crediting facts
    to the mine of their machine (facts of unknown machines are ignored).

    Facts are reduced per machine first, then rolled up to the mine through
    the equipment dimension.
    """
    period = date_key_between(start, end)
    machines = read_table(spark, root, "dim_equipment", ["equipment_id", "mine_id"])
    prod = production_by_machine(read_table(spark, root, "fact_production",
                                            ["date_id", "equipment_id", "operating_hours", "tons_mined"])
                                 .filter(period))
    down = downtime_by_machine(read_table(spark, root, "fact_equipment_downtime",
                                          ["date_id", "equipment_id", "duration_min", "is_planned"])
                               .filter(period))
    per_mine = (machines.join(prod, "equipment_id", "left").join(down, "equipment_id", "left")
                .groupBy("mine_id")
                .agg(F.sum("op_hours_raw").alias("_op"), F.sum("down_min_raw").alias("_dm"),
                     F.sum("tons_raw").alias("_t")))
    mines = read_table(spark, root, "dim_mine", ["mine_id", "mine_name", "status"]) \
        .filter(F.col("status") == "active")
    j = mines.join(per_mine, "mine_id", "left")
    op, dm = dec_zero("_op"), dec_zero("_dm")
    return j.select(
        "mine_id", "mine_name", half_up(op, 1).alias("op_hours"), half_up(dm / 60, 1).alias("downtime_hours"),
        dec_zero("_t").alias("tons"),
        half_up(F.try_divide(op * 6000, op * 60 + dm), 1).alias("availability_pct"))


MINE_AVAILABILITY_SQL = """
WITH p AS (SELECT e.mine_id, SUM(f.operating_hours) AS op, SUM(f.tons_mined) AS t
           FROM fact_production f JOIN dim_equipment e USING (equipment_id)
           WHERE f.date_id BETWEEN 20240101 AND 20240331 GROUP BY e.mine_id),
d AS (SELECT e.mine_id, SUM(f.duration_min) AS dm
      FROM fact_equipment_downtime f JOIN dim_equipment e USING (equipment_id)
      WHERE f.date_id BETWEEN 20240101 AND 20240331 GROUP BY e.mine_id),
j AS (SELECT m.mine_id, m.mine_name, COALESCE(p.op, 0) AS op, COALESCE(d.dm, 0) AS dm, COALESCE(p.t, 0) AS t
      FROM dim_mine m LEFT JOIN p USING (mine_id) LEFT JOIN d USING (mine_id) WHERE m.status = 'active')
SELECT mine_id, mine_name, CAST(ROUND(CAST(op AS DECIMAL(38,8)), 1) AS DOUBLE) AS op_hours,
  CAST(ROUND(CAST(dm / 60.0 AS DECIMAL(38,8)), 1) AS DOUBLE) AS downtime_hours,
  CAST(t AS DECIMAL(28,2)) AS tons,
  CAST(ROUND(CAST(op * 6000.0 / NULLIF(op * 60 + dm, 0) AS DECIMAL(38,8)), 1) AS DOUBLE) AS availability_pct
FROM j
"""


def oee_components(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    """Availability, performance and quality per active machine, side by side.

    Quality is the share of the machine's mine's samples with Fe >= 55 among
    samples with a known Fe. Undefined ratios are 0.
    """
    period = date_key_between(start, end)
    machines = read_table(spark, root, "dim_equipment",
                          ["equipment_id", "mine_id", "status", "max_payload_tons"]) \
        .filter(F.col("status") == "active")
    prod = production_by_machine(read_table(spark, root, "fact_production",
                                            ["date_id", "equipment_id", "operating_hours", "tons_mined"])
                                 .filter(period))
    down = downtime_by_machine(read_table(spark, root, "fact_equipment_downtime",
                                          ["date_id", "equipment_id", "duration_min", "is_planned"])
                               .filter(period))
    quality = (read_table(spark, root, "fact_ore_quality", ["date_id", "mine_id", "fe_content"]).filter(period)
               .groupBy("mine_id")
               .agg(F.count_if(F.col("fe_content") >= 55).alias("_good"), F.count("fe_content").alias("_known")))
    j = (machines.join(prod, "equipment_id", "left").join(down, "equipment_id", "left")
         .join(quality, "mine_id", "left"))
    hours, dm, tons = dec_zero("op_hours_raw"), dec_zero("down_min_raw"), dec_zero("tons_raw")
    zero = F.lit(0.0)
    return j.select(
        "equipment_id",
        F.coalesce(half_up(F.try_divide(hours * 6000, hours * 60 + dm), 1), zero).alias("availability"),
        F.coalesce(half_up(F.try_divide(tons * 100, hours * F.col("max_payload_tons")), 1), zero).alias("performance"),
        F.coalesce(half_up(F.try_divide(F.col("_good") * 100, F.col("_known")), 1), zero).alias("quality"))


OEE_COMPONENTS_SQL = """
WITH p AS (SELECT equipment_id, SUM(operating_hours) AS h, SUM(tons_mined) AS t FROM fact_production
           WHERE date_id BETWEEN 20240101 AND 20240331 GROUP BY 1),
d AS (SELECT equipment_id, SUM(duration_min) AS dm FROM fact_equipment_downtime
      WHERE date_id BETWEEN 20240101 AND 20240331 GROUP BY 1),
q AS (SELECT mine_id, COUNT(*) FILTER (WHERE fe_content >= 55) AS good, COUNT(fe_content) AS known
      FROM fact_ore_quality WHERE date_id BETWEEN 20240101 AND 20240331 GROUP BY 1),
j AS (SELECT e.equipment_id, e.max_payload_tons AS pay, COALESCE(p.h, 0) AS h, COALESCE(p.t, 0) AS t,
             COALESCE(d.dm, 0) AS dm, q.good, q.known
      FROM dim_equipment e LEFT JOIN p USING (equipment_id) LEFT JOIN d USING (equipment_id)
      LEFT JOIN q ON q.mine_id = e.mine_id WHERE e.status = 'active')
SELECT equipment_id,
  COALESCE(CAST(ROUND(CAST(h * 6000.0 / NULLIF(h * 60 + dm, 0) AS DECIMAL(38,8)), 1) AS DOUBLE), 0.0) AS availability,
  COALESCE(CAST(ROUND(CAST(t * 100.0 / NULLIF(h * pay, 0) AS DECIMAL(38,8)), 1) AS DOUBLE), 0.0) AS performance,
  COALESCE(CAST(ROUND(CAST(good * 100.0 / NULLIF(known, 0) AS DECIMAL(38,8)), 1) AS DOUBLE), 0.0) AS quality
FROM j
"""


def equipment_efficiency(spark: SparkSession, root: str, start: str = "2024-01-01",
                         end: str = "2024-03-31") -> DataFrame:
    """Per machine with production in the period: working days, operators,
    tons, hours, fuel, output rates and downtime share of operating time.

    Production and downtime are each totalled on their own before the join,
    so neither multiplies the other.
    """
    period = date_key_between(start, end)
    prod = (read_table(spark, root, "fact_production",
                       ["date_id", "equipment_id", "operator_id", "tons_mined", "operating_hours", "fuel_consumed_l"])
            .filter(period).groupBy("equipment_id")
            .agg(F.count_distinct("date_id").alias("days"), F.count_distinct("operator_id").alias("operators"),
                 F.sum("tons_mined").alias("tons"), F.sum("operating_hours").alias("hours"),
                 F.sum("fuel_consumed_l").alias("fuel")))
    down = (read_table(spark, root, "fact_equipment_downtime", ["date_id", "equipment_id", "duration_min"])
            .filter(period).groupBy("equipment_id").agg(F.sum("duration_min").alias("_dm")))
    machines = read_table(spark, root, "dim_equipment", ["equipment_id"])
    j = prod.join(machines, "equipment_id").join(down, "equipment_id", "left")
    dm = dec_zero("_dm")
    return j.select(
        "equipment_id", "days", "operators", "tons", "hours", "fuel",
        half_up(F.try_divide(F.col("tons"), F.col("hours")), 2).alias("tons_per_hour"),
        half_up(F.col("tons") / F.greatest(F.col("fuel"), F.lit(0.1).cast("decimal(28,2)")), 2).alias("tons_per_litre"),
        dm.alias("downtime_min"),
        half_up(F.try_divide(dm * 100, F.col("hours") * 60), 2).alias("downtime_pct"))


EQUIPMENT_EFFICIENCY_SQL = """
WITH p AS (SELECT equipment_id, COUNT(DISTINCT date_id) AS days, COUNT(DISTINCT operator_id) AS operators,
                  SUM(tons_mined) AS tons, SUM(operating_hours) AS hours, SUM(fuel_consumed_l) AS fuel
           FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240331 GROUP BY 1),
d AS (SELECT equipment_id, SUM(duration_min) AS dm FROM fact_equipment_downtime
      WHERE date_id BETWEEN 20240101 AND 20240331 GROUP BY 1)
SELECT p.equipment_id, days, operators, tons, hours, fuel,
  CAST(ROUND(CAST(tons / NULLIF(hours, 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS tons_per_hour,
  CAST(ROUND(CAST(tons / GREATEST(fuel, 0.1) AS DECIMAL(38,8)), 2) AS DOUBLE) AS tons_per_litre,
  CAST(COALESCE(dm, 0) AS DECIMAL(28,2)) AS downtime_min,
  CAST(ROUND(CAST(COALESCE(dm, 0) * 100.0 / NULLIF(hours * 60, 0) AS DECIMAL(38,8)), 2) AS DOUBLE) AS downtime_pct
FROM p JOIN dim_equipment e ON e.equipment_id = p.equipment_id LEFT JOIN d ON d.equipment_id = p.equipment_id
"""


def leader_downtime(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    """For machines whose period output beats the mean machine output: per
    mine, how many, and their mean unplanned stop length (stops of any date)."""
    totals = (read_table(spark, root, "fact_production", ["date_id", "equipment_id", "tons_mined"])
              .filter(date_key_between(start, end))
              .groupBy("equipment_id").agg(F.sum("tons_mined").alias("_t")))
    stats = totals.agg(F.sum("_t").alias("_s"), F.count(F.lit(1)).alias("_n"))
    leaders = (totals.crossJoin(F.broadcast(stats)).filter(F.col("_t") * F.col("_n") > F.col("_s"))
               .join(read_table(spark, root, "dim_equipment", ["equipment_id", "mine_id"]), "equipment_id")
               .select("equipment_id", "mine_id"))
    stops = (read_table(spark, root, "fact_equipment_downtime", ["equipment_id", "duration_min", "is_planned"])
             .filter(F.col("is_planned") == F.lit(False))
             .groupBy("equipment_id").agg(F.sum("duration_min").alias("_dm"), F.count("duration_min").alias("_dn")))
    per_mine = (leaders.join(stops, "equipment_id", "left").groupBy("mine_id")
                .agg(F.count(F.lit(1)).alias("leaders"), F.sum("_dm").alias("_dm"), F.sum("_dn").alias("_dn")))
    mean = F.try_divide(F.col("_dm"), F.col("_dn"))
    return per_mine.select("mine_id", "leaders", half_up(mean, 1).alias("avg_unplanned_min"),
                           half_up(mean / 60, 1).alias("avg_unplanned_hours"))


LEADER_DOWNTIME_SQL = """
WITH t AS (SELECT equipment_id, SUM(tons_mined) AS t FROM fact_production
           WHERE date_id BETWEEN 20240101 AND 20240331 GROUP BY 1),
l AS (SELECT t.equipment_id, e.mine_id FROM t JOIN dim_equipment e USING (equipment_id)
      WHERE t.t > (SELECT AVG(t) FROM t)),
s AS (SELECT l.mine_id, l.equipment_id, d.duration_min FROM l
      LEFT JOIN fact_equipment_downtime d ON d.equipment_id = l.equipment_id AND d.is_planned = false)
SELECT mine_id, COUNT(DISTINCT equipment_id) AS leaders,
  CAST(ROUND(CAST(AVG(duration_min) AS DECIMAL(38,8)), 1) AS DOUBLE) AS avg_unplanned_min,
  CAST(ROUND(CAST(AVG(duration_min) / 60.0 AS DECIMAL(38,8)), 1) AS DOUBLE) AS avg_unplanned_hours
FROM s GROUP BY mine_id
"""
