"""Lookups across facts: event logs, set operations, existence tests and
comparisons with a whole set.

Every job reduces each side to its keys before combining them, so set
operations and semi/anti joins shuffle keys, not rows; a one-row aggregate
(the set's count and maximum) is the only side hinted for broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import calendar, is_weekend, key_to_date, weekday_sunday0
from quarry.operators import joins, sets
from quarry.plans.common import dim, downtime, production, telemetry
from quarry.sources.warehouse import as_date

JAN_2024 = ("2024-01-01", "2024-01-31")
Q1_2024 = ("2024-01-01", "2024-03-31")


def event_log(spark: SparkSession, root: str, start: str = JAN_2024[0], end: str = JAN_2024[1]) -> DataFrame:
    """One tagged event log of a period: production shifts in tons and stops
    in minutes, per machine and day (UNION ALL keeps every event)."""
    made = production(spark, root, ["equipment_id", "tons_mined"], start, end).select(
        F.lit("production").alias("event_type"), "equipment_id", "date_id",
        F.col("tons_mined").cast("decimal(18,2)").alias("value"), F.lit("t").alias("unit"))
    stops = downtime(spark, root, ["equipment_id", "duration_min"], start, end).select(
        F.lit("downtime").alias("event_type"), "equipment_id", "date_id",
        F.col("duration_min").cast("decimal(18,2)").alias("value"), F.lit("min").alias("unit"))
    return sets.union_all([made, stops])


EVENT_LOG_SQL = """
SELECT 'production' AS event_type, equipment_id, date_id, tons_mined AS value, 't' AS unit
FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240131
UNION ALL
SELECT 'downtime', equipment_id, date_id, duration_min, 'min'
FROM fact_equipment_downtime WHERE date_id BETWEEN 20240101 AND 20240131
"""


def active_mines(spark: SparkSession, root: str, start: str = JAN_2024[0], end: str = JAN_2024[1]) -> DataFrame:
    """Mines with production or stops in a period (UNION, duplicates removed);
    a stop counts for its machine's mine."""
    made = production(spark, root, ["mine_id"], start, end).select("mine_id")
    machines = dim(spark, root, "equipment", ["equipment_id", "mine_id"])
    stopped = downtime(spark, root, ["equipment_id"], start, end).join(machines, "equipment_id").select("mine_id")
    return sets.union_distinct(made, stopped)


ACTIVE_MINES_SQL = """
SELECT mine_id FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240131
UNION
SELECT e.mine_id FROM fact_equipment_downtime d JOIN dim_equipment e ON d.equipment_id = e.equipment_id
WHERE d.date_id BETWEEN 20240101 AND 20240131
"""


def _operators_of_type(spark: SparkSession, root: str, type_code: str, start: str, end: str) -> DataFrame:
    machines = dim(spark, root, "equipment", ["equipment_id", "type_code"]).filter(F.col("type_code") == type_code)
    return (production(spark, root, ["equipment_id", "operator_id"], start, end)
            .filter(F.col("operator_id").isNotNull()).join(machines, "equipment_id", "left_semi")
            .select("operator_id"))


def truck_and_loader_operators(spark: SparkSession, root: str, start: str = Q1_2024[0],
                               end: str = Q1_2024[1]) -> DataFrame:
    """Operators who ran both a truck and a loader in a period (INTERSECT)."""
    return sets.intersect(_operators_of_type(spark, root, "TRUCK", start, end),
                          _operators_of_type(spark, root, "LHD", start, end))


TRUCK_AND_LOADER_OPERATORS_SQL = """
SELECT p.operator_id FROM fact_production p JOIN dim_equipment e ON p.equipment_id = e.equipment_id
WHERE e.type_code = 'TRUCK' AND p.operator_id IS NOT NULL AND p.date_id BETWEEN 20240101 AND 20240331
INTERSECT
SELECT p.operator_id FROM fact_production p JOIN dim_equipment e ON p.equipment_id = e.equipment_id
WHERE e.type_code = 'LHD' AND p.operator_id IS NOT NULL AND p.date_id BETWEEN 20240101 AND 20240331
"""


def machines_with_alarms(spark: SparkSession, root: str, start: str = JAN_2024[0],
                         end: str = JAN_2024[1]) -> DataFrame:
    """Machines with alarm readings in a period and how many (EXISTS with a
    correlated count, as one grouped count joined to the dimension)."""
    machines = dim(spark, root, "equipment", ["equipment_id", "equipment_name"])
    readings = telemetry(spark, root, ["equipment_id", "is_alarm"], start, end)
    return joins.with_match_count(machines, readings, "equipment_id", F.col("is_alarm"), "alarms")


MACHINES_WITH_ALARMS_SQL = """
SELECT e.equipment_id, e.equipment_name, COUNT(*) AS alarms
FROM dim_equipment e JOIN fact_equipment_telemetry t ON t.equipment_id = e.equipment_id
WHERE t.is_alarm AND t.date_id BETWEEN 20240101 AND 20240131
GROUP BY e.equipment_id, e.equipment_name
"""


def above_every_truck(spark: SparkSession, root: str, start: str = JAN_2024[0], end: str = JAN_2024[1]) -> DataFrame:
    """Production rows of non-truck machines whose tons exceed every truck
    row of the period (``> ALL``): an empty truck set passes every row, a
    NULL in it passes none."""
    types = dim(spark, root, "equipment", ["equipment_id", "type_code"])
    rows = production(spark, root, ["production_id", "equipment_id", "tons_mined"], start, end).join(
        types, "equipment_id")
    trucks = rows.filter(F.col("type_code") == "TRUCK")
    others = rows.filter(F.col("type_code") != "TRUCK").select("production_id", "equipment_id", "tons_mined")
    return joins.greater_than_all(others, "tons_mined", trucks, "tons_mined")


ABOVE_EVERY_TRUCK_SQL = """
WITH r AS (SELECT p.production_id, p.equipment_id, p.tons_mined, e.type_code FROM fact_production p
           JOIN dim_equipment e ON p.equipment_id = e.equipment_id WHERE p.date_id BETWEEN 20240101 AND 20240131)
SELECT production_id, equipment_id, tons_mined FROM r
WHERE type_code <> 'TRUCK'
  AND ((SELECT COUNT(*) FROM r WHERE type_code = 'TRUCK') = 0
       OR ((SELECT COUNT(*) FROM r WHERE type_code = 'TRUCK') = (SELECT COUNT(tons_mined) FROM r WHERE type_code = 'TRUCK')
           AND tons_mined > (SELECT MAX(tons_mined) FROM r WHERE type_code = 'TRUCK')))
"""


def sensors_on_producing_machines(spark: SparkSession, root: str, start: str = JAN_2024[0],
                                  end: str = JAN_2024[1]) -> DataFrame:
    """Sensors whose machine produced in a period (IN subquery as a semi join)."""
    sensors = dim(spark, root, "sensor", ["sensor_id", "sensor_code", "sensor_type", "equipment_id"])
    return joins.semi(sensors, production(spark, root, ["equipment_id"], start, end), "equipment_id").select(
        "sensor_id", "sensor_code", "sensor_type", "equipment_id")


SENSORS_ON_PRODUCING_MACHINES_SQL = """
SELECT sensor_id, sensor_code, sensor_type, equipment_id FROM dim_sensor
WHERE equipment_id IN (SELECT equipment_id FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240131)
"""


def machine_missing_days(spark: SparkSession, root: str, equipment_id: int = 1, start: str = Q1_2024[0],
                         end: str = Q1_2024[1]) -> DataFrame:
    """Calendar days of a period on which one machine has no production row
    (NOT EXISTS), with the weekday (Sunday 0) and a weekend flag."""
    days = calendar(spark, as_date(start), as_date(end), "day")
    worked = (production(spark, root, ["equipment_id"], start, end)
              .filter(F.col("equipment_id") == equipment_id).select(key_to_date("date_id").alias("day")))
    return joins.anti(days, worked, "day").select(
        "day", weekday_sunday0("day").alias("weekday"), is_weekend("day").alias("is_weekend"))


MACHINE_MISSING_DAYS_SQL = """
SELECT CAST(d AS DATE) AS day, CAST(dayofweek(d) AS INTEGER) AS weekday, dayofweek(d) IN (0, 6) AS is_weekend
FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
WHERE NOT EXISTS (SELECT 1 FROM fact_production p WHERE p.equipment_id = 1
                  AND p.date_id = CAST(strftime(d, '%Y%m%d') AS INTEGER))
"""


def duplicate_production_rows(spark: SparkSession, root: str) -> DataFrame:
    """Production rows whose (date, machine, shift) group holds more than one
    row, each with the group's size and the id kept when deduplicating (the
    lowest). Groups are found with a grouped count joined back, so no pair
    of rows is ever formed."""
    key = ["date_id", "equipment_id", "shift_id"]
    rows = production(spark, root, ["production_id", *key])
    groups = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("group_rows"), F.min("production_id").alias("kept_id"))
              .filter(F.col("group_rows") > 1))
    return rows.join(groups, key).select("production_id", *key, "group_rows", "kept_id")


DUPLICATE_PRODUCTION_ROWS_SQL = """
WITH g AS (SELECT date_id, equipment_id, shift_id, COUNT(*) AS group_rows, MIN(production_id) AS kept_id
           FROM fact_production GROUP BY date_id, equipment_id, shift_id HAVING COUNT(*) > 1)
SELECT p.production_id, p.date_id, p.equipment_id, p.shift_id, g.group_rows, g.kept_id
FROM fact_production p JOIN g USING (date_id, equipment_id, shift_id)
"""


def catalogue_search(spark: SparkSession, root: str, word: str = "ПДМ", maker: str = "s", mark: str = '"',
                     last_serial: int = 10) -> DataFrame:
    """Machines, operators and mines found by part of a name, the start of a
    maker's name in either case, or a haulage machine's inventory code with a
    serial up to ``last_serial``. The searched words are taken literally.
    One row per search and match."""
    machines = dim(spark, root, "equipment", ["equipment_id", "equipment_name", "manufacturer", "inventory_number"])
    operators = dim(spark, root, "operator", ["operator_id", "position"])
    mines = dim(spark, root, "mine", ["mine_id", "mine_name"])
    serials = "|".join(f"{n:03d}" for n in range(1, last_serial + 1))
    code = F.col("inventory_number").rlike(rf"INV-(CRT|LHD|SKP|TRK)-({serials})\z")
    found = [("machine", machines, "equipment_id", "equipment_name", F.col("equipment_name").contains(word)),
             ("operator", operators, "operator_id", "position", F.col("position").contains(word)),
             ("maker", machines, "equipment_id", "manufacturer",
              F.lower("manufacturer").startswith(F.lower(F.lit(maker)))),
             ("mine", mines, "mine_id", "mine_name", F.col("mine_name").contains(mark)),
             ("code", machines, "equipment_id", "inventory_number", code)]
    return sets.union_all([table.filter(match).select(F.lit(search).alias("search"), F.col(key).alias("id"),
                                                      F.col(name).alias("found"))
                           for search, table, key, name, match in found])


CATALOGUE_SEARCH_SQL = r"""
SELECT 'machine' AS search, equipment_id AS id, equipment_name AS found FROM dim_equipment
WHERE equipment_name LIKE '%ПДМ%'
UNION ALL SELECT 'operator', operator_id, position FROM dim_operator WHERE position LIKE '%ПДМ%'
UNION ALL SELECT 'maker', equipment_id, manufacturer FROM dim_equipment WHERE manufacturer ILIKE 's%'
UNION ALL SELECT 'mine', mine_id, mine_name FROM dim_mine WHERE mine_name LIKE '%"%'
UNION ALL SELECT 'code', equipment_id, inventory_number FROM dim_equipment
WHERE regexp_matches(inventory_number, 'INV-(CRT|LHD|SKP|TRK)-(00[1-9]|010)$')
"""
