"""The status of machines over time, kept from lists of changes that may arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import key_to_date
from quarry.operators import store
from quarry.plans.common import dim, production
from quarry.session import fresh_dir
from quarry.sources.warehouse import read_table

CHANGE = ["inventory_number", "changed_at", "change_id", "new_status"]


def add_changes(spark: SparkSession, staged: DataFrame, path: str) -> DataFrame:
    """Add staged status changes to the stored ones and return all that count.

    Of changes of one machine at one time the highest change_id counts,
    whichever list it came with. Nothing is written if the list holds no news.
    """
    new = staged.select(*CHANGE).dropna(subset=["inventory_number", "changed_at", "new_status"])
    known = store.current(spark, path, new.limit(0))
    latest = F.max(F.struct("change_id", "new_status")).alias("latest")
    state = known.unionByName(new).groupBy("inventory_number", "changed_at").agg(latest).select(
        "inventory_number", "changed_at", "latest.*").select(*CHANGE)
    if store.latest_version(spark, path) and state.join(known, CHANGE, "left_anti").isEmpty():
        return known
    return store.read(spark, store.write_next_version(spark, state, path))


def status_periods(machines: DataFrame, changes: DataFrame) -> DataFrame:
    """Periods without gaps or overlaps: equipment_id, valid_from, valid_to and status.

    A machine has its own status until its first change. A change to the
    status that it has already starts no period.
    """
    changed = machines.select("equipment_id", "inventory_number").join(changes, "inventory_number").select(
        "equipment_id", F.col("changed_at").alias("valid_from"), F.col("new_status").alias("status"))
    start = machines.select("equipment_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "status")
    in_order = Window.partitionBy("equipment_id").orderBy("valid_from")
    starts = (F.row_number().over(in_order) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(in_order))
    return (start.unionByName(changed).withColumn("starts", starts).filter("starts")
            .select("equipment_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "status"))


def tons_by_period(periods: DataFrame, shifts: DataFrame) -> DataFrame:
    """``periods`` with the rows and tons of the shifts that start within them.

    ``shifts`` has equipment_id, at, production_rows and tons. Each shift takes
    the start of the latest period before it in one pass over a machine's
    shifts and periods, so no shift is compared with all periods.
    """
    first = F.lit("0001-01-01").cast("timestamp_ntz")
    marks = periods.select("equipment_id", F.coalesce("valid_from", first).alias("at"), F.lit(0).alias("kind"))
    rows = marks.unionByName(shifts.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    before = Window.partitionBy("equipment_id").orderBy("at", "kind")
    period = F.last(F.when(F.col("kind") == 0, F.col("at")), ignorenulls=True).over(before)
    mined = rows.withColumn("period", period).filter("kind = 1").groupBy("equipment_id", "period").agg(
        F.sum("production_rows").alias("production_rows"), F.sum("tons").alias("tons"))
    return (periods.withColumn("period", F.coalesce("valid_from", first)).join(mined, ["equipment_id", "period"], "left")
            .select("equipment_id", "valid_from", "valid_to", "status", F.coalesce("production_rows", F.lit(0)).alias("production_rows"),
                    F.coalesce("tons", F.lit(0)).cast("decimal(28,2)").alias("tons")))


def machine_status_history(spark: SparkSession, root: str, staged: DataFrame | None = None,
                           store_path: str | None = None) -> DataFrame:
    """Every machine's statuses over time, with what it mined in each.

    ``staged`` is a list of changes (change_id, inventory_number, new_status,
    changed_at), by default the staging table's. All lists given for one
    ``store_path`` count together, in any order: a late change splits the
    period it falls into, and a list given again changes nothing. The periods
    are stored as well.
    """
    base = store_path or fresh_dir(spark, "machine_status_history")
    if staged is None:
        staged = read_table(spark, root, "staging_equipment_status", CHANGE)
    changes = add_changes(spark, staged, f"{base}/machine_status_changes")
    machines = dim(spark, root, "equipment", ["equipment_id", "inventory_number", "status"])
    periods = store.read(spark, store.write_next_version(spark, status_periods(machines, changes), f"{base}/machine_status_periods"))
    mined = production(spark, root, ["equipment_id", "date_id", "shift_id", "tons_mined"]).groupBy(
        "equipment_id", "date_id", "shift_id").agg(F.count("*").alias("production_rows"), F.sum("tons_mined").alias("tons"))
    at = key_to_date("date_id").cast("timestamp_ntz") + F.make_dt_interval(hours=(F.col("shift_id") - 1) * 8)
    return tons_by_period(periods, mined.select("equipment_id", at.alias("at"), "production_rows", "tons")
                          .join(periods.select("equipment_id").distinct(), "equipment_id", "left_semi"))


MACHINE_STATUS_HISTORY_SQL = """
WITH c AS (SELECT e.equipment_id, s.changed_at AS since, arg_max(s.new_status, s.change_id) AS status
           FROM staging_equipment_status s JOIN dim_equipment e ON e.inventory_number = s.inventory_number
           WHERE s.changed_at IS NOT NULL AND s.new_status IS NOT NULL GROUP BY 1, 2),
a AS (SELECT equipment_id, CAST(NULL AS TIMESTAMP) AS since, status FROM dim_equipment UNION ALL SELECT * FROM c),
k AS (SELECT *, LAG(status) OVER w AS held, ROW_NUMBER() OVER w AS n FROM a
      WINDOW w AS (PARTITION BY equipment_id ORDER BY since NULLS FIRST)),
p AS (SELECT equipment_id, since AS valid_from, LEAD(since) OVER (PARTITION BY equipment_id ORDER BY since NULLS FIRST) AS valid_to, status
      FROM k WHERE n = 1 OR status IS DISTINCT FROM held),
f AS (SELECT *, make_timestamp(date_id // 10000, date_id // 100 % 100, date_id % 100, (shift_id - 1) * 8, 0, 0) AS began
      FROM fact_production)
SELECT p.equipment_id, p.valid_from, p.valid_to, p.status, COUNT(f.production_id) AS production_rows,
       COALESCE(SUM(f.tons_mined), 0) AS tons
FROM p LEFT JOIN f ON f.equipment_id = p.equipment_id AND (p.valid_from IS NULL OR f.began >= p.valid_from)
                  AND (p.valid_to IS NULL OR f.began < p.valid_to)
GROUP BY ALL
"""
