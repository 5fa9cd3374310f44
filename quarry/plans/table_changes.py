"""Changes to stored tables: dimension merges and upserts, status updates
with a change log, optimistic versioned updates, keyed increments,
all-or-nothing balance transfers and constrained inserts.

Each job takes the change set as a DataFrame (a code list, staged status
changes, requests, moves or candidate rows) together with the warehouse
root, computes the next state of the table with joins and projections, and
writes it to a run folder. Parquet files are never changed in place: the
next state is a new version of the table, and the job returns it (or the
change log). A job that is given a folder with stored versions goes on from
the latest one, so several change sets build on each other and a repeated one
changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import whole_years
from quarry.operators import changes, quality, store
from quarry.plans.common import dim, production
from quarry.session import fresh_dir
from quarry.sources.warehouse import as_key, read_table

REASON_COLUMNS = ["reason_id", "reason_code", "reason_name", "category"]
OPERATOR_COLUMNS = ["operator_id", "tab_number", "last_name", "first_name", "middle_name", "position",
                    "qualification", "hire_date", "mine_id"]
DOWNTIME_COLUMNS = ["downtime_id", "date_id", "shift_id", "equipment_id", "reason_id", "operator_id", "start_time",
                    "end_time", "duration_min", "is_planned", "comment"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


def _write_state(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    store.write_next_version(spark, df, path)
    return store.read_latest(spark, path, df.schema)


def merge_reason_codes(spark: SparkSession, root: str, source: DataFrame, store_path: str | None = None) -> DataFrame:
    """MERGE a reason code list (reason_code, reason_name, category) into the
    reason dimension on the exact code.

    Matching reasons take the source name and category, new codes are
    inserted with ids max+1, max+2, ... in code order, and reasons missing
    from the list stay unchanged. A code listed twice fails the job.
    Returns the full new dimension.
    """
    base = store_path or fresh_dir(spark, "merge_downtime_reasons")
    target = store.current(spark, f"{base}/dim_downtime_reason", dim(spark, root, "downtime_reason", REASON_COLUMNS))
    state = changes.merge_dimension(target, source, "reason_code", ["reason_name", "category"], "reason_id")
    return _write_state(spark, state, f"{base}/dim_downtime_reason")


def upsert_operator_rows(spark: SparkSession, root: str, source: DataFrame, store_path: str | None = None) -> DataFrame:
    """Upsert operators on their personnel number (``tab_number``).

    An existing number keeps its id and every column except position and
    qualification, which come from the source even when NULL. A new number
    is inserted with the next free id and the source's columns. Returns the
    full new dimension.
    """
    base = store_path or fresh_dir(spark, "upsert_operators")
    target = store.current(spark, f"{base}/dim_operator", dim(spark, root, "operator", OPERATOR_COLUMNS))
    state = changes.upsert(target, source, "tab_number", ["position", "qualification"], "operator_id")
    return _write_state(spark, state, f"{base}/dim_operator")


def apply_status_changes(spark: SparkSession, root: str, staged: DataFrame, run_time: dt.datetime | None = None,
                         store_path: str | None = None) -> DataFrame:
    """Apply staged ``(inventory_number, new_status)`` changes to machines.

    A non-NULL new status replaces the machine's status, a NULL keeps it.
    Every machine whose status actually changed gets a log row with the
    previous and the new status and the change time. The log rows are written
    first, in a folder with the number of the table version that they lead
    to, so a restarted run replaces them. Returns the log rows of this run.
    """
    stamp = run_time or _now()
    base = store_path or fresh_dir(spark, "update_equipment_status")
    path = f"{base}/dim_equipment"
    state, log = changes.update_from(_machines(spark, root, base), staged, "inventory_number", "status", "new_status",
                                     "equipment_id")
    entries = log.select("equipment_id", F.lit("status_change").alias("action"), "old_status", "new_status",
                         F.lit(stamp).cast("timestamp_ntz").alias("changed_at"))
    folder = f"{base}/equipment_status_log/version={store.latest_version(spark, path) + 1}"
    store.overwrite(entries, folder)
    store.write_next_version(spark, state, path)
    return store.read(spark, folder).drop("changed_at")


def _machines(spark: SparkSession, root: str, base: str) -> DataFrame:
    """The machine table as the last change in ``base`` left it."""
    return store.current(spark, f"{base}/dim_equipment", dim(spark, root, "equipment"))


def navigation_flag_update(spark: SparkSession, root: str, sensor_type: str = "speed",
                           store_path: str | None = None) -> DataFrame:
    """Set ``has_navigation`` on machines whose flag is false and that have an
    active sensor of ``sensor_type`` (the navigation unit's sensor type; the
    sensor table names no navigation type, so it is a parameter). A NULL
    flag is left alone. Rewrites the machine dimension and returns the
    changed machines with their old and new flag."""
    base = store_path or fresh_dir(spark, "navigation_flag_update")
    machines = _machines(spark, root, base)
    sensors = dim(spark, root, "sensor", ["equipment_id", "sensor_type", "status"]).filter(
        (F.col("status") == "active") & (F.col("sensor_type") == sensor_type))
    state, changed = changes.update_if_exists(machines, sensors, "equipment_id", F.col("has_navigation") == F.lit(False),
                                              {"has_navigation": F.lit(True)})
    store.write_next_version(spark, state, f"{base}/dim_equipment")
    return changed.select("equipment_id", "equipment_name", F.lit(False).alias("old_value"),
                          F.col("has_navigation").alias("new_value"))


NAVIGATION_FLAG_UPDATE_SQL = """
SELECT e.equipment_id, e.equipment_name, FALSE AS old_value, TRUE AS new_value
FROM dim_equipment e
WHERE e.has_navigation = FALSE
  AND EXISTS (SELECT 1 FROM dim_sensor s WHERE s.equipment_id = e.equipment_id AND s.status = 'active'
              AND s.sensor_type = 'speed')
"""


def apply_versioned_requests(stored: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Optimistic status updates.

    ``stored`` has (equipment_id, status, version); ``requests`` has
    (equipment_id, new_status, expected_version, seq). A request applies when
    its expected version equals the stored one -- at most the first such
    request per machine in ``seq`` order -- and sets the status and version
    + 1. Returns (new state, one outcome row per request: OK, stale or
    not_found, with the version after).
    """
    state, outcomes = changes.update_if_version(stored, requests, "equipment_id", "seq", "version",
                                                {"status": "new_status"}, "expected_version")
    return state, outcomes.select("equipment_id", "outcome", "version")


def machine_balances(spark: SparkSession, root: str, start="2024-01-01", end="2024-01-31") -> DataFrame:
    """Tons mined per machine over a period: the balances moved by a transfer."""
    return (production(spark, root, ["equipment_id", "tons_mined"], start, end)
            .groupBy("equipment_id").agg(F.sum("tons_mined").cast("decimal(28,2)").alias("balance_tons")))


def transfer_balances(balances: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply a batch of moves (from_id, to_id, amount) between machine
    balances all-or-nothing: the batch is refused when any balance would end
    below zero. Output: equipment_id, balance_tons after, applied."""
    return changes.transfer(balances, moves, "equipment_id", "balance_tons", "from_id", "to_id", "amount")


def day_tonnage_deltas(spark: SparkSession, root: str, day=20240315) -> DataFrame:
    """The production rows of one day as tonnage increments per mine and day."""
    key = as_key(day)
    return production(spark, root, ["mine_id", "tons_mined"], key, key).select(
        "mine_id", F.lit(key).alias("date_id"), F.col("tons_mined").alias("total_tons"))


def add_increments(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add increments to stored (mine_id, date_id) totals and mark touched
    totals processed; unknown keys are ignored and a NULL increment makes the
    total NULL."""
    return changes.apply_increments(totals, deltas, ["mine_id", "date_id"], "total_tons", "status", "processed")


def check_candidates(spark: SparkSession, root: str, candidates: DataFrame, order: list[str],
                     added: str | None = None) -> DataFrame:
    """Tag candidate downtime rows with the first violated constraint.

    Checks, in order: NOT NULL on date, machine and start time; a unique
    ``downtime_id`` (not already stored, in the warehouse or in the folder
    ``added``, and not taken by an earlier valid candidate in ``order``); foreign keys to machines and, when set, to
    reasons. Adds ``outcome``: 'inserted' or the violation kind.

    The earliest valid candidate per id is a grouped minimum joined back, so
    a popular id is combined map-side rather than sorted in one task.
    """
    stored = read_table(spark, root, "fact_equipment_downtime", ["downtime_id"])
    if added and store.path_exists(spark, added):
        stored = stored.unionByName(store.read(spark, added, ["downtime_id"]))
    stored = stored.distinct().withColumn("_stored", F.lit(True))
    machines = dim(spark, root, "equipment", ["equipment_id"]).withColumn("_eq", F.lit(True))
    reasons = dim(spark, root, "downtime_reason", ["reason_id"]).withColumn("_rs", F.lit(True))
    pos = F.struct(*[F.col(c) for c in order])
    c = (candidates.join(stored, "downtime_id", "left").join(machines, "equipment_id", "left")
         .join(reasons, "reason_id", "left")
         .withColumn("_nn", F.col("date_id").isNull() | F.col("equipment_id").isNull() | F.col("start_time").isNull())
         .withColumn("_fk", F.col("_eq").isNull() | (F.col("reason_id").isNotNull() & F.col("_rs").isNull()))
         .withColumn("_pos", pos))
    ok = ~F.col("_nn") & F.col("_stored").isNull() & ~F.col("_fk")
    first_valid = c.groupBy("downtime_id").agg(F.min(F.when(ok, F.col("_pos"))).alias("_first"))
    j = c.join(first_valid, "downtime_id", "left")
    outcome = (F.when(F.col("_nn"), "not_null").when(F.col("_stored").isNotNull(), "unique")
               .when(F.col("_first").isNotNull() & (F.col("_pos") > F.col("_first")), "unique")
               .when(F.col("_fk"), "foreign_key").otherwise("inserted"))
    return j.withColumn("outcome", outcome).drop("_stored", "_eq", "_rs", "_nn", "_fk", "_pos", "_first")


def insert_downtime_checked(spark: SparkSession, root: str, candidates: DataFrame, order: list[str],
                            run_time: dt.datetime | None = None, store_path: str | None = None,
                            user: str = "quarry") -> DataFrame:
    """Insert the candidate stops that satisfy the table's constraints.

    Inserted rows are appended to the downtime table in the run folder, and
    their ids count as taken from then on;
    each failed candidate gets an error-log row with its violation, and the
    attempted, inserted and failed counts are stored. Returns one row per
    candidate: downtime_id, source_id, outcome.
    """
    stamp = run_time or _now()
    base = store_path or fresh_dir(spark, "constrained_insert_downtime")
    facts = f"{base}/fact_equipment_downtime"
    store.overwrite(check_candidates(spark, root, candidates, order, facts), f"{base}/downtime_candidates")
    checked = store.read(spark, f"{base}/downtime_candidates")
    store.append(checked.filter(F.col("outcome") == "inserted").select(*DOWNTIME_COLUMNS), facts)
    # SQLSTATE of each violation kind.
    states = {"not_null": "23502", "unique": "23505", "foreign_key": "23503"}
    state = F.element_at(F.create_map(*[F.lit(x) for kv in states.items() for x in kv]), F.col("outcome"))
    failed = quality.error_log_entries(
        checked.filter(F.col("outcome") != "inserted"), "fact_equipment_downtime", state,
        F.format_string("%s violation", F.col("outcome")), ["downtime_id", "source_id"], stamp, user,
        context="constrained_insert_downtime")
    quality.append_error_log(spark, failed, f"{base}/error_log")
    counts = checked.agg(F.count(F.lit(1)).alias("attempted"),
                         F.count_if(F.col("outcome") == "inserted").alias("inserted"),
                         F.count_if(F.col("outcome") != "inserted").alias("failed"))
    store.overwrite(counts, f"{base}/insert_counts")
    return checked.select("downtime_id", "source_id", "outcome")


def old_machines_to_maintenance(spark: SparkSession, root: str, mine_id: int = 1, latest_year: int = 2018,
                                as_of: str = "2025-01-01", store_path: str | None = None) -> DataFrame:
    """Send a mine's machines built up to ``latest_year`` to maintenance.

    Stores the whole machine table with the new statuses and returns the
    machines concerned with their old and new status and their age since
    commissioning in days, completed years and bands.
    """
    base = store_path or fresh_dir(spark, "old_machines_to_maintenance")
    old = (F.col("mine_id") == mine_id) & (F.col("year_manufactured") <= latest_year)
    machines = _machines(spark, root, base)
    state, _ = changes.update_where(machines, old, {"status": F.lit("maintenance")})
    stored = store.read(spark, store.write_next_version(spark, state, f"{base}/dim_equipment"),
                        ["equipment_id", F.col("status").alias("new_status")])
    today = F.lit(as_of).cast("date")
    years = F.greatest(whole_years("commissioning_date", today), F.when(F.col("commissioning_date").isNotNull(), 0))
    band = F.when(years < 2, "new").when(years <= 4, "working").when(years > 4, "needs attention")
    return (machines.filter(old).join(stored, "equipment_id")
            .select("equipment_id", "year_manufactured", F.col("status").alias("old_status"), "new_status",
                    years.cast("int").alias("age_years"), F.datediff(today, "commissioning_date").alias("age_days"),
                    band.alias("age_band")))


OLD_MACHINES_TO_MAINTENANCE_SQL = """
WITH a AS (
  SELECT *, GREATEST(0, 2025 - date_part('year', commissioning_date)
                        - CASE WHEN strftime(commissioning_date, '%m%d') > '0101' THEN 1 ELSE 0 END) AS years
  FROM dim_equipment WHERE mine_id = 1 AND year_manufactured <= 2018)
SELECT equipment_id, year_manufactured, status AS old_status, 'maintenance' AS new_status,
       CASE WHEN commissioning_date IS NOT NULL THEN years END AS age_years,
       DATE '2025-01-01' - commissioning_date AS age_days,
       CASE WHEN commissioning_date IS NULL THEN NULL WHEN years < 2 THEN 'new' WHEN years <= 4 THEN 'working'
            ELSE 'needs attention' END AS age_band
FROM a
"""
