"""Loading staged rows into the warehouse: validation, quarantine, day
reloads, batch-atomic loads, error diagnostics, lab-result import and the
nightly run that chains them.

Staging tables arrive dirty, so every load starts from the *distinct* staged
rows and tags each one with the first rule it fails (an ordered ``when``
chain, see ``quarry.functions.rules``). Tagged rows are written once to the
run folder and read back, so the several outputs of a load (facts, rejects,
logs, counts) come from one evaluation of the validation joins instead of one
each. Nothing is decided on the driver except bounded scalars such as the
day to reload.

Dimension lookups are plain equi-joins; adaptive execution broadcasts the
dimension side when its measured size is small and sort-merges otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.rules import first_failure, first_failure_struct
from quarry.operators import changes, quality, store
from quarry.plans.common import dim
from quarry.session import fresh_dir
from quarry.sources.warehouse import as_key, read_table

STAGING_COLUMNS = ["staging_id", "date_id", "equipment_id", "shift_id", "operator_id", "tons_mined",
                   "trips_count", "operating_hours", "fuel_consumed_l", "loaded_at"]
MEASURES = ["tons_mined", "trips_count", "operating_hours", "fuel_consumed_l"]
PRODUCTION_COLUMNS = ["production_id", "date_id", "shift_id", "mine_id", "equipment_id", "operator_id",
                      "tons_mined", "tons_transported", "trips_count", "distance_km", "operating_hours",
                      "fuel_consumed_l", "location_id", "loaded_at"]
# The business key of a production record; a staged row whose key is
# already in the fact is not loaded again.
PRODUCTION_KEY = ["date_id", "shift_id", "equipment_id", "operator_id"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


def distinct_staged(spark: SparkSession, root: str) -> DataFrame:
    """The staged production rows, exact repeats counted once."""
    return read_table(spark, root, "staging_daily_production", STAGING_COLUMNS).distinct()


def with_known_keys(staged: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Add ``_eq_known``, ``_op_known`` (true when the id is in its
    dimension; a NULL id is unknown) and ``_eq_mine`` (the machine's mine)."""
    machines = dim(spark, root, "equipment", ["equipment_id", "mine_id"]).select(
        "equipment_id", F.col("mine_id").alias("_eq_mine"), F.lit(True).alias("_eq_known"))
    operators = dim(spark, root, "operator", ["operator_id"]).select(
        "operator_id", F.lit(True).alias("_op_known"))
    return (staged.join(machines, "equipment_id", "left").join(operators, "operator_id", "left")
            .withColumn("_eq_known", F.coalesce("_eq_known", F.lit(False)))
            .withColumn("_op_known", F.coalesce("_op_known", F.lit(False))))


def load_rules() -> list[tuple[str, Column]]:
    """The load's rules in order, each a condition that is true on failure."""
    return [
        ("negative tons", F.col("tons_mined") < 0),
        ("unknown equipment", ~F.col("_eq_known")),
        ("unknown operator", ~F.col("_op_known")),
        ("negative trips", F.col("trips_count") < 0),
        ("negative hours", F.col("operating_hours") < 0),
        ("negative fuel", F.col("fuel_consumed_l") < 0),
        ("missing value", F.greatest(*[F.col(c).isNull() for c in MEASURES])),
    ]


def tag_staged(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged rows with ``reason``: the first failing load rule, or
    NULL for a valid row."""
    checked = with_known_keys(distinct_staged(spark, root), spark, root)
    return checked.withColumn("reason", first_failure(load_rules()))


def _production(spark: SparkSession, root: str, columns: list[str], added: str | None = None) -> DataFrame:
    """Production rows of the warehouse and, if there are any, those that earlier loads added under ``added``."""
    fact = read_table(spark, root, "fact_production", columns)
    if added and store.path_exists(spark, added):
        fact = fact.unionByName(spark.read.schema(PRODUCTION_SCHEMA).parquet(added).select(*columns))
    return fact


def _existing_keys(spark: SparkSession, root: str, candidates: DataFrame, added: str | None = None) -> DataFrame:
    """Production keys of ``candidates`` that the fact already holds.

    Only the period of the candidates is read of the fact. It is the left side
    of a semi join against the (small) staged keys, so it is streamed once and
    only matched keys are shuffled.
    """
    period = candidates.agg(F.min("date_id").alias("first"), F.max("date_id").alias("last")).head()
    fact = _production(spark, root, PRODUCTION_KEY, added).filter(
        F.col("date_id").between(F.lit(period["first"]), F.lit(period["last"])))
    return (fact.join(candidates.select(*PRODUCTION_KEY).distinct(), PRODUCTION_KEY, "left_semi")
            .distinct().withColumn("_exists", F.lit(True)))


def _max_production_id(spark: SparkSession, root: str, added: str | None = None) -> DataFrame:
    return _production(spark, root, ["production_id"], added).agg(
        F.coalesce(F.max("production_id"), F.lit(0)).cast("bigint").alias("_max_id"))


# The production fact's declared columns and types.
PRODUCTION_SCHEMA = ("production_id bigint, date_id int, shift_id int, mine_id bigint, equipment_id bigint, "
                     "operator_id bigint, tons_mined decimal(18,2), tons_transported decimal(18,2), trips_count int, "
                     "distance_km decimal(18,2), operating_hours decimal(18,2), fuel_consumed_l decimal(18,2), "
                     "location_id bigint, loaded_at timestamp_ntz")


def _as_fact_rows(rows: DataFrame, transported_equals_mined: bool) -> DataFrame:
    """Shape staged rows (with ``production_id`` and ``_eq_mine``) as fact
    rows: the machine's mine, and for a day reload transported tons = mined
    tons and distance 0; other missing columns are NULL."""
    defaults = {"mine_id": F.col("_eq_mine")}
    if transported_equals_mined:
        defaults.update(tons_transported=F.col("tons_mined"), distance_km=F.lit(0))
    return changes.conform(rows, PRODUCTION_SCHEMA, defaults)


def load_daily_production(spark: SparkSession, root: str, run_time: dt.datetime | None = None,
                          store_path: str | None = None, replace: bool = False) -> DataFrame:
    """Validate staged daily production and load the new records.

    Each distinct staged row is 'rejected' with the first failing rule,
    'skipped' when the fact already has its (date, shift, machine, operator)
    key, or 'loaded'. Loaded rows are appended to ``fact_production`` under
    ``store_path`` with production id = current maximum + staging id (unique,
    since equal staging ids are copies). Rejected rows go to a reject table
    stamped with the run time. Fails when staging is empty.

    A further load on the same ``store_path`` counts what earlier ones added as
    existing, so it adds nothing twice. With ``replace`` the load instead puts
    its own rows in place of everything added there, as a restarted run does.

    Returns one row per distinct staged row: staging_id, outcome, reason.
    """
    staged = read_table(spark, root, "staging_daily_production", ["staging_id"])
    if staged.isEmpty():
        raise ValueError("staging_daily_production is empty: nothing to load")
    stamp = run_time or _now()
    base = store_path or fresh_dir(spark, "load_daily_production")
    tagged = tag_staged(spark, root)
    valid = tagged.filter(F.col("reason").isNull())
    facts, audit = f"{base}/fact_production", f"{base}/production_audit"
    added = None if replace else facts
    outcome = (tagged.join(_existing_keys(spark, root, valid, added), PRODUCTION_KEY, "left")
               .withColumn("outcome", F.when(F.col("reason").isNotNull(), "rejected")
                           .when(F.col("_exists"), "skipped").otherwise("loaded"))
               .crossJoin(F.broadcast(_max_production_id(spark, root, added)))
               .withColumn("production_id", F.col("_max_id") + F.col("staging_id")))
    # One evaluation of the checks; every output below reads this table.
    store.overwrite(outcome.drop("_exists", "_max_id", "_op_known", "_eq_known"), f"{base}/load_outcomes")
    done = store.read(spark, f"{base}/load_outcomes")
    store.overwrite(done.filter(F.col("outcome") == "rejected")
                    .select(*STAGING_COLUMNS, "reason", F.lit(stamp).cast("timestamp_ntz").alias("rejected_at")),
                    f"{base}/staging_rejects")
    loaded = done.filter(F.col("outcome") == "loaded")
    new_rows, log = _as_fact_rows(loaded, False), audit_rows(loaded, stamp)
    if replace:
        store.overwrite(log, audit)
        store.overwrite(new_rows, facts)
    else:
        # The log comes first: after a stop in between, the same ids are loaded
        # again and those already logged are left out.
        if store.path_exists(spark, audit):
            log = log.join(store.read(spark, audit, ["production_id"]).distinct(), "production_id", "left_anti")
        store.append(log, audit)
        store.append(new_rows, facts)
    return done.select("staging_id", "outcome", "reason")


def audit_rows(loaded: DataFrame, stamp: dt.datetime) -> DataFrame:
    """One audit-log row derived from each inserted production row."""
    return loaded.select("production_id", "staging_id", F.lit("insert").alias("action"), "equipment_id", "date_id",
                         "tons_mined", F.lit(stamp).cast("timestamp_ntz").alias("logged_at"))


def load_audit_log(spark: SparkSession, root: str, run_time: dt.datetime | None = None,
                   store_path: str | None = None) -> DataFrame:
    """The audit rows written by one daily production load: one per
    inserted production row, with its new id and source staging id."""
    stamp = run_time or _now()
    base = store_path or fresh_dir(spark, "load_audit_log")
    load_daily_production(spark, root, stamp, base)
    return store.read(spark, f"{base}/production_audit").drop("logged_at")


LOAD_DAILY_PRODUCTION_SQL = """
WITH s AS (SELECT DISTINCT * FROM staging_daily_production),
t AS (
  SELECT s.*, CASE
    WHEN s.tons_mined < 0 THEN 'negative tons'
    WHEN e.equipment_id IS NULL THEN 'unknown equipment'
    WHEN o.operator_id IS NULL THEN 'unknown operator'
    WHEN s.trips_count < 0 THEN 'negative trips'
    WHEN s.operating_hours < 0 THEN 'negative hours'
    WHEN s.fuel_consumed_l < 0 THEN 'negative fuel'
    WHEN s.tons_mined IS NULL OR s.trips_count IS NULL OR s.operating_hours IS NULL
         OR s.fuel_consumed_l IS NULL THEN 'missing value'
  END AS reason
  FROM s LEFT JOIN dim_equipment e ON s.equipment_id = e.equipment_id
         LEFT JOIN dim_operator o ON s.operator_id = o.operator_id)
SELECT staging_id,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN EXISTS (SELECT 1 FROM fact_production f WHERE f.date_id = t.date_id AND f.shift_id = t.shift_id
                         AND f.equipment_id = t.equipment_id AND f.operator_id = t.operator_id) THEN 'skipped'
            ELSE 'loaded' END AS outcome,
       reason
FROM t
"""


def latest_staged_day(spark: SparkSession, root: str) -> int:
    """The latest date key in staging (one bounded scalar)."""
    return read_table(spark, root, "staging_daily_production", ["date_id"]).agg(F.max("date_id")).first()[0]


def replace_day(spark: SparkSession, root: str, day=None, stored_path: str | None = None,
                store_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace one day of the stored production table with that day's valid
    staged rows.

    ``stored_path`` is a production table laid out by ``date_id``; only the
    folder of ``day`` is rewritten (a static partition overwrite, so the old
    day disappears even when no staged row is valid). Without it, the
    warehouse fact is first laid out by date in the run folder. New rows get
    production id = current maximum + staging id, the machine's mine,
    transported tons = mined tons, distance 0 and no location.

    Returns (the complete new table, one row of deleted and inserted counts).
    """
    key = as_key(day) if day is not None else latest_staged_day(spark, root)
    base = store_path or fresh_dir(spark, "reload_production_day")
    if stored_path is None:
        stored_path = f"{base}/fact_production"
        store.overwrite_by_day(read_table(spark, root, "fact_production", PRODUCTION_COLUMNS), stored_path, "date_id",
                               ["equipment_id", "production_id"])
    current = spark.read.parquet(stored_path)
    top = current.agg(F.coalesce(F.max("production_id"), F.lit(0)).cast("bigint").alias("_max_id"))
    valid = tag_staged(spark, root).filter((F.col("date_id") == key) & F.col("reason").isNull())
    new_rows = (valid.crossJoin(F.broadcast(top))
                .withColumn("production_id", F.col("_max_id") + F.col("staging_id")))
    # Stage the new day before touching the stored table: Spark cannot
    # overwrite files that the same plan reads.
    staged_day = f"{base}/reload_day"
    store.overwrite(_as_fact_rows(new_rows, True).drop("date_id"), staged_day)
    deleted = current.filter(F.col("date_id") == key).count()
    fresh = store.read(spark, staged_day)
    inserted = fresh.count()
    fresh.write.mode("overwrite").parquet(f"{stored_path}/date_id={key}")
    counts = spark.createDataFrame([(key, deleted, inserted)], "date_id int, deleted bigint, inserted bigint")
    store.overwrite(counts, f"{base}/reload_counts")
    state = spark.read.parquet(stored_path).select(*PRODUCTION_COLUMNS)
    return state, store.read(spark, f"{base}/reload_counts")


def reload_production_day(spark: SparkSession, root: str, day=None, stored_path: str | None = None,
                          store_path: str | None = None) -> DataFrame:
    """The complete production fact after replacing ``day`` (default: the
    latest staged day) with its valid staged rows."""
    return replace_day(spark, root, day, stored_path, store_path)[0]


RELOAD_PRODUCTION_DAY_SQL = """
WITH d AS (SELECT MAX(date_id) AS day FROM staging_daily_production),
s AS (SELECT DISTINCT * FROM staging_daily_production WHERE date_id = (SELECT day FROM d)),
v AS (
  SELECT s.*, e.mine_id AS eq_mine FROM s
  JOIN dim_equipment e ON s.equipment_id = e.equipment_id
  JOIN dim_operator o ON s.operator_id = o.operator_id
  WHERE s.tons_mined >= 0 AND s.trips_count >= 0 AND s.operating_hours >= 0 AND s.fuel_consumed_l >= 0),
m AS (SELECT MAX(production_id) AS max_id FROM fact_production)
SELECT production_id, date_id, shift_id, mine_id, equipment_id, operator_id, tons_mined, tons_transported,
       trips_count, distance_km, operating_hours, fuel_consumed_l, location_id, loaded_at
FROM fact_production WHERE date_id <> (SELECT day FROM d)
UNION ALL
SELECT (SELECT max_id FROM m) + staging_id, date_id, shift_id, eq_mine, equipment_id, operator_id, tons_mined,
       tons_mined, trips_count, CAST(0 AS DECIMAL(18,2)), operating_hours, fuel_consumed_l, CAST(NULL AS BIGINT),
       loaded_at
FROM v
"""


def load_batches(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Load staged production per load batch, all or nothing.

    A batch is the staged rows loaded on one calendar day. A batch commits
    only when every distinct row in it is valid (known machine and
    operator, no NULL or negative measure); a bad batch leaves no row behind
    and does not stop the others. Committed rows are written under
    ``fact_production/load_batch=<day>`` with a dynamic overwrite, so a
    rerun replaces its own batches instead of loading them twice.

    Returns one verdict row per batch.
    """
    base = store_path or fresh_dir(spark, "load_batches")
    bad = F.greatest(~F.col("_eq_known"), ~F.col("_op_known"),
                     *[F.coalesce(F.col(c) < 0, F.lit(True)) for c in MEASURES])
    rows = (with_known_keys(distinct_staged(spark, root), spark, root)
            .withColumn("batch_day", F.to_date("loaded_at")).withColumn("_bad", bad))
    store.overwrite(rows, f"{base}/batch_rows")
    tagged = store.read(spark, f"{base}/batch_rows")
    verdicts = (tagged.groupBy("batch_day")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("bad_rows"))
                .withColumn("verdict", F.when(F.col("bad_rows") == 0, "committed").otherwise("rolled_back"))
                .withColumn("loaded_rows", F.when(F.col("bad_rows") == 0, F.col("rows")).otherwise(F.lit(0))
                            .cast("bigint")))
    store.overwrite(verdicts, f"{base}/batch_verdicts")
    done = store.read(spark, f"{base}/batch_verdicts")
    committed = done.filter(F.col("verdict") == "committed").select("batch_day")
    loaded = (tagged.join(committed, "batch_day", "left_semi")
              .crossJoin(F.broadcast(_max_production_id(spark, root)))
              .withColumn("production_id", F.col("_max_id") + F.col("staging_id")))
    store.overwrite_partitions(_as_fact_rows(loaded, False).withColumn("load_batch", F.to_date("loaded_at")),
                               f"{base}/fact_production", ["load_batch"])
    # A batch that was good in an earlier run may have turned bad: its day becomes empty.
    held = set(store.partition_values(spark, f"{base}/fact_production", "load_batch"))
    for row in done.filter(F.col("verdict") == "rolled_back").select(F.col("batch_day").cast("string")).collect():
        if row[0] in held:
            store.overwrite(_as_fact_rows(loaded, False).limit(0), f"{base}/fact_production/load_batch={row[0]}")
    return done.select("batch_day", "rows", "bad_rows", "verdict", "loaded_rows")


def load_batches_all_or_nothing(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Verdict per load batch of an all-or-nothing staged production load."""
    return load_batches(spark, root, store_path)


LOAD_BATCHES_ALL_OR_NOTHING_SQL = """
WITH s AS (SELECT DISTINCT * FROM staging_daily_production),
t AS (
  SELECT CAST(s.loaded_at AS DATE) AS batch_day,
         (e.equipment_id IS NULL OR o.operator_id IS NULL
          OR COALESCE(s.tons_mined < 0, TRUE) OR COALESCE(s.trips_count < 0, TRUE)
          OR COALESCE(s.operating_hours < 0, TRUE) OR COALESCE(s.fuel_consumed_l < 0, TRUE)) AS bad
  FROM s LEFT JOIN dim_equipment e ON s.equipment_id = e.equipment_id
         LEFT JOIN dim_operator o ON s.operator_id = o.operator_id),
g AS (SELECT batch_day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE bad) AS bad_rows FROM t GROUP BY batch_day)
SELECT batch_day, rows, bad_rows, CASE WHEN bad_rows = 0 THEN 'committed' ELSE 'rolled_back' END AS verdict,
       CASE WHEN bad_rows = 0 THEN rows ELSE 0 END AS loaded_rows
FROM g
"""


def diagnostics_rules() -> list[tuple[dict, Column]]:
    """Rules with the error class and the field each one reports, in order."""
    def field(name: str, state: str) -> dict:
        return {"sqlstate": state, "field": name, "value": F.col(name).cast("string")}

    missing = [(field(c, "23502"), F.col(c).isNull()) for c in MEASURES]
    return [
        (field("equipment_id", "23503"), ~F.col("_eq_known")),
        (field("operator_id", "23503"), ~F.col("_op_known")),
        (field("tons_mined", "P0001"), F.col("tons_mined") < 0),
        (field("operating_hours", "22012"), (F.col("operating_hours") == 0) & (F.col("tons_mined") > 0)),
        *missing,
    ]


def error_diagnostics(spark: SparkSession, root: str, run_time: dt.datetime | None = None,
                      store_path: str | None = None, user: str = "quarry") -> DataFrame:
    """Label each failing staged production row with a database-style error
    class (23503 foreign key, P0001 rule, 22012 division by zero, 23502 not
    null) and the field and value at fault; the first failing rule wins.

    Each diagnostic is also appended to the error log (``error_log`` in the
    run folder) with the row's fields as JSON parameters.
    """
    stamp = run_time or _now()
    base = store_path or fresh_dir(spark, "error_diagnostics")
    checked = with_known_keys(distinct_staged(spark, root), spark, root)
    diag = (checked.withColumn("_d", first_failure_struct(diagnostics_rules())).filter(F.col("_d").isNotNull())
            .select(*STAGING_COLUMNS, F.col("_d.sqlstate").alias("sqlstate"), F.col("_d.field").alias("field"),
                    F.col("_d.value").alias("value")))
    store.overwrite(diag, f"{base}/staging_diagnostics")
    done = store.read(spark, f"{base}/staging_diagnostics")
    entries = quality.error_log_entries(
        done, "staging_daily_production", F.col("sqlstate"),
        F.format_string("staged row %s fails on %s", F.col("staging_id").cast("string"), F.col("field")),
        STAGING_COLUMNS, stamp, user,
        detail=F.format_string("%s = %s", F.col("field"), F.coalesce(F.col("value"), F.lit("NULL"))),
        hint=F.lit("correct the staged row and load it again"), context="error_diagnostics")
    quality.append_error_log(spark, entries, f"{base}/error_log")
    return done.select("staging_id", "sqlstate", "field", "value")


def staging_error_log(spark: SparkSession, root: str, run_time: dt.datetime | None = None,
                      store_path: str | None = None, user: str = "quarry") -> DataFrame:
    """The error-log rows that one diagnostics run appends: serial id,
    severity, source, SQLSTATE, message, detail, hint, context, user and the
    failing row as JSON parameters (the log time is left out)."""
    base = store_path or fresh_dir(spark, "staging_error_log")
    path = f"{base}/error_log"
    last = spark.read.parquet(path).agg(F.max("log_id")).first()[0] if store.path_exists(spark, path) else None
    error_diagnostics(spark, root, run_time, base, user)
    return spark.read.parquet(path).filter(F.col("log_id") > (last or 0)).drop("log_time")


ERROR_DIAGNOSTICS_SQL = """
WITH s AS (SELECT DISTINCT * FROM staging_daily_production),
t AS (
  SELECT s.*, e.equipment_id IS NOT NULL AS eq_known, o.operator_id IS NOT NULL AS op_known
  FROM s LEFT JOIN dim_equipment e ON s.equipment_id = e.equipment_id
         LEFT JOIN dim_operator o ON s.operator_id = o.operator_id),
d AS (
  SELECT staging_id,
    CASE WHEN NOT eq_known THEN '23503' WHEN NOT op_known THEN '23503' WHEN tons_mined < 0 THEN 'P0001'
         WHEN operating_hours = 0 AND tons_mined > 0 THEN '22012'
         WHEN tons_mined IS NULL OR trips_count IS NULL OR operating_hours IS NULL OR fuel_consumed_l IS NULL
         THEN '23502' END AS sqlstate,
    CASE WHEN NOT eq_known THEN 'equipment_id' WHEN NOT op_known THEN 'operator_id'
         WHEN tons_mined < 0 THEN 'tons_mined' WHEN operating_hours = 0 AND tons_mined > 0 THEN 'operating_hours'
         WHEN tons_mined IS NULL THEN 'tons_mined' WHEN trips_count IS NULL THEN 'trips_count'
         WHEN operating_hours IS NULL THEN 'operating_hours' WHEN fuel_consumed_l IS NULL THEN 'fuel_consumed_l'
    END AS field,
    CASE WHEN NOT eq_known THEN CAST(equipment_id AS VARCHAR) WHEN NOT op_known THEN CAST(operator_id AS VARCHAR)
         WHEN tons_mined < 0 THEN CAST(tons_mined AS VARCHAR)
         WHEN operating_hours = 0 AND tons_mined > 0 THEN CAST(operating_hours AS VARCHAR)
         ELSE NULL END AS value
  FROM t)
SELECT staging_id, sqlstate, field, value FROM d WHERE sqlstate IS NOT NULL
"""


# Accepted text forms of a lab measure after trimming: an optional sign and
# a plain decimal number with a dot separator.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A day-first calendar date as the lab sends it.
DAY_FIRST_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
DAY_FIRST_FORMAT = "dd-MM-yyyy"


def _parsed_measure(name: str) -> Column:
    text = F.trim(F.col(name))
    # A plain number too long for the type is far outside any measure's range.
    return F.when(text.rlike(PLAIN_DECIMAL), F.coalesce(
        text.try_cast("decimal(38,12)"), F.lit("99999999999999999999999999").cast("decimal(38,12)")))


def import_text_rows(spark: SparkSession, root: str) -> DataFrame:
    """Check NEW lab rows; one row per checked row with status, first error
    and the typed values (NULL when the row is in error or the value absent)."""
    mines = (dim(spark, root, "mine", ["mine_name"]).select(F.trim("mine_name").alias("_mine")).distinct()
             .withColumn("_mine_known", F.lit(True)))
    raw = (read_table(spark, root, "staging_lab_results").filter(F.col("status") == "NEW")
           .withColumn("_mine", F.trim("mine_name")).join(mines, "_mine", "left"))
    date_ok = F.col("sample_date").rlike(DAY_FIRST_DATE)
    parsed = (raw.withColumn("_date", F.when(date_ok, F.try_to_date("sample_date", DAY_FIRST_FORMAT)))
              .withColumn("_fe", _parsed_measure("fe_content"))
              .withColumn("_moist", _parsed_measure("moisture")))
    rules = [
        ("unknown mine", F.col("_mine_known").isNull()),
        ("bad date", F.col("sample_date").isNotNull() & F.col("_date").isNull()),
        ("fe not numeric", F.col("fe_content").isNotNull() & F.col("_fe").isNull()),
        ("fe out of range", ~F.col("_fe").between(0, 100)),
        ("moisture not numeric", F.col("moisture").isNotNull() & F.col("_moist").isNull()),
        ("moisture out of range", ~F.col("_moist").between(0, 100)),
    ]
    checked = parsed.withColumn("_error", first_failure(rules))
    ok = F.col("_error").isNull()
    return checked.select(
        "row_id", F.when(ok, "VALID").otherwise("ERROR").alias("status"), F.col("_error").alias("error_msg"),
        F.when(ok, F.col("_date")).alias("sample_date"),
        F.when(ok, F.col("_fe")).cast("decimal(18,2)").alias("fe_content"),
        F.when(ok, F.col("_moist")).cast("decimal(18,2)").alias("moisture"))


def import_lab_results(spark: SparkSession, root: str, run_time: dt.datetime | None = None,
                       store_path: str | None = None, user: str = "quarry") -> DataFrame:
    """Check raw text lab rows with status NEW and mark each VALID or ERROR
    with the first failing rule.

    Writes the staging table back with the new statuses and messages,
    appends one error-log row per ERROR row and stores processed, valid and
    error counts. Returns the checked rows with their typed values.
    """
    stamp = run_time or _now()
    base = store_path or fresh_dir(spark, "import_lab_results")
    store.overwrite(import_text_rows(spark, root), f"{base}/lab_checked")
    checked = store.read(spark, f"{base}/lab_checked")
    staging = read_table(spark, root, "staging_lab_results")
    verdict = checked.select("row_id", F.col("status").alias("_status"), F.col("error_msg").alias("_msg"))
    updated = staging.join(verdict, "row_id", "left").select(
        *[F.coalesce("_status", "status").alias("status") if c == "status"
          else (F.when(F.col("_status").isNotNull(), F.col("_msg")).otherwise(F.col("error_msg")).alias(c)
                if c == "error_msg" else F.col(c)) for c in staging.columns])
    store.overwrite(updated, f"{base}/staging_lab_results")
    errors = quality.error_log_entries(
        checked.filter(F.col("status") == "ERROR"), "staging_lab_results", "22P02", F.col("error_msg"), ["row_id"],
        stamp, user, context="import_lab_results")
    quality.append_error_log(spark, errors, f"{base}/error_log")
    counts = checked.agg(F.count(F.lit(1)).alias("processed"), F.count_if(F.col("status") == "VALID").alias("valid"),
                         F.count_if(F.col("status") == "ERROR").alias("errors"))
    store.overwrite(counts, f"{base}/import_counts")
    return checked


IMPORT_LAB_RESULTS_SQL = r"""
WITH m AS (SELECT DISTINCT trim(mine_name) AS mine FROM dim_mine),
r AS (
  SELECT s.*, m.mine IS NOT NULL AS mine_ok,
    CASE WHEN regexp_full_match(sample_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
         THEN CAST(try_strptime(sample_date, '%d-%m-%Y') AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(fe_content), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(fe_content) AS DECIMAL(38,12)) END AS fe,
    CASE WHEN regexp_full_match(trim(moisture), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(trim(moisture) AS DECIMAL(38,12)) END AS mo
  FROM staging_lab_results s LEFT JOIN m ON trim(s.mine_name) = m.mine
  WHERE s.status = 'NEW'),
e AS (
  SELECT *, CASE WHEN NOT mine_ok THEN 'unknown mine'
                 WHEN sample_date IS NOT NULL AND d IS NULL THEN 'bad date'
                 WHEN fe_content IS NOT NULL AND fe IS NULL THEN 'fe not numeric'
                 WHEN fe < 0 OR fe > 100 THEN 'fe out of range'
                 WHEN moisture IS NOT NULL AND mo IS NULL THEN 'moisture not numeric'
                 WHEN mo < 0 OR mo > 100 THEN 'moisture out of range' END AS err
  FROM r)
SELECT row_id, CASE WHEN err IS NULL THEN 'VALID' ELSE 'ERROR' END AS status, err AS error_msg,
       CASE WHEN err IS NULL THEN d END AS sample_date,
       CAST(CASE WHEN err IS NULL THEN fe END AS DECIMAL(18,2)) AS fe_content,
       CAST(CASE WHEN err IS NULL THEN mo END AS DECIMAL(18,2)) AS moisture
FROM e
"""


ETL_STEPS = ("load_production", "archive_telemetry", "clear_staging")


def daily_etl_run(spark: SparkSession, root: str, run_time: dt.datetime | None = None,
                  store_path: str | None = None) -> DataFrame:
    """One nightly run: load staged production, archive telemetry flagged
    ERROR, empty staging, and report counts per step.

    Every output goes to one run folder, and every step reads only the
    warehouse, so restarting a stopped run on the same folder rewrites the
    same tables. No status changes are staged in this run, so that step
    changes nothing and reports nothing.
    """
    from quarry.plans.telemetry import TELEMETRY_COLUMNS

    stamp = run_time or _now()
    base = store_path or fresh_dir(spark, "daily_etl_run")
    outcomes = load_daily_production(spark, root, stamp, f"{base}/load", replace=True)
    load_counts = outcomes.agg(
        F.lit(ETL_STEPS[0]).alias("step"), F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("outcome") == "loaded").alias("rows_out"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"))

    readings = read_table(spark, root, "fact_equipment_telemetry", TELEMETRY_COLUMNS)
    bad = F.coalesce(F.col("quality_flag") == "ERROR", F.lit(False))
    store.overwrite(readings.filter(bad).withColumn("archived_at", F.lit(stamp).cast("timestamp_ntz")),
                    f"{base}/telemetry_archive")
    store.overwrite(readings.filter(~bad), f"{base}/fact_equipment_telemetry")
    archived = store.read(spark, f"{base}/telemetry_archive", ["telemetry_id"]).agg(F.count(F.lit(1)).alias("n"))
    archive_counts = readings.agg(F.count(F.lit(1)).alias("rows_in")).crossJoin(archived).select(
        F.lit(ETL_STEPS[1]).alias("step"), "rows_in", F.col("n").alias("rows_out"), F.lit(0).alias("rejected"))

    staging = read_table(spark, root, "staging_daily_production")
    store.overwrite(staging.limit(0), f"{base}/staging_daily_production")
    clear_counts = staging.agg(F.lit(ETL_STEPS[2]).alias("step"), F.count(F.lit(1)).alias("rows_in"),
                               F.lit(0).alias("rows_out"), F.lit(0).alias("rejected"))

    report = (load_counts.unionByName(archive_counts).unionByName(clear_counts)
              .select("step", *[F.col(c).cast("bigint").alias(c) for c in ("rows_in", "rows_out", "rejected")]))
    store.overwrite(report, f"{base}/etl_report")
    return store.read(spark, f"{base}/etl_report")


DAILY_ETL_RUN_SQL = """
WITH s AS (SELECT DISTINCT * FROM staging_daily_production),
t AS (
  SELECT s.*, CASE
    WHEN s.tons_mined < 0 OR e.equipment_id IS NULL OR o.operator_id IS NULL OR s.trips_count < 0
      OR s.operating_hours < 0 OR s.fuel_consumed_l < 0 OR s.tons_mined IS NULL OR s.trips_count IS NULL
      OR s.operating_hours IS NULL OR s.fuel_consumed_l IS NULL THEN 'x' END AS reason
  FROM s LEFT JOIN dim_equipment e ON s.equipment_id = e.equipment_id
         LEFT JOIN dim_operator o ON s.operator_id = o.operator_id),
l AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS rows_in,
         CAST(COUNT(*) FILTER (WHERE reason IS NULL AND NOT EXISTS (
           SELECT 1 FROM fact_production f WHERE f.date_id = t.date_id AND f.shift_id = t.shift_id
             AND f.equipment_id = t.equipment_id AND f.operator_id = t.operator_id)) AS BIGINT) AS rows_out,
         CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
  FROM t)
SELECT 'load_production' AS step, rows_in, rows_out, rejected FROM l
UNION ALL
SELECT 'archive_telemetry', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE quality_flag = 'ERROR') AS BIGINT), CAST(0 AS BIGINT)
FROM fact_equipment_telemetry
UNION ALL
SELECT 'clear_staging', CAST(COUNT(*) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT) FROM staging_daily_production
"""


LOAD_AUDIT_LOG_SQL = f"""
WITH o AS ({LOAD_DAILY_PRODUCTION_SQL}),
s AS (SELECT DISTINCT * FROM staging_daily_production),
m AS (SELECT MAX(production_id) AS max_id FROM fact_production)
SELECT (SELECT max_id FROM m) + s.staging_id AS production_id, s.staging_id, 'insert' AS action, s.equipment_id,
       s.date_id, s.tons_mined
FROM s JOIN o ON s.staging_id = o.staging_id WHERE o.outcome = 'loaded'
"""


def unplanned_stop_intake(spark: SparkSession, root: str, start="2024-01-01", end="2024-03-31",
                          store_path: str | None = None) -> DataFrame:
    """Offer a period's stops to the unplanned-stop table through its checked
    view: a row is appended only when the view's predicate (not planned) is
    true; a planned stop or one with an unknown planned flag is refused.

    Appended rows go to ``unplanned_stops`` in the run folder. A stop that an
    earlier intake appended there is 'present' and isn't appended again.
    Returns each offered stop with its outcome.
    """
    lo, hi = as_key(start), as_key(end)
    base = store_path or fresh_dir(spark, "unplanned_stop_intake")
    offered = read_table(spark, root, "fact_equipment_downtime").filter(F.col("date_id").between(lo, hi))
    passes = F.coalesce(F.col("is_planned") == F.lit(False), F.lit(False))
    stops = f"{base}/unplanned_stops"
    outcome = F.when(passes, "appended").otherwise("refused")
    if store.path_exists(spark, stops):
        taken = store.read(spark, stops, ["downtime_id"]).distinct().withColumn("_taken", F.lit(True))
        offered = offered.join(taken, "downtime_id", "left")
        outcome = F.when(F.col("_taken"), "present").otherwise(outcome)
    tagged = offered.withColumn("outcome", outcome).drop("_taken")
    store.overwrite(tagged, f"{base}/intake_{lo}_{hi}")
    done = store.read(spark, f"{base}/intake_{lo}_{hi}")
    store.append(done.filter(F.col("outcome") == "appended").drop("outcome"), stops)
    return done.select("downtime_id", "equipment_id", "is_planned", "outcome")


UNPLANNED_STOP_INTAKE_SQL = """
SELECT downtime_id, equipment_id, is_planned,
       CASE WHEN COALESCE(is_planned = false, false) THEN 'appended' ELSE 'refused' END AS outcome
FROM fact_equipment_downtime WHERE date_id BETWEEN 20240101 AND 20240331
"""
