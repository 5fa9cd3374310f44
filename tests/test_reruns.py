"""Loads that run again leave the same tables, and small edge cases of table changes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.functions.text import digits_to_long
from quarry.operators import changes
from quarry.plans import loads
from quarry.streaming import telemetry

AT = dt.datetime(2025, 1, 1)


def _rows(spark, path):
    return sorted(map(str, spark.read.parquet(str(path)).collect()))


def test_a_restarted_nightly_run_stores_the_same_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    tables = ["load/fact_production", "load/production_audit", "load/staging_rejects", "telemetry_archive", "etl_report"]
    stored = []
    for _ in range(2):
        loads.daily_etl_run(spark, root, AT, str(tmp_path))
        stored.append([_rows(spark, tmp_path / t) for t in tables])
    assert stored[0] == stored[1] and stored[0][0]


def test_a_second_load_adds_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    loads.load_daily_production(spark, root, AT, str(tmp_path)).collect()
    first = [_rows(spark, tmp_path / t) for t in ("fact_production", "production_audit")]
    again = loads.load_daily_production(spark, root, AT, str(tmp_path)).filter("outcome = 'loaded'").count()
    assert again == 0
    assert first == [_rows(spark, tmp_path / t) for t in ("fact_production", "production_audit")]


def test_a_batch_that_turns_bad_leaves_no_row(spark, data_dir, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in os.listdir(os.path.join(data_dir, "sf0.001")):
        os.symlink(os.path.join(data_dir, "sf0.001", name), root / name)
    store = str(tmp_path / "store")
    good = loads.load_batches(spark, str(root), store).filter("verdict = 'committed'").first()
    assert good is not None
    staged = spark.read.parquet(str(root / "staging_daily_production.parquet"))
    # A made-up row that breaks the batch.
    bad = staged.filter(F.to_date("loaded_at") == F.lit(good["batch_day"])).limit(1).withColumns(
        {"staging_id": F.lit(10**9), "tons_mined": F.lit(-1).cast("decimal(18,2)")})
    changed = tmp_path / "staged"
    staged.unionByName(bad.select(staged.columns)).write.parquet(str(changed))
    (root / "staging_daily_production.parquet").unlink()
    os.symlink(changed, root / "staging_daily_production.parquet")
    loads.load_batches(spark, str(root), store)
    left = spark.read.parquet(f"{store}/fact_production")
    assert left.filter(F.to_date("loaded_at") == F.lit(good["batch_day"])).isEmpty()


def test_a_requested_null_is_stored(spark):
    target = spark.createDataFrame([(1, "active", 1)], "id bigint, status string, version int")
    wanted = spark.createDataFrame([(1, 1, None, 1)], "id bigint, request int, new_status string, expected int")
    state, outcome = changes.update_if_version(target, wanted, "id", "request", "version", {"status": "new_status"}, "expected")
    assert [tuple(r) for r in state.collect()] == [(1, None, 2)]
    assert outcome.first()["outcome"] == "OK"


def test_long_serials_are_numbers(spark):
    texts = spark.createDataFrame([("0007",), ("0000000000000000000012",), ("9223372036854775807",), ("9" * 30,), ("1a",)], "t string")
    assert [r[0] for r in texts.select(digits_to_long("t")).collect()] == [7, 12, 9223372036854775807, None, None]


def test_a_repeat_on_another_machine_moves_the_count(spark, tmp_path):
    columns = ("telemetry_id bigint, date_id int, time_id int, equipment_id bigint, sensor_id bigint, is_alarm boolean, "
               "loaded_at timestamp_ntz")
    first = spark.createDataFrame([(1, 20240101, 800, 1, 5, True, dt.datetime(2024, 1, 1, 9))], columns)
    repeat = spark.createDataFrame([(2, 20240101, 800, 2, 5, True, dt.datetime(2024, 1, 1, 9))], columns)
    handle = telemetry.alarm_handler(spark, f"{tmp_path}/readings", f"{tmp_path}/counts", "30 days")
    handle(first, 0)
    handle(repeat, 1)
    latest = spark.read.parquet(f"{tmp_path}/counts").groupBy("equipment_id").agg(F.max_by("alarms", "batch_id").alias("n"))
    assert {r["equipment_id"]: r["n"] for r in latest.collect()} == {1: 0, 2: 1}
