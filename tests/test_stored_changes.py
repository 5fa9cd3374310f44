"""Table changes on one store: different ones both last, and a repeated one changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import store
from quarry.plans import loads, production, table_changes, telemetry
from quarry.plans.common import dim


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def latest(spark, base, name):
    path = f"{base}/{name}"
    return spark.read.parquet(f"{path}/version={store.latest_version(spark, path)}")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reason_lists_build_on_each_other(spark, root, tmp_path):
    lists = [spark.createDataFrame([(code, f"name {code}", "other")], "reason_code string, reason_name string, category string")
             for code in ("ZZ-1", "ZZ-2")]
    for codes in lists:
        state = table_changes.merge_reason_codes(spark, root, codes, str(tmp_path))
    assert state.filter("reason_code like 'ZZ-%'").count() == 2
    again = table_changes.merge_reason_codes(spark, root, lists[0], str(tmp_path))
    assert rows(again) == rows(state)


def test_operator_rows_build_on_each_other(spark, root, tmp_path):
    columns = "tab_number string, last_name string, first_name string, mine_id bigint, position string, qualification string"
    lists = [spark.createDataFrame([(f"made-up-{i}", "A", "B", 1, f"job {i}", None)], columns) for i in (1, 2)]
    for people in lists:
        state = table_changes.upsert_operator_rows(spark, root, people, str(tmp_path))
    assert state.filter("tab_number like 'made-up-%'").count() == 2
    assert rows(table_changes.upsert_operator_rows(spark, root, lists[1], str(tmp_path))) == rows(state)


def test_changes_to_machines_build_on_each_other(spark, root, tmp_path):
    base = str(tmp_path)
    machines = dim(spark, root, "equipment").filter("mine_id <> 1 and status = 'active'").orderBy("equipment_id").limit(2).collect()
    for machine in machines:
        staged = spark.createDataFrame([(machine["inventory_number"], "decommissioned")], "inventory_number string, new_status string")
        log = table_changes.apply_status_changes(spark, root, staged, dt.datetime(2025, 1, 1), base)
        assert machine["equipment_id"] in {row["equipment_id"] for row in log.collect()}
    assert table_changes.apply_status_changes(spark, root, staged, dt.datetime(2025, 1, 1), base).count() == 0
    flagged = table_changes.navigation_flag_update(spark, root, store_path=base)
    assert flagged.count() > 0
    assert table_changes.navigation_flag_update(spark, root, store_path=base).count() == 0
    sent = {row["equipment_id"] for row in table_changes.old_machines_to_maintenance(spark, root, store_path=base).collect()}
    repeated = table_changes.old_machines_to_maintenance(spark, root, store_path=base)
    assert {row["old_status"] for row in repeated.collect()} == {"maintenance"}
    state = {row["equipment_id"]: row for row in latest(spark, base, "dim_equipment").collect()}
    assert all(state[machine["equipment_id"]]["status"] == "decommissioned" for machine in machines)
    assert sent and all(state[i]["status"] == "maintenance" for i in sent)
    assert all(state[row["equipment_id"]]["has_navigation"] for row in flagged.collect())


def test_inserted_stops_take_their_ids(spark, root, tmp_path):
    stops = spark.read.parquet(f"{root}/fact_equipment_downtime.parquet").limit(3)
    offered = stops.withColumns({"source_id": F.col("downtime_id"), "downtime_id": F.col("downtime_id") + 10**9})
    outcomes = [{row["outcome"] for row in table_changes.insert_downtime_checked(
        spark, root, offered, ["downtime_id"], store_path=str(tmp_path)).collect()} for _ in range(2)]
    assert outcomes == [{"inserted"}, {"unique"}]
    assert spark.read.parquet(f"{tmp_path}/fact_equipment_downtime").count() == 3


def test_an_intake_appends_each_stop_once(spark, root, tmp_path):
    first = loads.unplanned_stop_intake(spark, root, "2024-01-01", "2024-03-31", str(tmp_path)).filter("outcome = 'appended'").count()
    again = loads.unplanned_stop_intake(spark, root, "2024-01-01", "2024-03-31", str(tmp_path))
    assert again.filter("outcome = 'present'").count() == first > 0
    loads.unplanned_stop_intake(spark, root, "2024-03-01", "2024-06-30", str(tmp_path)).count()
    stops = spark.read.parquet(f"{tmp_path}/unplanned_stops")
    assert stops.count() == stops.select("downtime_id").distinct().count() > first


def test_a_later_cutoff_archives_only_what_is_live(spark, root, tmp_path):
    total = spark.read.parquet(f"{root}/fact_equipment_telemetry.parquet").count()
    runs = [telemetry.archive_telemetry_retention(spark, root, day, store_path=str(tmp_path)).first()
            for day in ("2023-07-01", "2024-01-01", "2024-01-01")]
    assert runs[0]["archived"] > 0 and runs[1]["archived"] > 0 and runs[2]["archived"] == 0
    archive = spark.read.parquet(f"{tmp_path}/telemetry_archive")
    assert archive.count() == archive.select("telemetry_id").distinct().count() == total - runs[2]["kept"]
    bad = telemetry.archive_bad_telemetry(spark, root, store_path=str(tmp_path))
    assert bad.filter("date_id < 20240101").isEmpty()


def test_a_change_of_five_percent_is_stable(spark, tmp_path):
    days = [(20240101, "1.33"), (20240102, "1.40"), (20240103, "1.48"), (20240104, "1.00")]
    spark.createDataFrame(days, "date_id int, tons string").selectExpr("date_id", "cast(tons as decimal(18,2)) tons_mined").write.parquet(
        f"{tmp_path}/fact_production.parquet")
    trends = [row["trend"] for row in production.daily_dashboard(spark, str(tmp_path)).orderBy("date_id").collect()]
    assert trends == ["stable", "stable", "up", "down"]
