"""Staging loads and stored summaries: SQL restatements on the tables with
NULLs and repeated keys, row conservation, reruns and edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import loads, summaries
from tests.compare import assert_matches_sql

JOBS = [
    (loads.load_daily_production, loads.LOAD_DAILY_PRODUCTION_SQL),
    (loads.reload_production_day, loads.RELOAD_PRODUCTION_DAY_SQL),
    (loads.load_batches_all_or_nothing, loads.LOAD_BATCHES_ALL_OR_NOTHING_SQL),
    (loads.error_diagnostics, loads.ERROR_DIAGNOSTICS_SQL),
    (loads.import_lab_results, loads.IMPORT_LAB_RESULTS_SQL),
    (loads.daily_etl_run, loads.DAILY_ETL_RUN_SQL),
    (loads.load_audit_log, loads.LOAD_AUDIT_LOG_SQL),
    (loads.unplanned_stop_intake, loads.UNPLANNED_STOP_INTAKE_SQL),
    (summaries.refresh_daily_kpi, summaries.REFRESH_DAILY_KPI_SQL),
    (summaries.refresh_shift_summary, summaries.REFRESH_SHIFT_SUMMARY_SQL),
    (summaries.report_new_dates, summaries.REPORT_NEW_DATES_SQL),
    (summaries.backfill_month_report, summaries.BACKFILL_MONTH_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_every_distinct_staged_row_gets_one_outcome(spark, odd, tmp_path):
    out = loads.load_daily_production(spark, odd, store_path=str(tmp_path))
    staged = spark.read.parquet(os.path.join(odd, "staging_daily_production.parquet")).distinct().count()
    assert out.count() == staged
    counts = {r.outcome: r["count"] for r in out.groupBy("outcome").count().collect()}
    loaded = spark.read.parquet(str(tmp_path / "fact_production")).count()
    rejected = spark.read.parquet(str(tmp_path / "staging_rejects")).count()
    assert counts.get("loaded", 0) == loaded
    assert counts.get("rejected", 0) == rejected
    ids = spark.read.parquet(str(tmp_path / "fact_production")).select("production_id")
    assert ids.distinct().count() == loaded


def _root_with_empty_staging(spark, source: str, tmp_path) -> str:
    root = tmp_path / "tables"
    root.mkdir()
    for name in os.listdir(source):
        if name != "staging_daily_production.parquet":
            os.symlink(os.path.join(source, name), root / name)
    staging = spark.read.parquet(os.path.join(source, "staging_daily_production.parquet"))
    staging.limit(0).write.parquet(str(root / "staging_daily_production.parquet"))
    return str(root)


def test_load_fails_on_empty_staging(spark, odd, tmp_path):
    root = _root_with_empty_staging(spark, odd, tmp_path)
    with pytest.raises(ValueError):
        loads.load_daily_production(spark, root, store_path=str(tmp_path / "out"))


def test_reload_deletes_the_day_even_without_valid_rows(spark, odd, tmp_path):
    root = _root_with_empty_staging(spark, odd, tmp_path)
    state, counts = loads.replace_day(spark, root, 20240315, store_path=str(tmp_path / "out"))
    assert state.filter(F.col("date_id") == 20240315).count() == 0
    before = spark.read.parquet(os.path.join(odd, "fact_production.parquet"))
    row = counts.first()
    assert row.deleted == before.filter(F.col("date_id") == 20240315).count()
    assert row.inserted == 0
    assert state.count() == before.count() - row.deleted


def test_reload_keeps_other_days_and_counts(spark, sf, tmp_path):
    state, counts = loads.replace_day(spark, sf, store_path=str(tmp_path))
    row = counts.first()
    before = spark.read.parquet(os.path.join(sf, "fact_production.parquet")).count()
    assert state.count() == before - row.deleted + row.inserted
    assert state.select("production_id").distinct().count() == state.count()


def test_batches_leave_no_row_of_a_rolled_back_batch(spark, odd, tmp_path):
    verdicts = loads.load_batches(spark, odd, str(tmp_path))
    loaded = spark.read.parquet(str(tmp_path / "fact_production"))
    expected = verdicts.agg(F.sum("loaded_rows")).first()[0] or 0
    assert loaded.count() == expected
    bad_days = [r.batch_day for r in verdicts.filter(F.col("verdict") == "rolled_back").collect()]
    assert loaded.filter(F.col("load_batch").isin(bad_days)).count() == 0


def test_lab_import_rules_on_made_up_rows(spark, tmp_path):
    # Made-up lab rows that exercise each rule once.
    rows = [
        (1, " Mine A ", "15-03-2024", " 61.5 ", "7.2", "NEW", None),
        (2, "Mine B", "15-03-2024", "61.5", "7.2", "NEW", None),
        (3, "Mine A", "31-02-2024", "61.5", "7.2", "NEW", None),
        (4, "Mine A", "2024-03-15", "61.5", "7.2", "NEW", None),
        (5, "Mine A", None, "6,5", "7.2", "NEW", None),
        (6, "Mine A", "01-01-2024", "-0.5", "7.2", "NEW", None),
        (7, "Mine A", "01-01-2024", "100", "", "NEW", None),
        (8, "Mine A", "01-01-2024", None, "101", "NEW", None),
        (9, "mine a", "01-01-2024", "50", "5", "NEW", None),
        (10, "Mine A", "01-01-2024", "50", "5", "VALID", None),
        (11, None, "01-01-2024", "50", "5", "NEW", None),
    ]
    root = tmp_path / "lab"
    root.mkdir()
    spark.createDataFrame(rows, "row_id bigint, mine_name string, sample_date string, fe_content string, "
                                "moisture string, status string, error_msg string").write.parquet(
        str(root / "staging_lab_results.parquet"))
    spark.createDataFrame([(1, "Mine A  ", "A", "active")], "mine_id bigint, mine_name string, mine_code string, "
                                                            "status string").write.parquet(str(root / "dim_mine.parquet"))
    out = {r.row_id: (r.status, r.error_msg, r.fe_content) for r in
           loads.import_lab_results(spark, str(root), store_path=str(tmp_path / "out")).collect()}
    assert out[1][:2] == ("VALID", None) and float(out[1][2]) == 61.5
    assert out[2][1] == "unknown mine"
    assert out[3][1] == "bad date"
    assert out[4][1] == "bad date"
    assert out[5][1] == "fe not numeric"
    assert out[6][1] == "fe out of range"
    assert out[7][1] == "moisture not numeric"
    assert out[8][:2] == ("ERROR", "moisture out of range")
    assert out[9][1] == "unknown mine"
    assert 10 not in out
    assert out[11][1] == "unknown mine"
    staged = {r.row_id: r.status for r in spark.read.parquet(str(tmp_path / "out" / "staging_lab_results")).collect()}
    assert staged[10] == "VALID" and staged[2] == "ERROR" and staged[1] == "VALID"
    counts = spark.read.parquet(str(tmp_path / "out" / "import_counts")).first()
    assert (counts.processed, counts.valid, counts.errors) == (10, 1, 9)


def test_etl_restart_on_the_same_folder_gives_the_same_tables(spark, odd, tmp_path):
    first = sorted(tuple(r) for r in loads.daily_etl_run(spark, odd, store_path=str(tmp_path)).collect())
    again = sorted(tuple(r) for r in loads.daily_etl_run(spark, odd, store_path=str(tmp_path)).collect())
    assert first == again
    assert spark.read.parquet(str(tmp_path / "staging_daily_production")).count() == 0


def test_shift_summary_version_rises_on_refresh(spark, sf, tmp_path):
    first = summaries.refresh_shift_summary(spark, sf, store_path=str(tmp_path))
    assert {r.version for r in first.collect()} == {1}
    second = summaries.refresh_shift_summary(spark, sf, store_path=str(tmp_path))
    assert {r.version for r in second.collect()} == {2}


def test_report_new_dates_appends_each_date_once(spark, sf, tmp_path):
    assert summaries.report_new_dates(spark, sf, store_path=str(tmp_path)).count() == 7
    assert summaries.report_new_dates(spark, sf, store_path=str(tmp_path)).count() == 0


def test_backfill_rerun_keeps_one_row_per_day(spark, sf, tmp_path):
    summaries.backfill_month_report(spark, sf, store_path=str(tmp_path))
    summaries.backfill_month_report(spark, sf, store_path=str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "month_report" / "version=2"))
    assert stored.count() == 29
    assert stored.select("report_date").distinct().count() == 29


def test_daily_kpi_error_keeps_stored_measures(spark, sf, tmp_path):
    rows, counts = summaries.refresh_kpi(spark, sf, 20240315, str(tmp_path))
    assert rows.count() == spark.read.parquet(os.path.join(sf, "dim_mine.parquet")).count()
    assert counts.first().inserted == rows.count()
    _, again = summaries.refresh_kpi(spark, sf, 20240315, str(tmp_path))
    assert again.first().updated == rows.count()


def _kpi_tables(spark, folder, tons: float) -> str:
    """A two-mine warehouse with one production row per mine on 2024-03-15;
    mine 2's tons are ``tons`` (made up for the test)."""
    folder.mkdir()
    spark.createDataFrame([(1,), (2,)], "mine_id bigint").write.parquet(str(folder / "dim_mine.parquet"))
    spark.createDataFrame([(10, 1), (20, 2)], "equipment_id bigint, mine_id bigint").write.parquet(
        str(folder / "dim_equipment.parquet"))
    spark.createDataFrame([(20240315, 1, 10, 100.0, 6.0), (20240315, 2, 20, tons, 6.0)],
                          "date_id int, mine_id bigint, equipment_id bigint, tons_mined double, "
                          "operating_hours double").select(
        "date_id", "mine_id", "equipment_id", F.col("tons_mined").cast("decimal(18,2)").alias("tons_mined"),
        F.col("operating_hours").cast("decimal(18,2)").alias("operating_hours")).write.parquet(
        str(folder / "fact_production.parquet"))
    spark.createDataFrame([(20240315, 20, 90.0)], "date_id int, equipment_id bigint, duration_min double").select(
        "date_id", "equipment_id", F.col("duration_min").cast("decimal(18,2)").alias("duration_min")).write.parquet(
        str(folder / "fact_equipment_downtime.parquet"))
    spark.createDataFrame([(20240315, 2, 61.25)], "date_id int, mine_id bigint, fe_content double").select(
        "date_id", "mine_id", F.col("fe_content").cast("decimal(18,2)").alias("fe_content")).write.parquet(
        str(folder / "fact_ore_quality.parquet"))
    return str(folder)


def test_daily_kpi_error_keeps_the_stored_measures(spark, tmp_path):
    store_path = str(tmp_path / "store")
    good = _kpi_tables(spark, tmp_path / "good", 80.0)
    summaries.refresh_kpi(spark, good, 20240315, store_path)
    bad = _kpi_tables(spark, tmp_path / "bad", -5.0)
    rows, counts = summaries.refresh_kpi(spark, bad, 20240315, store_path)
    by_mine = {r.mine_id: r for r in rows.collect()}
    assert by_mine[2].status == "ERROR" and by_mine[2].tons_mined is None and by_mine[2].error_detail
    assert by_mine[1].status == "OK" and float(by_mine[1].tons_mined) == 100.0
    c = counts.first()
    assert (c.inserted, c.updated, c.errors) == (0, 2, 1)
    stored = {r.mine_id: r for r in spark.read.parquet(f"{store_path}/daily_kpi/version=2").collect()}
    assert stored[2].status == "ERROR"
    assert float(stored[2].tons_mined) == 80.0
    assert stored[2].oee_percent == 50.0 and stored[2].downtime_hours == 1.5 and stored[2].quality_score == 61.25


def test_error_log_round_trips_the_failing_rows(spark, odd, tmp_path):
    import json

    log = loads.staging_error_log(spark, odd, store_path=str(tmp_path)).collect()
    diag = {r.staging_id: r for r in spark.read.parquet(str(tmp_path / "staging_diagnostics")).collect()}
    assert sorted(r.log_id for r in log) == list(range(1, len(diag) + 1))
    for r in log:
        params = json.loads(r.parameters)
        row = diag[params["staging_id"]]
        assert r.sqlstate == row.sqlstate and r.source == "staging_daily_production"
        assert set(params) == set(loads.STAGING_COLUMNS)
        assert params["equipment_id"] == row.equipment_id and params["operator_id"] == row.operator_id
        assert r.detail == f"{row.field} = {row.value if row.value is not None else 'NULL'}"
    again = sorted(r.log_id for r in loads.staging_error_log(spark, odd, store_path=str(tmp_path)).collect())
    assert again == list(range(len(diag) + 1, 2 * len(diag) + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_navigation_flag_update_matches_sql(spark, data_dir, scale, tmp_path):
    from quarry.plans import table_changes

    root = os.path.join(data_dir, scale)
    assert_matches_sql(table_changes.navigation_flag_update(spark, root, store_path=str(tmp_path)),
                       table_changes.NAVIGATION_FLAG_UPDATE_SQL, root)
    state = spark.read.parquet(str(tmp_path / "dim_equipment"))
    before = spark.read.parquet(os.path.join(root, "dim_equipment.parquet"))
    assert state.count() == before.count()
    assert state.filter(F.col("has_navigation").isNull()).count() == before.filter(
        F.col("has_navigation").isNull()).count()


def test_archive_is_stamped_with_the_run_time(spark, odd, tmp_path):
    import datetime as dt

    from quarry.plans import telemetry

    stamp = dt.datetime(2025, 1, 2, 3, 4, 5)
    archived = telemetry.archive_bad_telemetry(spark, odd, stamp, str(tmp_path))
    assert {r.archived_at for r in archived.select("archived_at").distinct().collect()} <= {stamp}
    live = spark.read.parquet(str(tmp_path / "fact_equipment_telemetry"))
    total = spark.read.parquet(os.path.join(odd, "fact_equipment_telemetry.parquet")).count()
    assert live.count() + archived.count() == total
    assert live.filter(F.col("quality_flag") == "ERROR").count() == 0
