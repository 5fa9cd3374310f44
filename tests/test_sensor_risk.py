"""Readings that rank high among their sensor's values."""

from __future__ import annotations

import re

import pytest

from quarry.plans import telemetry
from quarry.sources.warehouse import table_path


@pytest.fixture()
def root(spark, tmp_path):
    """Twenty rising values of sensor 1 over three months, one of them twice, and readings without date, sensor or value."""
    rows = [(i, 20240101 + 100 * (i % 3) + i // 3, 1, float(i)) for i in range(1, 21)]
    rows += [rows[-1], (30, None, 1, 40.0), (31, None, 1, 50.0), (32, 20240101, None, 60.0), (33, 20240101, 1, None), (34, 20240101, 2, 7.0)]
    spark.createDataFrame(rows, "telemetry_id bigint, date_id bigint, sensor_id bigint, v double").selectExpr(
        "telemetry_id", "date_id", "0 time_id", "sensor_id", "cast(v as decimal(18,2)) sensor_value").write.parquet(
        table_path(str(tmp_path), "fact_equipment_telemetry"))
    return str(tmp_path)


def test_high_readings_with_nulls_and_repeats(spark, root):
    found = sorted(telemetry.sensor_risk(spark, root).collect())
    # Of 23 ranked readings, the repeated one has 19 below it. Those without a date follow only each other.
    assert [(r.telemetry_id, r.pct_rank, r.label) for r in found] == [
        (20, 0.8636, "warning"), (20, 0.8636, "warning"), (30, 0.9545, "danger"), (31, 1.0, "danger")]
    assert [(r.mean8, r.delta) for r in found[2:]] == [(40.0, None), (45.0, 10)]


def test_low_readings_are_dropped_before_the_shuffle_to_their_ranks(spark, root):
    large = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    usual = {name: spark.conf.get(name) for name in large}
    try:
        for name, value in large.items():
            spark.conf.set(name, value)
        plan = telemetry.sensor_risk(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    to_ranks = plan[re.search(r"Exchange hashpartitioning\(sensor_id#\w+, sensor_value#\w+,", plan).end():]
    assert "Filter ((sensor_value" in to_ranks[:to_ranks.index("Window")]
