"""Messages are posted once, and a forecast looks at the past only."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import forecast, postings
from quarry.sources.warehouse import TABLES

MESSAGE = "message_id string, date_id int, mine_ids array<bigint>, tons array<decimal(18,2)>"


def _totals(df):
    return {(r.mine_id, r.date_id): (float(r.total_tons), r.entries, r.messages) for r in df.collect()}


def test_messages_add_every_place_of_their_lists_once(spark, tmp_path):
    one = spark.sql("SELECT 'a' AS message_id, 20240101 AS date_id, array(1L, 2L, 1L) AS mine_ids, "
                    "array(5.00BD, -1.50BD, 2.00BD) AS tons")
    more = spark.sql("SELECT 'b' AS message_id, 20240101 AS date_id, array(2L) AS mine_ids, array(4.00BD) AS tons")
    first = {(1, 20240101): (7.0, 2, 1), (2, 20240101): (-1.5, 1, 1)}
    both = {(1, 20240101): (7.0, 2, 1), (2, 20240101): (2.5, 2, 2)}
    path = str(tmp_path)
    assert _totals(postings.post_messages(spark, one.unionByName(one), path)) == first
    assert _totals(postings.post_messages(spark, one, path)) == first
    assert _totals(postings.post_messages(spark, one.unionByName(more), path)) == both


def test_lists_of_different_lengths_stop_the_posting(spark, tmp_path):
    bad = spark.createDataFrame([("a", 20240101, [1, 2], [])], MESSAGE)
    with pytest.raises(Exception, match="different lengths"):
        postings.post_messages(spark, bad, str(tmp_path))


def test_forecast_beats_the_usual_share(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = forecast.failure_forecast(spark, root).collect()
    weeks = forecast.machine_weeks(spark, root, forecast.LEARN_FROM, forecast.FORECAST_FROM)
    usual = weeks.filter(F.col("week_start") < F.lit(forecast.FORECAST_FROM)).agg(
        F.avg((F.col("stops") > 0).cast("double"))).first()[0]
    loss = [-math.log(r.probability if r.failed else 1 - r.probability) for r in rows]
    constant = [-math.log(usual if r.failed else 1 - usual) for r in rows]
    assert sum(loss) < sum(constant)


def test_forecast_does_not_see_the_week_or_later(spark, sf, tmp_path):
    cut = "2024-06-03"
    for name in TABLES:
        table = spark.read.parquet(os.path.join(sf, f"{name}.parquet"))
        if name == "fact_equipment_downtime":
            table = table.filter(F.col("start_time") < F.lit(cut))
        elif name in ("fact_equipment_telemetry", "fact_production"):
            table = table.filter("date_id < 20240603")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    def until_cut(root):
        rows = forecast.failure_forecast(spark, root).filter(F.col("week_start") <= F.lit(cut)).collect()
        return {(r.equipment_id, r.week_start): round(r.probability, 9) for r in rows}

    assert until_cut(sf) == until_cut(str(tmp_path))


def test_every_machine_gets_a_probability_without_any_stops(spark, sf, tmp_path):
    for name in TABLES:
        table = spark.read.parquet(os.path.join(sf, f"{name}.parquet"))
        table = table.limit(0) if name.startswith("fact_") else table
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = forecast.failure_forecast(spark, str(tmp_path)).collect()
    assert len(rows) == 52 * spark.read.parquet(os.path.join(sf, "dim_equipment.parquet")).count()
    assert all(0 <= r.probability <= 1 and not r.failed for r in rows)
