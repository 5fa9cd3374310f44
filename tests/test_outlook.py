"""The forecast of tons against the mean of the year before, and against changes that it can't know of."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import outlook


def test_forecast_beats_the_mean_and_its_range_holds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = outlook.tons_forecast(spark, root).toPandas().astype({"actual_tons": float})
    days = outlook.mine_days(spark, root, outlook.KNOWN_FROM, outlook.FORECAST_FROM, outlook.FORECAST_TO)
    means = days.filter("day < '2024-01-01'").groupBy("mine_id").agg(F.avg("actual_tons").cast("double").alias("mean")).toPandas()
    usual = rows["mine_id"].map(means.set_index("mine_id")["mean"])
    assert len(rows) == 366 * len(means)
    error, simple = (rows["actual_tons"] - rows["forecast_tons"]).abs().mean(), (rows["actual_tons"] - usual).abs().mean()
    inside = rows["actual_tons"].between(rows["low_tons"], rows["high_tons"]).mean()
    assert error < 0.9 * simple, (error, simple, inside)
    assert 0.7 < inside < 0.9, (error, simple, inside)


def test_later_production_changes_no_forecast(spark, odd, tmp_path):
    mined = spark.read.parquet(os.path.join(odd, "fact_production.parquet"))
    # Production from 10 June on is doubled, so forecasts up to 16 June must stay.
    mined.union(mined.filter("date_id >= 20240610")).write.parquet(str(tmp_path / "fact_production.parquet"))

    def forecasts(root, until):
        return {(r.mine_id, r.day): (r.forecast_tons, r.low_tons, r.high_tons)
                for r in outlook.tons_forecast(spark, root).filter(F.col("day") <= F.lit(until)).collect()}

    before = forecasts(odd, "2024-06-16")
    assert before == forecasts(str(tmp_path), "2024-06-16")
    assert all(low <= forecast <= high for forecast, low, high in before.values())
    assert forecasts(odd, "2024-06-17") != forecasts(str(tmp_path), "2024-06-17")


def test_no_production_gives_no_rows(spark, sf, tmp_path):
    spark.read.parquet(os.path.join(sf, "fact_production.parquet")).limit(0).write.parquet(str(tmp_path / "fact_production.parquet"))
    assert outlook.tons_forecast(spark, str(tmp_path)).count() == 0
