"""Tons of every mine a week ahead, with a likely range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import key_to_date
from quarry.plans.common import production

KNOWN_FROM, FORECAST_FROM, FORECAST_TO = dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 12, 31)
USUAL_WEEKS, ERROR_WEEKS = 26, 52
# Earlier forecasts stand on too few days to tell how large errors usually are.
LEAST_WEEKS = 6


def mine_days(spark: SparkSession, root: str, known_from: dt.date, forecast_from: dt.date, forecast_to: dt.date) -> DataFrame:
    """Tons of every day and mine that produced before ``forecast_from``; 0 on idle days."""
    mined = production(spark, root, ["mine_id", "tons_mined"], known_from, forecast_to).groupBy(
        "mine_id", key_to_date("date_id").alias("day")).agg(F.sum("tons_mined").alias("tons"))
    mines = mined.filter(F.col("day") < F.lit(forecast_from)).select("mine_id").distinct()
    grid = mines.withColumn("day", F.explode(F.sequence(F.lit(known_from), F.lit(forecast_to), F.expr("INTERVAL 1 DAY"))))
    return grid.join(mined, ["mine_id", "day"], "left").select(
        "mine_id", "day", F.coalesce("tons", F.lit(0)).cast("decimal(28,2)").alias("actual_tons"))


def tons_forecast(spark: SparkSession, root: str, known_from: dt.date = KNOWN_FROM,
                  forecast_from: dt.date = FORECAST_FROM, forecast_to: dt.date = FORECAST_TO) -> DataFrame:
    """Tons that each mine will bring on a day, from production a week before it and earlier.

    The forecast is the mean of the same weekday over the last USUAL_WEEKS weeks.
    The range adds what earlier forecasts for that weekday were off by, without
    the tenth that was furthest off on either side, so it holds about 80% of the
    actual values. Mines without production before ``forecast_from`` are left out.
    """
    same_weekday = Window.partitionBy("mine_id", F.dayofweek("day")).orderBy("day")
    usual, errors = same_weekday.rowsBetween(-USUAL_WEEKS, -1), same_weekday.rowsBetween(-ERROR_WEEKS, -1)
    tons = F.col("actual_tons").cast("double")
    days = mine_days(spark, root, known_from, forecast_from, forecast_to).select(
        "*", F.avg(tons).over(usual).alias("forecast_tons"), F.count("*").over(usual).alias("weeks"))
    off = F.when(F.col("weeks") >= LEAST_WEEKS, tons - F.col("forecast_tons"))
    bound = lambda share: F.col("forecast_tons") + F.coalesce(F.percentile(off, F.lit(share)).over(errors), F.lit(0.0))
    ranged = days.select("*", bound(0.1).alias("low"), bound(0.9).alias("high"))
    return ranged.filter(F.col("day") >= F.lit(forecast_from)).select(
        "mine_id", "day", "forecast_tons", F.least("forecast_tons", F.greatest("low", F.lit(0.0))).alias("low_tons"),
        F.greatest("forecast_tons", "high").alias("high_tons"), "actual_tons")
