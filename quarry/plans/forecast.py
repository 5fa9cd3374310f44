"""Weekly chance of an unplanned stop for each machine, learned from the year before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import key_to_date
from quarry.operators import store
from quarry.plans.common import dim, downtime, production, telemetry
from quarry.session import fresh_dir

LEARN_FROM, FORECAST_FROM, FORECAST_TO = dt.date(2023, 1, 2), dt.date(2024, 1, 1), dt.date(2024, 12, 23)
RECENT_WEEKS = 4
# Weeks of average behaviour that a machine's own record is mixed with, so short records don't count for much.
PRIOR_WEEKS = 8
FEATURES = ["failed_share", "recent_share", "stops_a_week", "alarms_a_week", "recent_hours"]


def machine_weeks(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Unplanned stops, alarms and operating hours of every machine in each week from ``start`` to ``end``.

    Facts are counted per machine and day or week before they meet the grid of
    weeks, so a busy machine is one row a week.
    """
    def week(day):
        return F.to_date(F.date_trunc("week", day)).alias("week_start")

    def weekly(days: DataFrame, value: str) -> DataFrame:
        return days.groupBy("equipment_id", week(key_to_date("date_id"))).agg(F.sum(value).alias(value))

    stops = (downtime(spark, root, ["equipment_id", "start_time", "is_planned"]).filter(~F.col("is_planned"))
             .groupBy("equipment_id", week(F.to_date("start_time"))).agg(F.count("*").alias("stops")))
    alarms = telemetry(spark, root, ["equipment_id", "date_id", "is_alarm"]).filter("is_alarm").groupBy(
        "equipment_id", "date_id").agg(F.count("*").alias("alarms"))
    hours = production(spark, root, ["equipment_id", "date_id", "operating_hours"]).groupBy(
        "equipment_id", "date_id").agg(F.sum("operating_hours").cast("double").alias("hours"))
    grid = dim(spark, root, "equipment", ["equipment_id"]).withColumn(
        "week_start", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 7 DAYS"))))
    for counted in (stops, weekly(alarms, "alarms"), weekly(hours, "hours")):
        grid = grid.join(counted, ["equipment_id", "week_start"], "left")
    return grid.fillna(0, ["stops", "alarms", "hours"])


def with_history(weeks: DataFrame, usual: float) -> DataFrame:
    """``weeks`` with ``failed`` and the features, which only look at earlier weeks of the machine.

    ``usual`` is the share of machine-weeks with a failure that a machine without a record is given.
    """
    in_order = Window.partitionBy("equipment_id").orderBy("week_start")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    recent = in_order.rowsBetween(-RECENT_WEEKS, -1)
    failed = (F.col("stops") > 0).cast("double")

    def mixed(value, over, prior):
        total = F.coalesce(F.sum(value).over(over), F.lit(0.0)) + prior * PRIOR_WEEKS
        return total / (F.count("*").over(over) + PRIOR_WEEKS)

    return weeks.select(
        "equipment_id", "week_start", (F.col("stops") > 0).alias("failed"),
        mixed(failed, before, usual).alias("failed_share"), mixed(failed, recent, usual).alias("recent_share"),
        F.log1p(mixed(F.col("stops"), before, usual)).alias("stops_a_week"),
        F.log1p(mixed(F.col("alarms"), recent, 0)).alias("alarms_a_week"),
        F.log1p(F.greatest(mixed(F.col("hours"), recent, 0), F.lit(0))).alias("recent_hours"))


def failure_forecast(spark: SparkSession, root: str, learn_from: dt.date = LEARN_FROM,
                     forecast_from: dt.date = FORECAST_FROM, forecast_to: dt.date = FORECAST_TO) -> DataFrame:
    """Chance that each machine has an unplanned stop in a week, and whether it had one.

    All dates are Mondays. A logistic model learns on the weeks before
    ``forecast_from`` from each machine's earlier stops, alarms and operating
    hours. Nothing from a forecast week or later enters its probability.
    """
    base = fresh_dir(spark, "failure_forecast")
    store.overwrite(machine_weeks(spark, root, learn_from, forecast_to), f"{base}/weeks")
    weeks = store.read(spark, f"{base}/weeks")
    known = weeks.filter(F.col("week_start") < F.lit(forecast_from))
    usual = known.agg(F.avg((F.col("stops") > 0).cast("double"))).first()[0]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_history(weeks, usual or 0.0))
    wanted = rows.filter(F.col("week_start") >= F.lit(forecast_from))
    if not usual or usual == 1:
        # One outcome only: there is nothing to tell machines apart by.
        chance = F.lit(float(usual or 0))
    else:
        learned = rows.filter(F.col("week_start") < F.lit(forecast_from)).withColumn("label", F.col("failed").cast("double"))
        wanted = LogisticRegression(regParam=0.001, maxIter=50).fit(learned).transform(wanted)
        chance = vector_to_array("probability")[1]
    return wanted.select("equipment_id", "week_start", chance.alias("probability"), "failed")
