"""How long machines run, and when sensors start to err."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.common import dim, downtime
from quarry.sources.warehouse import read_table


def stop_free_survival(spark: SparkSession, root: str) -> DataFrame:
    """The chance that a machine of each type runs so many days without another unplanned stop.

    A product-limit estimate: each stop opens a gap that lasts to the machine's
    next stop. The gap after its last stop is still open at the end of the
    table; it counts as at risk for as long as it has lasted.
    """
    stops = downtime(spark, root, ["equipment_id", "start_time", "is_planned"])
    end = stops.agg(F.to_date(F.max("start_time")).alias("end"))
    # Stops of one day are 0 days apart, so only their number matters, and a machine has a row a day at most.
    days = stops.filter("is_planned = false").groupBy("equipment_id", F.to_date("start_time").alias("day")).agg(
        F.count_distinct("start_time").alias("stops"))
    following = F.lead("day").over(Window.partitionBy("equipment_id").orderBy("day"))
    last = days.withColumn("next", following).crossJoin(F.broadcast(end))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    gaps = last.select("equipment_id", F.inline(F.array(
        F.struct(F.lit(0).alias("days"), (F.col("stops") - 1).alias("gaps"), (F.col("stops") - 1).alias("ended")),
        F.struct(F.datediff(F.coalesce("next", "end"), "day").alias("days"), one.alias("gaps"),
                 F.when(F.col("next").isNotNull(), one).otherwise(none).alias("ended")))))
    lengths = gaps.join(dim(spark, root, "equipment", ["equipment_id", "type_code"]), "equipment_id").groupBy("type_code", "days").agg(
        F.sum("gaps").alias("gaps"), F.sum("ended").alias("ended"))
    longer = Window.partitionBy("type_code").orderBy(F.desc("days"))
    shorter = Window.partitionBy("type_code").orderBy("days")
    return (lengths.withColumn("at_risk", F.sum("gaps").over(longer)).filter("ended > 0")
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
            .select("type_code", "days", "at_risk", "ended", "survival"))


STOP_FREE_SURVIVAL_SQL = """
WITH s AS (SELECT DISTINCT equipment_id, start_time FROM fact_equipment_downtime WHERE is_planned = FALSE),
m AS (SELECT MAX(start_time)::DATE AS finish FROM fact_equipment_downtime),
g AS (SELECT equipment_id, start_time::DATE AS day,
             LEAD(start_time::DATE) OVER (PARTITION BY equipment_id ORDER BY start_time) AS next FROM s),
l AS (SELECT e.type_code, COALESCE(next, finish) - day AS days, next IS NOT NULL AS ended
      FROM g JOIN dim_equipment e USING (equipment_id), m),
c AS (SELECT type_code, days, COUNT(*) AS gaps, COUNT(*) FILTER (WHERE ended) AS ended FROM l GROUP BY 1, 2),
r AS (SELECT *, SUM(gaps) OVER (PARTITION BY type_code ORDER BY days DESC) AS at_risk FROM c)
SELECT type_code, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, ended,
       PRODUCT(1 - ended / at_risk) OVER (PARTITION BY type_code ORDER BY days) AS survival
FROM r WHERE ended > 0
"""


def best_runs(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where the runs of the cheapest division begin: squared distances to each run's mean, plus ``penalty`` a run.

    Of equally good divisions the one with fewer runs counts, then the one
    whose first differing run begins earlier. Worked out from the end. Where
    it is better to begin another run at some place than to go on to a later
    end, runs that could stop at that place no longer try this end.
    """
    n = len(values)
    values = values - values.mean() if n else values
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values * values))
    slack = 1e-9 * (1 + squares[-1] + penalty)
    cost, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -penalty
    ends, tried_from = np.array([n]), np.array([0])
    for start in range(n - shortest, -1, -1):
        if (ready := start + shortest) < n and np.isfinite(cost[ready]):
            ends, tried_from = np.append(ends, ready), np.append(tried_from, 0)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + cost[ends] + penalty
        good = total <= total.min() + slack
        fewest = good & (runs[ends] == runs[ends][good].min())
        following[start] = ends[fewest].min()
        cost[start], runs[start] = total.min(), runs[following[start]] + 1
        worse = spread + cost[ends] > cost[start] + slack
        tried_from[worse] = np.maximum(tried_from[worse], start - shortest + 1)
        ends, tried_from = ends[tried_from < start], tried_from[tried_from < start]
    begins, at = [], 0
    while at < n:
        begins.append(at)
        at = following[at]
    return begins


def level_shifts(checks: DataFrame, shortest: int = 5, penalty: float = 30.0) -> DataFrame:
    """Days on which the daily mean of ``deviation_pct`` went to another level, with the levels before and after.

    ``checks`` has sensor_id, checked_at and deviation_pct. Spark reduces it to
    a value for each sensor and day first, so a sensor with many checks has a
    row a day at most.
    """
    daily = checks.dropna(subset=["deviation_pct"]).groupBy("sensor_id", F.to_date("checked_at").alias("day")).agg(
        F.avg(F.col("deviation_pct").cast("double")).alias("level"))
    series = daily.groupBy("sensor_id").agg(F.array_sort(F.collect_list(F.struct("day", "level"))).alias("series")).filter(
        F.size("series") >= 2 * shortest)

    def shifts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for levels in batch:
                begins = best_runs(np.asarray(levels, float), shortest, penalty)
                means = [float(np.mean(levels[a:b])) for a, b in zip(begins, [*begins[1:], len(levels)])]
                found.append([{"place": int(at), "before": before, "after": after}
                              for at, before, after in zip(begins[1:], means, means[1:])])
            yield pd.Series(found)

    shift = F.pandas_udf(shifts, "array<struct<place int, before double, after double>>")(F.col("series.level"))
    return series.select("sensor_id", "series", F.explode(shift).alias("shift")).select(
        "sensor_id", F.get("series.day", F.col("shift.place")).alias("shifted_on"),
        F.col("shift.before").alias("level_before"), F.col("shift.after").alias("level_after"))


def sensor_level_shifts(spark: SparkSession, root: str, shortest: int = 5, penalty: float = 30.0) -> DataFrame:
    """When each sensor's error jumped to another level, and by how much."""
    checks = read_table(spark, root, "fact_sensor_checks", ["sensor_id", "checked_at", "deviation_pct"])
    return level_shifts(checks, shortest, penalty)
