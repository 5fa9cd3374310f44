"""Figures of any period from one small stored summary for each mine and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import key_to_date
from quarry.operators import store
from quarry.plans.common import production
from quarry.session import fresh_dir

# Sizes of the sketches: distinct counts within 1% and ranks within 0.4%, in most cases.
DISTINCT_BITS, RANK_SIZE = 14, 1000


def add_summaries(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Summarise the days of ``rows`` that have no stored summary yet, and return all summaries.

    Each has the number of rows, a sketch of the operators and one of the tons
    (in hundredths, so that quantiles are values that occurred).
    """
    if store.path_exists(spark, path):
        rows = rows.join(store.read(spark, path, ["date_id"]).distinct(), "date_id", "left_anti")
    store.append(rows.groupBy("mine_id", "date_id").agg(
        F.count("*").alias("production_rows"), F.hll_sketch_agg("operator_id", DISTINCT_BITS).alias("operators"),
        F.kll_sketch_agg_bigint((F.col("tons_mined") * 100).cast("long"), RANK_SIZE).alias("tons")), path)
    return store.read(spark, path)


def merge_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct operators and the middle of the tons for each of ``keys``, from summaries alone."""
    merged = summaries.groupBy(*keys).agg(F.sum("production_rows").alias("production_rows"),
                                          F.hll_union_agg("operators").alias("operators"), F.kll_merge_agg_bigint("tons").alias("tons"))
    return merged.select(*keys, "production_rows", F.hll_sketch_estimate("operators").alias("operators"),
                         (F.kll_sketch_get_quantile_bigint("tons", F.lit(0.5)).cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("median_tons"))


def rolling_operators(spark: SparkSession, root: str, days: int = 28, store_path: str | None = None) -> DataFrame:
    """For each mine and day with production: rows, about how many operators, and a usual shift's tons in the ``days`` up to it.

    With a ``store_path`` only days that are new there are read from the fact
    as a whole; every figure comes from the stored summaries.
    """
    base = store_path or fresh_dir(spark, "rolling_operators")
    facts = production(spark, root, ["mine_id", "date_id", "operator_id", "tons_mined"])
    summaries = add_summaries(spark, facts, f"{base}/mine_days").withColumn("day", key_to_date("date_id"))
    wanted = summaries.select("mine_id", "date_id", "day")
    counts_for = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    return merge_summaries(summaries.drop("date_id").withColumn("day", counts_for).join(wanted, ["mine_id", "day"]), ["mine_id", "date_id"])
