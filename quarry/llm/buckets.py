"""Rows that share a bucket, dealt into units of bounded size for pairwise work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored


def pair_units(entries: DataFrame, max_rows: int) -> DataFrame:
    """``entries`` (bucket, item, ...) with ``unit`` and ``block``, so that each pair of a bucket meets in one unit.

    Small buckets share a unit. A bucket of over ``max_rows`` rows is cut into
    blocks, and each unit holds two of its blocks: pairs within a block belong
    to the unit that has only this one. No unit gets many more than twice
    ``max_rows`` rows, however many rows a bucket has.
    """
    counts = stored(entries.groupBy("bucket").agg(F.count("*").alias("n")), "bucket-counts")
    n_units = int((counts.agg(F.sum("n")).head()[0] or 0) / max_rows) + 1
    large = counts.filter(F.col("n") > max_rows).select("bucket", F.ceil(F.col("n") / max_rows).alias("blocks"))
    dealt = entries.join(large, "bucket", "left").withColumn(
        "block", F.pmod(F.xxhash64("item"), F.coalesce("blocks", F.lit(1))))
    zero = F.lit(0).cast("long")
    dealt = dealt.withColumn("other", F.explode(F.sequence(zero, F.coalesce("blocks", F.lit(1)) - 1)))
    unit = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("bucket"), F.lit(n_units))).otherwise(
        F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
    return dealt.withColumn("unit", unit).drop("blocks", "other")
