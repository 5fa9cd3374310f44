"""Consecutive ids across partitions equal a brute-force numbering, at sizes
where Spark merges small partitions and samples ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import changes
from quarry.operators.changes import consecutive_ids


@pytest.mark.parametrize("n", [0, 5_000, 200_000])
def test_ids_follow_the_order_and_no_row_is_lost(spark, n):
    rows = spark.range(0, n, numPartitions=7).select(
        (F.col("id") * 7919 % 1_000_003).alias("code"), F.repeat(F.col("id").cast("string"), F.lit(20)).alias("payload"))
    offset = spark.createDataFrame([(100,)], "_offset bigint")
    got = consecutive_ids(rows, ["code"], "new_id", offset).select("code", "new_id").toPandas().sort_values("code")
    assert got["new_id"].tolist() == list(range(101, 101 + n))


def test_a_large_merge_inserts_every_new_code_once(spark):
    target = spark.createDataFrame([(1, "a", "old")], "id bigint, code string, name string")
    source = spark.range(100_000).select(F.format_string("c%07d", "id").alias("code"), F.lit("new").alias("name"))
    state = changes.merge_dimension(target, source, "code", ["name"], "id").toPandas()
    assert len(state) == 100_001
    assert sorted(state["id"]) == list(range(1, 100_002))
