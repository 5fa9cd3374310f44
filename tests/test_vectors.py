"""Small hand-made inputs with known answers: rate and OEE formulas, band
edges, set comparisons with empty and NULL-holding sets, transfers and
upserts. All rows here are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.numeric import oee, safe_rate
from quarry.operators import changes, joins
from quarry.plans.downtime import downtime_class


def _one(spark, df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_oee_vectors(spark):
    df = spark.createDataFrame([(10, 12, 80, 100), (12, 12, 100, 100), (8, 12, 0, 100), (8, 0, 100, 100)],
                               "h int, p int, t int, g int")
    got = _one(spark, df, oee(F.col("h").cast("decimal(18,2)"), F.col("p"), F.col("t").cast("decimal(18,2)"),
                              F.col("g")))
    assert got == [66.7, 100.0, 0.0, None]


def test_safe_rate_vectors(spark):
    df = spark.createDataFrame([(150, 8), (150, 0), (None, 8)], "t int, h int")
    got = _one(spark, df, safe_rate(F.col("t").cast("decimal(18,2)"), F.col("h").cast("decimal(18,2)")))
    assert got == [18.75, 0.0, None]


@pytest.mark.parametrize("minutes,label", [(14.49, "micro"), (14.5, "short"), (60.0, "short"), (60.5, "medium"),
                                           (240.49, "medium"), (240.5, "long"), (480.0, "long"), (480.5, "critical"),
                                           (None, "unknown")])
def test_duration_band_edges(spark, minutes, label):
    df = spark.createDataFrame([(minutes,)], "m double").select(F.col("m").cast("decimal(18,2)").alias("m"))
    assert _one(spark, df, downtime_class(F.col("m"))) == [label]


def test_greater_than_all_with_empty_and_null_sets(spark):
    rows = spark.createDataFrame([(1, 10), (2, 50)], "id int, v int")
    empty = spark.createDataFrame([], "v int")
    with_null = spark.createDataFrame([(5,), (None,)], "v int")
    plain = spark.createDataFrame([(20,)], "v int")
    assert sorted(r.id for r in joins.greater_than_all(rows, "v", empty, "v").collect()) == [1, 2]
    assert joins.greater_than_all(rows, "v", with_null, "v").count() == 0
    assert [r.id for r in joins.greater_than_all(rows, "v", plain, "v").collect()] == [2]


def test_not_in_three_valued_rule(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    empty = spark.createDataFrame([], "k int")
    assert joins.not_in(left, with_null, "k", drop_nulls=False).count() == 0
    assert [r.k for r in joins.not_in(left, with_null, "k", drop_nulls=True).collect()] == [2]
    assert joins.not_in(left, empty, "k", drop_nulls=False).count() == 3


def test_transfer_batches(spark):
    balances = spark.createDataFrame([(1, Decimal("1000")), (2, Decimal("500"))],
                                     "equipment_id bigint, balance_tons decimal(28,2)")
    first = changes.transfer(balances, spark.createDataFrame([(1, 2, Decimal("200"))],
                                                             "from_id bigint, to_id bigint, amount decimal(28,2)"),
                             "equipment_id", "balance_tons", "from_id", "to_id", "amount")
    after = {r.equipment_id: (float(r.balance_tons), r.applied) for r in first.collect()}
    assert after == {1: (800.0, True), 2: (700.0, True)}
    second = changes.transfer(first.drop("applied"), spark.createDataFrame(
        [(2, 1, Decimal("1500"))], "from_id bigint, to_id bigint, amount decimal(28,2)"),
        "equipment_id", "balance_tons", "from_id", "to_id", "amount")
    assert {r.equipment_id: (float(r.balance_tons), r.applied) for r in second.collect()} == {
        1: (800.0, False), 2: (700.0, False)}


def test_upsert_keeps_ids_and_adds_new_numbers(spark):
    target = spark.createDataFrame(
        [(200, "T-1", "Ivanov", "driver", "3"), (201, "T-2", "Petrov", "driver", "2"),
         (202, "T-3", "Sidorov", "loader", "1")],
        "operator_id bigint, tab_number string, last_name string, position string, qualification string")
    source = spark.createDataFrame(
        [("T-1", None, "foreman", "4"), ("T-2", None, "foreman", None), ("T-9", "Novikov", "trainee", None)],
        "tab_number string, last_name string, position string, qualification string")
    out = {r.tab_number: r for r in changes.upsert(target, source, "tab_number", ["position", "qualification"],
                                                   "operator_id").collect()}
    assert (out["T-1"].operator_id, out["T-1"].last_name, out["T-1"].position, out["T-1"].qualification) == (
        200, "Ivanov", "foreman", "4")
    assert (out["T-2"].operator_id, out["T-2"].qualification) == (201, None)
    assert (out["T-3"].operator_id, out["T-3"].position) == (202, "loader")
    assert (out["T-9"].operator_id, out["T-9"].last_name) == (203, "Novikov")


def test_merge_refuses_a_source_with_a_repeated_key(spark):
    target = spark.createDataFrame([(1, "A", "x")], "id bigint, code string, name string")
    source = spark.createDataFrame([("A", "y"), ("A", "z"), ("B", "w")], "code string, name string")
    with pytest.raises(Exception, match="duplicate key in merge source"):
        changes.merge_dimension(target, source, "code", ["name"], "id").collect()
