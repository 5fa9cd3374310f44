"""Day-chunked frames and histogram ranks equal the plain windows they
replace, on a series with gap days, sparse days, ties and one dominant key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.windows import percent_rank_by_histogram, with_previous_rows


def _series(spark):
    rnd = random.Random(7)
    rows, rid = [], 0
    for key, days in ((1, 40), (2, 12), (3, 1)):
        for day in range(days):
            if key == 2 and day % 3 == 1:
                continue  # a gap day
            per_day = 1 if day % 5 == 0 else (30 if key == 1 else 4)
            for t in range(per_day):
                rid += 1
                rows.append((key, 20240100 + day, t * 7 % 60, rid, float(rnd.randint(0, 9))))
    return spark.createDataFrame(rows, "k int, d int, t int, id int, v double")


def test_chunked_frames_equal_whole_series_frames(spark):
    df = _series(spark)
    order = ["d", "t", "id"]
    whole = Window.partitionBy("k").orderBy(*order)
    expected = {r.id: (r.m, r.s, r.p) for r in df.select(
        "id", F.avg("v").over(whole.rowsBetween(-7, 0)).alias("m"),
        F.stddev_samp("v").over(whole.rowsBetween(-7, 0)).alias("s"), F.lag("v", 3).over(whole).alias("p")).collect()}
    chunk = Window.partitionBy("k", "_chunk").orderBy(*order)
    got = {r.id: (r.m, r.s, r.p) for r in with_previous_rows(df, "k", "d", order, 7).select(
        "id", "_halo", F.avg("v").over(chunk.rowsBetween(-7, 0)).alias("m"),
        F.stddev_samp("v").over(chunk.rowsBetween(-7, 0)).alias("s"), F.lag("v", 3).over(chunk).alias("p"))
        .filter(~F.col("_halo")).collect()}
    assert got.keys() == expected.keys()
    for i, (m, s, p) in expected.items():
        gm, gs, gp = got[i]
        assert abs(gm - m) < 1e-9 and gp == p
        assert (gs is None and s is None) or abs(gs - s) < 1e-9


def test_rows_before_a_day_with_nulls_and_repeats(spark):
    rows = [(1, 1, 1), (1, 1, 2), (1, 1, 2), (1, 3, 4), (1, 9, 5), (1, 9, 6), (1, None, 7), (None, 1, 8), (None, 2, 9)]
    found = with_previous_rows(spark.createDataFrame(rows, "k int, d int, id int"), "k", "d", ["d", "id"], 2)
    assert sorted((r.k, r.d, r.id) for r in found.filter("not _halo and k = 1 and d is not null").collect()) == rows[:6]
    assert found.filter("not _halo").count() == len(rows)
    assert sorted(tuple(r) for r in found.filter("_halo").select("k", "_chunk", "d", "id").collect()) == [
        (1, 3, 1, 2), (1, 3, 1, 2), (1, 9, 1, 2), (1, 9, 3, 4)]


def test_chunks_shuffle_their_rows_once(spark):
    """Besides the rows themselves, only the last ones of each day are dealt out: by key, then by the day they precede."""
    order = ["d", "t", "id"]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        chunked = with_previous_rows(_series(spark), "k", "d", order, 7).withColumn(
            "m", F.avg("v").over(Window.partitionBy("k", "_chunk").orderBy(*order).rowsBetween(-7, 0)))
        plan = chunked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("ReusedExchange") == 1
    assert plan.count("- Exchange ") == 3


def test_histogram_rank_equals_percent_rank(spark):
    df = _series(spark)
    w = Window.partitionBy("k").orderBy("v")
    expected = {(r.k, r.v): r.pr for r in df.select("k", "v", F.percent_rank().over(w).alias("pr")).collect()}
    got = {(r.k, r.v): r.pct_rank for r in percent_rank_by_histogram(df, "k", "v").collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[x] - expected[x]) < 1e-12 for x in expected)

