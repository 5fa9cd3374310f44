"""The top-of-group leaderboard equals full-window RANK, DENSE_RANK and
NTILE on groups with ties and groups smaller than the tile count."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.windows import leaderboard


def test_top_rows_match_full_windows(spark):
    rnd = random.Random(3)
    rows = [(g, i, float(rnd.randint(0, 6))) for g, size in (("a", 37), ("b", 3), ("c", 9), ("d", 1))
            for i in range(size)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    by_v = Window.partitionBy("g").orderBy(F.col("v").desc())
    tie = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))
    full = (df.select("g", "id", F.rank().over(by_v).alias("rnk"), F.dense_rank().over(by_v).alias("dense_rnk"),
                      F.ntile(4).over(tie).alias("quartile")).filter("rnk <= 5"))
    expected = sorted(tuple(r) for r in full.collect())
    got = sorted(tuple(r) for r in leaderboard(df, "g", "v", "id", 4, 5).select(
        "g", "id", "rnk", "dense_rnk", "quartile").collect())
    assert got == expected


def test_every_position_gets_the_ntile_bucket(spark):
    rows = [(n, p) for n in range(1, 14) for p in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n int, p int")
    expected = df.select("n", "p", F.ntile(4).over(Window.partitionBy("n").orderBy("p")).alias("b"))
    from quarry.operators.windows import ntile_of
    got = df.select("n", "p", ntile_of("p", "n", 4).alias("b"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
