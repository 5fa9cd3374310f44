"""Sources mixed to target weights by Efraimidis-Spirakis sampling.

Every source gets a share of the mix by weight, at most ``most`` times its own
size. It is first taken as a whole as often as its share allows; the rest is
drawn by exponential keys, which favour documents of higher quality weight,
up to the words still missing.

Running totals come from two levels: totals of key ranges within a source, then
the order within one range. So no source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import WORD, stored, text_or_empty
from quarry.sources.warehouse import read_table

RANGES_PER_UNIT = 1024


def quality_weight(text: Column, words: Column) -> Column:
    """Weight of a document in sampling: near 1 for prose, 0.1 where every word carries a run of symbols."""
    runs = F.regexp_count(text, F.lit(r"[!#$%&*|]{2,}"))
    return F.greatest(words / F.greatest(words + 9 * runs, F.lit(1)), F.lit(0.01))


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Size and target of each source (``source``, ``source_size``, ``target``).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times the size of everything. What a source can't take, because
    its target would pass ``most`` times its size, goes to the others by weight:
    the sources fill up in the order of that limit per weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    order = F.array(*map(F.lit, weights))
    limit = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy("full_at", "turn")
    everything = Window.partitionBy()
    ranked = (sources.withColumn("turn", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.get(order, F.col("turn") % len(weights)).cast("double"))
              .withColumn("full_at", limit / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share))
                          - F.sum(limit).over(filling) + limit)
              .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(filling)
                          + F.col("weight"))
              .withColumn("level", F.col("left") / F.col("weight_left")))
    level = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "turn", "level"))).over(everything)
    return (ranked.withColumn("common", level["level"])
            .select("source", "source_size",
                    F.least(limit, F.coalesce(F.col("common") * F.col("weight"), limit)).alias("target")))


def _key_range(key: Column) -> Column:
    """Range of a sampling key, by its logarithm: whatever the weights, a range gets under a thousandth of the rows."""
    return F.floor(F.log(F.greatest(key, F.lit(1e-20))) * RANGES_PER_UNIT)


def _draw(pool: DataFrame, gaps: DataFrame) -> DataFrame:
    """Rows of ``pool`` (row, group, size, key_range, key) that fit in their group's gap in key order."""
    totals = pool.groupBy("group", "key_range").agg(F.sum("size").alias("range_size"))
    totals = totals.withColumn("before", F.sum("range_size").over(
        Window.partitionBy("group").orderBy("key_range")) - F.col("range_size"))
    open_ranges = totals.join(gaps, "group").filter("before < gap").select("group", "key_range", "before", "gap")
    within = Window.partitionBy("group", "key_range").orderBy("key", "row")
    return (pool.withColumn("upto", F.sum("size").over(within)).join(open_ranges, ["group", "key_range"])
            .filter("before + upto <= gap").select("row", "group", "size"))


def mix(sized: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 0, draws: int = 3) -> DataFrame:
    """How often the mix takes each row of ``sized`` (doc_id, source, size, weight).

    Returns doc_id, size, source_size, target and ``copies``. Each source's
    words come near its target: after the first draw, further ones fill what is
    missing with documents of at most a quarter of it, and the document that
    then fits best closes the gap. Rows of size 0 are taken
    in complete rounds only. Equal rows are drawn one by one. Other columns
    are left out. The same rows give the same mix, in any order.
    """
    # Sizes are written once, so the texts aren't read again for the draws.
    rows = stored(sized.select("doc_id", "source", F.col("size").cast("long").alias("size"), "weight"), "mixing-sizes")
    targets = source_targets(rows, weights, share, most).withColumn(
        "group", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")))
    targets = stored(targets, "mixing-targets")
    same = Window.partitionBy("doc_id", "source", "size", "weight").orderBy(F.lit(0))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "copy"), 11) + 0.5) / F.lit(float(1 << 53))
    rows = (rows.withColumn("copy", F.row_number().over(same))
            .join(targets, rows["source"].eqNullSafe(targets["source"])).drop("source")
            .withColumn("rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(1).cast("long"))
            .withColumn("key", -F.log(uniform) / F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1e-6)))
            .withColumn("key_range", _key_range(F.col("key")))
            .withColumn("row", F.struct("doc_id", "copy", "size", "weight")))
    rows = stored(rows, "mixing-keys")
    gaps = targets.filter("source_size > 0").select(
        "group", (F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")).alias("gap"))
    pool, drawn = rows.filter("size > 0").select("row", "group", "size", "key_range", "key"), None
    for turn in range(draws + 1):
        open_pool = pool if drawn is None else pool.join(drawn.select("row"), "row", "left_anti")
        near = open_pool.join(gaps, "group").withColumn("off", F.abs(F.col("gap") - F.col("size")))
        if turn == draws:
            new = (near.filter("off < gap").groupBy("group")
                   .agg(F.min(F.struct("off", "key", "row", "size")).alias("best"))
                   .select("best.row", "group", "best.size"))
        else:
            new = _draw(near.filter("size <= gap / 4").drop("gap", "off") if turn else open_pool, gaps)
        new = stored(new, "mixing-draw")
        drawn = new if drawn is None else drawn.unionByName(new)
        taken = new.groupBy("group").agg(F.sum("size").alias("got"))
        gaps = gaps.join(taken, "group", "left").select("group", (F.col("gap") - F.coalesce("got", F.lit(0))).alias("gap"))
    return (rows.join(drawn.select("row", F.lit(1).alias("extra")), "row", "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("rounds") + F.coalesce("extra", F.lit(0))).alias("copies")))


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, words and quality weight of documents."""
    text = text_or_empty("text")
    sized = docs.select("doc_id", "source", text.alias("text"), F.regexp_count(text, F.lit(WORD)).alias("size"))
    return sized.select("doc_id", "source", "size", quality_weight(F.col("text"), F.col("size")).alias("weight"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as the mix takes it."""
    # Rows that share a doc_id get the copies of that id one by one.
    plan = mix(sized_documents(docs)).groupBy(F.col("doc_id").alias("planned_id")).agg(F.collect_list("copies").alias("plan"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    planned = rows.join(plan, rows["doc_id"].eqNullSafe(plan["planned_id"])).withColumn(
        "place", F.row_number().over(Window.partitionBy("doc_id").orderBy(F.lit(0))))
    copies = F.get("plan", F.col("place") - 1).cast("int")
    return planned.withColumn("copies", copies).filter("copies > 0").select(
        "row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix takes of every document, and its source's size and target."""
    return mix(sized_documents(read_table(spark, root, "documents"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
