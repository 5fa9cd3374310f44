"""Documents spread over shards by a consistent-hash ring with bounded loads.

Shards own stretches of a ring through many virtual nodes, and a key belongs
to the first virtual node clockwise from its hash. A shard holds at most its
even share of the rows; keys beyond that continue clockwise to the next free
places. Only as many keys leave their home shard as exceed the shares, so the
counts differ by one at most and a change in the number of shards moves few
keys.

Only counts per ring cell are summed up over the data. The overflow is then
worked out on that table, whose size depends on the number of shards alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import text_or_empty
from quarry.sources.warehouse import read_table


def _cell(hashed: Column, cells: int) -> Column:
    """Ring cell of a hash: its leading bits, so that a finer ring keeps the order of a coarser one."""
    return F.shiftrightunsigned(hashed, 65 - cells.bit_length())


def _ring(spark: SparkSession, n_shards: int, virtual_nodes: int, cells: int) -> DataFrame:
    """Every ring cell with the shard that owns it."""
    nodes = (spark.range(n_shards * virtual_nodes)
             .select(F.expr(f"int(id div {virtual_nodes})").alias("home"), (F.col("id") % virtual_nodes).alias("copy"))
             .withColumn("cell", _cell(F.xxhash64(F.lit("node"), "home", "copy"), cells))
             .groupBy("cell").agg(F.min("home").alias("home")))
    from_the_end = Window.orderBy(F.desc("cell"))
    everything = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (spark.range(cells).select(F.col("id").alias("cell")).join(nodes, "cell", "left")
            .select("cell",
                    F.last("home", ignorenulls=True).over(from_the_end).alias("next_home"),
                    F.first("home", ignorenulls=True).over(everything).alias("first_home"))
            .select("cell", F.coalesce("next_home", "first_home").alias("home")))


def _places(ring: DataFrame, counts: DataFrame, n_shards: int) -> DataFrame:
    """Stretches of each cell's ranks with the shard and first slot they get."""
    in_shard = Window.partitionBy("home")
    in_order = in_shard.orderBy("cell")
    clockwise = Window.orderBy("cell")
    total = F.sum("n").over(Window.partitionBy())
    cells = (ring.join(counts, "cell", "left").withColumn("n", F.coalesce("n", F.lit(0)))
             .withColumn("share", F.floor(total / n_shards) + (F.col("home") < total % n_shards).cast("long"))
             .withColumn("before", F.sum("n").over(in_order) - F.col("n"))
             .withColumn("room", F.greatest(F.col("share") - F.sum("n").over(in_shard), F.lit(0)))
             .withColumn("place", F.row_number().over(in_order))
             .withColumn("places", F.count("*").over(in_shard))
             .withColumn("kept", F.greatest(F.least(F.col("share") - F.col("before"), F.col("n")), F.lit(0)))
             .withColumn("over", F.col("n") - F.col("kept"))
             .withColumn("free", F.expr("place * room div places - (place - 1) * room div places")))
    # Start behind the point where the fewest overflowing keys per free place
    # have gone by: from there every key meets its place further clockwise.
    turned = (cells.withColumn("balance", F.sum(F.col("over") - F.col("free")).over(clockwise))
              .withColumn("start", F.min(F.struct("balance", "cell")).over(Window.partitionBy())["cell"])
              .withColumn("turn", F.struct((F.col("cell") <= F.col("start")).alias("late"), "cell")))
    around = Window.orderBy("turn")
    turned = (turned.withColumn("moving", F.sum("over").over(Window.partitionBy()))
              .withColumn("over_from", F.sum("over").over(around) - F.col("over"))
              .withColumn("free_from", F.sum("free").over(around) - F.col("free")))
    # The r-th overflowing key takes the r-th free place.
    nothing = F.lit(None)
    cuts = (turned.filter("over > 0")
            .select(F.col("over_from").alias("at"), F.struct("cell", "kept", "over_from", "moving").alias("leaves"),
                    nothing.cast("int").alias("enters"))
            .unionByName(turned.filter("free > 0")
                         .select(F.col("free_from").alias("at"),
                                 nothing.cast("struct<cell:bigint,kept:bigint,over_from:bigint,moving:bigint>").alias("leaves"),
                                 F.col("home").alias("enters")))
            .groupBy("at").agg(F.max("leaves").alias("leaves"), F.max("enters").alias("enters")))
    along = Window.orderBy("at")
    moved = (cuts.select("at", F.last("leaves", ignorenulls=True).over(along).alias("leaves"),
                         F.last("enters", ignorenulls=True).over(along).alias("shard"),
                         F.lead("at").over(along).alias("until"))
             .select(F.col("leaves.cell").alias("cell"), "shard",
                     (F.col("leaves.kept") + F.col("at") - F.col("leaves.over_from")).alias("rank_from"),
                     (F.coalesce("until", "leaves.moving") - F.col("at")).alias("n")))
    stays = cells.filter("kept > 0").select("cell", F.col("home").alias("shard"),
                                            F.lit(0).cast("long").alias("rank_from"), F.col("kept").alias("n"))
    filling = Window.partitionBy("shard").orderBy("cell", "rank_from")
    return (stays.unionByName(moved)
            .select("cell", "shard", "rank_from", (F.col("rank_from") + F.col("n")).alias("rank_to"),
                    (F.sum("n").over(filling) - F.col("n")).alias("slot_from")))


def assign_shards(rows: DataFrame, key: str, n_shards: int, virtual_nodes: int = 64) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    The row counts of any two shards differ by at most one. Columns that are
    already named ``shard`` or ``slot`` are replaced. A null key has a place
    on the ring like any other; rows with equal keys are told apart by their
    other columns, and wholly equal rows may swap places. No rows give none.
    """
    spark = rows.sparkSession
    cells = 1 << (12 * n_shards * virtual_nodes - 1).bit_length()
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    placed = rows.select(F.struct(*names).alias("row"), F.xxhash64(F.lit("key"), F.col(key)).alias("hash"))
    placed = placed.withColumn("cell", _cell(F.col("hash"), cells))
    counts = rows.groupBy(_cell(F.xxhash64(F.lit("key"), F.col(key)), cells).alias("cell")).agg(
        F.count("*").alias("n"))
    places = _places(_ring(spark, n_shards, virtual_nodes, cells), counts, n_shards)
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("hash", "row")) - 1)
    return (ranked.join(places, "cell").filter("rank >= rank_from and rank < rank_to")
            .select("row.*", "shard", (F.col("slot_from") + F.col("rank") - F.col("rank_from")).alias("slot")))


def shard_documents(spark: SparkSession, root: str, n_shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with its size (text bytes plus 16) and text checksum."""
    text = text_or_empty("text")
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id", n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
