"""Hand-typed names matched to known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import store
from quarry.plans.common import dim
from quarry.session import fresh_dir
from quarry.sources.warehouse import read_table


def plain_name(name: str) -> Column:
    """A name in lower case, without white space at its ends."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def _pieces(name: Column, parts: int) -> Column:
    """A name cut into ``parts`` pieces of nearly equal length."""
    size = F.length(name)
    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.substring(
        name, (F.floor(i * size / parts) + 1).cast("int"), (F.floor((i + 1) * size / parts) - F.floor(i * size / parts)).cast("int")))


def _stretches(name: Column, edits: int) -> Column:
    """All stretches of a typed name that could be a piece of a known name within ``edits`` edits."""
    size, parts = F.length(name), edits + 1
    shortest = F.floor(F.greatest(size - edits, F.lit(0)) / parts).cast("int")
    longest = F.ceil((size + edits) / parts).cast("int")
    return F.array_distinct(F.flatten(F.transform(F.sequence(shortest, longest), lambda length: F.transform(
        F.sequence(F.lit(1), F.greatest(size - length + 1, F.lit(1))), lambda at: F.substring(name, at, length)))))


def nearest_names(typed: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """For each ``name`` of ``typed`` the ``id`` of the only nearest ``known`` name (id, name) within ``edits`` edits.

    Names without one, or with several at the same distance, are left out. A
    known name is cut into one piece more than there may be edits, so at least
    one piece is whole in any name within reach. Only names that share a piece
    are compared.
    """
    pieces = known.select("id", F.col("name").alias("known"), F.explode(F.array_distinct(_pieces(F.col("name"), edits + 1))).alias("piece"))
    names = typed.select("name").distinct()
    pairs = names.withColumn("piece", F.explode(_stretches(F.col("name"), edits))).join(pieces, "piece").select("name", "id", "known").distinct()
    near = pairs.withColumn("edits", F.levenshtein("name", "known", edits)).filter("edits >= 0")
    ids = near.groupBy("name", "edits").agg(F.count_distinct("id").alias("ids"), F.min("id").alias("id"))
    return ids.groupBy("name").agg(F.min(F.struct("edits", "ids", "id")).alias("best")).select("name", "best.*").filter("ids = 1").drop("ids")


def match_lab_sheets(spark: SparkSession, root: str, edits: int = 3, store_path: str | None = None) -> DataFrame:
    """The mine that each hand-typed lab sheet means, with the number of typing errors.

    Sheets without a clear mine are also stored in ``sheets_for_review``.
    """
    base = store_path or fresh_dir(spark, "match_lab_sheets")
    sheets = read_table(spark, root, "staging_lab_sheets")
    mines = dim(spark, root, "mine", ["mine_id", "mine_name"]).select(F.col("mine_id").alias("id"), plain_name("mine_name").alias("name"))
    named = sheets.withColumn("name", plain_name("mine_name"))
    found = nearest_names(named.dropna(subset=["name"]), mines, edits)
    matched = named.join(found, "name", "left")
    store.overwrite(matched.filter("id is null").select(*sheets.columns), f"{base}/sheets_for_review")
    return matched.select("sheet_id", F.col("id").alias("mine_id"), F.col("edits").cast("int").alias("edits"))
