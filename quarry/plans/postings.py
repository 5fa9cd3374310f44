"""Messages with lists of mines and tons, posted once into totals per mine and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import store
from quarry.session import fresh_dir

POSTING = "message_id string, mine_id bigint, date_id int, tons decimal(28,2), entries bigint"


def message_entries(messages: DataFrame) -> DataFrame:
    """One row for each place of the parallel lists ``mine_ids`` and ``tons`` of every message.

    Lists of different lengths would shift tons to wrong mines, so they stop the job.
    """
    matching = F.size("mine_ids") == F.size("tons")
    entries = F.when(matching, F.arrays_zip("mine_ids", "tons")).otherwise(F.raise_error(
        F.concat(F.lit("lists of different lengths in message "), "message_id")))
    return messages.select("message_id", "date_id", F.explode(entries).alias("entry")).select(
        "message_id", "date_id", F.col("entry.mine_ids").alias("mine_id"), F.col("entry.tons").alias("tons"))


def post_messages(spark: SparkSession, messages: DataFrame, store_path: str | None = None) -> DataFrame:
    """Add ``messages`` (message_id, date_id, mine_ids, tons) to the stored totals and return these.

    What each message adds per mine is stored in one complete folder per run,
    which is also the memory of posted messages: a message found there adds
    nothing again. The totals are then written anew from these postings, so a
    run that stopped in between is made good by the next one.
    """
    base = store_path or fresh_dir(spark, "post_messages")
    log = f"{base}/postings"

    def posted() -> DataFrame:
        folders = [f"{log}/version={n}" for n in store.complete_versions(spark, log)]
        return spark.read.schema(POSTING).parquet(*folders) if folders else spark.createDataFrame([], POSTING)

    new = messages.join(posted().select("message_id").distinct(), "message_id", "left_anti").dropDuplicates(["message_id"])
    added = message_entries(new).groupBy("message_id", "mine_id", "date_id").agg(
        F.sum("tons").cast("decimal(28,2)").alias("tons"), F.count("*").alias("entries"))
    store.write_next_version(spark, added, log)
    totals = posted().groupBy("mine_id", "date_id").agg(
        F.sum("tons").cast("decimal(28,2)").alias("total_tons"), F.sum("entries").alias("entries"),
        F.count("*").alias("messages")).withColumn("status", F.lit("processed"))
    store.write_next_version(spark, totals, f"{base}/totals")
    return store.read_latest(spark, f"{base}/totals", totals.schema)
