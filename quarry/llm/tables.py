"""Reading training-data tables and cutting long plans at written ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir

# One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps then read files that outlive any executor, instead of
    computing the plan again.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
