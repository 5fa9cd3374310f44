"""Small made-up documents, odd ones among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators also use for what they return or work with.
CLASHING = ["shard", "score", "component_id", "row", "copies", "n"]
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"{name} int" for name in CLASHING)


def prose(seed: int, words: int) -> str:
    picks = random.Random(seed)
    return " ".join("".join(picks.choice("aeioulnrst") for _ in range(picks.randint(2, 8))) for _ in range(words))


def documents(spark: SparkSession) -> DataFrame:
    """Plain texts, near and exact copies, null, empty, blank and very long texts, a repeated row and a null id."""
    texts = [prose(i, 30 + i) for i in range(20)]
    texts += [texts[3], texts[3], texts[4] + " end", None, "", " \n", prose(99, 60_000), "é 中 ok"]
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}") for i, text in enumerate(texts)]
    rows += [rows[5], (None, "without an id", "s1")]
    return spark.createDataFrame([row + (7,) * len(CLASHING) for row in rows], SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
