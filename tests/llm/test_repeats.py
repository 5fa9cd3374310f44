"""Removal of repeated passages against a plain scan over all windows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import repeats
from tests.llm.rows import documents, no_documents, prose


def plain_removal(rows, window):
    """Kept words of each (doc_id, text), in the order that counts."""
    seen, kept = set(), {}
    for doc_id, text in rows:
        words = text.split()
        gone = [False] * len(words)
        for start in range(len(words) - window + 1):
            words_here = tuple(words[start:start + window])
            if words_here in seen:
                gone[start:start + window] = [True] * window
            seen.add(words_here)
        kept[doc_id] = [word for word, out in zip(words, gone) if not out]
    return kept


def check(spark, texts, window=20):
    rows = list(enumerate(texts))
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = plain_removal(rows, window)
    for row in repeats.remove_repeats(made, window).collect():
        words = expected[row["doc_id"]]
        assert row["kept_text"] == " ".join(words), row["doc_id"]
        assert (row["n_words"], row["n_removed"]) == (len(rows[row["doc_id"]][1].split()), row["n_words"] - len(words))


def test_repeated_passages_equal_a_scan_of_all_windows(spark):
    passage, other = prose(1, 50), prose(2, 21)
    exact = prose(3, 20)
    texts = [f"{prose(10 + i, 15)} {passage} {prose(40 + i, 15)}" for i in range(5)]
    texts += [f"{exact} x", f"y {exact}", " ".join(exact.split()[:19]), f"{other} {other}", f"{passage} {other}"]
    # Runs, alternating words and passages of few different words.
    texts += ["a " * 60, "a " * 25 + "b " * 25, "b " * 30, "a b " * 30, "b a " * 12, "a a b " * 20]
    pick = np.random.default_rng(5)
    texts += [" ".join(pick.choice(["a", "b", "c"], 300)) for _ in range(3)]
    check(spark, texts)
    check(spark, texts, window=6)


def test_odd_rows_have_a_defined_result(spark):
    docs = documents(spark)
    got = repeats.remove_repeats(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed", "kept_text"]
    rows = got.collect()
    assert len(rows) == docs.count()
    by_id = {}
    for row in rows:
        by_id.setdefault(row["doc_id"], []).append(row)
    assert len(by_id[5]) == 2 and by_id[5][0] == by_id[5][1] and by_id[5][0]["n_removed"] == 0
    assert by_id[20][0]["kept_text"] == "" and by_id[20][0]["n_removed"] == by_id[3][0]["n_words"]
    assert by_id[None][0]["kept_text"] == "without an id"
    assert all(row["n_words"] == 0 for row in rows if not (row["text"] or "").strip())
    assert repeats.remove_repeats(no_documents(spark)).count() == 0
    again = repeats.remove_repeats(got.select("doc_id", F.col("kept_text").alias("text"), "n_words"))
    assert again.columns == ["doc_id", "text", "n_words", "n_removed", "kept_text"]
