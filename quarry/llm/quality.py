"""Text quality by a vote of the nearest labelled texts in a latent space.

Texts are described by how their characters follow each other, by how much they
repeat themselves and by their words. Weighted by rarity over the whole corpus
and reduced to their main directions, these descriptions of a bounded number of
labelled texts go to every task, which compares each text with all of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.sources.warehouse import read_table

LABELLED_ROWS = 4000
DIRECTIONS = 48
NEIGHBOURS = 25
BATCH_ROWS = 256

PATTERNS = 2048
REPEATED = (0.1, 0.2, 0.35, 0.5, 0.7)
WORDS = 1024
TERMS = PATTERNS + len(REPEATED) + WORDS
# Form and wording count alike and have main directions of their own, so neither drowns the other.
FORM, WORDING = slice(0, TERMS - WORDS), slice(TERMS - WORDS, TERMS)


def _kinds() -> np.ndarray:
    """Kind of each byte: lower case or non-ASCII, upper case, digit, blank, line break; ASCII symbols each have their own."""
    kinds = np.ones(256, np.int64)
    kinds[:128] = [1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 5 if c in "\r\n" else
                   4 if c.isspace() or not c.isprintable() else 6 + i for i, c in enumerate(map(chr, range(128)))]
    return np.unique(kinds, return_inverse=True)[1]


KINDS = _kinds()
PATTERN_OF = (np.arange((KINDS.max() + 1) ** 3, dtype=np.int64) * 2654435761 >> 7) % PATTERNS


def describe(texts: list[str]) -> np.ndarray:
    """Counts of each text's terms: patterns of three characters, its words for each level of repetition it reaches, and
    which words it holds, hashed to WORDS numbers."""
    counts = np.zeros((len(texts), TERMS), np.float32)
    width = KINDS.max() + 1
    for row, text in enumerate(texts):
        kinds = KINDS[np.frombuffer(text.encode(), np.uint8)]
        if len(kinds) > 2:
            runs = (kinds[:-2] * width + kinds[1:-1]) * width + kinds[2:]
            counts[row, :PATTERNS] = np.bincount(PATTERN_OF[runs], minlength=PATTERNS)
        words = text.split()
        counts[row, [TERMS - WORDS + zlib.crc32(word.encode()) % WORDS for word in set(words)]] = 1
        if len(words) > 1:
            repeated = 1 - len(set(zip(words, words[1:]))) / (len(words) - 1)
            counts[row, PATTERNS:TERMS - WORDS] = [len(words) * (repeated >= level) for level in REPEATED]
    return counts


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    values = np.log1p(counts) * rarity
    for part in (FORM, WORDING):
        values[:, part] /= np.maximum(np.linalg.norm(values[:, part], axis=1, keepdims=True), 1e-9)
    return values


def term_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term over all of ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                texts = [text or "" for text in batch["text"].iloc[start:start + BATCH_ROWS]]
                seen[:TERMS] += (describe(texts) > 0).sum(0)
                seen[TERMS] += len(texts)
        yield pd.DataFrame({"term": np.arange(TERMS + 1), "n": seen})

    counts = docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(TERMS + 1)
    for row in counts.collect():
        found[row["term"]] = row["n"]
    return (np.log((found[-1] + 1) / (found[:-1] + 1)) + 0.1).astype(np.float32)


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term weights, main directions, and the labelled texts' latent vectors and labels.

    ``labels`` has doc_id and quality (1 good, 0 bad). At most LABELLED_ROWS of
    them, chosen by a hash of doc_id, are learned from; other values and labels
    without a text don't count. Of several texts with one doc_id, the one with
    the lowest hash counts.
    """
    rarity = term_rarity(docs)
    chosen = (labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[start:start + BATCH_ROWS]
                yield pd.DataFrame({"quality": part["quality"], "terms": list(
                    _weighted(describe([text or "" for text in part["text"]]), rarity))})

    # The chosen rows are few by the limit above, so the texts needn't be shuffled to meet them.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(
        F.min_by("text", F.xxhash64("text")).alias("text"))
    learned = texts.select("quality", "text").mapInPandas(
        described, "quality int, terms array<float>").toArrow()
    votes = learned["quality"].to_numpy().astype(np.float32)
    terms = learned["terms"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(votes), TERMS)
    axes = np.zeros((TERMS, 2 * DIRECTIONS), np.float32)
    for i, part in enumerate((FORM, WORDING)):
        _, found = np.linalg.eigh(terms[:, part].T @ terms[:, part])
        axes[part, i * DIRECTIONS:(i + 1) * DIRECTIONS] = found[:, ::-1][:, :DIRECTIONS]
    return rarity, axes, _latent(terms, axes), votes


def _latent(values: np.ndarray, axes: np.ndarray) -> np.ndarray:
    values = values @ axes
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


def vote(texts: list[str], model: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Mean label of each text's nearest labelled texts, weighted by cosine."""
    rarity, axes, known, labels = model
    if not len(labels):
        return np.full(len(texts), 0.5)
    alike = _latent(_weighted(describe(texts), rarity), axes) @ known.T
    nearest = min(NEIGHBOURS, len(labels))
    best = np.argpartition(-alike, nearest - 1, axis=1)[:, :nearest]
    weights = np.maximum(np.take_along_axis(alike, best, 1), 0).astype(np.float64)
    total = weights.sum(1)
    return np.where(total > 0, (weights * labels[best]).sum(1) / np.maximum(total, 1e-9), labels.mean()).clip(0, 1)


def score_quality(docs: DataFrame, labels: DataFrame, keep: str = "doc_id") -> DataFrame:
    """Column ``keep`` and ``score`` (0 to 1, higher for better texts) of each row of ``docs`` (doc_id, text).

    Texts without any term (null, empty, under three blanks) get the mean
    label; without labels every score is 0.5. Repeated rows stay, and no rows
    give none.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                scores = vote([text or "" for text in batch.column(1).to_pylist()], model.value)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["kept", "score"])

    rows = docs.select(F.col(keep).alias("kept"), F.col("text").alias("read"))
    scored = rows.mapInArrow(score, StructType([rows.schema["kept"], StructField("score", DoubleType())]))
    return scored.select(F.col("kept").alias(keep), "score")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is at least ``least``."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return score_quality(whole, labels, keep="row").filter(F.col("score") >= least).select("row.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept out of learning, a quarter of all: the CRC-32 of their id leaves 2 when divided by 4."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").filter(~held_out())
    return score_quality(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
