"""Choosing documents that read like good text, by importance resampling.

Two generative models over hashed word n-grams are counted: one of labelled
good documents, the target, and one of all documents, the raw text. A
document's importance weight is the ratio of its likelihoods under the two,
taken for a document of a set length so that long texts don't outweigh short
ones. Adding Gumbel noise to the log weights and keeping the k largest draws k
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.session import new_work_dir

#: Hash buckets that n-grams share.
BUCKETS = 1 << 15
#: Labelled good documents that the target model is counted from, at most.
TARGET_DOCUMENTS = 20_000
#: N-grams of the document length that weights are taken for. Short enough for chance to choose between documents that
#: fit the target about as well, long enough to tell junk.
LENGTH = 30
#: Parts of texts whose hashes a task keeps, and their letters at most.
REMEMBERED, LETTERS = 400_000, 32

_TOKENS = re.compile(r"\w+|[^\w\s]+")
#: Stands for a word that repeats the one before.
AGAIN = np.uint32(zlib.crc32(b"again"))


class _Hashes(dict):
    """Token hashes of the parts of texts between spaces, four bytes each."""

    def __missing__(self, part: str) -> bytes:
        value = b"".join([zlib.crc32(t.encode()).to_bytes(4, "little") for t in _TOKENS.findall(part)])
        # Long parts are made each time, which bounds the memory in bytes too.
        if len(part) <= LETTERS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = value
        return value


def ngram_buckets(text: str, hashes: _Hashes) -> np.ndarray:
    """Buckets of a text's words and word pairs; a task keeps one ``hashes`` for all its texts."""
    words = np.frombuffer(b"".join(map(hashes.__getitem__, text.replace("\n", " ").split(" "))), "<u4").copy()
    words[1:][words[1:] == words[:-1]] = AGAIN
    mixed = words.astype(np.uint64)
    pairs = (mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + mixed[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49), pairs >> np.uint64(49)]).astype(np.int64)


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log of each bucket's share in the target over its share in all text; ``good`` (doc_id) names the target.

    Counts cover every document. Half an n-gram is added to each bucket, so that none is impossible.
    """
    marks = good.select(F.col("doc_id").alias("good_id")).distinct()
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    marked = rows.join(F.broadcast(marks), F.col("doc_id") == F.col("good_id"), "left").select(
        "text", F.col("good_id").isNotNull().alias("good")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, hashes = np.zeros((2, BUCKETS), np.int64), _Hashes()
        for batch in batches:
            for text, is_good in zip(batch.column(0), batch.column(1), strict=True):
                found = np.bincount(ngram_buckets(text.as_py() or "", hashes), minlength=BUCKETS)
                counts[0] += found
                if is_good.as_py():
                    counts[1] += found
        # The worker outlives its task, so what texts took goes back now.
        del hashes
        pa.default_memory_pool().release_unused()
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "every", "target"])

    counted = marked.mapInArrow(count, "bucket bigint, every bigint, target bigint")
    # One row per bucket, whatever the size of the corpus.
    totals = np.zeros((2, BUCKETS))
    for bucket, every, target in counted.groupBy("bucket").agg(F.sum("every"), F.sum("target")).collect():
        totals[:, bucket] = every, target
    if not totals[1].any():
        return np.zeros(BUCKETS)
    shares = (totals + 0.5) / (totals + 0.5).sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log importance weight of each text; 0 for a null text or one without words."""

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _Hashes()
        for texts in batches:
            found = (ngram_buckets(t or "", hashes) for t in texts)
            yield pd.Series([LENGTH * ratios[b].mean() if len(b) else 0.0 for b in found], dtype="float64")
        pa.default_memory_pool().release_unused()

    return weigh(text.cast("string"))


def gumbel_noise(doc_id: Column, text: Column, seed: int) -> Column:
    """Gumbel noise drawn from the seed and the row's id and text."""
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 12) + 0.5) / F.lit(float(1 << 52))
    return -F.log(-F.log(drawn))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of a table's one double column, by counting into ever finer bins."""
    name = keys.columns[0]
    key, bins = F.col(name), 4096
    low, high, n = keys.agg(F.min(key), F.max(key), F.count(key)).first()
    if k <= 0 or not n:
        return float("inf")
    if k >= n:
        return low
    above = 0
    while low < high:
        step = (high - low) / bins
        # Bins count down from the largest value; rounding may put the smallest just past the last one.
        place = F.least(F.floor((F.lit(high) - key) / F.lit(step)), F.lit(bins - 1)) if step else F.lit(0)
        inside = keys.where(key.between(low, high)).groupBy(place.alias("bin"))
        for _, count, least, most in sorted(inside.agg(F.count(key), F.min(key), F.max(key)).collect()):
            if above + count >= k:
                break
            above += count
        if (least, most) == (low, high):
            return low
        low, high = least, most
    return low


def good_documents(labels: DataFrame, most: int = TARGET_DOCUMENTS) -> DataFrame:
    """Ids of at most ``most`` documents labelled good (quality 1), chosen by hash."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


@dataclass(frozen=True)
class Draw:
    """A fitted draw: which rows of a table are kept."""

    ratios: np.ndarray
    seed: int
    least: float = float("-inf")

    def log_weight(self, docs: DataFrame) -> Column:
        """Log importance weight of each row."""
        return log_weight(docs["text"], self.ratios)

    def noise(self, docs: DataFrame) -> Column:
        """What chance adds to each row's log weight."""
        return gumbel_noise(docs["doc_id"], docs["text"], self.seed)

    def kept(self, docs: DataFrame) -> Column:
        """Whether the row is drawn."""
        return self.log_weight(docs) + self.noise(docs) >= F.lit(self.least)


def draw_documents(docs: DataFrame, good: DataFrame, k: int | None = None, seed: int = 1) -> tuple[Draw, DataFrame]:
    """Draw the k rows of ``docs`` with the largest keys, log weight plus noise: the draw, and every row's doc_id, log_weight, key and kept.

    Rows that tie with the last one are drawn too. Without ``k``, as many rows are drawn as read like
    the good documents (doc_id): those whose weight lies no further below the lowest
    hundredth of the good ones than that lies below their median. A null text and one without
    words have weight 0; rows that repeat id and text share their fate; without any good
    document all weights are 0 and, without ``k``, all rows stay.
    """
    draw = Draw(log_ratios(docs, good), seed)
    path = new_work_dir(docs.sparkSession, "importance")
    docs.select(F.col("doc_id").cast("bigint"), draw.log_weight(docs).alias("log_weight"), draw.noise(docs).alias("noise")).write.parquet(path)
    rows = docs.sparkSession.read.schema("doc_id bigint, log_weight double, noise double").parquet(path)
    rows = rows.select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("key"))
    if k is None:
        marks = F.broadcast(good.select(F.col("doc_id").cast("bigint")).distinct())
        low, middle = rows.join(marks, "doc_id", "left_semi").agg(*(F.percentile("log_weight", F.lit(p)) for p in (0.01, 0.5))).first()
        k = rows.count() if low is None else rows.where(F.col("log_weight") >= 2 * low - middle).count()
    draw = replace(draw, least=kth_largest(rows.select("key"), k))
    return draw, rows.withColumn("kept", F.col("key") >= F.lit(draw.least))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance weight and whether it is drawn, with good documents as labelled."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return draw_documents(docs, good_documents(spark.read.parquet(f"{tables_dir}/labels.parquet")))[1]
