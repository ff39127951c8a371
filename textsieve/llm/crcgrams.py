"""Drawing documents whose words are spread as in a target collection, by importance resampling.

N-grams are hashed by CRC-32. Each text is scanned once: its words, one space
apart, run through the checksum, which is kept at every word's start and end.
The CRC of any run of words follows from two of these: shifting the earlier one
by the run's length, as multiplication in GF(2)[x], cancels all that stands
before the run. A bucket gains as its share in the target exceeds that in the
documents; Gumbel noise on a document's mean gain makes the largest scores a
draw without replacement in proportion to importance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators.ordering import dense_index
from textsieve.session import new_work_dir

#: Bytes of a text that are scanned at a time.
PART = 1 << 20
#: Lower-cases A-Z, and makes every ASCII character but letters and digits a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_BYTES = np.arange(256, dtype=np.uint32)
_SCORES = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"


@cache
def _shift_table(power: int) -> np.ndarray:
    """What each byte of a CRC becomes once 2 ** power more bytes have passed: one row per place of the byte."""
    if power == 0:
        step = [[zlib.crc32(b"\0", int(b) << 8 * place) ^ zlib.crc32(b"\0", 0) for b in _BYTES] for place in range(4)]
        return np.array(step, np.uint32)
    half = _shift_table(power - 1)
    return np.stack([_look_up(half, _look_up(half, _BYTES << np.uint32(8 * place))) for place in range(4)])


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def shifted(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each CRC's part in that of a longer text, ``n_bytes`` further on."""
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        crc = np.where(n_bytes >> power & 1, _look_up(_shift_table(power), crc), crc)
    return crc


def ngram_crcs(text: str | None, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(words, CRCs) of a text, part by part: the CRC-32 of every run of 1 to ``longest`` words joined by one space."""
    plain = (text or "").encode("utf-8", "replace").translate(_PLAIN)
    running, length, at = 0, 0, 0
    # Checksums and places of the last words' starts, for runs that reach into the next part.
    starts, places = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    while at < len(plain):
        stop = plain.find(b" ", at + PART)
        stop = len(plain) if stop < 0 else stop
        words, at = plain[at:stop].split(), stop
        if not words:
            continue
        pieces = [b" "] * (2 * len(words))
        pieces[::2] = words
        crcs = np.fromiter(accumulate(pieces, lambda crc, piece: zlib.crc32(piece, crc), initial=running), np.uint32, len(pieces) + 1)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))) + length
        before = len(starts)
        starts = np.concatenate([starts, crcs[:-1:2]])
        places = np.concatenate([places, [length], ends[1:-1:2]])
        running, length = int(crcs[-1]), int(ends[-1])
        found = []
        for n in range(1, longest + 1):
            # The run that ends with word i of this part starts n - 1 words earlier.
            first = np.arange(len(words)) + before - n + 1
            last = np.flatnonzero(first >= 0)
            first = first[last]
            found.append(crcs[1::2][last] ^ shifted(starts[first], ends[::2][last] - places[first]))
        yield len(words), np.concatenate(found)
        kept = max(0, len(starts) - longest + 1)
        starts, places = starts[kept:], places[kept:]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """N-grams in each bucket over all whole texts of a table's one column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, crcs in ngram_crcs(text.as_py(), longest):
                    counts += np.bincount(crcs % buckets, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int64()), pa.array(counts)], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    # One row per bucket, whatever the number of texts.
    for bucket, n in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log of each bucket's share in the target over that in the raw texts, one n-gram added to each."""
    n = len(raw)
    ratio = (target + 1.0) * (raw.sum() + float(n)) / ((raw + 1.0) * (target.sum() + float(n)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandfold Gumbel noise that depends on the seed and a row's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(drawn)))


def draw_documents(
    docs: DataFrame, target: DataFrame, share: float, work_dir: str, longest: int = 1, buckets: int = 10_000, seed: int = 2024, least_words: int = 20
) -> DataFrame:
    """Draw ``share`` percent of the documents with at least ``least_words`` words, to resemble the texts of ``target``.

    Returns per row of ``docs``: doc_id, n_features (its n-grams), weight (their mean gain, rounded
    down; 0 without any), score (with noise) and rank, from 1 for the largest score; ties go to
    the smaller doc_id, a null id first. Rows not drawn have no rank. Null texts hold no words; rows that
    repeat an id share its noise and are ranked each; without target texts, rare words gain. An empty table
    gives none. ``work_dir`` is a new shared folder for the scores.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string").alias("text")
    gains = bucket_gains(bucket_counts(docs.select(text), longest, buckets), bucket_counts(target.select(text), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                for n_words, crcs in ngram_crcs(text.as_py(), longest):
                    rows[:, i] += n_words, len(crcs), gains[crcs % buckets].sum()
            rows[2] //= np.maximum(rows[1], 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)], ["doc_id", "n_words", "n_features", "weight"])

    docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(weigh, _SCORES).write.parquet(f"{work_dir}/weights")
    scored = spark.read.schema(_SCORES).parquet(f"{work_dir}/weights").withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    long_enough = F.col("n_words") >= least_words
    drawn = F.floor(F.lit(share) * scored.where(long_enough).count() / 100)
    # Ranges of the order are the blocks in which places are counted.
    order = scored.where(long_enough).withColumn("behind", -F.col("score")).repartitionByRange("behind", "doc_id")
    order.withColumn("block", F.spark_partition_id()).write.parquet(f"{work_dir}/order")
    ordered = spark.read.schema(f"{_SCORES}, score bigint, behind bigint, block int").parquet(f"{work_dir}/order")
    placed = dense_index(ordered, [], ["behind", "doc_id"], "place", [F.col("block")])
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = placed.select(*columns, F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
    return ranked.unionByName(scored.where(~long_enough).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of all documents so that their words are spread as in the benchmark's texts."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_documents(docs, benchmark, 10, new_work_dir(spark, "like-benchmark"))
