"""Token files: ids packed word-aligned in 64-bit words, in document order.

A word's top four bits select how many ids it holds and how wide each is, so
runs of small ids take little room and no id crosses a word. Ids too wide for
any selector stand in a list of escapes that their word points into.

A token folder is a Parquet table with one row per block of consecutive
documents: ``shard`` and ``block`` give the order, ``ids_before`` the ids of
the shard's earlier blocks, ``doc_ids`` and ``lengths`` the documents,
``words`` and ``escapes`` their ids. A block decodes alone, all words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.llm.tokens import default_tokenizer, encoded, texts_of
from textsieve.session import new_work_dir

#: Ids in a word and bits for each, by selector. Selector 0 marks an escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 52])
#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 17

BLOCKS = (
    "shard int, block int, ids_before bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "words binary, escapes binary"
)


def pack_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, escapes) of unsigned 64-bit ids; every word takes as many of the next ids as fit."""
    n = len(ids)
    width = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    choice = np.where(width > BITS[15], 0, 15)
    # The widest of an id and those after it; past the end anything fits, as readers stop there.
    widest, held = np.concatenate([width, np.zeros(COUNTS.max(), np.uint8)]), 1
    for selector in range(14, 0, -1):
        while held < COUNTS[selector]:
            step = min(held, COUNTS[selector] - held)
            widest, held = np.maximum(widest[:-step], widest[step:]), held + step
        fits = widest[:n] <= BITS[selector]
        if not fits.any():
            break
        choice[fits] = selector
    step = (np.arange(n) + COUNTS[choice]).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = step[at]
    starts = np.array(starts, np.int64)
    selectors = choice[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(COUNTS.max(), np.uint64)])
    for selector in np.unique(selectors):
        if selector > 1:
            held = np.flatnonzero(selectors == selector)
            for k in range(COUNTS[selector]):
                words[held] |= padded[starts[held] + k] << np.uint64(k * BITS[selector])
    escaped = np.flatnonzero(selectors == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, ids[starts[escaped]]


def unpack_words(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids that ``pack_words`` put into words and escapes."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(n + COUNTS.max(), np.uint64)
    for selector in np.unique(selectors):
        held = np.flatnonzero(selectors == selector)
        if selector == 0:
            ids[starts[held]] = escapes[words[held].astype(np.int64)]
        elif selector > 1:
            mask = np.uint64((1 << int(BITS[selector])) - 1)
            for k in range(COUNTS[selector]):
                ids[starts[held] + k] = words[held] >> np.uint64(k * BITS[selector]) & mask
    return ids[:n]


def _blocks(documents: Iterator[tuple[int | None, bytes]]) -> Iterator[pa.RecordBatch]:
    shard, block, before = TaskContext.get().partitionId(), 0, 0
    doc_ids, texts, held = [], [], 0

    def close() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4").astype(np.uint64)
        words, escapes = pack_words(ids)
        row = {
            "shard": shard, "block": block, "ids_before": before, "doc_ids": list(doc_ids),
            "lengths": [len(t) // 4 for t in texts],
            "words": words.astype("<u8").tobytes(), "escapes": escapes.astype("<u8").tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        texts.append(ids)
        held += len(ids) // 4
        if held >= BLOCK_IDS:
            yield close()
            block, before, held = block + 1, before + held, 0
            doc_ids, texts = [], []
    if doc_ids:
        yield close()


_BLOCK_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
        ("words", pa.binary()), ("escapes", pa.binary()),
    ]
)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every whole text of ``docs`` and write the ids to a new token folder in ascending doc_id order.

    A null text counts as empty and holds ``end_id`` alone; a null doc_id comes first;
    rows that repeat an id stand side by side; an empty table gives a folder without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _blocks(encoded(batches, tokenizer, end_id))

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids of all documents before it), n_tokens, ids as in encoding."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                words, escapes = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u8")
                data = unpack_words(words, escapes, int(lengths.sum())).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                ids = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]),
                        pa.array(lengths), pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard: the ids of all shards before it.
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_first"))
    placed = blocks.join(firsts, "shard").select(
        (F.col("shard_first") + F.col("ids_before")).alias("first"), "doc_ids", "lengths", "words", "escapes"
    )
    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token files and check them out again: place, length and checksum of each document's ids."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer(), 2, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
