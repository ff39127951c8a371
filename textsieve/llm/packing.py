"""Packing token streams into training sequences of one length.

Each task keeps a fixed number of open windows. A document goes into the
window that it fills best; where none has room, the fullest is topped up with
the document's head and emitted, and the rest opens a new one. So windows
leave full, and documents are cut only where no window could take them whole.
What stays open at a task's end is put end to end, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.llm.tokens import default_tokenizer, encoded, texts_of
from textsieve.session import new_work_dir

#: Windows that each task keeps open.
OPEN_WINDOWS = 32
PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, task bigint"
_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("task", pa.int64()),
    ]
)


class _Windows:
    """Open windows of one task; ``closed`` gathers the pieces of those that are full."""

    def __init__(self, size: int, count: int, task: int):
        self.size, self.count, self.task = size, count, task
        self.open: list[tuple[int, list]] = []  # ids held, pieces
        self.closed: list[tuple] = []
        self.sequence = (task + 1) << 32

    def _emit(self, pieces: list) -> None:
        at = 0
        for doc_id, start, ids, total in pieces:
            self.closed.append((doc_id, start, ids, total, self.sequence, at, self.task))
            at += len(ids) // 4
        self.sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            self._emit([(doc_id, start, ids[4 * start : 4 * (start + self.size)], total)])
            start += self.size
        left = total - start
        if not left:
            return
        fitting = [w for w in self.open if w[0] + left <= self.size]
        if fitting or len(self.open) < self.count:
            held, pieces = max(fitting, key=lambda w: w[0]) if fitting else (0, [])
        else:
            held, pieces = max(self.open, key=lambda w: w[0])
            end = start + self.size - held
            pieces.append((doc_id, start, ids[4 * start : 4 * end], total))
            self._emit(pieces)
            self.open = [w for w in self.open if w[1] is not pieces]
            start, left, held, pieces = end, total - end, 0, []
        pieces.append((doc_id, start, ids[4 * start :], total))
        self.open = [w for w in self.open if w[1] is not pieces]
        if held + left == self.size:
            self._emit(pieces)
        else:
            self.open.append((held + left, pieces))

    def leftovers(self) -> list[tuple]:
        """Pieces of the windows still open, end to end; offset is their place in that run."""
        rows, at = [], 0
        for _, pieces in sorted(self.open, key=lambda w: -w[0]):
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, ids, total, None, at, self.task))
                at += len(ids) // 4
        return rows


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _SCHEMA, strict=True)], schema=_SCHEMA)


def pack_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, size: int, work_dir: str, open_windows: int = OPEN_WINDOWS
) -> DataFrame:
    """Pack all texts' ids, each with ``end_id``, into sequences of at most ``size``; every id lies in exactly one piece.

    Returns one row per piece: doc_id, start (the document's ids before it), ids,
    doc_tokens, sequence_id and offset (place in the sequence, without gaps from 0).
    All sequences but one are full. A null text counts as empty and has its end id
    alone; rows that repeat an id are packed each; a null doc_id stays null.
    ``work_dir`` is a new shared folder for the pieces, so that their places are settled once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(size, open_windows, TaskContext.get().partitionId())
        for doc_id, ids in encoded(batches, tokenizer, end_id):
            windows.add(doc_id, ids)
            if len(windows.closed) > 500:
                yield _rows(windows.closed)
                windows.closed = []
        if rows := windows.closed + windows.leftovers():
            yield _rows(rows)

    texts_of(docs).mapInArrow(pack, PIECES).write.parquet(work_dir)
    packed = docs.sparkSession.read.schema(PIECES).parquet(work_dir)
    columns = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    open_ = packed.where("sequence_id is null")
    # One row per task: where its leftovers begin in the run of all leftovers.
    held = open_.groupBy("task").agg(F.sum(F.octet_length("ids") / 4).cast("bigint").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = held.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = open_.join(firsts, "task").select(
        "doc_id", "start", "ids", "doc_tokens",
        (F.col("first") + F.col("offset")).alias("at"), F.expr("octet_length(ids) div 4").alias("n"),
    )
    # A leftover piece that crosses the end of a sequence is cut there.
    cut = placed.withColumn(
        "sequence_id", F.explode(F.sequence(F.expr(f"at div {size}"), F.expr(f"(at + n - 1) div {size}")))
    ).withColumns(
        {
            "begin": F.greatest(F.col("sequence_id") * size - F.col("at"), F.lit(0)),
            "end": F.least((F.col("sequence_id") + 1) * size - F.col("at"), F.col("n")),
        }
    )
    merged = cut.select(
        "doc_id",
        (F.col("start") + F.col("begin")).alias("start"),
        F.expr("substring(ids, cast(4 * begin + 1 as int), cast(4 * (end - begin) as int))").alias("ids"),
        "doc_tokens",
        "sequence_id",
        F.expr(f"(at + begin) % {size}").alias("offset"),
    )
    return packed.where("sequence_id is not null").select(columns).unionByName(merged)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens, one row per piece with the checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_sequences(docs, default_tokenizer(), 2, 4096, new_work_dir(spark, "packed")).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
