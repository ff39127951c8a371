"""Passages that repeat across or within documents, found by suffix trees and taken out but for their first copy.

A suffix tree over the words of all texts has a node at least ``least`` words
deep for every passage of that length that occurs more than once. The tree is
never held whole. Its suffixes are dealt to tasks by ranges of their order,
that is by prefixes: of eight words, or of all where too many suffixes share
the first eight. A task so has whole subtrees, reads their suffixes in order
and finds the deep nodes where neighbours agree in every word.

Most passages occur once, and their suffixes stay out. Every window of words
picks a landmark, the word group in it with the least hash. Equal windows pick
equal landmarks, so only windows whose landmark occurs twice can repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.session import new_work_dir

#: Words in a landmark, and in the prefix by which suffixes are dealt first.
GROUP, PREFIX = 5, 8
#: Words of texts that are compared within a task before anything is sent.
BLOCK_WORDS = 1 << 19
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LAST = (1 << 63) - 1
_SUFFIXES = "head bigint, tail bigint, doc bigint, version int, start int, known boolean"


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of a text's words, which ASCII white space separates."""
    words = text.encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def group_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words."""
    size = max(0, len(words) - n + 1)
    mixed = np.zeros(size, np.uint64)
    for i in range(n):
        mixed = mixed * _MIX + words[i : i + size]
        mixed ^= mixed >> np.uint64(29)
    return mixed * _MIX


def joined_hashes(groups: np.ndarray, n: int, size: int) -> np.ndarray:
    """Hashes of n groups of ``size`` words in a row, from the groups' own."""
    count = max(0, len(groups) - (n - 1) * size)
    mixed = groups[:count].copy()
    for i in range(1, n):
        mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX + groups[i * size : i * size + count]
    return mixed


def window_hashes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first PREFIX words and of the rest of every window of ``least`` words."""
    size = math.gcd(PREFIX, least)
    groups = group_hashes(words, size)
    return joined_hashes(groups, PREFIX // size, size), joined_hashes(groups[PREFIX:], (least - PREFIX) // size, size)


def _extremes(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every n neighbours."""
    size = 1
    while 2 * size <= n:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - n + size], values[n - size :])


def window_landmarks(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(picked, landmarks): the hash that each window of ``least`` words picks, and the text's landmarks, one per place."""
    groups, n = group_hashes(words, GROUP), least - GROUP + 1
    picked = _extremes(groups, n, np.minimum)
    # A group is a landmark if some window around it has nothing less.
    around = np.concatenate([np.zeros(n - 1, np.uint64), picked, np.zeros(n - 1, np.uint64)])
    return picked, groups[groups == _extremes(around, n, np.maximum)]


def _blocks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows whose second item is an array of words, some BLOCK_WORDS at a time."""
    block, held = [], 0
    for row in rows:
        block.append(row)
        held += len(row[1])
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _spread(n: int, seed: int) -> np.ndarray:
    """Numbers other than 0 that deal rows evenly, the same each time."""
    return ((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * _MIX >> np.uint64(34)).astype(np.int32) | 1


def _landmarks(texts: DataFrame, least: int) -> DataFrame:
    """(landmark, spread, doc): landmarks of each text. Those met twice in a block are known to repeat.

    They are dealt by ``spread``, and one of each, with spread 0, tells the other blocks.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()

        def rows():
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    text = text.as_py()
                    # Of copies in one task, the first speaks for all.
                    key = xxhash.xxh3_64_intdigest(text)
                    if key not in seen and len(words := word_hashes(text)) >= least:
                        seen.add(key)
                        yield doc, window_landmarks(words, least)[1]

        for block in _blocks(rows()):
            docs = np.repeat(np.array([d for d, _ in block], np.int64), [len(m) for _, m in block])
            marks = np.concatenate([m for _, m in block])
            _, first, of, counts = np.unique(marks, return_index=True, return_inverse=True, return_counts=True)
            known = np.flatnonzero(counts[of] > 1)
            order = np.concatenate([first, known])
            spread = np.concatenate([np.zeros(len(first), np.int32), _spread(len(known), int(marks[0] >> np.uint64(40)))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks[order].view(np.int64)), pa.array(spread), pa.array(docs[order])], ["landmark", "spread", "doc"]
            )

    return texts.select("doc", "text").mapInArrow(find, "landmark bigint, spread int, doc bigint")


def _suffixes(texts: DataFrame, least: int) -> DataFrame:
    """Suffixes at windows whose landmark repeats, by the hashes of their first words and of those up to ``least``.

    Of equal windows in a block, only the first takes its place in the tree; the others are ``known`` to repeat.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for doc, version, text, repeated in zip(*batch.columns, strict=True):
                    words = word_hashes(text.as_py())
                    if len(words) >= least:
                        picked = window_landmarks(words, least)[0].view(np.int64)
                        marks = np.sort(repeated.values.to_numpy())
                        starts = np.flatnonzero(marks[np.searchsorted(marks[:-1], picked)] == picked)
                        heads, tails = window_hashes(words, least)
                        yield (doc.as_py(), version.as_py()), starts, heads[starts], tails[starts]

        for block in _blocks(rows()):
            sizes = [len(s) for _, s, _, _ in block]
            doc = np.repeat(np.array([key[0] for key, *_ in block], np.int64), sizes)
            version = np.repeat(np.array([key[1] for key, *_ in block], np.int32), sizes)
            start, head, tail = (np.concatenate([row[i] for row in block]) for i in (1, 2, 3))
            order = np.lexsort((start, version, doc, tail, head))
            head, tail = head[order], tail[order]
            known = np.zeros(len(order), bool)
            known[1:] = (head[1:] == head[:-1]) & (tail[1:] == tail[:-1])
            # Known ones need no place in the order: they go anywhere.
            head = np.where(known, head + np.arange(len(head), dtype=np.uint64) * _MIX, head)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(head.view(np.int64)), pa.array(np.where(known, 0, tail).astype(np.uint64).view(np.int64)),
                    pa.array(doc[order]), pa.array(version[order]), pa.array(start[order].astype(np.int32)), pa.array(known),
                ],
                ["head", "tail", "doc", "version", "start", "known"],
            )

    return texts.select("doc", "version", "text", "repeated").mapInArrow(cut, _SUFFIXES)


def _later_leaves(suffixes: DataFrame) -> DataFrame:
    """(doc, version, start) of every leaf but the first below each deep node of the subtrees."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, None)
        for batch in batches:
            if not batch.num_rows:
                continue
            head, tail, known = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 5))
            later = known.copy()
            later[1:] |= (head[1:] == head[:-1]) & (tail[1:] == tail[:-1]) & ~known[:-1]
            later[0] |= (head[0], tail[0]) == last
            last = (None, None) if known[-1] else (head[-1], tail[-1])
            yield batch.select(["doc", "version", "start"]).filter(pa.array(later))

    subtrees = suffixes.repartitionByRange("head", "tail").sortWithinPartitions("head", "tail", "known", "doc", "version", "start")
    return subtrees.mapInArrow(walk, "doc bigint, version int, start int")


def _texts(docs: DataFrame) -> DataFrame:
    """(doc, version, doc_id, text). Rows without an id come last. Where ids repeat, their texts are told apart by version."""
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("doc")
    shared = not docs.groupBy(doc).count().where("count > 1").limit(1).isEmpty()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(doc, (F.hash(text) if shared else F.lit(0)).alias("version"), F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))


def _repeated_windows(texts: DataFrame, least: int, work_dir: str) -> DataFrame:
    """(doc, version, starts): the windows of ``least`` words that also start earlier; -1 stands for all of a text."""
    spark = texts.sparkSession
    keys = texts.select("doc", "version", F.md5("text").alias("key"))
    first = keys.groupBy("key").agg(F.min("doc").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    keys.join(first, "key").where("doc > first").select("doc", "version").distinct().write.parquet(f"{work_dir}/copies")
    copies = spark.read.schema("doc bigint, version int").parquet(f"{work_dir}/copies")

    met = Window.partitionBy("landmark", "spread")
    repeated = _landmarks(texts, least).withColumn("met", F.count("*").over(met)).where("spread <> 0 or met > 1")
    wanted = repeated.groupBy("doc").agg(F.collect_set("landmark").alias("repeated"))
    whole = copies.groupBy("doc").agg(F.collect_set("version").alias("copied"))
    chosen = texts.join(wanted.join(whole, "doc", "left"), "doc").where("copied is null or not array_contains(copied, version)")
    found = _later_leaves(_suffixes(chosen.sortWithinPartitions("doc", "version"), least))
    found.unionByName(copies.withColumn("start", F.lit(-1))).groupBy("doc", "version").agg(
        F.collect_list("start").alias("starts")
    ).write.parquet(f"{work_dir}/windows")
    return spark.read.schema("doc bigint, version int, starts array<int>").parquet(f"{work_dir}/windows")


def without_repeats(docs: DataFrame, work_dir: str, least: int = 20) -> DataFrame:
    """Take out every word that lies in a passage of ``least`` words which also starts earlier.

    Earlier is a smaller doc_id, or the same document further up; passages are judged on
    the texts as given. Returns one row per document: doc_id, n_words, n_removed and kept,
    the words that stay, joined by one space. Null and blank texts hold no words. Rows
    without an id come after all others; rows that repeat id and text are one document and
    share its result; of different texts with one id, one counts as the earlier. An empty table
    gives none. ``work_dir`` is a new shared folder.
    """
    if least <= PREFIX:
        raise ValueError(f"passages need more than {PREFIX} words, got {least}")
    texts = _texts(docs)
    windows = _repeated_windows(texts, least, work_dir)

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, starts in zip(*batch.columns, strict=True):
                words = text.as_py().encode("utf-8", "replace").split()
                n, kept = len(words), words
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    at = np.arange(max(0, n - least + 1)) if (at < 0).any() else at
                    edges = np.bincount(at, minlength=n + 1) - np.bincount(at + least, minlength=n + 1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:n] == 0)]
                out.append((doc_id.as_py(), n, n - len(kept), b" ".join(kept).decode()))
                if sum(map(len, kept)) > 1 << 20 or len(out) == 1000:
                    yield _kept(out)
                    out = []
            if out:
                yield _kept(out)

    return texts.join(windows, ["doc", "version"], "left").select("doc_id", "text", "starts").mapInArrow(
        take_out, "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )


def _kept(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "n_words", "n_removed", "kept"])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 20 words and more that an earlier place holds too, by length and digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeats(docs, new_work_dir(spark, "repeats")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
