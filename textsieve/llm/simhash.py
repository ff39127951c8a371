"""Near copies by SimHash fingerprints, joined through a binary trie.

The different fingerprints form a trie, one bit per level. Pairs of nodes are
walked down together, counting the bits in which their prefixes differ, and a
pair is left as soon as it differs in more than allowed. The trie is cut some
levels below its root: every task takes two of those subtrees, and only pairs
of subtrees within the allowed distance are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.components import connected_components
from textsieve.session import new_work_dir

#: Node pairs that are walked down side by side in a task.
FRONTIER = 1 << 19
#: Node pairs with at most this many pairs of leaves are compared leaf by leaf.
FEW = 48


def fingerprint(text: str, words: int) -> int:
    """64 majority bits of the XXH64 hashes (seed 42) of a text's word shingles, as a signed integer."""
    found = text.encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    size = min(words, len(found))
    hashed = xxhash.xxh64_intdigest
    spans = zip((ends - lengths)[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    bits, n = np.zeros(64, np.int64), 0
    # Some thousand shingles at a time, as each takes 64 bytes once its bits are apart.
    while part := [hashed(line[a:b], 42) for a, b in islice(spans, 1 << 14)]:
        apart = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits, n = bits + apart.sum(0, dtype=np.int64), n + len(part)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint) per row: A-Z lower-cased, words between ASCII white space, null as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py() or "", words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values, pa.int64())], ["doc_id", "text_hash", "fingerprint"]
            )
        # The worker outlives its task, so what texts took goes back now.
        pa.default_memory_pool().release_unused()

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(
        hashed, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


class _Subtree:
    """Sorted different fingerprints under one node; a node below is a range of them."""

    def __init__(self, values: np.ndarray):
        self.values = np.sort(values)
        self.ones: dict[int, np.ndarray] = {}

    def middle(self, level: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where a node's leaves with a one at ``level`` begin."""
        if level not in self.ones:
            bit = self.values >> np.uint64(63 - level) & np.uint64(1)
            self.ones[level] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)]).astype(np.int32)
        ones = self.ones[level]
        return high - (ones[high] - ones[low])


def close_pairs(left: _Subtree, right: _Subtree, level: int, allowed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in left, in right) of fingerprints that differ in at most ``allowed`` bits; ``left`` may be ``right``."""
    top = int(left.values[0] ^ right.values[0]) >> (64 - level)
    whole = np.array([[0], [len(left.values)], [0], [len(right.values)], [top.bit_count()]], np.int32)
    waiting = [(level, whole)]
    while waiting:
        level, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        a, b, c, d, _ = pairs
        few = (b - a).astype(np.int64) * (d - c) <= FEW
        if level == 64:
            few[:] = True
        if few.any():
            yield from _leaves(left, right, pairs[:, few], allowed)
            pairs = pairs[:, ~few]
        if not pairs.shape[1]:
            continue
        a, b, c, d, bits = pairs
        m, n = left.middle(level, a, b), right.middle(level, c, d)
        # Two subtrees of one node are met once: the lower with the upper.
        mirrored = (a == c) if left is right else np.zeros(len(a), bool)
        children = []
        for x, y, v, w, more, taken in (
            (a, m, c, n, 0, None), (m, b, n, d, 0, None), (a, m, n, d, 1, None), (m, b, c, n, 1, ~mirrored),
        ):
            live = (x < y) & (v < w)
            if more:
                live &= bits < allowed
            if taken is not None:
                live &= taken
            children.append(np.stack([x, y, v, w, bits + more])[:, live])
        waiting.append((level + 1, np.concatenate(children, 1)))


def _leaves(left: _Subtree, right: _Subtree, pairs: np.ndarray, allowed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, pairs.shape[1], FRONTIER // 8):
        a, b, c, d, _ = pairs[:, at : at + FRONTIER // 8].astype(np.int64)
        wide = d - c
        count = (b - a) * wide
        owner = np.repeat(np.arange(len(a)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        i, j = a[owner] + place // wide[owner], c[owner] + place % wide[owner]
        near = np.bitwise_count(left.values[i] ^ right.values[j]) <= allowed
        if left is right:
            near &= i < j
        yield i[near], j[near]


class _Forest:
    """Groups of linked places; each is known by its smallest place."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def fingerprint_links(values: DataFrame, allowed: int, levels: int) -> DataFrame:
    """Links (a, b) that join all of the different ``values`` (fingerprint) within ``allowed`` bits of each other.

    The trie is cut ``levels`` below its root. A task gives back only enough links
    to hold its groups together, at most one per fingerprint, however many pairs it finds.
    """
    prefix = F.shiftrightunsigned("fingerprint", 64 - levels) if levels else F.lit(0).cast("bigint")
    # The subtrees near a prefix are those whose own differs in few enough bits.
    masks = [m for m in range(1 << levels) if m.bit_count() <= allowed]
    near = F.split(F.lit(",".join(map(str, masks))), ",").cast("array<bigint>")
    dealt = values.select("fingerprint", prefix.alias("own"), F.explode(near).alias("mask")).select(
        "fingerprint",
        "own",
        F.least("own", F.col("own").bitwiseXOR(F.col("mask"))).alias("low"),
        F.greatest("own", F.col("own").bitwiseXOR(F.col("mask"))).alias("high"),
    )

    def join(table: pa.Table) -> pa.Table:
        found = table.column("fingerprint").to_numpy().view(np.uint64)
        own, low, high = (table.column(c).to_numpy() for c in ("own", "low", "high"))
        none = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        left = _Subtree(found[own == low])
        right = left if low[0] == high[0] else _Subtree(found[own == high])
        if not len(left.values) or not len(right.values):
            return none
        forest = _Forest(len(left.values) + (0 if left is right else len(right.values)))
        shift = 0 if left is right else len(left.values)
        for i, j in close_pairs(left, right, levels, allowed):
            forest.link(i, j + shift)
        every = left.values if left is right else np.concatenate([left.values, right.values])
        linked = np.flatnonzero(forest.root != np.arange(len(every)))
        return pa.table({"a": every[linked].view(np.int64), "b": every[forest.root[linked]].view(np.int64)})

    return dealt.groupBy("low", "high").applyInArrow(join, "a bigint, b bigint")


def near_copies(docs: DataFrame, work_dir: str, words: int = 4, allowed: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Columns: doc_id, fingerprint, component_id, component (tells groups apart where ids repeat or lack), text_hash.

    ``words`` is the shingle length and ``allowed`` the bits in which linked
    fingerprints may differ. ``component_id`` is the smallest doc_id of the group.
    A null or blank text has fingerprint zero and links like any other; rows that
    repeat an id are one document each; null ids count only in groups without any other.
    """
    spark = docs.sparkSession
    fingerprints(docs, words).write.parquet(f"{work_dir}/fingerprints")
    rows = spark.read.schema("doc_id bigint, text_hash bigint, fingerprint bigint").parquet(f"{work_dir}/fingerprints")
    different = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    # Deeper cuts make smaller tasks but send each fingerprint to more of them; both grow as about the square root.
    levels = max(2, (different.count().bit_length() - 13) // 2)
    links = fingerprint_links(different.select("fingerprint"), allowed, levels)
    roots = connected_components(links, f"{work_dir}/components").withColumnRenamed("node", "fingerprint")
    linked = roots.join(different, "fingerprint")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    placed = different.join(linked.select("fingerprint", "root").join(groups, "root"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"), F.coalesce("root", "fingerprint").alias("component")
    )
    return rows.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "text_hash")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document, by fingerprints of four-word shingles within four bits."""
    found = near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "near-copies"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
