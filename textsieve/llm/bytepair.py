"""Byte-level BPE: texts to ids by a table of ranked byte strings, and back.

A text is split by a pattern and each match is encoded alone: its bytes are
merged pair by pair, lowest rank first. The words of a batch that are new to
the worker are merged side by side, one merge of every word per round; their
ids are then remembered. Decoding puts the ids' byte strings end to end.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker keeps, about 200 bytes each, and their letters at most.
REMEMBERED, LETTERS = 300_000, 64
#: Bytes from which a word is merged alone, as side by side each merge would move all that follows it.
LONG = 1000
#: Cells (words x bytes) that are merged side by side at once.
CELLS = 1 << 17


def default_ranks() -> str:
    """The many-language rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class RankedMerges:
    """The merges of one rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.ranks = ranks
        self.bytes_of = dict(zip(ranks.values(), ranks.keys(), strict=True))
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        # Any two ids whose byte strings join to a ranked one can merge.
        merges = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.merges = merges
        self.none = len(ranks) + max(ranks.values())
        keys = np.array(sorted(merges), np.int64)
        # A hash table with linear probing, so that a lookup touches a slot or two.
        self.shift = np.uint64(64 - 19)
        self.keys, self.merged = np.full((1 << 19) + 64, -1), np.full((1 << 19) + 64, self.none)
        for key, slot in zip(keys.tolist(), self._slot(keys).tolist(), strict=True):
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.merged[slot] = key, merges[key]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of neighbours joined; ``none`` where they don't merge or an id is -1."""
        keys = np.where((left < 0) | (right < 0), -2, left << 32 | right)
        slot = self._slot(keys)
        found = np.full(len(keys), self.none)
        at = np.flatnonzero(keys >= 0)
        while len(at):
            held = self.keys[slot[at]]
            hit = held == keys[at]
            found[at[hit]] = self.merged[slot[at[hit]]]
            at = at[~hit & (held >= 0)]
            slot[at] += 1
        return found

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each non-empty word as little-endian unsigned 32-bit integers."""
        out = [self._merge_long(w) if len(w) >= LONG else b"" for w in words]
        order = sorted((i for i, w in enumerate(words) if len(w) < LONG), key=lambda i: len(words[i]))
        while order:
            longest = len(words[order[-1]])
            take = order[-max(1, CELLS // longest) :]
            del order[-len(take) :]
            for i, ids in zip(take, self._merge([words[i] for i in take], longest), strict=True):
                out[i] = ids
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """Ids of one word, whose possible merges wait in a heap while its tokens are linked to their neighbours."""
        merges, n = self.merges, len(word)
        ids = array("q", self.single[np.frombuffer(word, np.uint8)].tolist())
        left, right = array("q", range(-1, n - 1)), array("q", range(1, n + 1))
        pairs = (merges.get(ids[i] << 32 | ids[i + 1]) for i in range(n - 1))
        # Rank and place in one number, which orders them.
        waiting = [rank << 40 | i for i, rank in enumerate(pairs) if rank is not None]
        heapify(waiting)
        while waiting:
            rank, at = divmod(heappop(waiting), 1 << 40)
            after = right[at]
            # Merges whose tokens have changed since are passed over; a token that went has id -1.
            if ids[at] < 0 or after == n or merges.get(ids[at] << 32 | ids[after]) != rank:
                continue
            ids[at], ids[after], right[at] = rank, -1, right[after]
            if right[at] < n:
                left[right[at]] = at
            for first, second in ((left[at], at), (at, right[at])):
                if first >= 0 and second < n:
                    found = merges.get(ids[first] << 32 | ids[second])
                    if found is not None:
                        heappush(waiting, found << 40 | first)
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        ids = np.full((len(words), width + 1), -1)
        lengths = np.array([len(w) for w in words])
        ids[np.arange(width + 1) < lengths[:, None]] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        rank = self._rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(words), width)
        rows = np.arange(len(words))  # words that may still merge
        live, ranks = ids.copy(), rank
        while len(rows):
            best = ranks.argmin(1)
            each = np.arange(len(rows))
            merged = ranks[each, best]
            more = merged < self.none
            if not more.all():
                ids[rows[~more]] = live[~more]
                rows, live, ranks, best, merged = rows[more], live[more], ranks[more], best[more], merged[more]
                each = np.arange(len(rows))
                if not len(rows):
                    break
            # The right one of the pair goes, and what follows moves up.
            after = np.arange(width) > best[:, None]
            live[:, :-1] = np.where(after, live[:, 1:], live[:, :-1])
            live[:, -1] = -1
            ranks[:, :-1] = np.where(after[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = self.none
            live[each, best] = merged
            ranks[each, best] = self._rank(merged, live[each, best + 1])
            left = np.flatnonzero(best > 0)
            ranks[left, best[left] - 1] = self._rank(live[left, best[left] - 1], merged[left])
        kept = ids >= 0
        data, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)).tolist()
        return [data[4 * a : 4 * b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def decode(self, ids: bytes) -> bytes:
        """The byte strings of ids, end to end."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class ByteEncoder:
    """Encodes batches of texts, remembering the ids of parts between spaces."""

    # A space that a word follows always begins a match, so a text can be cut there.
    CUT = regex.compile(r" (?=\S)")
    LOOSE = regex.compile(r" (?!\S)")

    def __init__(self, path: str, pattern: str = PATTERN):
        self.merges = RankedMerges(path)
        self.matches = regex.compile(pattern).findall
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        if len(self.parts) + len(parts) > REMEMBERED:
            self.parts = {}
        if len(self.words) > REMEMBERED:
            self.words = {}
        split = [self.matches(p) for p in parts]
        new = list({w for words in split for w in words if w not in self.words})
        ranks = self.merges.ranks
        known = [w for w in new if w.encode() in ranks]
        self.words.update((w, np.array([ranks[w.encode()]], "<u4").tobytes()) for w in known)
        rest = [w for w in new if w not in self.words]
        self.words.update(zip(rest, self.merges.encode([w.encode() for w in rest]), strict=True))
        self.parts.update((p, b"".join([self.words[w] for w in words])) for p, words in zip(parts, split, strict=True))
        for word in new:
            if len(word) > LETTERS:
                del self.words[word]

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = []
        for text in texts:
            parts = self.CUT.split(text) if self.LOOSE.search(text) else text.split(" ")
            # All parts but the first follow the space at which they were cut.
            cut.append([parts[0], *[" " + p for p in parts[1:]]])
        met = {p for parts in cut for p in parts}
        new = [p for p in met if p not in self.parts]
        if len(self.parts) + len(new) > REMEMBERED:
            new = list(met)
        self._learn(new)
        ids = [b"".join(map(self.parts.__getitem__, parts)) for parts in cut]
        # Long parts are encoded anew each time, which bounds the memory in bytes too.
        for part in new:
            if len(part) > LETTERS:
                del self.parts[part]
        return ids


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The worker's encoder for a rank file; it outlives a task."""
    return ByteEncoder(path)


def encode_bytes(docs: DataFrame, ranks: str) -> DataFrame:
    """One row (doc_id, ids) per row of ``docs``, ids as binary little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Special tokens' strings are ordinary text,
    repeated rows are encoded each, other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = encoder([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id bigint, ids binary"
    )


def decode_bytes(tokens: DataFrame, ranks: str) -> DataFrame:
    """Rows (doc_id, ids) with the bytes that the ids stand for; null ids give null bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = byte_encoder(ranks).merges
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                data = [None if ids is None else merges.decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, decoded binary")


def byte_coded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, giving its token count and the digests of its ids and decoded bytes."""
    ranks = default_ranks()
    coded = decode_bytes(encode_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
