"""The draw towards a target's words against a plain count, and n-gram checksums against zlib."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from textsieve.llm import crcgrams
from textsieve.session import new_work_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_by_hand(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def buckets_by_hand(words, longest):
    grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(g.encode()) % 10_000 for g in grams]


def draw_by_hand(docs, target, longest=1):
    """(doc_id, n_features, weight, score, rank) of rows (doc_id, text)."""
    found = [(i, words_by_hand(t)) for i, t in docs]
    grams = [buckets_by_hand(w, longest) for _, w in found]
    raw = Counter(b for g in grams for b in g)
    wanted = Counter(b for t in target for b in buckets_by_hand(words_by_hand(t), longest))
    s, t = sum(raw.values()), sum(wanted.values())
    rows = []
    for (doc_id, words), own in zip(found, grams, strict=True):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((raw[b] + 1) * (t + 10_000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)])
    eligible = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): k for k, r in enumerate(eligible[: len(eligible) // 10], 1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_draw_from_given_documents(spark, data_dir, scale):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{data_dir}/{scale}/benchmark.parquet").collect()]
    found = sorted(map(tuple, crcgrams.documents_like_benchmark(spark, f"{data_dir}/{scale}").collect()), key=str)
    assert found == draw_by_hand(docs, target)


def test_odd_rows_and_longer_ngrams(spark, odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = crcgrams.draw_documents(odd_documents, odd_documents.where("doc_id = 7"), 10, new_work_dir(spark, "test-draw"), longest=3)
    assert sorted(map(tuple, found.collect()), key=str) == draw_by_hand(rows, ["long text, " * 9000], 3)
    assert crcgrams.draw_documents(no_documents, no_documents, 10, new_work_dir(spark, "test-draw")).count() == 0


def test_checksums_across_parts(monkeypatch):
    text = "One two  three-FOUR ééé " + "x" * 300 + " 漢字 five " * 20
    words = words_by_hand(text)
    wanted = Counter(zlib.crc32(" ".join(words[i : i + n]).encode()) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    for part in (1, 7, 50, 1 << 20):
        monkeypatch.setattr(crcgrams, "PART", part)
        parts = list(crcgrams.ngram_crcs(text, 4))
        assert sum(n for n, _ in parts) == len(words)
        assert Counter(int(c) for _, crcs in parts for c in crcs) == wanted


def test_a_word_of_a_million_letters():
    (n_words, crcs), = crcgrams.ngram_crcs("a" * 1_000_000, 1)
    assert n_words == 1 and crcs.tolist() == [zlib.crc32(b"a" * 1_000_000)]
