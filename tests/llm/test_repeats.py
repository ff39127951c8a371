"""Repeated passages against a search of every window."""

import hashlib
import random
import re

import pytest

from textsieve.llm import repeats
from textsieve.session import new_work_dir


def kept_by_hand(rows, least=20):
    """(doc_id, n_words, n_removed, kept) of rows (doc_id, text) with different ids."""
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, out = set(), []
    for doc_id in sorted(texts, key=lambda i: (i is None, i or 0)):
        words = texts[doc_id]
        gone = set()
        for start in range(len(words) - least + 1):
            window = tuple(words[start : start + least])
            if window in seen:
                gone.update(range(start, start + least))
            seen.add(window)
        kept = [w for k, w in enumerate(words) if k not in gone]
        out.append((doc_id, len(words), len(gone), " ".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1 << 19, 200])
def test_given_documents(spark, data_dir, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_WORDS", block)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in kept_by_hand(rows)]
    found = sorted(map(tuple, repeats.documents_without_repeats(spark, f"{data_dir}/sf0.01").collect()), key=str)
    assert found == sorted(want, key=str) and any(r[2] for r in found)


def test_few_different_words(spark):
    # So few words that windows overlap their own copies.
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choice("ab") for _ in range(draw.randrange(60)))) for i in range(150)]
    rows += [(200, "same " * 70), (201, "same " * 19), (202, "same " * 21), (None, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    for least in (20, 10):
        found = repeats.without_repeats(docs, new_work_dir(spark, "test-repeats"), least).collect()
        assert sorted(map(tuple, found), key=str) == kept_by_hand(rows, least)


def test_odd_rows(spark, odd_documents, no_documents):
    found = {r.doc_id: r for r in repeats.without_repeats(odd_documents, new_work_dir(spark, "test-repeats")).collect()}
    assert found[7].n_words == 18_000 and found[7].kept == "long text,"
    assert found[1].kept == found[2].kept == found[3].kept == "" and found[4].kept == "twice over"
    assert repeats.without_repeats(no_documents, new_work_dir(spark, "test-repeats")).count() == 0


def test_rows_with_one_id(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage + " a"), (1, passage + " b"), (2, passage), (2, passage)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.doc_id, r.n_removed) for r in repeats.without_repeats(docs, new_work_dir(spark, "test-repeats")).collect())
    assert found == [(1, 0), (1, 30), (2, 30), (2, 30)]
