"""Exact and near copies against brute force."""

import hashlib
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from textsieve.llm import exact, simhash
from textsieve.llm.components import connected_components
from textsieve.session import new_work_dir


def copies_by_hand(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(out, key=str)


def test_exact_copies(spark, odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = exact.exact_copies(odd_documents, new_work_dir(spark, "test-index"), capacity=2)
    assert sorted(map(tuple, found.collect()), key=str) == copies_by_hand(rows)
    assert exact.exact_copies(no_documents, new_work_dir(spark, "test-index")).count() == 0


def test_copies_in_given_documents(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    assert sorted(map(tuple, exact.document_copies(spark, f"{data_dir}/sf0.01").collect()), key=str) == copies_by_hand(rows)


def test_directory_splits_only_overfull_buckets():
    assert exact.directory({0: 5, 1: 5, 2: 1, 3: 1}, 2, 6) == [0, 1, 2, 2]
    assert exact.directory({}, 0, 6) == [0]


def fingerprint_by_hand(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " "))
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints):
    """Smallest reachable doc_id, comparing every pair."""
    values = np.array(list(prints.values()), np.uint64)
    ids = list(prints)
    group = {i: i for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for at, doc_id in enumerate(ids):
        for other in np.flatnonzero(np.bitwise_count(values[at + 1 :] ^ values[at]) <= 4):
            a, b = sorted((root(doc_id), root(ids[at + 1 + other])))
            group[b] = a
    return {i: root(i) for i in ids}


def test_near_copies_in_given_documents(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()
    prints = {r.doc_id: fingerprint_by_hand(r.text) for r in sorted(rows)}
    found = simhash.near_copy_groups(spark, f"{data_dir}/sf0.01").collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{v:016x}" for i, v in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == groups_by_hand(prints)


def test_near_copies_of_odd_rows(spark, odd_documents, no_documents):
    found = simhash.near_copies(odd_documents, new_work_dir(spark, "test-near")).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert len(found) == 10 and groups[1] == groups[2] == groups[3] == 1 and groups[4] == 4
    assert simhash.near_copies(no_documents, new_work_dir(spark, "test-near")).count() == 0


def test_links_join_every_close_pair(spark):
    # Clustered values, so that chains of small steps occur.
    draw = random.Random(5)
    values = set()
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(25):
            value ^= sum(1 << draw.randrange(64) for _ in range(draw.randrange(1, 7))) & (2**64 - 1)
            values.add(value)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    expected = groups_by_hand(dict(zip(sorted(signed), [v % 2**64 for v in sorted(signed)], strict=True)))
    for levels in (0, 3):
        links = simhash.fingerprint_links(table, 4, levels)
        roots = {r.node: r.root for r in connected_components(links, new_work_dir(spark, "test-links")).collect()}
        assert {v: roots.get(v, v) for v in signed} == expected


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(chain, new_work_dir(spark, "test-chain")).collect()
    assert sorted((r.node, r.root) for r in found) == [(i, 0) for i in range(60)]
