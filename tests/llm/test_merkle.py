"""The dataset manifest against a tree folded by hand."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from textsieve.llm import merkle
from textsieve.session import new_work_dir


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_by_hand(row, more=0):
    values = [row.doc_id, row.source, row.lang, None if row.n_chars is None else row.n_chars + more, row.text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def ways(digests):
    """Root of the digests and every one's siblings from below, with its places."""
    way, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place - place % 2
            run = level[first : first + 2]
            way[i].append((place - first, [d for k, d in enumerate(run) if k != place - first]))
            at[i] = place // 2
        level = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return level[0], way


def proofs_by_hand(rows):
    parts = defaultdict(list)
    for row in rows:
        parts[row.lang].append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    for name in names:
        parts[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf_by_hand(r)))
    below = {name: ways([leaf_by_hand(r) for r in parts[name]]) for name in names}
    root, above = ways([below[name][0] for name in names])
    out = []
    for k, name in enumerate(names):
        subroot, way = below[name]
        for row, steps in zip(parts[name], way, strict=True):
            steps = steps + above[k]
            altered = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 7 == 0
            folded = leaf_by_hand(row, int(altered))
            for place, others in steps:
                folded = sha("".join([*others[:place], folded, *others[place:]]))
            proof = sha("".join(d for _, others in steps for d in others))
            out.append((row.doc_id, leaf_by_hand(row), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_proofs_of_given_documents(spark, data_dir, scale):
    rows = spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").collect()
    found = sorted(map(tuple, merkle.document_proofs(spark, f"{data_dir}/{scale}").collect()), key=str)
    assert found == proofs_by_hand(rows)
    assert {row[-1] for row in found} == {True, False}


def test_proofs_through_several_records(spark, odd_documents, no_documents):
    def proved(docs):
        leaf = merkle.row_digest({name: F.col(name) for name in merkle.FIELDS})
        rows = docs.select(F.col("lang").alias("part"), "doc_id", leaf.alias("leaf"), leaf.alias("claimed"))
        return merkle.prove_rows(rows, new_work_dir(spark, "test-manifest")).collect()

    numbered = spark.range(70_000).selectExpr(
        "id as doc_id", "cast(null as string) text", "'s' source", "if(id < 69990, 'x', if(id < 69999, 'y', null)) lang", "1L n_chars"
    )
    found = sorted(proved(numbered))
    assert len(found) == 70_000 and all(r.verified for r in found)
    leaves = [r.leaf for r in found]
    root, _ = ways([ways(part)[0] for part in (leaves[69_999:], leaves[:69_990], leaves[69_990:69_999])])
    assert {r.root for r in found} == {root}
    assert len(proved(odd_documents)) == 10 and proved(no_documents) == []
