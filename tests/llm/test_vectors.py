"""Nearest vectors against brute force."""

import numpy as np

from textsieve.llm import vectors
from textsieve.session import new_work_dir


def brute_force(rows, asked, count):
    ids = np.array([i for i, _ in rows])
    data = np.array([v for _, v in rows], float)
    out = {}
    for query in asked:
        a = data[ids == query][0]
        score = data @ a / (np.sqrt((data * data).sum(1)) * np.sqrt(a @ a))
        order = np.lexsort((ids, -score.round(12)))
        out[query] = [int(ids[i]) for i in order if ids[i] != query][:count]
    return out


def test_recall_on_given_embeddings(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    found = vectors.nearest_embeddings(spark, tables).collect()
    true = brute_force(rows, [i for i, _ in rows if i % 50 == 0], 5)
    assert len(found) == sum(map(len, true.values()))
    hits = sum(r.vec_id in true[r.query_id] for r in found)
    assert hits >= 0.92 * len(found)


def test_odd_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(60)]
    rows += [(i, [1.0] * 8) for i in range(60, 75)]  # equal vectors
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8), (104, [1.0]), (105, [float("inf")] * 8), (100, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:1]], "vec_id bigint, embedding array<double>, list string")
    found = vectors.nearest(table, table, 5, new_work_dir(spark, "test-vectors")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    true = brute_force(rows, [i for i, _ in rows], 5)
    assert got.keys() == true.keys() and got[60] == [61, 62, 63, 64, 65] and got[70] == [60, 61, 62, 63, 64]
    assert sum(len(set(got[i]) & set(true[i])) for i in true) >= 0.95 * 5 * len(true)
    nothing = table.where("vec_id >= 100")
    assert vectors.nearest(nothing, nothing, 5, new_work_dir(spark, "test-vectors")).count() == 0
