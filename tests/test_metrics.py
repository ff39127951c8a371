"""Metrics against brute-force definitions."""

import random

import pytest

from textsieve.operators.metrics import binned_auc, confusion_metrics, exact_auc


def brute_auc(rows):
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    if not pos or not neg:
        return None
    num = sum((1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg)
    return num / (len(pos) * len(neg))


def test_published_example(spark):
    # label, score, prediction: ties at 0.7 make AUC 0.9167, weighted F1 0.781, accuracy 0.8
    df = spark.createDataFrame([(1, 0.9, 1), (1, 0.8, 1), (1, 0.7, 1), (0, 0.7, 1), (0, 0.1, 0)], "label int, score double, prediction int")
    conf = confusion_metrics(df, []).first()
    auc = exact_auc(df, []).first()
    assert conf.accuracy == pytest.approx(0.8)
    assert conf.f1 == pytest.approx(0.781, abs=5e-4)
    assert auc.auc == pytest.approx(0.9167, abs=5e-5)


def test_exact_and_binned_auc_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(300 if g == "a" else 40):
            rows.append((g, rng.randint(0, 1), float(rng.randint(0, 25))))
    rows.append(("d", 1, 0.5))
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r.g: r.auc for r in exact_auc(df, ["g"]).collect()}
    binned = {r.g: r.auc for r in binned_auc(df, ["g"]).collect()}
    for g in ("a", "b", "c"):
        exp = brute_auc([(l, s) for gg, l, s in rows if gg == g])
        assert got[g] == pytest.approx(exp)
        assert binned[g] == pytest.approx(exp)
    assert got["d"] is None
    assert "d" not in binned


def test_binned_auc_close_to_exact_with_many_scores(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), rng.random()) for _ in range(5000)]
    rows = [(l, s + 0.3 * l) for l, s in rows]
    df = spark.createDataFrame(rows, "label int, score double")
    exact = exact_auc(df, []).first().auc
    approx = binned_auc(df, []).first().auc
    assert exact == pytest.approx(brute_auc(rows))
    assert abs(approx - exact) < 0.01


def test_binned_auc_draws_at_most_the_bins(spark):
    rows = [("t", i % 2, i / 1999) for i in range(1999)]
    scores = spark.createDataFrame(rows, "tenant string, label int, score double")
    found = binned_auc(scores, ["tenant"]).first().auc
    assert abs(found - exact_auc(scores, ["tenant"]).first().auc) < 0.01
