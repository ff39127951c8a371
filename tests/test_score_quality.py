"""Metric intervals and calibrated probabilities against plain resampling and MLlib."""

import random

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from textsieve import catalog
from textsieve.plans import calibration, score_shift, suspects
from textsieve.session import new_work_dir

SCHEMA = "tenant string, label int, score double, prediction int"


def evaluation(tenant, n, draw, digits=17):
    rows = []
    for _ in range(n):
        label = int(draw.random() < 0.3)
        score = round(min(1.0, max(0.0, draw.gauss(0.45 + 0.2 * label, 0.2))), digits)
        rows.append((tenant, label, score, int(score > 0.5)))
    return rows


def test_calibration_equals_mllib(spark):
    draw = random.Random(3)
    rows = evaluation("a", 1500, draw, 2) + evaluation("b", 200, draw)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    asked = [(f"{t}:predictions", i, f"{i}", k / 97) for t in ("a", "b", "none") for i, k in enumerate(range(98))] + [("a:other", 0, "x", 0.5)]
    preds = spark.createDataFrame(asked, "list_key string, pos bigint, id string, prob double")
    found = {(r.list_key, r.pos): r.calibrated for r in calibration.calibrated_probabilities(preds, frame).collect()}
    assert len(found) == len(asked) and {v for (k, _), v in found.items() if k in ("none:predictions", "a:other")} == {None}
    for tenant in ("a", "b"):
        own = frame.where(F.col("tenant") == tenant)
        model = IsotonicRegression(featuresCol="score").fit(own.select("score", F.col("label").cast("double")))
        at, value = model.boundaries.toArray(), model.predictions.toArray()
        got = [found[f"{tenant}:predictions", i] for i in range(98)]
        assert got == pytest.approx(list(np.interp([k / 97 for k in range(98)], at, value)), abs=1e-9) and got == sorted(got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_tables(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    preds, rows = catalog._evaluated(spark, folder)
    found = catalog.calibrated_probability(spark, folder)
    assert found.count() == preds.count()
    stored = {r.tenant: r for r in catalog.evaluate_stored_predictions(spark, folder).collect()}
    quality = catalog.metric_intervals(spark, folder).collect()
    assert len(quality) == 3 * len(stored)
    for r in quality:
        want = stored[r.tenant][r.metric]
        assert r.n == stored[r.tenant].n and (r.value is None if want is None else round(r.value, 4) == pytest.approx(want, abs=1e-4))


def test_shift_from_daily_summaries(spark):
    draw = random.Random(5)
    rows = []
    for month, centre, sure in ((3, 0.3, 0.1), (4, 0.3, 0.4), (6, 0.7, 0.4)):
        for i in range(6000):
            prob = 1.0 if draw.random() < sure else min(0.999, max(0.0, draw.gauss(centre, 0.1)))
            rows.append(("a:predictions", i, "x", 1, prob, f"2026-0{month}-{i % 28 + 1:02}T12:00:00Z"))
    rows += [("b:predictions", 0, "x", 1, 0.5, "2026-03-01 00:00:00"), ("b:predictions", 1, "x", 1, 0.9, "2026-03-41 00:00:00")]
    preds = spark.createDataFrame(rows, "list_key string, pos bigint, id string, pred int, prob double, ts string").repartition(5)
    summaries = score_shift.daily_summaries(preds)
    assert summaries.count() == 3 * 28 + 1
    found = {(r.list_key[0], r.month.month): r for r in score_shift.monthly_shift(summaries).collect()}
    assert found["b", 3][2:] == (1, 0.5, 0.5, 0.5, None) and found["a", 3]["shift"] is None
    probs = {m: np.sort([r[4] for r in rows if r[5][6] == str(m) and r[0][0] == "a"]) for m in (3, 4, 6)}
    for month, own in probs.items():
        assert found["a", month].scored == 6000
        for share, name in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            value = found["a", month][name]
            assert (own < value).mean() <= share + 0.01 and (own <= value).mean() >= share - 0.01
    for before, month in ((3, 4), (4, 6)):
        at = np.concatenate([probs[before], probs[month]])
        shares = [np.searchsorted(probs[m], at, "right") / 6000 for m in (before, month)]
        assert found["a", month]["shift"] == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=0.02)


def test_labels_turned_on_purpose_are_found(spark):
    draw = random.Random(6)
    spam, good = "win cash prize now free offer click".split(), "lunch meeting report tomorrow thanks see draft".split()
    rows = []
    for i in range(400):
        label, turned = i % 2, i % 20 < 2
        text = " ".join(draw.choice(spam if label else good) for _ in range(12))
        rows.append((i, text, label ^ turned, turned))
    rows += [(900, rows[0][1].replace(" ", "  "), 0, False)]
    records = spark.createDataFrame(rows, "msg_id bigint, text string, label int, turned boolean")
    found = suspects.suspect_labels(records, new_work_dir(spark, "test-suspects")).collect()
    by_id = {r.msg_id: r for r in found}
    assert len(found) == 401 and by_id[0].prob == by_id[900].prob and by_id[0].fold == by_id[900].fold
    caught = [r.turned for r in found if r.suspect]
    assert sum(caught) >= 32 and sum(r.suspect for r in found if not r.turned) <= 20
    one = suspects.suspect_labels(records.where("label = 1"), new_work_dir(spark, "test-suspects")).collect()
    assert {(r.prob, r.suspect) for r in one} == {(None, False)}
