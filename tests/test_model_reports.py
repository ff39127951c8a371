"""Lineage, word contributions, tuning and ageing of text models."""

import json
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from textsieve import catalog
from textsieve.operators import model as M
from textsieve.operators.metrics import exact_auc
from textsieve.plans import ageing, explanations, tuning
from textsieve.session import new_work_dir


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    rows = [(f"{i}", f"win cash now {i % 7}" if i % 3 else f"see you at lunch {i % 5}", int(bool(i % 3))) for i in range(60)]
    model = M.fit(spark.createDataFrame(rows, "id string, text string, label int"), M.LIST_PRESET)
    weights = spark.createDataFrame([M.weight_row("a", model, "/m")], M.WEIGHTS_SCHEMA)
    return model, weights


def test_contributions_add_up_to_the_margin(spark, small_model):
    model, weights = small_model
    texts = ["win  WIN lunch", " see\tyou ", "", " ", "unknown words " * 500 + "cash"]
    rows = [("a", "a:infer", i, f"id{i}", t) for i, t in enumerate(texts)] + [("b", "b:infer", 0, "x", "no model")]
    records = spark.createDataFrame(rows, "tenant string, list_key string, pos bigint, id string, text string")
    found = explanations.explain_predictions(records, weights).collect()
    scored = {r.pos: r for r in M.score(model, records.where("tenant = 'a'")).collect()}
    words = {pos: {r.token: r for r in found if r.pos == pos} for pos in scored}
    assert {r.list_key for r in found} == {"a:infer"} and len(found) == sum(map(len, words.values()))
    assert {w: r.times for w, r in words[0].items()} == {"win": 2, "lunch": 1} and set(words[1]) == {"", "see", "you"}
    assert set(words[2]) == {""} and not words[3] and words[4]["words"].times == 500
    assert words[0]["win"].contribution > 0 > words[0]["lunch"].contribution
    for pos, by_word in words.items():
        for r in by_word.values():
            assert r.prob == pytest.approx(scored[pos].prob, abs=1e-12)
            assert r.intercept + sum(x.contribution for x in by_word.values()) == pytest.approx(scored[pos].margin, rel=1e-9)


def test_explained_lists(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    weights = catalog.tenant_weights(spark, folder)
    found = catalog.explain_predictions(spark, folder, weights)
    assert found.select("list_key", "pos", "token").distinct().count() == found.count() > 0
    laws = found.groupBy("list_key", "pos").agg((F.sum("contribution") + F.first("intercept")).alias("z"), F.first("prob").alias("prob"))
    assert all(math.isclose(r.prob, 1 / (1 + math.exp(-r.z)), abs_tol=1e-9) for r in laws.where("abs(z) < 500").collect())


def test_tuning_on_the_export(spark, data_dir):
    records = catalog._corpus_records(spark, f"{data_dir}/sf0.001")
    wd = new_work_dir(spark, "test-tune")
    found = tuning.tune_text_model(records, f"{wd}/model", wd, penalties=(0.0, 0.1)).collect()
    assert len(found) == 4 and {r.rows for r in found} == {records.count()}
    best, = [r for r in found if r.best]
    assert (best.auc, -best.buckets, best.penalty) == max((r.auc, -r.buckets, r.penalty) for r in found)
    stored = M.load(f"{wd}/model")
    assert M.idf_model(stored).idf.size == best.buckets and M.logistic_stage(stored).getRegParam() == best.penalty
    # One setting again, fold by fold with the whole model.
    fold = tuning.fold_of(["id", "text", "label"], 3, 42)
    aucs = []
    for k in range(3):
        model = M.fit(records.where(fold != k), M.Preset("t", 1 << 14, 100, 0))
        aucs.append(exact_auc(M.score(model, records.where(fold == k)), [], "label", "margin").first()["auc"])
    plain, = [r for r in found if (r.buckets, r.penalty) == (1 << 14, 0.0)]
    assert plain.auc == pytest.approx(sum(aucs) / 3, abs=0.01)


def test_folds_do_not_change_with_partitioning(spark):
    rows = spark.range(3000).selectExpr("cast(id as string) id", "concat('t', id) text", "cast(id % 2 as int) label")
    fold = tuning.fold_of(["id", "text", "label"], 3, 42).alias("fold")
    one, many = ({r.id: r.fold for r in rows.repartition(n).select("id", fold).collect()} for n in (1, 7))
    assert one == many and all(900 < list(one.values()).count(k) < 1100 for k in range(3))


def test_tuning_without_both_classes(spark):
    rows = spark.createDataFrame([("1", "a", 1), ("2", "b", 1)], "id string, text string, label int")
    wd = new_work_dir(spark, "test-tune")
    found = tuning.tune_text_model(rows, f"{wd}/model", wd).collect()
    assert [(r.buckets, r.penalty) for r in found if r.best] == [(1 << 14, 0.1)]
    assert {(r.auc, r.f1, r.accuracy) for r in found} == {(None, None, None)}


def test_ageing_equals_a_fit_on_each_period(spark):
    months = [date(2026, m, 1) for m in (1, 2, 3, 5)]
    rows = []
    for k, month in enumerate(months):
        labels = [0] * 12 if k == 3 else [i % 2 for i in range(12)]
        rows += [(f"{'win cash' if y else 'see lunch'} {i} {i * k % 5}", y, month) for i, y in enumerate(labels)]
    records = spark.createDataFrame(rows, "text string, label int, month date")
    wd = new_work_dir(spark, "test-ageing")
    found = {(r.trained_to, r.tested_on): r for r in ageing.model_ageing(records, wd).collect()}
    assert set(found) == {(a, b) for i, a in enumerate(months) for b in months[i + 1 :]}
    assert found[months[1], months[2]].rows_train == 24 and found[months[0], months[3]].auc is None
    model = M.fit(records.where("month <= '2026-02-01'"), M.FILES_PRESET)
    scored = M.score(model, records.where("month = '2026-03-01'"))
    assert found[months[1], months[2]].auc == exact_auc(scored, [], "label", "margin").first()["auc"]
    reports = spark.read.parquet(f"{wd}/reports/*").collect()
    assert sorted(len(r.metrics) for r in reports) == [1, 2, 3] and all(M.load(r.model_dir) for r in reports)


def test_ageing_of_the_export(spark, data_dir):
    found = catalog.model_ageing(spark, f"{data_dir}/sf0.001").collect()
    assert found and all(r.trained_to < r.tested_on for r in found)
