"""Training a model per tenant, with many small tenants at once."""

import json

import pytest
from pyspark.sql import functions as F

from textsieve.operators import model as M
from textsieve.operators.records import decode_payloads
from textsieve.plans import training
from textsieve.sources.lists import StatusLog


def _tenants(spark, names, n=40):
    # Made-up messages for the test, with some words that both classes use.
    rows = []
    for k, name in enumerate(names):
        for i in range(n):
            text = ("win a prize now" if i % 2 else "lunch at noon") + f" {i % (5 + k)} {'now' if i % 7 == 0 else 'noon'}"
            rows.append((f"{name}:train", i, json.dumps({"id": str(i), "text": text, "label": int(i % 2 or i % 11 == 0)})))
    return spark.createDataFrame(rows, "list_key string, pos bigint, payload string")


def _train(spark, lists, folder, **options):
    log = StatusLog(spark, f"{folder}/status")
    return training.train_per_tenant(spark, lists, f"{folder}/models", log, "run", f"{folder}/weights", **options)


def test_many_small_tenants_take_no_more_jobs_than_a_few(spark, scratch):
    lists = _tenants(spark, [f"t{i}" for i in range(25)])
    spark.sparkContext.setJobGroup("many-tenants", "")
    try:
        results = _train(spark, lists, scratch)
    finally:
        spark.sparkContext._jsc.sc().clearJobGroup()
    assert len(results) == 25 and all(r.ok for r in results.values())
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-tenants")) < 100


def test_tenants_fitted_at_once_get_the_models_of_single_fits(spark, scratch):
    lists = _tenants(spark, ["a", "b"])
    whole, single = _train(spark, lists, f"{scratch}/whole"), _train(spark, lists, f"{scratch}/single", whole_size=0)
    for key, one in single.items():
        many = whole[key]
        assert (many.rows_total, many.rows_train, many.rows_test) == (one.rows_total, one.rows_train, one.rows_test)
        assert (many.auc, many.f1, many.accuracy) == pytest.approx((one.auc, one.f1, one.accuracy))
        # A model fitted at once can be loaded like any other.
        texts = spark.createDataFrame([("win noon 3",), ("lunch now",), ("unseen",)], "text string")
        found, wanted = ([r.margin for r in M.score(M.load(r.model_dir), texts).collect()] for r in (many, one))
        assert found == pytest.approx(wanted, rel=1e-4)


def test_weights_of_tenants_fitted_at_once(spark, scratch):
    lists = _tenants(spark, ["a", "b", "c"])
    _train(spark, lists, scratch)
    rows = spark.read.schema(M.WEIGHTS_SCHEMA).parquet(f"{scratch}/weights/*").where(F.col("tenant") != "c").collect()
    assert len(rows) == 2
    for row in rows:
        _, w, intercept, _ = M.weight_row(row.tenant, M.load(row.model_dir), row.model_dir)
        assert row.w == pytest.approx(w) and row.intercept == pytest.approx(intercept)


def test_a_small_table_is_decoded_by_all_cores(spark, scratch, monkeypatch):
    seen = []

    def decode(lists):
        seen.append(lists.rdd.getNumPartitions())
        return decode_payloads(lists)

    monkeypatch.setattr(training, "decode_payloads", decode)
    assert _train(spark, _tenants(spark, ["a"]).coalesce(1), scratch)["a:train"].ok
    assert seen == [spark.sparkContext.defaultParallelism]
