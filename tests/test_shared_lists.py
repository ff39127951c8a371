"""Mended training lists, flag thresholds and the model that all tenants share."""

import json

from pyspark.sql import functions as F

from textsieve import catalog
from textsieve.plans import mending, thresholds, training
from textsieve.sources.lists import LIST_COLUMNS, ListStore

LISTS = "list_key string, pos bigint, payload string"


def test_mending_a_mended_list_changes_nothing(spark, scratch):
    # Made-up records: a number and a string that are the same id, one with a leading zero, and a bad last element.
    records = [
        {"id": 1, "text": "old", "label": 0}, {"id": "1", "text": " new\t", "label": "1.0"}, {"id": "01", "text": "other", "label": 0},
        {"id": "1", "text": "unusable", "label": True},
    ]
    rows = [("a:train", 5 * i, json.dumps(r)) for i, r in enumerate(records)] + [("b:train", 0, "{bad")]
    lists = spark.createDataFrame(rows, LISTS)
    store = ListStore(spark, f"{scratch}/lists", base=lists)
    once = mending.mend_lists(lists, store, f"{scratch}/1", "first").collect()
    assert sorted(map(tuple, once)) == [("a:train", 0, 5, "1", " new\t", 1), ("a:train", 1, 10, "01", "other", 0)]
    assert sorted((r.list_key, r.reason) for r in spark.read.parquet(f"{scratch}/1/quarantine").collect()) == [("a:train", "bad_label"), ("b:train", "unparsable")]
    mended = store.read().select(*LIST_COLUMNS)
    assert mended.count() == 2
    again = mending.mend_lists(mended, ListStore(spark, f"{scratch}/more"), f"{scratch}/2", "second").drop("old_pos").collect()
    assert sorted(again) == sorted((r.list_key, r.pos, r.id, r.text, r.label) for r in once)


def test_thresholds_of_small_tenants(spark):
    rows = [("even", 0, s / 200) for s in range(200)] + [("even", 1, 0.9899), ("even", 1, 0.995)]
    rows += [("spam only", 1, 0.7), ("clear", 0, 0.0), ("clear", 0, 0.0), ("clear", 1, 0.4)]
    found = {r[0]: tuple(r)[1:] for r in thresholds.flag_thresholds(spark.createDataFrame(rows, "tenant string, label int, score double")).collect()}
    # Two of 200 good rows may be lost, those at 0.99 and 0.995.
    assert found["even"] == (200, 2, 0.985, 2, 2, 99, 2)
    assert found["spam only"] == (0, 1, None, None, None, 0, 1) and found["clear"] == (2, 1, 0.0, 0, 1, 0, 0)


def test_shared_model_scores_all_tenants(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    scored = catalog.score_with_shared_model(spark, tables)
    assert scored.columns == ["list_key", "pos", "id", "pred", "prob", "ts"]
    wanted = catalog.unlabelled_records_job(spark, tables)
    both = scored.join(wanted.select("list_key", "pos", "text"), ["list_key", "pos"])
    assert scored.count() == wanted.count() == both.count()
    assert both.groupBy("text").agg(F.countDistinct("prob").alias("n")).where("n > 1").count() == 0
