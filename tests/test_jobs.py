"""Training and scoring jobs on small made-up lists: row gate, fallback, empty input, resume."""

import json
from datetime import datetime, timezone

import pytest

from textsieve.operators import model as M
from textsieve.plans import training
from textsieve.sources.lists import StatusLog

T = datetime(2026, 7, 1, 12, 0, 0, 250000, tzinfo=timezone.utc)


def _lists(spark, key, payloads):
    return spark.createDataFrame([(key, i, p) for i, p in enumerate(payloads)], "list_key string, pos bigint, payload string")


def _labelled(n, bad=()):
    # Made-up messages for the test.
    out = [json.dumps({"id": str(i), "text": ("win a prize now" if i % 2 else "lunch at noon") + f" {i}", "label": i % 2}) for i in range(n)]
    return out + list(bad)


def _events(log):
    return [(r.stream_key, r.stage, r.ok, json.loads(r.msg)) for r in log.appended().collect()]


def test_row_gate_nine_rows_fails(spark, scratch):
    log = StatusLog(spark, f"{scratch}/status")
    lists = _lists(spark, "t:train", _labelled(9, bad=["{bad", '{"id":"x","text":"y","label":"spam"}']))
    res = training.train_from_list(spark, lists, "t:train", f"{scratch}/model", log, "run1")
    assert not res.ok and res.rows_total == 9
    ev = _events(log)
    assert ("t:status", "train", "0", {"error": "not_enough_rows", "rows": 9}) in ev
    assert sum(1 for e in ev if e[1] == "read") == 1


def test_ten_rows_train_and_log(spark, scratch):
    log = StatusLog(spark, f"{scratch}/status")
    lists = _lists(spark, "t:train", _labelled(10))
    res = training.train_from_list(spark, lists, "t:train", f"{scratch}/model", log, "run1")
    assert res.ok and res.rows_total == 10
    assert res.rows_train + res.rows_test == 10 + (1 if res.used_fallback else 0)
    train_events = [e for e in _events(log) if e[1] == "train"]
    assert len(train_events) == 1 and train_events[0][2] == "1"
    assert set(train_events[0][3]) == {"rows_total", "rows_train", "rows_test", "metrics", "model_dir", "train_time_sec"}


def test_empty_test_split_falls_back(spark, scratch):
    lists = _lists(spark, "t:train", _labelled(12))
    from textsieve.operators.records import labelled_records

    rec = labelled_records(lists).select("pos", "id", "text", "label")
    res = training.fit_and_evaluate(rec, training.M.LIST_PRESET, f"{scratch}/m", ["id", "text", "label"], test_size=0.0, order=["pos"])
    assert res.used_fallback and res.rows_test == 1 and res.rows_train == 12


def _model(spark, scratch):
    log = StatusLog(spark, f"{scratch}/train-status")
    res = training.train_from_list(spark, _lists(spark, "t:train", _labelled(30)), "t:train", f"{scratch}/model", log, "train")
    return res.model_dir


def test_train_from_dataset_csv_without_id_and_without_label(spark, scratch):
    # Made-up messages for the test, written as a CSV folder.
    rows = [(("win cash now " if i % 3 == 0 else "see you soon ") + str(i), float(i % 3 == 0)) for i in range(40)]
    rows += [(None, 1.0), ("neither", 2.0), ("unknown", None)]
    spark.createDataFrame(rows, "body string, spam double").coalesce(1).write.option("header", True).csv(f"{scratch}/ds")
    res = training.train_from_dataset(spark, f"{scratch}/ds", "CSV", f"{scratch}/m", text_col="body", label_col="spam", id_col="id")
    assert res.ok and res.rows_total == 40 and res.rows_train + res.rows_test == 40
    unused = spark.read.parquet(f"{scratch}/m/quarantine").select("text", "reason").collect()
    assert sorted(map(tuple, unused), key=str) == [("neither", "bad_label"), ("unknown", "bad_label"), (None, "null_text")]
    report = spark.read.parquet(f"{scratch}/m/report").first()
    assert (report.rows_total, report.model_dir) == (40, f"{scratch}/m/model") and report.train_time_sec > 0
    with pytest.raises(ValueError, match="unlabelled"):
        training.train_from_dataset(spark, f"{scratch}/ds", "csv", f"{scratch}/m2", text_col="body", label_col="label")
    with pytest.raises(ValueError):
        training.train_from_dataset(spark, f"{scratch}/ds", "json", f"{scratch}/m3", text_col="body", label_col="spam")
