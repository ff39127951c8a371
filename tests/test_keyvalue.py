"""The record-list data source against a file-backed stand-in client (no server is involved)."""

import os

from pyspark.sql import functions as F

from textsieve.sources.keyvalue import RecordListDataSource, StatusStreamDataSource
from tests.kvstub import make_client


def test_write_then_read_keeps_order_and_adds_once(spark, scratch):
    spark.dataSource.register(RecordListDataSource)
    path = os.path.join(scratch, "lists.json")
    opts = {"client": "tests.kvstub:make_client", "client_arg": path, "range_size": "3"}
    client = make_client(path)
    client.rpush("a:train", "old")
    rows = [("a:train", i, f"a{i}") for i in range(7)] + [("b:train", i, f"b{i}") for i in range(2)]
    df = spark.createDataFrame(rows, "list_key string, pos bigint, payload string")
    df.repartition(1).sortWithinPartitions("list_key", "pos").write.format("recordlist").options(**opts).mode("append").save()
    assert client.lrange("a:train", 0, -1) == ["old"] + [f"a{i}" for i in range(7)]
    assert client.lrange("b:train", 0, -1) == ["b0", "b1"]
    # No staging lists are left behind.
    assert not [k for k in __import__("json").load(open(path)) if ":staging:" in k]
    back = spark.read.format("recordlist").options(keys="a:train,b:train,missing:train", **opts).load()
    got = sorted((r.list_key, r.pos, r.payload) for r in back.collect())
    assert got == sorted([("a:train", 0, "old")] + [("a:train", i + 1, f"a{i}") for i in range(7)] + [("b:train", 0, "b0"), ("b:train", 1, "b1")])
    assert back.rdd.getNumPartitions() == 4
    assert back.where(F.col("list_key") == "a:train").count() == 8


def test_status_events_publish_in_order_and_read_back(spark, scratch):
    spark.dataSource.register(StatusStreamDataSource)
    path = os.path.join(scratch, "streams.json")
    opts = {"client": "tests.kvstub:make_client", "client_arg": path, "page_size": "2"}
    client = make_client(path)
    client.xadd("ops:status", {"stage": "push", "ok": "1", "msg": "{}"})
    ev = spark.createDataFrame(
        [("ops:status", "read", "0", '{"key":"k:infer","error":"bad"}', p) for p in range(5)],
        "stream_key string, stage string, ok string, msg string, pos bigint",
    )
    ev.repartition(1).sortWithinPartitions("pos").drop("pos").write.format("statusstream").options(**opts).mode("append").save()
    back = spark.read.format("statusstream").options(keys="ops:status", **opts).load().collect()
    assert [r.stage for r in back] == ["push"] + ["read"] * 5
    assert len({r.entry_id for r in back}) == 6
