"""Skew-safe positions and the append-only list store."""

from pyspark.sql import functions as F

from textsieve.operators.ordering import dense_index, int_blocks
from textsieve.sources.lists import ListStore, StatusLog, list_elements


def test_dense_index_across_many_blocks(spark):
    rows = [("hot", p * 3, f"v{p}") for p in range(500)] + [("cold", 10, "x"), ("cold", 2, "y")]
    df = spark.createDataFrame(rows, "list_key string, pos bigint, payload string")
    got = dense_index(df, ["list_key"], "pos", "idx", blocks=[int_blocks("pos", 7)]).collect()
    by = {(r.list_key, r.pos): r.idx for r in got}
    assert [by[("hot", p * 3)] for p in range(500)] == list(range(500))
    assert by[("cold", 2)] == 0 and by[("cold", 10)] == 1


def test_list_elements_have_gap_free_indexes(spark):
    df = spark.createDataFrame([("k", 5, "a"), ("k", 9, "b"), ("k", 100, "c")], "list_key string, pos bigint, payload string")
    assert [(r.idx, r.payload) for r in list_elements(df).orderBy("idx").collect()] == [(0, "a"), (1, "b"), (2, "c")]


def test_append_append_replace(spark, scratch):
    store = ListStore(spark, f"{scratch}/lists")

    def batch(n, tag):
        return spark.createDataFrame([("k", i, f"{tag}{i}") for i in range(n)], "list_key string, pos bigint, payload string")

    store.append(batch(3, "a"), "w1")
    assert store.read().count() == 3
    store.append(batch(2, "b"), "w2")
    assert store.append(batch(2, "b"), "w2") is False
    got = [r.payload for r in store.elements().orderBy("idx").collect()]
    assert got == ["a0", "a1", "a2", "b0", "b1"]
    store.replace(["k"], batch(1, "c"), "w3")
    assert [r.payload for r in store.elements().collect()] == ["c0"]
    store.replace(["k"], batch(0, "d"), "w4")
    assert store.read().count() == 0


def test_status_ids_grow_after_existing_entries(spark, scratch):
    base = spark.createDataFrame([("ops:status", "9999999999999-4", "push", "1", "{}")], "stream_key string, entry_id string, stage string, ok string, msg string")
    log = StatusLog(spark, f"{scratch}/status", base=base)
    ev = spark.createDataFrame([("ops:status", "read", "0", "{}", "k", p) for p in (3, 1, 2)], "stream_key string, stage string, ok string, msg string, list_key string, pos bigint")
    log.append(ev, "r1", order=["list_key", "pos"], blocks=[F.col("list_key"), int_blocks("pos")], now_ms=1000)
    ids = [r.entry_id for r in log.appended().collect()]
    assert sorted(ids) == ["9999999999999-5", "9999999999999-6", "9999999999999-7"]
    assert log.append(ev, "r1", order=["list_key", "pos"]) is False


def test_uncommitted_batch_is_ignored(spark, scratch):
    import os

    store = ListStore(spark, f"{scratch}/lists")
    rows = spark.createDataFrame([("k", 0, "a")], "list_key string, pos bigint, payload string")
    store.append(rows, "w1")
    # A folder left by a write that never committed: same layout, no _SUCCESS marker.
    partial = f"{scratch}/lists/batch=unfinished"
    spark.createDataFrame([(0, 1, "ghost", "w2", "k")], "gen bigint, pos bigint, payload string, write_id string, list_key string").write.partitionBy("list_key").parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert [r.payload for r in store.read().collect()] == ["a"]
    assert store.append(rows.withColumn("payload", F.lit("b")), "w2") is True
    assert sorted(r.payload for r in store.read().collect()) == ["a", "b"]


def test_later_log_writes_have_later_ids(spark, scratch):
    columns = "stream_key string, entry_id string, stage string, ok string, msg string"
    base = spark.createDataFrame([("a", "5000-7", "push", "1", "{}"), ("b", "4000-1", "push", "1", "{}")], columns)
    log = StatusLog(spark, f"{scratch}/status", base=base)
    for turn, stream in enumerate("abab"):
        event = spark.createDataFrame([(stream, "read", "0", str(turn), 0)], "stream_key string, stage string, ok string, msg string, n int")
        log.append(event, f"w{turn}", order=["n"], blocks=[F.lit(0)], now_ms=1000)
    for stream, old, turns in (("a", (5000, 7), ["0", "2"]), ("b", (4000, 1), ["1", "3"])):
        ids = [(tuple(map(int, r.entry_id.split("-"))), r.msg) for r in log.appended().where(F.col("stream_key") == stream).collect()]
        assert [msg for _, msg in sorted(ids)] == turns and min(ids)[0] > old and len({i for i, _ in ids}) == 2


def test_appending_reads_no_earlier_element(spark, scratch):
    import glob

    store = ListStore(spark, f"{scratch}/lists")
    rows = spark.createDataFrame([("k", 0, "a"), ("k", 1, "b")], "list_key string, pos bigint, payload string")
    store.append(rows, "w1")
    (part,) = glob.glob(f"{scratch}/lists/*/*/*.parquet")
    with open(part, "rb+") as f:
        whole = f.read()
        f.seek(0)
        f.write(b"unreadable for now" + whole[18:-8] + b"no table")
    assert store.append(rows, "w2") is True
    with open(part, "wb") as f:
        f.write(whole)
    assert [r.payload for r in store.elements().orderBy("idx").collect()] == ["a", "b", "a", "b"]
