"""Streaming jobs: restarting from the checkpoint neither loses nor repeats elements."""

import json

from textsieve.streaming import jobs


def _write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, jobs.LIST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_quarantine_stream_resumes_exactly_once(spark, scratch):
    src = f"{scratch}/src"
    out = f"{scratch}/out"
    # Made-up list elements for the test.
    first = [("t:train", i, json.dumps({"id": str(i), "text": "hi", "label": i % 2})) for i in range(5)] + [("t:train", 5, "{bad")]
    _write_part(spark, src, "part1", first)
    stream = spark.readStream.schema(jobs.LIST_SCHEMA).parquet(f"{src}/*")
    got1 = jobs.quarantine_stream(spark, stream, out)
    assert got1.count() == 6
    second = [("t:train", 6, json.dumps({"id": "6", "text": "x", "label": "spam"})), ("t:train", 7, json.dumps({"id": "7", "text": "y", "label": 1}))]
    _write_part(spark, src, "part2", second)
    stream = spark.readStream.schema(jobs.LIST_SCHEMA).parquet(f"{src}/*")
    got2 = jobs.quarantine_stream(spark, stream, out)
    rows = got2.collect()
    assert sorted(r.pos for r in rows) == list(range(8))
    by = {r.pos: r for r in rows}
    assert by[5].reason == "unparsable" and by[6].reason == "bad_label" and by[7].status == "accepted"


def test_hourly_counts_equal_batch_counts(spark, scratch):
    src = f"{scratch}/src"
    rows = [("s", f"{1772323200000 + i * 600000}-0", "push", "1", "{}") for i in range(10)]
    late = [("s", "1772323200001-0", "push", "1", "{}")]
    spark.createDataFrame(rows, jobs.STATUS_SCHEMA).write.parquet(f"{src}/a")
    spark.createDataFrame(late, jobs.STATUS_SCHEMA).write.parquet(f"{src}/b")
    stream = spark.readStream.schema(jobs.STATUS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    got = {(r.window_start.hour, r.events) for r in jobs.status_event_counts(spark, stream, f"{scratch}/out").collect()}
    assert got == {(0, 7), (1, 4)}


def test_late_events_join_sessions_after_a_restart(spark, scratch):
    day = 86_400_000

    def arrive(part, *events):
        rows = [(stream, f"{ms}-0", stage, ok, msg) for stream, ms, stage, ok, msg in events]
        spark.createDataFrame(rows, jobs.STATUS_SCHEMA).write.parquet(f"{scratch}/src/{part}")
        stream = spark.readStream.schema(jobs.STATUS_SCHEMA).parquet(f"{scratch}/src/*")
        found = jobs.run_sessions(stream, f"{scratch}/out").collect()
        return sorted((r.tenant, r.events, r.failures, r.loaded, r.trained, r.scored) for r in found)

    push = '{"key": "t:train", "rows": 5}'
    first = arrive("a", ("ops:status", 0, "push", "1", push), ("t:status", day, "train", "1", "{}"), ("ops:status", 9, "push", "1", '{"key": "t:x", "rows": 1}'))
    assert first == [("t", 1, 0, 0, 1, 0), ("t", 1, 0, 5, 0, 0)]
    assert arrive("b", ("t:status", day // 2, "predict", "0", '{"rows": 3}'), ("t:status", 2 * day - 1, "predict", "1", '{"rows": 4}')) == [("t", 4, 1, 5, 1, 4)]


def test_tables_stream_alike_as_a_file_and_as_a_folder(spark, data_dir, scratch):
    file = f"{data_dir}/sf0.001/train_list.parquet"
    spark.read.parquet(file).repartition(3).write.parquet(f"{scratch}/train_list.parquet")
    counts = []
    for i, path in enumerate((file, f"{scratch}/train_list.parquet")):
        found = jobs.quarantine_stream(spark, jobs.table_stream(spark, path, jobs.LIST_SCHEMA), f"{scratch}/out{i}")
        counts.append(sorted((r.status, r["count"]) for r in found.groupBy("status").count().collect()))
    assert counts[0] == counts[1] and sum(n for _, n in counts[0]) == spark.read.parquet(file).count()
