"""How work is spread: parts of tenants, micro-batches and partitions of fits."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsieve.operators import model as M
from textsieve.operators import spreadfit
from textsieve.plans import explanations, suspects
from textsieve.session import new_work_dir
from textsieve.streaming import jobs


def _records(spark, sizes):
    rows = [(t, f"{t}:infer", i, str(i), f"see you {i}") for t, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "tenant string, list_key string, pos bigint, id string, text string")


def _weights(spark, tenants):
    return spark.createDataFrame([(t, [0.5] * 16, 0.1, "/m") for t in tenants], M.WEIGHTS_SCHEMA)


def test_words_of_a_record_are_counted_where_they_are(spark):
    found = explanations.explain_predictions(_records(spark, {"a": 5}), _weights(spark, ["a"]), 16)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # One shuffle of records, then one of each side of the join with the weights.
    assert plan.count("Exchange hashpartitioning") <= 3


def test_many_small_files_make_one_batch(spark, scratch):
    spark.range(12).select(F.lit("a:infer").alias("list_key"), F.col("id").alias("pos"), F.lit("{}").alias("payload")).repartition(12).write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{scratch}/list")
    seen = []
    stream = jobs.table_stream(spark, f"{scratch}/list", jobs.LIST_SCHEMA)
    jobs._run(stream.writeStream.foreachBatch(lambda batch, i: seen.append(batch.count())).option("checkpointLocation", f"{scratch}/checkpoint"))
    assert seen == [12]


def test_many_uploads_make_one_batch(spark, scratch):
    from textsieve.sources.lists import ListStore, StatusLog
    from textsieve.sources.uploads import write_upload_files

    # Made-up uploads for the test.
    rows = [(f"uploads/t/infer-2026-01-01-{i}.csv", n, line) for i in range(70) for n, line in ((1, "id,text"), (2, f"{i},hello"))]
    write_upload_files(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), f"{scratch}/landing")
    store, log = ListStore(spark, f"{scratch}/lists"), StatusLog(spark, f"{scratch}/log")
    found = jobs.ingest_upload_stream(spark, f"{scratch}/landing", store, log, f"{scratch}/out")
    assert found.count() == found.select("file_name").distinct().count() == 70
    assert spark.read.parquet(f"{scratch}/out/accepted").select("batch").distinct().count() == 1


def test_fits_send_one_array_per_running_task(spark):
    # Made-up messages for the test, in far more partitions than run at once.
    rows = [("win a prize" if i % 2 else "lunch at noon", i % 2) for i in range(60)]
    spread = spark.createDataFrame(rows, "text string, label int").repartition(30)
    spark.sparkContext.setJobGroup("one-fit", "")
    try:
        M.fit(spread, M.Preset("small", 64, 3, 0.2))
    finally:
        spark.sparkContext._jsc.sc().clearJobGroup()
    tracker = spark.sparkContext.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup("one-fit")))
    assert max(tracker.getStageInfo(s).numTasks for s in last.stageIds) <= spark.sparkContext.defaultParallelism


def _messages(spark, n):
    """Made-up messages for the test; every fifth label is wrong, so that fits have an end."""
    draw = random.Random(3)
    rows = [(" ".join(draw.choice("abcdefgh" if i % 2 else "efghijkl") for _ in range(6)), i % 2 ^ (i % 5 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "text string, label int").repartition(6)


def test_large_fits_agree_with_mllib(spark, monkeypatch):
    monkeypatch.setattr(spreadfit, "PART_ROWS", 50)
    records, preset = _messages(spark, 300), M.Preset("small", 256, 30, 0.2)
    one, other = (M.logistic_stage(fit(records, preset)) for fit in (M.fit, M.fit_large))
    assert other.intercept == pytest.approx(one.intercept, abs=1e-5)
    assert other.coefficients.toArray() == pytest.approx(one.coefficients.toArray(), abs=1e-5)


def test_searching_labels_sends_no_gradient_to_the_driver(spark, monkeypatch):
    sizes, minimise = [], spreadfit.minimise

    def watched(objective, x, max_iter):
        def seen(at):
            value, gradient = objective(at)
            sizes.append(np.count_nonzero(gradient))
            return value, gradient

        return minimise(seen, x, max_iter)

    monkeypatch.setattr(spreadfit, "minimise", watched)
    found = suspects.suspect_labels(_messages(spark, 200), new_work_dir(spark, "test-suspects"), M.Preset("small", 256, 2, 0.2))
    assert found.where("prob is not null").count() == 200
    # Twelve words have a bucket each; two steps have a few numbers.
    assert len(sizes) >= 10 and max(sizes) <= 8
