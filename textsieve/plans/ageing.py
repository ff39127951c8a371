"""How fast a text model ages: models of growing training periods, tested on every later month."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators import model as M
from textsieve.operators.metrics import confusion_metrics, exact_auc

RESULT = "trained_to date, tested_on date, rows_train bigint, rows_test bigint, auc double, f1 double, accuracy double"
REPORT = "trained_to date, rows_train bigint, metrics array<struct<tested_on: date, rows_test: bigint, auc: double, f1: double, accuracy: double>>, model_dir string, train_time_sec double"


def month_of(time_column: F.Column) -> F.Column:
    """First day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(time_column.cast("timestamp")) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def model_ageing(records: DataFrame, out_dir: str, preset: M.Preset = M.FILES_PRESET) -> DataFrame:
    """Fit a model on all ``records`` (text, label 0 or 1, month) up to each month but the last, and test it on the later ones.

    ``out_dir``, a new folder, gets the records by month, so that a fit reads its period alone,
    every model in its own folder, and one report per model. One row per model and later
    month: trained_to, tested_on, rows_train, rows_test, auc (null where the month lacks
    a class), f1 and accuracy; all three are null where the training rows lack one.
    """
    spark = records.sparkSession
    records.select("text", "label", "month").write.partitionBy("month").parquet(f"{out_dir}/records")
    stored = spark.read.schema("text string, label int, month date").parquet(f"{out_dir}/records")
    # One row per month.
    months = sorted(tuple(r) for r in stored.groupBy("month").agg(F.count("*"), F.sum("label")).collect())
    rows = []
    for place, (month, _, _) in enumerate(months[:-1]):
        started = time.time()
        n, ones = (sum(m[i] for m in months[: place + 1]) for i in (1, 2))
        model_dir = f"{out_dir}/models/{month:%Y-%m}"
        model = M.fit(stored.where(F.col("month") <= month), preset)
        M.save(model, model_dir)
        took = time.time() - started
        metrics = {}
        if 0 < ones < n:
            scored = M.score(model, stored.where(F.col("month") > month)).select("month", "label", "pred", "margin").persist()
            auc = {r.month: r.auc for r in exact_auc(scored, ["month"], "label", "margin").collect()}
            metrics = {r.month: (auc[r.month], r.f1, r.accuracy) for r in confusion_metrics(scored, ["month"], "label", "pred").collect()}
            scored.unpersist()
        tested = [(later, size, *metrics.get(later, (None, None, None))) for later, size, _ in months[place + 1 :]]
        report = spark.createDataFrame([(month, n, tested, model_dir, took)], REPORT)
        report.write.parquet(f"{out_dir}/reports/{month:%Y-%m}")
        rows += [(month, later, n, *rest) for later, *rest in tested]
    return spark.createDataFrame(rows, RESULT)
