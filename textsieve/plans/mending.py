"""Training lists rebuilt with one record per id, so that models don't learn from repeats and outdated labels."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators.columns import encode_json
from textsieve.operators.ordering import dense_index
from textsieve.operators.records import TRAIN_RECORD_CHECKS_SQL, decode_payloads, with_reason
from textsieve.sources.lists import ListStore


def latest_records(records: DataFrame) -> DataFrame:
    """The last pushed record of each (list, id), with its place among those that stay: list_key, pos, old_pos, id, text, label.

    An id that fills a large share of a list is combined where it is read.
    """
    last = records.groupBy("list_key", "id").agg(F.max(F.struct("pos", "text", "label")).alias("last"))
    stay = last.select("list_key", F.col("last.pos").alias("old_pos"), "id", "last.text", "last.label")
    return dense_index(stay, ["list_key"], "old_pos", "pos").select("list_key", "pos", "old_pos", "id", "text", "label")


def mend_lists(lists: DataFrame, store: ListStore, work_dir: str, run_id: str) -> DataFrame:
    """Replace every list of ``lists`` in ``store`` with its latest records, and return these.

    ``work_dir`` gets the ``quarantine`` table (run_at, list_key, pos, reason, payload) of elements
    that can't be used, and the ``records`` that stay. A list without a usable element becomes empty.
    """
    spark = lists.sparkSession
    started = F.timestamp_millis(F.lit(int(time.time() * 1000)))
    with_reason(decode_payloads(lists), labelled=True).select(
        "list_key", "pos", "payload", "reason", "id", "text", F.col("label").cast("int").alias("label")
    ).write.parquet(f"{work_dir}/checked")
    checked = spark.read.parquet(f"{work_dir}/checked")
    bad = checked.where("reason is not null").select(started.alias("run_at"), "list_key", "pos", "reason", "payload")
    bad.write.parquet(f"{work_dir}/quarantine")
    latest_records(checked.where("reason is null")).write.parquet(f"{work_dir}/records")
    mended = spark.read.parquet(f"{work_dir}/records")
    payloads = mended.select("list_key", "pos", encode_json(mended, ["id", "text", "label"]).alias("payload"))
    store.replace(checked.select("list_key").distinct(), payloads, f"{run_id}:mend")
    return mended


# Reference SQL (DuckDB, tables as views under their names).
MENDED_LISTS_SQL = TRAIN_RECORD_CHECKS_SQL + """
, stay AS (SELECT list_key, pos AS old_pos, id, text, label FROM records WHERE reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY list_key, id ORDER BY pos DESC, text DESC, label DESC) = 1)
SELECT list_key, row_number() OVER (PARTITION BY list_key ORDER BY old_pos) - 1 AS pos, old_pos, id, text, label FROM stay
"""
