"""Reports over record lists: counts, run gates, class balance, duplicates, conflicts, backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators.records import (
    INFER_RECORD_CHECKS_SQL,
    TRAIN_RECORD_CHECKS_SQL,
    decode_payloads,
    labelled_records,
    with_reason,
)

TRAIN_MIN_ROWS = 10


def row_counts(train_lists: DataFrame, infer_lists: DataFrame) -> DataFrame:
    """Per list: elements, strict JSON objects, usable records and the quarantined rest."""

    def counts(lists: DataFrame, labelled: bool) -> DataFrame:
        r = with_reason(decode_payloads(lists), labelled=labelled)
        return r.groupBy("list_key").agg(
            F.count(F.lit(1)).alias("elements"),
            F.sum(F.when(F.col("kind") == "object", 1).otherwise(0)).cast("bigint").alias("objects"),
            F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("usable"),
        )

    both = counts(train_lists, True).unionByName(counts(infer_lists, False))
    return both.withColumn("quarantined", F.col("elements") - F.col("usable"))


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Per list, reason and UTC day of ``run_at``: distinct elements set aside, and those never set aside before for it.

    ``quarantined`` has one row (run_at, list_key, pos, reason) per run and element.
    Runs read whole lists, so an element returns in every later run; it is new once.
    """
    day = F.to_date(F.to_utc_timestamp("run_at", F.current_timezone())).alias("day")
    element = ["list_key", "reason", "pos"]
    seen = quarantined.select(*element, day).distinct()
    firsts = seen.groupBy(*element).agg(F.min("day").alias("day"))
    daily = seen.select("list_key", "reason", "day", F.lit(0).alias("new")).unionAll(
        firsts.select("list_key", "reason", "day", F.lit(1).alias("new"))
    )
    return daily.groupBy("list_key", "reason", "day").agg(
        F.count_if(F.col("new") == 0).alias("elements"), F.count_if(F.col("new") == 1).alias("new_elements")
    )


def input_gate(train_lists: DataFrame, infer_lists: DataFrame, min_rows: int = TRAIN_MIN_ROWS) -> DataFrame:
    """Whether a training or scoring run may start per list, and the failure it would log.

    Training needs ``min_rows`` labelled records; scoring needs one element
    that parses as strict JSON of any kind.
    """
    t = with_reason(decode_payloads(train_lists), labelled=True).groupBy("list_key").agg(
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("rows")
    ).select(
        "list_key", F.lit("train").alias("stage"), "rows",
        (F.col("rows") >= min_rows).alias("ok"),
        F.when(F.col("rows") < min_rows, "not_enough_rows").alias("error"),
    )
    i = decode_payloads(infer_lists).groupBy("list_key").agg(
        F.sum(F.when(F.col("kind") != "invalid", 1).otherwise(0)).cast("bigint").alias("rows")
    ).select(
        "list_key", F.lit("predict").alias("stage"), "rows",
        (F.col("rows") >= 1).alias("ok"),
        F.when(F.col("rows") < 1, "empty_input").alias("error"),
    )
    return t.unionByName(i)


def label_balance(train_lists: DataFrame) -> DataFrame:
    """Records labelled 0 and 1 per training list, and the share of 1."""
    lab = labelled_records(train_lists)
    agg = lab.groupBy("list_key").agg(
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("bigint").alias("n0"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("n1"),
    )
    return agg.withColumn("share1", F.col("n1") / (F.col("n0") + F.col("n1")))


def duplicate_payloads(lists: DataFrame) -> DataFrame:
    """(list, payload) pairs pushed at least twice, byte for byte, with copies and first/last pos."""
    return (
        lists.groupBy("list_key", "payload")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))
        .where(F.col("copies") >= 2)
    )


def conflicting_labels(train_lists: DataFrame) -> DataFrame:
    """Ids of a training list that carry two or more distinct labels or texts."""
    lab = labelled_records(train_lists)
    # Distinct texts are counted from a pre-aggregated (list, id, text) table, so
    # many copies of one record collapse map-side before the count.
    # Labels are 0 or 1, so the distinct labels are exactly {min, max}.
    texts = lab.groupBy("list_key", "id", "text").agg(
        F.count(F.lit(1)).alias("_n"), F.min("label").alias("_lo"), F.max("label").alias("_hi")
    )
    per_id = texts.groupBy("list_key", "id").agg(
        F.sum("_n").alias("records"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
        F.count(F.lit(1)).alias("texts"),
    ).withColumn("labels", F.array_distinct(F.array("_lo", "_hi")))
    return per_id.where((F.size("labels") >= 2) | (F.col("texts") >= 2)).select(
        "list_key", "id", F.col("records").cast("bigint"), F.col("labels").cast("array<int>"), F.col("texts").cast("bigint")
    )


def tenant_of(list_key_col: str = "list_key"):
    """Tenant part of a list key ``<tenant>:<kind>``."""
    return F.regexp_extract(F.col(list_key_col), r"^(.*):[^:]*$", 1)


# Reference SQL (DuckDB) for the duplicate report over both list dumps.
DUPLICATE_PAYLOADS_SQL = """
SELECT list_key, payload, count(*) AS copies, min(pos) AS first_pos, max(pos) AS last_pos
FROM (SELECT list_key, pos, payload FROM infer_list UNION ALL SELECT list_key, pos, payload FROM train_list)
GROUP BY list_key, payload
HAVING count(*) >= 2
"""

ROW_COUNTS_SQL = """
WITH t AS (""" + TRAIN_RECORD_CHECKS_SQL + """
  SELECT list_key, count(*) AS elements, count(*) FILTER (WHERE jtype = 'OBJECT') AS objects,
         count(*) FILTER (WHERE reason IS NULL) AS usable FROM records GROUP BY list_key),
i AS (""" + INFER_RECORD_CHECKS_SQL + """
  SELECT list_key, count(*) AS elements, count(*) FILTER (WHERE jtype = 'OBJECT') AS objects,
         count(*) FILTER (WHERE infer_reason IS NULL) AS usable FROM records GROUP BY list_key)
SELECT list_key, elements, objects, usable, elements - usable AS quarantined FROM t
UNION ALL
SELECT list_key, elements, objects, usable, elements - usable AS quarantined FROM i
"""

QUARANTINE_SUMMARY_SQL = """
WITH seen AS (SELECT DISTINCT list_key, reason, pos, CAST(run_at AS DATE) AS day FROM quarantine_log),
firsts AS (SELECT *, min(day) OVER (PARTITION BY list_key, reason, pos) AS first_day FROM seen)
SELECT list_key, reason, day, count(*) AS elements, count(*) FILTER (WHERE day = first_day) AS new_elements
FROM firsts GROUP BY list_key, reason, day
"""

LABEL_BALANCE_SQL = TRAIN_RECORD_CHECKS_SQL + """
SELECT list_key, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1,
       count(*) FILTER (WHERE label = 1) / count(*) AS share1
FROM records WHERE reason IS NULL GROUP BY list_key
"""

INPUT_GATE_SQL = """
WITH t AS (""" + TRAIN_RECORD_CHECKS_SQL + """
  SELECT list_key, count(*) FILTER (WHERE reason IS NULL) AS rows FROM records GROUP BY list_key),
i AS (""" + INFER_RECORD_CHECKS_SQL + """
  SELECT list_key, count(*) FILTER (WHERE ok) AS rows FROM records GROUP BY list_key)
SELECT list_key, 'train' AS stage, rows, rows >= 10 AS ok, CASE WHEN rows < 10 THEN 'not_enough_rows' END AS error FROM t
UNION ALL
SELECT list_key, 'predict' AS stage, rows, rows >= 1 AS ok, CASE WHEN rows < 1 THEN 'empty_input' END AS error FROM i
"""

CONFLICTING_LABELS_SQL = TRAIN_RECORD_CHECKS_SQL + """
SELECT list_key, id, count(*) AS records, list_sort(list_distinct(list(label))) AS labels,
       count(DISTINCT text) AS texts
FROM records WHERE reason IS NULL
GROUP BY list_key, id
HAVING count(DISTINCT label) >= 2 OR count(DISTINCT text) >= 2
"""
