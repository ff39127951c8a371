"""Reports over prediction lists, and quality of stored predictions against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions.jsonval import parse_payloads, variant_kind, variant_text
from textsieve.operators.metrics import binned_auc, confusion_metrics, exact_auc, materialize
from textsieve.operators.records import (
    INFER_RECORD_CHECKS_SQL,
    TRAIN_RECORD_CHECKS_SQL,
    labelled_records,
    unlabelled_records,
)
from textsieve.plans.list_reports import tenant_of

PREDICTION_FIELDS = ("id", "pred", "prob", "ts")


def prediction_elements(pred_lists: DataFrame) -> DataFrame:
    """Well-formed prediction elements: list_key, pos, id, pred, prob, ts.

    A prediction element is one strict JSON object with a string id, pred 0
    or 1, a numeric prob and a ts (kept as stored); other elements are ignored.
    """
    d = parse_payloads(pred_lists.select("list_key", "pos", "payload"), "payload", PREDICTION_FIELDS, "_p")
    pred_num = F.variant_get(F.col("_p.pred"), "$", "double")
    ok = (
        (F.col("_p.kind") == "object")
        & (variant_kind(F.col("_p.id")) == "string")
        & (variant_kind(F.col("_p.pred")) == "number")
        & pred_num.isin(0.0, 1.0)
        & (variant_kind(F.col("_p.prob")) == "number")
        & variant_kind(F.col("_p.ts")).isin("string", "number", "boolean", "object", "array")
    )
    return d.where(ok).select(
        "list_key",
        "pos",
        F.variant_get(F.col("_p.id"), "$", "string").alias("id"),
        pred_num.cast("int").alias("pred"),
        F.variant_get(F.col("_p.prob"), "$", "double").alias("prob"),
        variant_text(F.col("_p.ts")).alias("ts"),
    )


def latest_per_id(preds: DataFrame) -> DataFrame:
    """The element with the greatest pos per (list, id), with the number of copies.

    ``max`` over a struct led by pos is a partial aggregate, so even an id
    repeated across a large share of the list combines map-side first.
    """
    agg = preds.groupBy("list_key", "id").agg(
        F.max(F.struct("pos", "pred", "prob", "ts")).alias("w"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select("list_key", "id", "w.pred", "w.prob", "w.ts", "w.pos", F.col("copies").cast("bigint"))


_TS = r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2}:\d{2})Z| (\d{2}:\d{2}:\d{2}))$"


def utc_time(ts: F.Column) -> F.Column:
    """Time of a ``ts`` written YYYY-MM-DDTHH:MM:SSZ or YYYY-MM-DD HH:MM:SS, both UTC; null for any other or impossible one."""
    return F.when(ts.rlike(_TS), F.concat(F.substring(ts, 1, 10), F.lit("T"), F.substring(ts, 12, 8), F.lit("Z")).try_cast("timestamp"))


def prediction_summary(preds: DataFrame) -> DataFrame:
    """Per prediction list and UTC day of ts: scored, distinct ids, flagged, flagged share, mean prob."""
    day = F.when(utc_time(F.col("ts")).isNotNull(), F.substring("ts", 1, 10).cast("date"))
    return (
        preds.withColumn("day", day)
        .groupBy("list_key", "day")
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.countDistinct("id").alias("distinct_ids"),
            F.sum(F.when(F.col("pred") == 1, 1).otherwise(0)).cast("bigint").alias("flagged"),
            F.avg("prob").alias("mean_prob"),
        )
        .select(
            "list_key", "day", "scored", F.col("distinct_ids").cast("bigint"), "flagged",
            (F.col("flagged") / F.col("scored")).alias("flagged_share"), "mean_prob",
        )
    )


def unscored_backlog(infer_lists: DataFrame, preds: DataFrame) -> DataFrame:
    """Scorable records of ``T:infer`` whose id has no parsable prediction in ``T:predictions``."""
    rec = unlabelled_records(infer_lists).withColumn("tenant", tenant_of())
    scored = preds.select(tenant_of().alias("tenant"), "id").distinct()
    return rec.join(scored, ["tenant", "id"], "left_anti").select("list_key", "pos", "id")


def evaluation_rows(train_lists: DataFrame, preds: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Labelled records joined to the latest prediction of their id in the same tenant.

    Columns: tenant, id, label, score (prob), prediction (pred). ``latest`` is
    ``latest_per_id`` of the prediction lists when already computed.
    """
    lab = labelled_records(train_lists).where(F.col("list_key").endswith(":train")).select(
        tenant_of().alias("tenant"), "id", "label"
    )
    if latest is None:
        latest = latest_per_id(preds.where(F.col("list_key").endswith(":predictions")))
    latest = latest.select(
        tenant_of().alias("tenant"), "id", F.col("prob").alias("score"), F.col("pred").alias("prediction")
    )
    return lab.join(latest, ["tenant", "id"], "inner")


def accuracy_report(rows: DataFrame) -> DataFrame:
    return confusion_metrics(rows, ["tenant"]).select("tenant", "n", "accuracy")


def f1_report(rows: DataFrame) -> DataFrame:
    return confusion_metrics(rows, ["tenant"]).select("tenant", "n", "f1")


def auc_report(rows: DataFrame) -> DataFrame:
    return exact_auc(rows, ["tenant"])


def binned_auc_report(rows: DataFrame) -> DataFrame:
    return binned_auc(rows, ["tenant"])


def stored_prediction_quality(train_lists: DataFrame, preds: DataFrame) -> DataFrame:
    """Per tenant: n, accuracy, auc, f1 (4 decimals) and superseded prediction elements.

    The latest-prediction table and the evaluation rows are each computed once
    and read back by the three reports that use them.
    """
    latest = materialize(latest_per_id(preds.where(F.col("list_key").endswith(":predictions"))))
    rows = materialize(evaluation_rows(train_lists, preds, latest))
    conf = confusion_metrics(rows, ["tenant"])
    auc = exact_auc(rows, ["tenant"]).select("tenant", "auc")
    stale = latest.groupBy(tenant_of().alias("tenant")).agg(
        F.sum(F.col("copies") - 1).cast("bigint").alias("stale_predictions")
    )
    return (
        conf.join(auc, "tenant", "left")
        .join(stale, "tenant", "left")
        .select(
            "tenant", "n",
            F.round("accuracy", 4).alias("accuracy"),
            F.round("auc", 4).alias("auc"),
            F.round("f1", 4).alias("f1"),
            F.coalesce("stale_predictions", F.lit(0)).cast("bigint").alias("stale_predictions"),
        )
    )


# Reference SQL (DuckDB, tables as views under their names). The shared part
# keeps prediction elements the way ``prediction_elements`` does: a strict
# JSON object (DuckDB's parser plus checks for NaN, Infinity and trailing
# commas outside strings) with a string id, pred 0 or 1, a numeric prob and a
# non-null ts kept as written.
PREDICTION_ELEMENTS_SQL = r"""
WITH src AS (SELECT list_key, pos, payload, regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g') AS bare
             FROM prediction_list),
strict AS (SELECT *, json_valid(payload) AND NOT regexp_matches(bare, '(NaN|Infinity|,[ \t\n\r]*[\]}])')
                     AND NOT regexp_matches(payload, '^[ \t\n\r]*$') AS ok FROM src),
guarded AS (SELECT *, CASE WHEN ok THEN payload END AS p0 FROM strict),
objects AS (SELECT *, CASE WHEN json_type(p0) = 'OBJECT' THEN p0 END AS p FROM guarded),
fields AS (
  SELECT list_key, pos, json_extract_string(p, '$.id') AS id,
         TRY_CAST(json_extract_string(p, '$.pred') AS DOUBLE) AS pred_num,
         TRY_CAST(json_extract_string(p, '$.prob') AS DOUBLE) AS prob,
         json_extract_string(p, '$.ts') AS ts,
         json_type(p, '$.id') AS id_type, json_type(p, '$.pred') AS pred_type,
         json_type(p, '$.prob') AS prob_type, json_type(p, '$.ts') AS ts_type
  FROM objects WHERE p IS NOT NULL),
prediction_elements AS (
  SELECT list_key, pos, id, CAST(pred_num AS INTEGER) AS pred, prob, ts FROM fields
  WHERE id_type = 'VARCHAR' AND pred_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND pred_num IN (0, 1)
    AND prob_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND ts_type IS NOT NULL AND ts_type <> 'NULL')
"""

LATEST_PREDICTION_PER_ID_SQL = PREDICTION_ELEMENTS_SQL + """
SELECT list_key, id, arg_max(pred, pos) AS pred, arg_max(prob, pos) AS prob, arg_max(ts, pos) AS ts,
       max(pos) AS pos, count(*) AS copies
FROM prediction_elements GROUP BY list_key, id
"""

PREDICTION_SUMMARY_SQL = PREDICTION_ELEMENTS_SQL + r"""
, dated AS (
  SELECT *, CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z| \d{2}:\d{2}:\d{2})$')
                 THEN CAST(TRY_CAST(substr(ts, 1, 10) || ' ' || substr(ts, 12, 8) AS TIMESTAMP) AS DATE) END AS day
  FROM prediction_elements)
SELECT list_key, day, count(*) AS scored, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE pred = 1) AS flagged, count(*) FILTER (WHERE pred = 1) / count(*) AS flagged_share,
       avg(prob) AS mean_prob
FROM dated GROUP BY list_key, day
"""

UNSCORED_BACKLOG_SQL = """
WITH r AS (""" + INFER_RECORD_CHECKS_SQL + """
  SELECT list_key, pos, id, regexp_extract(list_key, '^(.*):[^:]*$', 1) AS tenant FROM records WHERE infer_reason IS NULL),
s AS (""" + PREDICTION_ELEMENTS_SQL + """
  SELECT DISTINCT regexp_extract(list_key, '^(.*):[^:]*$', 1) AS tenant, id FROM prediction_elements)
SELECT r.list_key, r.pos, r.id FROM r ANTI JOIN s ON r.tenant = s.tenant AND r.id = s.id
"""

EVALUATION_ROWS_SQL = """
WITH lab AS (""" + TRAIN_RECORD_CHECKS_SQL + """
  SELECT regexp_extract(list_key, '^(.*):[^:]*$', 1) AS tenant, id, label FROM records
  WHERE reason IS NULL AND list_key LIKE '%:train'),
latest AS (""" + LATEST_PREDICTION_PER_ID_SQL + """),
lp AS (SELECT regexp_extract(list_key, '^(.*):[^:]*$', 1) AS tenant, id, prob AS score, pred AS prediction, copies
       FROM latest WHERE list_key LIKE '%:predictions'),
ev AS (SELECT lab.tenant, lab.label, lp.score, lp.prediction FROM lab JOIN lp ON lab.tenant = lp.tenant AND lab.id = lp.id),
conf AS (
  SELECT tenant, count(*) AS n, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM ev GROUP BY tenant),
metrics AS (
  SELECT tenant, n, (tp + tn) / n AS accuracy,
         (p / n) * CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END
         + (q / n) * CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END AS f1
  FROM conf),
per AS (SELECT tenant, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM ev GROUP BY tenant, score),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY tenant ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS neg_below FROM per),
auc AS (SELECT tenant, sum(pos) AS p, sum(neg) AS q,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
        FROM cum GROUP BY tenant),
stale AS (SELECT tenant, sum(copies - 1) AS stale_predictions FROM lp GROUP BY tenant)
"""

ACCURACY_SQL = EVALUATION_ROWS_SQL + "SELECT tenant, n, accuracy FROM metrics"
WEIGHTED_F1_SQL = EVALUATION_ROWS_SQL + "SELECT tenant, n, f1 FROM metrics"
ROC_AUC_SQL = EVALUATION_ROWS_SQL + "SELECT tenant, p, q, auc FROM auc"
STORED_PREDICTION_QUALITY_SQL = EVALUATION_ROWS_SQL + """
SELECT m.tenant, m.n, round(m.accuracy, 4) AS accuracy, round(a.auc, 4) AS auc, round(m.f1, 4) AS f1,
       coalesce(s.stale_predictions, 0) AS stale_predictions
FROM metrics m JOIN auc a ON m.tenant = a.tenant LEFT JOIN stale s ON m.tenant = s.tenant
"""


def score_drift(train_lists: DataFrame, preds: DataFrame) -> DataFrame:
    """Per tenant and UTC day: share of stored predictions flagged as spam against the training label share.

    A model whose flagged share drifts far from the share of spam in the data
    it learned from is a candidate for retraining. Columns: tenant, day,
    scored, flagged_share, train_share1, gap (flagged_share - train_share1).
    """
    daily = prediction_summary(preds.where(F.col("list_key").endswith(":predictions"))).select(
        tenant_of().alias("tenant"), "day", "scored", "flagged"
    )
    daily = daily.groupBy("tenant", "day").agg(F.sum("scored").alias("scored"), F.sum("flagged").alias("flagged"))
    lab = labelled_records(train_lists).where(F.col("list_key").endswith(":train"))
    base = lab.groupBy(tenant_of().alias("tenant")).agg(F.avg("label").alias("train_share1"))
    return daily.join(base, "tenant", "left").select(
        "tenant", "day", F.col("scored").cast("bigint"),
        (F.col("flagged") / F.col("scored")).alias("flagged_share"),
        "train_share1",
        (F.col("flagged") / F.col("scored") - F.col("train_share1")).alias("gap"),
    )


SCORE_DRIFT_SQL = """
WITH p AS (""" + PREDICTION_SUMMARY_SQL + """),
d AS (SELECT regexp_extract(list_key, '^(.*):[^:]*$', 1) AS tenant, day, sum(scored) AS scored, sum(flagged) AS flagged
      FROM p WHERE list_key LIKE '%:predictions' GROUP BY 1, 2),
lab AS (""" + TRAIN_RECORD_CHECKS_SQL + """
  SELECT regexp_extract(list_key, '^(.*):[^:]*$', 1) AS tenant, avg(label) AS train_share1
  FROM records WHERE reason IS NULL AND list_key LIKE '%:train' GROUP BY 1)
SELECT d.tenant, d.day, d.scored, d.flagged / d.scored AS flagged_share, lab.train_share1,
       d.flagged / d.scored - lab.train_share1 AS gap
FROM d LEFT JOIN lab ON d.tenant = lab.tenant
"""
