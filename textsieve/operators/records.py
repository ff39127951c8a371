"""Turning record-list elements into typed records, with one reason per rejected element.

Input everywhere is a list table ``(list_key, pos, payload)``. All checks are
column expressions, so decoding is one narrow projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions.jsonval import number_text, parse_payloads, variant_kind, variant_label, variant_text

# Quarantine reasons of a training run, in the order they are tested.
LABELLED_REASONS = ["unparsable", "not_object", "no_id", "bad_id", "no_text", "null_text", "no_label", "bad_label"]


def decode_payloads(lists: DataFrame) -> DataFrame:
    """Add the parsed view of each payload.

    Adds: kind ('object', 'array', 'scalar', 'invalid'); has_id, has_text,
    has_label (key present, even with a JSON null); id_kind, text_kind,
    label_kind (JSON type of the value); id, text, label_text (string values
    unescaped, numbers as spelled, other values as compact JSON, JSON null as SQL null); label
    (0 or 1 when the value is a number or numeric string truncating to it).
    """
    parsed = parse_payloads(lists, "payload", out="_p")
    p = F.col("_p")
    typed = parsed.select(
        *lists.columns,
        p["kind"].alias("kind"),
        p["id"].alias("_vid"),
        p["text"].alias("_vtext"),
        p["label"].alias("_vlabel"),
        variant_kind(p["id"]).alias("id_kind"),
        variant_kind(p["text"]).alias("text_kind"),
        variant_kind(p["label"]).alias("label_kind"),
    )

    def text_of(name: str) -> F.Column:
        value = F.col(f"_v{name}")
        return variant_text(value, F.col(f"{name}_kind"), number_text(F.col("payload"), name, value))

    return typed.select(
        *lists.columns,
        "kind",
        F.col("_vid").isNotNull().alias("has_id"),
        F.col("_vtext").isNotNull().alias("has_text"),
        F.col("_vlabel").isNotNull().alias("has_label"),
        "id_kind",
        "text_kind",
        "label_kind",
        text_of("id").alias("id"),
        text_of("text").alias("text"),
        text_of("label").alias("label_text"),
        variant_label(F.col("_vlabel"), F.col("label_kind")).alias("label"),
    )


def _scalar_ok(kind_col: str):
    return F.col(kind_col).isin("string", "number")


def with_reason(decoded: DataFrame, labelled: bool = True) -> DataFrame:
    """Add ``reason``: null for a usable record, else the first failing check.

    A usable record is a strict JSON object whose id and text are strings or
    numbers (text not null) and, when ``labelled``, whose label truncates
    toward zero to 0 or 1 (booleans are invalid).
    """
    reason = (
        F.when(F.col("kind") == "invalid", "unparsable")
        .when(F.col("kind") != "object", "not_object")
        .when(~F.col("has_id"), "no_id")
        .when(~_scalar_ok("id_kind"), "bad_id")
        .when(~F.col("has_text"), "no_text")
        .when(~_scalar_ok("text_kind"), "null_text")
    )
    if labelled:
        reason = reason.when(~F.col("has_label"), "no_label").when(F.col("label").isNull(), "bad_label")
    return decoded.withColumn("reason", reason.otherwise(F.lit(None).cast("string")))


def labelled_records(lists: DataFrame) -> DataFrame:
    """Usable training records: list_key, pos, id, text (unchanged), label int."""
    r = with_reason(decode_payloads(lists), labelled=True)
    return r.where(F.col("reason").isNull()).select("list_key", "pos", "id", "text", F.col("label").cast("int"))


def unlabelled_records(lists: DataFrame) -> DataFrame:
    """Records to score: list_key, pos, id, text; any label key is ignored."""
    r = with_reason(decode_payloads(lists), labelled=False)
    return r.where(F.col("reason").isNull()).select("list_key", "pos", "id", "text")


def quarantined_records(lists: DataFrame) -> DataFrame:
    """Every element a training run cannot use, with its first failing reason."""
    r = with_reason(decode_payloads(lists), labelled=True)
    return r.where(F.col("reason").isNotNull()).select("list_key", "pos", "reason", "payload")


def decoded_objects(lists: DataFrame) -> DataFrame:
    """One row per element that parses to a JSON object, keeping key presence and values as text."""
    d = decode_payloads(lists)
    return d.where(F.col("kind") == "object").select(
        "list_key", "pos", "has_id", "has_text", "has_label", "id", "text", F.col("label_text").alias("label")
    )


# Reference SQL (DuckDB, tables as views under their names). The shared part
# classifies every element of a list table the way the column expressions
# above do: strict JSON (DuckDB's parser plus checks for NaN, Infinity and
# trailing commas outside strings), key presence, value types and the label
# rule; ``infer_reason`` stops before the label checks.
_RECORD_CHECKS_SQL = r"""
WITH src AS (SELECT list_key, pos, payload, regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g') AS bare FROM __LIST_TABLE__),
strict AS (
  SELECT *, json_valid(payload)
         AND NOT regexp_matches(bare, '(NaN|Infinity|,[ \t\n\r]*[\]}])')
         AND NOT regexp_matches(payload, '^[ \t\n\r]*$') AS ok
  FROM src),
guarded AS (SELECT *, CASE WHEN ok THEN payload END AS p FROM strict),
typed AS (
  SELECT list_key, pos, payload, ok,
    CASE WHEN ok THEN json_type(p) END AS jtype,
    CASE WHEN ok AND json_type(p) = 'OBJECT' THEN list_contains(json_keys(p), 'id') END AS has_id,
    CASE WHEN ok AND json_type(p) = 'OBJECT' THEN list_contains(json_keys(p), 'text') END AS has_text,
    CASE WHEN ok AND json_type(p) = 'OBJECT' THEN list_contains(json_keys(p), 'label') END AS has_label,
    CASE WHEN ok AND json_type(p) = 'OBJECT' THEN json_type(p, '$.id') END AS id_type,
    CASE WHEN ok AND json_type(p) = 'OBJECT' THEN json_type(p, '$.text') END AS text_type,
    CASE WHEN ok AND json_type(p) = 'OBJECT' THEN json_type(p, '$.label') END AS label_type,
    CASE WHEN ok AND json_type(p) = 'OBJECT' THEN json_extract_string(p, '$.id') END AS id,
    CASE WHEN ok AND json_type(p) = 'OBJECT' THEN json_extract_string(p, '$.text') END AS text,
    CASE WHEN ok AND json_type(p) = 'OBJECT' THEN json_extract_string(p, '$.label') END AS label_raw
  FROM guarded),
labelled AS (
  SELECT *,
    CASE WHEN label_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(label_raw AS DOUBLE)
         WHEN label_type = 'VARCHAR' AND regexp_matches(regexp_replace(label_raw, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'),
              '^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(label_raw, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE) END AS label_num
  FROM typed),
classified AS (
  SELECT *,
    CASE WHEN label_num > -1 AND label_num < 1 THEN 0 WHEN label_num >= 1 AND label_num < 2 THEN 1 END AS label,
    CASE WHEN NOT ok THEN 'unparsable'
         WHEN jtype <> 'OBJECT' THEN 'not_object'
         WHEN NOT has_id THEN 'no_id'
         WHEN id_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_id'
         WHEN NOT has_text THEN 'no_text'
         WHEN text_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'null_text' END AS infer_reason
  FROM labelled),
records AS (
  SELECT *, CASE WHEN infer_reason IS NOT NULL THEN infer_reason
                 WHEN NOT has_label THEN 'no_label'
                 WHEN label IS NULL THEN 'bad_label' END AS reason
  FROM classified)
"""
TRAIN_RECORD_CHECKS_SQL = _RECORD_CHECKS_SQL.replace("__LIST_TABLE__", "train_list")
INFER_RECORD_CHECKS_SQL = _RECORD_CHECKS_SQL.replace("__LIST_TABLE__", "infer_list")

LABELLED_RECORDS_SQL = TRAIN_RECORD_CHECKS_SQL + """
SELECT list_key, pos, id, text, label FROM records WHERE reason IS NULL
"""

UNLABELLED_RECORDS_SQL = INFER_RECORD_CHECKS_SQL + """
SELECT list_key, pos, id, text FROM records WHERE infer_reason IS NULL
"""

QUARANTINED_RECORDS_SQL = TRAIN_RECORD_CHECKS_SQL + """
SELECT list_key, pos, reason, payload FROM records WHERE reason IS NOT NULL
"""

DECODED_OBJECTS_SQL = """
WITH t AS (""" + TRAIN_RECORD_CHECKS_SQL + """ SELECT * FROM records),
i AS (""" + INFER_RECORD_CHECKS_SQL + """ SELECT * FROM records),
u AS (SELECT * FROM t UNION ALL SELECT * FROM i)
SELECT list_key, pos, has_id, has_text, has_label,
       CASE WHEN id_type = 'VARCHAR' THEN id WHEN id_type = 'NULL' THEN NULL
            ELSE CAST(json_extract(payload, '$.id') AS VARCHAR) END AS id,
       CASE WHEN text_type = 'VARCHAR' THEN text WHEN text_type = 'NULL' THEN NULL
            ELSE CAST(json_extract(payload, '$.text') AS VARCHAR) END AS text,
       CASE WHEN label_type = 'VARCHAR' THEN label_raw WHEN label_type = 'NULL' THEN NULL
            ELSE CAST(json_extract(payload, '$.label') AS VARCHAR) END AS label
FROM u WHERE jtype = 'OBJECT'
"""

NORMALIZED_TEXTS_SQL = INFER_RECORD_CHECKS_SQL + r"""
SELECT list_key, pos, regexp_replace(text, '[ \t\n\x0B\f\r]+', ' ', 'g') AS text
FROM records WHERE jtype = 'OBJECT' AND has_id AND text_type = 'VARCHAR'
"""

HOLDOUT_FALLBACK_SQL = TRAIN_RECORD_CHECKS_SQL + """
, lab AS (SELECT pos FROM records WHERE reason IS NULL AND list_key = 'mailgate:train')
SELECT pos, true AS in_train, pos = (SELECT min(pos) FROM lab) AS in_test, true AS fallback FROM lab
"""

READ_FAILURE_EVENTS_SQL = INFER_RECORD_CHECKS_SQL + """
SELECT 'ops:status' AS stream_key, 'read' AS stage, '0' AS ok, list_key AS key, pos FROM records WHERE NOT ok
"""

SPLIT_RECORDS_SQL = TRAIN_RECORD_CHECKS_SQL + """
SELECT list_key, pos, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reason,
       CASE WHEN reason IS NULL THEN id END AS id, CASE WHEN reason IS NULL THEN text END AS text,
       CASE WHEN reason IS NULL THEN label END AS label
FROM records
"""
