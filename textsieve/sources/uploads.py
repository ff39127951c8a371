"""Uploaded CSV files, stored as their physical lines ``(file_name, line_no, line)``.

A file is its lines in ``line_no`` order joined with ``\\n``. The dialect is
standard CSV: comma separator, fields optionally quoted with ``"``, a doubled
``""`` inside quotes for one quote, quoted fields may span lines, LF or CRLF
line ends, a byte-order mark before the header ignored.

Only a quote at a field's start opens it; others are text. A quote that is never
closed takes in the rest of its file, as in other CSV readers.

Records are rebuilt from lines without reading any file whole. A line either
begins inside a quoted field or not, and for both cases its own text tells
how it ends. Chaining these answers, first within blocks of lines and then over
blocks, settles every line's start, so one huge file is spread over many
tasks. Fields are then split with one regular expression per record, and
each file's header maps names to positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions.jsonval import text_label
from textsieve.operators.metrics import materialize
from textsieve.operators.ordering import int_blocks, running_totals

# The inside of a quoted field ("" for a quote), and one field after a separating comma. Text after a closing quote belongs to the field.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)'
_FIELD = rf',({_QUOTED}(?:"[^,]*+)?|[^,]*+)'
# A line whose quoted fields all end on it.
_CLOSED = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|)(?:,|\z))*+\z'
_BOM = "\ufeff"


def upload_kind(file_name: F.Column) -> F.Column:
    """'train' for ``uploads/<tenant>/train-...`` files, else 'infer'."""
    return F.when(file_name.rlike(r"^uploads/[^/]+/train-[^/]*$"), "train").otherwise("infer")


def upload_tenant(file_name: F.Column) -> F.Column:
    return F.regexp_extract(file_name, r"^uploads/([^/]+)/", 1)


def _left_open(line: F.Column) -> F.Column:
    """Whether a line that begins outside quotes ends inside them."""
    return ~line.rlike(_CLOSED)


def _with_open_quotes(lines: DataFrame) -> DataFrame:
    """Add ``_before`` and ``_after``: whether each line begins and ends inside a quoted field."""
    # Beginning inside a quoted field is like beginning with the quote that opens it.
    outside, inside = _left_open(F.col("line")), _left_open(F.concat(F.lit('"'), "line"))
    # A line settles how it ends, keeps what was or turns it round.
    l = lines.select("file_name", "line_no", "line", int_blocks("line_no").alias("_b"), outside.alias("_out"), inside.alias("_in"))

    def chained(df: DataFrame, keys: list[str], order: str) -> DataFrame:
        """Add _turns and _last: turns before each row, and the last settled state with the turns up to it taken off."""
        w = Window.partitionBy(*keys).orderBy(order)
        earlier = w.rowsBetween(Window.unboundedPreceding, -1)
        turned = df.withColumn("_t", F.sum(F.when(F.col("_out") & ~F.col("_in"), 1).otherwise(0)).over(w))
        settled = F.when(F.col("_out") == F.col("_in"), (F.col("_out").cast("bigint") + F.col("_t")) % 2)
        return turned.withColumn("_s", settled).withColumns(
            {
                "_turns": F.coalesce(F.lag("_t").over(w), F.lit(0)),
                "_last": F.last("_s", ignorenulls=True).over(earlier),
            }
        )

    def state(first: F.Column) -> F.Column:
        return (F.coalesce(F.col("_last"), first) + F.col("_turns")) % 2 == 1

    local = chained(l, ["file_name", "_b"], "line_no")
    # A block of lines is like one line: how it ends follows from how it begins.
    end = F.max_by(F.struct("_last", "_turns", "_out", "_in"), "line_no").alias("e")
    ends = local.groupBy("file_name", "_b").agg(end).select("file_name", "_b", "e.*")

    def leaves(first: int) -> F.Column:
        return F.when(state(F.lit(first)), F.col("_in")).otherwise(F.col("_out"))

    blocks = ends.select("file_name", "_b", leaves(0).alias("_out"), leaves(1).alias("_in"))
    firsts = chained(blocks, ["file_name"], "_b").select("file_name", "_b", state(F.lit(0)).cast("bigint").alias("_first"))
    before = local.join(firsts, ["file_name", "_b"]).withColumn("_before", state(F.col("_first")))
    after = F.when(F.col("_before"), F.col("_in")).otherwise(F.col("_out"))
    return before.select("file_name", "line_no", "line", "_before", after.alias("_after"))


def csv_records(lines: DataFrame) -> DataFrame:
    """One row per CSV record: file_name, rec_no (0 for the header), text (the record's raw text), line_no (where it starts)."""
    l = lines.select(
        "file_name",
        "line_no",
        F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{_BOM}", "")).otherwise(F.col("line")).alias("line"),
    )
    l = _with_open_quotes(l)
    # A line end outside quotes ends the record; its CR (of a CRLF file) is not data.
    text = F.when(~F.col("_after"), F.regexp_replace("line", "\r$", "")).otherwise(F.col("line"))
    l = l.select("file_name", "line_no", text.alias("line"), (~F.col("_before")).alias("_start"))
    # A blank line outside quotes is not a record.
    l = l.where(~(F.col("_start") & (F.col("line") == "")))
    l = l.withColumn("_s", F.col("_start").cast("int"))
    l = running_totals(l, ["file_name"], ["line_no"], {"_rec": "_s"}, [int_blocks("line_no")])
    grouped = l.groupBy("file_name", "_rec").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.select(
        "file_name",
        (F.col("_rec") - 1).cast("bigint").alias("rec_no"),
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"),
        F.col("_parts")[0]["line_no"].alias("line_no"),
    )


def csv_fields(text: F.Column) -> F.Column:
    """The record's fields, unquoted; an empty field is the empty string."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)

    def unquoted(f: F.Column) -> F.Column:
        inside = F.regexp_extract(f, _QUOTED, 1)
        return F.concat(F.regexp_replace(inside, '""', '"'), F.substring(f, F.length(inside) + 3, F.length(f)))

    return F.transform(raw, lambda f: F.when(f.startswith('"'), unquoted(f)).otherwise(f))


def upload_table(lines: DataFrame) -> DataFrame:
    """Records with their file's header: file_name, kind, rec_no, line_no, fields, header, n_fields, n_header."""
    data = csv_records(lines).where(F.col("rec_no") > 0).withColumn("fields", csv_fields(F.col("text"))).drop("text")
    return data.join(headers(lines), "file_name", "inner").select(
        "file_name",
        "kind",
        "rec_no",
        "line_no",
        "fields",
        "header",
        F.size("fields").alias("n_fields"),
        F.size("header").alias("n_header"),
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: file_name, kind, header (names exactly as written, BOM removed), header_line (its line_no).

    Nearly every header is its file's first line, and only that line is read.
    Records are rebuilt just for files whose first line is blank or leaves a quote open.
    """
    text = F.regexp_replace(F.regexp_replace("line", f"^{_BOM}", ""), "\r$", "")
    first = lines.where(F.col("line_no") == 1).select("file_name", text.alias("text"), "line_no")
    whole = ~_left_open(F.col("text")) & (F.col("text") != "")
    longer = csv_records(lines.join(first.where(~whole), "file_name", "left_semi")).where(F.col("rec_no") == 0)
    found = first.where(whole).dropDuplicates(["file_name"]).unionByName(longer.select("file_name", "text", "line_no"))
    return found.select(
        "file_name", upload_kind(F.col("file_name")).alias("kind"), csv_fields(F.col("text")).alias("header"),
        F.col("line_no").alias("header_line"),
    )


def field(name: str) -> F.Column:
    """Value of the named column in a record (exact name), null when absent or the record is short."""
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def has_columns(names: list[str]) -> F.Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.array_contains(F.col("header"), n)
    return cond


def required_names(kind: F.Column) -> F.Column:
    return F.when(kind == "train", F.array(F.lit("id"), F.lit("text"), F.lit("label"))).otherwise(
        F.array(F.lit("id"), F.lit("text"))
    )


def check_records(table: DataFrame, labelled: bool) -> DataFrame:
    """Add id, text, label (int when ``labelled``) and ``reason`` (null when accepted).

    Reasons in order: short_row (fewer fields than the header), empty_text,
    bad_label (label not a finite number truncating toward zero to 0 or 1).
    """
    out = table.withColumn("id", field("id")).withColumn("text", field("text"))
    reason = F.when(F.col("n_fields") < F.col("n_header"), "short_row").when(
        F.coalesce(F.col("text"), F.lit("")) == "", "empty_text"
    )
    if labelled:
        out = out.withColumn("raw_label", field("label")).withColumn("label", text_label(F.col("raw_label")))
        reason = reason.when(F.col("label").isNull(), "bad_label")
    return out.withColumn("reason", reason.otherwise(F.lit(None).cast("string")))


_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\s*\z"


def typed_values(table: DataFrame, names: list[str]) -> DataFrame:
    """The named columns of an upload table as text, each with the one type that all its values allow.

    A type is ``integer`` (of any length), else ``double``, else ``string``; empty and missing
    fields are null and fit any. Integers lose plus signs and leading zeros; other values stay as written.
    """
    values = materialize(table.select("file_name", "rec_no", *[F.nullif(field(n), F.lit("")).alias(n) for n in names]))

    def all_match(name: str, pattern: str) -> F.Column:
        return F.coalesce(F.bool_and(F.col(name).rlike(pattern)), F.lit(True))

    kinds = values.agg(
        *[F.when(all_match(n, _INTEGER), "integer").when(all_match(n, _NUMBER), "double").otherwise("string").alias(n) for n in names]
    ).first()

    def value(name: str) -> F.Column:
        plain = F.regexp_replace(F.regexp_replace(name, r"^(?:\+|-(?=0+\z))", ""), r"^(-?)0+(?=[0-9])", "$1")
        return (plain if kinds[name] == "integer" else F.col(name)).alias(name)

    return values.select(
        "file_name", "rec_no", *[F.lit(kinds[n]).alias(f"{n}_type") for n in names], *[value(n) for n in names]
    )


def rejected_uploads(lines: DataFrame) -> DataFrame:
    """Every file and record that loading refuses, with the reason, for its owner to mend.

    A file without a required column gives one row, with the names it lacks. Of other files,
    each record that isn't accepted gives one, with its values as written.
    """
    heads = headers(lines)
    lacking = F.array_except(required_names(F.col("kind")), F.col("header"))
    files = heads.where(F.size(lacking) > 0).select(
        "file_name", F.col("header_line").alias("line_no"), F.lit("missing_columns").alias("reason"), lacking.alias("missing")
    )
    table = upload_table(lines).where(F.size(lacking) == 0)
    train = F.col("kind") == "train"
    refused = check_records(table.where(train), True).unionByName(check_records(table.where(~train), False), allowMissingColumns=True)
    records = refused.where("reason is not null").select("file_name", "line_no", "reason", "id", "text", field("label").alias("label"))
    out = files.unionByName(records, allowMissingColumns=True)
    return out.select("file_name", "line_no", "reason", "missing", "id", "text", "label")


def write_upload_files(lines: DataFrame, folder: str, groups: Sequence[str] = ()) -> None:
    """Write each upload as one text file (its lines joined by newlines) under ``folder/file_name=...``.

    ``groups`` names columns, alike in all of a file's lines, that get a level of folders each above the files.
    """
    (
        lines.select(*groups, "file_name", "line_no", "line")
        .repartition("file_name")
        .sortWithinPartitions(*groups, "file_name", "line_no")
        .select(*groups, "file_name", "line")
        .write.mode("overwrite")
        .partitionBy(*groups, "file_name")
        .text(folder)
    )


# Reference SQL (DuckDB, tables as views under their names). The shared part
# rebuilds records from lines the same way: o0 and o1 tell how a line ends that begins outside or inside a quoted
# field, and are chained along the file; CR of a line end outside quotes and
# blank lines outside quotes dropped, fields split with one regex and unquoted.
_UPLOAD_RECORDS_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line0
  FROM upload_lines),
q AS (SELECT *, NOT regexp_matches(line0, '^(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|)(,|$))*$') AS o0,
             NOT regexp_matches('"' || line0, '^(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|)(,|$))*$') AS o1 FROM l),
c AS (SELECT *, sum(CASE WHEN o0 AND NOT o1 THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS turns FROM q),
s AS (SELECT *, last_value(CASE WHEN o0 = o1 THEN (CAST(o0 AS INTEGER) + turns) % 2 END IGNORE NULLS)
                OVER (PARTITION BY file_name ORDER BY line_no) AS settled FROM c),
t AS (SELECT *, (coalesce(settled, 0) + turns) % 2 = 1 AS open_after FROM s),
m AS (SELECT file_name, line_no, CASE WHEN open_after THEN line0 ELSE regexp_replace(line0, '\r$', '') END AS line1,
             NOT coalesce(lag(open_after) OVER (PARTITION BY file_name ORDER BY line_no), false) AS is_start
      FROM t),
k AS (SELECT * FROM m WHERE NOT (is_start AND line1 = '')),
r AS (SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS rec_no FROM k),
recs AS (SELECT file_name, rec_no, min(line_no) AS line_no, string_agg(line1, chr(10) ORDER BY line_no) AS text
         FROM r GROUP BY file_name, rec_no),
parsed AS (
  SELECT file_name, rec_no, line_no,
         list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"(?:[^",][^,]*)?|"(?:[^"]|"")*|[^,]*)', 1),
                        lambda f: CASE WHEN starts_with(f, '"')
                                  THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                                       || substr(f, length(regexp_extract(f, '^"((?:[^"]|"")*)', 1)) + 3)
                                  ELSE f END) AS fields
  FROM recs),
headers AS (
  SELECT file_name, fields AS header, line_no AS header_line,
         CASE WHEN regexp_matches(file_name, '^uploads/[^/]+/train-[^/]*$') THEN 'train' ELSE 'infer' END AS kind,
         regexp_extract(file_name, '^uploads/([^/]+)/', 1) AS tenant
  FROM parsed WHERE rec_no = 0),
data AS (
  SELECT p.file_name, p.rec_no, p.line_no, p.fields, h.header, h.kind, h.tenant,
         len(p.fields) AS n_fields, len(h.header) AS n_header,
         CASE WHEN list_position(h.header, 'id') > 0 THEN p.fields[list_position(h.header, 'id')] END AS id,
         CASE WHEN list_position(h.header, 'text') > 0 THEN p.fields[list_position(h.header, 'text')] END AS text,
         CASE WHEN list_position(h.header, 'label') > 0 THEN p.fields[list_position(h.header, 'label')] END AS raw_label
  FROM parsed p JOIN headers h ON p.file_name = h.file_name WHERE p.rec_no > 0),
labelled AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(raw_label, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'),
                                     '^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
                 THEN TRY_CAST(regexp_replace(raw_label, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS DOUBLE) END AS label_num
  FROM data),
checked AS (
  SELECT *, CASE WHEN label_num > -1 AND label_num < 1 THEN 0 WHEN label_num >= 1 AND label_num < 2 THEN 1 END AS label,
         CASE WHEN n_fields < n_header THEN 'short_row' WHEN coalesce(text, '') = '' THEN 'empty_text' END AS base_reason
  FROM labelled)
"""

CSV_RECORDS_SQL = _UPLOAD_RECORDS_SQL + """
SELECT file_name, rec_no, id, text, raw_label AS label FROM checked
WHERE list_contains(header, 'id') AND list_contains(header, 'text')
"""

REQUIRED_COLUMNS_SQL = _UPLOAD_RECORDS_SQL + """
, req AS (SELECT file_name, kind, header,
                 CASE WHEN kind = 'train' THEN ['id', 'text', 'label'] ELSE ['id', 'text'] END AS need FROM headers)
SELECT file_name, kind, list_filter(need, lambda n: NOT list_contains(header, n)) AS missing,
       len(list_filter(need, lambda n: NOT list_contains(header, n))) = 0 AS ok
FROM req
"""

BINARY_LABELS_SQL = _UPLOAD_RECORDS_SQL + """
SELECT file_name, rec_no, label FROM checked
WHERE list_contains(header, 'id') AND list_contains(header, 'text') AND list_contains(header, 'label') AND label IS NOT NULL
"""

MISSING_LABEL_SQL = _UPLOAD_RECORDS_SQL + """
SELECT file_name, rec_no, id, text, CAST(NULL AS INTEGER) AS label, false AS has_label FROM checked
WHERE list_contains(header, 'id') AND list_contains(header, 'text') AND NOT list_contains(header, 'label')
  AND n_fields >= n_header
"""

UPLOAD_AUDIT_SQL = _UPLOAD_RECORDS_SQL + """
, req AS (SELECT file_name, kind,
                 len(list_filter(CASE WHEN kind = 'train' THEN ['id', 'text', 'label'] ELSE ['id', 'text'] END,
                                 lambda n: NOT list_contains(header, n))) = 0 AS header_ok FROM headers),
reasons AS (SELECT file_name,
                   CASE WHEN base_reason IS NOT NULL THEN base_reason
                        WHEN kind = 'train' AND label IS NULL THEN 'bad_label' END AS reason FROM checked),
per AS (SELECT file_name, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS accepted,
               count(*) FILTER (WHERE reason = 'short_row') AS short_rows,
               count(*) FILTER (WHERE reason = 'empty_text') AS empty_text,
               count(*) FILTER (WHERE reason = 'bad_label') AS bad_label FROM reasons GROUP BY file_name),
nl AS (SELECT file_name, count(*) AS lines FROM upload_lines GROUP BY file_name)
SELECT req.file_name, req.kind, nl.lines, coalesce(per.records, 0) AS records, req.header_ok,
       CASE WHEN req.header_ok THEN coalesce(per.accepted, 0) ELSE 0 END AS accepted,
       CASE WHEN req.header_ok THEN coalesce(per.short_rows, 0) ELSE 0 END AS short_rows,
       CASE WHEN req.header_ok THEN coalesce(per.empty_text, 0) ELSE 0 END AS empty_text,
       CASE WHEN req.header_ok THEN coalesce(per.bad_label, 0) ELSE 0 END AS bad_label
FROM req LEFT JOIN nl ON req.file_name = nl.file_name LEFT JOIN per ON req.file_name = per.file_name
"""

INGEST_LABELLED_SQL = _UPLOAD_RECORDS_SQL + """
SELECT tenant || ':train' AS list_key, file_name, rec_no, id, text, label FROM checked
WHERE kind = 'train' AND list_contains(header, 'id') AND list_contains(header, 'text') AND list_contains(header, 'label')
  AND base_reason IS NULL AND label IS NOT NULL
"""

INGEST_UNLABELLED_SQL = _UPLOAD_RECORDS_SQL + """
SELECT tenant || ':infer' AS list_key, file_name, rec_no, id, text FROM checked
WHERE kind = 'infer' AND list_contains(header, 'id') AND list_contains(header, 'text') AND base_reason IS NULL
"""

STREAMED_UPLOADS_SQL = _UPLOAD_RECORDS_SQL + """
SELECT tenant || ':' || kind AS list_key, file_name, rec_no, id, text,
       CASE WHEN kind = 'train' THEN label END AS label
FROM checked
WHERE list_contains(header, 'id') AND list_contains(header, 'text')
  AND (kind = 'infer' OR list_contains(header, 'label'))
  AND base_reason IS NULL AND (kind = 'infer' OR label IS NOT NULL)
"""

REJECTED_UPLOADS_SQL = _UPLOAD_RECORDS_SQL + """
, need AS (SELECT file_name, header_line,
                  list_filter(CASE WHEN kind = 'train' THEN ['id', 'text', 'label'] ELSE ['id', 'text'] END,
                              lambda n: NOT list_contains(header, n)) AS missing FROM headers),
refused AS (SELECT c.*, coalesce(base_reason, CASE WHEN kind = 'train' AND label IS NULL THEN 'bad_label' END) AS reason
            FROM checked c JOIN need ON c.file_name = need.file_name WHERE len(need.missing) = 0)
SELECT file_name, header_line AS line_no, 'missing_columns' AS reason, missing, NULL AS id, NULL AS text, NULL AS label
FROM need WHERE len(missing) > 0
UNION ALL
SELECT file_name, line_no, reason, NULL, id, text, raw_label FROM refused WHERE reason IS NOT NULL
"""
