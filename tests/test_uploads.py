"""CSV records rebuilt from physical lines, against Python's csv module as the reference."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from textsieve.operators import ordering
from textsieve.sources import uploads as up

# Made-up upload files for the test: quoting, CRLF, BOM, fields spanning lines, short rows.
FILES = {
    "uploads/acme/train-2026-01-01-1.csv": 'id,text,label\n007,"a ""q"" b",1\n8,"l1\nl2",0\n9,NA,1\n10,,0\n',
    "uploads/acme/infer-2026-01-01-2.csv": '\ufeff"id","text"\r\n"1","x, y"\r\n"2","multi\r\nline"\r\n3\r\n',
    "uploads/beta/train-2026-01-02-3.csv": 'text,ID,label\nhello,1,1\n"blank\n\nline",2,0\n',
}


def _lines(spark):
    rows = []
    for name, content in FILES.items():
        for i, line in enumerate(content[:-1].split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _expected():
    out = {}
    for name, content in FILES.items():
        text = content.lstrip("\ufeff")
        recs = list(csv.reader(io.StringIO(text, newline="")))
        for i, r in enumerate(recs):
            out[(name, i)] = r
    return out


def test_records_and_fields_match_csv_module(spark):
    got = {
        (r.file_name, r.rec_no): list(r.f)
        for r in up.csv_records(_lines(spark)).select("file_name", "rec_no", up.csv_fields(F.col("text")).alias("f")).collect()
    }
    assert got == _expected()


def test_header_mapping_and_reasons(spark):
    t = up.upload_table(_lines(spark)).where(F.col("kind") == "train").where(up.has_columns(["id", "text", "label"]))
    rows = {(r.file_name, r.rec_no): (r.id, r.text, r.label, r.reason) for r in up.check_records(t, True).collect()}
    f = "uploads/acme/train-2026-01-01-1.csv"
    assert rows[(f, 1)] == ("007", 'a "q" b', 1, None)
    assert rows[(f, 2)] == ("8", "l1\nl2", 0, None)
    assert rows[(f, 3)] == ("9", "NA", 1, None)
    assert rows[(f, 4)][3] == "empty_text"
    # The file whose header says ID instead of id is not loaded.
    assert not any(k[0].startswith("uploads/beta") for k in rows)


def test_short_rows_and_missing_columns(spark):
    t = up.upload_table(_lines(spark)).where(F.col("kind") == "infer")
    rows = {r.rec_no: r.reason for r in up.check_records(t, False).collect()}
    assert rows == {1: None, 2: None, 3: "short_row"}
    h = {r.file_name: list(r.header) for r in up.headers(_lines(spark)).collect()}
    assert h["uploads/acme/infer-2026-01-01-2.csv"] == ["id", "text"]


def test_folder_reader_agrees_with_line_parser(spark, scratch):
    from textsieve.plans.ingest import read_upload_folder

    # Made-up labelled upload for the test, with CRLF ends and a quoted field spanning lines.
    extra = {"uploads/gamma/train-2026-01-03-4.csv": 'id,label,text\r\n1,1,"two\r\nlines"\r\n2,0,plain\r\n3,x,bad\r\n'}
    rows = []
    for name, content in {**FILES, **extra}.items():
        for i, line in enumerate(content[:-1].split("\n"), start=1):
            rows.append((name, i, line))
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    from textsieve.operators.features import collapse_whitespace

    # Spark's CSV reader turns CRLF inside quoted fields into LF; training
    # collapses whitespace first, so the records it learns from are the same.
    def learned(df):
        return sorted(tuple(r) for r in df.select("id", collapse_whitespace(F.col("text")).alias("t"), "label").collect())

    via_files = learned(read_upload_folder(spark, lines, f"{scratch}/files").where("reason is null"))
    t = up.upload_table(lines).where(up.has_columns(["id", "text", "label"]))
    via_lines = learned(up.check_records(t, True).where(F.col("reason").isNull()))
    assert via_files == via_lines
    assert ("1", "two lines", 1) in via_lines


def _upload_table(spark, folder, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/upload_lines.parquet")


def test_typed_values(spark, scratch):
    from textsieve import catalog

    text = "id,text,label\n123456789012345678901234,1, 1\n+007,,NaN\n-0,,0.5\n000,x\n"
    _upload_table(spark, scratch, {"uploads/t/train-1.csv": text})
    found = sorted(map(tuple, catalog.scan_csv_inferred(spark, scratch).drop("file_name").collect()))
    kinds = ("integer", "string", "double")
    assert found == [
        (1, *kinds, "123456789012345678901234", "1", " 1"), (2, *kinds, "7", None, "NaN"),
        (3, *kinds, "0", None, "0.5"), (4, *kinds, "0", "x", None),
    ]


def test_files_without_records_have_an_event_and_empty_their_list(spark, scratch):
    from textsieve.plans import ingest
    from textsieve.sources.lists import ListStore, StatusLog

    store, log = ListStore(spark, f"{scratch}/lists"), StatusLog(spark, f"{scratch}/log")
    for turn, text in enumerate(("id,text,label\n1,hi,1\n2,yo,0,extra", "id,text,label")):
        _upload_table(spark, f"{scratch}/{turn}", {"uploads/t/train-1.csv": text})
        lines = spark.read.parquet(f"{scratch}/{turn}/upload_lines.parquet")
        ingest.ingest_uploads(spark, lines, "train", store, log, f"{scratch}/run{turn}", f"{scratch}/bad{turn}", flush=True)
        assert store.read().count() == 2 * (1 - turn)
    assert [r.msg for r in log.read().orderBy("entry_id").collect()] == ['{"key":"t:train","rows":2}', '{"key":"t:train","rows":0}']


def test_folder_training_uses_records_with_extra_fields(spark, scratch):
    from textsieve.plans import ingest

    _upload_table(spark, scratch, {"uploads/t/train-1.csv": "id,text,label\n1,hi,1\n2,yo,0,extra\n3,short"})
    lines = spark.read.parquet(f"{scratch}/upload_lines.parquet")
    found = {r.id: r.reason for r in ingest.read_upload_folder(spark, lines, f"{scratch}/files").collect()}
    assert found == {"1": None, "2": None, "3": "short_row"}


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_quotes_anywhere_match_csv_module(spark, monkeypatch, block):
    # Random files, most of them with stray or unclosed quotes, also across borders of line blocks.
    monkeypatch.setattr(up, "int_blocks", lambda column: ordering.int_blocks(column, block))
    draw = random.Random(1)
    files = {f"{i}": "".join(draw.choice(['"', '"', '"', "a", ",", "\n", " ", '""']) for _ in range(draw.randrange(1, 60))) for i in range(400)}
    files["pipes"] = 'id,text\n1,5" pipe\n2,elbow\n3,6" pipe\n'
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), start=1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    found = {name: {} for name in files}
    for r in up.csv_records(lines).select("file_name", "rec_no", up.csv_fields(F.col("text")).alias("fields")).collect():
        found[r.file_name][r.rec_no] = list(r.fields)
    for name, text in files.items():
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        assert found[name] == dict(enumerate(records)), text


def test_rejected_uploads(spark):
    # Made-up uploads for the test.
    files = {
        "uploads/t/train-1.csv": '\ufeffid,text,label\n1,"two\nlines",1\n2,,1\n3,x\n\n4,x,spam\n5,x, 1.9\n',
        "uploads/t/train-2.csv": "\nID,text\n1,x\n", "uploads/t/infer-3.csv": "text,id\nx\n,2\nx,3\n",
    }
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), start=1)]
    found = up.rejected_uploads(spark.createDataFrame(rows, "file_name string, line_no bigint, line string")).collect()
    assert sorted((r.file_name[8:], r.line_no, r.reason, r.missing, r.id, r.text, r.label) for r in found) == [
        ("t/infer-3.csv", 2, "short_row", None, None, "x", None), ("t/infer-3.csv", 3, "empty_text", None, "2", "", None),
        ("t/train-1.csv", 4, "empty_text", None, "2", "", "1"), ("t/train-1.csv", 5, "short_row", None, "3", "x", None),
        ("t/train-1.csv", 7, "bad_label", None, "4", "x", "spam"), ("t/train-2.csv", 2, "missing_columns", ["id", "label"], None, None, None),
    ]


def test_headers_after_blank_lines_and_over_several_lines(spark):
    files = {"uploads/t/a.csv": '\r\nid,text\r\n1,x', "uploads/t/b.csv": '\ufeffid,"te\nxt",text\n1,x,y', "uploads/t/c.csv": "id,text\r", "uploads/t/d.csv": ""}
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), start=1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    found = {r.file_name[-5]: list(r.header) for r in up.headers(lines).collect()}
    assert found == {"a": ["id", "text"], "b": ["id", "te\nxt", "text"], "c": ["id", "text"]}
