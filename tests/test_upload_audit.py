"""upload_file_audit on the given tables against Python's csv module as the brute-force reference."""

import csv
import io
import math
import re
from collections import defaultdict

import pytest

from textsieve import catalog

_NUM = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")


def _label_ok(raw):
    t = raw.strip(" \t\n\r\x0b\x0c")
    if not _NUM.match(t):
        return False
    d = float(t)
    return math.isfinite(d) and math.trunc(d) in (0, 1)


def brute_audit(rows):
    files = defaultdict(list)
    for name, no, line in rows:
        files[name].append((no, line))
    out = {}
    for name, lines in files.items():
        content = "\n".join(l for _, l in sorted(lines)) + "\n"
        content = content.removeprefix("\ufeff")
        recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        header, data = recs[0], recs[1:]
        kind = "train" if re.match(r"^uploads/[^/]+/train-[^/]*$", name) else "infer"
        need = ["id", "text", "label"] if kind == "train" else ["id", "text"]
        ok = all(n in header for n in need)
        counts = {"accepted": 0, "short_rows": 0, "empty_text": 0, "bad_label": 0}
        if ok:
            for r in data:
                if len(r) < len(header):
                    counts["short_rows"] += 1
                elif r[header.index("text")] == "":
                    counts["empty_text"] += 1
                elif kind == "train" and not _label_ok(r[header.index("label")]):
                    counts["bad_label"] += 1
                else:
                    counts["accepted"] += 1
        out[name] = (kind, len(lines), len(data), ok, counts["accepted"], counts["short_rows"], counts["empty_text"], counts["bad_label"])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upload_audit_matches_csv_module(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/upload_lines.parquet").select("file_name", "line_no", "line").collect()]
    want = brute_audit(rows)
    got = {r.file_name: tuple(r)[1:] for r in catalog.upload_file_audit(spark, folder).collect()}
    assert got == want
