"""Laws the jobs must satisfy, checked on the given tables (sf0.01)."""

import csv
import io
import json
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from textsieve import catalog
from textsieve.operators.features import collapse_whitespace, tokenize


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_csv_records_match_csv_module(spark, folder):
    files = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/upload_lines.parquet").collect():
        files[r.file_name].append((r.line_no, r.line))
    want = {}
    for name, lines in files.items():
        content = ("\n".join(l for _, l in sorted(lines)) + "\n").removeprefix("\ufeff")
        recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        header = recs[0]
        if "id" not in header or "text" not in header:
            continue
        for i, r in enumerate(recs[1:], start=1):
            def get(n):
                k = header.index(n) if n in header else None
                return r[k] if k is not None and k < len(r) else None
            want[(name, i)] = (get("id"), get("text"), get("label"))
    got = {(r.file_name, r.rec_no): (r.id, r.text, r.label) for r in catalog.scan_csv_records(spark, folder).collect()}
    assert got == want


def test_split_bounds_and_content_law(spark, folder):
    sides = catalog.train_test_split(spark, folder)
    lab = catalog.labelled_records_job(spark, folder)
    joined = sides.join(lab, ["list_key", "pos"])
    per = joined.groupBy("list_key").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("side") == "test").cast("int")).alias("t")).collect()
    for r in per:
        assert abs(r.t - 0.2 * r.n) <= 4 * math.sqrt(0.16 * r.n) + 1
    same = joined.groupBy("id", "text", "label").agg(F.countDistinct("side").alias("k"))
    assert same.where(F.col("k") > 1).count() == 0


def test_hashed_counts_sum_to_token_counts(spark, folder):
    tf = catalog.hashing_tf(spark, folder).groupBy("list_key", "pos").agg(F.sum("count").alias("c"))
    toks = catalog.unlabelled_records_job(spark, folder).select("list_key", "pos", "text")
    t = tokenize(toks.withColumn("clean", collapse_whitespace(F.col("text"))), "clean", "tokens")
    n = t.select("list_key", "pos", F.size("tokens").alias("n"))
    bad = n.join(tf, ["list_key", "pos"], "left").where(F.coalesce(F.col("c"), F.lit(0.0)) != F.col("n"))
    assert bad.count() == 0


def test_tfidf_is_count_times_idf(spark, folder):
    idf = catalog.idf_fit(spark, folder)
    n = catalog.labelled_records_job(spark, folder).count()
    tf = catalog.hashing_tf(spark, folder)
    v = catalog.tfidf(spark, folder)
    j = v.join(tf, ["list_key", "pos", "bucket"]).join(idf, "bucket", "left")
    expected = F.col("count") * F.coalesce(F.col("idf"), F.lit(math.log(n + 1)))
    assert j.where(F.abs(F.col("value") - expected) > 1e-9).count() == 0
    assert j.count() == tf.count() == v.count()


def test_score_and_prediction_laws(spark, folder):
    s = catalog.logreg_score(spark, folder)
    assert s.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0
    assert s.where(F.col("pred") != (F.col("prob") > 0.5).cast("int")).count() == 0
    assert s.where(F.abs(F.col("prob") - 1 / (1 + F.exp(-F.col("margin")))) > 1e-12).count() == 0
    p = catalog.positive_probability(spark, folder)
    assert p.where(F.abs(F.col("prob0") + F.col("prob1") - 1) > 1e-12).count() == 0
    for r in catalog.prediction_records(spark, folder).collect():
        back = json.loads(r.payload)
        assert back == {"id": r.id, "pred": r.pred, "prob": r.prob, "ts": "2026-07-01T12:00:00Z"}


def test_encoded_payloads_parse_back(spark, folder):
    src = spark.read.parquet(f"{folder}/corpus_rows.parquet")
    want = {}
    for r in src.collect():
        if r.body is not None and r.label is not None and -1 < r.label < 2:
            key = r.msg_id
            want.setdefault(key, []).append((None if r.msg_id is None else str(r.msg_id), r.body, int(r.label)))
    got = {}
    for r in catalog.encode_records(spark, folder).collect():
        p = json.loads(r.payload)
        assert set(p) == {"id", "text", "label"}
        got.setdefault(r.msg_id, []).append((p["id"], p["text"], p["label"]))
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in want.items()}


def _tokens(text):
    # Lower-case, split at each whitespace character, drop trailing empty tokens;
    # a text without whitespace (the empty text too) is one token.
    parts = re.split(r"[ \t\n\x0b\x0c\r]", text.lower())
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_match_the_rule(spark, folder):
    got = {(r.list_key, r.pos): list(r.tokens) for r in catalog.tokenize(spark, folder).collect()}
    texts = {(r.list_key, r.pos): r.text for r in catalog.unlabelled_records_job(spark, folder).collect()}
    checked = 0
    for k, text in texts.items():
        # Dotted capital I and final sigma lower-case differently between engines; the rule leaves them open.
        if "İ" in text or "Σ" in text:
            continue
        assert got[k] == _tokens(text), text
        checked += 1
    assert checked > 0.9 * len(texts)


def _murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    c1, c2, h, n = 0xCC9E2D51, 0x1B873593, seed, len(data)

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    # The 1-3 tail bytes (unsigned, little-endian) form one block that is mixed into h by xor only.
    tail = data[n - n % 4 :]
    if tail:
        k = int.from_bytes(tail, "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_buckets_match_murmur3(spark, folder):
    from textsieve.operators import features as feat

    toks = catalog.tokenize(spark, folder).select(F.explode("tokens").alias("tok")).distinct()
    tf = feat.hashed_counts(toks.select("tok", F.array("tok").alias("tokens")), "tokens", 1 << 14)
    got = {r.tok: r.bucket for r in feat.sparse_entries(tf, "tf", ["tok"]).collect()}
    assert len(got) > 1000
    for tok, bucket in got.items():
        assert _murmur3_x86_32(tok.encode("utf-8")) % (1 << 14) == bucket, tok


def test_inferred_csv_types_and_values(spark, folder):
    files = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/upload_lines.parquet").collect():
        files[r.file_name].append((r.line_no, r.line))
    rows = []
    for name, lines in files.items():
        content = ("\n".join(l for _, l in sorted(lines)) + "\n").removeprefix("\ufeff")
        recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        if recs[0] != ["id", "text", "label"]:
            continue
        for i, r in enumerate(recs[1:], start=1):
            vals = [(r[k] if k < len(r) else None) or None for k in range(3)]
            rows.append((name, i, *vals))
    num = re.compile(r"\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*")
    kinds = []
    for c in range(3):
        present = [r[2 + c] for r in rows if r[2 + c] is not None]
        whole = all(re.fullmatch("[+-]?[0-9]+", v) for v in present)
        kinds.append("integer" if whole else "double" if all(num.fullmatch(v) for v in present) else "string")
    plain = [lambda v, k=k: str(int(v)) if v is not None and k == "integer" else v for k in kinds]
    want = [(r[0], r[1], *kinds, *[f(v) for f, v in zip(plain, r[2:])]) for r in rows]
    got = catalog.scan_csv_inferred(spark, folder)
    assert got.columns == ["file_name", "rec_no", "id_type", "text_type", "label_type", "id", "text", "label"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_stored_idf_matches_document_counts(spark, folder):
    from textsieve.operators import features as feat
    from textsieve.operators.records import labelled_records

    stored = {r.bucket: (r.df, r.idf) for r in catalog.save_model(spark, folder).collect()}
    assert sorted(stored) == list(range(1 << 14))
    lab = labelled_records(spark.read.parquet(f"{folder}/train_list.parquet")).where(F.col("list_key") == "mailgate:train")
    n = lab.count()
    toks = feat.tokenize(lab.withColumn("c", feat.collapse_whitespace(F.col("text"))), "c", "tokens")
    long = feat.sparse_entries(feat.hashed_counts(toks, "tokens", 1 << 14), "tf", ["pos"])
    dfs = {r.bucket: r.df for r in feat.document_frequencies(long, F.lit(n)).collect()}
    for b, (df, idf) in stored.items():
        assert df == dfs.get(b, 0)
        assert idf == pytest.approx(math.log((n + 1) / (df + 1)))


def test_surrogate_ids_are_unique_and_rows_whole(spark, folder):
    out = catalog.surrogate_id(spark, folder)
    src = spark.read.parquet(f"{folder}/corpus_rows.parquet")
    assert out.count() == src.count()
    assert out.where(F.col("id").isNull()).count() == 0
    assert out.select("id").distinct().count() == out.count()
    assert sorted(map(repr, out.select("body", "label").collect())) == sorted(map(repr, src.select("body", "label").collect()))
