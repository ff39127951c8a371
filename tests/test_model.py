"""Hashing, IDF, split reproducibility and model persistence."""

import json
import math

import pytest
from pyspark.sql import functions as F

from textsieve import catalog
from textsieve.operators import features as feat
from textsieve.operators import model as M
from textsieve.operators.split import assign_side


def test_bucket_examples(spark):
    df = spark.createDataFrame([(t,) for t in ["", "a", "ab", "abc", "abcd", "prize", "straße"]], "tok string")
    df = df.select("tok", F.array("tok").alias("tokens"))
    tf = feat.hashed_counts(df, "tokens", 1 << 14)
    got = {r.tok: r.bucket for r in feat.sparse_entries(tf, "tf", ["tok"]).collect()}
    assert got == {"": 3420, "a": 8803, "ab": 3655, "abc": 7784, "abcd": 9676, "prize": 2437, "straße": 10504}


def test_tokens_and_whitespace(spark):
    texts = ["a  b", " A b ", "a\tb\n", "", " ", "Привет МИР!"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    toks = {r.i: list(r.tokens) for r in feat.tokenize(df).collect()}
    assert toks == {0: ["a", "", "b"], 1: ["", "a", "b"], 2: ["a", "b"], 3: [""], 4: [], 5: ["привет", "мир!"]}
    clean = {r.i: r.t for r in df.select("i", feat.collapse_whitespace(F.col("text")).alias("t")).collect()}
    assert clean[0] == "a b" and clean[1] == " A b " and clean[2] == "a b "


def test_document_frequency_and_idf(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(0, Vectors.sparse(4, {0: 1.0, 1: 2.0})), (1, Vectors.sparse(4, {0: 1.0, 2: 1.0})), (2, Vectors.sparse(4, {0: 1.0, 2: 1.0}))]
    df = spark.createDataFrame(rows, ["doc", "tf"])
    long = feat.sparse_entries(df, "tf", ["doc"])
    got = {r.bucket: (r.df, r.idf) for r in feat.document_frequencies(long, F.lit(3)).collect()}
    assert got[0] == (3, pytest.approx(0.0))
    assert got[1][1] == pytest.approx(math.log(4 / 2))
    assert got[2][1] == pytest.approx(math.log(4 / 3))


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("id"), F.lit("t").alias("text"), (F.col("id") % 2).alias("label"))
    a = {r.id: r.side for r in assign_side(df.repartition(1), ["id", "text", "label"], 0.2).collect()}
    b = {r.id: r.side for r in assign_side(df.repartition(7), ["id", "text", "label"], 0.2).collect()}
    assert a == b
    n_test = sum(1 for s in a.values() if s == "test")
    assert abs(n_test - 400) <= 4 * math.sqrt(0.16 * 2000) + 1
    with pytest.raises(ValueError):
        assign_side(df, ["id"], 1.0)


def test_saved_model_scores_like_the_fitted_one(spark, scratch):
    # Made-up messages for the test.
    rows = [(str(i), ("win cash prize now " if i % 3 == 0 else "see you at lunch ") + str(i), 1 if i % 3 == 0 else 0) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, text string, label int")
    fitted = M.fit(df, M.LIST_PRESET)
    before = {r.id: r.margin for r in M.score(fitted, df).collect()}
    path = M.save(fitted, f"{scratch}/model")
    M.save(fitted, path)
    after = {r.id: r.margin for r in M.score(M.load(path), df).collect()}
    for k, v in before.items():
        assert after[k] == pytest.approx(v, rel=1e-12)


def test_map_columns_when_the_text_column_is_named_id(spark):
    from textsieve.operators.columns import map_columns

    # Made-up rows for the test: the text lives in a column called "id".
    df = spark.createDataFrame([(7, "hello there", 0.9), (8, "win now", 1.0), (None, None, None)], "key bigint, id string, y double")
    got = [tuple(r) for r in map_columns(df, "key", "id", "y").collect()]
    assert got == [("7", "hello there", 0), ("8", "win now", 1), (None, None, None)]
    with pytest.raises(ValueError):
        map_columns(df, "key", "body", "y")


def test_encoding_refuses_non_finite_numbers_and_keeps_non_ascii(spark):
    from textsieve.operators.columns import encode_json

    ok = spark.createDataFrame([("1", "привет \"q\"", 1.5)], "id string, text string, score double")
    payload = ok.select(encode_json(ok, ["id", "text", "score"]).alias("p")).first().p
    assert "привет" in payload
    assert json.loads(payload) == {"id": "1", "text": "привет \"q\"", "score": 1.5}
    bad = spark.createDataFrame([("2", "x", float("nan"))], "id string, text string, score double")
    with pytest.raises(Exception, match="non-finite"):
        bad.select(encode_json(bad, ["id", "text", "score"])).collect()


def test_regression_learns_from_every_list(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert catalog.logreg_fit(spark, tables).first().rows_fit == catalog.labelled_records_job(spark, tables).count()


def test_summary_of_the_quarantine_that_training_writes(spark, scratch):
    from textsieve.plans import list_reports, training
    from textsieve.sources.lists import StatusLog

    rows = [("t:train", i, f'{{"id": "{i}", "text": "word {i % 4}", "label": {i % 2}}}') for i in range(30)] + [("t:train", 30, "{bad")]
    lists = spark.createDataFrame(rows, "list_key string, pos bigint, payload string")
    for run in ("one", "two"):
        training.train_from_list(spark, lists, "t:train", f"{scratch}/model", StatusLog(spark, f"{scratch}/log"), run, quarantine_dir=f"{scratch}/bad/{run}")
    found = list_reports.quarantine_summary(spark.read.parquet(f"{scratch}/bad/*")).collect()
    assert sum(r.new_elements for r in found) == 1 and {(r.list_key, r.reason) for r in found} == {("t:train", "unparsable")}
