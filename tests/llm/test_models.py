"""Importance resampling and languages: held-out quality, brute force and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from textsieve.llm import importance, language


def test_clean_documents_stay_and_junk_goes(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    drawn = importance.resampled_documents(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    kept = {r.quality: r.kept for r in drawn.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.995 and kept[0] < 0.02


def test_documents_without_labels_are_judged_alike(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    seen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    draw, _ = importance.draw_documents(docs, importance.good_documents(labels.where(seen)))
    rest = docs.join(labels.where(~seen), "doc_id")
    kept = dict(rest.groupBy("quality").agg(F.avg(draw.kept(rest).cast("int"))).collect())
    assert kept[1] > 0.99 and kept[0] < 0.02


def test_draw_of_k_rows(spark, odd_documents, no_documents):
    good = spark.createDataFrame([(7,)], "doc_id bigint")
    draw, rows = importance.draw_documents(odd_documents, good, k=4)
    assert draw.least == sorted((r.key for r in rows.collect()), reverse=True)[3]
    assert odd_documents.where(draw.kept(odd_documents)).count() == rows.where("kept").count() >= 4
    assert odd_documents.where(draw.kept(odd_documents)).columns == odd_documents.columns
    none = spark.createDataFrame([], "doc_id bigint")
    assert odd_documents.where(importance.draw_documents(odd_documents, none)[0].kept(odd_documents)).count() == 10
    assert no_documents.where(importance.draw_documents(no_documents, good)[0].kept(no_documents)).count() == 0


def test_exactly_k_documents_are_drawn_by_chance(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    good = importance.good_documents(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"))
    first, second = ({r.doc_id: r for r in importance.draw_documents(docs, good, 300, seed)[1].collect()} for seed in (1, 2))
    drawn = [{i for i, r in rows.items() if r.kept} for rows in (first, second)]
    assert len(drawn[0]) == len(drawn[1]) == 300 and len(drawn[0] & drawn[1]) < 250
    assert drawn[0] == set(sorted(first, key=lambda i: -first[i].key)[:300])


def test_kth_largest(spark):
    values = [*np.random.default_rng(1).normal(size=300).round(2).tolist(), 1e9, -1e9, 5e-324, 0.0]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    ranked = sorted(values, reverse=True)
    for k in (1, 2, 57, 150, 303, 304, 999):
        assert importance.kth_largest(table, k) == ranked[min(k, len(ranked)) - 1]


def test_noise_draws_in_proportion_to_weight(spark):
    rows = spark.range(20_000).select("id", F.lit("t").alias("text"), F.when(F.col("id") % 2 == 0, F.log(F.lit(3.0))).otherwise(0.0).alias("w"))
    keys = rows.select("id", (F.col("w") + importance.gumbel_noise(F.col("id"), F.col("text"), 3)).alias("key"))
    first = keys.orderBy(F.desc("key")).limit(400).agg(F.avg((F.col("id") % 2 == 0).cast("int"))).first()[0]
    assert 0.68 < first < 0.82


def phrases_by_hand(sample, text):
    """Phrases of text, each the longest that the sample holds, a letter that it lacks being one."""
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_are_the_longest_matches():
    samples = {"x": "abab cab bca abacab", "y": "ccab aab"}
    parser = language.CrossParser(samples)
    texts = ["abacab cab", "ccccc", "b", "a a b"]
    needed, lettered = parser.phrases(texts)
    by_hand = [[phrases_by_hand(samples[k], t) for k in ("x", "y")] for t in texts]
    assert np.allclose(needed * np.array([[len(t)] for t in texts]) / parser.bits, by_hand) and lettered.all()


def test_languages_with_many_letters_are_told_from_short_samples():
    draw = np.random.default_rng(5)
    # Made-up words over the letters of each script.
    scripts = {"zh": (0x4E00, 2500), "ko": (0xAC00, 900), "ja": (0x3041, 80), "ru": (0x430, 32), "en": (0x61, 26), "el": (0x3B1, 17)}
    words = {k: ["".join(map(chr, a + (n * draw.random(4) ** 2).astype(int))) for _ in range(1500)] for k, (a, n) in scripts.items()}
    samples = {k: " ".join(draw.choice(v, 40 if k in ("en", "el") else 2000)) for k, v in words.items()}
    texts = {k: " ".join(draw.choice(v, 60)) for k, v in words.items()}
    assert language.CrossParser(samples).predict(list(texts.values()))[0] == list(texts)


def test_held_out_languages(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("lang is not null")
    found = language.document_languages(spark, tables).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_languages(spark, odd_documents, no_documents):
    samples = {"en": "the long text goes on and twice over it stops", "xx": "zzz qqq"}
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(odd_documents, samples).collect()}
    assert [found[i] for i in (1, 2, 3, 4, 7)] == ["und", "und", "und", "en", "en"]
    assert {r.lang_pred for r in language.predict_languages(odd_documents, {}).collect()} == {"und"}
    assert language.language_samples(no_documents) == {}
    assert set(language.language_samples(odd_documents)) == {"en"}


def test_samples_take_any_text_with_a_letter(spark):
    rows = [(1, "Un sou", "fr"), (2, "12: 30", "fr"), (3, "да", "ru"), (4, None, "ru"), (5, "no one", None)]
    found = language.language_samples(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert found == {"fr": "Un sou", "ru": "да"}


def test_samples_come_from_anywhere_in_a_text(spark):
    rows = [(i, f"{'x' * 50}{i:03}{'y' * 50}", "en") for i in range(60)]
    found = language.language_samples(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), 60, 10)["en"].split("\n")
    assert len(found) == 60 and all(len(p) == 10 for p in found)
    assert "x" * 10 in found and "y" * 10 in found
