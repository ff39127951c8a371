"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result to the session's shared folder and reads it back, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm import exact, importance, packing, sanitise, simhash
from textsieve.llm.tokens import default_tokenizer
from textsieve.session import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like those labelled good; junk goes. Null and blank texts, which hold no junk, stay."""
    good = importance.good_documents(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(importance.draw_documents(docs, good)[0].kept(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each text, with the largest doc_id; of rows that repeat both, or have no id, any one stays."""
    work_dir = new_work_dir(spark, "pipeline-exact")
    found = exact.exact_copies(docs, work_dir)
    # What isn't the only row to stay of its text: rows that go, and rows that share the largest id.
    marks = found.groupBy("doc_id", "text_sha256").agg(F.first("kept").alias("kept"), F.count("*").alias("rows"))
    marks.where(~F.col("kept") | (F.col("rows") > 1)).write.parquet(f"{work_dir}/marks")
    marks = spark.read.schema("doc_id bigint, text_sha256 string, kept boolean, rows bigint").parquet(f"{work_dir}/marks")
    marks = marks.select(F.col("doc_id").alias("mark_id"), F.col("text_sha256").alias("mark_text"), "kept")
    text = F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")), 256)
    same = docs["doc_id"].eqNullSafe(marks["mark_id"]) & (text == marks["mark_text"])
    shared = marks.where("kept")
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    one = docs.join(shared, same).select("mark_id", "mark_text", row).groupBy("mark_id", "mark_text").agg(F.first("row").alias("row"))
    return docs.join(marks, same, "left_anti").unionByName(one.select("row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-copy group, the one with the smallest doc_id; among equal or no ids, one text stays."""
    found = simhash.near_copies(docs, new_work_dir(spark, "pipeline-near"))
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    # Few groups have several rows with the smallest id.
    stays = found.where(first).groupBy("component").agg(F.min("text_hash").alias("stays"), F.count("*").alias("rows")).where("rows > 1")
    tied = found.where(first).join(stays, "component").where("text_hash <> stays")
    gone = found.where(~first).select("doc_id", "text_hash").unionByName(tied.select("doc_id", "text_hash")).distinct()
    gone = gone.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_text"))
    text = F.xxhash64(docs["text"].cast("string"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (text == gone["gone_text"]), "left_anti")


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and what reveals it taken out of their texts."""
    return sanitise.sanitised(docs, new_work_dir(spark, "pipeline-private"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, one row per piece of a document with its ids."""
    return packing.pack_sequences(docs, default_tokenizer(), 2, 4096, new_work_dir(spark, "pipeline-packed"))


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    work_dir = new_work_dir(spark, "pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work_dir}/{place}")
        docs = spark.read.parquet(f"{work_dir}/{place}")
    return docs
