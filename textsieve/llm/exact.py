"""Exact copies of whole texts, found through an extendible-hash index on shared files.

A text's key is its 64-bit hash. The directory doubles, one more bit of the key at
a time, until every bucket holds at most ``capacity`` keys; only overfull
buckets split. Each bucket belongs to one task, which takes a range of keys,
compares their texts byte for byte and chains different ones with the same key.
A text that fills a large part of the table is combined where it is read, so its
owner gets few rows. Rows are then looked up in their buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.session import new_work_dir

#: Keys in a bucket. Its owner reads their texts.
CAPACITY = 25_000
#: Tasks that own buckets, at most.
OWNERS = 50_000
#: A text in more than one of this many rows is combined before it is sent.
HOT = 10_000
DIRECTORY = "rows bigint, depth int, buckets array<int>"
INDEX = "bucket int, key bigint, link int, text_sha256 string, keep_id bigint, group_size bigint"


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def _prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("bigint")


def _bucket(key: Column, depth: int, buckets: list[int]) -> Column:
    """The bucket that a directory names for a key's first bits."""
    # A literal of one number per prefix.
    return F.get(F.split(F.lit(",".join(map(str, buckets))), ",").cast("array<int>"), _prefix(key, depth).cast("int"))


def directory(counts: dict[int, int], depth: int, capacity: int) -> list[int]:
    """Bucket of each prefix of ``depth`` bits, from the entries under each; neighbours share one while it has room."""
    buckets: list[int] = []

    def split(first: int, size: int) -> None:
        held = sum(counts.get(p, 0) for p in range(first, first + size))
        if held <= capacity or size == 1:
            buckets.extend([buckets[-1] + 1 if buckets else 0] * size)
        else:
            split(first, size // 2)
            split(first + size // 2, size // 2)

    split(0, 1 << depth)
    return buckets


def _hot(rows: Column, total: int) -> Column:
    """Marks a group with more than one in HOT of all rows; there are fewer than HOT such groups."""
    return rows * HOT > F.lit(total)


def build_index(docs: DataFrame, path: str, capacity: int = CAPACITY) -> None:
    """Write the index of the texts of ``docs`` to a new shared folder: one entry per different text.

    An entry holds its bucket, key, place in the key's chain, digest, the largest
    doc_id with that text and the number of rows that hold it. A null text counts as empty.
    The folder ``directory`` holds the number of rows, the bits of a prefix and the bucket of each.
    """
    spark = docs.sparkSession
    text = _text(docs)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("keep_id"), F.xxhash64(text).alias("key"), text.alias("text"))
    rows.groupBy("key").agg(F.count("*").alias("rows")).write.parquet(f"{path}/keys")
    keys = spark.read.schema("key bigint, rows bigint").parquet(f"{path}/keys")
    held, total = keys.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    depth = max(0, (held // capacity).bit_length())
    while True:
        counts = dict(keys.groupBy(_prefix(F.col("key"), depth)).count().collect())
        if max(counts.values(), default=0) <= capacity:
            break
        depth += 1
    buckets = directory(counts, depth, capacity)
    spark.createDataFrame([(total, depth, buckets)], DIRECTORY).write.parquet(f"{path}/directory")

    # Texts with very many copies are combined where they are read; all others go to their bucket's owner as they are.
    hot = F.broadcast(keys.where(_hot(F.col("rows"), total)).select("key"))
    size = F.count("*").alias("group_size")
    combined = rows.join(hot, "key", "left_semi").groupBy("key", "text").agg(F.max("keep_id").alias("keep_id"), size)
    others = rows.join(hot, "key", "left_anti").select("key", "text", "keep_id", F.lit(1).cast("bigint").alias("group_size"))
    owners = min(buckets[-1] + 1, OWNERS)
    owner = F.floor(F.col("bucket").cast("bigint") * owners / F.lit(buckets[-1] + 1)).cast("int")
    sent = combined.unionByName(others).withColumn("bucket", _bucket(F.col("key"), depth, buckets)).withColumn("owner", owner)
    # Grouping by the whole text compares bytes; it and the chains need no further shuffle.
    chain = Window.partitionBy("owner", "bucket", "key").orderBy("text_sha256")
    (
        sent.repartitionById(owners, F.col("owner"))
        .groupBy("owner", "bucket", "key", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("owner", "bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        .withColumn("link", F.row_number().over(chain))
        .select("bucket", "key", "link", "text_sha256", "keep_id", "group_size")
        .write.parquet(f"{path}/buckets")
    )


def look_up(docs: DataFrame, path: str) -> DataFrame:
    """Rows of ``docs`` with what an index holds of their texts: doc_id, keep_id, group_size, kept, text_sha256.

    ``kept`` marks the row that stays of each group of equal texts, the one with
    the largest doc_id. Rows that repeat that id too share its mark; a row without
    an id stays only where no copy has one. Other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    total, depth, buckets = spark.read.schema(DIRECTORY).parquet(f"{path}/directory").first()
    index = spark.read.schema(INDEX).parquet(f"{path}/buckets").drop("link")
    text, names = _text(docs), ["bucket", "key", "text_sha256"]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    rows = rows.withColumn("bucket", _bucket(F.col("key"), depth, buckets))
    # Entries with very many rows are few, so they are sent to the rows; these then need no partner and are spread by id.
    hot = _hot(F.col("group_size"), total)
    known = rows.join(F.broadcast(index.where(hot).withColumnsRenamed({"keep_id": "hot_id", "group_size": "hot_size"})), names, "left")
    found = F.col("hot_size").isNotNull()
    sought = known.withColumns({
        "digest": F.col("text_sha256"),
        "text_sha256": F.when(~found, F.col("text_sha256")),
        "key": F.when(found, F.xxhash64("doc_id")).otherwise(F.col("key")),
    })
    keep_id = F.when(found, F.col("hot_id")).otherwise(F.col("keep_id"))
    return sought.join(index.where(~hot), names, "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("hot_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def exact_copies(docs: DataFrame, work_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Index the texts of ``docs`` in a new shared folder and look every row up in it."""
    build_index(docs, work_dir, capacity)
    return look_up(docs, work_dir)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the newest one with the very same text and whether it stays."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "text-index"))
