"""Text features: whitespace collapsing, tokens, hashed term counts, IDF and TF-IDF.

The fitted model uses MLlib's stages (``Tokenizer``, ``HashingTF``, ``IDF``).
For reports the sparse vectors are unpacked into long form
``(..., bucket, value)`` straight from their stored indices, never densified.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, SQLTransformer, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def collapse_whitespace(text: Column) -> Column:
    """Each maximal run of whitespace becomes one space; nothing is trimmed."""
    return F.regexp_replace(text, WHITESPACE_RUN, " ")


def whitespace_stage(input_col: str = "text", output_col: str = "clean_text") -> SQLTransformer:
    """Whitespace collapsing as a model stage, so it is saved with the model. A null text counts as empty."""
    return SQLTransformer(
        statement=f"SELECT *, regexp_replace(coalesce(`{input_col}`, ''), '[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+', ' ') AS `{output_col}` FROM __THIS__"
    )


def tokenize(df: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Lower-case and split at each whitespace character (MLlib ``Tokenizer``).

    A null text counts as empty: the optimizer may run this before a filter that drops such rows.
    """
    return Tokenizer(inputCol=text_col, outputCol=out).transform(df.withColumn(text_col, F.coalesce(text_col, F.lit(""))))


def hashed_counts(df: DataFrame, tokens_col: str, num_features: int, out: str = "tf") -> DataFrame:
    """Raw token counts per hash bucket (MLlib ``HashingTF``: MurmurHash3 x86-32, seed 42)."""
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features).transform(df)


def hashed_entries(records: DataFrame, num_features: int) -> DataFrame:
    """``records`` with their text as ``indices`` and ``values`` of its hashed token counts."""
    stages = [whitespace_stage(), Tokenizer(inputCol="clean_text", outputCol="tokens"), HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)]
    tf = F.unwrap_udt("tf")
    kept = [c for c in records.columns if c != "text"]
    return Pipeline(stages=stages).fit(records).transform(records).select(*kept, tf["indices"].alias("indices"), tf["values"].alias("values"))


def sparse_entries(df: DataFrame, vector_col: str, keep: list[str], value_name: str = "value") -> DataFrame:
    """Long form of a sparse vector column: ``keep`` columns plus bucket and value, one row per stored entry."""
    u = F.unwrap_udt(F.col(vector_col))
    return df.select(*keep, F.inline(F.arrays_zip(u["indices"].alias("bucket"), u["values"].alias(value_name))))


def document_frequencies(tf_long: DataFrame, doc_count: Column) -> DataFrame:
    """Per bucket: df (documents hitting it) and idf = ln((N + 1) / (df + 1)).

    ``tf_long`` has one row per document and bucket; ``doc_count`` is N.
    """
    return tf_long.groupBy("bucket").agg(F.count(F.lit(1)).alias("df")).select(
        F.col("bucket").cast("int").alias("bucket"),
        F.col("df").cast("bigint").alias("df"),
        F.log((doc_count + F.lit(1)) / (F.col("df") + F.lit(1))).alias("idf"),
    )
