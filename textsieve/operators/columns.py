"""Shaping datasets into (id, text, label): column mapping, generated ids, label casts, JSON encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

SUPPORTED_FORMATS = ("csv", "parquet")


def check_format(fmt: str) -> str:
    """The format name in lower case; anything but csv or parquet is an error."""
    f = fmt.lower()
    if f not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use csv or parquet")
    return f


def require_columns(df: DataFrame, needed: list[str]) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")


def truncated_label(col: F.Column, dtype) -> F.Column:
    """A raw label as an integer truncated toward zero (null stays null; text goes through the numeric rule)."""
    if isinstance(dtype, StringType):
        t = F.regexp_replace(col, r"^\s+|\s+$", "")
        d = F.when(t.rlike(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"), t.try_cast("double"))
        return F.when(F.abs(d) < 2147483648.0, d.cast("long")).cast("int")
    if isinstance(dtype, BooleanType):
        return F.lit(None).cast("int")
    if isinstance(dtype, NumericType):
        d = col.cast("double")
        return F.when(F.abs(d) < 2147483648.0, d.cast("long")).cast("int")
    return F.lit(None).cast("int")


def map_columns(df: DataFrame, id_col: str | None, text_col: str, label_col: str) -> DataFrame:
    """Map caller-named columns to id (string), text (string), label (int, truncated); drop the rest.

    One ``select`` builds all three, so a text column that is itself named
    ``id`` is read before anything is renamed. Without an id column, ids are
    generated (see ``surrogate_ids``).
    """
    require_columns(df, [text_col, label_col])
    types = {f.name: f.dataType for f in df.schema.fields}
    id_expr = F.col(id_col).cast("string") if id_col and id_col in df.columns else _surrogate()
    return df.select(
        id_expr.alias("id"),
        F.col(text_col).cast("string").alias("text"),
        truncated_label(F.col(label_col), types[label_col]).alias("label"),
    )


def _surrogate() -> F.Column:
    return F.monotonically_increasing_id().cast("string")


def surrogate_ids(df: DataFrame) -> DataFrame:
    """Add a unique string ``id`` to every row (unique across the whole output, not consecutive)."""
    return df.select(_surrogate().alias("id"), *df.columns)


def encode_json(df: DataFrame, cols: list[str]) -> F.Column:
    """JSON object text of the given columns; non-ASCII stays literal, nulls are written.

    A non-finite double anywhere in the record raises an error for that
    record instead of writing the text NaN.
    """
    doubles = [c for c in cols if dict(df.dtypes)[c] in ("double", "float")]
    guard = F.lit(True)
    for c in doubles:
        guard = guard & (F.col(c).isNull() | ~(F.isnan(c) | (F.abs(F.col(c)) == float("inf"))))
    payload = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return F.when(guard, payload).otherwise(F.raise_error(F.lit("non-finite number in record")))


# Reference SQL (DuckDB) for mapping the message export: msg_id, body and a truncated label.
MAPPED_EXPORT_SQL = """
SELECT CAST(msg_id AS VARCHAR) AS id, body AS text,
       CASE WHEN abs(label) < 2147483648 THEN CAST(trunc(label) AS INTEGER) END AS label
FROM corpus_rows
"""
