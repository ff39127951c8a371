"""File datasets for training: Parquet or header CSV, named case-insensitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from textsieve.operators.columns import check_format


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Timestamps stored without a zone are UTC wall-clock times: make them zoned, whatever the session zone."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampNTZType):
            c = F.make_timestamp(
                F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                F.date_part(F.lit("SECOND"), c), F.lit("UTC"),
            )
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_dataset(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read ``path`` as Parquet (stored schema) or CSV (header, standard quoting, types inferred).

    Any other format name is an error and nothing is read.
    """
    f = check_format(fmt)
    if f == "parquet":
        return utc_timestamps(spark.read.parquet(path))
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


# Reference SQL (DuckDB): the message export as stored.
SCANNED_EXPORT_SQL = "SELECT msg_id, channel, sender, subject, body, label, received_at FROM corpus_rows"
