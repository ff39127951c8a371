"""Connected components of links between values, without ever holding a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node reachable.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them, until every component is a star around its root. Rounds are
    written to the shared folder ``work_dir``, which also cuts the lineage.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema("a bigint, b bigint").parquet(f"{work_dir}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # b is always the smaller end.
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, turn = None, 0
    while (now := state(edges)) != before:
        before, turn = now, turn + 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("root"))
        pairs = F.array(F.struct(F.col("b").alias("a"), F.col("root").alias("b")), F.struct("a", F.col("root").alias("b")))
        drawn = hung.join(smallest, "a").select(F.inline(pairs)).where("a <> b").distinct()
        edges = stored(drawn, f"turn-{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
