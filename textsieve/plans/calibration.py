"""Spam probabilities corrected to how often such messages really are spam."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators.metrics import materialize
from textsieve.plans.list_reports import tenant_of

#: Parts that each tenant's predictions are dealt to.
PARTS = 32
POOLS = "tenant string, low double, high double, ones double, rows double"


def pooled(low: np.ndarray, high: np.ndarray, ones: np.ndarray, rows: np.ndarray) -> list[tuple]:
    """Merge neighbouring pools, in order of their scores, until the share of ones rises from each to the next."""
    out: list[list] = []
    for pool in zip(low, high, ones, rows, strict=True):
        out.append(list(pool))
        while len(out) > 1 and out[-2][2] * out[-1][3] >= out[-1][2] * out[-2][3]:
            _, end, more, n = out.pop()
            out[-1][1:] = end, out[-1][2] + more, out[-1][3] + n
    return out


def _pool(table: pd.DataFrame) -> pd.DataFrame:
    table = table.sort_values("low")
    found = pd.DataFrame(pooled(*(table[c].to_numpy() for c in ("low", "high", "ones", "rows"))), columns=["low", "high", "ones", "rows"])
    found.insert(0, "tenant", table["tenant"].iloc[0])
    return found


def isotonic_pools(rows: DataFrame) -> DataFrame:
    """Per tenant the never falling function of score that is nearest the labels of ``rows`` (tenant, label, score), in least squares.

    It is level from ``low`` to ``high`` of each pool, at ones / rows. Ranges of scores are pooled
    first, each in its own task, and then their pools, which gives the same as pooling all at once; so
    a tenant's rows never meet in one task.
    """
    scores = rows.groupBy("tenant", F.col("score").alias("low")).agg(F.sum("label").cast("double").alias("ones"), F.count("*").cast("double").alias("rows"))
    ranged = materialize(scores.repartitionByRange("tenant", "low").withColumn("range", F.spark_partition_id()))
    parts = ranged.withColumn("high", F.col("low")).groupBy("tenant", "range").applyInPandas(lambda t: _pool(t), POOLS)
    return parts.groupBy("tenant").applyInPandas(lambda t: _pool(t), POOLS)


def calibrated_probabilities(preds: DataFrame, rows: DataFrame) -> DataFrame:
    """Every element of ``preds`` with its prob corrected by its tenant's evaluation rows (tenant, label, score).

    Between neighbouring pools the correction runs straight, beyond the outermost it stays
    level. Elements of tenants without evaluation rows, or of other lists, get null.
    """
    tenant = F.when(F.col("list_key").endswith(":predictions"), tenant_of())
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    knots = isotonic_pools(rows).groupBy("tenant").agg(F.sort_array(F.collect_list(F.struct("low", "high", (F.col("ones") / F.col("rows")).alias("share")))).alias("pools"))
    knots = materialize(knots).select("tenant", parts, "pools")
    dealt = preds.select("list_key", "pos", "id", "prob", tenant.alias("tenant"), F.pmod(F.xxhash64("list_key", "pos"), F.lit(PARTS)).cast("int").alias("part"))

    def corrected(elements: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if len(found):
            pools = found["pools"].iloc[0]
            at = np.array([p[end] for p in pools for end in ("low", "high")])
            elements["calibrated"] = np.interp(elements["prob"], at, np.repeat([p["share"] for p in pools], 2))
        else:
            elements["calibrated"] = None
        return elements[["list_key", "pos", "id", "prob", "calibrated"]]

    known = dealt.where("tenant is not null").groupBy("tenant", "part").cogroup(knots.groupBy("tenant", "part"))
    out = known.applyInPandas(corrected, "list_key string, pos bigint, id string, prob double, calibrated double")
    return out.unionByName(dealt.where("tenant is null").drop("tenant", "part"), allowMissingColumns=True)
