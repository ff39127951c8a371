"""Spam probabilities above which messages are flagged, chosen so that few good messages are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators.metrics import materialize
from textsieve.operators.ordering import running_totals
from textsieve.plans.prediction_reports import EVALUATION_ROWS_SQL

#: Good messages, in a hundred, that may be lost at most.
LOST_PERCENT = 1
#: The cut-off that predictions were made with.
CURRENT = 0.5


def flag_thresholds(rows: DataFrame, lost_percent: int = LOST_PERCENT) -> DataFrame:
    """The least threshold of each tenant in ``rows`` (tenant, label, score) that loses few enough good messages.

    Messages whose score exceeds the threshold are flagged; it is 0 or one of the tenant's scores.
    ``lost`` and ``caught`` count the good and spam rows beyond it, ``lost_now`` and
    ``caught_now`` those beyond 0.5. Tenants without good rows get no threshold. Rows are
    counted by score before they are ordered, and the order is cut into ranges, so a tenant
    with most of all rows is spread over tasks.
    """
    good, spam = (F.sum((F.col("label") == v).cast("bigint")).alias(name) for v, name in ((0, "good_at"), (1, "spam_at")))
    scores = rows.groupBy("tenant", "score").agg(good, spam)
    zero = scores.select("tenant", F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("good_at"), F.lit(0).cast("bigint").alias("spam_at"))
    scores = scores.unionByName(zero.distinct()).groupBy("tenant", "score").agg(F.sum("good_at").alias("good_at"), F.sum("spam_at").alias("spam_at"))
    ranged = materialize(scores.repartitionByRange("tenant", "score").withColumn("range", F.spark_partition_id()))
    summed = running_totals(
        ranged, ["tenant"], ["score"], {"good_to": "good_at", "spam_to": "spam_at"}, [F.col("range")],
        group_totals={"good": "good_to", "spam": "spam_to"},
    )
    lost, caught = F.col("good") - F.col("good_to"), F.col("spam") - F.col("spam_to")
    allowed = (F.col("good") > 0) & (lost * 100 <= F.col("good") * lost_percent)
    beyond = F.col("score") > CURRENT
    return (
        summed.groupBy("tenant")
        .agg(
            F.max("good").alias("good"),
            F.max("spam").alias("spam"),
            F.min(F.when(allowed, F.struct("score", lost.alias("lost"), caught.alias("caught")))).alias("cut"),
            F.sum(F.when(beyond, F.col("good_at")).otherwise(0)).alias("lost_now"),
            F.sum(F.when(beyond, F.col("spam_at")).otherwise(0)).alias("caught_now"),
        )
        .select("tenant", "good", "spam", F.col("cut.score").alias("threshold"), "cut.lost", "cut.caught", "lost_now", "caught_now")
    )


# Reference SQL (DuckDB, tables as views under their names).
FLAG_THRESHOLDS_SQL = EVALUATION_ROWS_SQL + """
, cuts AS (SELECT DISTINCT tenant, score FROM ev UNION SELECT DISTINCT tenant, 0.0 FROM ev),
tried AS (
  SELECT c.tenant, c.score, count(*) FILTER (WHERE label = 0) AS good, count(*) FILTER (WHERE label = 1) AS spam,
         count(*) FILTER (WHERE label = 0 AND ev.score > c.score) AS lost, count(*) FILTER (WHERE label = 1 AND ev.score > c.score) AS caught,
         count(*) FILTER (WHERE label = 0 AND ev.score > 0.5) AS lost_now, count(*) FILTER (WHERE label = 1 AND ev.score > 0.5) AS caught_now
  FROM cuts c JOIN ev ON c.tenant = ev.tenant GROUP BY c.tenant, c.score)
SELECT tenant, any_value(good) AS good, any_value(spam) AS spam,
       min(score) FILTER (WHERE good > 0 AND 100 * lost <= good) AS threshold,
       arg_min(lost, score) FILTER (WHERE good > 0 AND 100 * lost <= good) AS lost,
       arg_min(caught, score) FILTER (WHERE good > 0 AND 100 * lost <= good) AS caught,
       any_value(lost_now) AS lost_now, any_value(caught_now) AS caught_now
FROM tried GROUP BY tenant
"""
