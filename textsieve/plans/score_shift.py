"""How each list's spam probabilities are spread over time, and how far they move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.plans.prediction_reports import utc_time

#: Size of a day's quantile sketch, some 20 KB at most; shares read from it are right to about 0.003.
SKETCH = 1000
#: Evenly spread shares whose quantiles stand for a whole distribution.
SHARES = [(i + 0.5) / 400 for i in range(400)]


def daily_summaries(preds: DataFrame) -> DataFrame:
    """One row per list and UTC day: list_key, day, scored and a quantile sketch of prob.

    A sketch is of bounded size however many predictions it covers, and is combined where they
    are read. Elements whose ts is no real time are left out.
    """
    timed = preds.where(utc_time(F.col("ts")).isNotNull())
    return timed.groupBy("list_key", F.substring("ts", 1, 10).cast("date").alias("day")).agg(
        F.count("*").alias("scored"), F.kll_sketch_agg_double("prob", SKETCH).alias("sketch")
    )


def period_spread(summaries: DataFrame, period: Column) -> DataFrame:
    """Merge daily summaries into periods of whole days: list_key, period, scored and quantiles at SHARES."""
    days = summaries.groupBy("list_key", period.alias("period")).agg(F.sum("scored").alias("scored"), F.collect_list("sketch").alias("days"))
    merged = F.aggregate(F.slice("days", 2, F.size("days")), F.get("days", F.lit(0)), lambda a, b: F.kll_sketch_merge_double(a, b))
    return days.select("list_key", "period", "scored", merged.alias("sketch")).select(
        "list_key", "period", "scored",
        F.kll_sketch_get_quantile_double("sketch", F.lit([0.1, 0.5, 0.9])).alias("q"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(SHARES)).alias("spread"),
    )


def distance(one: Column, other: Column) -> Column:
    """The greatest difference between the shares of two spreads at or below any value."""

    def below(spread: Column, x: Column) -> Column:
        return F.size(F.filter(spread, lambda v: v <= x))

    gaps = F.transform(F.array_distinct(F.concat(one, other)), lambda x: F.abs(below(one, x) - below(other, x)))
    return F.array_max(gaps) / float(len(SHARES))


def monthly_shift(summaries: DataFrame) -> DataFrame:
    """Per list and month with elements: scored, q10, q50, q90 and the distance to the list's month before (null for the first)."""
    months = period_spread(summaries, F.trunc("day", "month"))
    before = F.lag("spread").over(Window.partitionBy("list_key").orderBy("period"))
    return months.withColumn("before", before).select(
        "list_key", F.col("period").alias("month"), "scored",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("q10", "q50", "q90"))],
        F.when(F.col("before").isNotNull(), distance(F.col("spread"), F.col("before"))).alias("shift"),
    )
