"""Binary classification metrics per group, computed as distributed aggregations.

Input rows carry group columns, an integer ``label`` (0/1), a numeric
``score`` and an integer ``prediction`` (0/1).

* accuracy: share of rows with prediction = label.
* weighted F1: sum over classes 0 and 1 of support share times that class's
  F1 = 2TP / (2TP + FP + FN); a zero denominator contributes 0.
* exact ROC AUC: over label-1/label-0 pairs, the share where the label-1 row
  scores higher, ties counting half; null without both classes.
* binned ROC AUC: the same curve through at most ~1000 groups of consecutive
  distinct scores, as an evaluator with 1000 bins draws it.

The AUCs need, for each distinct score, how many label-0 rows score lower.
That running count is taken over distinct scores dealt to partitions by range,
so a group holding most of the data is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.operators.ordering import running_totals

def confusion_metrics(df: DataFrame, groups: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, p, q, accuracy and support-weighted F1 per group."""
    l, pr = F.col(label), F.col(prediction)
    agg = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(l == 1, 1).otherwise(0)).alias("p"),
        F.sum(F.when(l == 0, 1).otherwise(0)).alias("q"),
        F.sum(F.when((l == 1) & (pr == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((l == 0) & (pr == 1), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((l == 1) & (pr == 0), 1).otherwise(0)).alias("fn"),
        F.sum(F.when((l == 0) & (pr == 0), 1).otherwise(0)).alias("tn"),
    )

    def f1(tp, fp, fn):
        den = 2 * F.col(tp) + F.col(fp) + F.col(fn)
        return F.when(den > 0, 2 * F.col(tp) / den).otherwise(F.lit(0.0))

    n = F.col("n")
    return agg.select(
        *groups,
        "n",
        "p",
        "q",
        ((F.col("tp") + F.col("tn")) / n).alias("accuracy"),
        ((F.col("p") / n) * f1("tp", "fp", "fn") + (F.col("q") / n) * f1("tn", "fn", "fp")).alias("f1"),
    )


def _keyed(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped computation a constant key, so joins below always have one."""
    if groups:
        return df, list(groups)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def materialize(df: DataFrame) -> DataFrame:
    """Write a table that feeds several branches of a plan to the session's checkpoint folder.

    Reading it back keeps the input's lineage (decoding, joins) from being
    computed once per branch, and cuts that lineage for recovery.
    """
    from textsieve.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _score_counts(df: DataFrame, groups: Sequence[str], label: str, score: str) -> DataFrame:
    """Distinct scores per group with their label counts and ascending rank among distinct scores."""
    per = df.groupBy(*groups, F.col(score).alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("_pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("_neg"),
    ).withColumn("_one", F.lit(1))
    # Partitions follow the order of scores, so each is a block; their number is the session's to choose.
    per = materialize(per.repartitionByRange(*groups, "_s").withColumn("_range", F.spark_partition_id()))
    return running_totals(
        per, groups, ["_s"], {"_neg_below": "_neg", "_rank": "_one"}, [F.col("_range")], inclusive=False
    ).drop("_range", "_one")


def exact_auc(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """p, q and exact ROC AUC (ties half) per group."""
    out_groups = list(groups)
    df, groups = _keyed(df, groups)
    per = _score_counts(df, groups, label, score)
    agg = per.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_num"),
        F.sum("_pos").cast("bigint").alias("p"),
        F.sum("_neg").cast("bigint").alias("q"),
    )
    return agg.select(
        *out_groups, "p", "q",
        F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("_num") / (F.col("p").cast("double") * F.col("q"))).alias("auc"),
    )


def score_bins(df: DataFrame, groups: Sequence[str], label: str, score: str, num_bins: int) -> DataFrame:
    """Groups of consecutive distinct scores, at most about ``num_bins`` per group, from the highest scores (``_c`` 0) down.

    ``_cp`` and ``_cn`` count a bin's labels, and ``_won`` the pairs that its label-1 rows win
    against all label-0 rows, ties counting half, by their exact scores.
    """
    per = _score_counts(df, groups, label, score)
    distinct = per.groupBy(*groups).agg(F.count(F.lit(1)).alias("_d"))
    per = per.join(distinct, list(groups))
    grouping = F.ceil(F.col("_d") / F.lit(num_bins))
    rank_desc = F.col("_d") - 1 - F.col("_rank")
    chunk = F.when(grouping >= 2, F.floor(rank_desc / grouping)).otherwise(rank_desc)
    return per.withColumn("_c", chunk).groupBy(*groups, "_c").agg(
        F.sum("_pos").alias("_cp"), F.sum("_neg").alias("_cn"), F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_won")
    )


def binned_auc(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score", num_bins: int = 1000) -> DataFrame:
    """ROC AUC through groups of consecutive distinct scores, at most ``num_bins`` groups.

    With D distinct scores, each group holds D / num_bins of them, rounded up, when that
    is at least 2; otherwise every distinct score is its own point and the
    result is exact. Only groups with both classes get a row.
    """
    out_groups = list(groups)
    df, groups = _keyed(df, groups)
    chunks = score_bins(df, groups, label, score, num_bins)
    w = Window.partitionBy(*groups).orderBy("_c")
    cum = chunks.withColumn("_tp", F.sum("_cp").over(w)).withColumn("_fp", F.sum("_cn").over(w))
    cum = cum.withColumn("_tp0", F.col("_tp") - F.col("_cp")).withColumn("_fp0", F.col("_fp") - F.col("_cn"))
    tot = cum.groupBy(*groups).agg(
        F.sum(F.col("_cn") * (F.col("_tp0") + F.col("_tp")) / 2.0).alias("_area"),
        F.sum("_cp").alias("_P"),
        F.sum("_cn").alias("_N"),
    )
    return tot.where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        *out_groups, (F.col("_area") / (F.col("_P").cast("double") * F.col("_N"))).alias("auc")
    )
