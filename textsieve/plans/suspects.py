"""Labels that are probably wrong, found by models that never saw them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators import model as M
from textsieve.operators.features import collapse_whitespace
from textsieve.plans.tuning import fold_of

FOLDS = 5


def suspect_labels(records: DataFrame, work_dir: str, preset: M.Preset = M.FILES_PRESET) -> DataFrame:
    """Mark the rows of ``records`` (text, label 0 or 1, and any others) that look like the other class.

    Adds fold, prob and suspect. Rows fall into folds by their text with white space
    collapsed, so equal texts share a fold, and prob is the class-1 probability by a
    model of the other folds; null if those lack a class. A class's threshold is the mean of its
    own probability over the rows labelled with it; a row is suspect when its probability of
    the other class reaches that class's threshold.
    """
    spark = records.sparkSession
    folded = records.withColumn("clean", collapse_whitespace(F.col("text"))).withColumn("fold", fold_of(["clean"], FOLDS, preset.seed))
    folded.drop("clean").write.parquet(f"{work_dir}/folds")
    rows = spark.read.parquet(f"{work_dir}/folds")
    counts = {(r.fold, r.label): r["count"] for r in rows.groupBy("fold", "label").count().collect()}

    def judge(fold: int) -> DataFrame:
        own = rows.where(F.col("fold") == fold)
        if {label for f, label in counts if f != fold} == {0, 1}:
            return M.score(M.fit_large(rows.where(F.col("fold") != fold), preset), own).select(*rows.columns, "prob")
        return own.withColumn("prob", F.lit(None).cast("double"))

    scored = rows.limit(0).withColumn("prob", F.lit(None).cast("double"))
    with ThreadPoolExecutor(FOLDS) as pool:
        for found in pool.map(judge, sorted({f for f, _ in counts})):
            scored = scored.unionByName(found)
    scored.write.parquet(f"{work_dir}/scored")
    scored = spark.read.parquet(f"{work_dir}/scored")
    means = {r.label: r.mean for r in scored.groupBy("label").agg(F.avg("prob").alias("mean")).collect()}
    one, zero = F.lit(means.get(1)).cast("double"), F.lit(means.get(0)).cast("double")
    suspect = F.when(F.col("label") == 0, F.col("prob") >= one).otherwise(1 - F.col("prob") >= 1 - zero)
    return scored.withColumn("suspect", F.coalesce(suspect, F.lit(False)))
