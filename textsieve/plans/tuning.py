"""Choosing a text model's hash width and regularisation by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators import model as M
from textsieve.operators.features import whitespace_stage
from textsieve.operators.metrics import confusion_metrics, exact_auc
from textsieve.operators.split import split_draw

WIDTHS, PENALTIES, FOLDS = (1 << 14, 1 << 18), (0.0, 0.01, 0.1), 3
_SCORES = "buckets int, penalty double, fold int, label int, pred int, margin double"


def fold_of(content: Sequence[str], folds: int, seed: int) -> F.Column:
    """A row's fold, from 0, which depends on the seed and the row's content alone."""
    return F.floor(split_draw(content, seed) * folds).cast("int")


def cross_validate(
    records: DataFrame, work_dir: str, widths: Sequence[int], penalties: Sequence[float], folds: int, seed: int, max_iter: int, parallel: int = 3
) -> DataFrame:
    """Score every record of ``records`` (id, text, label 0 or 1) by models that learned from the other folds.

    Texts are hashed once per width and written to ``work_dir``, and every fold's IDF is
    fitted once for all penalties. Folds lacking a class in either part are left out.
    Returns buckets, penalty, fold, label, pred and margin.
    """
    spark = records.sparkSession
    hashed = Pipeline(
        stages=[whitespace_stage(), Tokenizer(inputCol="clean_text", outputCol="tokens")]
        + [HashingTF(inputCol="tokens", outputCol=f"tf{w}", numFeatures=w) for w in widths]
    )
    rows = records.select("text", "label", fold_of(["id", "text", "label"], folds, seed).alias("fold"))
    columns = ["label", "fold", *[f"tf{w}" for w in widths]]
    hashed.fit(rows).transform(rows).select(columns).write.parquet(f"{work_dir}/hashed")
    rows = spark.read.parquet(f"{work_dir}/hashed")
    counts = {(r.fold, r.label): r["count"] for r in rows.groupBy("fold", "label").count().collect()}

    def usable(fold: int) -> bool:
        inside = [counts.get((fold, label), 0) for label in (0, 1)]
        outside = [sum(n for (f, l), n in counts.items() if l == label and f != fold) for label in (0, 1)]
        return all(inside) and all(outside)

    def judge(task: tuple[int, int]) -> None:
        width, fold = task
        train, test = M.for_fitting(rows.where(F.col("fold") != fold)), rows.where(F.col("fold") == fold)
        idf = IDF(inputCol=f"tf{width}", outputCol="features").fit(train)
        features = idf.transform(train).select(F.col("label").cast("double"), "features").persist()
        for penalty in penalties:
            fitted = LogisticRegression(maxIter=max_iter, regParam=penalty).fit(features)
            scored = fitted.transform(idf.transform(test)).select(
                F.lit(width).alias("buckets"), F.lit(float(penalty)).alias("penalty"), "fold", "label",
                F.col("prediction").cast("int").alias("pred"), M.vector_to_array("rawPrediction")[1].alias("margin"),
            )
            scored.write.parquet(f"{work_dir}/scores/{width}-{penalty}-{fold}")
        features.unpersist()

    spark.createDataFrame([], _SCORES).write.parquet(f"{work_dir}/scores/none")
    with ThreadPoolExecutor(parallel) as pool:
        list(pool.map(judge, [(w, f) for w in widths for f in range(folds) if usable(f)]))
    return spark.read.schema(_SCORES).parquet(f"{work_dir}/scores/*")


def tune_text_model(
    records: DataFrame, model_dir: str, work_dir: str, widths: Sequence[int] = WIDTHS, penalties: Sequence[float] = PENALTIES,
    folds: int = FOLDS, preset: M.Preset = M.FILES_PRESET,
) -> DataFrame:
    """Compare all pairs of hash width and penalty, refit the best on all ``records`` and save it at ``model_dir``.

    One row per pair: buckets, penalty, rows, the means over folds of auc, f1 and accuracy,
    and best: the greatest auc, then fewer buckets, then the greater penalty. Metrics are
    null where no fold can be judged; without both classes no model is saved.
    """
    spark = records.sparkSession
    scores = cross_validate(records, work_dir, widths, penalties, folds, preset.seed, preset.max_iter)
    setting = ["buckets", "penalty"]
    per_fold = confusion_metrics(scores, [*setting, "fold"], "label", "pred").join(
        exact_auc(scores, [*setting, "fold"], "label", "margin").select(*setting, "fold", "auc"), [*setting, "fold"]
    )
    means = per_fold.groupBy(*setting).agg(F.avg("auc"), F.avg("f1"), F.avg("accuracy")).collect()
    found = {(r[0], r[1]): tuple(r)[2:] for r in means}
    pairs = [(w, float(p)) for w in widths for p in penalties]
    best = max(pairs, key=lambda s: (found.get(s, (-1.0,))[0], -s[0], s[1]))
    n, ones = records.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if 0 < ones < n:
        chosen = replace(preset, num_features=best[0])
        data = records.select("text", F.col("label").cast("double").alias("label"))
        M.save(M.build_pipeline(chosen, reg_param=best[1]).fit(M.for_fitting(data)), model_dir)
    rows = [(*s, n, *found.get(s, (None, None, None)), s == best) for s in pairs]
    return spark.createDataFrame(rows, "buckets int, penalty double, rows bigint, auc double, f1 double, accuracy double, best boolean")
