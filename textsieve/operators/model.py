"""The text model: whitespace collapsing, tokens, hashed counts, IDF, logistic regression.

Two presets exist. ``list`` trains from record lists (2^14 buckets, at most 50
iterations, 20% held out); ``files`` trains from files or tables (2^18
buckets, at most 100 iterations, 25% held out). Both fit unregularised
logistic regression with an intercept, and both keep the whitespace step
inside the fitted model so scoring applies the same cleaning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java as to_java
from pyspark.ml.feature import IDF, HashingTF, IDFModel, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.mllib.common import _py2java as old_to_java
from pyspark.mllib.linalg import Vectors as OldVectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from textsieve.operators.features import whitespace_stage
from textsieve.operators.spreadfit import fit_logistic


@dataclass(frozen=True)
class Preset:
    name: str
    num_features: int
    max_iter: int
    test_size: float
    seed: int = 42


LIST_PRESET = Preset("list", 1 << 14, 50, 0.2)
FILES_PRESET = Preset("files", 1 << 18, 100, 0.25)
PRESETS = {p.name: p for p in (LIST_PRESET, FILES_PRESET)}


def build_pipeline(preset: Preset, text_col: str = "text", label_col: str = "label", reg_param: float = 0.0) -> Pipeline:
    """Unfitted four-stage model (plus the whitespace stage) for a preset."""
    return Pipeline(
        stages=[
            whitespace_stage(text_col, "clean_text"),
            Tokenizer(inputCol="clean_text", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=preset.num_features),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol=label_col, maxIter=preset.max_iter, regParam=reg_param
            ),
        ]
    )


def for_fitting(data: DataFrame) -> DataFrame:
    """``data`` in no more partitions than run at once.

    In every step of a fit each partition sends an array of all buckets, so that what is sent
    would grow with the number of partitions, not with what is learned.
    """
    return data.coalesce(data.sparkSession.sparkContext.defaultParallelism)


def fit(train: DataFrame, preset: Preset, text_col: str = "text", label_col: str = "label") -> PipelineModel:
    """Fit on labelled rows (label 0 or 1). Only the text and label columns are kept for fitting."""
    data = train.select(F.col(text_col).alias(text_col), F.col(label_col).cast("double").alias(label_col))
    return build_pipeline(preset, text_col, label_col).fit(for_fitting(data))


def fit_large(train: DataFrame, preset: Preset) -> PipelineModel:
    """The model of ``fit`` for rows (text, label) with both classes, fitted without sending gradients to Spark's driver."""
    data = for_fitting(train.select("text", F.col("label").cast("double").alias("label")))
    features = Pipeline(stages=build_pipeline(preset).getStages()[:-1]).fit(data)
    coefficients, intercept = fit_logistic(features.transform(data), preset.num_features, preset.max_iter)
    sc = train.sparkSession.sparkContext
    logistic = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel("large-regression", to_java(sc, Vectors.dense(coefficients)), intercept)
    return PipelineModel([*features.stages, LogisticRegressionModel(logistic)])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add margin, prob (class-1 probability), prob0 and pred (1 when prob > 0.5) to ``df``.

    Model working columns are dropped; the input columns are kept.
    """
    cols = df.columns
    out = model.transform(df)
    raw = vector_to_array("rawPrediction")
    prob = vector_to_array("probability")
    return out.select(
        *cols,
        raw[1].alias("margin"),
        prob[0].alias("prob0"),
        prob[1].alias("prob"),
        F.col("prediction").cast("int").alias("pred"),
    )


def save(model: PipelineModel, path: str) -> str:
    """Store the fitted model at ``path``, replacing an earlier model there."""
    model.write().overwrite().save(path)
    return path


def group_models(root: str) -> str:
    """Where models that were fitted many at once are kept for folder ``root``: one table, a row per model."""
    return f"{root}/_models"


def _written(spark: SparkSession, path: str) -> int:
    """When a write to ``path`` finished, in milliseconds; -1 if none did."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else -1


def load(path: str) -> PipelineModel:
    """The newest model stored as ``path``, in a folder of its own or as a row of the table beside it."""
    spark, path = SparkSession.active(), path.rstrip("/")
    models = group_models(path.rpartition("/")[0])
    if _written(spark, models) > _written(spark, f"{path}/metadata"):
        row = spark.read.parquet(models).where(F.col("model_dir") == path).first()
        if row:
            return _from_row(spark, row)
    return PipelineModel.load(path)


def _from_row(spark: SparkSession, row: Row) -> PipelineModel:
    """A model as a pipeline, from its row in a table of models."""
    sc, width = spark.sparkContext, len(row.w)
    used, df, coefficients = np.array(row.buckets, int), np.zeros(width), np.zeros(width)
    df[used], coefficients[used] = row.df, row.coefficients
    counts = sc._gateway.new_array(sc._jvm.long, width)
    for bucket, n in zip(row.buckets, row.df, strict=True):
        counts[bucket] = n
    idf = sc._jvm.org.apache.spark.mllib.feature.IDFModel(old_to_java(sc, OldVectors.dense(np.log((row.docs + 1) / (df + 1)))), counts, row.docs)
    logistic = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        "grouped-regression", to_java(sc, Vectors.dense(coefficients)), row.intercept
    )
    return PipelineModel(
        [
            whitespace_stage("text", "clean_text"),
            Tokenizer(inputCol="clean_text", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width),
            IDFModel(sc._jvm.org.apache.spark.ml.feature.IDFModel("grouped-idf", idf)).setInputCol("tf").setOutputCol("features"),
            LogisticRegressionModel(logistic),
        ]
    )


#: A tenant's scoring weights: IDF times coefficient per bucket, the intercept, and the model's folder.
WEIGHTS_SCHEMA = "tenant string, w array<double>, intercept double, model_dir string"


def weight_row(tenant: str, model: PipelineModel, model_dir: str) -> tuple:
    """A fitted model as a row of scoring weights."""
    lr = logistic_stage(model)
    return tenant, (idf_model(model).idf.toArray() * lr.coefficients.toArray()).tolist(), float(lr.intercept), model_dir


def logistic_stage(model: PipelineModel):
    return model.stages[-1]


def idf_model(model: PipelineModel):
    return model.stages[-2]
