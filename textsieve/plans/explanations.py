"""How much each word of a scored message speaks for spam or against it."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators import model as M
from textsieve.operators.features import collapse_whitespace, tokenize
from textsieve.plans.scoring import meet_weights


def explain_predictions(records: DataFrame, weights: DataFrame, num_features: int = M.LIST_PRESET.num_features) -> DataFrame:
    """Split each record's margin among its words, by the scoring weights of the record's tenant.

    ``records`` holds tenant, list_key, pos, id and text; those of tenants without weights
    are left out. One row per record and different word: times, contribution (what its
    occurrences add to the margin; positive speaks for spam), the model's intercept and
    the record's prob. Words that share a hash bucket share its weight. Words are
    counted before anything meets a weight array, and each record's meet it at once.
    """
    keys = ["tenant", "list_key", "pos", "id"]
    # Dealt by record first: its words then stay together while they are counted and gathered.
    dealt = records.repartition(*keys).withColumn("text", collapse_whitespace(F.col("text")))
    words = tokenize(dealt).select(*keys, F.explode("tokens").alias("token"))
    counted = words.groupBy(*keys, "token").agg(F.count("*").alias("times")).withColumn("alone", F.array("token"))
    hashed = HashingTF(inputCol="alone", outputCol="tf", numFeatures=num_features).transform(counted)
    bucket = F.unwrap_udt("tf")["indices"][0].alias("bucket")
    whole = hashed.groupBy(*keys).agg(F.collect_list(F.struct("token", "times", bucket)).alias("words"))
    met = meet_weights(whole, weights, records)
    parts = F.transform(
        "words", lambda w: F.struct(w["token"].alias("token"), w["times"].alias("times"), (w["times"] * F.element_at("w", w["bucket"] + 1)).alias("contribution"))
    )
    split = met.select("list_key", "pos", "id", "intercept", parts.alias("parts"))
    margin = F.col("intercept") + F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["contribution"])
    prob = (1 / (1 + F.exp(-margin))).alias("prob")
    return split.select("list_key", "pos", "id", "intercept", prob, F.inline("parts")).select(
        "list_key", "pos", "token", "id", "times", "contribution", "intercept", "prob"
    )
