"""Classify complaint narratives by component and by whether they describe a crash or fire."""

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions.phrases import build_bigrams, tokenize_words
from defectlens.learning.evidence import learn_term_weights, has_single_component
from defectlens.learning.logistic import fit_and_score
from defectlens.operators.joins import lookup_join, union_all, with_totals
from defectlens.sinks.scratch import materialize

# Term added to every narrative so that the most frequent component is always a candidate.
_WILDCARD = ""

_NUM_HASH_FEATURES = 2**16


def predict_components(complaints: DataFrame, learn_before: date) -> DataFrame:
    """Predict the component from the ``narrative`` alone, using naive Bayes on predictive terms.

    Trains on single-component complaints received before ``learn_before``. Predicts for complaints
    with no component and, to measure accuracy, for the later single-component complaints.
    """
    is_labeled = has_single_component()
    narratives = materialize(
        complaints.where(F.col("narrative").isNotNull())
        .where(
            (is_labeled & F.col("received_date").isNotNull())
            | F.col("component_norm").isNull()
        )
        .select(
            "complaint_pk",
            F.col("component_norm").alias("label"),
            (is_labeled & (F.col("received_date") < learn_before)).alias(
                "for_training"
            ),
            F.array_distinct(tokenize_words(F.col("narrative"))).alias("terms"),
        ),
        "narratives",
    )
    inference_df = narratives.where(~F.col("for_training"))
    predictions = _classify(
        inference_df, _train_classifier(narratives.where("for_training"))
    )
    return inference_df.select(
        "complaint_pk", F.col("label").alias("actual_component")
    ).join(predictions, "complaint_pk", "left")


def score_harm(complaints: DataFrame, learn_before: date) -> DataFrame:
    """Score the probability that each complaint since ``learn_before`` describes a crash or fire.

    Features include bigrams, so negations like "no crash" can lower the score. Feature hashing
    keeps the model size independent of the vocabulary.
    """
    harmful = F.greatest("crash", "fire").alias("harmful")
    tokens = F.col("tokens")
    component = F.array(F.concat_ws(":", F.lit("#"), "component_norm"))
    terms = F.concat(tokens, build_bigrams(tokens), component)
    narratives = (
        complaints.dropna(subset=["narrative", "received_date"])
        .withColumn("tokens", tokenize_words(F.col("narrative")))
        .select("complaint_pk", "received_date", harmful, terms.alias("terms"))
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    features_df = materialize(
        hashing_tf.transform(narratives).drop("terms"), "narratives"
    )
    is_historical = F.col("received_date") < learn_before
    train_df = features_df.where(is_historical & F.col("harmful").isNotNull())
    scored = fit_and_score(
        train_df,
        features_df.where(~is_historical),
        "harmful",
        "score",
        regParam=0.1,
        maxIter=25,
        tol=1e-4,
    )
    return scored.select("complaint_pk", "harmful", "score")


def _train_classifier(examples: DataFrame) -> DataFrame:
    """Return each predictive (term, label) pair with its ``weight`` and the label's ``prior``."""
    priors = with_totals(examples.groupBy("label").count(), "count", total=[]).select(
        "label", (F.col("count") / F.col("total")).alias("prior")
    )
    majority_class = priors.orderBy(F.desc("prior"), "label").limit(1)
    fallback = majority_class.select(
        "*", F.lit(_WILDCARD).alias("term"), F.lit(0.0).alias("weight")
    )
    term_weights = lookup_join(
        learn_term_weights(examples).drop("count"), priors, ["label"]
    )
    return materialize(union_all([term_weights, fallback]), "classifier")


def _classify(narratives: DataFrame, model: DataFrame) -> DataFrame:
    terms = narratives.withColumn(
        "term", F.explode(F.array_append("terms", _WILDCARD))
    ).drop("label")
    log_odds = F.log("prior") + _stable_sum(F.col("weight"))
    candidates = (
        lookup_join(terms, model, ["term"], "inner")
        .repartition("complaint_pk")
        .groupBy("complaint_pk", "label", "prior")
        .agg(log_odds.alias("score"))
        .withColumn("best", F.max("score").over(Window.partitionBy("complaint_pk")))
    )
    # Labels with no matching term share the prior probability mass not held by the candidates.
    residual_mass = F.greatest(1 - _stable_sum(F.col("prior")), F.lit(0)) * F.exp(
        -F.max("best")
    )
    candidate_mass = _stable_sum(F.exp(F.col("score") - F.col("best")))
    return candidates.groupBy("complaint_pk").agg(
        F.min(F.struct(-F.col("score"), "label"))["label"].alias("predicted_component"),
        (1 / (candidate_mass + residual_mass)).alias("confidence"),
    )


def _stable_sum(value: Column) -> Column:
    """Sum in fixed point so identical narratives score the same regardless of summation order."""
    scale = float(2**32)
    return F.sum((value * scale).cast("long")) / scale
