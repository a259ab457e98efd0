"""Fit a logistic regression and score a DataFrame in one step."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.sinks.scratch import scratch_path

_DECIMALS = 8


def fit_and_score(
    train_df: DataFrame, df: DataFrame, label_col: str, output_col: str, **params: float
) -> DataFrame:
    """Fit the boolean ``label_col`` on ``features`` and add its probability as ``output_col``.

    If the training data lacks either class, every row gets the smoothed base rate.
    """
    num_positives, num_examples = train_df.agg(
        F.count_if(label_col), F.count("*")
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            output_col, F.lit((num_positives + 1) / (num_examples + 2))
        )
    labeled = train_df.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    estimator = LogisticRegression(family="binomial", probabilityCol="_odds", **params)
    # Save and reload: a freshly fitted model references the session, which can't always be
    # serialized to executors.
    model_path = scratch_path(df.sparkSession, "model")
    estimator.fit(labeled).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    scored = model.setPredictionCol("").setRawPredictionCol("").transform(df)
    # Round to remove floating-point noise caused by summation order.
    probability = F.round(vector_to_array(F.col("_odds"))[1], _DECIMALS)
    return scored.withColumn(output_col, probability).drop("_odds")
