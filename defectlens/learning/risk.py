"""Predict near-term recall risk per brand and component."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.analytics.brands import CASE_KEYS, with_case_keys
from defectlens.learning.evidence import has_single_component
from defectlens.learning.logistic import fit_and_score
from defectlens.operators.joins import lookup_join
from defectlens.plans.star import count_events
from defectlens.sinks.scratch import materialize

# Point-in-time count features for a case: name -> (measure, lookback in months).
_HISTORY_FEATURES = {
    "complaints_3m": ("complaint_count", 3),
    "complaints_12m": ("complaint_count", 12),
    "complaints_24m": ("complaint_count", 24),
    "recalls_24m": ("recall_count", 24),
}


def recall_risk(
    events: DataFrame,
    makers: DataFrame,
    as_of: date,
    horizon_months: int = 6,
    backtests: int = 4,
) -> DataFrame:
    """Predict recall ``risk`` for each brand and component with complaints before ``as_of``.

    ``risk`` covers the next ``horizon_months``. A logistic regression is trained on ``backtests``
    earlier snapshots, one horizon apart, whose labels were all known by ``as_of``. The returned
    ``recalled`` is the actual outcome and is not used in the prediction.
    """
    snapshots = materialize(
        _build_snapshots(events, makers, as_of, horizon_months, backtests), "snapshots"
    )
    feature_cols = list(_HISTORY_FEATURES)
    enriched = snapshots
    for key in CASE_KEYS:
        group_features = {
            f"{key}_{name}": F.avg(name) for name in ("complaints_12m", "recalls_24m")
        }
        averages = snapshots.groupBy(key, "steps_back").agg(
            *(average.alias(name) for name, average in group_features.items())
        )
        enriched = lookup_join(enriched, averages, [key, "steps_back"])
        feature_cols += group_features

    # Recall rates are roughly proportional to these counts, so log-transform to fit the log-odds.
    scaled = enriched.withColumns(
        {name: F.log(F.col(name) + 0.5) for name in feature_cols}
    )
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(materialize(scaled, "risk-features"))
    is_historical = F.col("steps_back") > 0
    train_df = features_df.where(is_historical)
    inference_df = features_df.where(~is_historical)
    scored = fit_and_score(
        train_df, inference_df, "recalled", "risk", regParam=0.01, tol=1e-5
    )
    return scored.select(*CASE_KEYS, "past_complaints", "recalled", "risk")


def _build_snapshots(
    events: DataFrame,
    makers: DataFrame,
    as_of: date,
    horizon_months: int,
    backtests: int,
) -> DataFrame:
    """Build each case's features and label at ``as_of`` and at ``steps_back`` horizons earlier."""
    event_date = F.col("date_id")
    cutoff = F.add_months(F.lit(as_of), -horizon_months * F.col("steps_back"))

    def sum_if(measure: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(measure)).otherwise(0))

    history_features = [
        sum_if(
            measure,
            (event_date >= F.add_months(cutoff, -lookback)) & (event_date < cutoff),
        ).alias(name)
        for name, (measure, lookback) in _HISTORY_FEATURES.items()
    ]
    in_horizon = (event_date >= cutoff) & (
        event_date < F.add_months(cutoff, horizon_months)
    )
    cases = with_case_keys(events.where(has_single_component()), makers, "date_id")
    return (
        count_events(cases, *CASE_KEYS, "date_id")
        .withColumn("steps_back", F.explode(F.sequence(F.lit(0), F.lit(backtests))))
        .groupBy(*CASE_KEYS, "steps_back")
        .agg(
            sum_if("complaint_count", event_date < cutoff).alias("past_complaints"),
            (sum_if("recall_count", in_horizon) > 0).alias("recalled"),
            *history_features,
        )
        .where(F.col("past_complaints") > 0)
    )
