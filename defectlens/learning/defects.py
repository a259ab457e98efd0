"""Extract defects from complaint and recall text, at a finer grain than the component.

A defect is a (part, symptom) pair, such as "timing chain stalled". A phrase's subject counts as a
part only if it is associated with a component. Generic subjects like "the tow truck" occur with
every component and are filtered out.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.analytics.brands import with_brand
from defectlens.functions.failure_phrases import failures, normalize_text
from defectlens.learning.evidence import (
    learn_term_weights,
    has_single_component,
    poisson_deviance,
)
from defectlens.operators.joins import asof_join, lookup_join
from defectlens.operators.latest import top_per_group
from defectlens.schemas import COMPLAINTS, RECALLS, VEHICLE_COLUMNS, Feed
from defectlens.session import run_concurrently
from defectlens.sinks.scratch import materialize

# Minimum complaint count and deviance (1% significance level) to flag a topic as emerging.
_MIN_COMPLAINTS, _MIN_SURPRISE = 3, 6.6

# Points, out of 100, for each field on which a complaint and a recall match.
_MATCH_WEIGHTS = {"part": 30, "symptom": 45, "model": 15, "model_year": 10}
MIN_SCORE = _MATCH_WEIGHTS["part"] + _MATCH_WEIGHTS["symptom"]

# Matches a vehicle mention in recall text: a model year followed by the full model name.
_VEHICLE_MENTION = (
    r"(?U)\b(?:19|20)[0-9]{2}"
    r"(?: (?!(?:and|are|built|cars?|equipped|may|or|the|trucks?|vehicles?|with)\b)\w++)++"
)
# Sentinels for null dates: an undated complaint gets the latest recall; undated recalls rank last.
_MISSING_DATE_SENTINELS = {COMPLAINTS: date(9999, 12, 30), RECALLS: date(9999, 12, 31)}


def detect_emerging_topics(
    complaints: DataFrame, baseline_quarters: int = 4
) -> DataFrame:
    """Compare complaint counts per defect (``topic``), vehicle and quarter to a trailing baseline.

    ``expected`` is the vehicle's total volume in the quarter times the topic's smoothed share in
    the baseline quarters, so a uniform increase across topics is not flagged. ``surprise`` is the
    Poisson deviance of a count above ``expected``. Topics mentioned only once across the quarter
    and its baseline are dropped as non-recurring.
    """
    parsed = materialize(
        complaints.dropna(subset="narrative").select(
            F.upper("make").alias("make"),
            F.upper("model").alias("model"),
            "model_year",
            F.trunc("received_date", "quarter").alias("quarter_start"),
            _label(),
            failures(F.col("narrative")).alias("failures"),
        ),
        "failures",
    )
    group_keys = [*VEHICLE_COLUMNS, "quarter_start"]
    valid = parsed.dropna(subset=group_keys)

    def count_with_baseline(
        df: DataFrame, count_col: str, *extra_keys: str
    ) -> DataFrame:
        quarter_no = F.year("quarter_start") * 4 + F.quarter("quarter_start")
        window = Window.partitionBy(*extra_keys, *VEHICLE_COLUMNS).orderBy(quarter_no)
        baseline_count = F.sum(count_col).over(
            window.rangeBetween(-baseline_quarters, -1)
        )
        counts = df.groupBy(*extra_keys, *group_keys).agg(F.count("*").alias(count_col))
        return counts.withColumn(f"{count_col}_before", F.zeroifnull(baseline_count))

    mentions = lookup_join(
        valid.select(*group_keys, F.inline("failures")),
        _map_parts_to_components(parsed),
        ["part"],
        "inner",
    )
    topics = mentions.withColumn("topic", F.concat_ws(" ", "part", "symptom"))
    count = F.col("complaints")
    expected = F.col("expected")
    recurring = count_with_baseline(topics, "complaints", "topic", "component").where(
        count + F.col("complaints_before") > 1
    )
    baseline_share = (F.col("complaints_before") + 1) / (
        F.col("vehicle_complaints_before") + 2
    )
    deviance = F.when(count > expected, poisson_deviance(count, expected)).otherwise(
        0.0
    )
    return (
        lookup_join(
            recurring, count_with_baseline(valid, "vehicle_complaints"), group_keys
        )
        .withColumn("expected", F.col("vehicle_complaints") * baseline_share)
        .withColumn("surprise", deviance)
        .withColumn(
            "is_emerging", (count >= _MIN_COMPLAINTS) & (deviance >= _MIN_SURPRISE)
        )
    )


def match_to_recalls(
    complaints: DataFrame,
    recalls: DataFrame,
    makers: DataFrame,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Match each complaint to a recall for the same brand and defect, with a match ``score``.

    By default both part and symptom must match; matching the model and year raises the score. Ties
    go to the latest recall on or before the complaint date, or else the earliest one after it. An
    as-of join limits each complaint to one candidate per join key, regardless of how many recalls
    the brand has. The complaint's own component is not a match criterion.
    """
    record_vehicle = F.struct(
        F.trim(normalize_text(F.col("model"))).alias("model"), "model_year"
    )
    recall_text = F.concat_ws(". ", "subject", "defect_summary")
    mentioned_vehicles = F.transform(
        F.regexp_extract_all(normalize_text(recall_text), F.lit(_VEHICLE_MENTION), 0),
        lambda mention: F.struct(
            F.substr(mention, F.lit(6)).alias("model"),
            F.left(mention, F.lit(4)).cast("int").alias("model_year"),
        ),
    )
    complaint_mentions, recall_mentions = run_concurrently(
        lambda: _extract_mentions(
            complaints, makers, COMPLAINTS, F.col("narrative"), F.array(record_vehicle)
        ),
        lambda: _extract_mentions(
            recalls,
            makers,
            RECALLS,
            recall_text,
            F.array_append(mentioned_vehicles, record_vehicle),
        ),
    )
    parts = _map_parts_to_components(complaint_mentions.unionByName(recall_mentions))

    join_keys = ["brand", *_MATCH_WEIGHTS]
    recall_index = materialize(
        _build_match_keys(recall_mentions, parts, min_score)
        .groupBy(*join_keys, "day")
        .agg(F.min(F.struct("day", "key", "label", "date")).alias("recall")),
        "recall-index",
    )
    earliest_recalls = recall_index.groupBy(*join_keys).agg(
        F.min("recall").alias("first_recall")
    )
    matched_complaints = materialize(
        lookup_join(
            _build_match_keys(complaint_mentions, parts, min_score),
            earliest_recalls,
            join_keys,
            "inner",
        ),
        "leads",
    )
    recall = F.coalesce("recall", "first_recall")
    candidates = asof_join(matched_complaints, recall_index, join_keys, "day").select(
        F.col("key").alias("complaint_pk"),
        "brand",
        recall["key"].alias("recall_pk"),
        F.concat_ws(" ", "part", "symptom").alias("shared_phrase"),
        "score",
        F.col("model_year").isNotNull().alias("names_vehicle"),
        (F.col("label") == recall["label"]).alias("same_component"),
        F.datediff("date", recall["date"]).alias("days_since_recall"),
    )
    nearest_first = F.abs("days_since_recall").asc_nulls_last()
    sort_order = [F.desc("score"), nearest_first, "recall_pk", "shared_phrase"]
    return top_per_group(candidates, ["complaint_pk"], sort_order, 1, "rank").drop(
        "rank"
    )


def _label() -> Column:
    return F.when(has_single_component(), F.col("component_norm")).alias("label")


def _map_parts_to_components(mentions: DataFrame) -> DataFrame:
    """Map each ``part`` associated with a component to its most frequent ``component``."""
    examples = mentions.dropna(subset="label").withColumn(
        "terms", F.array_distinct("failures.part")
    )
    term_weights = learn_term_weights(examples)
    top_labels = top_per_group(
        term_weights, ["term"], [F.desc("count"), "label"], 1, "rank"
    )
    return materialize(
        top_labels.select("term", "label").toDF("part", "component"), "parts"
    )


def _extract_mentions(
    staged: DataFrame, makers: DataFrame, feed: Feed, text: Column, vehicles: Column
) -> DataFrame:
    """Return each record with its brand and the failures and vehicles it mentions."""
    return materialize(
        with_brand(staged, makers).select(
            F.col(feed.key).alias("key"),
            "brand",
            F.col(feed.event_date).alias("date"),
            F.coalesce(feed.event_date, F.lit(_MISSING_DATE_SENTINELS[feed])).alias(
                "day"
            ),
            _label(),
            failures(text).alias("failures"),
            vehicles.alias("vehicles"),
        ),
        f"worded-{feed.name}",
    )


def _build_match_keys(
    mentions: DataFrame, parts: DataFrame, min_score: int
) -> DataFrame:
    """Explode each row into all join keys that score at least ``min_score``. Null is a wildcard."""

    def explode_with_wildcard(value: Column) -> Column:
        return F.explode(F.array_distinct(F.array(value, F.lit(None))))

    score = sum(
        F.col(name).isNotNull().cast("int") * weight
        for name, weight in _MATCH_WEIGHTS.items()
    )
    return (
        lookup_join(mentions.select("*", F.inline("failures")), parts, ["part"], "semi")
        .withColumn("vehicle", F.explode("vehicles"))
        .withColumn("symptom", explode_with_wildcard(F.col("symptom")))
        .withColumn("model", explode_with_wildcard(F.col("vehicle.model")))
        .withColumn(
            "model_year",
            explode_with_wildcard(F.nvl2("model", "vehicle.model_year", F.lit(None))),
        )
        .withColumn("score", score)
        .where(F.col("score") >= min_score)
        .drop("failures", "vehicles", "vehicle")
    )
