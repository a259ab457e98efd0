"""Detect and mask personal data (PII) using weak supervision.

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each (see
:mod:`span_labelers`). Expectation-maximization estimates each labeler's reliability from their
agreement, and the resulting soft labels train a classifier that makes the final prediction.
Well-formed email addresses, IP addresses, card numbers and international phone numbers are always
reported; the classifier adds spans that don't overlap those. Executors run only column expressions.

Each row is treated as a document, even if its id is null or duplicated. A null text has no spans,
texts are never truncated, and empty input produces empty output.
"""

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.rows import let, text_or_empty, row_as_struct, with_row_key
from defectlens.llm.span_labelers import (
    PII_DETECTORS,
    LABELERS,
    PiiDetector,
    dispatch_by_detector,
    labeler_votes,
)
from defectlens.llm.weak_labels import (
    estimate_reliabilities,
    fit_classifier,
    log_odds,
    compute_soft_labels,
)
from defectlens.sinks.scratch import materialize

MIN_PROBABILITY = 0.6

_CONTEXT_CHARS = 32
_SHAPE_PATTERNS = ("[0-9]", r"\p{Lu}", " ", ".{20}")
_N_FEATURES = len(LABELERS) + len(PII_DETECTORS) + len(_SHAPE_PATTERNS)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the span classifier's feature weights."""

    reliabilities: dict[str, float]
    weights: list[float]

    def chance(self, features: Column) -> Column:
        logit = sum(weight * features[i] for i, weight in enumerate(self.weights))
        return 1 / (1 + F.exp(-logit))


def find_personal_data(
    docs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each document.

    Each span has ``kind``, ``start``, ``end`` and ``certain`` fields. Offsets are in code points,
    with exclusive ends. Spans are sorted by start, with ties broken by detector order. Other input
    columns are ignored.
    """
    keyed_docs = _add_row_keys(docs.select("doc_id", "text"))
    return _with_spans(keyed_docs, min_probability).select("row.doc_id", "spans")


def mask_personal_data(
    docs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<email>``, preserving all columns."""
    docs_with_spans = _with_spans(_add_row_keys(docs), min_probability)
    masked_text = _mask_spans(F.col("row.text"), F.col("spans"))
    return docs_with_spans.select(
        F.col("row").withField("text", masked_text).alias("row")
    ).select("row.*")


def extract_candidate_spans(texts: DataFrame) -> DataFrame:
    """Extract candidate spans from (``row_key``, ``text``) rows.

    Each candidate has a ``kind``, ``start``, ``end`` and ``features``. The feature vector starts
    with the labeler votes.
    """
    match_array = F.concat(
        *(_extract_matches(i, detector) for i, detector in enumerate(PII_DETECTORS))
    )
    # inline_outer stops Spark from inferring a filter that would evaluate every pattern again.
    matches = texts.select("row_key", F.inline_outer(match_array)).where(
        F.col("kind").isNotNull()
    )
    featurized = matches.select(
        "row_key",
        "kind",
        "number",
        "skipped",
        F.length("value").alias("length"),
        _build_features(),
    )
    running_window = Window.partitionBy("row_key", "kind").orderBy("number")
    with_offsets = featurized.withColumn(
        "end", F.sum(F.col("skipped") + F.col("length")).over(running_window)
    )
    start = (F.col("end") - F.col("length")).alias("start")
    return with_offsets.select("row_key", "kind", start, "end", "features")


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Estimate labeler reliabilities and train the classifier on all candidates."""
    # Safe to collect: at most one row per combination of kind, votes and shape.
    feature_counts = sorted(candidates.groupBy("features").count().collect())
    features = np.array([row[0] for row in feature_counts], float).reshape(
        -1, _N_FEATURES
    )
    counts = np.array([row[1] for row in feature_counts], float)
    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    prior = np.pad(log_odds(reliabilities), (0, _N_FEATURES - len(LABELERS)))
    weights = fit_classifier(
        features, compute_soft_labels(votes, reliabilities), counts, prior
    )
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())


def _add_row_keys(docs: DataFrame) -> DataFrame:
    return with_row_key(docs.select(row_as_struct()), "row.doc_id", "row.text")


def _with_spans(keyed_docs: DataFrame, min_probability: float) -> DataFrame:
    texts = keyed_docs.select("row_key", text_or_empty("row.text").alias("text"))
    candidates = materialize(extract_candidate_spans(texts), "candidates")
    probability = fit_span_model(candidates).chance(F.col("features"))
    is_well_formed = F.col("features")[LABELERS.index("regex")] > 0
    accepted = candidates.withColumn(
        "certain", dispatch_by_detector(lambda detector: F.lit(detector.certain))
    ).where(
        F.when(F.col("certain"), is_well_formed).otherwise(
            probability >= min_probability
        )
    )
    kind_name = dispatch_by_detector(lambda detector: F.lit(detector.name)).alias(
        "kind"
    )
    sortable_span = F.struct(
        "start", "kind", F.struct(kind_name, "start", "end", "certain").alias("span")
    )
    spans = (
        _drop_overlapping_spans(accepted)
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
    )
    return keyed_docs.join(spans, "row_key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _extract_matches(detector_index: int, detector: PiiDetector) -> Column:
    """Return one detector's matches, each with its context and the length of the preceding gap."""
    text = F.col("text")

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                F.lit(detector_index).alias("kind"),
                i.alias("number"),
                F.length(gaps[i]).alias("skipped"),
                value.alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = F.split(text, detector.pattern)
        return F.when(
            F.size(values) > 0,
            let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps)),
        )

    matches = let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), add_context)
    if detector.needs:
        matches = F.when(text.rlike(f"[{re.escape(detector.needs)}]"), matches)
    return F.coalesce(matches, F.array())


def _build_features() -> Column:
    kind_flags = [F.col("kind") == i for i in range(len(PII_DETECTORS))]
    shape_flags = [F.col("value").rlike(pattern) for pattern in _SHAPE_PATTERNS]
    return F.array(
        *labeler_votes(), *(flag.cast("int") for flag in kind_flags + shape_flags)
    ).alias("features")


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop predicted spans that overlap a ``certain`` span or lie within another predicted span."""
    forward_window = Window.partitionBy("row_key").orderBy(
        "start", F.desc("end"), "kind"
    )
    reverse_window = Window.partitionBy("row_key").orderBy(
        F.desc("start"), "end", F.desc("kind")
    )
    preceding = forward_window.rowsBetween(Window.unboundedPreceding, -1)
    following = reverse_window.rowsBetween(Window.unboundedPreceding, -1)

    def drop_conflicts(df: DataFrame, has_conflict: Column) -> DataFrame:
        should_keep = F.col("certain") | ~F.coalesce(has_conflict, F.lit(False))
        return df.withColumn("stays", should_keep).where("stays").drop("stays")

    certain_start, certain_end = (
        F.when(F.col("certain"), F.col(name)) for name in ("start", "end")
    )
    filtered_spans = drop_conflicts(
        spans,
        (F.max(certain_end).over(preceding) > F.col("start"))
        | (F.min(certain_start).over(following) < F.col("end")),
    )
    return drop_conflicts(filtered_spans, F.max("end").over(preceding) >= F.col("end"))


def _mask_spans(text: Column, spans: Column) -> Column:
    def mask_span(acc: Column, span: Column) -> Column:
        text_before = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        output = F.concat(
            acc["written"], text_before, F.lit("<"), span["kind"], F.lit(">")
        )
        return F.struct(
            output.alias("written"), F.greatest(acc["at"], span["end"]).alias("at")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["written"], F.substr(text, acc["at"] + 1))

    initial = F.struct(F.lit("").alias("written"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(spans, initial, mask_span, append_remainder)
