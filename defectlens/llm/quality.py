"""Quality rules, evaluated as a cascade that short-circuits on the first rejection.

Each rule's cost and rejection rate are profiled on a sample, and the rules then run in descending
order of rejections per second. The sample affects only that order, never whether a document is
kept. All rules are column expressions, and no text is shuffled.

Rows are evaluated independently, so duplicate rows get the same result and ids may be null. A null
text is treated as empty and has too few words. Texts are never truncated, and empty input produces
empty output.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.llm.abusive_words import count_abusive_words
from defectlens.llm.rows import let, text_or_empty
from defectlens.llm.text_signals import SIGNALS

SAMPLE_ROWS = 1_000

Signals = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over a document's signals or its raw ``text``."""

    name: str
    rejects: Callable[[Signals], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per document, measured on the sample."""

    rule: Rule
    rejected_share: float
    nanoseconds: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


def make_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> Rule:
    """Build a rule that rejects a text when the ratio of two signals exceeds ``max_percent``.

    The denominator is evaluated only if the numerator is positive.
    """

    def exceeds_threshold(signals: Signals) -> Column:
        return let(
            signals[numerator],
            lambda n: (n > 0) & (100 * n > max_percent * signals[denominator]),
        )

    return Rule(name, exceeds_threshold)


TOO_FEW_WORDS = Rule("too_few_words", lambda signals: signals["n_words"] < 10)
REPEATED_PHRASES = make_ratio_rule("repeated_phrases", "n_repeat_words", "n_words", 20)


def build_default_rules(abusive_stems: Sequence[str] = ()) -> tuple[Rule, ...]:
    """Build rules for short, repetitive or abusive text and excess symbols, capitals or digits."""
    return (
        TOO_FEW_WORDS,
        REPEATED_PHRASES,
        make_ratio_rule("doubled_words", "n_doubled_words", "n_words", 30),
        make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 60),
        make_ratio_rule("symbol_heavy", "n_symbols", "n_words", 10),
        make_ratio_rule("mostly_capitals", "n_capitals", "n_chars", 40),
        make_ratio_rule("mostly_digits", "n_digits", "n_chars", 40),
        Rule(
            "abusive",
            lambda signals: count_abusive_words(signals["text"], abusive_stems) >= 2,
        ),
    )


DEFAULT_RULES = build_default_rules()


def assess_quality(
    docs: DataFrame,
    output_signals: Sequence[str] = (),
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the ``output_signals``, ``kept`` and ``rejected_by`` for each document.

    Output signals are computed for every document, which makes the rules that use them cheap.
    ``rejected_by`` is the first rule that failed. For a document that violates several rules, it
    depends on the profiled order. Other input columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    ordered_rules = [
        profile.rule
        for profile in profile_rules(texts, rules, sample_rows, output_signals)
    ]
    rejected_by = _first_failed_rule(
        ordered_rules, _build_signal_columns(F.col("text"), output_signals)
    )
    assessed = _with_signals(texts, output_signals).withColumn(
        "rejected_by", rejected_by
    )
    return assessed.select(
        "doc_id",
        *output_signals,
        F.col("rejected_by").isNull().alias("kept"),
        "rejected_by",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, sample_rows)
    ]
    rejected_by = let(
        text_or_empty(),
        lambda text: _first_failed_rule(ordered_rules, _build_signal_columns(text)),
    )
    return docs.where(rejected_by.isNull())


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
    precomputed: Sequence[str] = (),
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` documents and sort the most cost-effective first.

    The signals in ``precomputed`` are needed anyway, so they don't count toward any rule's cost.
    Rules that reject nothing in the sample come last, cheapest first.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = _with_signals(
        docs.select(text_or_empty().alias("text")).sample(fraction, seed=0), precomputed
    )
    signals = _build_signal_columns(F.col("text"), precomputed)
    trials = F.array(*(_time_rule(rule.rejects(signals)) for rule in rules))
    means = (
        sample.select(trials.alias("trials"))
        .select(F.posexplode_outer("trials").alias("rule", "trial"))
        .groupBy("rule")
        .agg(F.avg("trial.rejected"), F.avg("trial.nanoseconds"))
    )
    stats_by_rule = {rule_index: stats for rule_index, *stats in means.collect()}
    profiles = [
        RuleProfile(rule, *stats_by_rule.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(
        profiles,
        key=lambda profile: (-profile.rejections_per_cost, profile.nanoseconds),
    )


def _build_signal_columns(text: Column, precomputed: Sequence[str] = ()) -> Signals:
    return {"text": text} | {
        name: F.col(name) if name in precomputed else signal(text).cast("long")
        for name, signal in SIGNALS.items()
    }


def _with_signals(texts: DataFrame, names: Sequence[str]) -> DataFrame:
    signals = _build_signal_columns(F.col("text"))
    return texts.select("*", *(signals[name].alias(name) for name in names))


def _first_failed_rule(rules: Sequence[Rule], signals: Signals) -> Column:
    return F.coalesce(*(F.when(rule.rejects(signals), rule.name) for rule in rules))


def _time_rule(predicate: Column) -> Column:
    """Return a rule's result for one row and its evaluation time, measured on the executor."""

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    timed_result = F.array(
        nano_time(), F.when(predicate, 1).otherwise(0).cast("long"), nano_time()
    )
    return let(
        timed_result,
        lambda arr: F.struct(
            arr[1].alias("rejected"), (arr[2] - arr[0]).alias("nanoseconds")
        ),
    )
