"""Filter URLs with a manual allow/block list and association rules mined from labeled examples.

Each URL is tokenized into its host suffixes and labels, and the words of its path and query.
FP-growth finds itemsets that are frequent among bad URLs. Those that meet the confidence threshold
become rules, which are matched to URLs through an inverted index. Everything runs in the JVM.

A URL with n tokens has 2 ** n itemsets, so the search prunes those that cannot yield a new rule:
supersets of an existing rule, and itemsets that match the same examples as one of their subsets.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.llm.rows import let, get_shuffle_partitions
from defectlens.llm.urls import url_host, url_path, url_query
from defectlens.operators.joins import lookup_join, union_all
from defectlens.sinks.scratch import materialize

_RULES_TYPE = "array<struct<tokens: array<string>, key: string, support: long, confidence: double>>"

# FP-growth enumerates every subset of a frequent basket. While any bad basket exceeds this size,
# a level-wise search is used instead, as it can prune subsets. Both produce the same rules.
_SMALL_BASKET_SIZE = 12


class SiteRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Support and confidence thresholds that an itemset must meet to become a rule.

    ``min_support`` and ``min_examples`` are the minimum fraction and count of bad examples that
    contain the itemset. ``min_confidence`` is the minimum fraction of matching examples that are
    bad. Support and confidence are computed over all examples and URL tokens, without sampling.
    """

    min_support: float = 0.002
    min_examples: int = 10
    min_confidence: float = 0.8


def tokenize_url(url: Column) -> Column:
    """Return the distinct tokens of a URL, each prefixed with its URL component."""

    def extract_words(prefix: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    def extract_host_suffixes(host: Column) -> Column:
        suffixes = F.array(
            host, *(F.substring_index(host, ".", -n_labels) for n_labels in (2, 3))
        )
        return F.transform(
            F.array_remove(suffixes, ""), lambda x: F.concat(F.lit("site:"), x)
        )

    host = url_host(url)
    parts = (
        extract_words("host", host),
        extract_words("path", url_path(url)),
        extract_words("query", url_query(url)),
    )
    return F.array_distinct(F.concat(let(host, extract_host_suffixes), *parts))


def mine_block_rules(
    examples: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine block rules from (``url``, ``is_bad``) examples.

    Each rule has sorted ``tokens``, ``key``, ``support`` and ``confidence``. ``key`` is its rarest
    token, used as the join key for matching. Supersets of other rules are dropped. Unlabeled
    examples are ignored, duplicates are counted separately, and the result is empty if there are
    too few bad examples.
    """
    labeled = examples.where(F.col("is_bad").isNotNull())
    baskets = labeled.select(
        F.monotonically_increasing_id().alias("example"),
        tokenize_url(F.col("url")).alias("held"),
        "is_bad",
    )
    baskets = materialize(baskets, "baskets")
    n_bad = baskets.where("is_bad").count()
    min_count = max(config.min_examples, math.ceil(config.min_support * n_bad), 1)
    if n_bad < min_count:
        return examples.sparkSession.range(0).select(
            F.inline(F.lit(None).cast(_RULES_TYPE))
        )

    occurrences = baskets.select("example", "is_bad", F.explode("held").alias("token"))
    counts = F.count_if("is_bad").alias("bad"), F.count("*").alias("uses")
    # Tokens whose example sets have the same 128-bit digest are equivalent; mine one per group.
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "example")) for seed in (0, 1))
    )
    tokens = occurrences.groupBy("token").agg(*counts, digest.alias("digest"))
    aggs = F.min("token").alias("token"), F.collect_list("token").alias("twins")
    freq_tokens = (
        tokens.where(F.col("bad") >= min_count)
        .groupBy("digest", "bad", "uses")
        .agg(*aggs)
    )
    freq_tokens = materialize(freq_tokens.drop("digest"), "frequent-tokens")

    is_confident = (F.col("bad") >= min_count) & (
        F.col("bad") / F.col("uses") >= config.min_confidence
    )
    pruned_baskets = (
        lookup_join(occurrences, freq_tokens.where(~is_confident), ["token"], "semi")
        .groupBy("example", "is_bad")
        .agg(F.sort_array(F.collect_list("token")).alias("held"))
    )
    # A large site's URLs mostly differ only in rare tokens, so they aggregate to a few rows.
    patterns = materialize(pruned_baskets.groupBy("held").agg(*counts), "patterns")
    rules = materialize(
        _find_confident_itemsets(patterns, freq_tokens, min_count, is_confident),
        "rules",
    )

    matches = _match_rules(rules.select(F.col("tokens").alias("held")), rules)
    redundant = matches.where(F.size("held") > F.size("tokens")).selectExpr(
        "held AS tokens"
    )
    return materialize(
        _expand_equivalent_tokens(rules.join(redundant, "tokens", "anti"), freq_tokens),
        "rules",
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    The output columns are ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``mined_rule``. The longest matching site rule takes precedence and is reported in ``rule``;
    ties go to the first listed. Otherwise, a page is blocked if its URL contains all tokens of a
    mined rule. ``mined_rule`` is the highest-confidence match; ties go to the last in sort order.

    Every row gets a verdict, even if its id is null or duplicated. A null URL, or one without
    ``://``, has an empty host and path and is allowed. URLs are never truncated, and empty input
    produces empty output. Other input columns are ignored.
    """
    urls = pages.select("url").distinct().withColumn("held", tokenize_url(F.col("url")))
    best_rule = F.max(
        F.struct("confidence", F.array_join("tokens", " ").alias("name"))
    )["name"]
    blocked_urls = (
        _match_rules(urls, mined_rules)
        .groupBy("url")
        .agg(best_rule.alias("mined_rule"))
    )
    parsed_pages = lookup_join(
        pages.select("page_id", "url"), blocked_urls, ["url"]
    ).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    mined_verdict = F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    return parsed_pages.withColumn("listed", _longest_matching_rule(site_rules)).select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
        "mined_rule",
    )


def _find_confident_itemsets(
    patterns: DataFrame, freq_tokens: DataFrame, min_count: int, is_confident: Column
) -> DataFrame:
    """Find itemsets that meet the support and confidence thresholds, including all minimal ones.

    The output columns are ``tokens``, ``key``, ``bad`` and ``uses``.
    """
    level = freq_tokens.selectExpr(
        "array(token) AS tokens", "token AS key", "bad", "uses"
    )
    levels, remaining = [level], patterns
    while not remaining.where(
        (F.col("bad") > 0) & (F.size("held") > _SMALL_BASKET_SIZE)
    ).isEmpty():
        level = materialize(
            _extend_itemsets(remaining, level.where(~is_confident), min_count), "sets"
        )
        remaining = materialize(
            _prune_patterns(remaining, level.where(~is_confident)), "patterns"
        )
        levels.append(level)
    candidates = _generate_candidate_itemsets(remaining, freq_tokens, min_count).where(
        F.size("tokens") > len(levels)
    )
    candidate_counts = _sum_counts(_match_rules(patterns, candidates), "tokens", "key")
    return union_all([*levels, candidate_counts]).where(is_confident)


def _extend_itemsets(
    patterns: DataFrame, itemsets: DataFrame, min_count: int
) -> DataFrame:
    """Extend low-confidence k-itemsets to frequent (k+1)-itemsets.

    A candidate is kept only if each of its k-subsets is in ``itemsets`` and matches more examples.
    """
    next_tokens = F.filter("held", lambda token: token > F.array_max("tokens"))
    extensions = _match_rules(patterns, itemsets.select("tokens", "key")).withColumn(
        "next", F.explode(next_tokens)
    )
    candidates = _sum_counts(
        extensions, F.array_append("tokens", F.col("next")).alias("tokens"), "key"
    )
    subset = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    subsets = candidates.where(F.col("bad") >= min_count).withColumn("subset", subset)
    subset_counts = itemsets.selectExpr("tokens AS subset", "uses AS subset_uses")
    valid_subsets = lookup_join(subsets, subset_counts, ["subset"], "inner").where(
        "subset_uses > uses"
    )
    return (
        valid_subsets.groupBy(*candidates.columns)
        .count()
        .where("count = size(tokens)")
        .drop("count")
    )


def _prune_patterns(patterns: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Restrict each pattern to the tokens of the low-confidence ``itemsets`` that it matches.

    Only those tokens can be part of a larger rule.
    """
    matches = _match_rules(patterns, itemsets.select("tokens", "key"))
    by_pattern = matches.withColumn("token", F.explode("tokens")).groupBy(
        *patterns.columns
    )
    pruned = by_pattern.agg(F.sort_array(F.collect_set("token")).alias("kept"))
    return _sum_counts(pruned, F.col("kept").alias("held"))


def _generate_candidate_itemsets(
    patterns: DataFrame, freq_tokens: DataFrame, min_count: int
) -> DataFrame:
    """Run FP-growth on bad examples and return each frequent itemset's ``tokens`` and ``key``."""
    # Cap copies at `min_count`, enough to make a basket frequent; exact counts are computed later.
    copies = F.explode(F.sequence(F.lit(1), F.least("bad", F.lit(min_count))))
    baskets = (
        patterns.where("bad > 0").select("held", copies).selectExpr("held AS items")
    )
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    model = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(baskets)
    ).fit(baskets)
    items = model.freqItemsets.select(
        F.sort_array("items").alias("tokens"), F.explode("items").alias("token")
    )
    rarest_token = F.min(F.struct("uses", "token"))["token"].alias("key")
    return materialize(
        lookup_join(items, freq_tokens, ["token"]).groupBy("tokens").agg(rarest_token),
        "sets",
    )


def _expand_equivalent_tokens(itemsets: DataFrame, freq_tokens: DataFrame) -> DataFrame:
    """Expand each itemset into one rule per combination of equivalent tokens."""
    metrics = "bad AS support", "bad / uses AS confidence"
    items = itemsets.selectExpr("tokens", *metrics, "explode(tokens) AS token")
    equivalents = F.transform(
        "twins", lambda token: F.struct("uses", token.alias("token"))
    )
    by_itemset = lookup_join(items, freq_tokens, ["token"]).groupBy(
        "tokens", "support", "confidence"
    )
    rules = materialize(
        by_itemset.agg(F.collect_list(equivalents).alias("choices")), "choices"
    )
    item_cols = [
        f"pick_{i}" for i in range(rules.agg(F.max(F.size("tokens"))).first()[0] or 1)
    ]
    rules = rules.withColumns(
        {column: F.get("choices", i) for i, column in enumerate(item_cols)}
    )
    for column in item_cols:
        rules = rules.withColumn(column, F.explode_outer(column))
    rule_items = F.array_compact(F.array(*item_cols))
    return rules.select(
        F.sort_array(rule_items["token"]).alias("tokens"),
        F.array_min(rule_items)["token"].alias("key"),
        "support",
        "confidence",
    )


def _sum_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("uses").alias("uses"))


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``held`` array."""
    postings = lookup_join(
        df.withColumn("key", F.explode("held")), rules, ["key"], "inner"
    )
    return postings.where(F.size(F.array_except("tokens", "held")) == 0)


def _longest_matching_rule(site_rules: Sequence[SiteRule]) -> Column:
    dotted_host = F.concat(F.lit("."), F.col("host"))
    matches = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            site_rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
