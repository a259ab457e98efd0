import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from defectlens.llm.queries import url_verdicts
from defectlens.llm.url_filter import (
    MiningConfig,
    classify_urls,
    mine_block_rules,
    tokenize_url,
)
from tests.llm.corpus import create_df, get_executed_plan, write_corpus
from tests.support import collect_sorted_rows


def generate_labeled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, is_bad) pairs in which no single token identifies a bad URL.

    A URL is bad if it contains both "free" and "prize", or "promo" on beta.test.
    """
    rng, examples = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["alpha.test", "beta.test", "gamma.test"])
        words = rng.sample(
            ["free", "prize", "promo", "news", "shop", "help", "blog"], 2
        )
        is_bad = set(words) == {"free", "prize"} or (
            host == "beta.test" and "promo" in words
        )
        examples.append((f"https://{host}/{words[0]}-{words[1]}", is_bad))
    return examples


def test_longest_matching_rule_applies_and_malformed_urls_are_allowed(spark, tmp_path):
    long_path = "/de/" + "a/" * 50_000
    expected = {
        "http://a.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://x.com/de/": ("example.org", "", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/DE/\nx": ("É.com", "/DE/\nx", None, "allow"),
        "http://x.com:80/de/": ("x.com:80", "/de/", None, "allow"),
        "://x.com/fr/#/de/": ("x.com", "/fr/", "com/fr/", "allow"),
        f"http://x.com{long_path}": ("x.com", long_path, "com/de/", "block"),
        "x.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(None, None), *enumerate(expected), (12, None)]
    labels = [(0, None, None), (None, 0, 1), (1, 0, 0)]
    data_dir = write_corpus(tmp_path, pages=pages, labels=labels)

    verdicts_df = url_verdicts(spark, data_dir).drop("mined_rule")

    assert collect_sorted_rows(verdicts_df) == [
        (page_id, *expected[url]) for page_id, url in pages
    ]


def test_mined_rules_are_minimal_meet_thresholds_and_generalize_to_unseen_urls(spark):
    examples_df = spark.createDataFrame(
        [*generate_labeled_urls(1, 900), (None, None)], ["url", "is_bad"]
    )
    tokenized_rows = (
        examples_df.dropna().select(tokenize_url(F.col("url")), "is_bad").collect()
    )
    baskets = [(set(tokens), is_bad) for tokens, is_bad in tokenized_rows]
    expected_rules = []
    for size in (1, 2, 3):
        for tokens in combinations(
            sorted(set().union(*(url_tokens for url_tokens, _ in baskets))), size
        ):
            labels = [
                is_bad
                for url_tokens, is_bad in baskets
                if url_tokens.issuperset(tokens)
            ]
            is_minimal = not any(set(rule) < set(tokens) for rule, _ in expected_rules)
            if is_minimal and sum(labels) >= max(10, 0.8 * len(labels)):
                expected_rules.append((list(tokens), sum(labels)))

    rules_df = mine_block_rules(examples_df)
    holdout = generate_labeled_urls(2, 300)
    verdicts_df = classify_urls(
        create_df("pages", enumerate(url for url, _ in holdout)), [], rules_df
    )

    assert collect_sorted_rows(rules_df, "tokens", "support") == sorted(expected_rules)
    blocked = [
        verdict == "block"
        for _, verdict in collect_sorted_rows(verdicts_df, "page_id", "verdict")
    ]
    assert blocked == [is_bad for _, is_bad in holdout]
    assert "Python" not in get_executed_plan(
        verdicts_df
    ) and "Arrow" not in get_executed_plan(verdicts_df)


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    spam_url = "https://spam.test/" + "/".join(f"w{n}" for n in range(60))
    examples = [(spam_url, True)] * 50 + [("https://fine.test/", False)] * 100

    rules_df = mine_block_rules(
        spark.createDataFrame(examples, ["url", "is_bad"]), MiningConfig()
    )

    assert collect_sorted_rows(
        classify_urls(create_df("pages", [(1, spam_url)]), [], rules_df), "verdict"
    ) == [("block",)]


def test_site_specific_tokens_do_not_mask_combinations_of_low_confidence_tokens(spark):
    # These URLs are synthetic.
    examples = [("https://m.casino-win.spam.test/a/b/c/free/prize", True)] * 20
    examples += [
        (f"https://fine.example/{word}", False) for word in ("free", "prize")
    ] * 20
    pages = enumerate(["https://new.example/free-prize", "https://new.example/free"])

    rules_df = mine_block_rules(spark.createDataFrame(examples, ["url", "is_bad"]))

    verdicts_df = classify_urls(create_df("pages", pages), [], rules_df)
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]


@pytest.mark.parametrize("n_words", [10, 13])
def test_rules_mined_from_long_urls_match_brute_force(spark, n_words):
    rng, examples = random.Random(3), []
    for _ in range(70):
        words = rng.sample([*"abcdefghijklmno", "x-y"], n_words)
        is_bad = {"a", "b", "x-y"} <= set(words) or rng.random() < 0.2
        examples.append((f"https:///{'/'.join(words)}", is_bad))
    examples = spark.createDataFrame(examples, ["url", "is_bad"])
    bad_counts, total_counts = Counter(), Counter()
    for url_tokens, is_bad in examples.select(
        F.sort_array(tokenize_url(F.col("url"))), "is_bad"
    ).collect():
        subsets = [
            subset
            for size in range(len(url_tokens))
            for subset in combinations(url_tokens, size + 1)
        ]
        total_counts.update(subsets)
        bad_counts.update(subsets * is_bad)
    expected = {}
    for tokens in sorted(bad_counts, key=len):
        confidence, itemset = bad_counts[tokens] / total_counts[tokens], frozenset(
            tokens
        )
        if (
            bad_counts[tokens] >= 10
            and confidence >= 0.8
            and not any(rule < itemset for rule in expected)
        ):
            rarest_token = min(tokens, key=lambda token: total_counts[(token,)])
            expected[itemset] = (
                list(tokens),
                rarest_token,
                bad_counts[tokens],
                confidence,
            )

    rules_df = mine_block_rules(examples)

    assert sorted(map(tuple, rules_df.collect())) == sorted(expected.values())


def test_long_url_of_unrelated_low_confidence_tokens_yields_a_rule_per_pair(spark):
    words = [f"w{n:02d}" for n in range(40)]
    examples = [(f"https:///{'/'.join(words)}", True)] * 10
    examples += [(f"https:///{word}", False) for word in words] * 5

    rules_df = mine_block_rules(spark.createDataFrame(examples, ["url", "is_bad"]))

    pairs = combinations([f"path:{word}" for word in words], 2)
    assert collect_sorted_rows(rules_df, "tokens", "support") == [
        (list(pair), 10) for pair in pairs
    ]
