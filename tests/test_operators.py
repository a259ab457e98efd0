"""Test the generic operators against brute-force reference implementations."""

import random
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from defectlens.functions.failure_phrases import failures
from defectlens.functions.phrases import build_bigrams, tokenize_words
from defectlens.operators.graph import connected_components, find_roots
from defectlens.operators.joins import asof_join, period_join, with_totals
from defectlens.operators.sequences import with_position_and_next, with_previous
from tests.support import collect_sorted_rows


def table(column_names: str, rows):
    return SparkSession.active().createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names.split())
    )


def days(offset: int) -> date:
    return date(1969, 11, 1) + timedelta(days=offset)


def test_connected_components_handles_chains_stars_and_cycles():
    rng = random.Random(1)
    edges = [
        *((n, n + 1) for n in range(300)),
        *((1000, n) for n in range(1001, 1500)),
        *((rng.randrange(2000, 2600), rng.randrange(2600, 3200)) for _ in range(600)),
        *[(-1, -2), (-2, -1), (-1, -1)],
    ]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))

    nodes_by_label = {}
    labels_df = connected_components(table("node neighbor", edges))
    for node, label in collect_sorted_rows(labels_df, "node", "label"):
        nodes_by_label.setdefault(label, []).append(node)

    assert set(map(tuple, nodes_by_label.values())) == {
        tuple(sorted(nodes)) for nodes in component_by_node.values()
    }


def test_find_roots_resolves_long_chains_and_excludes_cycles():
    rng = random.Random(2)
    parents = {
        **{n: n - 1 if n else None for n in range(130)},
        **{n: rng.choice([None, 129, *range(200, 260)]) for n in range(200, 260)},
        **{300: 300, 301: 302, 302: 301, 303: 302},
    }

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] is None:
                return node, depth
            node = parents[node]

    expected = [
        (node, *find_root_and_depth(node))
        for node in parents
        if find_root_and_depth(node)
    ]
    assert (
        collect_sorted_rows(find_roots(table("node parent", parents.items())))
        == expected
    )


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_block_partitioned_sequences_match_window_functions(block_size):
    rng = random.Random(3)
    input_df = table(
        "key at value",
        [
            (rng.choice("aaaabc"), sort_key, rng.choice([1, 2, None]))
            for sort_key in rng.sample(range(-99, 200), 120)
        ],
    )
    block = F.floor(F.col("at") / block_size)
    window = Window.partitionBy("key").orderBy("at")

    lagged_df = with_previous(input_df, "key", "at", block, ["at", "value"])
    numbered_df = with_position_and_next(input_df, "key", "at", block)

    assert sorted(lagged_df.collect()) == sorted(
        input_df.withColumn(
            "previous", F.lag(F.struct("at", "value")).over(window)
        ).collect()
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        input_df.select("*", F.row_number().over(window), F.lead("at").over(window))
    )


def test_asof_and_period_joins_return_point_in_time_state():
    rng = random.Random(4)
    events = [(rng.choice("abz"), days(rng.randrange(200))) for _ in range(300)]
    period_starts = [(key, days(n)) for key in "ab" for n in range(10, 190, 45)]
    events_df = table("key day", events)

    asof_df = asof_join(
        events_df,
        table("key day since", [(*row, row[1]) for row in period_starts]),
        ["key"],
        "day",
    )
    periods_df = table("key first_day", period_starts).select(
        "*",
        F.date_add("first_day", 39).alias("last_day"),
        F.col("first_day").alias("since"),
    )

    expected = sorted(
        (
            key,
            day,
            max((d for k, d in period_starts if k == key and d <= day), default=None),
        )
        for key, day in events
    )
    assert collect_sorted_rows(asof_df) == expected
    assert collect_sorted_rows(period_join(events_df, periods_df, ["key"], "day")) == [
        (key, day, start_date)
        for key, day, start_date in expected
        if start_date and (day - start_date).days < 40
    ]


def test_totals_treat_null_as_a_group():
    counts_df = table("key n", [("a", 1), ("a", 2), (None, 4), (None, 8)])
    assert collect_sorted_rows(
        with_totals(counts_df, "n", own=["key"], everything=[])
    ) == [
        (None, 4, 12, 15),
        (None, 8, 12, 15),
        ("a", 1, 3, 15),
        ("a", 2, 3, 15),
    ]


def test_tokenizes_words_and_builds_bigrams():
    texts_df = table(
        "text",
        [("At 30 mph the Brake-pedal went soft. Café smell,\nhot plastic",), ("",)],
    )
    bigrams = build_bigrams(F.col("words"))
    result_df = texts_df.withColumn("words", tokenize_words(F.col("text"))).select(
        F.size("words"), F.size(bigrams), F.slice(bigrams, 1, 2)
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0, []),
        (11, 10, ["at mph", "mph the"]),
    ]


def test_extracts_part_and_symptom_across_phrasings():
    expected = {
        "At 30 mph the Brake-pedal went soft. Café smell": [
            ("brake pedal", "went soft")
        ],
        "My brake hoses have suddenly burst on the highway": [("brake hose", "burst")],
        "BRAKE HOSE BURST! Then the brake hose burst again.": [("brake hose", "burst")],
        "the wheel speed sensor failed because of a weld": [
            ("wheel speed sensor", "failed")
        ],
        "The harness smelled of hot plastic and the fuse blew": [
            ("harness", "smelled of hot plastic"),
            ("fuse", "blew"),
        ],
        "The car ran into a parked van. The dealer kept it for 6 days.": [],
        "a " * 100_000: [],
        "": [],
    }
    texts_df = table("text", [(text,) for text in expected])
    rows = texts_df.select("text", failures(F.col("text"))).collect()
    assert {text: list(map(tuple, pairs)) for text, pairs in rows} == expected
