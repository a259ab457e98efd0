import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from defectlens.llm.lsh_forest import ForestConfig
from defectlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from defectlens.llm.prefix_filter import find_candidate_pairs
from defectlens.llm.shingles import SimilarityConfig, compute_minhash_signatures
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted_rows


def brute_force_duplicate_groups(texts: list[str], shingle_size: int) -> list[tuple]:
    def get_shingles(text: str) -> set[tuple]:
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size, 0) + 1)
        return {tuple(words[i : i + shingle_size]) for i in starts} - {()}

    shingles, components = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = [low if label == high else label for label in components]
    return [
        (i, len(shingles[i]), label, label == i) for i, label in enumerate(components)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def test_duplicate_groups_match_brute_force():
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    passage = generate_text(2, 70)
    edit_chain = [generate_text(3, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [
        # Most variants match the base text but not each other, and overload its LSH root buckets.
        *(
            apply_random_edits(base_text, rng.choice([3, 3, 4]), rng)
            for _ in range(150)
        ),
        *(f"{passage} {generate_text(100 + n, rng.randint(5, 30))}" for n in range(80)),
        *edit_chain,
        base_text,
        *[generate_text(4, 30)] * 40,
        "Two Words",
        "two\twords",
        "É a b c",
        "é a b c",
    ]
    rng.shuffle(texts)

    groups_df = find_near_duplicates(
        documents(enumerate(texts)), SimilarityConfig(4), ForestConfig(region_size=4)
    )

    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts, 4)


def test_threshold_is_inclusive_and_first_row_is_preserved():
    at_threshold = generate_text(1, 104).split()
    below_threshold = generate_text(2, 104).split()
    docs_df = documents(
        enumerate(
            map(
                " ".join,
                [
                    at_threshold,
                    at_threshold[:84],
                    below_threshold,
                    below_threshold[:83],
                ],
            )
        )
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        docs_df.where("doc_id != 1")
    )


def test_handles_edge_case_rows():
    assert Counter(
        collect_sorted_rows(find_near_duplicates(documents(EDGE_CASE_ROWS)))
    ) == {
        (-(2**63), 1, -(2**63), True): 1,
        (1, 0, 1, True): 1,
        (2, 0, 2, True): 1,
        (3, 0, 3, True): 1,
        (4, 39_996, 4, True): 1,
        (5, 56, 5, True): 2,
        (5, 56, 5, False): 1,
        (None, 56, None, True): 1,
        (None, 0, None, True): 1,
    }


def test_neighbor_pair_count_is_linear_in_large_cluster():
    rng = random.Random(2)
    forest = ForestConfig(trees=8)
    docs_df = documents(
        (n, apply_random_edits(generate_text(1, 200), 1, rng)) for n in range(400)
    )
    keyed_df = docs_df.withColumn("row_key", F.col("doc_id"))
    signatures_df = compute_minhash_signatures(
        keyed_df, SimilarityConfig(), forest.labels
    )
    nodes_df = signatures_df.select(F.col("row_key").alias("node"), "signature")

    pairs = collect_sorted_rows(
        forest.neighbors(forest.shared_roots(nodes_df), nodes_df), "node", "neighbor"
    )

    assert len(pairs) <= 400 * forest.trees
    assert {node for pair in pairs for node in pair} == set(range(400))


def test_common_passage_alone_does_not_produce_candidate_pairs():
    texts = [
        f"{generate_text(1, 70)} {generate_text(100 + n // 2, 25)} {n}"
        for n in range(60)
    ]
    nodes_df = documents(enumerate(texts)).selectExpr(
        "doc_id AS node", "doc_id AS label", "text"
    )
    pairs_df = find_candidate_pairs(nodes_df, SimilarityConfig(), block_bytes=5_000)
    assert collect_sorted_rows(pairs_df) == [(n + 1, n) for n in range(0, 60, 2)]


def test_pairs_variants_with_base_text_rather_than_each_other():
    rng = random.Random(3)
    base_text = generate_text(1, 150)
    texts = [base_text, *(apply_random_edits(base_text, 3, rng) for _ in range(300))]
    nodes_df = documents(enumerate(texts)).selectExpr(
        "doc_id AS node", "doc_id AS label", "text"
    )

    pairs = collect_sorted_rows(find_candidate_pairs(nodes_df, SimilarityConfig()))

    assert {(n, 0) for n in range(1, 301)} <= set(pairs)
    assert len(pairs) < 300 * 299 / 2 / 20
