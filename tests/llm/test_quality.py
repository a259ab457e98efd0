from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from defectlens.llm.abusive_words import count_abusive_words, learn_abusive_stems
from defectlens.llm.quality import (
    REPEATED_PHRASES,
    Rule,
    assess_quality,
    drop_low_quality,
    profile_rules,
    build_default_rules,
)
from defectlens.llm.queries import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    get_executed_plan,
    generate_text,
)
from tests.support import collect_sorted_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_hand_computed_values():
    expected = {
        "a b c d e x a b c d e": (11, 11, 0, 0, 10),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a b": (7, 7, 0, 0, 6),
        "a b c d e\nA b c d e": (10, 10, 0, 0, 0),
        "x\n\n \nx\n \nx \nx": (4, 4, 0, 2, 0),
        "😀 <é>\v#\f|": (3, 7, 4, 0, 0),
    }
    assessed_df = assess_quality(documents(enumerate(expected)), COUNT_COLUMNS)
    assert [
        row[1:] for row in collect_sorted_rows(assessed_df, "doc_id", *COUNT_COLUMNS)
    ] == list(expected.values())


def test_drops_low_quality_documents_without_shuffle_or_python_udfs():
    phrase = generate_text(9, 5)
    clean_texts = [
        generate_text(1, 10),
        f"{phrase} {generate_text(2, 40)} {phrase}",
        f"{generate_text(3, 30)} trash",
    ]
    low_quality_texts = [
        generate_text(1, 9),
        f"{phrase} {generate_text(2, 39)} {phrase}",
        "\n".join([*"aabbccacbacba", generate_text(4, 200)]),
        generate_text(5, 50).replace(" ", " | "),
        generate_text(6, 50).upper(),
        " ".join(map(str, range(1000, 1050))),
        f"{generate_text(7, 30)} Stupid idiot!",
    ]
    docs_df = documents(enumerate(clean_texts + low_quality_texts))

    filtered_df = drop_low_quality(docs_df)

    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.where(F.col("doc_id") < len(clean_texts))
    )
    assert get_executed_plan(filtered_df).count(
        "Exchange hash"
    ) == 0 and "Python" not in get_executed_plan(filtered_df)


def test_rules_are_ordered_by_rejections_per_cost():
    docs_df = documents((n, generate_text(n, 1500) * (1 + n % 2)) for n in range(60))
    noop_rule = Rule("never", lambda signals: signals["n_chars"] < 0)
    cheap_rule = Rule("cheap", lambda signals: signals["n_chars"] > 15_000)

    profiles = profile_rules(docs_df, [noop_rule, REPEATED_PHRASES, cheap_rule])

    assert [(profile.rule.name, profile.rejected_share) for profile in profiles] == [
        ("cheap", 0.5),
        ("repeated_phrases", 0.5),
        ("never", 0.0),
    ]


def test_rules_short_circuit_after_first_rejection():
    rules = [
        Rule("short", lambda signals: signals["n_chars"] < 5),
        Rule(
            "fragile",
            lambda signals: F.assert_true(signals["n_chars"] >= 5).isNotNull(),
        ),
    ]
    assessed_df = assess_quality(
        documents([(1, "a"), (2, "long enough")]), rules=rules, sample_rows=0
    )
    assert collect_sorted_rows(assessed_df) == [(1, False, "short"), (2, True, None)]


def test_handles_edge_case_rows():
    results = collect_sorted_rows(
        assess_quality(documents(EDGE_CASE_ROWS), ["n_words"]),
        "doc_id",
        "n_words",
        "kept",
    )
    word_counts = [
        (doc_id, len((text or "").split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(results) == Counter(
        (doc_id, n, n >= 10) for doc_id, n in word_counts
    )


def test_learns_stems_shared_by_distinct_toxic_texts():
    # "zorp" is a placeholder for an insult in an arbitrary language.
    toxic_texts = [
        f"{generate_text(max(n, 10), 20)} Zorp{'aeo'[n % 3]}" for n in range(20)
    ]
    docs_df = documents(
        [
            *enumerate(toxic_texts + [generate_text(n, 20) for n in range(30, 90)], 10),
            *EDGE_CASE_ROWS,
        ]
    )
    labels = [(n, 1, int(n < 30)) for n in range(10, 90)] + [
        (None, 1, 1),
        (1, 1, 1),
        (5, 1, None),
    ]

    assert learn_abusive_stems(docs_df, create_df("labels", labels)) == ["zorp"]
    assert learn_abusive_stems(docs_df, create_df("labels", [])) == []


def test_learned_stem_is_no_shorter_than_labels_require():
    docs_df = documents(
        (n, generate_text(n, 20) + " pathogre" * (n < 10)) for n in range(40)
    )
    labels_df = create_df("labels", [(n, 1, int(n < 10)) for n in range(40)])

    # "pathogre" is a synthetic insult; the shorter stem "path" would cause false positives.
    assert learn_abusive_stems(docs_df, labels_df) == ["pathogre"]


def test_learns_all_discriminative_words_in_document():
    # The insults are synthetic.
    insults = ["".join(letters) + "z" for letters in product("bcdfgh", repeat=3)]
    docs_df = documents(
        (n, " ".join([generate_text(n, 20), *insults * (n < 10)])) for n in range(40)
    )
    labels_df = create_df("labels", [(n, 1, int(n < 10)) for n in range(40)])

    assert learn_abusive_stems(docs_df, labels_df) == insults


def test_learns_insults_that_are_short_or_share_prefixes_with_benign_words():
    # The insults and the benign words that share their prefixes are synthetic.
    benign_text = "zugel blorfen wunderbarlich"
    endings = [f"zug blorf wunderbarzog{letter}" for letter in "abcdefghij"] + [
        benign_text
    ] * 30
    docs_df = documents(
        (n, f"{generate_text(n, 20)} {ending}") for n, ending in enumerate(endings)
    )
    labels_df = create_df("labels", [(n, 1, int(n < 10)) for n in range(40)])

    abusive_word_count = count_abusive_words(
        F.col("text"), learn_abusive_stems(docs_df, labels_df)
    )

    holdout_docs_df = documents([(1, "Zug, blorf! wunderbarzogz"), (2, benign_text)])
    assert collect_sorted_rows(
        holdout_docs_df.select("doc_id", abusive_word_count.alias("hits"))
    ) == [(1, 3), (2, 0)]


def test_quality_assessment_agrees_with_holdout_labels(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    holdout_labels_df = labels_df.where("doc_id % 4 = 0")
    rules = build_default_rules(
        learn_abusive_stems(docs_df, labels_df.subtract(holdout_labels_df))
    )

    holdout_docs_df = docs_df.join(holdout_labels_df, "doc_id", "semi").repartition(8)
    assessed_pdf = (
        assess_quality(holdout_docs_df, rules=rules, sample_rows=50)
        .join(holdout_labels_df, "doc_id")
        .toPandas()
    )

    assert not assessed_pdf.query("quality == 0").kept.any()
    # The English word list alone misses half. Insults with benign prefixes can't be learned.
    assert assessed_pdf.query("toxic == 1").kept.mean() < 1 / 3
    clean_pdf = assessed_pdf.query("quality == 1 and toxic == 0")
    assert set(clean_pdf.rejected_by.dropna()) <= {"too_few_words", "repeated_phrases"}
