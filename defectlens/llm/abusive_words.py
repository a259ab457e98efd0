"""Blocklist for the abusive language quality rule, extended with stems learned from labels."""

import re
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.llm.rows import text_or_empty
from defectlens.sinks.scratch import materialize

# Common English insults and profanity.
ABUSIVE_WORDS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fool fuck fucking idiot imbecile jerk
    loser moron pathetic scum scumbag shit stupid trash vermin worthless
""".split()

MAX_EXAMPLES = 5_000

# Suffix marking a stem that must match a whole word.
WORD_END = "$"

_MIN_STEM_LENGTH = 4
_MIN_TOXIC_TEXTS, _MIN_TOXIC_SHARE = 8, 0.97


def count_abusive_words(text: Column, stems: Sequence[str] = ()) -> Column:
    """Count the words in ``text`` that match the blocklist or one of the learned ``stems``."""

    def build_suffix_pattern(stem: str) -> str:
        return r"(?!\p{L})".join(map(re.escape, stem[1:].split(WORD_END)))

    # Group by first letter so each word is tested against only a few entries of a long list.
    entries = sorted([*(word + WORD_END for word in ABUSIVE_WORDS), *stems])
    branches = (
        f"{re.escape(letter)}(?:{'|'.join(map(build_suffix_pattern, group))})"
        for letter, group in groupby(entries, lambda stem: stem[0])
    )
    return F.regexp_count(
        F.lower(text), F.lit(rf"(?<!\p{{L}})(?:{'|'.join(branches)})")
    )


def learn_abusive_stems(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[str]:
    """Learn words and prefixes, in any language, found almost only in texts labeled ``toxic``.

    At most ``max_examples`` labeled ids are sampled. Texts are deduplicated by word set, so benign
    words in copies of one toxic text aren't learned. An insult that is short or shares a prefix
    with a benign word is returned as a whole word, with :data:`WORD_END`. Null labels are ignored,
    and the result is empty if there are too few labels.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic") == 1).alias("is_toxic")
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    by_word_set = texts.groupBy(F.sort_array(words).alias("words"))
    examples = materialize(
        by_word_set.agg(F.max("is_toxic").alias("is_toxic")), "examples"
    )

    # A prefix can't be longer than the longest word of any toxic text that contains it.
    max_word_length = F.array_max(
        F.transform("words", lambda word: F.length(word))
    ).alias("longest")
    lengths = examples.where("is_toxic").select(max_word_length).dropna()
    top_lengths = lengths.orderBy(F.desc("longest")).take(_MIN_TOXIC_TEXTS)
    if len(top_lengths) < _MIN_TOXIC_TEXTS:
        return []

    def generate_stems(word: Column) -> Column:
        max_length = F.least(F.length(word), F.lit(top_lengths[-1].longest))
        sizes = F.when(
            max_length >= _MIN_STEM_LENGTH,
            F.sequence(F.lit(_MIN_STEM_LENGTH), max_length),
        )
        prefixes = F.transform(
            sizes.otherwise(F.array()), lambda size: F.left(word, size)
        )
        return F.array_append(prefixes, F.concat(word, F.lit(WORD_END)))

    stems = F.array_distinct(F.flatten(F.transform("words", generate_stems)))
    toxic_count = F.col("toxic")
    toxic_stems = (
        examples.select("is_toxic", F.explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(F.count_if("is_toxic").alias("toxic"), F.count("*").alias("texts"))
        .where(
            (toxic_count >= _MIN_TOXIC_TEXTS)
            & (toxic_count >= _MIN_TOXIC_SHARE * F.col("texts"))
        )
    )
    return _prune_redundant_stems(dict(toxic_stems.select("stem", "toxic").collect()))


def _prune_redundant_stems(toxic_counts: Mapping[str, int]) -> list[str]:
    """Drop redundant stems while still matching the same toxic texts.

    Among a word's prefixes with equal document frequency, keep the longest to minimize false
    positives. Stems that start with a retained prefix are already covered by it and are dropped.
    """
    redundant_prefixes = {
        stem[:-1]
        for stem, count in toxic_counts.items()
        if not stem.endswith(WORD_END) and toxic_counts.get(stem[:-1]) == count
    }
    retained_stems = []
    for stem in sorted(toxic_counts.keys() - redundant_prefixes):
        if not (retained_stems and stem.startswith(retained_stems[-1])):
            retained_stems.append(stem)
    return retained_stems
