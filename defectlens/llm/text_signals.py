"""Count-based text quality signals. Each is a single column expression and needs no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from defectlens.llm.rows import let

NGRAM_SIZE = 5

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_CHARS}]+"), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )


def _length_without(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.length(F.regexp_replace(text, f"{pattern}+", ""))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [words[start + i] for i in range(NGRAM_SIZE)]


def _ngram_hashes(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - NGRAM_SIZE + 1, F.lit(0))
    )
    return F.transform(
        start_words, lambda _, start: F.xxhash64(*_ngram_at(words, start))
    )


def _ngram_entry(phrase: Column, start: Column) -> Column:
    return F.struct(phrase.alias("phrase"), start.alias("start"))


def _repeated_ngram_starts(entries: Column) -> Column:
    """Return the sorted start positions of n-grams that occur more than once."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_entries, i + step)["phrase"] for step in (-1, 1)
            )
            return (entry["phrase"] == prev_ngram) | (entry["phrase"] == next_ngram)

        return F.filter(sorted_entries, is_duplicate)

    return F.sort_array(let(F.sort_array(entries), find_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    # The gap after the last n-gram is null, which `least` ignores.
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(NGRAM_SIZE)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_ngram_words(text: Column) -> Column:
    """Count the words in repeated n-grams, comparing strings only where hashes match."""

    def count_repeated_words(words: Column, hashes: Column) -> Column:
        candidates = F.transform(
            _repeated_ngram_starts(F.transform(hashes, _ngram_entry)),
            lambda start: _ngram_entry(
                F.concat_ws(" ", *_ngram_at(words, start)), start
            ),
        )
        starts = _repeated_ngram_starts(candidates)
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(starts, _count_covered_words)
        )

    return let(
        _words(text),
        lambda words: let(
            _ngram_hashes(words), lambda hashes: count_repeated_words(words, hashes)
        ),
    )


# Words are delimited by ASCII whitespace, blank lines are not counted, and characters are
# Unicode code points.
SIGNALS: dict[str, Callable[[Column], Column]] = {
    "n_chars": F.length,
    "n_words": lambda text: F.size(_words(text)),
    "word_chars": _length_without(f"[{_WHITESPACE_CHARS}]"),
    "n_symbols": _length_without("[^#*$%&|<>]"),
    "n_capitals": _length_without(r"\P{Lu}"),
    "n_digits": _length_without("[^0-9]"),
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    # Duplicate lines, excluding the first occurrence.
    "n_dup_lines": lambda text: let(_non_blank_lines(text), _count_duplicates),
    # Words immediately followed by the same word.
    "n_doubled_words": lambda text: F.regexp_count(
        text, F.lit(r"(?<!\S)(\S++)\s++(?=\1(?!\S))")
    ),
    # Words covered by any occurrence of a repeated 5-gram.
    "n_repeat_words": _count_repeated_ngram_words,
}
