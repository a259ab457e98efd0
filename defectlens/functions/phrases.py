"""Tokenize narratives into words and bigrams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"\p{L}[\p{L}\p{M}]*"


def tokenize_words(text: Column) -> Column:
    """Return the lowercased words in order, dropping numbers and punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def build_bigrams(tokens: Column) -> Column:
    """Build space-separated bigrams from the output of :func:`tokenize_words`."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.transform(
        next_tokens, lambda next_token, i: F.concat_ws(" ", tokens[i], next_token)
    )
