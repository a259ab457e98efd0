"""Strict JSON validation and tokenization that preserves the source text of each value.

Spark's ``from_json`` is lenient in ways that would change keys: it ignores trailing content after
the first value, treats ``0`` and ``"0"`` alike, and reformats ``7000000018.0`` as ``7.000000018E9``.
These expressions rely on it for validation and decoding, and work around those three issues.
A *token* is the verbatim text of one JSON value, including any quotes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from defectlens.schemas import TEXT, columns

_SEAL_FIELD, _ERROR_FIELD = "_seal", "_error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR_FIELD,
}

# Maximum nesting depth of the regex fast path. Deeper values use a slower, equivalent fallback.
_PATTERN_DEPTH = 8

_WHITESPACE_CHARS = " \t\r\n"
_WHITESPACE = f"[{_WHITESPACE_CHARS}]*+"
# These patterns never backtrack. Java scans a run twice as fast in an atomic group as with ``*+``.
_STRING = r'"(?>[^"\\]*)(?:\\.[^"\\]*)*+"'
_BETWEEN_STRINGS = r'(?>[^"\[\]{}]*)'
_LEXEME = rf'{_STRING}|[\[\]{{}},:]|\s++|[^\s"\[\]{{}},:]++'
_EMPTY = r'\A(?:null|""|false|\[\s*+\]|\{\s*+\}|-?0(?:\.0++)?+(?:[eE].++)?+)\z'


def _token_pattern(depth: int) -> str:
    container = "(?!)"
    for _ in range(depth):
        inner = f"(?:{_STRING}|{container}){_BETWEEN_STRINGS}"
        container = rf"[\[{{]{_BETWEEN_STRINGS}(?:{inner})*+[\]}}]"
    return rf'({_STRING}|{container}|[^\s,"\[\]{{}}]++)'


_TOKEN = _token_pattern(_PATTERN_DEPTH)
_NEXT_ELEMENT = rf"(?:\A\s*+\[|\G\s*+,)\s*+{_TOKEN}"
_NEXT_MEMBER = rf"(?:\A\s*+\{{|\G\s*+,)\s*+{_STRING}\s*+:\s*+{_TOKEN}"


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _append_checksum(text: Column, closing_bracket: str, prefix: str) -> Column:
    """Append the text's checksum as a final entry; null unless it ends with ``closing_bracket``.

    The entry is a sentinel: a parser reaches it only if the first value spans the entire text.
    """
    tail = F.substring_index(text, closing_bracket, -1)
    head = text.cast("binary").substr(
        F.lit(1), F.octet_length(text) - F.octet_length(tail) - 1
    )
    with_checksum = F.concat(
        head.cast("string"),
        F.lit(f",{prefix}"),
        _checksum(text),
        F.lit(closing_bracket),
    )
    return F.when(tail.rlike(rf"\A{_WHITESPACE}\z"), with_checksum)


def decode_object(text: Column, field_names: Sequence[str] = ()) -> Column:
    """Decode the given top-level fields into a struct of strings named ``f0``, ``f1``, etc.

    Fields are named by position because JSON keys may differ only in case. Duplicate keys resolve
    to the last value. The values are valid only if :func:`is_object` is true.
    """
    validation_fields = [_SEAL_FIELD, _ERROR_FIELD]
    parse_schema = columns(**dict.fromkeys([*field_names, *validation_fields], TEXT))
    positional_schema = columns(
        **dict.fromkeys(
            [*(f"f{i}" for i in range(len(field_names))), *validation_fields], TEXT
        )
    )
    with_checksum = _append_checksum(text, "}", f'"{_SEAL_FIELD}":')
    return F.from_json(with_checksum, parse_schema, _STRICT_JSON_OPTIONS).cast(
        positional_schema
    )


def is_object(text: Column, decoded: Column | None = None) -> Column:
    """Check whether the entire text is a single valid JSON object. Never null.

    Pass the text's :func:`decode_object` column, if available, to avoid parsing it again.
    """
    if decoded is None:
        return _let(decode_object(text), lambda parsed: is_object(text, parsed))
    fully_parsed = (
        decoded[_SEAL_FIELD].eqNullSafe(_checksum(text))
        & decoded[_ERROR_FIELD].isNull()
    )
    return fully_parsed | _is_empty_container(text, "{", "}")


def tokenize_array(text: Column) -> Column:
    """Return an array's element tokens, or null unless the entire text is one valid JSON array."""

    def extract_elements(decoded: Column) -> Column:
        fully_parsed = F.try_element_at(decoded, F.lit(-1)) == _checksum(text)
        tokens = _extract_raw_tokens(
            text, _NEXT_ELEMENT, F.size(decoded) - 1, _split_entries(text)
        )
        return F.when(fully_parsed, tokens).when(
            _is_empty_container(text, "[", "]"), F.array()
        )

    return _let(
        F.from_json(
            _append_checksum(text, "]", ""), "array<string>", _STRICT_JSON_OPTIONS
        ),
        extract_elements,
    )


def tokenize_object(text: Column) -> Column:
    """Map each top-level key of a valid JSON object to the token of its last value."""

    def build_token_map(keys: Column) -> Column:
        fallback_tokens = F.filter(_split_entries(text), lambda _, i: i % 2 == 1)
        tokens = _extract_raw_tokens(text, _NEXT_MEMBER, F.size(keys), fallback_tokens)
        indexed_entries = F.transform(
            tokens,
            lambda token, i: F.struct(keys[i].alias("name"), i, token.alias("token")),
        )
        return _let(F.sort_array(indexed_entries), deduplicate_keys)

    def deduplicate_keys(sorted_entries: Column) -> Column:
        last_entries = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["name"].eqNullSafe(
                F.get(sorted_entries, i + 1)["name"]
            ),
        )
        return F.map_from_entries(
            F.transform(
                last_entries, lambda entry: F.struct(entry["name"], entry["token"])
            )
        )

    return _let(F.json_object_keys(text), build_token_map)


def compact(token: Column, decoded: Column) -> Column:
    """Minify a non-string value, taking numbers from ``token`` and strings from ``decoded``."""

    def extract_lexemes(text: Column) -> Column:
        return F.filter(
            F.regexp_extract_all(text, F.lit(_LEXEME), 0),
            lambda lexeme: lexeme.rlike(r"\S"),
        )

    def select_lexeme(raw_lexeme: Column, decoded_lexeme: Column) -> Column:
        return F.when(raw_lexeme.startswith('"'), decoded_lexeme).otherwise(raw_lexeme)

    return F.array_join(
        F.zip_with(extract_lexemes(token), extract_lexemes(decoded), select_lexeme), ""
    )


def field_count(text: Column) -> Column:
    """Count the distinct top-level keys in a valid JSON object."""
    return F.size(F.array_distinct(F.json_object_keys(text)))


def is_truthy(token: Column) -> Column:
    """Return false if the token is missing or represents null, "", 0, false, [] or {}. Never null."""
    return token.isNotNull() & ~token.rlike(_EMPTY)


def token_type(token: Column) -> Column:
    """Return the token's JSON type: "object", "array", "boolean", "null", "number" or "string"."""
    return (
        F.when(token.startswith('"'), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.isNull() | (token == "null"), "null")
        .otherwise("number")
    )


def all_objects(tokens: Column) -> Column:
    """Check whether the array is non-null and every token is an object. Never null."""
    return F.forall(tokens, lambda token: token.startswith("{")).eqNullSafe(True)


def _is_empty_container(
    text: Column, opening_bracket: str, closing_bracket: str
) -> Column:
    """Check for an empty object or array, where appending a checksum would give invalid JSON."""
    return text.rlike(
        rf"\A{_WHITESPACE}\{opening_bracket}{_WHITESPACE}\{closing_bracket}{_WHITESPACE}\z"
    ).eqNullSafe(True)


def _extract_raw_tokens(
    text: Column, pattern: str, expected_count: Column, fallback: Column
) -> Column:
    matches = F.regexp_extract_all(text, F.lit(pattern))
    return _let(
        matches,
        lambda tokens: F.when(F.size(tokens) == expected_count, tokens).otherwise(
            fallback
        ),
    )


def _split_entries(text: Column) -> Column:
    """Split a valid container of any nesting depth into tokens at top-level commas and colons."""

    def build_tokens(lexemes: Column) -> Column:
        def concat_between(start: Column, end: Column) -> Column:
            token_lexemes = F.transform(
                F.sequence(start + 1, end - 1), lambda i: lexemes[i]
            )
            return F.btrim(F.array_join(token_lexemes, ""), F.lit(_WHITESPACE_CHARS))

        def split_at(positions: Column) -> Column:
            ends = F.array_append(positions, F.size(lexemes) - 1)
            return F.zip_with(F.array_prepend(positions, 0), ends, concat_between)

        return _let(_find_top_level_separators(lexemes), split_at)

    return _let(
        F.regexp_extract_all(
            F.btrim(text, F.lit(_WHITESPACE_CHARS)), F.lit(_LEXEME), 0
        ),
        build_tokens,
    )


def _find_top_level_separators(lexemes: Column) -> Column:
    """Return the positions of the commas and colons at nesting depth 1.

    SQL has no running sum over an array, so depth is derived from index shifts. Filtering out the
    opening brackets lowers a lexeme's index by the number that precede it, and likewise for closing
    brackets. The difference between the two shifts is the depth.
    """

    def filter_and_reindex(symbols: str, index_lists: Column) -> Column:
        filtered = F.filter(
            index_lists, lambda indices: F.contains(F.lit(symbols), lexemes[indices[0]])
        )
        return F.transform(filtered, lambda indices, i: F.array_append(indices, i))

    index_lists = F.transform(lexemes, lambda _, i: F.array(i))
    separators = filter_and_reindex(
        ",:", filter_and_reindex(",:]}", filter_and_reindex(",:]}[{", index_lists))
    )
    top_level = F.filter(
        separators,
        lambda indices: (indices[1] - indices[2]) - (indices[2] - indices[3]) == 1,
    )
    return F.transform(top_level, lambda indices: indices[0])


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
