"""Extract selected fields from a JSON column, parsing nearly every row only once."""

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions import json_text

# Decoded text that may be a falsy non-string, a reformatted number or a container holding one.
_MAYBE_EMPTY_OR_RESPELLED = (
    r'\A(?:(?:0|false|-?[0-9]++\.[0-9E-]++|"-?Infinity")\z|[\[{])'
)
# Decoded text that may have come from a non-string JSON value.
_MAYBE_NOT_A_STRING = (
    r'\A(?:(?:true|false|-?[0-9]++(?:\.[0-9E-]++)?|"-?Infinity")\z|[\[{])'
)

_DECODED = "_decoded"
_TOKENS = "_tokens"
_RECORD = "_record"


class JsonFields:
    """Extracts case-sensitive top-level fields from the JSON column ``source``.

    :meth:`parse` adds an internal column; the other methods return expressions over it. Decoding
    loses the difference between ``0`` and ``"0"``, so the few ambiguous rows are also tokenized to
    recover their exact values. What counts as ambiguous depends on how a field is declared:

    * ``values`` are read with :meth:`text` and :meth:`first_filled`;
    * ``strings`` are read with :meth:`string`;
    * ``scalars`` are read with :meth:`text`, and are flags or counts where quoting doesn't matter.
    """

    def __init__(
        self,
        source: str,
        values: Iterable[str] = (),
        strings: Iterable[str] = (),
        scalars: Iterable[str] = (),
    ):
        self._source = source
        self._values = list(dict.fromkeys(values))
        self._strings = list(dict.fromkeys(strings))
        self._texts = list(dict.fromkeys([*self._values, *scalars]))
        self._names = list(dict.fromkeys([*self._texts, *self._strings]))

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse the source column, keeping all rows, including malformed ones."""
        parsed_df = df
        for name, column in self._steps.items():
            parsed_df = parsed_df.withColumn(name, column)
        # The explode blocks predicate pushdown, which would repeat the parse in downstream filters.
        return parsed_df.select(*df.columns, F.explode(F.array(_RECORD)).alias(_RECORD))

    @property
    def is_object(self) -> Column:
        """Whether the source text is a JSON object. Any other input has no fields."""
        return F.col(_RECORD).isNotNull()

    def text(self, name: str) -> Column:
        """Return a string's content, or other values as compact JSON with numbers as written."""
        return F.expr(f"{_RECORD}.texts[{self._texts.index(name)}]")

    def string(self, name: str) -> Column:
        """Return the field's content if it is a JSON string, otherwise null."""
        return F.expr(f"{_RECORD}.strings[{self._strings.index(name)}]")

    def first_filled(self, names: Sequence[str]) -> Column:
        """Return the text of the first field that isn't missing, null, "", 0, false, [] or {}."""
        field_exprs = ", ".join(
            f"{_RECORD}.filled[{self._values.index(name)}]" for name in names
        )
        return F.expr(f"coalesce({field_exprs})")

    @cached_property
    def _steps(self) -> dict[str, Column]:
        raw_json = F.col(self._source)
        texts, values, strings = map(
            self._decoded, (self._texts, self._values, self._strings)
        )
        has_ambiguous_value = _any_match(values, _MAYBE_EMPTY_OR_RESPELLED)
        is_ambiguous = has_ambiguous_value | _any_match(strings, _MAYBE_NOT_A_STRING)
        is_object = json_text.is_object(raw_json, F.col(_DECODED))
        non_empty = F.transform(values, lambda value: F.when(value != "", value))
        record = F.struct(
            _correct_ambiguous_fields(texts, self._texts, _preserve_literal).alias(
                "texts"
            ),
            _correct_ambiguous_fields(
                non_empty, self._values, _value_if_non_empty
            ).alias("filled"),
            _correct_ambiguous_fields(strings, self._strings, _value_if_string).alias(
                "strings"
            ),
        )
        return {
            _DECODED: json_text.decode_object(raw_json, self._names),
            _TOKENS: F.when(
                is_ambiguous & is_object, json_text.tokenize_object(raw_json)
            ),
            _RECORD: F.when(is_object, record),
        }

    def _decoded(self, names: list[str]) -> Column:
        field_exprs = ", ".join(
            f"{_DECODED}.f{self._names.index(name)}" for name in names
        )
        return F.expr(f"CAST(array({field_exprs}) AS array<string>)")


def _any_match(texts: Column, pattern: str) -> Column:
    return F.exists(texts, lambda text: text.rlike(pattern)).eqNullSafe(True)


def _correct_ambiguous_fields(
    decoded: Column, names: list[str], correct_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the decoded fields, applying ``correct_fn(field, token)`` in ambiguous rows."""
    tokens = F.col(_TOKENS)
    if not names:
        return decoded
    corrected = F.zip_with(
        decoded, F.lit(names), lambda text, name: correct_fn(text, tokens[name])
    )
    return F.when(tokens.isNull(), decoded).otherwise(corrected)


def _preserve_literal(decoded: Column, token: Column) -> Column:
    return F.when(token.startswith('"'), decoded).otherwise(
        json_text.compact(token, decoded)
    )


def _value_if_non_empty(decoded: Column, token: Column) -> Column:
    return F.when(json_text.is_truthy(token), _preserve_literal(decoded, token))


def _value_if_string(decoded: Column, token: Column) -> Column:
    return F.when(json_text.token_type(token) == "string", decoded)
