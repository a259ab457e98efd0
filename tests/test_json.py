"""Test JSON parsing against Python's json module, using synthetic valid and malformed inputs."""

import json

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from defectlens.functions import json_text
from defectlens.ingest import queries
from defectlens.operators.json_fields import JsonFields
from defectlens.quality.queries import feed_field_drift
from tests.support import (
    make_response_rows,
    make_feed_rows,
    pages,
    collect_sorted_rows,
    make_upload_rows,
)

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    bool: "boolean",
    type(None): "null",
    str: "string",
}

EDGE_CASE_JSON = [
    *(
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "{}",
        " {\n} ",
        "[]",
        "[ ]\n",
        "{",
        "}",
        "]",
        "[,]",
        "{,}",
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1}}',
        '{"a":1},"b":{}',
        "[1]]",
        "[1] [2]",
        '[1],"x":[2]',
    ),
    *(
        '{"a":1,}',
        "[1,]",
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        "[Infinity]",
        '{"a":01}',
        '{"a":+1}',
    ),
    *(
        '{"a":.5}',
        '{"a":1.}',
        '{"a":tru}',
        '{"a":"\t"}',
        '{"z":"\\x"}',
        '{"a":"\\u12"}',
        "{1:2}",
    ),
    *(
        '{"z":[1,}',
        '{"z":{"y":1,},"a":1}',
        '{"a":1}//',
        '/**/{"a":1}',
        '﻿{"a":1}',
        '{"a":1}\xa0',
    ),
    *(
        '{"a":1}\x0c',
        '{"a":"x}',
        '["x]',
        '{"a":1,"_seal":"1","_error":"x"}',
        '{"_seal":"1"} x}',
    ),
    *(
        '{"a":"x","a":null}',
        '{"a":0,"a":"0"}',
        '{"a":"0","\\u0061":0}',
        '{"A":1,"a":2,"b":{"a":3}}',
    ),
    *(
        '{"a":1.50}',
        '{"a":1e3}',
        '{"a":7000000018.0}',
        '{"a":1e999}',
        '{"a":-0}',
        '{"a":0E5}',
    ),
    *(
        '{"a":"false","A":false}',
        '{"a":[ ],"A":"[]"}',
        '{"a":{ },"A":"\\u0030"}',
        '{"a":"0\\n"}',
    ),
    *(
        '{"":1,"a":{"k":1,"k":2}}',
        '["{\\"a\\":1}",{"a":1},null,[{}],"]",",",1.10,"\\\\"]',
    ),
    json.dumps({"b": '"\\' * 50_000, "a": 0}),
    json.dumps([{"n": number} for number in range(20_000)]),
]


class NumberLiteral(str):
    """A JSON number stored as its original source text."""


def parse(text):
    """Parse standard JSON, preserving number literals. Return ``...`` for invalid input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=reject_constant,
        )
    except ValueError:
        return ...


def is_filled(value) -> bool:
    return float(value) != 0 if isinstance(value, NumberLiteral) else bool(value)


def json_matches_value(text, value) -> bool:
    if value is None or isinstance(value, str):
        return text == value
    return type(parse(text)) is type(value) and parse(text) == value


def evaluate_json_expressions(texts: list[str]) -> list[dict]:
    fields = JsonFields("text", values=["a", "A"], strings=["A"])
    text_col = F.col("text")
    members = F.when(fields.is_object, json_text.tokenize_object(text_col))
    input_df = SparkSession.active().createDataFrame(
        pa.table({"text": pa.array(texts, pa.string())})
    )
    result_df = fields.parse(input_df).select(
        text_col,
        json_text.is_object(text_col).alias("is_object"),
        json_text.tokenize_array(text_col).alias("elements"),
        members.alias("members"),
        F.transform_values(members, lambda _, token: json_text.token_type(token)).alias(
            "types"
        ),
        fields.text("a").alias("text_of_a"),
        fields.string("A").alias("string"),
        fields.first_filled(["a", "A"]).alias("filled"),
    )
    return result_df.toArrow().to_pylist()


def assert_matches_reference_parser(texts: list[str]) -> None:
    rows = evaluate_json_expressions(texts)
    assert len(rows) == len(texts)
    for row in rows:
        value = parse(row["text"])
        record = value if isinstance(value, dict) else {}
        first, second = record.get("a"), record.get("A")
        elements = row["elements"] and [parse(token) for token in row["elements"]]
        assert row["is_object"] == isinstance(value, dict), row
        assert elements == (value if isinstance(value, list) else None), row
        assert {
            name: parse(token) for name, token in row["members"] or []
        } == record, row
        assert dict(row["types"] or []) == {
            name: JSON_TYPE_NAMES.get(type(member), "number")
            for name, member in record.items()
        }
        assert json_matches_value(row["text_of_a"], first), row
        assert row["string"] == (second if type(second) is str else None), row
        assert json_matches_value(
            row["filled"], next(filter(is_filled, [first, second]), None)
        ), row


def test_edge_cases_match_reference_parser():
    assert_matches_reference_parser(EDGE_CASE_JSON)


def test_null_input_is_neither_object_nor_array():
    (row,) = evaluate_json_expressions([None])
    assert row["is_object"] is False and row["elements"] is None


def test_extracts_all_values_from_deeply_nested_json():
    nested = "[" * 100 + "]" * 100
    array_row, object_row = evaluate_json_expressions(
        [f'[{{"a":{nested}}},{{"a":2}}]', f'{{"z":{nested},"a":0,"A":"x"}}']
    )
    assert [json.loads(token) for token in array_row["elements"]] == json.loads(
        array_row["text"]
    )
    assert object_row["filled"] == "x"
    assert dict(object_row["types"]) == {"z": "array", "a": "number", "A": "string"}


DEEP = ["[" * depth + "]" * depth for depth in (1, 8, 9, 16, 17, 100)]


def test_nested_sibling_value_does_not_affect_parsing():
    objects = [text for text in EDGE_CASE_JSON if text.startswith('{"')]
    arrays = [text for text in EDGE_CASE_JSON if text.startswith("[")]
    assert_matches_reference_parser(
        [f'{{"z" : {nested} ,{text[1:]}' for nested in DEEP for text in objects]
        + [f"[ {nested},\n{text[1:]}" for nested in DEEP for text in arrays]
    )


def test_rejects_json_exceeding_parser_depth_limit():
    texts = [
        f'{{"a":0,"A":"x","z":{"[" * depth}{"]" * depth}}}'
        for depth in (990, 1010, 50_000)
    ]
    actual = [
        (row["is_object"], row["filled"]) for row in evaluate_json_expressions(texts)
    ]
    assert actual == [(True, "x"), (False, None), (False, None)]


def test_preserves_nested_number_literals():
    (row,) = evaluate_json_expressions(
        ['{"a":[1e3, {"k" : 0.50, "\\u0041":"x y"}, 1e999]}']
    )
    assert row["filled"] == '[1e3,{"k":0.50,"A":"x y"},1e999]'


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (
            queries.key_complaint_records,
            "complaint_pk",
            {"odi:7000000018.0", "odi:[1e3]"},
        ),
        (queries.key_recall_records, "recall_pk", {"nhtsa:0"}),
        (queries.scan_recall_pages, "payload", set()),
        (queries.probe_recall_fields, "run_id", set()),
        (queries.route_json_files, "payload", set()),
        (queries.unwrap_complaint_responses, "payload", set()),
    ],
)
def test_key_generation_and_validation_ignore_nesting_depth(
    spark, tables, job, column, expected
):
    def make_nested_payloads(*templates: str) -> list[str]:
        return [
            template.replace("DEEP", nested)
            for template in templates
            for nested in DEEP
        ]

    first_pages = [
        (n, 0, 200, body)
        for n, body in enumerate(make_nested_payloads('[{"a":DEEP},"{oops"]'))
    ]
    data_dir = tables(
        complaint_feed=make_feed_rows(
            *make_nested_payloads(
                '{"ODINumber":7000000018.0,"z":DEEP}', '{"ODINumber":[1e3],"z":DEEP}'
            )
        ),
        recall_feed=make_feed_rows(
            *make_nested_payloads('{"nhtsa_id":"0","NHTSA_ID":"5","z":DEEP}')
        ),
        recall_pages=pages(
            *first_pages, *((n, 1000, 200, []) for n in range(len(DEEP)))
        ),
        upload_files=make_upload_rows(
            *make_nested_payloads('[{"a":DEEP},"{\\"ODINumber\\":9}"]')
        ),
        complaint_responses=make_response_rows(
            *(
                ("R", 200, body)
                for body in make_nested_payloads('{"results":"[{\\"a\\":1}]","z":DEEP}')
            )
        ),
    )
    assert {
        value for (value,) in collect_sorted_rows(job(spark, data_dir), column)
    } == expected


def test_quoted_number_is_typed_as_string_at_any_depth(spark, tables):
    records = make_feed_rows(*(f'{{"n":"12","z":{nested}}}' for nested in DEEP))
    drift_df = feed_field_drift(spark, tables(complaint_feed=records))
    assert collect_sorted_rows(drift_df, "field_name", "json_type") == [
        ("n", "string"),
        ("z", "array"),
    ]


JSON_KEYS = st.sampled_from(["a", "A", "b", '"', ""])
JSON_SCALARS = st.one_of(
    st.sampled_from([None, True, False, 0, 0.0, "0", "false", "[]", "{}", "1.5"]),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text('ab"\\{}[],: \né'),
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children) | st.dictionaries(JSON_KEYS, children),
    max_leaves=6,
)


@st.composite
def damaged_texts(draw) -> list[str]:
    """Generate valid JSON plus mutations that delete or replace each character in turn."""
    value = draw(
        st.dictionaries(JSON_KEYS, JSON_VALUES, min_size=1)
        | st.lists(JSON_VALUES, min_size=1, max_size=4)
    )
    text = json.dumps(
        value, indent=draw(st.sampled_from([None, 0])), ensure_ascii=False
    )
    noise_char = draw(st.sampled_from('"\\{}[],:0 '))
    mutations = [
        text[:i] + replacement + text[i + 1 :]
        for i in range(len(text))
        for replacement in ("", noise_char)
    ]
    return [text, *mutations]


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_texts(), min_size=5, max_size=8))
def test_mutated_json_matches_reference_parser(batches):
    assert_matches_reference_parser([text for batch in batches for text in batch])
