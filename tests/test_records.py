"""Tests for key generation and column parsing on synthetic records, some deliberately malformed."""

import hashlib
from datetime import date

from defectlens.ingest.records import key_records, map_records
from defectlens.schemas import COMPLAINTS, RECALLS
from tests.support import START_TIME, create_df, make_feed_rows, collect_sorted_rows


def digest(text: str) -> str:
    return "hash:" + hashlib.sha256(text.encode()).hexdigest()


def assert_column(transform, feed, column, cases):
    """Check the ``column`` output of ``transform`` against each (payload, expected value) case."""
    records_df = create_df(
        feed.landing_table, make_feed_rows(*(payload for payload, _ in cases))
    )
    actual_rows = collect_sorted_rows(transform(records_df, feed), "record_id", column)
    assert [
        (cases[record_id - 1][0], value) for record_id, value in actual_rows
    ] == cases


def test_recall_keys():
    payload_without_id = {
        "manufacturer": " Acme ",
        "component": "steering",
        "subject": "Loose bolt",
    }
    cases = [
        ({"nhtsa_id": " 24V001 "}, "nhtsa:24V001"),
        ({"NHTSA_ID": "24V002"}, "nhtsa:24V002"),
        ({"nhtsa_id": 7}, "nhtsa:7"),
        ({"nhtsa_id": " ", "NHTSA_ID": "24V003"}, digest("|||")),
        ({}, digest("|||")),
        (
            {**payload_without_id, "report_date": "2024-1-2"},
            digest("ACME|STEERING|2024-1-2|Loose bolt"),
        ),
        ({"make": " straße\x1f"}, digest("STRASSE|||")),
    ]
    assert_column(key_records, RECALLS, "recall_pk", cases)


def test_complaint_keys():
    payload_without_id = {"Make": "", "make": "Acme", "Model": "Roadster", "Year": 2024}
    cases = [
        ({"ODINumber": 101}, "odi:101"),
        ({"odiNumber": "\t102\xa0"}, "odi:102"),
        ({"ODINumber": 0, "odi_number": "103"}, "odi:103"),
        ({"ODINumber": "0", "odi_number": "104"}, "odi:0"),
        ('{"ODINumber": 1, "ODINumber": 7000000018.0}', "odi:7000000018.0"),
        ({"odinumber": 105}, digest("|||||")),
        (
            {**payload_without_id, "Description": "Pulls left"},
            digest("ACME|ROADSTER|2024|||Pulls left"),
        ),
        ('{"Summary": [ "a",\n "\\u0062" ]}', digest('|||||["a","b"]')),
    ]
    assert_column(key_records, COMPLAINTS, "complaint_pk", cases)


def test_parses_only_year_first_dates():
    valid_dates = [
        "2024-01-02T00:00:00.000",
        " 2024-01-02\n",
        "2024-1-2",
        "2024-01-02T23:00:00-08:00",
    ]
    invalid_dates = [
        "01/02/2024",
        "2024-02-30",
        "2024",
        "2024-1-2T00:00",
        "2024-1-02 x",
        "0000-01-01",
    ]
    cases = [
        *(({"DateReceived": text}, date(2024, 1, 2)) for text in valid_dates),
        *(
            ({"DateReceived": text}, None)
            for text in [*invalid_dates, "", None, 20240102]
        ),
        ({"DateReceived": "soon", "date_received": "2024-01-02"}, None),
        ({"DateReceived": [], "date_received": "0001-01-01"}, date(1, 1, 1)),
    ]
    assert_column(map_records, COMPLAINTS, "received_date", cases)


def test_model_year_accepts_only_ascii_digits():
    cases = [
        *(({"ModelYear": year}, 2024) for year in [2024, " 2024 ", "000000002024"]),
        *(
            ({"ModelYear": year}, None)
            for year in [2024.0, "-5", "n/a", "२०२४", 2**31, 0, None]
        ),
        ({"ModelYear": 2**31 - 1}, 2**31 - 1),
        ({"Year": 0}, 0),
    ]
    assert_column(map_records, COMPLAINTS, "model_year", cases)


def test_falls_back_to_last_field_alias_even_when_empty():
    cases = [
        ({"Make": " acme ", "make": "other"}, " acme "),
        ({"Make": False, "make": "other"}, "other"),
        ({"Make": "false", "make": "other"}, "false"),
        ({"Make": True}, "true"),
        ({"Make": ""}, None),
        ({"make": ""}, ""),
        ({"make": {}}, "{}"),
    ]
    assert_column(map_records, COMPLAINTS, "make", cases)


def test_recall_mapping_preserves_payload_and_leaves_model_and_year_null():
    payload = '{ "NHTSA_ID": "1", "make": "Acme", "model": "R", "model_year": 2020 }'
    mapped_df = map_records(
        create_df("recall_feed", make_feed_rows(payload, "[]", '{"make": "cut')),
        RECALLS,
    )
    assert collect_sorted_rows(mapped_df, *RECALLS.schema.names) == [
        (
            "nhtsa:1",
            "socrata",
            None,
            "Acme",
            None,
            None,
            None,
            None,
            None,
            START_TIME,
            payload,
        )
    ]
