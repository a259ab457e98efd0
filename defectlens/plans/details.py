"""Extract detail fields that exist only in the stored JSON payload, not as raw table columns."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.functions.text import blank_to_null, parse_strict_int
from defectlens.ingest.records import NARRATIVE_FIELDS
from defectlens.operators.json_fields import JsonFields
from defectlens.plans.staging import stage
from defectlens.schemas import Feed
from defectlens.sources.tables import read_table

# Source values treated as true. A JSON boolean true is read as the string "true".
TRUE_VALUES = ("true", "Y")


class DetailExtractor(NamedTuple):
    """An extraction function and its required JSON fields, declared as in :class:`JsonFields`."""

    read: Callable[[JsonFields], Column]
    strings: tuple[str, ...] = ()
    scalars: tuple[str, ...] = ()
    values: tuple[str, ...] = ()


def _text_detail(*field_names: str) -> DetailExtractor:
    """Build an extractor for the first non-empty string among the given fields."""
    return DetailExtractor(
        lambda fields: F.coalesce(
            *(F.nullif(fields.string(name), F.lit("")) for name in field_names)
        ),
        strings=field_names,
    )


def _flag_detail(name: str) -> DetailExtractor:
    """Build a boolean extractor that yields null if the field is missing or null."""
    return DetailExtractor(
        lambda fields: fields.text(name).isin(*TRUE_VALUES), scalars=(name,)
    )


def _count_detail(name: str) -> DetailExtractor:
    """Build an integer extractor that accepts only plain digits, quoted or unquoted."""
    return DetailExtractor(
        lambda fields: parse_strict_int(fields.text(name)), scalars=(name,)
    )


def _strict_count_detail(name: str) -> DetailExtractor:
    """Like :func:`_count_detail`, but reject -0, for fields where zero differs from unknown."""
    return DetailExtractor(_count_detail(name).read, values=(name,))


DETAIL_EXTRACTORS = {
    "narrative": _text_detail(*NARRATIVE_FIELDS),
    "vin": DetailExtractor(
        lambda fields: F.upper(blank_to_null(fields.string("vin"))), strings=("vin",)
    ),
    "crash": _flag_detail("crash"),
    "fire": _flag_detail("fire"),
    "injuries": _count_detail("injuries"),
    "deaths": _count_detail("deaths"),
    "mileage": _strict_count_detail("mileage"),
    "subject": _text_detail("subject"),
    "defect_summary": _text_detail("defect_summary"),
    "supersedes": DetailExtractor(
        lambda fields: F.trim(fields.string("supersedes")), ("supersedes",)
    ),
    "potentially_affected": _strict_count_detail("potentially_affected"),
}


def with_details(raw_df: DataFrame, *detail_names: str) -> DataFrame:
    """Add the named :data:`DETAIL_EXTRACTORS` columns, parsing ``raw_payload`` only once."""
    extractors = {name: DETAIL_EXTRACTORS[name] for name in detail_names}
    fields = JsonFields(
        "raw_payload",
        values=[
            field for extractor in extractors.values() for field in extractor.values
        ],
        strings=[
            field for extractor in extractors.values() for field in extractor.strings
        ],
        scalars=[
            field for extractor in extractors.values() for field in extractor.scalars
        ],
    )
    detail_columns = [
        extractor.read(fields).alias(name) for name, extractor in extractors.items()
    ]
    return fields.parse(raw_df).select(*raw_df.columns, *detail_columns)


def read_staged_with_details(
    spark: SparkSession, data_dir: str, feed: Feed, *detail_names: str
) -> DataFrame:
    """Read staged rows with detail columns, extracted first to avoid shuffling the payloads."""
    raw_df = read_table(spark, data_dir, feed.raw_table)
    return stage(with_details(raw_df, *detail_names), feed, *detail_names)
