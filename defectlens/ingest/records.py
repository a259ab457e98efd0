"""Derive keys for source records and map the records to the raw table schemas.

Sources use different names for the same field. Each list of aliases is in order of preference.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from defectlens.functions.dates import parse_date_lenient
from defectlens.functions.keys import fingerprint
from defectlens.functions.text import digits_to_int, strip
from defectlens.operators.json_fields import JsonFields
from defectlens.schemas import COMPLAINTS, DATE, INT, RECALLS, Feed

Names = tuple[str, ...]

FINGERPRINT_PREFIX = "hash:"
NARRATIVE_FIELDS = ("Summary", "summary", "Description")

# Fingerprint fields that are uppercased before hashing, so case doesn't affect the key.
_CASE_INSENSITIVE_FIELDS = ("make", "model", "component")


@dataclass(frozen=True)
class RecordLayout:
    """The mapping from a feed's source fields to its key and raw columns.

    The key is ``key_prefix`` plus the record's natural key (``number``), falling back to a hash of
    its ``fingerprint`` values. Raw columns without an entry in ``fields`` stay null.
    """

    source: str
    key_prefix: str
    number: Names
    fingerprint: Names
    fields: dict[str, Names]


LAYOUTS = {
    RECALLS: RecordLayout(
        source="socrata",
        key_prefix="nhtsa:",
        number=("nhtsa_id", "NHTSA_ID"),
        fingerprint=("make", "component", "report_date", "subject"),
        fields={
            "source_id": ("nhtsa_id",),
            "make": ("manufacturer", "make"),
            "component": ("component",),
            "report_date": ("report_received_date", "report_date"),
            "subject": ("subject",),
        },
    ),
    COMPLAINTS: RecordLayout(
        source="nhtsa",
        key_prefix="odi:",
        number=("ODINumber", "odi_number", "odiNumber", "complaint_number"),
        fingerprint=(
            "make",
            "model",
            "model_year",
            "component",
            "received_date",
            "narrative",
        ),
        fields={
            "source_id": ("ODINumber", "odi_number"),
            "odi_number": ("ODINumber", "odi_number"),
            "make": ("Make", "make"),
            "model": ("Model", "model"),
            "model_year": ("ModelYear", "model_year", "Year"),
            "component": ("Component", "component"),
            "incident_date": ("IncidentDate", "incident_date"),
            "received_date": ("DateReceived", "date_received"),
            "state": ("State", "state"),
            "narrative": NARRATIVE_FIELDS,
        },
    ),
}


def key_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's key column, dropping records whose ``payload`` isn't a JSON object."""
    layout = LAYOUTS[feed]
    fields = _build_json_fields(layout, layout.fingerprint)
    parsed = fields.parse(records).where(fields.is_object)
    return parsed.select(*records.columns, _key(layout, fields).alias(feed.key))


def map_records(
    records: DataFrame,
    feed: Feed,
    ingested_at: str = "fetched_at",
    keep_unreadable: bool = False,
) -> DataFrame:
    """Replace ``payload`` with the feed's raw columns, preserving all other columns.

    ``ingested_at`` names the load timestamp column. Payloads that aren't JSON objects are dropped,
    or kept with a null key if ``keep_unreadable`` is set.
    """
    fields, raw_columns = _build_mapping(feed, ingested_at)
    parsed = fields.parse(records)
    if not keep_unreadable:
        parsed = parsed.where(fields.is_object)
    return parsed.select(
        *(name for name in records.columns if name != "payload"), *raw_columns
    )


@cache
def _build_mapping(feed: Feed, ingested_at: str) -> tuple[JsonFields, list[Column]]:
    """Build the JSON parser and raw column expressions for a feed.

    Cached because a stream would spend longer rebuilding them than processing a small micro-batch.
    """
    layout = LAYOUTS[feed]
    fields = _build_json_fields(layout, tuple(layout.fields))
    exprs = {
        column.name: _extract_value(column, layout, fields) for column in feed.schema
    } | {
        feed.key: F.when(fields.is_object, _key(layout, fields)),
        "source": F.lit(layout.source),
        "ingested_at": F.col(ingested_at),
        "raw_payload": F.col("payload"),
    }
    return fields, [expr.alias(name) for name, expr in exprs.items()]


def _build_json_fields(layout: RecordLayout, columns: Names) -> JsonFields:
    aliases = [alias for column in columns for alias in layout.fields[column]]
    return JsonFields("payload", values=[*layout.number, *aliases])


def _key(layout: RecordLayout, fields: JsonFields) -> Column:
    def normalize_field(name: str) -> Column:
        text = strip(fields.first_filled(layout.fields[name]))
        return F.upper(text) if name in _CASE_INSENSITIVE_FIELDS else text

    natural_key = F.nullif(strip(fields.first_filled(layout.number)), F.lit(""))
    digest = fingerprint(*map(normalize_field, layout.fingerprint))
    return F.coalesce(
        F.concat(F.lit(layout.key_prefix), natural_key),
        F.concat(F.lit(FINGERPRINT_PREFIX), digest),
    )


def _extract_value(
    column: StructField, layout: RecordLayout, fields: JsonFields
) -> Column:
    aliases = layout.fields.get(column.name)
    if aliases is None:
        return F.lit(None).cast(column.dataType.simpleString())
    # Fall back to the last alias even if it is empty, so the raw layer preserves the source value.
    *preferred, fallback = aliases
    text = fields.text(fallback)
    if preferred:
        text = F.coalesce(fields.first_filled(preferred), text)
    if column.dataType == DATE:
        return parse_date_lenient(text)
    return digits_to_int(text) if column.dataType == INT else text
