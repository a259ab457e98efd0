"""Recover missing column values from the stored raw payload.

Ingestion reads fixed field names and only year-first dates. Accepting more would change the
content keys of existing records, so recovery runs as a separate step. It never overwrites an
existing value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions.dates import date_in_any_form
from defectlens.functions.text import blank_to_null, strip
from defectlens.ingest.records import LAYOUTS
from defectlens.operators.json_fields import JsonFields
from defectlens.operators.latest import latest_per_key
from defectlens.schemas import COMPLAINTS, DATE, INT, RECALLS, TEXT, Feed

# Alternative source field names for each raw column, beyond those read during ingestion.
FIELD_ALIASES = {
    RECALLS: {"report_date": ("report_receive_date", "recall_date", "date")},
    COMPLAINTS: {
        "model_year": ("modelYear",),
        "component": ("components",),
        "incident_date": ("incidentOn",),
        "received_date": ("filedOn",),
    },
}


def find_recoverable_values(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per recoverable value in the latest records, with its source field."""
    recovery_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(f"found.{column}.source_field"),
            F.col(f"found.{column}.value").cast("string").alias("recovered_value"),
        )
        for column in FIELD_ALIASES[feed]
    ]
    id_columns = F.lit(feed.name).alias("feed"), F.col(feed.key).alias("row_key")
    return (
        latest_per_key(_search_payload(raw_df, feed), [feed.key], ["ingested_at"])
        .select(*id_columns, F.inline(F.array(*recovery_structs)))
        .dropna(subset="recovered_value")
    )


def fill_recoverable_values(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Backfill missing values in the raw rows from their payloads where possible."""
    filled_columns = {
        column: F.coalesce(f"found.{column}.value", column)
        for column in FIELD_ALIASES[feed]
    }
    return _search_payload(raw_df, feed).withColumns(filled_columns).drop("found")


def _search_payload(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``found``, with each empty column's first parsable ``value`` and its ``source_field``."""
    source_fields = {
        column: (*LAYOUTS[feed].fields[column], *aliases)
        for column, aliases in FIELD_ALIASES[feed].items()
    }
    json_fields = JsonFields(
        "searched", values=[name for names in source_fields.values() for name in names]
    )
    is_empty = {
        column: blank_to_null(F.col(column).cast("string")).isNull()
        for column in source_fields
    }
    parsers = {DATE: date_in_any_form, INT: _parse_model_year, TEXT: blank_to_null}

    def find_first_parsable(column: str) -> Column:
        parse = parsers[feed.schema[column].dataType]
        candidates = F.zip_with(
            F.lit(list(source_fields[column])),
            F.array(
                *(json_fields.first_filled([name]) for name in source_fields[column])
            ),
            lambda name, text: F.struct(
                name.alias("source_field"), parse(text).alias("value")
            ),
        )
        valid_candidates = F.filter(
            candidates, lambda candidate: candidate["value"].isNotNull()
        )
        return F.when(is_empty[column], F.get(valid_candidates, 0)).alias(column)

    # Most rows have no missing values, so skip parsing their payloads.
    has_missing = F.array_max(F.array(*is_empty.values()))
    parsed_df = json_fields.parse(
        raw_df.withColumn("searched", F.when(has_missing, F.col("raw_payload")))
    )
    return parsed_df.select(
        *raw_df.columns,
        F.struct(*map(find_first_parsable, source_fields)).alias("found"),
    )


def _parse_model_year(text: Column) -> Column:
    """Parse a model year from 1900 to 2099, accepting spreadsheet-style values such as 2020.0."""
    return F.regexp_extract(
        strip(text), r"\A((?:19|20)[0-9]{2})(?:\.0+)?\z", 1
    ).try_cast("int")
