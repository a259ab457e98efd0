"""Track how corrections change complaints and restate previously published counts."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.ingest.records import map_records
from defectlens.operators.joins import lookup_join
from defectlens.operators.latest import latest_per_key
from defectlens.operators.sequences import (
    MAX_SORT_ROWS,
    apply_in_key_order,
    with_position_and_next,
    with_previous,
)
from defectlens.plans.staging import stage
from defectlens.plans.star import fact
from defectlens.schemas import COMPLAINTS, SERIES_KEY, VEHICLE_COLUMNS
from defectlens.sinks.scratch import materialize

KEY = COMPLAINTS.key
CHANGE_LOG_COLUMNS = (
    "odi_number",
    *VEHICLE_COLUMNS,
    "component",
    "incident_date",
    "received_date",
    "state",
)
TRACKED_COLUMNS = (*VEHICLE_COLUMNS, "component", "received_date", "state")


def build_change_log(
    records_df: DataFrame, raw_df: DataFrame, max_sorted: int = MAX_SORT_ROWS
) -> DataFrame:
    """Diff each landed complaint against its previous landed record, or else the stored row."""
    mapped_df = map_records(records_df, COMPLAINTS).select(
        "record_id", KEY, *CHANGE_LOG_COLUMNS
    )
    incoming_df = materialize(mapped_df, "delivered")
    affected_df = lookup_join(raw_df, incoming_df.select(KEY).distinct(), [KEY], "semi")
    latest_df = latest_per_key(affected_df, [KEY], ["ingested_at"])
    stored_df = latest_df.select(KEY, F.struct(*CHANGE_LOG_COLUMNS).alias("stored"))
    with_previous_df = apply_in_key_order(
        incoming_df,
        KEY,
        "record_id",
        lambda df, block: with_previous(
            df, KEY, "record_id", block, CHANGE_LOG_COLUMNS
        ),
        max_sorted,
    )

    before = F.coalesce("previous", "stored")
    changed_names = [
        F.when(before.isNotNull() & ~before[name].eqNullSafe(F.col(name)), name)
        for name in CHANGE_LOG_COLUMNS
    ]
    nulled_flags = [
        (before[name].isNotNull() & F.col(name).isNull()).cast("int")
        for name in CHANGE_LOG_COLUMNS
    ]
    changed_columns = F.concat_ws(",", *changed_names)
    change_type = F.when(before.isNull(), "insert").when(
        changed_columns != "", "update"
    )
    return lookup_join(with_previous_df, stored_df, [KEY]).select(
        "record_id",
        KEY,
        change_type.otherwise("unchanged").alias("change_type"),
        changed_columns.alias("changed_columns"),
        sum(nulled_flags).alias("values_lost"),
    )


def build_version_history(
    raw_df: DataFrame, max_sorted: int = MAX_SORT_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of tracked complaint columns. Current rows have no ``valid_to``."""
    versions = raw_df.select(KEY, "ingested_at", *TRACKED_COLUMNS)
    return apply_in_key_order(
        versions, KEY, "ingested_at", _build_validity_periods, max_sorted
    )


def find_restated_counts(raw_df: DataFrame, published_on: date) -> DataFrame:
    """Return daily counts before ``published_on`` that have changed since 00:00 UTC on that date."""
    before_cutoff = F.col("ingested_at") < datetime.combine(published_on, time(), UTC)

    def build_snapshot(versions: DataFrame, is_now: bool) -> DataFrame:
        fact_df = fact(stage(versions, COMPLAINTS), COMPLAINTS)
        return fact_df.select("date_id", *SERIES_KEY, F.lit(is_now).alias("is_now"))

    return (
        build_snapshot(raw_df.where(before_cutoff), is_now=False)
        .unionByName(build_snapshot(raw_df, is_now=True))
        .where(F.col("date_id") < published_on)
        .groupBy("date_id", *SERIES_KEY)
        .agg(
            F.count_if(~F.col("is_now")).alias("count_then"),
            F.count_if("is_now").alias("count_now"),
        )
        .withColumn("difference", F.col("count_now") - F.col("count_then"))
        .where(F.col("difference") != 0)
    )


def _build_validity_periods(versions: DataFrame, block: Column | None) -> DataFrame:
    period_starts_df = (
        with_previous(versions, KEY, "ingested_at", block, TRACKED_COLUMNS)
        .where(~F.col("previous").eqNullSafe(F.struct(*TRACKED_COLUMNS)))
        .drop("previous")
    )
    return with_position_and_next(period_starts_df, KEY, "ingested_at", block).select(
        KEY,
        F.col("position").cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        F.col("ingested_at").alias("valid_from"),
        F.col("next").alias("valid_to"),
    )
