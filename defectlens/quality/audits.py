"""Audits that detect silent data loss or distortion in the loads and models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions import json_text
from defectlens.functions.dates import month_start, to_utc_ntz
from defectlens.functions.keys import vehicle_id
from defectlens.ingest.pages import MISSING_PAGE, PageScan
from defectlens.ingest.records import LAYOUTS, key_records
from defectlens.ingest.responses import (
    filter_records,
    split_responses,
    is_successful_response,
)
from defectlens.operators.joins import lookup_join, union_all, with_totals
from defectlens.operators.json_fields import JsonFields
from defectlens.operators.latest import latest_per_key
from defectlens.plans.staging import stage
from defectlens.schemas import COMPLAINTS, RECALLS, VEHICLE_COLUMNS, Feed
from defectlens.sinks.scratch import materialize


def find_undated_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return undated staged records, which the fact table excludes, with their source date text."""
    date_field_names = LAYOUTS[feed].fields[feed.event_date]
    fields = JsonFields("raw_payload", values=date_field_names)
    is_undated = F.col(feed.event_date).isNull()
    # Dated versions are still needed for deduplication, but their payloads needn't be shuffled.
    staged_df = stage(
        raw_df.withColumn("raw_payload", F.when(is_undated, F.col("raw_payload"))), feed
    )
    date_text = fields.first_filled(date_field_names)
    return fields.parse(staged_df.where(is_undated)).select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.key).alias("row_key"),
        "make",
        F.when(date_text.isNull(), "date_missing")
        .otherwise("date_unreadable")
        .alias("reason"),
        date_text.alias("date_text"),
    )


def profile_field_drift(landed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the records containing each top-level field, by feed, month and JSON type."""
    period_keys = ["feed", "month_start"]
    records_df = union_all(
        df.select(
            F.lit(feed.name).alias("feed"),
            month_start(to_utc_ntz(F.col("fetched_at"))).alias("month_start"),
            "payload",
        )
        for feed, df in landed_dfs.items()
    )
    payload = F.col("payload")
    members = F.when(json_text.is_object(payload), json_text.tokenize_object(payload))
    fields = F.posexplode_outer("members").alias("position", "field_name", "token")
    # Count each record at its first field to get the totals without parsing the payload twice.
    field_counts_df = (
        records_df.select(
            *period_keys, F.explode(F.array_compact(F.array(members))).alias("members")
        )
        .select(*period_keys, fields)
        .groupBy(
            *period_keys,
            "field_name",
            json_text.token_type(F.col("token")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("first_fields"),
        )
    )
    return (
        with_totals(
            materialize(field_counts_df, "fields"), "first_fields", objects=period_keys
        )
        .where(F.col("field_name").isNotNull())
        .withColumn("share", F.col("records") / F.col("objects"))
        .drop("first_fields", "objects")
    )


def audit_page_scans(runs_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Report where and why each run's pagination stopped, plus retry and duplicate record counts."""
    scan = PageScan(pages_df)
    response_stats_df = pages_df.groupBy("run_id").agg(
        F.count("*").alias("responses"),
        (F.count("*") - F.count_distinct("page_offset")).alias("retries"),
    )
    record_stats_df = (
        key_records(scan.visited_records(), RECALLS)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("records"),
            (F.count("*") - F.count_distinct(RECALLS.key)).alias("repeated_records"),
        )
    )
    return (
        runs_df.select("run_id")
        .join(scan.outcomes(), "run_id", "left")
        .join(response_stats_df, "run_id", "left")
        .join(record_stats_df, "run_id", "left")
        .fillna({"outcome": MISSING_PAGE})
        .fillna(0)
    )


def reconcile(responses_df: DataFrame, complaints_df: DataFrame) -> DataFrame:
    """Reconcile each vehicle's latest successful response with the staged ``complaints_df``.

    A key in the response is "not_loaded" if it isn't staged, or "other_vehicle" if it is staged
    under a different vehicle. A staged key missing from the response is "not_listed". Keys that
    match on both sides are omitted.
    """
    key = COMPLAINTS.key
    latest_df = latest_per_key(
        responses_df.where(is_successful_response()), VEHICLE_COLUMNS, ["response_id"]
    )
    split_df = materialize(split_responses(latest_df), "listings")
    match_keys = ["response_id", *VEHICLE_COLUMNS, key]
    listed_df = (
        key_records(filter_records(split_df), COMPLAINTS).select(*match_keys).distinct()
    )

    staged_vehicles_df = complaints_df.select(
        key, F.struct(*VEHICLE_COLUMNS).alias("filed_under")
    )
    finding = F.when(F.col("filed_under").isNull(), "not_loaded").when(
        F.col("filed_under") != F.struct(*VEHICLE_COLUMNS), "other_vehicle"
    )
    compared_df = lookup_join(listed_df, staged_vehicles_df, [key]).select(
        *match_keys, finding.alias("finding")
    )

    response_vehicles_df = split_df.select("response_id", *VEHICLE_COLUMNS).distinct()
    stored_df = lookup_join(
        complaints_df, response_vehicles_df, VEHICLE_COLUMNS, "inner"
    ).select(*match_keys)
    unlisted_df = lookup_join(stored_df, listed_df, match_keys, "anti").withColumn(
        "finding", F.lit("not_listed")
    )
    return compared_df.dropna(subset="finding").unionByName(unlisted_df)


def find_spelling_variants(events_df: DataFrame) -> DataFrame:
    """Return vehicles that differ only in case or whitespace, with their most frequent spelling."""

    def normalize(name: str) -> Column:
        return F.regexp_replace(F.upper(name), r"\s", "").alias(f"plain_{name}")

    group_keys = ["plain_make", "plain_model", "model_year"]
    vehicles_df = (
        events_df.where(F.col("make").isNotNull())
        .groupBy(*VEHICLE_COLUMNS)
        .agg(F.count("*").alias("staged_rows"))
        .select("*", normalize("make"), normalize("model"))
    )
    most_frequent = F.min(F.struct(-F.col("staged_rows"), "make", "model"))
    variant_groups_df = (
        vehicles_df.groupBy(*group_keys)
        .agg(F.count("*").alias("variants"), most_frequent.alias("preferred"))
        .where(F.col("variants") > 1)
    )
    return lookup_join(vehicles_df, variant_groups_df, group_keys, "inner").select(
        vehicle_id(),
        *VEHICLE_COLUMNS,
        "staged_rows",
        "variants",
        F.col("preferred.make").alias("preferred_make"),
        F.col("preferred.model").alias("preferred_model"),
    )
