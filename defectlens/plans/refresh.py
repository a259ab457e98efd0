"""Incremental refresh of the stored mart.

The mart's last commit records the raw table versions it was built from. A refresh converts the
records upserted since then into daily count deltas, and applies them to the stored counts of the
series those records left or entered. The affected series are computed before and after the change,
and the diff is committed together with the new source versions. This makes the refresh idempotent
and safe to interrupt at any point.

It reads only the raw table buckets that contain changed keys and the affected shards of the counts
table. The mart itself is not scanned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions.keys import has_ambiguous_id
from defectlens.operators.joins import union_all
from defectlens.plans import star
from defectlens.plans.build import (
    DAILY_COUNTS,
    SHARED_SHARD,
    RawVersions,
    get_source_versions,
    get_model_table,
    get_raw_versions,
    read_current_staged,
    series_shard,
    format_versions_tag,
    write_models,
)
from defectlens.plans.kpis import MART, daily_quality_kpis, series_scope
from defectlens.plans.staging import clean
from defectlens.plans.star import COUNT_COLUMNS, DAY_KEY
from defectlens.schemas import FEEDS
from defectlens.session import run_concurrently
from defectlens.sinks.scratch import materialize
from defectlens.sinks.table import PRESENT, VERSION, Table
from defectlens.warehouse import Warehouse


def refresh_mart(warehouse: Warehouse) -> DataFrame:
    """Update the mart in one commit and return its "removed" and "added" rows.

    Builds the mart if it doesn't exist. Falls back to a full recompute if a raw table was
    overwritten, or if a refresh was interrupted between the counts commit and the mart commit.
    """
    mart = get_model_table(warehouse, MART)
    counts_table = get_model_table(warehouse, DAILY_COUNTS)
    previous_versions = get_source_versions(mart)
    current_versions = get_raw_versions(warehouse)
    tag = format_versions_tag(current_versions)
    if previous_versions == current_versions:
        return _to_change_feed(mart.read().limit(0).withColumn(PRESENT, F.lit(True)))

    if not mart.version():
        mart_df = write_models(
            warehouse, read_current_staged(warehouse, current_versions), [MART], tag
        )[MART]
        return _to_change_feed(mart_df.withColumn(PRESENT, F.lit(True)))

    in_sync = previous_versions and previous_versions == get_source_versions(
        counts_table
    )
    deltas_df = (
        _compute_count_deltas(warehouse, previous_versions, current_versions)
        if in_sync
        else None
    )
    if deltas_df is None:
        events_df = star.build_events(read_current_staged(warehouse, current_versions))
        daily_df = counts_table.replace(star.daily_events(events_df), tag)
        commit = mart.upsert(
            _symmetric_difference(mart.read(), daily_quality_kpis(daily_df)), tag
        )
    else:
        shards = _find_affected_shards(counts_table, deltas_df)
        days_df = _find_affected_days(counts_table, deltas_df, shards)
        shared = _select_shared_id_days(days_df, shards)
        old_df, new_df = (
            _build_mart_rows(days_df, shared, side) for side in ("old", "new")
        )
        _, commit = run_concurrently(
            lambda: counts_table.upsert(
                _select_side_counts(days_df.where(F.col("old") != F.col("new")), "new"),
                tag,
            ),
            lambda: mart.upsert(_symmetric_difference(old_df, new_df), tag),
        )
    return _to_change_feed(mart.read_commit(commit))


def _compute_count_deltas(
    warehouse: Warehouse, from_versions: RawVersions, to_versions: RawVersions
) -> DataFrame | None:
    """Return the daily count deltas between raw versions, or None if the changes are unavailable."""
    delta_dfs = []
    for feed in (feed for feed in FEEDS if from_versions[feed] != to_versions[feed]):
        before_and_after = warehouse.raw(feed).changes(
            from_versions[feed], to_versions[feed]
        )
        if before_and_after is None:
            return None
        before_df, after_df = (
            star.build_events({feed: clean(df, feed)}) for df in before_and_after
        )
        delta_dfs += (
            before_df.withColumns({name: -F.col(name) for name in COUNT_COLUMNS}),
            after_df,
        )
    is_nonzero = F.greatest(*map(F.abs, COUNT_COLUMNS)) > 0
    return materialize(
        star.daily_events(union_all(delta_dfs)).where(is_nonzero), "signed-counts"
    )


def _find_affected_shards(counts_table: Table, deltas_df: DataFrame) -> list[int]:
    """Return the shards of the counts table that contain the affected series."""
    # Counts tables written without a shared-id shard keep those rows in their series' shard.
    candidate_shards = F.explode(F.array(counts_table.layout.value, series_shard()))
    return [
        shard for (shard,) in deltas_df.select(candidate_shards).distinct().collect()
    ]


def _find_affected_days(
    counts_table: Table, deltas_df: DataFrame, shards: list[int]
) -> DataFrame:
    """Return every day of the affected series, with its ``old`` and ``new`` counts."""
    scopes_df = deltas_df.select(series_scope().alias("scope")).distinct()
    stored_df = counts_table.read(
        narrow=lambda df: df.join(scopes_df, series_scope() == F.col("scope"), "semi"),
        parts=F.col(counts_table.layout.name).isin(shards),
    )
    combined_df = union_all(
        [
            stored_df.withColumn("is_old", F.lit(1)),
            deltas_df.withColumn("is_old", F.lit(0)),
        ]
    )
    days_df = combined_df.groupBy(*DAY_KEY).agg(
        F.struct(
            *(
                F.sum(F.col(name) * F.col("is_old")).alias(name)
                for name in COUNT_COLUMNS
            )
        ).alias("old"),
        F.struct(*(F.sum(name).alias(name) for name in COUNT_COLUMNS)).alias("new"),
    )
    return materialize(days_df, "touched-days")


def _select_shared_id_days(days_df: DataFrame, shards: list[int]) -> DataFrame:
    """Materialize affected days with ambiguous vehicle ids for reuse in the old and new joins."""
    if SHARED_SHARD not in shards:
        return days_df.limit(0)
    return materialize(days_df.where(has_ambiguous_id()), "shared-days")


def _build_mart_rows(days_df: DataFrame, shared: DataFrame, side: str) -> DataFrame:
    """Build the old or new mart rows for the affected series."""

    def select_daily_counts(df: DataFrame) -> DataFrame:
        return _select_side_counts(df, side).where(PRESENT).drop(PRESENT)

    return daily_quality_kpis(
        select_daily_counts(days_df), shared=select_daily_counts(shared)
    )


def _select_side_counts(days_df: DataFrame, side: str) -> DataFrame:
    """Select the old or new counts, with ``PRESENT`` true for days that have any events."""
    return days_df.select(*DAY_KEY, f"{side}.*").withColumn(
        PRESENT, F.greatest(*COUNT_COLUMNS) > 0
    )


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows found in only one of two row sets, with ``PRESENT`` true for new rows."""
    combined_df = old_df.withColumn(PRESENT, F.lit(False)).unionByName(
        new_df.withColumn(PRESENT, F.lit(True))
    )
    occurrences_df = combined_df.groupBy(*new_df.columns).agg(
        F.count("*").alias("sides"), F.max(PRESENT).alias(PRESENT)
    )
    return occurrences_df.where(F.col("sides") == 1).drop("sides")


def _to_change_feed(df: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.col(PRESENT), "added").otherwise("removed").alias("change_type")
    )
    return df.select(change_type, "*").drop(PRESENT, VERSION)
