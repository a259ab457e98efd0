"""Full rebuild of the star schema and the mart."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions.dates import month_start
from defectlens.functions.keys import has_ambiguous_id
from defectlens.operators.joins import union_all
from defectlens.plans import publishing, star
from defectlens.plans.kpis import MART, MART_KEY, daily_quality_kpis, series_scope
from defectlens.plans.staging import clean, read_all_staged
from defectlens.schemas import FEEDS, Feed
from defectlens.session import map_concurrently, run_concurrently
from defectlens.sinks.scratch import materialize
from defectlens.sinks.table import Commit, PartitionLayout, Table, generate_token
from defectlens.warehouse import Warehouse

STAR_MODELS = (*star.DIMENSIONS, *(feed.fact_model for feed in FEEDS))
STORED_MODELS = (*STAR_MODELS, MART)

# Daily aggregates that feed the mart, sharded by series so that a refresh reads only a few shards.
DAILY_COUNTS, SHARDS = "daily_counts", 32

# Vehicles that may share an id go in a dedicated shard, so the mart can read them without a scan.
SHARED_SHARD = SHARDS

RawVersions = dict[Feed, int]


def series_shard() -> Column:
    """Return the regular shard that a row's series hashes to."""
    return F.pmod(series_scope(), F.lit(SHARDS))


def get_model_table(warehouse: Warehouse, name: str) -> Table:
    """Return a model's table. Facts and the mart are partitioned by month and sorted by date."""
    if name in star.DIMENSIONS:
        return warehouse.mart(name)
    if name == DAILY_COUNTS:
        shard = F.when(has_ambiguous_id(), SHARED_SHARD).otherwise(series_shard())
        return warehouse.mart(
            name, star.DAY_KEY, PartitionLayout("shard", shard, star.DAY_KEY)
        )
    monthly_layout = PartitionLayout(
        "month", month_start("date_id"), ["date_id", "vehicle_id"]
    )
    return warehouse.mart(name, MART_KEY if name == MART else (), monthly_layout)


def last_completed_version(warehouse: Warehouse, name: str) -> int:
    """Return the model's version from the last completed build, or 0 if there is none.

    A build commits the mart last, so that commit marks all of the build's tables as complete.
    """
    completed_tokens = {
        commit.token for commit in get_model_table(warehouse, MART).commits()
    }
    commits = get_model_table(warehouse, name).commits()
    return max(
        (commit.version for commit in commits if commit.token in completed_tokens),
        default=0,
    )


def read_date_range(
    warehouse: Warehouse, name: str, start_date: date, end_date: date
) -> DataFrame:
    """Read an inclusive date range from a fact table or the mart, pruning partitions by month."""
    partition_filter = F.col("month").between(start_date.replace(day=1), end_date)
    df = get_model_table(warehouse, name).read(
        last_completed_version(warehouse, name), parts=partition_filter
    )
    return df.where(F.col("date_id").between(start_date, end_date))


def get_raw_versions(warehouse: Warehouse) -> RawVersions:
    return {feed: warehouse.raw(feed).version() for feed in FEEDS}


def format_versions_tag(versions: RawVersions) -> str:
    """Format the commit tag that records which raw table versions a model was built from."""
    return "_".join(str(versions[feed]) for feed in FEEDS)


def get_source_versions(table: Table) -> RawVersions | None:
    """Return the raw table versions a stored model was built from, or None if unknown."""
    tag = table.tag()
    return dict(zip(FEEDS, map(int, tag.split("_")))) if tag else None


def read_current_staged(
    warehouse: Warehouse, versions: RawVersions
) -> dict[Feed, DataFrame]:
    """Read and clean the raw tables. They hold one row per key, so no deduplication is needed."""
    return {
        feed: clean(warehouse.raw(feed).records(versions[feed]), feed) for feed in FEEDS
    }


def write_models(
    warehouse: Warehouse,
    staged: Mapping[Feed, DataFrame],
    names: Sequence[str] = STORED_MODELS,
    tag: str = "",
) -> dict[str, DataFrame]:
    """Overwrite the named models and return DataFrames that read the new versions.

    All models are written before any is committed, and the mart is committed last; see
    :func:`last_completed_version`. If ``tag`` is set, the daily counts needed for an incremental
    refresh are also stored.
    """
    token = generate_token()

    def prepare_commits(models: dict[str, DataFrame]) -> dict[str, Commit]:
        def write_model(name: str) -> Commit:
            return get_model_table(warehouse, name).prepare(
                models[name], tag=tag, token=token
            )

        return dict(zip(models, map_concurrently(write_model, models)))

    def prepare_facts() -> dict[str, Commit]:
        feeds = [feed for feed in staged if feed.fact_model in names]
        return prepare_commits(
            {feed.fact_model: star.fact(staged[feed], feed) for feed in feeds}
        )

    def prepare_summaries() -> dict[str, Commit]:
        # The mart needs the daily aggregates materialized, so reuse them for the dimensions.
        events_df, shared_df, counts_commits = star.build_events(staged), None, {}
        if tag:
            counts_commits = prepare_commits(
                {DAILY_COUNTS: star.daily_events(events_df)}
            )
            table = get_model_table(warehouse, DAILY_COUNTS)
            commit = counts_commits[DAILY_COUNTS]
            events_df = table.read_commit(commit)
            shared_df = table.read_commit(commit, parts=F.col("shard") == SHARED_SHARD)
        elif MART in names:
            events_df = star.materialize_daily_events(staged)
        summaries = {
            name: build(events_df)
            for name, build in star.DIMENSIONS.items()
            if name in names
        }
        if MART in names:
            summaries[MART] = daily_quality_kpis(events_df, shared=shared_df)
        return counts_commits | prepare_commits(summaries)

    commits = ChainMap(*run_concurrently(prepare_facts, prepare_summaries))
    for name in sorted(commits, key=MART.__eq__):
        get_model_table(warehouse, name).commit(commits[name])
    return {
        name: get_model_table(warehouse, name).read_commit(commits[name])
        for name in names
    }


def build_models(
    warehouse: Warehouse,
    staged: Mapping[Feed, DataFrame],
    stored: Sequence[str] = STORED_MODELS,
    tag: str = "",
) -> dict[str, DataFrame]:
    """Write the ``stored`` models, and return them with the rest of staging and the star schema.

    Staging data is materialized once, without raw payloads, and reused by all models.
    """

    def materialize_staging(feed: Feed) -> DataFrame:
        return materialize(staged[feed].drop("raw_payload"), feed.staging_model)

    materialized = dict(zip(staged, map_concurrently(materialize_staging, staged)))
    events_df = star.build_events(materialized)
    return {
        **{feed.staging_model: df for feed, df in materialized.items()},
        **{feed.fact_model: star.fact(df, feed) for feed, df in materialized.items()},
        **{name: build(events_df) for name, build in star.DIMENSIONS.items()},
        **write_models(warehouse, materialized, stored, tag),
    }


def build_current_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Run :func:`build_models` on the warehouse's raw tables, recording their versions as a tag."""
    versions = get_raw_versions(warehouse)
    return build_models(
        warehouse,
        read_current_staged(warehouse, versions),
        tag=format_versions_tag(versions),
    )


def rebuild(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build and publish all models from the warehouse's raw tables, and return them by name."""
    build_current_models(warehouse)
    return publish(warehouse)


def rebuild_from_dir(warehouse: Warehouse, data_dir: str) -> dict[str, DataFrame]:
    """Like :func:`rebuild`, but read the raw tables in place from ``data_dir``."""
    build_models(warehouse, read_all_staged(warehouse.spark, data_dir))
    return publish(warehouse, data_dir=data_dir)


def publish(
    warehouse: Warehouse,
    stored: Sequence[str] = STORED_MODELS,
    data_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Register the staging views and last completed build in the catalog, and return the models."""
    views = {feed.staging_model: feed for feed in FEEDS}

    def publish_one(name: str) -> DataFrame:
        if name in views:
            return publishing.publish_staging(warehouse, views[name], data_dir)
        version = last_completed_version(warehouse, name)
        return publishing.publish_model(
            warehouse, name, get_model_table(warehouse, name), version
        )

    publishing.create_namespaces(warehouse)
    names = [*views, *stored]
    return dict(zip(names, map_concurrently(publish_one, names)))


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its storage type, row count and date range."""
    view_date_cols = {feed.staging_model: feed.event_date for feed in FEEDS}

    def describe(name: str, df: DataFrame) -> DataFrame:
        date_col = view_date_cols.get(name, "date_id")
        date_expr = (
            F.col(date_col) if date_col in df.columns else F.lit(None).cast("date")
        )
        return df.agg(
            F.lit(name).alias("model_name"),
            F.lit("view" if name in view_date_cols else "table").alias("stored_as"),
            F.count("*").alias("row_count"),
            F.min(date_expr).alias("first_date"),
            F.max(date_expr).alias("last_date"),
        )

    return union_all(describe(name, df) for name, df in models.items())
