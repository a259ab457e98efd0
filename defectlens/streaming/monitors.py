"""Streaming monitors that maintain tables of metrics and alerts.

Each monitor returns a writer with its checkpoint set; choose a trigger and start it. Late-arriving
rows are never dropped.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from defectlens.analytics.brands import CASE_KEYS, with_case_keys
from defectlens.analytics.recalls import aggregate_daily_recalls
from defectlens.functions.dates import utc_hour_start
from defectlens.ingest.records import FINGERPRINT_PREFIX, key_records, map_records
from defectlens.operators.joins import period_join, union_all
from defectlens.plans.staging import clean
from defectlens.quality.assertions import daily_volume, flag_spikes
from defectlens.schemas import COMPLAINTS, Feed
from defectlens.sinks.table import BucketedTable, Table
from defectlens.streaming.loads import foreach_batch_writer
from defectlens.warehouse import Warehouse

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The only raw complaint columns that :func:`monitor_volume` reads.
VOLUME_COLUMNS = (COMPLAINTS.key, "ingested_at", COMPLAINTS.event_date)


def feed_health_table(warehouse: Warehouse) -> Table:
    return warehouse.audit("feed_health", ["feed", "hour_start"])


def monitor_feed_health(
    warehouse: Warehouse, streams: Mapping[Feed, DataFrame]
) -> DataStreamWriter:
    """Count records per feed and hour: total, malformed, missing an ID and missing a date."""
    key = F.col("key")
    records = union_all(
        map_records(df, feed, keep_unreadable=True).select(
            F.lit(feed.name).alias("feed"),
            utc_hour_start(F.col("fetched_at")).alias("hour_start"),
            F.col(feed.key).alias("key"),
            F.col(feed.event_date).alias("day"),
        )
        for feed, df in streams.items()
    )
    hourly_df = records.groupBy("feed", "hour_start").agg(
        F.count("*").alias("records"),
        F.count_if(key.isNull()).alias("unreadable"),
        F.count_if(key.startswith(FINGERPRINT_PREFIX)).alias("unnumbered"),
        F.count_if(key.isNotNull() & F.col("day").isNull()).alias("undated"),
    )
    return foreach_batch_writer(
        warehouse, "feed_health", hourly_df, feed_health_table(warehouse).upsert
    )


def monitor_redeliveries(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Count deliveries per complaint and payload; see :func:`redeliveries`.

    State holds one small row per distinct payload, so rows don't grow for hot keys. State never
    expires, so this configures the stream's session to use the off-heap RocksDB state store.
    """
    for name, value in ROCKSDB_STATE_CONF.items():
        records.sparkSession.conf.set(name, value)
    counts_df = (
        key_records(records, COMPLAINTS)
        .groupBy(COMPLAINTS.key, F.sha2("payload", 256).alias("payload_digest"))
        .agg(
            F.count("*").alias("deliveries"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max("record_id").alias("last_record_id"),
        )
    )
    return foreach_batch_writer(
        warehouse, "redeliveries", counts_df, _get_payload_table(warehouse).upsert
    )


def redeliveries(warehouse: Warehouse) -> DataFrame:
    """Return the complaints delivered more than once so far, with their distinct payload counts."""
    return (
        _get_payload_table(warehouse)
        .read()
        .groupBy(COMPLAINTS.key)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("distinct_payloads"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
            F.max("last_record_id").alias("last_record_id"),
        )
        .where(F.col("deliveries") > 1)
    )


def get_volume_table(warehouse: Warehouse) -> Table:
    return warehouse.audit("complaint_volume")


def monitor_volume(warehouse: Warehouse, versions: DataFrame) -> DataStreamWriter:
    """Incrementally update daily complaint counts and spike alerts from a stream of raw rows.

    A correction decrements the count for the complaint's previous date, so alerts can be retracted.
    The counts are tagged with the version of the per-complaint table that they reflect.
    """
    date_col = COMPLAINTS.event_date
    schema = StructType([COMPLAINTS.schema[name] for name in VOLUME_COLUMNS])
    path = warehouse.audit("complaint_dates").path
    volume_table = get_volume_table(warehouse)
    dates_table = BucketedTable(warehouse.spark, path, COMPLAINTS.key, schema)

    def update_counts(batch_df: DataFrame) -> None:
        version = dates_table.upsert_newer(batch_df, ["ingested_at"]).version
        if volume_table.version():
            before_df, after_df = dates_table.changes(int(volume_table.tag()), version)
            retractions_df = daily_volume(before_df, date_col).withColumn(
                "n", -F.col("n")
            )
            combined_df = union_all(
                [volume_table.read(), retractions_df, daily_volume(after_df, date_col)]
            )
            counts_df = (
                combined_df.groupBy("d")
                .agg(F.sum("n").alias("n"))
                .where(F.col("n") > 0)
            )
        else:
            counts_df = daily_volume(dates_table.read(version), date_col)
        volume_table.replace(flag_spikes(counts_df), tag=str(version))

    projected_df = versions.select(*VOLUME_COLUMNS)
    return foreach_batch_writer(
        warehouse, "complaint_volume", projected_df, update_counts
    )


def get_alerts_path(warehouse: Warehouse) -> str:
    """Return the path of the Parquet sink where each recall alert is appended exactly once."""
    return warehouse.audit("recall_alerts").path


def store_recall_periods(
    warehouse: Warehouse, recalls_df: DataFrame, makers_df: DataFrame, days: int = 365
) -> DataFrame:
    """Write and return the validity period of each staged recall.

    A recall is valid while it is the latest for its case keys and at most ``days`` days old.
    """
    next_recall_date = F.lead("report_date").over(
        Window.partitionBy(*CASE_KEYS).orderBy("report_date")
    )
    periods_df = aggregate_daily_recalls(
        with_case_keys(recalls_df, makers_df, "report_date")
    ).withColumns(
        {
            "first_day": F.col("report_date"),
            "last_day": F.least(
                F.date_add("report_date", days), F.date_sub(next_recall_date, 1)
            ),
        }
    )
    return warehouse.audit("recall_periods").replace(periods_df)


def monitor_recalled_complaints(
    warehouse: Warehouse,
    records: DataFrame,
    periods_df: DataFrame,
    makers_df: DataFrame,
) -> DataStreamWriter:
    """Emit an alert for each landed complaint that falls within a recall period in ``periods_df``.

    Periods with the same case keys don't overlap, so the join is stateless and returns at most one
    row per complaint.
    """
    complaints_df = clean(map_records(records, COMPLAINTS), COMPLAINTS, "record_id")
    keyed_df = with_case_keys(complaints_df, makers_df, "received_date")
    alerts_df = period_join(keyed_df, periods_df, CASE_KEYS, "received_date").select(
        "record_id",
        COMPLAINTS.key,
        *CASE_KEYS,
        "received_date",
        "recall_pk",
        "report_date"
    )
    return alerts_df.writeStream.format("parquet").options(
        path=get_alerts_path(warehouse),
        checkpointLocation=warehouse.stream_checkpoint("recall_alerts"),
    )


def _get_payload_table(warehouse: Warehouse) -> Table:
    return warehouse.audit("complaint_payloads", [COMPLAINTS.key, "payload_digest"])
