"""Daily counts and rolling complaint sums per vehicle and component.

Events are aggregated by day before any window function runs, so a series has at most two rows per
calendar day regardless of its record count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions.keys import component_id, has_ambiguous_id, vehicle_id
from defectlens.operators.joins import lookup_join
from defectlens.plans.star import COUNT_COLUMNS, count_events, dim_vehicle
from defectlens.schemas import SERIES_KEY, VEHICLE_COLUMNS

MART = "daily_quality_kpis"
MART_KEY = ("date_id", "vehicle_id", "make", "component_id", "recall_count")

SHORT_SPAN, LONG_SPAN = 7, 30


def daily_quality_kpis(
    daily_df: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Build the main mart from materialized ``daily_events``.

    The rolling sums span *rows* of the sparse series, not days, and growth is the short sum minus
    its value ``SHORT_SPAN`` rows earlier. Vehicles that share an id each get a copy of its rows.
    Finding them takes two extra scans. To narrow those scans, pass as ``shared`` a subset of
    ``daily_df`` that is known to contain every row whose vehicle may share an id.
    """
    series_window = Window.partitionBy("vehicle_id", "make", "component_norm")
    ordered_window = series_window.orderBy("date_id", "recall_count")

    def rolling_sum(num_rows: int) -> Column:
        return F.sum("complaint_count").over(
            ordered_window.rowsBetween(1 - num_rows, 0)
        )

    growth = F.col("complaints_7d") - F.lag("complaints_7d", SHORT_SPAN).over(
        ordered_window
    )
    return (
        _split_unknown_components(
            _counts_by_vehicle_id(daily_df, daily_df if shared is None else shared)
        )
        .withColumns(
            {
                "complaints_7d": rolling_sum(SHORT_SPAN),
                "complaints_30d": rolling_sum(LONG_SPAN),
            }
        )
        .withColumn("complaints_7d_growth", growth)
        .select(
            "date_id",
            "vehicle_id",
            *VEHICLE_COLUMNS,
            component_id(),
            F.col("component_norm").alias("component"),
            *COUNT_COLUMNS,
            "complaints_7d",
            "complaints_30d",
            "complaints_7d_growth",
        )
    )


def calendar_quality_kpis(events_df: DataFrame) -> DataFrame:
    """Compute the mart's measures over calendar-day windows, which include days without events."""
    day_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")

    def sum_complaints(start: int, end: int) -> Column:
        return F.sum("complaint_count").over(day_window.rangeBetween(start, end))

    current_sum = sum_complaints(1 - SHORT_SPAN, 0)
    previous_sum = F.coalesce(sum_complaints(1 - 2 * SHORT_SPAN, -SHORT_SPAN), F.lit(0))
    dated_df = events_df.where(F.col("date_id").isNotNull())
    return (
        count_events(dated_df, "date_id", vehicle_id(), component_id())
        .withColumn("day_no", F.unix_date("date_id"))
        .select(
            "date_id",
            *SERIES_KEY,
            *COUNT_COLUMNS,
            current_sum.alias("complaints_7d"),
            sum_complaints(1 - LONG_SPAN, 0).alias("complaints_30d"),
            (current_sum - previous_sum).alias("complaints_7d_growth"),
        )
    )


def series_scope() -> Column:
    """Return a hash key that groups the events that must be recomputed together.

    The scope is one series, or the whole vehicle if its id is ambiguous. Names that contain the key
    separator can share an id, so adding or removing a spelling changes every row with that id. A
    hash collision only causes extra recomputation.
    """
    series_hash = F.xxhash64(*VEHICLE_COLUMNS, "component_norm")
    return F.when(has_ambiguous_id(), F.xxhash64(vehicle_id())).otherwise(series_hash)


def _counts_by_vehicle_id(daily_df: DataFrame, shared: DataFrame) -> DataFrame:
    """Return dated counts per ``vehicle_id``, equivalent to a left join to the vehicle dimension.

    An unambiguous id matches only the dimension row derived from its own events, or no row if the
    make is null. Only the few events with ambiguous ids therefore need an actual join.
    """

    def select_dated_with_id(df: DataFrame) -> DataFrame:
        return df.where(F.col("date_id").isNotNull()).select("*", vehicle_id())

    has_make = F.col("make").isNotNull()
    unambiguous_df = select_dated_with_id(
        daily_df.where(~has_ambiguous_id())
    ).withColumns({name: F.when(has_make, F.col(name)) for name in VEHICLE_COLUMNS})
    ambiguous_df = shared.where(has_ambiguous_id())
    id_counts_df = count_events(
        select_dated_with_id(ambiguous_df), "vehicle_id", "component_norm", "date_id"
    )
    return unambiguous_df.unionByName(
        lookup_join(id_counts_df, dim_vehicle(ambiguous_df), ["vehicle_id"])
    )


def _split_unknown_components(daily_df: DataFrame) -> DataFrame:
    """Split null-component recall and complaint counts into separate rows, as they are unrelated."""
    recalls, complaints = map(F.col, COUNT_COLUMNS)

    def pack_counts(*values: Column) -> Column:
        return F.struct(
            *(value.alias(name) for value, name in zip(values, COUNT_COLUMNS))
        )

    zero = F.lit(0).cast("long")
    needs_split = F.col("component_norm").isNull() & (recalls > 0) & (complaints > 0)
    counts = F.when(
        needs_split, F.array(pack_counts(zero, complaints), pack_counts(recalls, zero))
    ).otherwise(F.array(pack_counts(recalls, complaints)))
    return daily_df.select(
        "date_id", "vehicle_id", *VEHICLE_COLUMNS, "component_norm", F.inline(counts)
    )
