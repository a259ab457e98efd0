"""Resolve user-supplied settings for ingest runs."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.functions.text import is_blank, strip, parse_strict_int
from defectlens.schemas import VEHICLE_COLUMNS

# Default values for blank settings.
DEFAULTS = {"make": "TESLA", "start_date": "2024-01-01", "end_date": "2024-12-31"}


def create_single_run(
    spark: SparkSession,
    make: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    model: str | None = None,
    model_year: str | int | None = None,
) -> DataFrame:
    """Create a single-row ``ingest_runs`` DataFrame, using the current time as the run id."""
    now_micros = time.time_ns() // 1000
    raw_settings = dict(
        make=make,
        start_date=start_date,
        end_date=end_date,
        model=model,
        model_year=model_year,
    )
    return spark.range(now_micros, now_micros + 1).select(
        F.col("id").alias("run_id"),
        F.timestamp_micros("id").alias("requested_at"),
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in raw_settings.items()
        ),
    )


def resolve_settings(runs: DataFrame, open_ended: bool = False) -> DataFrame:
    """Apply defaults and determine whether each run requests complaints. Values aren't trimmed.

    ``complaints_skipped`` is true when the model or year is blank. ``model_year`` is parsed as an
    integer, and is null unless the run specifies a vehicle that can be looked up; ``typed_year``
    keeps the original text. With ``open_ended``, blank dates become null, meaning unbounded.
    """
    skip_complaints = is_blank(F.col("model")) | is_blank(F.col("model_year"))
    defaults = DEFAULTS | (dict(start_date=None, end_date=None) if open_ended else {})
    resolved_columns = {
        name: F.when(is_blank(F.col(name)), default).otherwise(F.col(name))
        for name, default in defaults.items()
    }
    year = F.when(~skip_complaints, parse_strict_int(strip(F.col("model_year"))))
    return runs.withColumn("typed_year", F.col("model_year")).withColumns(
        {**resolved_columns, "complaints_skipped": skip_complaints, "model_year": year}
    )


def get_requested_vehicles(settings: DataFrame) -> DataFrame:
    """Return the distinct vehicles requested in the resolved settings."""
    return (
        settings.where(F.col("model_year").isNotNull())
        .select(*VEHICLE_COLUMNS)
        .distinct()
    )
