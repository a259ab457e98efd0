"""Parse recorded responses from the complaint service, which serves one vehicle per request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions import json_text
from defectlens.operators.latest import latest_per_key
from defectlens.schemas import VEHICLE_COLUMNS
from defectlens.sources.services import MIN_ERROR_STATUS

# Response fields that may contain the records, in order of preference.
RESULT_FIELDS = ("results", "Results")


def is_successful_response() -> Column:
    """Check whether a response has a non-error HTTP status and a JSON object body. Never null."""
    is_http_ok = (F.col("http_status") < MIN_ERROR_STATUS).eqNullSafe(True)
    return is_http_ok & json_text.is_object(F.col("body"))


def split_responses(responses: DataFrame) -> DataFrame:
    """Explode each response's results into one row per element, or one row if there are none.

    A ``failed`` flag replaces the status and body columns. ``payload`` is null unless the element
    is a JSON object.
    """
    other_columns = [
        name for name in responses.columns if name not in ("http_status", "body")
    ]
    preferred, fallback = (F.col("envelope")[name] for name in RESULT_FIELDS)
    results = F.when(json_text.is_truthy(preferred), preferred).otherwise(fallback)
    elements = F.posexplode_outer(json_text.tokenize_array(F.col("results")))
    return (
        responses.withColumn(
            "envelope",
            F.when(is_successful_response(), json_text.tokenize_object(F.col("body"))),
        )
        .withColumns({"failed": F.col("envelope").isNull(), "results": results})
        .select(*other_columns, "failed", elements.alias("record_no", "payload"))
        .withColumn(
            "payload", F.when(F.col("payload").startswith("{"), F.col("payload"))
        )
    )


def filter_records(exploded: DataFrame) -> DataFrame:
    """Filter the output of :func:`split_responses` to rows with a non-null ``payload``."""
    return exploded.where(F.col("payload").isNotNull()).drop("failed")


def look_up_vehicles(vehicles: DataFrame, responses: DataFrame) -> DataFrame:
    """Explode each vehicle's latest response. Vehicles with no response are marked as failed."""
    latest_responses = latest_per_key(responses, VEHICLE_COLUMNS, ["response_id"])
    return split_responses(
        vehicles.join(latest_responses, list(VEHICLE_COLUMNS), "left")
    )
