"""Deterministic hash keys that any job can compute from row content without a lookup."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from defectlens.schemas import VEHICLE_COLUMNS

SEPARATOR = "|"


def _concat_key_parts(*parts: Column) -> Column:
    # concat_ws would skip a null part along with its separator.
    return F.concat_ws(
        SEPARATOR, *(F.coalesce(part.cast("string"), F.lit("")) for part in parts)
    )


def fingerprint(*parts: Column) -> Column:
    """Return the hex SHA-256 of the separator-delimited parts, treating nulls as empty strings."""
    return F.sha2(_concat_key_parts(*parts), 256)


def vehicle_id() -> Column:
    """Return the hex MD5 of a row's make, model and model year. Case-sensitive and never null.

    The separator isn't escaped, so IDs can collide for vehicles whose names contain it.
    """
    return F.md5(_concat_key_parts(*map(F.col, VEHICLE_COLUMNS))).alias("vehicle_id")


def has_ambiguous_id() -> Column:
    """Check whether a row's :func:`vehicle_id` could collide with another vehicle's. Never null."""
    return F.concat_ws("", "make", "model").contains(SEPARATOR)


def component_id() -> Column:
    """Return the hex MD5 of a row's ``component_norm``, or null if the component is null."""
    return F.md5("component_norm").alias("component_id")
