"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from defectlens.functions.text import strip

_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Source date patterns, mapped to their year-month-day replacements. A time may follow the date.
_DATE_FORMATS = {
    r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})": "$1-$2-$3",
    r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})": "$3-$1-$2",
    r"([0-9]{4})([0-9]{2})([0-9]{2})": "$1-$2-$3",
}
_MICROS_PER_HOUR = 3_600_000_000


def parse_date_lenient(text: Column) -> Column:
    """Parse the first ten characters of the trimmed text as a year-first date, or return null.

    Any trailing time or UTC offset is truncated, not applied.
    """
    date_prefix = F.substring(strip(text), 1, 10)
    return F.regexp_substr(date_prefix, F.lit(_YEAR_FIRST_PATTERN)).try_cast("date")


def date_in_any_form(text: Column) -> Column:
    """Parse the trimmed text as ``yyyy-M-d``, ``M/d/yyyy`` or ``yyyyMMdd``, or return null."""
    normalized = strip(text)
    for pattern, replacement in _DATE_FORMATS.items():
        normalized = F.regexp_replace(
            normalized, rf"(?s)\A{pattern}(?:[T ].*)?\z", replacement
        )
    return F.regexp_extract(normalized, _YEAR_FIRST_PATTERN, 0).try_cast("date")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def month_index(date: Column | str) -> Column:
    """Return a sequential month number for ordering range-based window frames."""
    return F.year(date) * 12 + F.month(date)
