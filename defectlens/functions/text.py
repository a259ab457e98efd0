"""Text cleaning and integer parsing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace. Never null."""
    return text.isNull() | text.rlike(rf"\A[{WHITE_SPACE}]*+\z")


def blank_to_null(text: Column) -> Column:
    """Trim ASCII spaces only, then convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def split_components(component: Column) -> Column:
    """Split a comma-separated component string into distinct, non-empty names."""
    return F.array_remove(F.array_distinct(F.split(F.trim(component), " *, *")), "")


def digits_to_int(text: Column) -> Column:
    """Parse the trimmed text as an int if it has only ASCII digits; null for "-5" or "2024.0"."""
    return F.regexp_substr(strip(text), F.lit(r"\A[0-9]+\z")).try_cast("int")


def parse_strict_int(text: Column) -> Column:
    """Parse text consisting solely of one to nine ASCII digits as an int, or return null."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]{1,9}\z")).cast("int")
