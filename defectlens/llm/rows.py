"""Column and row helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.sinks.scratch import materialize


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def row_as_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of (``start``, ``end``) spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def with_row_key(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Add ``row_key``, a unique, non-null long that increases with the integer column ``id_col``.

    If the ids are unique and non-null, they are used as the keys. Otherwise surrogate keys are
    generated and materialized so that every row remains a separate record: null ids sort last, and
    rows with the same id are ordered by a hash of ``content_col``.
    """
    id_counts = df.groupBy(F.col(id_col).alias("id")).count()
    if id_counts.where(F.col("id").isNull() | (F.col("count") > 1)).isEmpty():
        return df.withColumn("row_key", F.col(id_col).cast("long"))
    # The first key is only a tiebreaker, so that the sort can spread identical rows across tasks.
    with_tiebreaker = materialize(
        df.withColumn("row_key", F.monotonically_increasing_id()), "rows"
    )
    ordered = with_tiebreaker.orderBy(
        F.asc_nulls_last(id_col), F.xxhash64(content_col), "row_key"
    )
    return materialize(
        ordered.withColumn("row_key", F.monotonically_increasing_id()), "rows"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
