"""Joins and unions that avoid row explosion and hot-key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"
_NUM_SALT_BUCKETS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    There is no broadcast hint: Spark broadcasts only below its size threshold. Above it, adaptive
    query execution splits a skewed key of ``df`` across tasks, provided that both sides are
    shuffled specifically for this join. A plain equi-join would reuse the partitioning of an
    aggregated ``lookup_df`` and disable skew handling; null-safe keys avoid that. Consecutive
    lookups on the same keys also disable it, so join such lookup tables to each other first.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_totals(
    counts_df: DataFrame, measure_col: str, **groupings: Sequence[str]
) -> DataFrame:
    """Add one column per keyword argument: the sum of ``measure_col`` grouped by those columns.

    An empty grouping gives the grand total. Unlike a window, no group has to fit in one task.
    """
    result_df = counts_df
    for name, keys in groupings.items():
        totals_df = counts_df.groupBy(*keys).agg(F.sum(measure_col).alias(name))
        result_df = (
            lookup_join(result_df, totals_df, keys)
            if keys
            else result_df.withColumn(name, totals_df.scalar())
        )
    return result_df


def salt_bucket(*hash_cols: str) -> Column:
    """Return a salt that spreads a key's rows evenly and is deterministic across retries."""
    return F.pmod(F.xxhash64(*hash_cols), F.lit(_NUM_SALT_BUCKETS)).alias(SALT_COLUMN)


def asof_join(
    df: DataFrame, states_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to its key's latest state on or before ``date_col``.

    ``states_df`` must have at most one row per key and date. ``df`` is first reduced to distinct
    (key, date, salt) values, so a key's window size is bounded by its date range, not its row
    count, and the join back spreads a skewed date across many tasks.
    """
    join_keys = [*keys, date_col]
    value_cols = [name for name in states_df.columns if name not in join_keys]
    salted_df = df.select("*", salt_bucket(*df.columns))
    timeline_df = union_all(
        [
            states_df.select(*join_keys, F.struct(*value_cols).alias("_state")),
            salted_df.select(*join_keys, SALT_COLUMN).distinct(),
        ]
    )
    window = Window.partitionBy(*keys).orderBy(date_col)
    effective_states_df = (
        timeline_df.withColumn(
            "_in_force", F.last("_state", ignorenulls=True).over(window)
        )
        .where(F.col("_state").isNull() & F.col("_in_force").isNotNull())
        .select(*join_keys, SALT_COLUMN, "_in_force.*")
    )
    return lookup_join(salted_df, effective_states_df, [*join_keys, SALT_COLUMN]).drop(
        SALT_COLUMN
    )


def period_join(
    df: DataFrame,
    periods_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    bucket_days: int = 32,
) -> DataFrame:
    """Inner join each row to the period for its key that contains ``date_col``.

    ``periods_df`` has inclusive ``first_day`` and ``last_day`` columns, which are dropped, and its
    periods must not overlap within a key. The range join is bucketed, so each row is compared with
    at most ``bucket_days`` periods. ``df`` is read once and may be a streaming DataFrame.
    """

    def date_bucket(col_name: str) -> Column:
        return F.floor(F.unix_date(col_name) / bucket_days)

    buckets = F.explode(F.sequence(date_bucket("first_day"), date_bucket("last_day")))
    bucketed_df = periods_df.withColumn("_bucket", buckets)
    return (
        lookup_join(
            df.withColumn("_bucket", date_bucket(date_col)),
            bucketed_df,
            [*keys, "_bucket"],
            "inner",
        )
        .where(F.col(date_col).between(F.col("first_day"), F.col("last_day")))
        .drop("_bucket", "first_day", "last_day")
    )
