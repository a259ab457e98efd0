"""Data quality assertions on named models. Each returns its violations; an empty result passes."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.operators.joins import lookup_join, union_all

Models = Mapping[str, DataFrame]

SPIKE_FACTOR = 10


class TargetColumn(NamedTuple):
    """A model column that an assertion applies to."""

    model: str
    column: str


def find_null_violations(
    models: Models, targets: Iterable[TargetColumn], row_keys: Mapping[str, str]
) -> DataFrame:
    """Return one row per null in a target column. ``row_keys`` maps models to their key columns."""
    return (
        _unpivot_targets(models, targets, row_keys)
        .where(F.col("value").isNull())
        .drop("value")
    )


def find_unique_violations(
    models: Models, targets: Iterable[TargetColumn]
) -> DataFrame:
    """Return one row per duplicated non-null value in a target column."""
    return (
        _unpivot_targets(models, targets)
        .where(F.col("value").isNotNull())
        .groupBy("model_name", "column_name", F.col("value").alias("key_value"))
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def find_relationship_violations(
    models: Models,
    foreign_keys: Mapping[TargetColumn, TargetColumn],
    row_keys: Mapping[str, str],
) -> DataFrame:
    """Return one row per non-null foreign key that has no match in its parent column."""

    def find_orphans(parent: TargetColumn) -> DataFrame:
        children = [
            child for child, referenced in foreign_keys.items() if referenced == parent
        ]
        child_df = _unpivot_targets(models, children, row_keys).where(
            F.col("value").isNotNull()
        )
        return lookup_join(
            child_df,
            _unpivot_targets(models, [parent]).select("value"),
            ["value"],
            "anti",
        )

    # Join each parent separately so that only references to large parents are shuffled.
    orphans_df = union_all(map(find_orphans, dict.fromkeys(foreign_keys.values())))
    return orphans_df.withColumnRenamed("value", "missing_value")


def count_failures(
    models: Models,
    not_null: Sequence[TargetColumn],
    unique: Sequence[TargetColumn],
    foreign_keys: Mapping[TargetColumn, TargetColumn],
) -> DataFrame:
    """Count the violations of every assertion using a single shuffle.

    The unpivoted rows are grouped by value with one counter per target column. All violation types
    are derived from those counters, and frequent values are pre-aggregated before the shuffle.
    """
    targets = list(
        dict.fromkeys([*not_null, *unique, *foreign_keys, *foreign_keys.values()])
    )
    counters = [
        F.expr(f"count_if(target_no = {i}) AS in_{i}") for i in range(len(targets))
    ]
    value_counts_df = (
        _unpivot_targets(models, targets, numbered=True).groupBy("value").agg(*counters)
    )
    count_cols = {target: f"in_{i}" for i, target in enumerate(targets)}

    def build_result(
        target: TargetColumn, check_name: str, weight_sql: str, violation_sql: str
    ) -> Column:
        return F.struct(
            F.lit(target.model).alias("model_name"),
            F.lit(target.column).alias("column_name"),
            F.lit(check_name).alias("check_name"),
            F.expr(f"coalesce(sum(if({violation_sql}, {weight_sql}, 0)), 0)").alias(
                "failures"
            ),
        )

    results = [
        *(
            build_result(target, "not_null", count_cols[target], "value IS NULL")
            for target in not_null
        ),
        *(
            build_result(
                target, "unique", "1", f"value IS NOT NULL AND {count_cols[target]} > 1"
            )
            for target in unique
        ),
        *(
            build_result(
                child,
                "relationships",
                count_cols[child],
                f"value IS NOT NULL AND {count_cols[parent]} = 0",
            )
            for child, parent in foreign_keys.items()
        ),
    ]
    return value_counts_df.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def daily_volume(df: DataFrame, date_col: str) -> DataFrame:
    """Return the row count ``n`` for each date ``d``."""
    dated_df = df.where(F.col(date_col).isNotNull())
    return dated_df.groupBy(F.col(date_col).alias("d")).agg(F.count("*").alias("n"))


def flag_spikes(volume_df: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Add ``prev_n``, the row count of the previous observed date, and ``is_spike``.

    The window is unpartitioned, which is safe because the input has one row per calendar day.
    """
    previous_count = F.lag("n").over(Window.orderBy("d"))
    is_spike = (F.col("n") > factor * F.col("prev_n")).eqNullSafe(True)
    return volume_df.withColumn("prev_n", previous_count).withColumn(
        "is_spike", is_spike
    )


def find_volume_spikes(
    df: DataFrame, date_col: str, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Return dates whose row count exceeds ``factor`` times that of the previous observed date."""
    return (
        flag_spikes(daily_volume(df, date_col), factor)
        .where("is_spike")
        .drop("is_spike")
    )


def _unpivot_targets(
    models: Models,
    targets: Iterable[TargetColumn],
    row_keys: Mapping[str, str] | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Unpivot to one row per model row and target column, with ``value`` cast to string.

    Adds ``row_key`` if ``row_keys`` is given, and the target's index ``target_no`` if ``numbered``.
    """
    structs_by_model: dict[str, list[Column]] = {}
    for index, (model, column) in enumerate(dict.fromkeys(targets)):
        labels = [F.lit(model).alias("model_name"), F.lit(column).alias("column_name")]
        if row_keys:
            labels.append(F.col(row_keys[model]).alias("row_key"))
        if numbered:
            labels.append(F.lit(index).alias("target_no"))
        value = F.col(column).cast("string").alias("value")
        structs_by_model.setdefault(model, []).append(F.struct(*labels, value))
    return union_all(
        models[model].select(F.inline(F.array(*structs)))
        for model, structs in structs_by_model.items()
    )
