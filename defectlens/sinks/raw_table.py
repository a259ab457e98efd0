"""Raw tables with schema enforcement, column defaults, and not-null and unique key constraints."""

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from defectlens.operators.latest import latest_per_key
from defectlens.schemas import INT, LONG, Feed, columns
from defectlens.sinks.table import PRESENT, REPLACE, UPSERT, BucketedTable, Commit

# SQL default expressions for columns missing from a write. Other columns default to null.
COLUMN_DEFAULTS = {"source": "'socrata'", "ingested_at": "current_timestamp()"}

# Row lineage: the feed batch or uploaded file, and the position within it. Stored alongside the
# feed's columns so that a late-arriving record doesn't overwrite a newer one.
LINEAGE_SCHEMA = columns(batch_id=LONG, record_id=LONG, file_id=LONG, record_no=INT)

_CONSTRAINT_ERROR_MARKER = "refusing to write"


class ConstraintError(ValueError):
    """Raised when a write violates a constraint. The table is left unchanged."""


class RawTable(BucketedTable):
    """A table of one feed's raw records. Every write is validated before it is committed."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        super().__init__(
            spark, path, feed.key, StructType([*feed.schema, *LINEAGE_SCHEMA])
        )
        self.feed = feed

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.version():
            self.replace(self.spark.range(0))

    def adopt(self, versions_df: DataFrame) -> None:
        """Insert the latest record from ``versions_df`` for each key not already in the table."""
        latest_df = latest_per_key(
            self._conform(versions_df), self.key, ["ingested_at"]
        )
        if self.version():
            latest_df = latest_df.join(self.read(), self.key, "left_anti")
        self.upsert(latest_df)

    def records(self, version: int | None = None) -> DataFrame:
        """Read the columns in the feed's schema, excluding lineage columns."""
        return self.read(version).select(*self.feed.schema.names)

    def prepare(
        self, df: DataFrame, kind: str = REPLACE, tag: str = "", **options
    ) -> Commit:
        # Other commit kinds rewrite rows that were validated when first written.
        if kind in (REPLACE, UPSERT):
            df = self._checked(self._conform(df))
        try:
            return super().prepare(df, kind, tag, **options)
        except PySparkException as error:
            message = (error.getMessageParameters() or {}).get("errorMessage", "")
            if message.startswith(_CONSTRAINT_ERROR_MARKER):
                raise ConstraintError(message) from error
            raise

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)

        def build_cast_expr(field: StructField) -> str:
            source_expr = (
                field.name
                if field.name in input_columns
                else COLUMN_DEFAULTS.get(field.name, "NULL")
            )
            return f"CAST({source_expr} AS {field.dataType.simpleString()}) AS {field.name}"

        return df.selectExpr(
            *map(build_cast_expr, self.schema), *input_columns & {PRESENT}
        )

    def _checked(self, df: DataFrame) -> DataFrame:
        """Add lazy checks that fail the consuming job if any row violates a constraint.

        Ingestion has just deduplicated by key, so the window's input is already shuffled and
        sorted, and validation needs no extra pass.
        """
        key = self.feed.key
        has_required_null = F.expr(
            " OR ".join(f"{name} IS NULL" for name in self.feed.required)
        )
        violation = F.when(has_required_null, "has a null in a required column").when(
            F.count("*").over(Window.partitionBy(key)) > 1, "is repeated"
        )
        message = F.concat_ws(
            " ",
            F.lit(f"{_CONSTRAINT_ERROR_MARKER} {self.path}: {key}"),
            key,
            "_problem",
        )
        is_valid = F.when(F.col("_problem").isNull(), True).otherwise(
            F.raise_error(message)
        )
        return df.withColumn("_problem", violation).where(is_valid).drop("_problem")
