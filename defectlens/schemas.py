"""Input table schemas and definitions of the warehouse's two source feeds."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_LANDED_RECORD_SCHEMA = columns(
    record_id=LONG, batch_id=LONG, fetched_at=TIME, payload=TEXT
)

INPUT_SCHEMAS = {
    "raw_recalls": columns(
        recall_pk=TEXT,
        source=TEXT,
        source_id=TEXT,
        make=TEXT,
        model=TEXT,
        model_year=INT,
        component=TEXT,
        report_date=DATE,
        source_updated_at=TIME,
        ingested_at=TIME,
        raw_payload=TEXT,
    ),
    "raw_complaints": columns(
        complaint_pk=TEXT,
        source=TEXT,
        source_id=TEXT,
        odi_number=TEXT,
        make=TEXT,
        model=TEXT,
        model_year=INT,
        component=TEXT,
        incident_date=DATE,
        received_date=DATE,
        state=TEXT,
        source_updated_at=TIME,
        ingested_at=TIME,
        raw_payload=TEXT,
    ),
    "recall_feed": _LANDED_RECORD_SCHEMA,
    "complaint_feed": _LANDED_RECORD_SCHEMA,
    "ingest_runs": columns(
        run_id=LONG,
        requested_at=TIME,
        make=TEXT,
        start_date=TEXT,
        end_date=TEXT,
        model=TEXT,
        model_year=TEXT,
    ),
    "recall_pages": columns(
        response_id=LONG,
        run_id=LONG,
        page_offset=INT,
        http_status=INT,
        fetched_at=TIME,
        body=TEXT,
    ),
    "complaint_responses": columns(
        response_id=LONG,
        make=TEXT,
        model=TEXT,
        model_year=INT,
        http_status=INT,
        fetched_at=TIME,
        body=TEXT,
    ),
    "upload_files": columns(
        file_id=LONG, file_name=TEXT, arrived_at=TIME, file_text=TEXT
    ),
    "maker_names": columns(maker_name=TEXT, brand=TEXT),
    "vehicle_sales": columns(
        report_id=LONG,
        make=TEXT,
        model=TEXT,
        model_year=INT,
        sales_month=DATE,
        units=INT,
    ),
}

VEHICLE_COLUMNS = ("make", "model", "model_year")
SERIES_KEY = ("vehicle_id", "component_id")


@dataclass(frozen=True)
class Feed:
    """Table and column names for a source feed (recalls or complaints)."""

    name: str
    key: str
    event_date: str
    landing_table: str

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_model(self) -> str:
        return f"stg_{self.name}"

    @property
    def fact_model(self) -> str:
        return f"fact_{self.name}"

    @property
    def schema(self) -> StructType:
        return INPUT_SCHEMAS[self.raw_table]

    @property
    def required(self) -> tuple[str, ...]:
        """The raw columns that must not be null."""
        return (self.key, "source", "ingested_at", "raw_payload")


RECALLS = Feed("recalls", "recall_pk", "report_date", "recall_feed")
COMPLAINTS = Feed("complaints", "complaint_pk", "received_date", "complaint_feed")
FEEDS = (RECALLS, COMPLAINTS)
