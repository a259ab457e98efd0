"""Parse recorded responses from the paginated recall service.

A scan reads offsets 0, 1000, 2000... until it reaches an empty page; a partial page doesn't end it.
If any of those pages is missing, is malformed or has an HTTP error, the whole scan fails and yields
no records.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions import json_text
from defectlens.operators.joins import lookup_join
from defectlens.operators.json_fields import JsonFields
from defectlens.operators.latest import latest_per_key
from defectlens.sinks.scratch import materialize
from defectlens.sources.services import MIN_ERROR_STATUS, PAGE_SIZE, offset_limit

# Field names the service has used for the make and the date, in order of preference.
MAKE_FIELDS = ("make", "manufacturer")
DATE_FIELDS = ("report_received_date", "report_receive_date", "recall_date", "date")

# The service interprets a date-only bound as midnight at the start of that day.
MIDNIGHT = "T00:00:00.000"

COMPLETE, PAGE_LIMIT = "complete", "page_limit"
MISSING_PAGE = "missing_page"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
_HAS_RECORDS = "has_records"

_RECORD_COLUMNS = ("run_id", "page_offset", "record_no", "payload")


class PageScan:
    """The scans of all runs in a table with the ``recall_pages`` schema. Each body is parsed once.

    A scan that reads ``max_pages`` pages, if set, succeeds with outcome "page_limit".
    """

    def __init__(self, responses: DataFrame, max_pages: int | None = None):
        self._limit = offset_limit(max_pages)
        if self._limit is not None:
            responses = responses.where(F.col("page_offset") < self._limit)
        self._split = materialize(_split_pages(responses), "pages")
        self._outcomes = self._find_stops()

    def outcomes(self) -> DataFrame:
        """Return each run's scan ``outcome`` and the ``stop_offset`` at which the scan ended."""
        return self._outcomes

    def with_stored_outcomes(self) -> Self:
        """Materialize the outcomes so callers can reuse them without recomputation."""
        self._outcomes = materialize(self._outcomes, "scan-outcomes")
        return self

    def failures(self) -> DataFrame:
        """Return the outcomes of failed scans."""
        return self.outcomes().where(~has_succeeded())

    def visited_records(self) -> DataFrame:
        """Return all records read before each scan stopped, regardless of its outcome."""
        return self._records_of(self.outcomes()).select(*_RECORD_COLUMNS)

    def records(self) -> DataFrame:
        """Return the records of successful scans, including duplicates."""
        return self._records_of(self._successful()).select(*_RECORD_COLUMNS)

    def extract(
        self,
        settings: DataFrame,
        probed: DataFrame | None = None,
        other_fields: Sequence[str] = (),
    ) -> DataFrame:
        """Return the records that match each run's make prefix and date window.

        The filter is also sent to the service, but server-side filtering is unreliable. For pages
        filtered server-side, pass the previously detected ``make_field`` and ``date_field`` in
        ``probed``, since their first record may have different fields. ``other_fields`` lists
        additional field names that ``probed`` may refer to.
        """
        probed = _detect_fields(self._split) if probed is None else probed
        criteria = settings.select(
            "run_id", "requested_at", "make", "start_date", "end_date"
        )
        criteria = criteria.join(
            probed.select("run_id", "make_field", "date_field"), "run_id"
        )
        scans = self._successful().join(criteria, "run_id")
        names = [*MAKE_FIELDS, *DATE_FIELDS, *other_fields]
        fields = JsonFields("payload", strings=names)

        def get_field_value(name_col: str) -> Column:
            return F.coalesce(
                *(F.when(F.col(name_col) == n, fields.string(n)) for n in names)
            )

        parsed = fields.parse(self._records_of(scans)).withColumns(
            {
                "make_text": get_field_value("make_field"),
                "date_text": get_field_value("date_field"),
            }
        )
        in_window = in_date_window(
            F.col("date_text"), F.col("start_date"), F.col("end_date")
        )
        return (
            parsed.where(has_make_prefix(F.col("make_text"), F.col("make")))
            .where(F.col("date_field").isNull() | in_window)
            .select(
                "run_id",
                "page_offset",
                "record_no",
                "make_text",
                "date_text",
                "payload",
                "requested_at",
            )
        )

    def _find_stops(self) -> DataFrame:
        pages = self._split.where(F.coalesce("record_no", F.lit(0)) == 0)
        offset = F.col("page_offset").cast("long")
        # A scan can only stop at offset 0 or right after a page with records. The stop is the
        # lowest such offset without records, which avoids sorting each run's pages.
        has_next_page = _is_reachable_offset() & (F.col("state") == _HAS_RECORDS)

        def build_marker(
            pos: Column, may_stop: Column | bool, state: Column | None = None
        ) -> Column:
            return F.struct(
                pos.cast("long").alias("offset"),
                F.lit(may_stop).alias("may_stop"),
                F.lit(state).cast("string").alias("state"),
            )

        offset_markers = F.array(
            build_marker(offset, False, F.col("state")),
            build_marker(F.lit(0), True),
            build_marker(offset + PAGE_SIZE, has_next_page),
        )
        limit_state = F.when(F.col("offset") == F.lit(self._limit), PAGE_LIMIT)
        state = F.coalesce(F.max("state"), limit_state, F.lit(MISSING_PAGE))
        return (
            pages.select("run_id", F.inline(offset_markers))
            .groupBy("run_id", "offset")
            .agg(F.max("may_stop").alias("may_stop"), state.alias("state"))
            .where(F.col("may_stop") & (F.col("state") != _HAS_RECORDS))
            .groupBy("run_id")
            .agg(
                F.min_by("state", "offset").alias("outcome"),
                F.min("offset").cast("int").alias("stop_offset"),
            )
        )

    def _successful(self) -> DataFrame:
        return self.outcomes().where(has_succeeded())

    def _records_of(self, scans: DataFrame) -> DataFrame:
        """Return the records before each scan's ``stop_offset``, joined with the scan's columns."""
        records = self._split.where(
            F.col("record_no").isNotNull() & _is_reachable_offset()
        ).select(*_RECORD_COLUMNS)
        joined = lookup_join(records, scans, ["run_id"], "inner")
        return joined.where(F.col("page_offset") < F.col("stop_offset"))


def has_succeeded() -> Column:
    """Check whether a scan's ``outcome`` is successful. Never null."""
    return F.col("outcome").isin(COMPLETE, PAGE_LIMIT).eqNullSafe(True)


def has_make_prefix(make: Column, prefix: Column) -> Column:
    """Match a literal prefix, ignoring case, so a brand matches its manufacturer's legal name."""
    return F.upper(make).startswith(F.upper(prefix))


def in_date_window(date_text: Column, start_date: Column, end_date: Column) -> Column:
    """Check whether a date is within an inclusive window, using string comparison.

    The window ends at midnight at the start of ``end_date``. A null bound matches every record,
    including undated ones.
    """
    meets_start = start_date.isNull() | (date_text >= start_date)
    return meets_start & (
        end_date.isNull() | (date_text <= F.concat(end_date, F.lit(MIDNIGHT)))
    )


def probe_fields(responses: DataFrame) -> DataFrame:
    """Detect the make and date fields from the first record of each run with a valid first page."""
    return _detect_fields(_split_pages(responses.where(F.col("page_offset") == 0)))


def _is_reachable_offset() -> Column:
    """Check whether ``page_offset`` is a non-negative multiple of the page size."""
    return (F.col("page_offset") >= 0) & (F.col("page_offset") % PAGE_SIZE == 0)


def _split_pages(responses: DataFrame) -> DataFrame:
    """Explode each page's latest response into one row per record, or one row if it has none."""
    is_http_ok = (F.col("http_status") < MIN_ERROR_STATUS).eqNullSafe(True)
    tokens = F.col("tokens")
    state = (
        F.when(~is_http_ok, HTTP_ERROR)
        .when(~json_text.all_objects(tokens), BAD_BODY)
        .when(F.size(tokens) == 0, COMPLETE)
        .otherwise(_HAS_RECORDS)
    )
    records = F.posexplode_outer(F.when(F.col("state") == _HAS_RECORDS, tokens))
    return (
        latest_per_key(responses, ["run_id", "page_offset"], ["response_id"])
        .withColumn(
            "tokens", F.when(is_http_ok, json_text.tokenize_array(F.col("body")))
        )
        .withColumns({"state": state, "page_records": F.size(tokens)})
        .select(
            "run_id",
            "page_offset",
            "state",
            "page_records",
            records.alias("record_no", "payload"),
        )
    )


def _detect_fields(exploded: DataFrame) -> DataFrame:
    def find_first_present(names: tuple[str, ...]) -> Column:
        return F.get(
            F.array_intersect(F.lit(list(names)), F.json_object_keys("payload")), 0
        )

    is_first_row = (F.col("page_offset") == 0) & (
        F.coalesce("record_no", F.lit(0)) == 0
    )
    return exploded.where(
        is_first_row & F.col("state").isin(_HAS_RECORDS, COMPLETE)
    ).select(
        "run_id",
        "page_records",
        F.coalesce(find_first_present(MAKE_FIELDS), F.lit(MAKE_FIELDS[0])).alias(
            "make_field"
        ),
        find_first_present(DATE_FIELDS).alias("date_field"),
    )
