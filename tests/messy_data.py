"""Generate small, deliberately corrupted input tables. All data is synthetic.

Values have low cardinality so that ties, duplicate keys, vehicle ID collisions and boundary dates
occur frequently.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tests.support import serialize_payload, make_complaint, make_recall

MAKES = [
    "ACME",
    "ACME",
    "ACME",
    "acme",
    " ACME ",
    "AC ME",
    "Acme, Inc.",
    "BÖLT",
    "A|B",
    "A",
    "",
    None,
]
MODELS = ["R", "R", "R", "r", "C", "B|C", " ", None]
YEARS = [2020, 2020, 2020, 2021, 2024, 2025, 1993, 9999, None]
COMPONENTS = [
    *(
        "BRAKES",
        "BRAKES",
        "BRAKES",
        " brakes ",
        "\tBrakes",
        "AIR \n\x0b BAGS",
        "air bags",
        "ÉCRAN",
    ),
    *("BRAKES,AIR BAGS", "air bags , BRAKES,,brakes,ÉCRAN", ",", "  ", None, None),
]
STATES = ["CA", "ca", " TX", "\tTX", "", None]
EMPTY_VALUES = [None, "", 0, False, [], {}]
MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    '[{"a": 1}]',
    "gateway timeout",
    '{"a": 1',
    '{"a": 1} x',
    "{}{}",
]

_START_DATE = date(2023, 10, 2)
_DAY_OFFSETS = [
    0,
    1,
    2,
    6,
    7,
    8,
    13,
    14,
    15,
    29,
    30,
    83,
    84,
    89,
    90,
    91,
    92,
    180,
    365,
    366,
    456,
    457,
]

# Edge cases that random generation may miss: a vehicle with recurring complaints but no recall,
# and manufacturers missing from the lookup table.
_RECURRING_COMPLAINTS = [
    make_complaint(
        f"lemon {month}",
        f"2024-{month:02d}-20",
        component="CUP HOLDER",
        incident_date=date(2024, month, 1),
        payload={"vin": "lemon"},
    )
    for month in (2, 3, 7)
]
_UNKNOWN_MAKE_RECALLS = [
    make_recall(make, make=make)
    for make in ("United Acme Works", "Acmeville Ltd.", "???")
]


class MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        return {
            "raw_complaints": self.versions(self.raw_complaint, 900)
            + _RECURRING_COMPLAINTS,
            "raw_recalls": self.versions(self.raw_recall, 150) + _UNKNOWN_MAKE_RECALLS,
            "complaint_feed": self.feed(self.complaint_record, 300),
            "recall_feed": self.feed(self.recall_record, 80),
            "ingest_runs": [self.run(run_id) for run_id in range(1, 60)],
            "recall_pages": self.recall_pages(range(3, 63)),
            "complaint_responses": [
                self.response(response_id) for response_id in self.ids(40)
            ],
            "upload_files": [self.upload(file_id) for file_id in self.ids(40)],
            "maker_names": [
                {"maker_name": "ACME, INC.", "brand": "ACME"},
                {"maker_name": "A", "brand": "BÖLT"},
            ],
            "vehicle_sales": [
                {
                    "report_id": n,
                    **self.vehicle(),
                    "units": self.pick([None, -5, 0, 5, 2**31 - 1]),
                }
                for n in range(150)
            ],
        }

    def ids(self, count: int) -> list[int]:
        """Sample unique, unsorted IDs from a wide range."""
        return self.random.sample(range(-200_000, 900_000), count)

    def day(self) -> date | None:
        if self.random.random() < 0.08:
            return None
        day_offset = self.pick([*_DAY_OFFSETS, self.random.randrange(500)])
        return _START_DATE + timedelta(days=day_offset)

    def instant(self) -> datetime:
        """Return a timestamp near the 2023/2024 year boundary or a DST fall-back transition."""
        base_time = self.pick(
            [datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 11, 3, 4, 30, tzinfo=UTC)]
        )
        return base_time + timedelta(
            minutes=20 * self.random.randint(-6, 3), microseconds=self.pick([0, 1])
        )

    def vehicle(self) -> dict:
        if self.random.random() < 0.25:
            return {"make": "ACME", "model": None, "model_year": None}
        if self.random.random() < 0.05:
            make, model = self.pick(
                [("A|B", "C"), ("A", "B|C"), (None, "X|Y"), ("|X", "Y")]
            )
            return {
                "make": make,
                "model": model,
                "model_year": self.pick([2020, 2021, 2022]),
            }
        return {
            "make": self.pick(MAKES),
            "model": self.pick(MODELS),
            "model_year": self.pick(YEARS),
        }

    def date_text(self) -> object:
        day = self.day() or _START_DATE
        iso = day.isoformat()
        unpadded = f"{day.year}-{day.month}-{day.day}"
        parseable_dates = [
            iso,
            iso,
            iso,
            f" {iso}\t",
            f"{iso}T00:00:00.000",
            f"{iso}T23:00:00-08:00",
            unpadded,
        ]
        return self.pick(
            [*parseable_dates, "01/02/2024", "2024-02-30", "0000-01-01", 20240101, " "]
        )

    def spelled(self, fields: dict[tuple[str, ...], object]) -> dict:
        """Build a record using random field aliases, sometimes omitting values or adding empty ones."""
        record = {}
        for aliases, value in fields.items():
            if self.random.random() < 0.9:
                record[self.pick(aliases)] = value
            if self.random.random() < 0.15:
                record.setdefault(self.pick(aliases), self.pick(EMPTY_VALUES))
        return record

    def complaint_record(self) -> dict:
        vehicle = self.vehicle()
        odi_number = self.random.randrange(550, 700)
        count_values = [
            0,
            0,
            "0",
            1,
            "2",
            "007",
            -1,
            "22k",
            1.0,
            1234567890,
            " 3",
            None,
        ]
        flag_values = [True, False, "Y", "N", "true", "y", 1, None]
        return self.spelled(
            {
                ("ODINumber", "odi_number", "odiNumber", "complaint_number"): self.pick(
                    [
                        odi_number,
                        odi_number,
                        str(odi_number),
                        f"\t{odi_number}\xa0",
                        7,
                        "0",
                        " ",
                    ]
                ),
                ("Make", "make"): vehicle["make"],
                ("Model", "model"): self.pick(
                    [vehicle["model"]] * 8 + [417, True, "false", "[]"]
                ),
                ("ModelYear", "model_year", "Year"): self.pick(
                    [vehicle["model_year"]] * 8
                    + [" 2020 ", 2020.0, "-5", "99999999999"]
                ),
                ("Component", "component"): self.pick(COMPONENTS),
                ("IncidentDate", "incident_date"): self.date_text(),
                ("DateReceived", "date_received"): self.date_text(),
                ("State", "state"): self.pick(STATES),
                ("Summary", "summary", "Description"): self.pick(
                    [
                        f'It said "E{odi_number % 40}" \\ ]}} and stalled.',
                        "",
                        12,
                        "12",
                        ["x"],
                    ]
                ),
                ("vin",): self.pick(
                    [f"v{odi_number % 30}", f" V{odi_number % 30} ", "", 5, "5", None]
                ),
                ("mileage",): self.pick([*count_values, odi_number]),
                ("injuries",): self.pick(count_values),
                ("deaths",): self.pick(count_values),
                ("crash",): self.pick(flag_values),
                ("fire",): self.pick(flag_values),
                ("intake", "x.y"): {"Make": "NESTED", "steps": [1, {"at": 2.5}]},
            }
        )

    def recall_record(self) -> dict:
        nhtsa_id = self.random.randrange(120)
        date_aliases = ("report_received_date",) * 5 + (
            "report_date",
            "recall_date",
            "date",
        )
        return self.spelled(
            {
                ("nhtsa_id", "NHTSA_ID"): self.pick(
                    [str(nhtsa_id), f" {nhtsa_id} ", nhtsa_id, " "]
                ),
                ("manufacturer", "manufacturer", "make"): self.pick([*MAKES, 5]),
                ("component",): self.pick(COMPONENTS),
                date_aliases: self.date_text(),
                ("subject",): self.pick(["Loose bolt", " Loose bolt ", ""]),
                ("potentially_affected",): self.pick([5, "5", 120, "1,200", 0, None]),
                ("supersedes",): self.pick(
                    [str(nhtsa_id), f" {nhtsa_id} ", nhtsa_id, "unknown", None]
                ),
            }
        )

    def raw_complaint(self) -> dict:
        odi_number = self.pick([7] + [self.random.randrange(620)] * 12)
        return {
            "complaint_pk": f"odi:{odi_number}",
            "source": "nhtsa",
            "source_id": self.pick([str(odi_number), "", None]),
            "odi_number": self.pick([str(odi_number), f" {odi_number} ", " ", None]),
            **self.vehicle(),
            "component": self.pick([*COMPONENTS, "NEVER RECALLED", "NEVER RECALLED"]),
            "incident_date": self.pick([self.day(), self.day(), date(1901, 1, 1)]),
            "received_date": self.day(),
            "state": self.pick(STATES),
            "source_updated_at": self.pick([None, self.instant()]),
            "ingested_at": self.instant(),
            "raw_payload": self.payload(self.complaint_record()),
        }

    def raw_recall(self) -> dict:
        nhtsa_id = self.random.randrange(110)
        return {
            "recall_pk": f"nhtsa:{nhtsa_id}{self.pick(['', '', '', '', ' '])}",
            "source": "socrata",
            "source_id": self.pick([str(nhtsa_id), "", None]),
            **self.vehicle(),
            "component": self.pick(COMPONENTS),
            "report_date": self.day(),
            "ingested_at": self.instant(),
            "raw_payload": self.payload(self.recall_record()),
        }

    def payload(self, record: dict) -> str:
        if self.random.random() < 0.08:
            return self.pick([*MALFORMED_PAYLOADS, "{}", " { } "])
        return json.dumps(
            record, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )

    def versions(self, make_row, count: int) -> list[dict]:
        """Generate row versions, including some exact duplicates.

        Rows with the same primary key and ``ingested_at`` are identical, as the raw tables guarantee.
        """
        rows = [make_row() for _ in range(count)]
        rows_by_version = {
            (next(iter(row.values())), row["ingested_at"]): row for row in rows
        }
        unique_rows = list(rows_by_version.values())
        return unique_rows + self.random.sample(unique_rows, count // 10)

    def feed(self, make_record, count: int) -> list[dict]:
        payloads = [self.payload(make_record()) for _ in range(count * 3 // 4)]
        return [
            {
                "record_id": record_id,
                "batch_id": self.random.randrange(-2, 9),
                "fetched_at": self.instant(),
                "payload": self.pick(payloads),
            }
            for record_id in self.ids(count)
        ]

    def run(self, run_id: int) -> dict:
        return {
            "run_id": run_id,
            "requested_at": self.instant(),
            "make": self.pick(
                ["ACME"] * 5 + ["ac", "A%", "A_", "bö", " ACME", "\t", None]
            ),
            "start_date": self.pick(
                ["2023-01-01", "2023-01-01", "2023-10-09", "2026", " ", None]
            ),
            "end_date": self.pick(["2023-10-16", "2025-01-01", "2024", "", None]),
            "model": self.pick(["R", "R", "C", "C", "r", "\xa0", None]),
            "model_year": self.pick(
                ["2020", "2021", " 2021\n", "02020", "MY20", "1234567890", None]
            ),
        }

    def status(self) -> int | None:
        return self.pick([200] * 24 + [399, 400, 503, None])

    def records(self, make_record) -> list:
        return [make_record() for _ in range(self.random.randint(1, 6))]

    def recall_pages(self, run_ids: range) -> list[dict]:
        pages = []
        for run_id in run_ids:
            last_page = self.random.randrange(4)
            offsets = [
                1000 * page
                for page in range(last_page + 1)
                if self.random.random() < 0.95
            ]
            for offset in offsets + [self.pick([-1000, 0, 500, 1000, 4000, 2**31 - 1])]:
                body = self.pick([[], "[ ]\n"]) if offset == 1000 * last_page else None
                body = self.records(self.recall_record) if body is None else body
                if self.random.random() < 0.05:
                    body = self.pick(
                        [None, "[", {"error": 1}, [{}, None], ["{}"], "[] []"]
                    )
                pages.append(
                    {
                        "run_id": run_id,
                        "page_offset": offset,
                        "body": serialize_payload(body),
                    }
                )
        return [
            {
                "response_id": response_id,
                "http_status": self.status(),
                "fetched_at": self.instant(),
                **page,
            }
            for response_id, page in zip(self.ids(len(pages)), pages)
        ]

    def response(self, response_id: int) -> dict:
        records = self.records(self.complaint_record)
        records.insert(
            self.random.randrange(len(records)), self.pick([{}, None, "{}", [{}], 3])
        )
        bodies = [
            *([{"results": records}] * 4),
            {"results": self.pick(EMPTY_VALUES), "Results": records},
            {
                "results": self.pick(["none", "[{}]", "0", {"items": records}]),
                "Results": records,
            },
            self.pick([{}, None, *MALFORMED_PAYLOADS]),
        ]
        return {
            "response_id": response_id,
            "make": self.pick(["ACME", "ACME", "acme", "TESLA"]),
            "model": self.pick(["R", "C", "r"]),
            "model_year": self.pick([2020, 2021]),
            "http_status": self.status(),
            "fetched_at": self.instant(),
            "body": serialize_payload(self.pick(bodies)),
        }

    def upload(self, file_id: int) -> dict:
        records = self.records(self.pick([self.recall_record, self.complaint_record]))
        mixed_records = [*records, self.recall_record(), self.complaint_record(), {}]
        valid_payloads = [
            records,
            mixed_records,
            f"\xa0\n{json.dumps(records, indent=2)}\x0c",
        ]
        invalid_payload = self.pick(
            [None, "", " \n", [], records[0], [*records, 1], json.dumps(records)[:-1]]
        )
        return {
            "file_id": file_id,
            "file_name": self.pick(["a.json", "b.json"]),
            "arrived_at": self.instant(),
            "file_text": serialize_payload(
                self.pick([*valid_payloads, invalid_payload])
            ),
        }
