"""Small source tables with a high rate of edge cases and invalid records.

All data is synthetic, including the deliberately malformed CSV lines. Values are sampled from
small pools, so ties, duplicates and boundary values are common. The dates have gaps, skip
February, and include the start of daylight saving time.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from playledger.schemas import SEARCH, SUBSCRIBERS, TITLES, WATCH, Feed
from playledger.sources.csv_logs import LINE_SCHEMA
from tests.rows import create_arrow_table, subscriber, title

SCHEMAS = {
    "subscribers": SUBSCRIBERS.schema,
    "titles": TITLES.schema,
    "watch_events": WATCH.schema,
    "search_events": SEARCH.schema,
    "watch_redeliveries": WATCH.schema,
    "subscriber_deliveries": SUBSCRIBERS.delivery_schema,
    "title_deliveries": TITLES.delivery_schema,
    "watch_csv_lines": LINE_SCHEMA,
    "search_csv_lines": LINE_SCHEMA,
}

DATES = [
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 8),
    date(2025, 3, 8),
    date(2025, 3, 9),
]
CUSTOMERS = ["venue", "ann", "Ann", "bob", "cai", "dee", "é", "🍿", "～"]
CONTENT_IDS = [
    "live",
    "a",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "h",
    "i",
    "j",
    "k",
    "zero",
    "epic",
]
QUERIES = [
    "the harbor",
    " The HARBOR  ",
    "the harbour",
    "the harbo",
    "teh harbor",
    "café noir",
    "CAFÉ NOIR",
    "cafe noir",
    'say "hi", then\\',
    "two\nlines\r\n",
    "\t",
    "🍿 night",
    "～ night",
    "long " * 400,
    "",
    "  ",
    None,
]
MALFORMED_VALUES = [
    "2025",
    "2025-02-30T00:00:00Z",
    "12,5",
    "5d",
    " 1",
    "yes",
    "Infinity",
]
OFFSET_SECONDS = [
    0,
    0.000001,
    120,
    120.5,
    599,
    660,
    1800,
    1800.25,
    9000,
    10800,
    21601,
    85800,
    86399.5,
]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "subscribers": [
            *map(generator.subscriber, CUSTOMERS),
            subscriber("idle"),
            subscriber("gone"),
        ],
        "titles": [
            generator.title(content_id) for content_id in (*CONTENT_IDS, "unwatched")
        ],
        "watch_events": generator.log(WATCH, DATES, 90),
        "search_events": generator.log(SEARCH, DATES[1:], 70),
        "watch_redeliveries": generator.log(WATCH, [DATES[1], date(2025, 1, 20)], 30),
        "subscriber_deliveries": generator.deliveries(
            generator.subscriber, [*CUSTOMERS, "guest"], "region"
        ),
        "title_deliveries": generator.deliveries(
            generator.title, [*CONTENT_IDS, "unknown"], "category"
        ),
        "watch_csv_lines": generator.csv_lines(WATCH),
        "search_csv_lines": generator.csv_lines(SEARCH),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all source tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class _EdgeCaseGenerator(Random):
    def sometimes_null(self, value):
        return None if self.random() < 0.08 else value

    def subscriber(self, customer_id):
        return subscriber(
            customer_id,
            full_name=self.choice([" Padded ", 'Quote "Q", Jr\\', "名前", None]),
            plan_type=self.choice(["Basic", "Family"]),
            contract_months=self.choice([1, 1, 12]),
            monthly_fee_usd=self.choice([0.0, 9.99, None]),
            region=self.choice(["North", "North", "South"]),
            signup_date=self.choice(
                [date(2024, 5, 1), date(2025, 1, 31), date(2025, 4, 1)]
            ),
            status=self.choice(["active", "active", "active", "paused", None]),
        )

    def title(self, content_id):
        return title(
            content_id,
            title=self.choice(
                ["The Harbor", "Café Noir ", '"Quoted", too', "ab", "🍿 Nights"]
            ),
            category=self.choice(["Drama", "drama", "Talk, News & Live", "Zoo"]),
            duration_minutes={"zero": 0, "epic": 3000}.get(
                content_id, self.choice([30, 40, 120])
            ),
            release_year=self.sometimes_null(2020),
        )

    def event(self, feed: Feed, day: date, event_id: str) -> dict:
        days_late = self.choice([0, 0, 0, 0, 0, 1, 9])
        event_ts = datetime.combine(day, time()) + timedelta(
            -days_late, self.choice(OFFSET_SECONDS)
        )
        ingest_lag = timedelta(
            seconds=self.choice([-7200, 0, 0.5, 0.5001, 61, 3600, 3601, 800000])
        )
        subscriber_ids = [
            *CUSTOMERS,
            *["venue"] * 5,
            *(["gone"] if day.month != 3 else []),
        ]
        customer_id = self.choice([*subscriber_ids, "guest", "ann "])
        row = {
            feed.id_column: event_id,
            "customer_id": customer_id,
            feed.title_column: self.choice([*CONTENT_IDS, *["live"] * 7, "unknown"]),
            feed.time_column: event_ts,
            "device": self.choice(["phone", "Phone ", "tv"]),
            "ingest_ts": event_ts + ingest_lag,
        }
        if feed is WATCH:
            is_shared_session = self.random() < 0.02
            customer_session_id = f"{customer_id}-{day.month}"
            row["session_id"] = (
                f"shared-{self.randrange(4)}"
                if is_shared_session
                else customer_session_id
            )
            row["watched_minutes"] = self.choice(
                [
                    0.005,
                    10.0,
                    10.0,
                    12.35,
                    20.0,
                    30.0,
                    37.5,
                    50.0,
                    50.01,
                    2900.0,
                    0.0,
                    float("nan"),
                ]
            )
        else:
            row |= {"query": self.choice(QUERIES), "clicked": self.random() < 0.5}
        row_with_nulls = {
            name: self.sometimes_null(value) for name, value in row.items()
        }
        return row_with_nulls | {"event_date": day}

    def log(self, feed: Feed, dates: list[date], events_per_day: int) -> list[dict]:
        rows = [
            self.event(feed, day, f"id-{self.randrange(3 * events_per_day)}")
            for day in dates
            for _ in range(events_per_day)
        ]
        duplicates = self.sample(rows, len(rows) // 10)
        tied_versions = [
            row | {"device": None} for row in self.sample(rows, len(rows) // 10)
        ]
        return self.sample(
            rows + duplicates + tied_versions,
            len(rows) + len(duplicates) + len(tied_versions),
        )

    def deliveries(self, make_row, ids: list[str], required_column: str) -> list[dict]:
        rows = []
        for delivery_id in range(12):
            delivery_rows = [make_row(record_id) for record_id in self.sample(ids, 6)]
            bad_rows = {
                1: [delivery_rows[0]],
                2: [delivery_rows[0] | {required_column: "other"}, delivery_rows[0]],
                3: [make_row(None), make_row(None), make_row(" "), make_row(" ")],
                4: [
                    make_row("blank") | {required_column: "  "},
                    make_row("null") | {required_column: None},
                ],
            }
            delivered_ts = datetime.combine(self.choice(DATES), time()) + timedelta(
                seconds=1800
            )
            metadata = {"delivery_id": delivery_id, "delivered_ts": delivered_ts}
            rows += [
                row | metadata for row in delivery_rows + bad_rows.get(delivery_id, [])
            ]
        return rows

    def csv_lines(self, feed: Feed) -> list[dict]:
        columns = feed.fields.names
        headers = {
            (9, "a.csv"): columns,
            (9, "b.csv"): [*columns, "extra", "app_version", "app_version"],
            (9, "only-header.csv"): columns,
            (10, "a.csv"): columns,
            (10, "moved.csv"): columns[::-1],
            (10, "renamed.csv"): [columns[0].upper(), *columns[1:]],
            (10, "blank.csv"): [],
            (10, "headless.csv"): columns,
            (13, "a.csv"): columns,
        } | ({(12, "a.csv"): columns} if feed is WATCH else {})
        rows = []
        for (day_of_month, file_name), header in headers.items():
            day = date(2025, 3, day_of_month)
            events = [] if file_name == "only-header.csv" else self.log(feed, [day], 25)
            lines = [
                ",".join(header),
                *(self.csv_line(event, header) for event in events),
            ]
            numbered_lines = list(enumerate(lines, 1))[file_name == "headless.csv" :]
            rows += [
                dict(zip(LINE_SCHEMA.names, (file_name, *line, day)))
                for line in numbered_lines
            ]
        return rows

    def csv_line(self, event: dict, header: list[str]) -> str:
        fields = [
            self.cell(event.get(name, self.choice(["1.0", " 2,0", None])))
            for name in header
        ]
        field_count = self.choice([len(fields)] * 12 + [0, 1, 5, len(fields) + 1])
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [*fields, "surplus"][:field_count]
        )
        return buffer.getvalue()

    def cell(self, value) -> str:
        if value is None or isinstance(value, str):
            return (value or "").replace("\n", "").replace("\r", "")
        if self.random() < 0.08:
            return self.choice(MALFORMED_VALUES)
        if isinstance(value, datetime):
            return value.isoformat() + self.choice(
                ["", "Z", "+00:00", "+05:30", "-04:00"]
            )
        return str(value).replace("nan", "NaN")
