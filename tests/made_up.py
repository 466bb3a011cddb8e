"""Synthetic input tables for tests. No person, text or figure here is real, and invalid values are deliberate."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hearthmart.feeds import FEEDS
from hearthmart.sources.landed import INPUT_SCHEMAS

COMMUNITIES = [
    {"community_id": "C1", "state": "OR", "region": "North"},
    {"community_id": "C2", "state": "WA", "region": "North"},
    {"community_id": "C3", "state": "TX", "region": "South"},
    {"community_id": "C10", "state": "TX", "region": "South"},
    {"community_id": "Ç5", "state": "AZ", "region": "West"},
]
LANDED_AT = datetime(2025, 7, 2)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except for ``COMMUNITIES`` and an 18-month period.

    Columns omitted from a row are null; a feed row's source file defaults to the June 2025 export.
    """
    source_files = [
        {"file_name": name, "modified_at": LANDED_AT}
        for name in ("leads_2024_01.csv", "leads_2025_06.csv")
    ]
    tables = {"communities": COMMUNITIES, "source_files": source_files} | tables
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        default_lineage = {
            "source_file": f"{name}_2025_06.csv",
            "ingested_at": LANDED_AT,
        }
        rows = [default_lineage | row for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def to_csv_bytes(header: list[str], records: list[dict], **dialect) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode()


class MessyDataGenerator:
    """Generate random low-cardinality tables that cover ties, duplicates, nulls, hot keys and boundary values."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        row_counts = {
            "resident_snapshots": 700,
            "care_changes": 160,
            "shifts": 1500,
            "leads": 250,
        }
        feed_tables = {
            feed.name: self._landed(feed.name, row_counts.get(feed.name, 400))
            for feed in FEEDS
        }
        file_names = [
            "shifts_2024_02.csv",
            "x2025_06.csv",
            "a_2025_13.csv",
            "b_2025_09.CSV",
            "c_2023_01.csv.tmp",
            "notes",
        ]
        return feed_tables | {
            "source_files": [
                {"file_name": name, "modified_at": LANDED_AT} for name in file_names
            ],
            "report_requests": [self._request(request_id) for request_id in range(900)],
            "export_files": self._deliveries(),
        }

    def _pick(self, *common_values, odd=(None,), odd_share=0.1):
        return self.random.choice(
            odd if self.random.random() < odd_share else common_values
        )

    def _id(self, prefix: str, cardinality: int) -> str:
        """Return a random ID, skewed so that at least 20% of draws on average hit one hot key."""
        number = 0 if self.random.random() < 0.2 else self.random.randrange(cardinality)
        return f"{prefix}{number}" + {1: "～", 2: "\U0001f600"}.get(number % 17, "")

    def _day(self) -> date:
        boundary_dates = [
            date(2024, 2, 1),
            date(2024, 2, 29),
            date(2025, 2, 28),
            date(2024, 12, 31),
            date(2025, 6, 30),
        ]
        if self.random.random() < 0.45:
            return self.random.choice(boundary_dates) + timedelta(
                self.random.choice([-31, -30, -2, -1, 0, 0, 0, 1])
            )
        return date(2023, 10, 1) + timedelta(self.random.randrange(670))

    def _date(self, null_rate: float = 0.03) -> str | None:
        if self.random.random() < null_rate:
            return None
        day = self._day()
        invalid_dates = (
            "2025-02-29",
            "13/1/2024",
            " ",
            "soon",
            "2024-1-5",
            "1677-12-31",
            "1/1/2262",
            "2024-03-04 10:00",
        )
        valid_dates = (
            str(day),
            str(day),
            f"{day.month}/{day.day}/{day.year}",
            f"\xa0{day:%m/%d/%Y}\t",
        )
        return self._pick(*valid_dates, odd=invalid_dates, odd_share=0.05)

    def _whole(self, low: int, high: int) -> str | None:
        number = self.random.randint(low, high)
        return self._pick(
            str(number),
            f" +{number}.00",
            odd=(None, "0", "-3", "99", "4.5", "1e1", "x", "1234567890"),
        )

    def _level(self) -> str | None:
        return self._pick(
            "IL",
            "AL",
            "MC",
            " assisted living",
            "MEMORY\xa0",
            "Independent",
            odd=(None, "A.L."),
        )

    def _community(self) -> str | None:
        return self._pick("C1", "C1", "C2", "C3", "Ç5", odd=(None, "C9", "c1", "C1 "))

    def _rate(self) -> str | None:
        rate = self.random.choice(["17", "21.35", "40.1"])
        invalid_maps = (
            None,
            "17",
            "{}",
            "{'RN': 41",
            "{'RN': 41} x",
            "{'RN': 1e3}",
            "{'Cook': 15}",
        )
        valid_maps = (
            f"{{'RN': {rate}, 'Med Tech': 20}}",
            f' {{"Med Tech":{rate},"RN":1,"RN" : 38.5}}\n',
        )
        return self._pick(*valid_maps, odd=invalid_maps)

    def record(self, feed_name: str) -> dict:
        pick = self._pick
        day = self._date
        community = self._community
        resident_id = self._id("R", 90)
        resident_fk = pick(resident_id, odd=(None, "R999"))
        review_text = pick(
            "The soup was good.",
            'Said "no",\r\nthen\nleft\\',
            " ",
            "食事が良い",
            odd_share=0.3,
        )
        values = {
            "resident_snapshots": lambda: [
                resident_id,
                community(),
                pick("Ann", " ANN\xa0", "Émil", "émil", "Bo", odd=(None, " ")),
                pick("Oak", "oak", "Elm", "Ash", "Yew"),
                pick("1940-01-02", "1/2/1940", "1938-05-06", "1951-07-08"),
                pick("F", "M"),
                day(),
                day(0.55),
                self._level(),
                self._whole(1, 10),
            ],
            "care_changes": lambda: [
                pick(resident_id, odd=("R999",)),
                day(),
                self._level(),
                self._level(),
                pick("Higher needs", "Review"),
            ],
            "incidents": lambda: [
                self._id("I", 900),
                resident_fk,
                community(),
                day(),
                pick("Fall", " FALL ", "fall\t", "Other"),
                self._whole(1, 5),
                pick("N1", "E3"),
            ],
            "unit_snapshots": lambda: [
                self._id("U", 30),
                pick("C1", "C1", "C1", "C1", "C2", "C10", odd=(None, "C9")),
                pick("IL", "AL"),
                self._whole(3000, 3005),
                day(),
            ],
            "leases": lambda: [
                self._id("L", 150),
                resident_fk,
                pick(self._id("U", 70)),
                community(),
                day(),
                day(0.15),
                pick("Cost", "cost", "Family", "Care", "Other"),
                self._whole(2900, 3100),
            ],
            "shifts": lambda: [
                self._id("S", 900),
                community(),
                pick(self._id("E", 5), odd=(None, "E0000000000")),
                pick("RN", "Med Tech", odd=(None, "rn", "RN ")),
                day(),
                pick(
                    "8",
                    "7.1",
                    "12.9",
                    "20",
                    " 32.0",
                    odd=(None, "0", "-8", "7,5", ".5", "8."),
                ),
                self._rate(),
            ],
            "reviews": lambda: [
                self._id("V", 300),
                community(),
                day(),
                self._whole(1, 5),
                review_text,
                pick("Thanks", " ", None),
                day(0.5),
            ],
            "leads": lambda: [
                self._id("P", 900),
                community(),
                pick("Web", "web", "Referral"),
                day(),
                day(0.4),
                day(0.6),
                day(0.3),
                pick("Won", "Lost", "Open", odd=(None, "won")),
                pick("Cost", "Timing", "Distance"),
            ],
        }[feed_name]()
        return dict(
            zip(next(feed for feed in FEEDS if feed.name == feed_name).columns, values)
        )

    def _landed(self, feed_name: str, num_rows: int) -> list[dict]:
        rows = []
        for _ in range(num_rows):
            month = self._day()
            file_name = self._pick(
                f"{feed_name}_{month:%Y_%m}.csv",
                f"{feed_name}_fix_{month:%Y_%m}.csv",
                odd=(f"{feed_name}_old.csv",),
            )
            close_cutoff = datetime.combine(
                self._day().replace(day=6), datetime.min.time()
            )
            ingested_at = self._pick(
                close_cutoff,
                close_cutoff - timedelta(microseconds=1),
                odd=(datetime(2025, 3, 6),),
            )
            rows.append(
                self.record(feed_name)
                | {"source_file": file_name, "ingested_at": ingested_at}
            )
        for row in self.random.sample(rows, num_rows // 6):
            column = self.random.choice(list(row)[1:-2])
            rows.append(
                self._pick(
                    row, row | {column: self.record(feed_name)[column]}, odd_share=0
                )
            )
        self.random.shuffle(rows)
        return rows

    def _request(self, request_id: int) -> dict:
        roles = ("corporate_admin", "regional_director", "community_executive_director")
        return {
            "request_id": request_id,
            "report": self.random.choice(
                [
                    "occupancy",
                    "moveout_reasons",
                    "incidents",
                    "labor_cost",
                    "reviews",
                    "x",
                ]
            ),
            "caller_role": self._pick(*roles, odd=(None, "Corporate_Admin")),
            "caller_region": self._pick(
                "North", "South", odd=(None, "", "Mars"), odd_share=0.3
            ),
            "caller_community_id": self._pick(
                "C1", "C3", odd=(None, "", "C9"), odd_share=0.3
            ),
            "community_id": self.random.choice(
                [None, None, None, "", "C1", "C3", "C9"]
            ),
            "region": self.random.choice([None, None, "", "North", "South", "Mars"]),
            **{
                name: self._pick(self._day(), odd_share=0.45)
                for name in ("start_date", "end_date", "period_date")
            },
        }

    def _deliveries(self) -> list[dict]:
        files = [
            ("menus_2025_06.csv", b"dish\nsoup\n"),
            ("Leads_2025_09.CSV", b"x"),
            ("leads_2025_08.csv.tmp", b"x"),
        ]
        for feed in FEEDS:
            for name in (
                f"{feed.name}_2025_04.csv",
                f"{feed.name}_a b+%41é:_2025_05.csv",
                f"{feed.name}_.csv",
            ):
                records = [
                    self.record(feed.name)
                    for _ in range(self.random.choice([0, 12, 25]))
                ]
                for _ in range(self.random.randint(1, 4)):
                    content = self._export(feed.columns, records)
                    files += [
                        (name, self._pick(content, odd_share=0.15))
                    ] * self.random.choice([1, 1, 2])
                    records = [
                        self._pick(record, odd=(self.record(feed.name),))
                        for record in records[1:]
                    ]
        delivery_ids = self.random.sample(range(1000), len(files))
        timestamps = [
            datetime(2025, 6, 1),
            datetime(2025, 6, 30, 23, 59),
            datetime(2025, 7, 1),
            datetime(2025, 8, 1),
        ]
        return [
            {
                "delivery_id": delivery_id,
                "file_name": name,
                "delivered_at": self.random.choice(timestamps),
                "content": content,
            }
            for delivery_id, (name, content) in zip(delivery_ids, files)
        ]

    def _export(self, columns: list[str], records: list[dict]) -> bytes:
        header = [
            column
            for column in columns
            if column == columns[0] or self.random.random() > 0.04
        ]
        extra_columns = self.random.sample(
            ["wing", "Wing", "a.b `c`", "source_file", "load"],
            self.random.choice([0, 0, 2]),
        )
        header += extra_columns
        if self.random.random() < 0.3:
            self.random.shuffle(header)
        extended_records = [
            record
            | {
                column: self._pick("007", " NA", odd=("N/A", "nan"))
                for column in extra_columns
            }
            for record in records
        ]
        line_terminator = self.random.choice(["\n", "\r\n"])
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        content = to_csv_bytes(
            header, extended_records, lineterminator=line_terminator, quoting=quoting
        )
        return (
            self.random.choice([b"", b"\xef\xbb\xbf"])
            + content
            + self.random.choice([b"", line_terminator.encode()])
        )
