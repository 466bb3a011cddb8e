"""A pure-Python reference implementation of delivery processing, used for expected results in the file tests."""

from __future__ import annotations

import re
from datetime import datetime

from hearthmart.feeds import FEEDS, Feed
from hearthmart.sources.csv_files import NULL_VALUES

_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')


def find_feed(file_name: str) -> Feed | None:
    matches = (
        feed
        for feed in FEEDS
        if file_name.startswith(f"{feed.name}_") and file_name.endswith(".csv")
    )
    return next(matches, None)


def lines(content: bytes) -> list[list[str]]:
    rows, row = [], []
    for field in _CSV_FIELD_PATTERN.finditer(content.decode("utf-8-sig")):
        quoted, unquoted, delimiter = field.groups()
        row.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != ",":
            rows += [row] if row != [""] or quoted is not None else []
            row = []
    return rows


def records(content: bytes) -> list[dict[str, str]]:
    header, *rows = lines(content)
    return [
        {name: value for name, value in zip(header, row) if value not in NULL_VALUES}
        for row in rows
    ]


def sort_deliveries(deliveries: list[dict]) -> list[dict]:
    return sorted(
        deliveries,
        key=lambda delivery: (delivery["delivered_at"], delivery["delivery_id"]),
    )


def folder(deliveries: list[dict], before: datetime = datetime.max) -> dict[str, bytes]:
    latest_content = {
        d["file_name"]: d["content"]
        for d in sort_deliveries(deliveries)
        if d["delivered_at"] < before
    }
    return {
        name: content for name, content in latest_content.items() if content is not None
    }


def get_feed_files(
    deliveries: list[dict], before: datetime = datetime.max
) -> dict[str, bytes]:
    return {
        name: content
        for name, content in folder(deliveries, before).items()
        if find_feed(name)
    }


def build_landed_tables(deliveries: list[dict]) -> dict[str, list[dict]]:
    """Build the input tables expected from ingesting the drop folder after all deliveries."""
    tables = {feed.name: [] for feed in FEEDS}
    for name, content in get_feed_files(deliveries).items():
        tables[find_feed(name).name] += [
            record | {"source_file": name} for record in records(content)
        ]
    return tables | {
        "source_files": [{"file_name": name} for name in folder(deliveries)]
    }
