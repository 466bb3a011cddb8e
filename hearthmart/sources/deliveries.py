"""A log of delivered export files: ``delivery_id``, ``file_name``, ``delivered_at`` and ``content``.

A file may be redelivered with the same or different content. Null content marks the file as deleted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hearthmart.functions.sql import timestamp_literal
from hearthmart.operators.newest import newest
from hearthmart.sources import csv_files
from hearthmart.sources.storage import make_scratch_folder

DELIVERY_ORDER = ("delivered_at", "delivery_id")


def filter_feed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the deliveries whose file name matches a feed, and add a ``feed`` column."""
    return deliveries.selectExpr(
        "*", f"{csv_files.feed_name_sql('file_name')} AS feed"
    ).filter("feed IS NOT NULL")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file. The latest ids are selected without shuffling file content."""
    latest_ids = newest(deliveries, ["file_name"], DELIVERY_ORDER).select("delivery_id")
    return deliveries.join(latest_ids, "delivery_id", "left_semi")


def get_folder_snapshot(
    deliveries: DataFrame, before: datetime | None = None
) -> DataFrame:
    """Return the files in the drop folder after all deliveries, or just ``before`` the given timestamp."""
    if before:
        deliveries = deliveries.filter(f"delivered_at < {timestamp_literal(before)}")
    return get_latest_deliveries(deliveries).filter("content IS NOT NULL")


def restore_folder(deliveries: DataFrame, before: datetime | None = None) -> str:
    """Write the files from ``get_folder_snapshot`` to a scratch folder and return its path."""
    folder = make_scratch_folder(deliveries.sparkSession, "exports")
    csv_files.write_files(get_folder_snapshot(deliveries, before), folder)
    return folder
