"""Audits of the delivery log that detect content changes and schema drift in export files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hearthmart.feeds import FEEDS
from hearthmart.functions.sql import (
    exprs,
    comma_separated,
    inline_rows,
    text_literal,
    timestamp_literal,
)
from hearthmart.layers.bronze import REVISED_FILE_ANOMALY
from hearthmart.operators.ordering import with_preceding_aggregate
from hearthmart.sources import csv_files
from hearthmart.sources.deliveries import (
    DELIVERY_ORDER,
    get_folder_snapshot,
    filter_feed_deliveries,
)

_DELIVERY_STRUCT = f"struct({comma_separated(DELIVERY_ORDER)}, content_hash)"
_DECLARED_COLUMNS = "CASE feed {} END".format(
    " ".join(
        f"WHEN '{feed.name}' THEN array({comma_separated(map(text_literal, feed.columns))})"
        for feed in FEEDS
    )
)


def _hash_deliveries(deliveries: DataFrame) -> DataFrame:
    return filter_feed_deliveries(deliveries).selectExpr(
        "feed", "file_name", *DELIVERY_ORDER, "sha2(content, 256) AS content_hash"
    )


def build_change_history(deliveries: DataFrame) -> DataFrame:
    """Classify each feed file delivery as new, updated, unchanged or removed, based on the previous non-null content."""
    non_null_delivery_sql = f"if(content_hash IS NULL, NULL, {_DELIVERY_STRUCT})"
    status_sql = """CASE WHEN content_hash IS NULL THEN 'removed'
                     WHEN previous IS NULL THEN 'new'
                     WHEN previous.content_hash = content_hash THEN 'unchanged'
                     ELSE 'updated' END AS status"""
    history = with_preceding_aggregate(
        _hash_deliveries(deliveries),
        ["file_name"],
        DELIVERY_ORDER,
        "max",
        non_null_delivery_sql,
        "previous",
    )
    return history.selectExpr(
        "delivery_id", "feed", "file_name", "content_hash", status_sql
    )


def find_revisions_since(deliveries: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one anomaly per feed with files that existed just before ``cutoff`` and now have different content."""
    hash_exprs = exprs(
        f"max(if(delivered_at < {timestamp_literal(cutoff)}, {_DELIVERY_STRUCT}, NULL)).content_hash AS earlier",
        f"max({_DELIVERY_STRUCT}).content_hash AS current",
    )
    reason, severity, action = (
        f"'{value}' AS {name}" for name, value in REVISED_FILE_ANOMALY.items()
    )
    revised_files = (
        _hash_deliveries(deliveries)
        .groupBy("feed", "file_name")
        .agg(*hash_exprs)
        .filter("earlier <> current")
    )
    return (
        revised_files.groupBy("feed")
        .count()
        .selectExpr("feed", reason, "count AS files_affected", severity, action)
    )


def diff_file_records(deliveries: DataFrame) -> DataFrame:
    """Return record IDs whose rows differ between a file's first and last versions. Malformed versions count as empty."""
    versions_to_compare = (
        _hash_deliveries(deliveries.filter("content IS NOT NULL"))
        .groupBy("file_name")
        .agg(
            *exprs(
                f"min({_DELIVERY_STRUCT}) AS first", f"max({_DELIVERY_STRUCT}) AS last"
            )
        )
        .filter("first.content_hash <> last.content_hash")
        .selectExpr(
            inline_rows(
                "first.delivery_id, true AS is_first",
                "last.delivery_id, false AS is_first",
            )
        )
    )
    files = (
        filter_feed_deliveries(deliveries)
        .join(versions_to_compare, "delivery_id")
        .selectExpr("*", f"{_DECLARED_COLUMNS}[0] AS id_column")
    )
    records = csv_files.with_records(files).selectExpr(
        "file_name",
        "is_first",
        "id_column",
        "header",
        "explode_outer(records) AS record",
    )
    values_sql = f"transform({csv_files.split_fields_sql('record')}, field -> {csv_files.parse_field_sql('field')})"
    records = (
        records.filter("record IS NOT NULL")
        .selectExpr("*", f"{values_sql} AS value")
        .selectExpr(
            "file_name",
            "get(value, int(array_position(header, id_column)) - 1) AS record_id",
            "sort_array(filter(arrays_zip(header, value), field -> field.value IS NOT NULL)) AS record",
            "is_first",
        )
    )
    change_type_sql = "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END"
    return (
        records.groupBy("file_name", "record_id", "record")
        .agg(*exprs("count_if(is_first) AS before", "count_if(NOT is_first) AS after"))
        .groupBy("file_name", "record_id")
        .agg(
            *exprs(
                "sum(before) AS rows_before",
                "sum(after) AS rows_after",
                "bool_or(before <> after) AS differs",
            )
        )
        .filter("differs")
        .selectExpr(
            "file_name",
            "record_id",
            f"{change_type_sql} AS change",
            "rows_before",
            "rows_after",
        )
    )


def detect_header_drift(deliveries: DataFrame) -> DataFrame:
    """Return current feed files whose header has extra, missing or reordered columns relative to the declared schema."""
    headers = csv_files.with_header(
        get_folder_snapshot(filter_feed_deliveries(deliveries)).select(
            "file_name", "feed", "content"
        )
    )
    return (
        headers.selectExpr(
            "file_name", "feed", "header", f"{_DECLARED_COLUMNS} AS declared"
        )
        .filter("header <> declared")
        .selectExpr(
            "file_name",
            "feed",
            "array_join(sort_array(array_except(header, declared)), ',') AS extra_columns",
            "array_join(sort_array(array_except(declared, header)), ',') AS missing_columns",
            "array_intersect(header, declared) <> array_intersect(declared, header) AS reordered",
        )
    )
