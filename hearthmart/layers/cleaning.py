"""Parse, deduplicate and validate a feed's raw rows.

During cleaning, each typed column appears twice: ``raw_<name>`` holds the exported text and
``<name>`` the parsed value. The raw text breaks ties between versions and shows why a row was rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthmart.feeds import (
    CARE_CHANGES,
    LEADS,
    LINEAGE_COLUMNS,
    RESIDENT_SNAPSHOTS,
    SHIFTS,
    UNIT_SNAPSHOTS,
    Feed,
)
from hearthmart.functions.dates import Period
from hearthmart.functions.sql import pushdown_barrier
from hearthmart.operators.joins import skew_join
from hearthmart.operators.key_filter import split_duplicate_candidates
from hearthmart.operators.newest import newest
from hearthmart.operators.sizing import broadcast_if_small, is_large
from hearthmart.sources.landed import Landed

ACUITY_RANGE_SQL = "BETWEEN 1 AND 10"


@dataclass(frozen=True)
class ValidationRule:
    """Flags rows matching the ``broken`` predicate. ``field`` is set to null; if it is unset, the row is dropped."""

    reason: str
    broken: str
    field: str | None = None


UNKNOWN_COMMUNITY = ValidationRule("unknown_community_id", "is_known IS NULL")
UNRESOLVABLE_RATE = ValidationRule("unresolvable_hourly_rate", "hourly_rate IS NULL")
DUPLICATE_LEAD_ID = ValidationRule(
    "duplicate_lead_id_conflicting_data", "collides IS NOT NULL"
)
INVALID_ACUITY = ValidationRule(
    "acuity_score_out_of_range",
    f"(acuity_score {ACUITY_RANGE_SQL}) IS NOT TRUE",
    "acuity_score",
)
FUTURE_DISCHARGE_REASON = "future_dated_discharge"


def future_discharge_rule(period: Period) -> ValidationRule:
    return ValidationRule(
        FUTURE_DISCHARGE_REASON,
        f"(discharge_date > {period.as_of_sql}) IS TRUE",
        "discharge_date",
    )


def get_validation_rules(feed: Feed, landed_tables: Landed) -> list[ValidationRule]:
    """Return the feed's validation rules. A row that fails several is reported under the first."""
    if feed is RESIDENT_SNAPSHOTS:
        return [
            INVALID_ACUITY,
            future_discharge_rule(landed_tables.period),
            UNKNOWN_COMMUNITY,
        ]
    rules_by_feed = {
        CARE_CHANGES: [],
        SHIFTS: [UNKNOWN_COMMUNITY, UNRESOLVABLE_RATE],
        LEADS: [DUPLICATE_LEAD_ID, UNKNOWN_COMMUNITY],
    }
    return rules_by_feed.get(feed, [UNKNOWN_COMMUNITY])


def raw_column_names(feed: Feed) -> list[str]:
    """Return the names of the columns that hold the raw text during cleaning."""
    return [
        column if column_type == "text" else f"raw_{column}"
        for column, column_type in feed.kinds.items()
    ]


def recency_columns(feed: Feed) -> list[str]:
    """Return the recency sort columns: ingestion time, file name, then raw text as a deterministic tiebreaker."""
    return ["ingested_at", "source_file", *raw_column_names(feed)]


def select_raw_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    return raw_df.selectExpr(*feed.columns, *LINEAGE_COLUMNS).toDF(
        *raw_column_names(feed), *LINEAGE_COLUMNS
    )


def parse_columns(
    rows: DataFrame, feed: Feed, columns: Iterable[str] | None = None
) -> DataFrame:
    """Parse the typed columns in ``columns`` (all by default), skipping those already present in ``rows``."""
    missing_columns = set(feed.columns if columns is None else columns) - set(
        rows.columns
    )
    parse_exprs = [
        f"{feed.read(column, f'raw_{column}')} AS {column}"
        for column in feed.typed_columns
        if column in missing_columns
    ]
    return rows.selectExpr("*", pushdown_barrier(*parse_exprs)) if parse_exprs else rows


def get_latest_records(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest row per business key, with the key's original row count in ``copies``.

    Key columns are parsed first, so that the same date in two formats yields one key. The rest are left
    for a later ``parse_columns`` call, which then only processes the deduplicated rows.
    """
    keyed_df = parse_columns(rows, feed, feed.business_key)
    return newest(keyed_df, feed.business_key, recency_columns(feed))


def get_latest_events(rows: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate dated records like ``get_latest_records``. Records exported only once skip the sort and shuffle."""
    unique_df, duplicate_candidates = split_duplicate_candidates(
        parse_columns(rows, feed, feed.business_key), feed.business_key
    )
    return get_latest_records(duplicate_candidates, feed).unionByName(
        unique_df.selectExpr("*", "1L AS copies")
    )


def flag_duplicate_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a ``collides`` flag: true for rows whose id occurs more than once, otherwise null."""
    duplicate_ids = (
        rows.groupBy(id_column)
        .count()
        .filter("count > 1")
        .selectExpr(id_column, "true AS collides")
    )
    return skew_join(rows, duplicate_ids, [id_column], "left")


def validate_rows(rows: DataFrame, feed: Feed, landed_tables: Landed) -> DataFrame:
    """Parse all columns, then add ``reject_reason`` (null for valid rows) and the ``is_dropped`` flag."""
    rules = get_validation_rules(feed, landed_tables)
    rows = parse_columns(rows, feed)
    columns = rows.columns
    if UNKNOWN_COMMUNITY in rules:
        known_communities = broadcast_if_small(landed_tables.communities).selectExpr(
            "community_id", "true AS is_known"
        )
        rows = rows.join(known_communities, "community_id", "left")
    reason_cases = " ".join(
        f"WHEN {rule.broken} THEN '{rule.reason}'" for rule in rules
    )
    reason_expr = f"CASE {reason_cases} END" if rules else "CAST(NULL AS STRING)"
    drop_condition = (
        " OR ".join(rule.broken for rule in rules if rule.field is None) or "false"
    )
    return rows.selectExpr(
        *columns, f"{reason_expr} AS reject_reason", f"{drop_condition} AS is_dropped"
    )


def nullify_invalid_fields(
    rows: DataFrame, rules: Sequence[ValidationRule], where: str = "true"
) -> DataFrame:
    """Set each field that fails its rule to null, in the rows that match ``where``."""
    nullify_exprs = {
        rule.field: f"if({where} AND {rule.broken}, NULL, {rule.field}) AS {rule.field}"
        for rule in rules
        if rule.field
    }
    return (
        rows.selectExpr(*(nullify_exprs.get(column, column) for column in rows.columns))
        if nullify_exprs
        else rows
    )


def deduplicate_and_validate(landed_tables: Landed, feed: Feed) -> DataFrame:
    """Return the latest version of each of the feed's records, parsed and validated.

    Leads are not deduplicated: rows sharing an id may be different people, so they are all rejected.
    """
    rows = select_raw_columns(landed_tables.rows(feed), feed)
    if feed is LEADS:
        current_df = flag_duplicate_ids(rows, feed.id_column).selectExpr(
            "*", "1L AS copies"
        )
    elif (feed.event_date or feed is UNIT_SNAPSHOTS) and is_large(rows):
        current_df = get_latest_events(rows, feed)
    else:
        current_df = get_latest_records(rows, feed)
    return validate_rows(current_df, feed, landed_tables).drop("collides")


def filter_known_community_snapshots(
    raw_df: DataFrame, communities: DataFrame
) -> DataFrame:
    """Return all raw resident snapshots that belong to a known community."""
    return select_raw_columns(raw_df, RESIDENT_SNAPSHOTS).join(
        broadcast_if_small(communities), "community_id", "left_semi"
    )
