"""Residents, units, employees and care history, derived from cleaned rows and identified by natural keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmart.feeds import RESIDENT_SNAPSHOTS, UNIT_SNAPSHOTS
from hearthmart.functions.dates import Period
from hearthmart.functions.parsing import file_month
from hearthmart.functions.sql import (
    pushdown_barrier,
    exprs,
    comma_separated,
    text_literal,
    union_all,
)
from hearthmart.layers import cleaning
from hearthmart.operators.key_filter import KeyBloomFilter, split_duplicate_candidates
from hearthmart.operators.newest import newest
from hearthmart.operators.sizing import is_large

# ``change_reason`` values for care versions that are inferred rather than taken from a change event.
OPENING_BALANCE_REASON = "Admission (opening balance, backfilled from earliest recorded change's previous_level)"
NO_RECORDED_CHANGE_REASON = "Admission (no recorded change events in window)"

SNAPSHOT_ORDER = ("file_month", *cleaning.recency_columns(RESIDENT_SNAPSHOTS))
_EVENT_ORDER = ("change_date", "ingested_at", "source_file", "new_level")


def _with_file_month(rows: DataFrame, id_column: str) -> DataFrame:
    month_expr = pushdown_barrier(f"{file_month('source_file')} AS file_month")
    return rows.filter(f"{id_column} IS NOT NULL").selectExpr("*", month_expr)


def _filter_valid_care_changes(care_changes: DataFrame) -> DataFrame:
    return care_changes.filter("resident_id IS NOT NULL AND change_date IS NOT NULL")


def _get_latest_per_id(
    rows: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per id according to ``order_by``, whose first column must be a date."""
    if is_large(rows):
        # Prefilter to each id's max date: computing it needs no sort, and only those rows can be the latest.
        max_dates = rows.groupBy(id_column).agg(
            *exprs(f"max({order_by[0]}) AS {order_by[0]}")
        )
        rows = KeyBloomFilter.of(max_dates).passing(rows)
    return newest(rows, [id_column], order_by).drop("copies")


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each resident's parsed row from the latest file month, even if an older month was ingested later."""
    latest_df = _get_latest_per_id(
        _with_file_month(snapshots, "resident_id"), "resident_id", SNAPSHOT_ORDER
    )
    return cleaning.parse_columns(latest_df, RESIDENT_SNAPSHOTS)


def residents(
    latest_snapshots: DataFrame, care_changes: DataFrame, period: Period
) -> DataFrame:
    """Return each resident's current state. The latest care change's level, if not null, overrides the snapshot's."""
    latest_level_expr = (
        f"max(struct({comma_separated(_EVENT_ORDER)})).new_level AS new_level"
    )
    latest_changes = (
        _filter_valid_care_changes(care_changes)
        .groupBy("resident_id")
        .agg(*exprs(latest_level_expr))
    )
    cleaned_df = cleaning.nullify_invalid_fields(
        latest_snapshots.selectExpr(*RESIDENT_SNAPSHOTS.columns),
        [cleaning.INVALID_ACUITY, cleaning.future_discharge_rule(period)],
    )
    return cleaned_df.join(latest_changes, "resident_id", "left").selectExpr(
        *(column for column in RESIDENT_SNAPSHOTS.columns if column != "care_level"),
        "coalesce(new_level, care_level) AS care_level",
    )


def stays(
    latest_snapshots: DataFrame, period: Period, keep: Sequence[str] = ("community_id",)
) -> DataFrame:
    """Return the date range of each resident's stay in their community, capped at the as-of date."""
    columns = ("resident_id", *keep, "discharge_date")
    return (
        cleaning.nullify_invalid_fields(
            latest_snapshots.selectExpr(*columns, "admit_date"),
            [cleaning.future_discharge_rule(period)],
        )
        .selectExpr(
            *columns,
            "admit_date AS first_date",
            f"coalesce(discharge_date, {period.as_of_sql}) AS last_date",
        )
        .filter("first_date <= last_date")
    )


def care_versions(latest_snapshots: DataFrame, care_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 care level history. Versions are valid from ``effective_date`` to ``end_date`` (exclusive).

    Every dated change starts a version. The admission sorts before a resident's changes and also
    becomes a version if its level is known: from the first change's previous level, or from
    the snapshot when there are no changes. Cleaned changes are unique by date and level, so the
    number of calendar days bounds the size of each resident's window partition.
    """
    admissions = latest_snapshots.selectExpr(
        "resident_id",
        "false AS is_change",
        "admit_date AS change_date",
        "care_level AS new_level",
    )
    changes = _filter_valid_care_changes(care_changes).selectExpr(
        "resident_id", "true AS is_change", *_EVENT_ORDER, "previous_level", "reason"
    )
    window_spec = f"OVER (PARTITION BY resident_id ORDER BY is_change, {comma_separated(_EVENT_ORDER)})"
    return (
        union_all([admissions, changes])
        .selectExpr(
            "*",
            f"lead(change_date) {window_spec} AS end_date",
            f"lead(previous_level) {window_spec} AS left_level",
        )
        .selectExpr(
            "*",
            "if(is_change OR end_date IS NULL, new_level, left_level) AS care_level",
        )
        .filter(
            "is_change OR (care_level IS NOT NULL AND (end_date IS NULL OR change_date < end_date))"
        )
        .selectExpr(
            "resident_id",
            f"row_number() {window_spec} AS version_no",
            "care_level",
            "change_date AS effective_date",
            "end_date",
            "end_date IS NULL AS is_current",
            f"""CASE WHEN is_change THEN reason
                     WHEN end_date IS NULL THEN {text_literal(NO_RECORDED_CHANGE_REASON)}
                     ELSE {text_literal(OPENING_BALANCE_REASON)} END AS change_reason""",
        )
    )


def care_spells(
    stay_spans: DataFrame, versions: DataFrame, label_column: str = "care_level"
) -> DataFrame:
    """Split each stay at care version boundaries, adding the version's ``label_column``.

    A resident's versions are contiguous and the last is open-ended, so only days before the
    first version are uncovered. They form an interval with a null label.
    """
    is_first = (
        "row_number() OVER (PARTITION BY resident_id ORDER BY effective_date) = 1"
    )
    timeline = versions.selectExpr(
        "resident_id",
        label_column,
        "effective_date",
        "end_date",
        f"{is_first} AS is_first",
    )
    coverage_flags = """CASE WHEN effective_date IS NULL THEN array(false)
                    WHEN is_first THEN array(false, true)
                    ELSE array(true) END"""
    return (
        stay_spans.join(timeline, "resident_id", "left")
        .selectExpr("*", f"explode({coverage_flags}) AS is_covered")
        .selectExpr(
            *(
                column
                for column in stay_spans.columns
                if column not in ("first_date", "last_date")
            ),
            f"if(is_covered, {label_column}, NULL) AS {label_column}",
            "if(is_covered, greatest(first_date, effective_date), first_date) AS first_date",
            "least(last_date, date_sub(if(is_covered, end_date, effective_date), 1)) AS last_date",
        )
        .filter("first_date <= last_date")
    )


def monthly_snapshots(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per resident and file month, with ``snapshot_date`` set to the month end."""
    dated_df = _with_file_month(snapshots, "resident_id").filter(
        "file_month IS NOT NULL"
    )
    key_columns = ["resident_id", "file_month"]
    order_by = [*SNAPSHOT_ORDER, *keep]
    if is_large(dated_df):
        unique_df, duplicate_candidates = split_duplicate_candidates(
            dated_df, key_columns
        )
        deduplicated_df = newest(duplicate_candidates, key_columns, order_by)
        monthly_df = deduplicated_df.union(
            unique_df.selectExpr("*", "1L AS copies").select(*deduplicated_df.columns)
        )
    else:
        monthly_df = newest(dated_df, key_columns, order_by)
    return monthly_df.selectExpr("*", "last_day(file_month) AS snapshot_date")


def scored_snapshots(snapshots: DataFrame) -> DataFrame:
    """Apply ``monthly_snapshots`` to the rows with a valid acuity score."""
    parsed_df = cleaning.parse_columns(snapshots, RESIDENT_SNAPSHOTS, ["acuity_score"])
    return monthly_snapshots(
        parsed_df.filter(f"acuity_score {cleaning.ACUITY_RANGE_SQL}"),
        keep=["acuity_score"],
    )


def acuity_readings(snapshots: DataFrame) -> DataFrame:
    return scored_snapshots(snapshots).selectExpr(
        "resident_id", "snapshot_date", "acuity_score"
    )


def units(unit_snapshots: DataFrame) -> DataFrame:
    """Return each unit's attributes from the latest file month in which it appears."""
    order_by = ["file_month", *cleaning.recency_columns(UNIT_SNAPSHOTS)]
    latest_df = _get_latest_per_id(
        _with_file_month(unit_snapshots, "unit_id"), "unit_id", order_by
    )
    return cleaning.parse_columns(
        latest_df, UNIT_SNAPSHOTS, ["monthly_rent"]
    ).selectExpr("unit_id", "community_id", "unit_type", "monthly_rent")


def employees(shifts: DataFrame) -> DataFrame:
    """Return each employee with the role and community of their latest shift."""
    order_by = ["shift_date", "shift_id", "role", "community_id"]
    latest_df = _get_latest_per_id(
        shifts.filter("employee_id IS NOT NULL"), "employee_id", order_by
    )
    return latest_df.selectExpr("employee_id", "role AS latest_role", "community_id")


def lease_spans(leases: DataFrame, period: Period) -> DataFrame:
    """Return each lease's date range, excluding the move-out date and capped at the as-of date."""
    spans = leases.selectExpr(
        "*",
        "move_in_date AS first_date",
        f"least(date_sub(move_out_date, 1), {period.as_of_sql}) AS last_date",
    )
    return spans.filter("first_date <= last_date")
