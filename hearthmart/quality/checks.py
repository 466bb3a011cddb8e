"""Data quality checks for the star schema. Each returns either one result row per check or the violating rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.analytics import measures
from hearthmart.functions.arithmetic import to_decimal, exact_sum
from hearthmart.functions.dates import Period, days_in_month
from hearthmart.functions.sql import exprs, inline_rows, union_all
from hearthmart.layers.cleaning import ACUITY_RANGE_SQL
from hearthmart.layers.model import FeedModel, Model
from hearthmart.layers.star import Star, Tables
from hearthmart.layers.star_schema import DIMENSIONS, TABLES
from hearthmart.operators.joins import skew_join
from hearthmart.operators.ordering import with_preceding_aggregate
from hearthmart.operators.sizing import with_bounded_task_size
from hearthmart.sources.storage import create_small_df

# Sentinel end date for open-ended leases.
OPEN_END = "DATE'2200-01-01'"

EVENT_DATES = {
    "fact_incident": "incident_date",
    "fact_review": "review_date",
    "fact_lease": "move_in_date",
    "fact_labor": "shift_date",
    "fact_lead": "created_date",
    "dim_resident": "discharge_date",
}

# Check name -> (table, ID column, value column, SQL predicate that a valid ``value`` satisfies).
VALUE_RANGES = {
    "acuity_scores_within_range": (
        "dim_resident",
        "resident_id",
        "acuity_score",
        f"value IS NULL OR value {ACUITY_RANGE_SQL}",
    ),
    "incident_severity_within_1_5": (
        "fact_incident",
        "incident_id",
        "severity",
        "value BETWEEN 1 AND 5",
    ),
    "review_rating_within_1_5": (
        "fact_review",
        "review_id",
        "rating",
        "value BETWEEN 1 AND 5",
    ),
}

# Tables whose last primary key column is a date.
KEYED_BY_DATE = ("dim_date", "fact_resident_day", "fact_acuity_snapshot")
KEYED_BY_ID = tuple(name for name in TABLES if name not in KEYED_BY_DATE)


def _format_key_check_name(
    key_type: str, table: str, key_columns: Sequence[str]
) -> str:
    return f"{key_type}_key_uniqueness[{table}.{'+'.join(key_columns)}]"


def format_reference_check_name(table: str, column: str) -> str:
    return f"referential_integrity[{table}.{column}]"


def _status_sql(pass_condition: str) -> str:
    return f"if({pass_condition}, 'pass', 'fail') AS status"


def _build_placeholder_rows(star: Star, check_names: Sequence[str]) -> DataFrame:
    """Build one placeholder row per check so that checks on empty tables are reported. Counts are unaffected."""
    return create_small_df(
        star.spark, [{"check_name": name} for name in check_names], "check_name string"
    )


def reconcile_row_counts(row_counts: DataFrame) -> DataFrame:
    """Check that each feed's raw row count equals the sum of its output, superseded and quarantined rows."""
    return row_counts.selectExpr(
        "concat('row_count_reconciliation[', feed, ']') AS check_name",
        "* EXCEPT (feed)",
        _status_sql("rows_in = rows_out + rows_superseded + rows_quarantined"),
    )


def reconcile_totals(silver_model: FeedModel, star: Star, period: Period) -> DataFrame:
    """Check that total lease revenue, shift hours and resident-days in the fact tables match their sources."""
    stay_days_sql = f"greatest(datediff(coalesce(discharge_date, {period.as_of_sql}), admit_date) + 1, 0)"
    total_hours_sql = exact_sum("hours_worked")
    total_specs = [
        ("total_lease_revenue", "expected", silver_model.leases, "sum(monthly_rate)"),
        ("total_lease_revenue", "actual", star["fact_lease"], "sum(monthly_rate)"),
        ("total_shift_hours", "expected", silver_model.shifts, total_hours_sql),
        ("total_shift_hours", "actual", star["fact_labor"], total_hours_sql),
        (
            "total_resident_days",
            "expected",
            star["dim_resident"],
            f"sum({stay_days_sql})",
        ),
        ("total_resident_days", "actual", star["fact_resident_day"], "count(*)"),
    ]
    totals = union_all(
        df.selectExpr(
            f"'aggregate_reconciliation[{metric}]' AS check_name",
            f"{to_decimal(f'coalesce({total_sql}, 0)')} AS {side}",
        )
        for metric, side, df, total_sql in total_specs
    )
    comparison = totals.groupBy("check_name").agg(
        *exprs("max(expected) AS expected", "max(actual) AS actual")
    )
    return comparison.selectExpr(
        "check_name",
        "double(expected) AS expected",
        "double(actual) AS actual",
        _status_sql("expected = actual"),
    )


def check_referential_integrity(star: Star) -> DataFrame:
    """Check that each foreign key column contains only nulls or surrogate keys of the referenced dimension."""
    check_names, foreign_key_dfs = [], []
    for name, table in TABLES.items():
        check_by_column = {
            column: format_reference_check_name(name, column)
            for column in table.references
        }
        if check_by_column:
            references = (
                f"'{check_by_column[column]}' AS check_name, '{dimension}' AS dimension, {column} AS key"
                for column, dimension in table.references.items()
            )
            check_names += check_by_column.values()
            foreign_key_dfs.append(
                star[name]
                .groupBy(*check_by_column)
                .count()
                .selectExpr(inline_rows(*references), "count")
            )
    dimension_keys = union_all(
        star[name].selectExpr(
            f"'{name}' AS dimension",
            f"{DIMENSIONS[name].primary_key[0]} AS key",
            "true AS is_known",
        )
        for name in DIMENSIONS
        if any(name in table.references.values() for table in TABLES.values())
    )
    agg_exprs = exprs(
        "coalesce(sum(count), 0) AS rows_checked",
        "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS null_rows",
        "coalesce(sum(count) FILTER (WHERE key IS NOT NULL AND is_known IS NULL), 0) AS orphan_rows",
    )
    joined = skew_join(
        union_all(foreign_key_dfs),
        dimension_keys.distinct(),
        ["dimension", "key"],
        "left",
    )
    check_counts = (
        union_all([joined, _build_placeholder_rows(star, check_names)])
        .groupBy("check_name")
        .agg(*agg_exprs)
    )
    return with_bounded_task_size(
        check_counts.selectExpr("*", _status_sql("orphan_rows = 0"))
    )


def get_unique_key_specs() -> dict[str, tuple[str, Sequence[str]]]:
    """Map the name of each check in ``check_unique_keys`` to its table and key columns."""
    return {
        _format_key_check_name(key_type, name, key_columns): (name, key_columns)
        for name in KEYED_BY_ID
        for key_type, key_columns in (
            ("primary", TABLES[name].primary_key),
            ("natural", TABLES[name].natural_key),
        )
        if key_columns
    }


def check_unique_keys(star: Star) -> DataFrame:
    """Count duplicates of each primary and natural key in the tables keyed by ID. Nulls are treated as equal."""
    key_specs = get_unique_key_specs()
    # Group by check index rather than check name, since the name is longer than the key values.
    key_values = union_all(
        star[name].selectExpr(
            f"{check_index} AS number",
            *(f"string({column}) AS part_{i}" for i, column in enumerate(key_columns)),
        )
        for check_index, (name, key_columns) in enumerate(key_specs.values())
    )
    key_counts = (
        key_values.groupBy(*key_values.columns)
        .count()
        .withColumn("check_name", F.lit(list(key_specs))[F.col("number")])
    )
    agg_exprs = exprs(
        "coalesce(sum(count), 0) AS rows_checked",
        "coalesce(sum(count - 1), 0) AS duplicate_count",
    )
    padded_counts = with_bounded_task_size(
        union_all([key_counts, _build_placeholder_rows(star, list(key_specs))])
    )
    return (
        padded_counts.groupBy("check_name")
        .agg(*agg_exprs)
        .selectExpr("*", _status_sql("duplicate_count = 0"))
    )


def check_unique_date_keys(star: Star) -> DataFrame:
    """Count duplicate primary keys in the tables keyed by date. Dates are packed into 64-bit bitmaps before the shuffle."""

    def check_table(name: str) -> DataFrame:
        *entity_columns, date_column = key_columns = TABLES[name].primary_key
        buckets = star[name].groupBy(
            *entity_columns, *exprs(f"shiftright(unix_date({date_column}), 6)")
        )
        bitmaps = buckets.agg(
            *exprs(
                "count(*) AS count",
                f"bit_or(shiftleft(1L, unix_date({date_column}) & 63)) AS days",
            )
        )
        return bitmaps.selectExpr(
            f"'{_format_key_check_name('primary', name, key_columns)}' AS check_name",
            "coalesce(sum(count), 0) AS rows_checked",
            "coalesce(sum(count - coalesce(bit_count(days), 1)), 0) AS duplicate_count",
        )

    return union_all(map(check_table, KEYED_BY_DATE)).selectExpr(
        "*", _status_sql("duplicate_count = 0")
    )


def find_lease_overlaps(leases: DataFrame, residents: DataFrame) -> DataFrame:
    """Return leases of known residents that start before the latest end date of the resident's earlier leases."""
    lease_intervals = leases.filter("move_in_date IS NOT NULL").selectExpr(
        "lease_id",
        "resident_id",
        "move_in_date",
        f"coalesce(move_out_date, {OPEN_END}) AS end_date",
    )
    matched_leases = skew_join(
        lease_intervals, residents.select("resident_id"), ["resident_id"], "left_semi"
    )
    with_prior_end = with_preceding_aggregate(
        matched_leases,
        ["resident_id"],
        ["move_in_date", "lease_id"],
        "max",
        "end_date",
        "prior_end",
    )
    return with_prior_end.filter("move_in_date < prior_end").drop("end_date")


def find_invalid_occupancy(model: Model) -> DataFrame:
    """Return community-months whose reported occupancy is outside 0 to 100 percent."""
    return (
        measures.monthly_resident_days(model.stays, model.period)
        .join(measures.unit_counts(model.units), "community_id")
        .selectExpr(
            "*",
            "resident_days AS occupied_resident_days",
            f"{days_in_month('month')} AS days_in_month",
        )
        .selectExpr("community_id", "month", *measures.OCCUPANCY_COLUMNS)
        .filter("occupancy_rate_pct NOT BETWEEN 0 AND 100")
    )


def find_reversed_stays(residents: DataFrame) -> DataFrame:
    """Return residents whose discharge date precedes their admission date."""
    return residents.filter("discharge_date < admit_date").select(
        "resident_id", "admit_date", "discharge_date"
    )


def find_future_events(tables: Tables | Star, period: Period) -> DataFrame:
    """Return records dated after the as-of date."""
    return union_all(
        tables[name]
        .filter(f"{column} > {period.as_of_sql}")
        .selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            f"{(TABLES[name].natural_key or TABLES[name].primary_key)[0]} AS record_id",
            f"{column} AS event_date",
        )
        for name, column in EVENT_DATES.items()
    )


def count_future_dates(tables: Tables | Star, period: Period) -> DataFrame:
    """Count the values after the as-of date in each event date column, omitting columns that have none."""
    agg_exprs = exprs("count(*) AS future_rows", f"{period.as_of_sql} AS as_of_date")
    return (
        find_future_events(tables, period)
        .groupBy("table_name", "column_name")
        .agg(*agg_exprs)
    )


def find_out_of_range_values(tables: Tables | Star) -> DataFrame:
    """Return records with an out-of-range score. A null severity or rating is a violation; a null acuity is allowed."""
    return union_all(
        tables[name]
        .selectExpr(
            f"'{check_name}' AS check_name",
            f"{id_column} AS record_id",
            f"{column} AS value",
        )
        .filter(f"({valid_condition}) IS NOT TRUE")
        for check_name, (
            name,
            id_column,
            column,
            valid_condition,
        ) in VALUE_RANGES.items()
    )
