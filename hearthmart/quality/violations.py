"""Record-level violations of failed checks, identified by IDs that users can act on."""

from __future__ import annotations

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame

from hearthmart.functions.sql import exprs, comma_separated, lookup, union_all
from hearthmart.layers.star import Star
from hearthmart.layers.star_schema import TABLES
from hearthmart.quality import checks

OVERLAPS = "no_overlapping_leases_per_resident"
OCCUPANCY = "no_negative_or_over_100_occupancy"
STAY_DATES = "no_discharge_before_admit"
FUTURE_DATES = "no_future_dated_events"

# Checks that fail if and only if they have at least one violation.
RULES = (OVERLAPS, OCCUPANCY, STAY_DATES, FUTURE_DATES, *checks.VALUE_RANGES)


def _format_violations(
    df: DataFrame,
    check_sql: str,
    table_sql: str,
    record_id_sql: str,
    date_sql: str = "NULL",
) -> DataFrame:
    """Project ``df`` to the violations schema using four SQL expressions. ``detail`` holds all input columns as JSON."""
    return df.selectExpr(
        f"{check_sql} AS check_name",
        f"{table_sql} AS table_name",
        f"string({record_id_sql}) AS record_id",
        f"date({date_sql}) AS violation_date",
        "to_json(struct(*)) AS detail",
    )


def _find_rule_violations(star: Star) -> Iterator[DataFrame]:
    overlapping_leases = checks.find_lease_overlaps(
        star.with_ids("fact_lease", "dim_resident"), star["dim_resident"]
    )
    overlaps_by_resident = overlapping_leases.groupBy("resident_id").agg(
        *exprs(
            "count(*) AS overlapping_leases",
            "min(struct(move_in_date, lease_id, prior_end)) AS earliest",
        )
    )
    yield _format_violations(
        overlaps_by_resident, f"'{OVERLAPS}'", "'dim_resident'", "resident_id"
    )
    yield _format_violations(
        checks.find_invalid_occupancy(star),
        f"'{OCCUPANCY}'",
        "'dim_community'",
        "community_id",
        "month",
    )
    yield _format_violations(
        checks.find_reversed_stays(star["dim_resident"]),
        f"'{STAY_DATES}'",
        "'dim_resident'",
        "resident_id",
    )
    future_events = checks.find_future_events(star, star.period)
    yield _format_violations(
        future_events, f"'{FUTURE_DATES}'", "table_name", "record_id", "event_date"
    )
    table_sql = lookup(
        "check_name",
        {check_name: table for check_name, (table, *_) in checks.VALUE_RANGES.items()},
        "",
    )
    yield _format_violations(
        checks.find_out_of_range_values(star), "check_name", table_sql, "record_id"
    )


def _find_key_violations(
    star: Star, failed_checks: Collection[str]
) -> Iterator[DataFrame]:
    for check_name, (name, key_columns) in checks.get_unique_key_specs().items():
        if check_name in failed_checks:
            yield _format_violations(
                star[name].groupBy(*key_columns).count().filter("count > 1"),
                f"'{check_name}'",
                f"'{name}'",
                *key_columns,
            )
    for name, table in TABLES.items():
        for column, dimension in table.references.items():
            if (
                check_name := checks.format_reference_check_name(name, column)
            ) in failed_checks:
                dimension_keys = star[dimension].selectExpr(
                    f"{comma_separated(TABLES[dimension].primary_key)} AS {column}"
                )
                orphans = (
                    star[name]
                    .filter(f"{column} IS NOT NULL")
                    .join(dimension_keys, column, "left_anti")
                )
                yield _format_violations(
                    orphans,
                    f"'{check_name}'",
                    f"'{name}'",
                    *(table.natural_key or table.primary_key),
                )


def find_violations(star: Star, failed_checks: Collection[str]) -> DataFrame:
    """Return all violations of ``RULES`` and of the key checks listed in ``failed_checks``.

    Row count and aggregate reconciliation failures have no record-level violations.
    """
    return union_all(
        [*_find_rule_violations(star), *_find_key_violations(star, failed_checks)]
    )
