"""Compute totals over many date ranges at once.

A range is a row with a key and an inclusive ``start_date`` and ``end_date``, where null means
unbounded. Facts are spans that accrue their amounts daily. A range's total is the difference of
two running totals, so ranges are never joined to individual facts, and row size doesn't grow with
the distance between dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmart.functions.dates import month_of
from hearthmart.functions.sql import pushdown_barrier, exprs, comma_separated, union_all
from hearthmart.operators.joins import skew_join
from hearthmart.operators.sizing import broadcast_if_small, spread
from hearthmart.operators.spans import (
    explode_by_day,
    split_by_month,
    sum_overlapping_spans,
    spans_to_deltas,
)
from hearthmart.sources.storage import materialize


def compute_range_totals(
    ranges: DataFrame,
    spans: DataFrame,
    key: Sequence[str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Add to each range the totals of the integer ``count_columns`` that its key's spans accrue within it.

    Ranges that end before they start are dropped. Range boundaries are sorted together with the span deltas.
    A delta on day s accrues d - s times before day d, so two running sums give the total before each boundary.
    """
    bounded = _with_range_bounds(ranges)
    boundaries = bounded.selectExpr(
        *key, "explode(array(_start, _stop)) AS first_date", "true AS _is_asked"
    )
    agg_exprs = exprs(
        "max(_is_asked) AS _is_asked",
        *(f"coalesce(sum({column}), 0) AS {column}" for column in count_columns),
    )
    daily_deltas = (
        union_all([spans_to_deltas(spans, key, count_columns), boundaries])
        .groupBy(*key, "first_date")
        .agg(*agg_exprs)
    )
    window = f"OVER (PARTITION BY {comma_separated(key)} ORDER BY first_date)"
    day = "unix_date(first_date)"
    total_fields = comma_separated(
        f"{day} * sum({column}) {window} - sum({day} * {column}) {window} AS {column}"
        for column in count_columns
    )
    running_totals = spread(daily_deltas, *key).selectExpr(
        *key, "first_date", f"struct({total_fields}) AS _before", "_is_asked"
    )
    boundary_totals = broadcast_if_small(
        materialize(running_totals.filter("_is_asked").drop("_is_asked"))
    )
    for boundary in ("_start", "_stop"):
        bounded = bounded.join(
            boundary_totals.toDF(*key, boundary, f"_before{boundary}"), [*key, boundary]
        )
    return bounded.selectExpr(
        *ranges.columns,
        *(f"_before_stop.{c} - _before_start.{c} AS {c}" for c in count_columns),
    )


def compute_monthly_range_totals(
    ranges: DataFrame,
    spans: DataFrame,
    key: Sequence[str],
    amount_columns: Sequence[str],
) -> DataFrame:
    """Total the amounts that the key's spans accrue in each ``month`` of each range.

    Months with no value for the first amount column are omitted.
    """
    data_types = {
        column: spans.schema[column].dataType.simpleString()
        for column in amount_columns
    }

    def build_total_expr(boundary: str, column: str) -> str:
        return f"CAST(coalesce(_before{boundary}.{column}, 0) AS {data_types[column]})"

    boundary_exprs = (
        f"get(_through, least(datediff({boundary}, _first), size(_through)) - 1) AS _before{boundary}"
        for boundary in ("_start", "_stop")
    )
    difference_exprs = (
        f"{build_total_expr('_stop', column)} - {build_total_expr('_start', column)} AS {column}"
        for column in amount_columns
    )
    bounded = _with_range_bounds(ranges).selectExpr(
        "*", f"{month_of('_start')} AS _first_month"
    )
    return (
        skew_join(
            bounded, _compute_month_to_date_totals(spans, key, amount_columns), key
        )
        .filter("month >= _first_month AND month < _stop")
        .selectExpr(*ranges.columns, "month", *boundary_exprs)
        .selectExpr(*ranges.columns, "month", pushdown_barrier(*difference_exprs))
    )


def _with_range_bounds(ranges: DataFrame) -> DataFrame:
    """Add an inclusive ``_start`` and an exclusive ``_stop`` date, dropping reversed ranges."""
    start = "coalesce(start_date, DATE'1600-01-01')"
    stop = "date_add(coalesce(end_date, DATE'9999-12-31'), 1)"
    return ranges.selectExpr("*", f"{start} AS _start", f"{stop} AS _stop").filter(
        "_start < _stop"
    )


def _compute_month_to_date_totals(
    spans: DataFrame, key: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Return the daily running totals for each key and ``month`` as an array, ``_through``.

    The array starts at ``_first``, the first covered day, and has at most 31 entries.
    """
    month_partition = f"PARTITION BY {comma_separated(key)}, month"
    segments = sum_overlapping_spans(
        split_by_month(spans), [*key, "month"], amount_columns
    )
    populated_months = segments.selectExpr(
        "*", f"count({amount_columns[0]}) OVER ({month_partition}) > 0 AS _is_wanted"
    ).filter("_is_wanted")
    total_fields = comma_separated(
        f"sum({column}) OVER ({month_partition} ORDER BY date) AS {column}"
        for column in amount_columns
    )
    return (
        explode_by_day(populated_months)
        .selectExpr("*", f"struct(date, {total_fields}) AS _totals")
        .groupBy(*key, "month")
        .agg(
            *exprs(
                "min(date) AS _first", "sort_array(collect_list(_totals)) AS _through"
            )
        )
    )
