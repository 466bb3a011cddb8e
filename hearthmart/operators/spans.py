"""Date interval operations on spans: rows with an inclusive ``first_date`` and ``last_date``.

Counting days from a span's endpoints is hundreds of times cheaper than exploding it. Every window
here runs after an aggregation by key and date, so its size is bounded by the number of dates even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmart.functions.dates import Period, month_of, calendar_months_between
from hearthmart.functions.sql import exprs, comma_separated, inline_rows, union_all
from hearthmart.operators.sizing import spread

SPAN_DAYS_SQL = "CAST(datediff(last_date, first_date) + 1 AS BIGINT)"


def _get_attribute_columns(spans: DataFrame) -> list[str]:
    return [
        column for column in spans.columns if column not in ("first_date", "last_date")
    ]


def with_period_bounds(df: DataFrame, period: Period) -> DataFrame:
    """Convert each row to a span that covers the period."""
    spans = df.selectExpr(
        "*", f"{period.start_sql} AS first_date", f"{period.as_of_sql} AS last_date"
    )
    return spans.filter("first_date <= last_date")


def clip_to_period(spans: DataFrame, period: Period) -> DataFrame:
    """Clip spans to the period, dropping those entirely outside it."""
    return spans.filter(
        f"first_date <= {period.as_of_sql} AND last_date >= {period.start_sql}"
    ).selectExpr(
        *_get_attribute_columns(spans),
        f"greatest(first_date, {period.start_sql}) AS first_date",
        f"least(last_date, {period.as_of_sql}) AS last_date",
    )


def split_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries, adding each segment's ``month``."""
    return (
        spans.selectExpr(
            "*",
            f"{month_of('first_date')} AS _first_month",
            f"{calendar_months_between('first_date', 'last_date')} AS _months",
        )
        .selectExpr("*", "explode(sequence(0, _months)) AS _offset")
        .selectExpr("*", "add_months(_first_month, _offset) AS month")
        .selectExpr(
            *_get_attribute_columns(spans),
            "month",
            "greatest(first_date, month) AS first_date",
            "least(last_date, last_day(month)) AS last_date",
        )
    )


def explode_by_day(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``date``."""
    attribute_columns = _get_attribute_columns(spans)
    days = spans.selectExpr(
        *attribute_columns,
        "explode(sequence(unix_date(first_date), unix_date(last_date))) AS _day",
    )
    return days.selectExpr(*attribute_columns, "date_from_unix_date(_day) AS date")


def spans_to_deltas(
    spans: DataFrame, key: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Convert each span to two deltas: its amounts on ``first_date``, and their negation the day after it ends."""
    start_delta = comma_separated(["first_date", *amount_columns])
    end_delta = comma_separated(
        [
            "date_add(last_date, 1) AS first_date",
            *(f"-{column} AS {column}" for column in amount_columns),
        ]
    )
    return spans.selectExpr(*key, inline_rows(start_delta, end_delta))


def sum_overlapping_spans(
    spans: DataFrame, key: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Sum each key's spans into contiguous, non-overlapping segments from its first covered day to its last.

    An amount is null until the first span that has a value for it.
    """
    window = f"OVER (PARTITION BY {comma_separated(key)} ORDER BY first_date)"
    sum_exprs = exprs(*(f"sum({column}) AS {column}" for column in amount_columns))
    deltas = (
        spans_to_deltas(spans, key, amount_columns)
        .groupBy(*key, "first_date")
        .agg(*sum_exprs)
    )
    segments = spread(deltas, *key).selectExpr(
        *key,
        *(f"sum({column}) {window} AS {column}" for column in amount_columns),
        "first_date",
        f"date_sub(lead(first_date) {window}, 1) AS last_date",
    )
    return segments.filter("last_date IS NOT NULL")


def _with_prior_max_end(spans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the longest span per key and start date, adding ``_reach``: the latest end of any earlier-starting span."""
    preceding_window = f"PARTITION BY {comma_separated(key)} ORDER BY first_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    longest_spans = spans.groupBy(*key, "first_date").agg(
        *exprs("max(last_date) AS last_date")
    )
    return longest_spans.selectExpr(
        "*", f"max(last_date) OVER ({preceding_window}) AS _reach"
    )


def remove_overlaps(spans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return non-overlapping spans that cover the same days for each key."""
    trimmed = _with_prior_max_end(spans, key).selectExpr(
        *key, "greatest(first_date, date_add(_reach, 1)) AS first_date", "last_date"
    )
    return trimmed.filter("first_date <= last_date")


def find_gaps(
    spans: DataFrame, entities: DataFrame, key: Sequence[str], period: Period
) -> DataFrame:
    """For each row of ``entities``, return the maximal intervals in the period that no span with its key covers."""
    sentinel_dates = (
        f"date_sub({period.start_sql}, 1)",
        f"date_add({period.as_of_sql}, 1)",
    )
    sentinels = entities.selectExpr(
        *key,
        inline_rows(
            *(f"{day} AS first_date, {day} AS last_date" for day in sentinel_dates)
        ),
    )
    covered = clip_to_period(spans.selectExpr(*sentinels.columns), period).unionByName(
        sentinels
    )
    gaps = _with_prior_max_end(covered, key).selectExpr(
        *key, "date_add(_reach, 1)", "date_sub(first_date, 1)"
    )
    return entities.join(
        gaps.toDF(*sentinels.columns).filter("first_date <= last_date"), list(key)
    )


def diff_spans(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the intervals where two sets of spans differ. Within each set, a key's spans must not overlap.

    The ``before`` and ``after`` columns hold each side's attributes, or null where that side has no span.
    """
    value_struct = f"struct({comma_separated(column for column in _get_attribute_columns(after) if column not in key)})"

    def to_boundary_events(spans: DataFrame, side: str) -> DataFrame:
        start_event = f"first_date AS date, struct({value_struct} AS value) AS {side}"
        end_event = f"date_add(last_date, 1) AS date, struct(if(false, {value_struct}, NULL) AS value) AS {side}"
        return spans.selectExpr(*key, inline_rows(start_event, end_event))

    window = f"OVER (PARTITION BY {comma_separated(key)} ORDER BY date)"
    return (
        union_all(
            [to_boundary_events(before, "before"), to_boundary_events(after, "after")]
        )
        .groupBy(*key, "date")
        .agg(*exprs("max(before) AS before", "max(after) AS after"))
        .selectExpr(
            *key,
            f"(last(before, true) {window}).value AS before",
            f"(last(after, true) {window}).value AS after",
            "date AS first_date",
            f"date_sub(lead(date) {window}, 1) AS last_date",
        )
        .filter("before IS DISTINCT FROM after")
    )
