"""Date arithmetic and the reporting period covered by the exports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from hearthmart.functions.parsing import file_month
from hearthmart.functions.sql import date_literal


def month_of(date_expr: str) -> str:
    return f"trunc({date_expr}, 'MONTH')"


def week_start(date_expr: str) -> str:
    return f"trunc({date_expr}, 'WEEK')"


def days_in_month(date_expr: str) -> str:
    return f"CAST(day(last_day({date_expr})) AS BIGINT)"


def calendar_months_between(start_expr: str, end_expr: str) -> str:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return f"(12 * (year({end_expr}) - year({start_expr})) + month({end_expr}) - month({start_expr}))"


@dataclass(frozen=True)
class Period:
    """The date range covered by the exports. The end date, ``as_of``, is used as the current date throughout.

    Both bounds are ``None`` when no export file name contains a month; comparisons with them then match no rows.
    """

    start: date | None
    as_of: date | None

    @classmethod
    def of_files(cls, listing: DataFrame) -> Period:
        """Build the period from the first day of the earliest ``file_name`` month to the last day of the latest."""
        months = listing.selectExpr(f"{file_month('file_name')} AS month")
        return cls(*months.selectExpr("min(month)", "last_day(max(month))").first())

    @property
    def start_sql(self) -> str:
        return date_literal(self.start)

    @property
    def as_of_sql(self) -> str:
        return date_literal(self.as_of)

    def contains(self, date_expr: str) -> str:
        return f"{date_expr} BETWEEN {self.start_sql} AND {self.as_of_sql}"
