"""Restrict model tables to the scope of a set of requests, using predicate pushdown."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row

from hearthmart.functions.dates import month_of
from hearthmart.functions.sql import date_literal, exprs, union_all
from hearthmart.layers.model import Model
from hearthmart.session import run_concurrently

# Largest master list for which communities are filtered by literal IDs. Larger lists use a semi join.
MAX_LISTED_COMMUNITIES = 2_000

# A null date means unbounded, so a null in any request makes that end of the combined range unbounded.
_SCOPE_AGGREGATES = (
    "count(request_id) AS requests",
    "if(count(start_date) = count(request_id), min(start_date), NULL) AS start_date",
    "if(count(end_date) = count(request_id), max(end_date), NULL) AS end_date",
)


class ScopedFacts:
    """Model tables filtered to the communities in ``scopes`` and the date range covering all requests."""

    def __init__(self, model: Model, scopes: DataFrame):
        self.model = model
        self._scopes = scopes

    @property
    def stays(self) -> DataFrame:
        return self._of_communities(lambda: self.model.stays)

    @property
    def units(self) -> DataFrame:
        return self._of_communities(lambda: self.model.units)

    @property
    def leases(self) -> DataFrame:
        return self._of_communities(lambda: self.model.leases)

    @property
    def shifts(self) -> DataFrame:
        return self._in_range(
            self._of_communities(lambda: self.model.shifts), "shift_date"
        )

    @property
    def reviews(self) -> DataFrame:
        return self._in_range(
            self._of_communities(lambda: self.model.reviews), "review_date"
        )

    @property
    def incidents(self) -> DataFrame:
        """Incidents from all communities, since each is attributed to where the resident lived, not where it was filed."""
        return self._in_range(self.model.incidents, "incident_date")

    @property
    def last_moveout(self) -> Column:
        """The latest company-wide move-out date, as a scalar subquery."""
        return self.model.leases.selectExpr("max(move_out_date)").scalar()

    @cached_property
    def _demand(self) -> list[Row]:
        """Request count and date bounds per community, or an empty list above ``MAX_LISTED_COMMUNITIES``."""
        summary_df = (
            union_all([self._scopes, self.model.communities])
            .groupBy("community_id")
            .agg(*exprs(*_SCOPE_AGGREGATES))
        )
        summaries = summary_df.coalesce(1).take(MAX_LISTED_COMMUNITIES + 1)
        return summaries if len(summaries) <= MAX_LISTED_COMMUNITIES else []

    @cached_property
    def _dates(self) -> tuple[date, date]:
        requested = [
            row
            for row in self._demand
            or self._scopes.selectExpr(*_SCOPE_AGGREGATES).collect()
            if row.requests
        ]
        start = min((row.start_date or date.min for row in requested), default=date.min)
        return start, max(
            (row.end_date or date.max for row in requested), default=date.max
        )

    def _of_communities(self, load_table: Callable[[], DataFrame]) -> DataFrame:
        df, summaries = run_concurrently(
            self.model.spark, load_table, lambda: self._demand
        )
        if not summaries:
            return df.join(
                self._scopes.select("community_id").distinct(),
                "community_id",
                "left_semi",
            )
        requested_ids = [row.community_id for row in summaries if row.requests]
        return (
            df
            if len(requested_ids) == len(summaries)
            else df.filter(self.model.is_of_communities(requested_ids))
        )

    def _in_range(self, df: DataFrame, date_col: str) -> DataFrame:
        """Filter to the combined date range. Null dates are kept if both ends are open, e.g. when a request has no dates.

        Tables partitioned by ``month`` are also filtered on that column to enable partition pruning.
        """
        if self._dates == (date.min, date.max):
            return df
        start, end = map(date_literal, self._dates)
        df = df.filter(f"{date_col} BETWEEN {start} AND {end}")
        return (
            df.filter(f"month BETWEEN {month_of(start)} AND {end}")
            if "month" in df.columns
            else df
        )
