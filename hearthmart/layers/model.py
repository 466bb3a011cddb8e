"""The logical data model for analytics: tables joined on source-system ids rather than surrogate keys.

Views and reports are written once against ``Model``. ``FeedModel`` implements it directly on the
feeds, without building a star schema first; ``star.Star`` implements it on an existing star schema.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthmart import feeds
from hearthmart.functions.dates import Period
from hearthmart.functions.sql import is_in, text_literal
from hearthmart.layers import entities
from hearthmart.layers.silver import Silver
from hearthmart.operators.sizing import is_large
from hearthmart.session import once
from hearthmart.sources.landed import Landed
from hearthmart.sources.storage import materialize


class Model:
    """The tables that the standard views and the reports read."""

    spark: SparkSession
    period: Period
    communities: DataFrame
    residents: DataFrame
    resident_profiles: DataFrame
    stays: DataFrame
    care_versions: DataFrame
    acuity_readings: DataFrame
    units: DataFrame
    leases: DataFrame
    shifts: DataFrame
    incidents: DataFrame
    reviews: DataFrame

    @cached_property
    def care_spells(self) -> DataFrame:
        """Stays split into intervals with a constant care level."""
        return entities.care_spells(self.stays, self.care_versions)

    def is_of_communities(self, community_ids: Sequence[str]) -> str:
        """Return a SQL predicate that matches these communities on the tables' stored community column."""
        return is_in("community_id", map(text_literal, community_ids))


def _current_snapshots(silver: Silver) -> DataFrame:
    """Return the current snapshots. Several tables reuse them, so they are materialized if the history is large."""
    snapshots_df = silver.snapshots()
    current_df = entities.current_snapshots(snapshots_df)
    return materialize(current_df) if is_large(snapshots_df) else current_df


class FeedModel(Model):
    """A model backed by the silver layer. Each table's query plan is built lazily on first access."""

    def __init__(self, silver: Silver):
        self.spark = silver.landed.spark
        self.silver = silver
        self._current_of = once(_current_snapshots)

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, without: Collection[str] = ()
    ) -> FeedModel:
        return cls(Silver(Landed.from_parquet(spark, data_dir, without)))

    @property
    def period(self) -> Period:
        return self.silver.landed.period

    @property
    def communities(self) -> DataFrame:
        return self.silver.landed.communities

    @cached_property
    def current_snapshots(self) -> DataFrame:
        return self._current_of(self.silver)

    @cached_property
    def resident_ids(self) -> DataFrame:
        return self.silver.snapshots().select("resident_id").dropna().distinct()

    @cached_property
    def care_changes(self) -> DataFrame:
        return self.silver.kept(feeds.CARE_CHANGES)

    @cached_property
    def residents(self) -> DataFrame:
        return entities.residents(
            self.current_snapshots, self.care_changes, self.period
        )

    @cached_property
    def resident_profiles(self) -> DataFrame:
        """Each resident's identity and community. Requires neither care history nor an as-of date."""
        return self.current_snapshots.selectExpr(
            "resident_id", "community_id", "first_name", "last_name", "dob"
        )

    @cached_property
    def stays(self) -> DataFrame:
        return entities.stays(self.current_snapshots, self.period)

    @cached_property
    def care_versions(self) -> DataFrame:
        return entities.care_versions(self.current_snapshots, self.care_changes)

    @cached_property
    def acuity_readings(self) -> DataFrame:
        return entities.acuity_readings(self.silver.snapshots())

    @cached_property
    def unit_snapshots(self) -> DataFrame:
        return self.silver.kept(feeds.UNIT_SNAPSHOTS)

    @cached_property
    def unit_ids(self) -> DataFrame:
        return self.unit_snapshots.select("unit_id").dropna().distinct()

    @cached_property
    def units(self) -> DataFrame:
        return entities.units(self.unit_snapshots)

    @cached_property
    def leases(self) -> DataFrame:
        return self.silver.table(feeds.LEASES)

    @cached_property
    def shifts(self) -> DataFrame:
        return self.silver.table(feeds.SHIFTS).selectExpr(
            "*", "hours_worked * hourly_rate AS labor_cost"
        )

    @cached_property
    def employee_ids(self) -> DataFrame:
        return self.shifts.select("employee_id").dropna().distinct()

    @cached_property
    def employees(self) -> DataFrame:
        return entities.employees(self.shifts)

    @cached_property
    def incidents(self) -> DataFrame:
        return self.silver.table(feeds.INCIDENTS)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.silver.table(feeds.REVIEWS).selectExpr(
            "*", "response_text IS NOT NULL AS has_response"
        )

    @cached_property
    def leads(self) -> DataFrame:
        return self.silver.table(feeds.LEADS)
