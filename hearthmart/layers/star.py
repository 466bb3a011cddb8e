"""Read access to a built star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthmart.functions.dates import Period
from hearthmart.functions.sql import is_in
from hearthmart.layers import entities
from hearthmart.layers.model import Model
from hearthmart.layers.star_schema import DIMENSIONS, TABLES
from hearthmart.operators.sizing import broadcast_if_small, read_with_bounded_splits
from hearthmart.session import once

Tables = Mapping[str, DataFrame]


def get_key_mapping(name: str, dimension_df: DataFrame) -> DataFrame:
    """Return a lookup table of a dimension's surrogate and natural keys, broadcast if small."""
    return broadcast_if_small(
        dimension_df.selectExpr(
            *DIMENSIONS[name].primary_key, *DIMENSIONS[name].natural_key
        )
    )


def read_star_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = TABLES[name].stored_ddl
    return read_with_bounded_splits(
        spark, lambda session: session.read.schema(schema).parquet(f"{folder}/{name}")
    )


class Star(Model):
    """Star schema tables, accessible by name or as a ``Model`` with surrogate keys resolved to natural keys.

    ``load_table``, cached as ``stored``, returns a table in its storage schema, including any partition column.
    """

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.stored = once(load_table)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Star:
        """Open the star schema in ``folder``. Each table's files are listed lazily on first access."""
        return cls(spark, lambda name: read_star_table(spark, folder, name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.stored(name).selectExpr(*TABLES[name].types)

    def with_ids(self, name: str, *dimensions: str) -> DataFrame:
        """Return the stored table ``name`` with the natural keys of the given dimensions joined in."""
        df = self.stored(name)
        for dimension in dimensions:
            df = df.join(
                get_key_mapping(dimension, self[dimension]),
                DIMENSIONS[dimension].primary_key[0],
                "left",
            )
        return df

    def is_of_communities(self, community_ids: Sequence[str]) -> str:
        community_rows = (
            self["dim_community"]
            .filter(super().is_of_communities(community_ids))
            .collect()
        )
        return is_in(
            "community_key", (f"{row.community_key}L" for row in community_rows)
        )

    @cached_property
    def period(self) -> Period:
        return Period(*self["dim_date"].selectExpr("min(date)", "max(date)").first())

    @cached_property
    def communities(self) -> DataFrame:
        return self["dim_community"].drop("community_key")

    @cached_property
    def residents(self) -> DataFrame:
        return self.with_ids("dim_resident", "dim_community")

    @property
    def resident_profiles(self) -> DataFrame:
        return self.residents

    @cached_property
    def stays(self) -> DataFrame:
        return entities.stays(
            self.residents, self.period, keep=["community_id", "community_key"]
        )

    @cached_property
    def care_versions(self) -> DataFrame:
        return self["dim_resident_care_level"]

    @cached_property
    def acuity_readings(self) -> DataFrame:
        return self.with_ids("fact_acuity_snapshot", "dim_resident").drop(
            "resident_key"
        )

    @cached_property
    def units(self) -> DataFrame:
        return self.with_ids("dim_unit", "dim_community")

    @cached_property
    def leases(self) -> DataFrame:
        return self.with_ids("fact_lease", "dim_community")

    @cached_property
    def shifts(self) -> DataFrame:
        return self.with_ids("fact_labor", "dim_community")

    @cached_property
    def incidents(self) -> DataFrame:
        return self.with_ids("fact_incident", "dim_resident")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.with_ids("fact_review", "dim_community")
