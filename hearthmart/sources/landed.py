"""The inputs of a build: landed feed rows, the master list of communities and the reporting period."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from hearthmart.feeds import FEEDS, Feed
from hearthmart.functions.dates import Period
from hearthmart.functions.sql import exprs
from hearthmart.operators.sizing import (
    read_with_bounded_splits,
    is_large,
    estimate_table_bytes,
)
from hearthmart.session import once
from hearthmart.sources.storage import create_empty_df

INPUT_SCHEMAS = {
    **{feed.name: feed.raw_schema for feed in FEEDS},
    "communities": "community_id string, state string, region string",
    "source_files": "file_name string, modified_at timestamp_ntz",
    "export_files": "delivery_id bigint, file_name string, delivered_at timestamp_ntz, content binary",
    "report_requests": (
        "request_id bigint, report string, caller_role string, caller_region string, "
        "caller_community_id string, community_id string, region string, "
        "start_date date, end_date date, period_date date"
    ),
}

_WORTH_SPREADING_BYTES = 1 << 20
_MIN_BYTES_PER_CORE = 2 << 20
_ROWS_PER_RUN = 1024


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_communities(spark: SparkSession, path: str) -> DataFrame:
    """Read the master list from a ``.csv`` file with a header, or from Parquet. Ids must be unique and non-null."""
    raw_df = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    communities = raw_df.select("community_id", "state", "region")
    violation = (
        communities.groupBy("community_id")
        .count()
        .filter("count > 1 OR community_id IS NULL")
        .first()
    )
    if violation:
        raise ValueError(
            f"{path} has {violation['count']} row(s) with community_id {violation.community_id!r}"
        )
    return communities


def _repartition_across_cores(table: DataFrame) -> DataFrame:
    """Repartition a table whose compressed files are too small to split but hold too much data for one core."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    if (
        is_large(table)
        or not _WORTH_SPREADING_BYTES
        < estimate_table_bytes(table)
        < cores * _MIN_BYTES_PER_CORE
    ):
        return table
    return table.repartition(
        cores,
        *exprs("hash(_metadata.file_name)", f"_metadata.row_index DIV {_ROWS_PER_RUN}"),
    )


class Landed:
    """The input tables by name: each feed's raw rows, ``communities``, and the ``source_files`` listing."""

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        is_plain_parquet: bool = False,
    ):
        self.spark = spark
        self.table = once(load_table)
        self._period_of = once(
            lambda table_name: Period.of_files(self.table(table_name))
        )
        self._is_plain_parquet = is_plain_parquet

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, without: Collection[str] = ()
    ) -> Landed:
        """Load the tables in ``data_dir`` lazily, on first access.

        ``without`` lists tables that can't affect the job's result. They are treated as empty and need not exist.
        """

        def load_table(name: str) -> DataFrame:
            if name in without:
                return create_empty_df(spark, INPUT_SCHEMAS[name])
            return read_with_bounded_splits(
                spark, lambda session: read_input(session, data_dir, name)
            )

        return cls(spark, load_table, is_plain_parquet=True)

    @classmethod
    def from_frames(cls, communities: DataFrame, **tables: DataFrame) -> Landed:
        return cls(
            communities.sparkSession, {"communities": communities, **tables}.__getitem__
        )

    def rows(self, feed: Feed) -> DataFrame:
        """Return the feed's table, partitioned for processing that costs much more per row than the scan."""
        table = self.table(feed.name)
        return _repartition_across_cores(table) if self._is_plain_parquet else table

    @property
    def communities(self) -> DataFrame:
        return self.table("communities")

    @property
    def period(self) -> Period:
        return self._period_of("source_files")
