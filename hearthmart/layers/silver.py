"""The silver layer: nine cleaned tables and each feed's rejects.

A feed is cleaned in one pass that writes ``<feed>/layer=silver`` and ``<feed>/layer=rejects``
together, so both partitions always come from the same run.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from hearthmart.feeds import FEEDS, RESIDENT_SNAPSHOTS, UNIT_SNAPSHOTS, Feed
from hearthmart.functions.sql import exprs, union_all
from hearthmart.layers import cleaning
from hearthmart.operators.sizing import read_with_bounded_splits, with_bounded_task_size
from hearthmart.session import once, map_concurrently
from hearthmart.sources.landed import Landed
from hearthmart.sources.storage import without_write_sort, write_table

HISTORY = "resident_history"
HISTORY_TABLE = "silver_resident_history"
ALL_PARTS = (*(feed.name for feed in FEEDS), HISTORY)

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Per-row expressions, summed over a feed's silver and rejects layers to get its reconciliation counts.
_METRIC_EXPRS = {
    "rows_out": "bigint(layer = 'silver')",
    "rows_superseded": "if(layer = 'silver' OR is_dropped, copies - 1, 0)",
    "rows_quarantined": "bigint(is_dropped)",
    "rows_flagged": "bigint(layer = 'rejects')",
}


class Silver:
    """The cleaned ``landed`` tables. ``parts`` are loaded with ``load_part``; the rest are computed on demand."""

    def __init__(
        self,
        landed: Landed,
        parts: Collection[str] = (),
        load_part: Callable[[str], DataFrame] | None = None,
    ):
        self.landed = landed
        self._parts = parts
        self._stored = load_part and once(load_part)

    @classmethod
    def open(cls, landed: Landed, folder: str, schemas: Mapping[str, dict]) -> Silver:
        """Open the layer that ``write`` saved to ``folder``, using the given ``schemas``."""

        def read_part(part: str) -> DataFrame:
            return _read(
                landed.spark, StructType.fromJson(schemas[part]), f"{folder}/{part}"
            )

        return cls(landed, schemas.keys(), read_part)

    def write(self, folder: str, parts: Collection[str] = ALL_PARTS) -> Silver:
        """Write the given parts (feed names or ``HISTORY``) and return a layer that reads them back."""
        writer = SilverWriter(self.landed, folder, parts)
        writer.finish()
        return writer

    def is_stored(self, feed: Feed) -> bool:
        return feed.name in self._parts

    def kept(self, feed: Feed) -> DataFrame:
        """Return the feed's cleaned rows with their ingestion metadata."""
        if self.is_stored(feed):
            return self._stored(feed.name).filter("layer = 'silver'")
        retained_df = cleaning.deduplicate_and_validate(self.landed, feed).filter(
            "NOT is_dropped"
        )
        return cleaning.nullify_invalid_fields(
            retained_df, cleaning.get_validation_rules(feed, self.landed)
        )

    def table(self, feed: Feed) -> DataFrame:
        """Return the feed's cleaned table: its typed columns and each row's source file."""
        return self.kept(feed).selectExpr(*feed.columns, "source_file")

    def rejects(self, feed: Feed) -> DataFrame:
        """Return the feed's flagged rows with all parsed and raw columns and a ``reject_reason``."""
        if self.is_stored(feed):
            return self._stored(feed.name).filter("layer = 'rejects'").drop("layer")
        return cleaning.deduplicate_and_validate(self.landed, feed).filter(
            "reject_reason IS NOT NULL"
        )

    def snapshots(self) -> DataFrame:
        """Return the raw resident history rows, so callers can filter them before parsing."""
        if HISTORY in self._parts:
            return self._stored(HISTORY).selectExpr(
                *cleaning.recency_columns(RESIDENT_SNAPSHOTS)
            )
        return cleaning.filter_known_community_snapshots(
            self.landed.rows(RESIDENT_SNAPSHOTS), self.landed.communities
        )

    def history(self) -> DataFrame:
        """Return all monthly resident snapshots, cleaned but not deduplicated."""
        history_df = (
            self._stored(HISTORY) if HISTORY in self._parts else self._history()
        )
        return history_df.selectExpr(*RESIDENT_SNAPSHOTS.columns, "source_file")

    def all_rejects(self) -> DataFrame:
        """Return the record id, source and reject reason of each flagged row across feeds."""
        return _union_rejects({feed: self.rejects(feed) for feed in FEEDS})

    def write_rejects(self, folder: str) -> DataFrame:
        """Write only the rejects, one table per feed, and return them in the ``all_rejects`` schema."""

        def write_feed(feed: Feed) -> DataFrame:
            return write_table(self.rejects(feed), f"{folder}/{feed.name}")

        return _union_rejects(map_concurrently(self.landed.spark, write_feed, FEEDS))

    def row_accounts(self) -> DataFrame:
        """Return the input, output, superseded, quarantined and flagged row counts for each feed.

        Each count is computed independently, so reconciling them is a meaningful check.
        """
        metric_dfs = [
            self.landed.spark.sql(
                f"SELECT explode(array{tuple(_FEEDS_BY_NAME)}) AS feed"
            ),
            self._raw_rows(),
        ]
        for feed in FEEDS:
            layers_df = (
                self._stored(feed.name)
                if self.is_stored(feed)
                else self._both_layers(feed)
            )
            metric_columns = (
                f"{expr} AS {metric}" for metric, expr in _METRIC_EXPRS.items()
            )
            metric_dfs.append(
                layers_df.selectExpr(f"'{feed.name}' AS feed", *metric_columns)
            )
        agg_exprs = exprs(
            *(
                f"coalesce(sum({metric}), 0) AS {metric}"
                for metric in ("rows_in", *_METRIC_EXPRS)
            )
        )
        return union_all(metric_dfs).groupBy("feed").agg(*agg_exprs)

    def _raw_rows(self) -> DataFrame:
        get_table = self.landed.table
        return union_all(
            get_table(name).selectExpr(f"'{name}' AS feed", "1L AS rows_in")
            for name in _FEEDS_BY_NAME
        )

    def _history(self) -> DataFrame:
        parsed_df = cleaning.parse_columns(self.snapshots(), RESIDENT_SNAPSHOTS)
        return cleaning.nullify_invalid_fields(
            parsed_df, cleaning.get_validation_rules(RESIDENT_SNAPSHOTS, self.landed)
        )

    def _both_layers(self, feed: Feed) -> DataFrame:
        """Emit each validated row once per target ``layer``; a row kept with an invalid field nulled goes to both."""
        layers_expr = """CASE WHEN reject_reason IS NULL THEN array('silver')
                         WHEN is_dropped THEN array('rejects')
                         ELSE array('silver', 'rejects') END"""
        df = cleaning.deduplicate_and_validate(self.landed, feed).selectExpr(
            "*", f"explode({layers_expr}) AS layer"
        )
        df = cleaning.nullify_invalid_fields(
            df,
            cleaning.get_validation_rules(feed, self.landed),
            where="layer = 'silver'",
        )
        if feed is UNIT_SNAPSHOTS:
            # Keep the raw columns: the unit dimension still has to select each unit's latest cleaned row.
            return df
        raw_columns = {f"raw_{column}" for column in feed.typed_columns}
        return df.selectExpr(
            *(
                f"if(layer = 'rejects', {c}, NULL) AS {c}" if c in raw_columns else c
                for c in df.columns
            )
        )


class SilverWriter(Silver):
    """A layer that writes each part to ``folder`` on first access, so a reader blocks only on the part it needs."""

    def __init__(self, landed: Landed, folder: str, parts: Collection[str] = ALL_PARTS):
        super().__init__(landed, parts, self._write)
        self._folder = folder
        self._observed = {part: Observation() for part in parts}

    def finish(self) -> dict[str, dict]:
        """Write the remaining parts and return the schema of every part."""
        return map_concurrently(
            self.landed.spark,
            lambda part: self._stored(part).schema.jsonValue(),
            self._parts,
        )

    def counts(self) -> dict[str, dict[str, int]]:
        """Return each part's ``row_accounts`` metrics, observed during the write. Input rows are counted separately."""
        input_counts = dict(self._raw_rows().groupBy("feed").count().collect())
        self.finish()
        counts = {part: observation.get for part, observation in self._observed.items()}
        return counts | {
            name: {"rows_in": input_counts.get(name, 0), **counts[name]}
            for name in counts
            if name != HISTORY
        }

    def _write(self, part: str) -> DataFrame:
        if part == HISTORY:
            df, metric_exprs, partition_by = (
                Silver(self.landed)._history(),
                {"rows_out": "1L"},
                [],
            )
        else:
            layers_df = with_bounded_task_size(self._both_layers(_FEEDS_BY_NAME[part]))
            df, metric_exprs, partition_by = (
                without_write_sort(layers_df),
                _METRIC_EXPRS,
                ["layer"],
            )
        agg_exprs = exprs(
            *(
                f"coalesce(sum({expr}), 0) AS {metric}"
                for metric, expr in metric_exprs.items()
            )
        )
        df.observe(self._observed[part], *agg_exprs).write.partitionBy(
            *partition_by
        ).parquet(f"{self._folder}/{part}")
        return _read(self.landed.spark, df.schema, f"{self._folder}/{part}")


def _read(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    return read_with_bounded_splits(
        spark, lambda session: session.read.schema(schema).parquet(path)
    )


def _union_rejects(rejects_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.id_column} AS record_id",
            "source_file",
            "community_id",
            "reject_reason",
        )
        for feed, df in rejects_by_feed.items()
        if "community_id" in feed.kinds
    )
