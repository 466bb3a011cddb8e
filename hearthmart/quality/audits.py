"""Audits of the landed feeds for data quality issues that cleaning would otherwise hide."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.feeds import FEEDS, RESIDENT_SNAPSHOTS, Feed
from hearthmart.functions.arithmetic import distinct_sketch
from hearthmart.functions.dates import calendar_months_between
from hearthmart.functions.parsing import file_month, read_date
from hearthmart.functions.sql import exprs, comma_separated, inline_rows, union_all
from hearthmart.layers import cleaning, entities
from hearthmart.layers.model import FeedModel
from hearthmart.operators import spans
from hearthmart.operators.asof import carry_forward
from hearthmart.operators.sizing import with_bounded_task_size
from hearthmart.sources.csv_files import feed_name_sql
from hearthmart.sources.landed import Landed


def audit_unparseable_values(landed: Landed) -> DataFrame:
    """Count the null, unparseable and parseable raw values in each typed column of each feed."""

    def audit_feed(feed: Feed) -> DataFrame:
        counts_sql = comma_separated(
            f"struct('{column}' AS name, count({column}) AS filled, count({feed.read(column)}) AS readable)"
            for column in feed.typed_columns
        )
        return (
            landed.rows(feed)
            .selectExpr("count(*) AS total", f"array({counts_sql}) AS counts")
            .selectExpr(f"'{feed.name}' AS feed", "total", "inline(counts)")
        )

    return union_all(map(audit_feed, FEEDS)).selectExpr(
        "feed",
        "name AS column_name",
        "total - filled AS null_rows",
        "filled - readable AS unreadable_rows",
        "readable AS readable_rows",
    )


def audit_late_arrivals(landed: Landed) -> DataFrame:
    """Count the on-time, late, early and undated rows in each event feed export, relative to the file's month."""
    events = union_all(
        landed.table(feed.name).selectExpr(
            f"'{feed.name}' AS feed", "source_file", f"{feed.event_date} AS event_date"
        )
        for feed in FEEDS
        if feed.event_date
    )
    arrival_conditions = {
        "on_time": "lag = 0",
        "late": "lag > 0",
        "early": "lag < 0",
        "undated": "lag IS NULL",
    }
    agg_exprs = exprs(
        *(
            f"sum(if({condition}, count, 0)) AS {category}_rows"
            for category, condition in arrival_conditions.items()
        ),
        "greatest(max(lag), 0) AS max_months_late",
    )
    # Dates have low cardinality within an export, so pre-aggregate before parsing them.
    return (
        events.groupBy("feed", "source_file", "event_date")
        .count()
        .selectExpr(
            "*",
            f"{read_date('event_date')} AS day",
            f"{file_month('source_file')} AS file_month",
        )
        .selectExpr("*", f"{calendar_months_between('day', 'file_month')} AS lag")
        .groupBy("feed", "source_file")
        .agg(*agg_exprs)
    )


def audit_export_completeness(landed: Landed) -> DataFrame:
    """Return the listed file count, landed row count and completeness status per feed and month of the period.

    A file for a new month in any feed advances the as-of date for all feeds, so a lagging feed understates
    that month in every metric. ``status`` is ``missing`` with no files or rows, ``empty`` with files but no
    rows, ``thin`` below half the feed's median monthly row count, and ``ok`` otherwise.
    """
    feed_names_sql = comma_separated(f"'{feed.name}'" for feed in FEEDS)
    all_feeds = landed.spark.sql(f"SELECT explode(array({feed_names_sql})) AS feed")
    file_listing = landed.table("source_files").selectExpr(
        f"{feed_name_sql('file_name')} AS feed", "file_name", "1 AS files"
    )
    row_sources = union_all(
        landed.table(feed.name).selectExpr(
            f"'{feed.name}' AS feed", "source_file AS file_name"
        )
        for feed in FEEDS
    )
    row_counts = row_sources.groupBy("feed", "file_name").agg(
        *exprs("count(*) AS landed_rows")
    )
    files = union_all([file_listing, row_counts]).selectExpr(
        "*", f"{file_month('file_name')} AS month"
    )
    status_sql = """CASE WHEN row_count = 0 THEN if(file_count = 0, 'missing', 'empty')
                     WHEN 2 * row_count < median(nullif(row_count, 0)) OVER (PARTITION BY feed) THEN 'thin'
                     ELSE 'ok' END AS status"""
    return (
        union_all(
            [
                files,
                spans.split_by_month(
                    spans.with_period_bounds(all_feeds, landed.period)
                ),
            ]
        )
        .filter(f"feed IS NOT NULL AND {landed.period.contains('month')}")
        .groupBy("feed", "month")
        .agg(
            *exprs(
                "count(files) AS file_count",
                "coalesce(sum(landed_rows), 0) AS row_count",
            )
        )
        .selectExpr("*", status_sql)
    )


def find_care_level_mismatches(model: FeedModel) -> DataFrame:
    """Return month-end snapshots, taken during a stay, whose care level differs from the care history.

    Reports use the history, so each row indicates a care change that was recorded late or not at all.
    """
    snapshots = entities.monthly_snapshots(model.silver.snapshots())
    snapshot_levels = cleaning.parse_columns(
        snapshots, RESIDENT_SNAPSHOTS, ["care_level"]
    ).selectExpr("resident_id", "snapshot_date", "care_level AS snapshot_level")
    return (
        carry_forward(
            snapshot_levels,
            model.care_spells,
            "resident_id",
            on="snapshot_date",
            since="first_date",
        )
        .filter("snapshot_date <= last_date AND snapshot_level <> care_level")
        .selectExpr(
            "resident_id",
            "community_id",
            "snapshot_date",
            "snapshot_level",
            "care_level AS history_level",
        )
    )


def profile_exports(landed: Landed) -> DataFrame:
    """Return the row count, null count, maximum length and approximate distinct count per export and column."""

    def profile_feed(feed: Feed) -> DataFrame:
        column_stats_sql = comma_separated(
            f"""struct('{column}' AS column_name, count(*) AS row_count, count_if({column} IS NULL) AS null_rows,
                       max(length({column})) AS max_length,
                       hll_sketch_estimate({distinct_sketch(column)}) AS distinct_values)"""
            for column in feed.columns
        )
        file_stats = (
            landed.rows(feed)
            .groupBy("source_file")
            .agg(*exprs(f"array({column_stats_sql}) AS columns"))
        )
        return file_stats.selectExpr(
            f"'{feed.name}' AS feed", "source_file", "inline(columns)"
        )

    return union_all(map(profile_feed, FEEDS))


def find_unresolved_references(model: FeedModel) -> DataFrame:
    """Return foreign key values that are missing from their system of record, with a row count for each."""

    def unpivot_foreign_keys(
        df: DataFrame, table: str, **entity_by_column: str
    ) -> DataFrame:
        references = (
            f"'{table}.{column}' AS reference, '{entity}' AS owner, {column} AS id"
            for column, entity in entity_by_column.items()
        )
        return df.selectExpr(inline_rows(*references))

    foreign_key_dfs = [
        unpivot_foreign_keys(
            model.leases, "silver_leases", resident_id="resident", unit_id="unit"
        ),
        unpivot_foreign_keys(
            model.incidents,
            "silver_incidents",
            resident_id="resident",
            reported_by="employee",
        ),
        unpivot_foreign_keys(
            model.care_changes, "silver_care_changes", resident_id="resident"
        ),
    ]
    ids_by_entity = {
        "resident": model.resident_ids,
        "unit": model.unit_ids,
        "employee": model.employee_ids,
    }
    known_ids = union_all(
        ids.selectExpr(f"'{entity}' AS owner", f"{entity}_id AS id")
        for entity, ids in ids_by_entity.items()
    )
    return with_bounded_task_size(
        union_all(foreign_key_dfs)
        .filter("id IS NOT NULL")
        .groupBy("reference", "owner", "id")
        .count()
        .join(known_ids, ["owner", "id"], "left_anti")
        .selectExpr("reference", "id AS missing_id", "count AS row_count")
    )
