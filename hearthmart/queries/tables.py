"""Queries that each build, write and return one silver, dimension or fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthmart import feeds
from hearthmart.layers.gold import write_star
from hearthmart.layers.model import FeedModel
from hearthmart.layers.silver import HISTORY, Silver
from hearthmart.layers.star import Star
from hearthmart.sources.landed import Landed
from hearthmart.sources.storage import output_folder


def _build_silver_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: feeds.Feed
) -> DataFrame:
    silver = Silver(Landed.from_parquet(spark, data_dir))
    with output_folder(spark, output_dir, feed.cleaned_name) as folder:
        return silver.write(folder, [feed.name]).table(feed)


def _build_star_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table_name: str
) -> DataFrame:
    with output_folder(spark, output_dir, table_name) as folder:
        write_star(FeedModel.from_parquet(spark, data_dir), folder, [table_name])
        return Star.open(spark, folder)[table_name]


def silver_residents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each resident's distinct states, nulling invalid scores and future discharge dates without dropping rows."""
    return _build_silver_table(spark, data_dir, output_dir, feeds.RESIDENT_SNAPSHOTS)


def silver_resident_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all monthly resident snapshots, cleaned but not deduplicated."""
    with output_folder(spark, output_dir, HISTORY) as folder:
        return (
            Silver(Landed.from_parquet(spark, data_dir))
            .write(folder, [HISTORY])
            .history()
        )


def silver_care_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write care-level changes, deduplicated across spelling variants and repeated exports."""
    return _build_silver_table(spark, data_dir, output_dir, feeds.CARE_CHANGES)


def silver_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each incident, excluding unknown communities."""
    return _build_silver_table(spark, data_dir, output_dir, feeds.INCIDENTS)


def silver_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest row per unit and snapshot date, excluding unknown communities."""
    return _build_silver_table(spark, data_dir, output_dir, feeds.UNIT_SNAPSHOTS)


def silver_leases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each lease, excluding unknown communities."""
    return _build_silver_table(spark, data_dir, output_dir, feeds.LEASES)


def silver_shifts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each shift with its role's pay rate, if both community and rate are known."""
    return _build_silver_table(spark, data_dir, output_dir, feeds.SHIFTS)


def silver_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each review, excluding unknown communities."""
    return _build_silver_table(spark, data_dir, output_dir, feeds.REVIEWS)


def silver_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write leads that have a unique lead ID and a known community."""
    return _build_silver_table(spark, data_dir, output_dir, feeds.LEADS)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feed's full rejected rows and list them with their rejection reason and source file."""
    with output_folder(spark, output_dir, "rejects") as folder:
        return Silver(Landed.from_parquet(spark, data_dir)).write_rejects(folder)


def dim_community(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the community dimension from the master list."""
    return _build_star_table(spark, data_dir, output_dir, "dim_community")


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension for the months covered by the source file names."""
    return _build_star_table(spark, data_dir, output_dir, "dim_date")


def dim_resident(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the resident dimension with each resident's current attributes."""
    return _build_star_table(spark, data_dir, output_dir, "dim_resident")


def dim_resident_care_level(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each resident's care level."""
    return _build_star_table(spark, data_dir, output_dir, "dim_resident_care_level")


def dim_unit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unit dimension from each unit's latest snapshot."""
    return _build_star_table(spark, data_dir, output_dir, "dim_unit")


def dim_employee(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the employee dimension with the role and community from each employee's latest shift."""
    return _build_star_table(spark, data_dir, output_dir, "dim_employee")


def fact_resident_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per resident and day of stay, with the care-level version effective on that day."""
    return _build_star_table(spark, data_dir, output_dir, "fact_resident_day")


def fact_acuity_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one valid acuity reading per resident and month."""
    return _build_star_table(spark, data_dir, output_dir, "fact_acuity_snapshot")


def fact_lease(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per lease, with foreign keys to resident, unit and community."""
    return _build_star_table(spark, data_dir, output_dir, "fact_lease")


def fact_labor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per shift, with its labor cost."""
    return _build_star_table(spark, data_dir, output_dir, "fact_labor")


def fact_incident(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per incident. The reporter stays a source ID because care and payroll use different staff IDs."""
    return _build_star_table(spark, data_dir, output_dir, "fact_incident")


def fact_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per review, with a flag for whether it has a response."""
    return _build_star_table(spark, data_dir, output_dir, "fact_review")


def fact_lead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per sales lead, with the date of each funnel stage."""
    return _build_star_table(spark, data_dir, output_dir, "fact_lead")
