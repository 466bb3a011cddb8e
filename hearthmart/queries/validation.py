"""Queries for the validation suite, its individual checks, and the feed and delivery audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthmart.layers.gold import build_star, build_tables_without_keys
from hearthmart.layers.model import FeedModel
from hearthmart.layers.silver import Silver
from hearthmart.plans.warehouse import Warehouse
from hearthmart.quality import anomalies, audits, checks, file_audits, suite
from hearthmart.queries.refreshes import FIRST_LANDING
from hearthmart.sources.landed import Landed, read_input
from hearthmart.sources.storage import output_folder, make_scratch_folder, write_table


def _rebuild_and_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> suite.Report:
    warehouse = Warehouse(spark, output_dir or make_scratch_folder(spark, "warehouse"))
    warehouse.rebuild(Landed.from_parquet(spark, data_dir))
    return suite.validate(warehouse)


def validation_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and run all 49 checks, reporting a severity and an action for each failure."""
    return _rebuild_and_validate(spark, data_dir, output_dir).checks()


def validation_verdict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and validate the warehouse, and return one row indicating whether the refresh is safe to approve."""
    return _rebuild_and_validate(spark, data_dir, output_dir).verdict()


def validation_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and validate the warehouse, and return all violations for each failed check."""
    return (
        _rebuild_and_validate(spark, data_dir, output_dir).violations().drop("detail")
    )


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts to verify that each feed's raw rows are all accounted for."""
    return checks.reconcile_row_counts(
        Silver(Landed.from_parquet(spark, data_dir)).row_accounts()
    )


def check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile lease revenue, shift hours and resident-days against the fact tables."""
    model = FeedModel.from_parquet(
        spark, data_dir, without=["care_changes", "unit_snapshots"]
    )
    star = build_star(
        model, ["dim_resident", "fact_lease", "fact_labor", "fact_resident_day"]
    )
    return checks.reconcile_totals(model, star, model.period)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every surrogate key references an existing dimension row."""
    return checks.check_referential_integrity(
        build_star(FeedModel.from_parquet(spark, data_dir))
    )


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the star schema's surrogate keys, natural keys and record IDs are unique."""
    model = FeedModel.from_parquet(spark, data_dir, without=["source_files"])
    return checks.check_unique_keys(build_star(model, checks.KEYED_BY_ID))


def check_date_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the date dimension is unique by date, and the daily and snapshot facts by resident and date."""
    return checks.check_unique_date_keys(
        build_star(FeedModel.from_parquet(spark, data_dir), checks.KEYED_BY_DATE)
    )


def check_lease_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leases that start while an earlier lease for the same resident is still active."""
    model = FeedModel.from_parquet(spark, data_dir)
    return checks.find_lease_overlaps(model.leases, model.resident_ids)


def check_occupancy_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find community-months with occupancy outside the valid range."""
    return checks.find_invalid_occupancy(FeedModel.from_parquet(spark, data_dir))


def check_stay_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find residents whose discharge date precedes their admission date."""
    return checks.find_reversed_stays(
        FeedModel.from_parquet(spark, data_dir, without=["care_changes"]).residents
    )


def check_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event date columns with values after the as-of date."""
    model = FeedModel.from_parquet(spark, data_dir, without=["care_changes"])
    return checks.count_future_dates(
        build_tables_without_keys(model, checks.EVENT_DATES), model.period
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range acuity scores, severities and ratings."""
    table_names = [table for table, *_ in checks.VALUE_RANGES.values()]
    model = FeedModel.from_parquet(
        spark, data_dir, without=["care_changes", "source_files"]
    )
    return checks.find_out_of_range_values(
        build_tables_without_keys(model, table_names)
    )


def unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resident, unit and staff IDs that are missing from their system of record."""
    return audits.find_unresolved_references(FeedModel.from_parquet(spark, data_dir))


def care_level_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month ends where a resident's snapshot and care history disagree on the care level."""
    return audits.find_care_level_mismatches(FeedModel.from_parquet(spark, data_dir))


def anomaly_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the run log's anomalies table, which summarizes flagged rows by feed, reason and file."""
    anomalies_df = anomalies.of_rejects(
        Silver(Landed.from_parquet(spark, data_dir)).all_rejects()
    )
    with output_folder(spark, output_dir, "run_log") as folder:
        return write_table(anomalies_df, f"{folder}/anomalies")


def anomaly_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomaly with a message for non-technical readers."""
    anomalies_df = anomalies.of_rejects(
        Silver(Landed.from_parquet(spark, data_dir)).all_rejects()
    )
    return anomalies.with_sentences(anomalies_df).select(
        "feed", "reason", "source_file", "subject", "message"
    )


def unreadable_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unparseable values that cleaning sets to null, per feed column."""
    return audits.audit_unparseable_values(Landed.from_parquet(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events in each export that are dated outside the export's month."""
    return audits.audit_late_arrivals(Landed.from_parquet(spark, data_dir))


def export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each feed delivered a plausible data volume for every month of the period."""
    return audits.audit_export_completeness(Landed.from_parquet(spark, data_dir))


def approx_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every export to help identify the month in which a source broke."""
    return audits.profile_exports(Landed.from_parquet(spark, data_dir))


def file_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed file delivery as new, updated, unchanged or removed."""
    return file_audits.build_change_history(read_input(spark, data_dir, "export_files"))


def revised_file_alerts(
    spark: SparkSession, data_dir: str, first_landing: datetime = FIRST_LANDING
) -> DataFrame:
    """Find feeds with files whose current content differs from their content at ``first_landing``."""
    return file_audits.find_revisions_since(
        read_input(spark, data_dir, "export_files"), first_landing
    )


def revised_file_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or changed by revised exports."""
    return file_audits.diff_file_records(read_input(spark, data_dir, "export_files"))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files with added, dropped or reordered columns."""
    return file_audits.detect_header_drift(read_input(spark, data_dir, "export_files"))
