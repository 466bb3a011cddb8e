"""Validation suite for a completed refresh: runs 49 checks and writes a JSON report, a violations table and a verdict."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hearthmart.functions.sql import lookup
from hearthmart.layers.model import FeedModel
from hearthmart.plans.warehouse import Build, Warehouse
from hearthmart.quality import anomalies, checks, violations
from hearthmart.session import run_concurrently
from hearthmart.sources import storage

REPORT_FILE_NAME = "report.json"

# Per-check severity and action overrides. Any other failure is high severity and indicates a pipeline bug.
_SEVERITIES = dict.fromkeys(
    ("incident_severity_within_1_5", "review_rating_within_1_5"), "medium"
)
_ACTIONS = dict.fromkeys(
    (violations.OVERLAPS, violations.FUTURE_DATES), "raise_to_client"
)
_USUAL_SEVERITY = "high"
_USUAL_ACTION = "fix_in_pipeline"

_ACCOUNTS_SCHEMA = "feed string, rows_in bigint, rows_out bigint, rows_superseded bigint, rows_quarantined bigint, rows_flagged bigint"


@dataclass(frozen=True)
class CheckResult:
    check_name: str
    status: str
    severity: str
    action: str
    detail: dict

    @classmethod
    def judged(cls, name: str, passed: bool, detail: dict) -> CheckResult:
        if passed:
            return cls(name, "pass", "n/a", "n/a", detail)
        return cls(
            name,
            "fail",
            _SEVERITIES.get(name, _USUAL_SEVERITY),
            _ACTIONS.get(name, _USUAL_ACTION),
            detail,
        )


@dataclass(frozen=True)
class Report:
    """A persisted validation report: ``report.json`` plus the full violations and anomalies tables."""

    spark: SparkSession
    path: str

    def document(self) -> dict:
        return storage.read_json(self.spark, f"{self.path}/{REPORT_FILE_NAME}")

    def checks(self) -> DataFrame:
        fields = "check_name string, status string, severity string, action string"
        return self._read(f"checks array<struct<{fields}>>").selectExpr(
            "inline(checks)"
        )

    def verdict(self) -> DataFrame:
        fields = (
            "checks_run bigint, checks_passed bigint, checks_failed bigint, safe_to_approve boolean, "
            "failing_checks string, anomaly_count bigint, rows_affected bigint"
        )
        return self._read(f"verdict struct<{fields}>").select("verdict.*")

    def violations(self) -> DataFrame:
        """Return one row per violation of a failed check, with no row limit."""
        return self.spark.read.parquet(f"{self.path}/violations")

    def _read(self, schema: str) -> DataFrame:
        return self.spark.read.json(
            f"{self.path}/{REPORT_FILE_NAME}", schema, multiLine=True
        )


def validate(warehouse: Warehouse) -> Report:
    """Check the warehouse's current tables against each other and its run log, and write a report.

    Raises ``NoRunLog`` if the warehouse has no completed refresh.
    """
    spark = warehouse.spark
    build = warehouse.current()
    version = warehouse.validations.begin()

    def write_anomalies() -> None:
        anomalies.with_sentences(build.anomalies()).write.json(
            f"{version.path}/anomalies"
        )

    row_counts = [
        {"feed": feed, **counts} for feed, counts in build.run_log["silver"].items()
    ]
    *result_groups, _ = run_concurrently(
        spark,
        lambda: _collect_check_results(
            checks.reconcile_row_counts(
                storage.create_small_df(spark, row_counts, _ACCOUNTS_SCHEMA)
            )
        ),
        lambda: _collect_check_results(
            checks.reconcile_totals(
                FeedModel(build.silver), build.star, build.star.period
            )
        ),
        lambda: _collect_check_results(checks.check_referential_integrity(build.star)),
        lambda: _collect_check_results(checks.check_unique_keys(build.star)),
        write_anomalies,
    )
    results = [check for group in result_groups for check in group]
    results += _write_violations(build, results, f"{version.path}/violations")
    report = {
        "generated_at": datetime.now(UTC).isoformat(),
        "refresh_run_at": build.run_log["run_at"],
        "verdict": _build_verdict(results, build.run_log["anomalies"]),
        "checks": [asdict(check) for check in results],
        "anomalies": build.run_log["anomalies"],
    }
    storage.write_json(spark, f"{version.path}/{REPORT_FILE_NAME}", report)
    return Report(spark, warehouse.validations.commit(version, build=build.path).path)


def _collect_check_results(results_df: DataFrame) -> list[CheckResult]:
    """Collect one ``CheckResult`` per row. Columns other than ``check_name`` and ``status`` go into ``detail``."""
    rows = [row.asDict() for row in sorted(results_df.collect())]
    return [
        CheckResult.judged(row.pop("check_name"), row.pop("status") == "pass", row)
        for row in rows
    ]


def _write_violations(
    build: Build, prior_results: list[CheckResult], path: str
) -> list[CheckResult]:
    """Write all violations and return a result for each rule check, which passes if it has no violations."""
    violations_df = violations.find_violations(
        build.star,
        {check.check_name for check in prior_results if check.status == "fail"},
    )
    violations_df = violations_df.selectExpr(
        "* EXCEPT (detail)",
        f"{lookup('check_name', _SEVERITIES, _USUAL_SEVERITY)} AS severity",
        f"{lookup('check_name', _ACTIONS, _USUAL_ACTION)} AS action",
        "detail",
    )
    counts = dict(
        storage.write_table(violations_df, path).groupBy("check_name").count().collect()
    )
    return [
        CheckResult.judged(
            name, name not in counts, {"violations": counts.get(name, 0)}
        )
        for name in violations.RULES
    ]


def _build_verdict(results: list[CheckResult], anomaly_summary: list[dict]) -> dict:
    """Summarize the results. Only failed checks block approval, since cleaning has already handled the anomalies."""
    failed_checks = sorted(
        check.check_name for check in results if check.status == "fail"
    )
    return {
        "checks_run": len(results),
        "checks_passed": len(results) - len(failed_checks),
        "checks_failed": len(failed_checks),
        "safe_to_approve": not failed_checks,
        "failing_checks": ",".join(failed_checks),
        "anomaly_count": sum(anomaly["entries"] for anomaly in anomaly_summary),
        "rows_affected": sum(anomaly["rows_affected"] for anomaly in anomaly_summary),
    }
