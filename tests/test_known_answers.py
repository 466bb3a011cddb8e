"""Tests on small synthetic datasets with manually calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from hearthmart.queries import analyses, predictions, requests, validation
from tests.compare import assert_same_rows, rows

JUNE = date(2025, 6, 1)
JUNE_ONLY_FILES = [{"file_name": "leads_2025_06.csv"}]


def records(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [
        {"community_id": "C1", **defaults, **dict(zip(columns.split(), row))}
        for row in values
    ]


def shifts(columns: str, *values: tuple) -> list[dict]:
    return records(
        f"shift_id shift_date hours_worked {columns}",
        *values,
        role="RN",
        hourly_rate="{'RN': 10}",
    )


def residents(*values: tuple) -> list[dict]:
    return records(
        "resident_id admit_date discharge_date care_level community_id", *values
    )


def test_overtime_uses_full_precision_and_rate_of_last_hours_worked(spark, tables_of):
    under_threshold = [
        (f"a{n}", "2025-06-02", "6.666666666666", "under") for n in range(6)
    ]
    over_threshold = [
        (f"b{n}", "2025-06-02", "13.333333333333334", "over") for n in range(3)
    ]
    mixed_rates = [
        ("c1", "6/2/2025", "38", "E"),
        ("c2", "6/8/2025", "5", "E", "{'RN': 20}", "C2"),
    ]
    mixed_rates.append(("next week", "6/9/2025", "8", "E"))
    shift_records = shifts(
        "employee_id hourly_rate community_id",
        *under_threshold,
        *over_threshold,
        *mixed_rates,
    )
    expected = [
        ("over", date(2025, 6, 2), 40.0, 2e-15, 2e-14, 1),
        ("E", date(2025, 6, 2), 43.0, 3.0, 60.0, 2),
    ]
    assert_same_rows(
        analyses.weekly_overtime(spark, tables_of(shifts=shift_records)).collect(),
        expected,
    )


def test_correction_after_month_close_restates_both_months(spark, tables_of):
    before_close = datetime(2025, 2, 5, 23, 59)
    after_close = datetime(2025, 2, 6)
    shift_records = shifts(
        "ingested_at",
        ("moved", "2025-01-10", "8", before_close),
        ("moved", "2025-02-10", "6", datetime(2025, 4, 1)),
        ("late", "2025-01-11", "5", after_close),
    )
    expected = [
        ("C1", date(2025, 1, 1), 1, 1, 80.0, 50.0),
        ("C1", date(2025, 2, 1), 0, 1, 0.0, 60.0),
    ]
    assert (
        rows(analyses.labor_cost_restatement(spark, tables_of(shifts=shift_records)))
        == expected
    )


def test_survival_curve_handles_censoring_and_delayed_entry(spark, tables_of):
    stays = residents(
        ("five days", "2025-06-01", "2025-06-06", "IL"),
        ("open for ten", "2025-06-20", None, "IL"),
        ("enters at ten, leaves at twenty", "2025-05-22", "2025-06-11", "IL"),
        ("open for 29", "2025-06-01", None, "IL"),
        ("left before", "2025-05-01", "2025-05-06", "IL"),
    )
    curve_df = analyses.stay_survival_curve(
        spark, tables_of(resident_snapshots=stays, source_files=JUNE_ONLY_FILES)
    )
    assert_same_rows(
        curve_df.collect(), [("IL", 5, 3, 1, 2 / 3), ("IL", 20, 2, 1, 1 / 3)]
    )


def test_care_mix_projection_uses_observed_transitions(spark, tables_of):
    data_dir = tables_of(
        resident_snapshots=residents(
            *((name, "2025-05-01", None, "IL") for name in "abc"),
            ("d", "2025-05-01", "2025-06-09", "IL"),
        ),
        care_changes=records(
            "resident_id change_date previous_level new_level",
            ("c", "2025-06-10", "IL", "AL"),
        ),
        source_files=[{"file_name": "leads_2025_05.csv"}, *JUNE_ONLY_FILES],
    )
    # Monthly IL transitions: 50% stay, 25% move to AL, 25% leave. (IL, AL, out) is (2, 1, 0), then (1, 1.5, 0.5).
    second_month_df = predictions.care_mix_projection(spark, data_dir).filter(
        "months_ahead = 2"
    )
    expected = {"IL": 0.5, "AL": 1.75, "MC": 0, "unknown": 0, "out": 0.75}
    assert dict(rows(second_month_df, "care_state", "expected_residents")) == expected


def test_lead_funnel_counts_stages_independently(spark, tables_of):
    leads = records(
        "lead_id status lost_reason move_in_date tour_date deposit_date",
        ("1", "Won", "Aaa", "2025-01-21", "2025-01-12"),
        ("2", "Won", None, "2025-01-08", None, "2026-01-01"),
        ("3", "Lost", "Timing", None, "2025-01-12"),
        ("4", "Lost", "Cost"),
        ("5", "Lost"),
        ("6", "won", None, "2025-03-01"),
        created_date="2025-01-11",
    )
    assert rows(analyses.lead_funnel(spark, tables_of(leads=leads))) == [
        ("C1", None, 6, 2, 1, 2, 3, 40.0, 3.5, "Cost")
    ]


def test_repeat_falls_uses_thirty_day_lookback(spark, tables_of):
    events = [
        ("1", "1/1/2025", "Fall"),
        ("2", "1/1/2025", " FALL "),
        ("3", "1/31/2025", "fall"),
    ]
    events.append(("4", "2/20/2025", "Other"))
    readings = [("r_2025_01.csv", "4"), ("r_2025_02.csv", "9")]
    data_dir = tables_of(
        incidents=records(
            "incident_id incident_date incident_type",
            *events,
            ("5", "3/3/2025", "Fall"),
            resident_id="R",
        ),
        resident_snapshots=records(
            "source_file acuity_score", *readings, resident_id="R"
        ),
    )
    assert rows(analyses.repeat_falls(spark, data_dir)) == [
        ("3", "R", "C1", date(2025, 1, 31), 2, 30, 4)
    ]


@pytest.fixture(scope="module")
def one_month(tables_of):
    return tables_of(
        source_files=JUNE_ONLY_FILES,
        resident_snapshots=residents(
            ("a", "2025-01-01"),
            ("b", "2025-06-16", None, None, "C2"),
            ("c", "2025-06-30", None, None, "C3"),
        ),
        unit_snapshots=records(
            "unit_id community_id", ("U1",), ("U2", "C2"), ("U3", "C2")
        ),
        shifts=shifts("", ("S", "2025-06-03", "9")),
        leases=records(
            "lease_id resident_id move_in_date move_out_date monthly_rate",
            ("L", "a", "6/6/2025", "6/16/2025", "3000"),
        ),
        incidents=records(
            "incident_id incident_date", ("I", "2025-06-30"), ("J", "2025-05-31")
        ),
        reviews=records(
            "review_id rating", ("V", "5"), ("W", "2"), ("X",), review_date="2025-06-02"
        ),
        leads=records("lead_id created_date community_id", ("P", "2025-06-01", "C2")),
    )


def test_region_rollup_computes_ratios_of_sums(spark, one_month):
    totals = (JUNE, 2, 45, 90, 90.0, 50.0, 2.0)
    assert rows(analyses.region_rollup(spark, one_month)) == [
        ("company", None, None, *totals),
        ("region", "North", None, *totals),
        ("state", "North", "OR", JUNE, 1, 30, 30, 90.0, 100.0, 3.0),
        ("state", "North", "WA", JUNE, 1, 15, 60, 0.0, 25.0, 0.0),
    ]


def test_scorecard_includes_every_community_with_residents(spark, one_month):
    assert rows(analyses.community_scorecard(spark, one_month)) == [
        ("C1", JUNE, 30, 1, 100.0, 1000.0, 90.0, 1, 1, 0, 3.5),
        ("C2", JUNE, 15, 2, 25.0, 0.0, 0.0, 0, 0, 1, None),
        ("C3", JUNE, 1, 0, None, 0.0, 0.0, 0, 0, 0, None),
    ]


def test_unleased_stays_include_nights_before_and_after_lease(spark, one_month):
    assert rows(
        analyses.unleased_stays(spark, one_month).filter("resident_id = 'a'")
    ) == [
        ("a", "C1", JUNE, date(2025, 6, 5), 5),
        ("a", "C1", date(2025, 6, 16), date(2025, 6, 30), 15),
    ]


def test_care_level_mismatch_does_not_require_valid_acuity_score(spark, tables_of):
    snapshots = records(
        "resident_id care_level acuity_score ingested_at",
        ("unscored", "MC", "99"),
        ("corrected", "MC", "5", datetime(2025, 7, 1)),
        ("corrected", "AL", None, datetime(2025, 7, 9)),
        admit_date="2025-01-01",
    )
    changes = records(
        "resident_id",
        ("unscored",),
        ("corrected",),
        change_date="2025-02-01",
        new_level="AL",
    )
    result_df = validation.care_level_mismatches(
        spark, tables_of(resident_snapshots=snapshots, care_changes=changes)
    )
    assert rows(result_df) == [("unscored", "C1", date(2025, 6, 30), "MC", "AL")]


def test_staff_turnover_uses_first_and_last_months_worked(spark, tables_of):
    work_days = [
        ("5/1/2025", "stays"),
        ("6/1/2025", "stays"),
        ("5/2/2025", "goes"),
        ("5/3/2025", "goes"),
    ]
    work_days.append(("5/4/2025", "E0000000000"))
    data_dir = tables_of(
        shifts=shifts(
            "employee_id", *((day, day, "8", employee) for day, employee in work_days)
        )
    )
    expected = [
        ("C1", date(2025, 5, 1), 2, 2, 1, 25.0, 50.0),
        ("C1", JUNE, 1, 0, None, 0.0, None),
    ]
    assert rows(analyses.staff_turnover(spark, data_dir)) == expected


def test_detects_readmission_under_new_resident_id(spark, tables_of):
    stays = residents(
        ("first", "2025-01-01", "2025-02-01"),
        ("again", "2025-02-11"),
        ("meanwhile", "2025-03-01"),
    )
    person = {"first_name": "Ann", "last_name": "Oak", "dob": "1940-01-02"}
    result_df = analyses.readmissions(
        spark, tables_of(resident_snapshots=[stay | person for stay in stays])
    )
    assert rows(result_df, "resident_id", "previous_discharge", "days_away") == [
        ("again", date(2025, 2, 1), 10)
    ]


def test_export_completeness_flags_missing_empty_and_low_volume_months(
    spark, tables_of
):
    file_names = {month: f"leads_2025_{month:02d}.csv" for month in (1, 2, 3, 5)}
    leads = records(
        "source_file",
        *[(file_names[1],), (file_names[2],)] * 5,
        (file_names[3],),
        lead_id="P",
    )
    data_dir = tables_of(
        leads=leads, source_files=[{"file_name": name} for name in file_names.values()]
    )
    result_df = validation.export_completeness(spark, data_dir).filter("feed = 'leads'")
    assert rows(result_df, "month(month)", "status") == [
        *enumerate(["ok", "ok", "thin", "missing", "empty"], 1)
    ]


def test_trailing_twelve_months_ending_on_leap_day_start_on_feb_28(spark, tables_of):
    move_out_dates = (
        "2023-02-27",
        "2023-02-28",
        "2024-02-29",
        "2024-03-01",
        "1678-01-01",
        "2261-12-31",
    )
    request = {
        "request_id": 1,
        "report": "moveout_reasons",
        "caller_role": "corporate_admin",
    }
    request["period_date"] = date(2024, 2, 29)
    leases = records(
        "lease_id move_out_date move_out_reason",
        *zip(move_out_dates, move_out_dates, move_out_dates),
    )
    result_df = requests.report_moveout_reasons(
        spark, tables_of(leases=leases, report_requests=[request])
    )
    assert rows(result_df) == [
        (1, "C1", "2023-02-28", 1, 50.0),
        (1, "C1", "2024-02-29", 1, 50.0),
    ]


@pytest.mark.parametrize(
    ("check", "unneeded", "count"),
    [
        (validation.check_totals, ["unit_snapshots", "care_changes"], 3),
        (validation.check_stay_dates, ["care_changes"], 1),
        (validation.check_future_dates, ["care_changes"], 1),
        (validation.check_value_ranges, ["care_changes", "source_files"], 1),
        (validation.check_key_uniqueness, ["source_files"], 15),
    ],
)
def test_check_does_not_read_unneeded_tables(spark, tables_of, check, unneeded, count):
    reviews = records("review_id review_date rating", ("V", "2026-01-01", "6"))
    data_dir = tables_of(
        resident_snapshots=residents(("R", "2025-02-01", "2025-01-01")), reviews=reviews
    )
    for table_name in unneeded:
        Path(data_dir, f"{table_name}.parquet").unlink()
    assert len(check(spark, data_dir).collect()) == count
