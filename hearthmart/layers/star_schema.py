"""The star schema definition: columns, types, and primary, natural and foreign keys of its 13 tables."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and keys. ``references`` maps each foreign key column to its dimension.

    If ``month_of`` names a date column, the table is partitioned by the ``month`` of that date and clustered
    by community within each partition, so queries that filter on month or community skip unrelated data.
    """

    ddl: str
    primary_key: tuple[str, ...]
    natural_key: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)
    month_of: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        return ["month"] if self.month_of else []

    @property
    def stored_ddl(self) -> str:
        return f"{self.ddl}, month date" if self.month_of else self.ddl

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))


_COMMUNITY_FK = {"community_key": "dim_community"}
_RESIDENT_FK = {"resident_key": "dim_resident"}

DIMENSIONS = {
    "dim_community": TableSpec(
        "community_key bigint, community_id string, state string, region string",
        primary_key=("community_key",),
        natural_key=("community_id",),
    ),
    "dim_resident": TableSpec(
        "resident_key bigint, resident_id string, community_key bigint, first_name string, last_name string, "
        "dob date, gender string, admit_date date, discharge_date date, care_level string, acuity_score bigint",
        primary_key=("resident_key",),
        natural_key=("resident_id",),
        references=_COMMUNITY_FK,
    ),
    "dim_resident_care_level": TableSpec(
        "resident_care_level_key bigint, resident_id string, care_level string, effective_date date, "
        "end_date date, is_current boolean, change_reason string",
        primary_key=("resident_care_level_key",),
        natural_key=("resident_id", "effective_date"),
    ),
    "dim_unit": TableSpec(
        "unit_key bigint, unit_id string, community_key bigint, unit_type string, monthly_rent bigint",
        primary_key=("unit_key",),
        natural_key=("unit_id",),
        references=_COMMUNITY_FK,
    ),
    "dim_employee": TableSpec(
        "employee_key bigint, employee_id string, latest_role string, latest_community_key bigint",
        primary_key=("employee_key",),
        natural_key=("employee_id",),
        references={"latest_community_key": "dim_community"},
    ),
    "dim_date": TableSpec(
        "date date, year int, month int, day int, month_name string, quarter int, day_of_week string",
        primary_key=("date",),
    ),
}

FACTS = {
    "fact_resident_day": TableSpec(
        "resident_key bigint, community_key bigint, date date, resident_care_level_key bigint",
        primary_key=("resident_key", "date"),
        references=_RESIDENT_FK
        | _COMMUNITY_FK
        | {"resident_care_level_key": "dim_resident_care_level"},
        month_of="date",
    ),
    "fact_acuity_snapshot": TableSpec(
        "resident_key bigint, snapshot_date date, acuity_score bigint",
        primary_key=("resident_key", "snapshot_date"),
        references=_RESIDENT_FK,
    ),
    "fact_lease": TableSpec(
        "lease_id string, resident_key bigint, unit_key bigint, community_key bigint, move_in_date date, "
        "move_out_date date, move_out_reason string, monthly_rate bigint",
        primary_key=("lease_id",),
        references=_RESIDENT_FK | {"unit_key": "dim_unit"} | _COMMUNITY_FK,
    ),
    "fact_labor": TableSpec(
        "shift_id string, community_key bigint, employee_key bigint, role string, shift_date date, "
        "hours_worked double, hourly_rate double, labor_cost double",
        primary_key=("shift_id",),
        references=_COMMUNITY_FK | {"employee_key": "dim_employee"},
        month_of="shift_date",
    ),
    "fact_incident": TableSpec(
        "incident_id string, resident_key bigint, community_key bigint, incident_date date, "
        "incident_type string, severity bigint, reported_by string",
        primary_key=("incident_id",),
        references=_RESIDENT_FK | _COMMUNITY_FK,
    ),
    "fact_review": TableSpec(
        "review_id string, community_key bigint, review_date date, rating bigint, has_response boolean, "
        "responded_at date",
        primary_key=("review_id",),
        references=_COMMUNITY_FK,
    ),
    "fact_lead": TableSpec(
        "lead_id string, community_key bigint, lead_source string, created_date date, tour_date date, "
        "deposit_date date, move_in_date date, status string, lost_reason string",
        primary_key=("lead_id",),
        references=_COMMUNITY_FK,
    ),
}

TABLES = DIMENSIONS | FACTS
