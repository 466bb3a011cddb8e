"""Schemas, column parsers and business keys for the eight monthly export feeds."""

from __future__ import annotations

from dataclasses import dataclass

from hearthmart.functions import parsing

LINEAGE_COLUMNS = ("source_file", "ingested_at")

_PARSERS = {
    "date": parsing.read_date,
    "number": parsing.read_number,
    "whole": parsing.read_whole,
    "level": parsing.read_level,
    "rate": parsing.read_rate,
}


@dataclass(frozen=True, eq=False)
class Feed:
    """An export feed definition. ``kinds`` maps each column, in export order, to ``text`` or its parser type."""

    name: str
    cleaned_name: str
    kinds: dict[str, str]
    business_key: tuple[str, ...]
    event_date: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def typed_columns(self) -> list[str]:
        return [
            column
            for column, column_type in self.kinds.items()
            if column_type != "text"
        ]

    @property
    def raw_schema(self) -> str:
        """Schema of the landed rows: every exported column as a string, followed by the lineage columns."""
        columns_ddl = ", ".join(f"{column} string" for column in self.kinds)
        return f"{columns_ddl}, source_file string, ingested_at timestamp_ntz"

    def read(self, column: str, raw_expr: str | None = None) -> str:
        """Return SQL that parses ``raw_expr`` (by default the column itself) as the type of ``column``."""
        return _PARSERS[self.kinds[column]](raw_expr or column)


RESIDENT_SNAPSHOTS = Feed(
    name="resident_snapshots",
    cleaned_name="silver_residents",
    kinds={
        "resident_id": "text",
        "community_id": "text",
        "first_name": "text",
        "last_name": "text",
        "dob": "date",
        "gender": "text",
        "admit_date": "date",
        "discharge_date": "date",
        "care_level": "level",
        "acuity_score": "whole",
    },
    business_key=(
        "resident_id",
        "community_id",
        "admit_date",
        "discharge_date",
        "care_level",
        "acuity_score",
    ),
)

CARE_CHANGES = Feed(
    name="care_changes",
    cleaned_name="silver_care_changes",
    kinds={
        "resident_id": "text",
        "change_date": "date",
        "previous_level": "level",
        "new_level": "level",
        "reason": "text",
    },
    business_key=("resident_id", "change_date", "new_level"),
    event_date="change_date",
)

INCIDENTS = Feed(
    name="incidents",
    cleaned_name="silver_incidents",
    kinds={
        "incident_id": "text",
        "resident_id": "text",
        "community_id": "text",
        "incident_date": "date",
        "incident_type": "text",
        "severity": "whole",
        "reported_by": "text",
    },
    business_key=("incident_id",),
    event_date="incident_date",
)

UNIT_SNAPSHOTS = Feed(
    name="unit_snapshots",
    cleaned_name="silver_units",
    kinds={
        "unit_id": "text",
        "community_id": "text",
        "unit_type": "text",
        "monthly_rent": "whole",
        "snapshot_date": "date",
    },
    business_key=("unit_id", "snapshot_date"),
)

LEASES = Feed(
    name="leases",
    cleaned_name="silver_leases",
    kinds={
        "lease_id": "text",
        "resident_id": "text",
        "unit_id": "text",
        "community_id": "text",
        "move_in_date": "date",
        "move_out_date": "date",
        "move_out_reason": "text",
        "monthly_rate": "whole",
    },
    business_key=("lease_id",),
)

SHIFTS = Feed(
    name="shifts",
    cleaned_name="silver_shifts",
    kinds={
        "shift_id": "text",
        "community_id": "text",
        "employee_id": "text",
        "role": "text",
        "shift_date": "date",
        "hours_worked": "number",
        "hourly_rate": "rate",
    },
    business_key=("shift_id",),
    event_date="shift_date",
)

REVIEWS = Feed(
    name="reviews",
    cleaned_name="silver_reviews",
    kinds={
        "review_id": "text",
        "community_id": "text",
        "review_date": "date",
        "rating": "whole",
        "review_text": "text",
        "response_text": "text",
        "responded_at": "date",
    },
    business_key=("review_id",),
    event_date="review_date",
)

LEADS = Feed(
    name="leads",
    cleaned_name="silver_leads",
    kinds={
        "lead_id": "text",
        "community_id": "text",
        "lead_source": "text",
        "created_date": "date",
        "tour_date": "date",
        "deposit_date": "date",
        "move_in_date": "date",
        "status": "text",
        "lost_reason": "text",
    },
    business_key=("lead_id",),
    event_date="created_date",
)

FEEDS = (
    RESIDENT_SNAPSHOTS,
    CARE_CHANGES,
    INCIDENTS,
    UNIT_SNAPSHOTS,
    LEASES,
    SHIFTS,
    REVIEWS,
    LEADS,
)
