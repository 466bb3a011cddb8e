"""Entity resolution: link resident IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.functions.parsing import trim_space
from hearthmart.functions.sql import exprs, inline_rows
from hearthmart.layers.model import Model
from hearthmart.operators.components import connected_components
from hearthmart.operators.joins import skew_join
from hearthmart.operators.ordering import with_preceding_aggregate
from hearthmart.sources.storage import materialize


def resident_identity_clusters(profiles: DataFrame) -> DataFrame:
    """Assign each resident a ``person_id``, the lowest resident ID in their connected component.

    Two residents match if they share a date of birth and any two of first name, last name and
    community. Residents sharing a match key are linked only to the lowest ID for that key, which
    yields the same components without generating all pairs.
    """
    normalized_profiles = materialize(
        profiles.selectExpr(
            "resident_id",
            "dob",
            "community_id",
            *(
                f"nullif(lower({trim_space(name)}), '') AS {name}"
                for name in ("first_name", "last_name")
            ),
        )
    )
    match_keys_expr = inline_rows(
        "1 AS kind, first_name AS trait, last_name AS other_trait",
        "2 AS kind, first_name AS trait, community_id AS other_trait",
        "3 AS kind, last_name AS trait, community_id AS other_trait",
    )
    key_cols = ["dob", "kind", "trait", "other_trait"]
    match_keys = normalized_profiles.selectExpr(
        "resident_id", "dob", match_keys_expr
    ).dropna()
    shared_keys = (
        match_keys.groupBy(*key_cols)
        .agg(*exprs("min(resident_id) AS first_id", "count(*) AS ids"))
        .filter("ids > 1")
    )
    edges = skew_join(match_keys, shared_keys, key_cols).selectExpr(
        "resident_id AS a", "first_id AS b"
    )

    id_mapping = connected_components(edges).toDF("resident_id", "person_id")
    cluster_sizes = id_mapping.groupBy("person_id").agg(
        *exprs("count(*) + 1 AS id_count")
    )
    resolved_ids = normalized_profiles.join(
        id_mapping, "resident_id", "left"
    ).selectExpr("resident_id", "coalesce(person_id, resident_id) AS person_id")
    return skew_join(resolved_ids, cluster_sizes, ["person_id"], "left").fillna(
        {"id_count": 1}
    )


def readmissions(model: Model) -> DataFrame:
    """Return admissions under a new ID after all of the person's earlier stays ended, with days since discharge."""
    linked_residents = resident_identity_clusters(model.resident_profiles).filter(
        "id_count > 1"
    )
    stays = linked_residents.join(model.stays, "resident_id").selectExpr(
        "person_id",
        "resident_id",
        "community_id",
        "first_date AS admit_date",
        "discharge_date",
    )
    end_date_expr = "coalesce(discharge_date, DATE'9999-12-31')"
    return (
        with_preceding_aggregate(
            stays,
            ["person_id"],
            ["admit_date", "resident_id"],
            "max",
            end_date_expr,
            "previous_discharge",
        )
        .filter("previous_discharge <= admit_date")
        .selectExpr(
            "* EXCEPT (discharge_date)",
            "bigint(datediff(admit_date, previous_discharge)) AS days_away",
        )
    )
