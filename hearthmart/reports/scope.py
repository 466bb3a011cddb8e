"""Role-based access control that resolves which communities a report request can access.

A request carries the caller's verified claims (``caller_role``, ``caller_region``,
``caller_community_id``) and may filter on one ``community_id`` or one ``region``. These filters
can only narrow the access granted by the role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.operators.sizing import broadcast_if_small

CORPORATE_ADMIN = "corporate_admin"
REGIONAL_DIRECTOR = "regional_director"
EXECUTIVE_DIRECTOR = "community_executive_director"

# Join key: the narrowest area containing the scope, so only its communities are checked against the request.
_AREA = f"""
    CASE WHEN asked_community IS NOT NULL THEN 'community ' || asked_community
         WHEN caller_role = '{EXECUTIVE_DIRECTOR}' THEN 'community ' || caller_community_id
         WHEN caller_role = '{REGIONAL_DIRECTOR}' THEN 'region ' || caller_region
         WHEN caller_role = '{CORPORATE_ADMIN}' THEN coalesce('region ' || asked_region, 'company') END"""
_IS_GRANTED = f"""
    CASE caller_role WHEN '{CORPORATE_ADMIN}' THEN true
                     WHEN '{REGIONAL_DIRECTOR}' THEN member_region = caller_region
                     WHEN '{EXECUTIVE_DIRECTOR}' THEN member_id = caller_community_id END"""
_IS_REQUESTED = "asked_community IS NOT NULL OR asked_region IS NULL OR member_region = asked_region"
_DECISION = f"""
    CASE WHEN caller_role = '{CORPORATE_ADMIN}' OR member_id IS NOT NULL THEN 'allowed'
         WHEN (caller_role IN ('{REGIONAL_DIRECTOR}', '{EXECUTIVE_DIRECTOR}')) IS NOT TRUE THEN 'denied_role'
         WHEN caller_role = '{EXECUTIVE_DIRECTOR}' AND asked_community = caller_community_id THEN 'allowed'
         WHEN asked_community IS NOT NULL THEN 'denied_community'
         WHEN asked_region IS NOT NULL THEN 'denied_region'
         ELSE 'allowed' END"""


def resolve_scopes(requests: DataFrame, communities: DataFrame) -> DataFrame:
    """Return one row per request and authorized ``community_id``, with the ``decision`` and date parameters.

    A request that is denied or matches no known community yields a single row with a null
    ``community_id``. An empty scope never means all communities.
    """
    area_members = broadcast_if_small(communities).selectExpr(
        "community_id AS member_id",
        "region AS member_region",
        "explode(array('company', 'region ' || region, 'community ' || community_id)) AS member_area",
    )
    return (
        requests.selectExpr(
            "*",
            "nullif(community_id, '') AS asked_community",
            "nullif(region, '') AS asked_region",
        )
        .selectExpr("*", f"{_AREA} AS area")
        .join(
            area_members,
            F.expr(f"area = member_area AND {_IS_GRANTED} AND ({_IS_REQUESTED})"),
            "left",
        )
        .selectExpr(
            "request_id",
            f"{_DECISION} AS decision",
            "member_id AS community_id",
            "start_date",
            "end_date",
            "period_date",
        )
    )
