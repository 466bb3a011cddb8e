"""Sales funnel metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.functions.arithmetic import percentage
from hearthmart.functions.sql import exprs


def lead_funnel(leads: DataFrame) -> DataFrame:
    """Compute stage counts, win rate, median days to move-in and top loss reason per community and lead source.

    Leads are pre-aggregated by outcome, so the exact median is computed from a histogram of day
    counts and the top reason from one row per reason.
    """
    outcome_exprs = exprs(
        "if(status = 'Won', datediff(move_in_date, created_date), NULL) AS days",
        "if(status = 'Lost', lost_reason, NULL) AS reason",
    )
    count_exprs = {
        "lead_count": "count(*)",
        "toured": "count(tour_date)",
        "deposited": "count(deposit_date)",
        "won": "count_if(status = 'Won')",
        "lost": "count_if(status = 'Lost')",
    }
    agg_exprs = exprs(
        *(f"sum({name}) AS {name}" for name in count_exprs),
        f"{percentage('sum(won)', 'sum(won + lost)')} AS win_rate_pct",
        "percentile(days, 0.5, lead_count) AS median_days_to_move_in",
        "min(if(reason IS NULL, NULL, struct(-lost, reason))).reason AS top_lost_reason",
    )
    return (
        leads.groupBy("community_id", "lead_source", *outcome_exprs)
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items())))
        .groupBy("community_id", "lead_source")
        .agg(*agg_exprs)
    )
