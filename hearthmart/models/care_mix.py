"""Project the care mix of current residents with a Markov chain over month-end states."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.functions.parsing import CARE_LEVELS
from hearthmart.functions.sql import exprs
from hearthmart.layers.model import Model
from hearthmart.operators import spans
from hearthmart.sources.storage import materialize, create_small_df

STATES = (*CARE_LEVELS, "unknown", "out")


def project_care_mix(model: Model, months: int = 12) -> DataFrame:
    """Project the expected number of current residents by community, month and state, assuming no admissions."""
    month_ends = spans.split_by_month(
        spans.clip_to_period(model.care_spells, model.period)
    ).filter("last_date = last_day(month)")
    transitions = materialize(
        month_ends.selectExpr("*", "coalesce(care_level, 'unknown') AS state")
        .selectExpr(
            "community_id",
            "state",
            "lead(state, 1, 'out') OVER (PARTITION BY resident_id ORDER BY month) AS next_state",
            f"last_date = {model.period.as_of_sql} AS is_present",
        )
        .groupBy("community_id", "state", "next_state", "is_present")
        .count()
    )
    transition_matrix = build_transition_matrix(transitions.filter("NOT is_present"))
    probability_rows = [
        {
            "state": STATES[from_index],
            "months_ahead": months_ahead,
            "care_state": STATES[to_index],
            "chance": float(probability),
        }
        for months_ahead in range(1, months + 1)
        for (from_index, to_index), probability in np.ndenumerate(
            np.linalg.matrix_power(transition_matrix, months_ahead)
        )
    ]
    probabilities = create_small_df(
        model.spark,
        probability_rows,
        "state string, months_ahead int, care_state string, chance double",
    )
    return (
        transitions.filter("is_present")
        .join(F.broadcast(probabilities), "state")
        .groupBy("community_id", "months_ahead", "care_state")
        .agg(*exprs("sum(count * chance) AS expected_residents"))
    )


def build_transition_matrix(transitions: DataFrame) -> np.ndarray:
    """Normalize transition counts into a probability matrix. States with no observed transitions are absorbing."""
    counts = np.zeros((len(STATES), len(STATES)))
    for state, next_state, count in (
        transitions.groupBy("state", "next_state").sum("count").collect()
    ):
        counts[STATES.index(state), STATES.index(next_state)] = count
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)
