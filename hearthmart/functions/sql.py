"""Small helpers for composing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in expressions]


def comma_separated(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build a ``value IN (...)`` predicate that is valid SQL even when ``choices`` is empty."""
    return f"{value} IN ({comma_separated(choices) or 'NULL'})"


def text_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def date_literal(value: date | None) -> str:
    return f"DATE'{value.isoformat()}'" if value else "CAST(NULL AS DATE)"


def timestamp_literal(value: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal, so that comparisons don't depend on the session time zone."""
    return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"


def lookup(key: str, mapping: Mapping[str, str], default: str) -> str:
    """Build a ``CASE`` that looks up the expression ``key`` in ``mapping``, falling back to ``default``."""
    cases = " ".join(
        f"WHEN {text_literal(name)} THEN {text_literal(text)}"
        for name, text in mapping.items()
    )
    return f"CASE {key} {cases} ELSE {text_literal(default)} END"


def inline_rows(*rows: str) -> str:
    """Build a generator that explodes each input row into the given rows, each a list of ``value AS name``."""
    return f"inline(array({comma_separated(f'struct({row})' for row in rows)}))"


def pushdown_barrier(*expressions: str) -> str:
    """Wrap expensive ``value AS name`` expressions in a generator so predicate pushdown doesn't re-evaluate them."""
    return inline_rows(comma_separated(expressions))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
