"""Sums and ratios that are deterministic regardless of partitioning, and distinct-count sketches."""

from __future__ import annotations

EXACT_DECIMAL_TYPE = "DECIMAL(30, 10)"
# Preserves the full precision of doubles >= 0.01, for sums that are compared against a threshold.
HIGH_PRECISION_DECIMAL_TYPE = "DECIMAL(36, 18)"
# 2 ** 14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def to_decimal(expr: str, decimal_type: str = EXACT_DECIMAL_TYPE) -> str:
    """Cast a double to a decimal, removing floating-point representation error so that sums are exact."""
    return f"CAST({expr} AS {decimal_type})"


def exact_sum(expr: str) -> str:
    """Return the exact decimal sum, or null if all values are null."""
    return to_decimal(f"sum({to_decimal(expr)})")


def total(expr: str) -> str:
    """Return the exact sum as a double, or 0 if there are no non-null values."""
    return f"CAST(coalesce({exact_sum(expr)}, 0) AS DOUBLE)"


def distinct_sketch(expr: str) -> str:
    """Build a mergeable HLL sketch of non-null values, hashing them first so that empty strings are not skipped."""
    return f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {_SKETCH_BITS})"


def percentage(numerator: str, denominator: str) -> str:
    """Return ``100 * numerator / denominator`` unrounded, or null if ``denominator`` is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Divide an integer or decimal by a positive integer, rounding half away from zero.

    Integer division keeps one extra digit to determine the rounding. Floating-point division can
    round ties incorrectly, so it is only used as a fallback on 64-bit overflow.
    """
    scaled_quotient = f"try_cast(({numerator}) * {10 ** (decimals + 1)} AS BIGINT) DIV ({denominator})"
    rounded = (
        f"({scaled_quotient} + if(({numerator}) < 0, -5, 5)) DIV 10 / {10**decimals}D"
    )
    return (
        f"coalesce({rounded}, round(double({numerator}) / ({denominator}), {decimals}))"
    )
