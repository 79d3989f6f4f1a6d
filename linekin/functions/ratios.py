"""Arithmetic helpers for report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``condition``. Return 0 instead of null if no rows match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def stable_round(value: Column, decimals: int) -> Column:
    """Round half up, first removing floating-point noise so that summation order does not affect the result."""
    return F.round(F.round(value, 12), decimals)


def count_pairs(size: Column | str) -> Column:
    """Return the number of unordered pairs as a decimal, since a bigint overflows at about four billion rows."""
    size = (col(size) if isinstance(size, str) else size).cast("decimal(15,0)")
    return (size * (size - 1) / 2).cast("decimal(28,0)")


def safe_divide_decimal(numerator: Column, denominator: Column) -> Column:
    """Apply ``safe_divide`` to decimals, such as those from ``count_pairs``, after casting them to double."""
    return safe_divide(numerator.cast("double"), denominator.cast("double"))
