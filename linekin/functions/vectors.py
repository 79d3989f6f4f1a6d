"""Validation and normalisation of embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, expr, isnull, lit, sqrt, transform


def vector_problem(col_name: str, dimension: int) -> Column:
    """Return the reason a vector is invalid for search, or null if it is valid.

    ``array_contains`` returns true if the array contains NaN, and null if it has a null element but no NaN.
    """
    return expr(f"""CASE
            WHEN `{col_name}` IS NULL THEN 'missing'
            WHEN size(`{col_name}`) != {dimension:d} THEN 'wrong_length'
            WHEN array_contains(`{col_name}`, float('NaN')) IS NOT FALSE
              OR array_max(`{col_name}`) = float('Infinity')
              OR array_min(`{col_name}`) = float('-Infinity') THEN 'not_finite'
            WHEN array_max(`{col_name}`) = 0 AND array_min(`{col_name}`) = 0 THEN 'zero'
        END""")


def is_usable_vector(col_name: str, dimension: int) -> Column:
    """True if the vector consists of exactly ``dimension`` finite values that are not all zero. Never null."""
    return isnull(vector_problem(col_name, dimension))


def unit_vector(col_name: str) -> Column:
    """L2-normalise a valid vector in double precision. Return null for null input."""
    vector = col(col_name).cast("array<double>")
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda squared_norm: transform(vector, lambda x: x / sqrt(squared_norm)),
    )
