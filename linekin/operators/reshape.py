"""DataFrame reshaping helpers shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, posexplode

from linekin.sources.scratch import create_small_dataframe


def cells(df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``field_name`` and ``field_value`` so they can be profiled in a single pass."""
    columns = list(columns)
    values = expr(f"array({', '.join(f'`{name}`' for name in columns)})")
    exploded = df.select(*keep, posexplode(values).alias("position", "field_value"))
    return exploded.select(
        *keep, get(lit(columns), "position").alias("field_name"), "field_value"
    )


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames by column name, tagging each row with its source in a leading ``source_col`` column."""
    tagged_dfs = [
        df.select(lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def fill_missing_groups(
    report: DataFrame, group_col: str, groups: Iterable[str]
) -> DataFrame:
    """Return the ``report`` rows for each of ``groups``, filling missing groups with zeros."""
    expected_groups = create_small_dataframe(
        report.sparkSession, [(group,) for group in groups], f"`{group_col}` string"
    )
    return expected_groups.join(report, group_col, "left").fillna(0)
