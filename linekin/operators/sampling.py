"""Find clusters eligible for retrieval evaluation and draw reproducible samples from them.

All functions take rows from one or more variants, identified by ``index_variant``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_distinct, expr, lit, md5

from linekin.errors import ConfigError, require_choice
from linekin.functions.text import vendor_style_number
from linekin.operators.ranking import top_n_per_group
from linekin.operators.search_rows import labelled
from linekin.spec import DEFAULT_SPEC, RANK, TEXT, VARIANT, MatchSpec

MULTI_TEXT = "multi_text_clusters"
MULTI_VSN = "multi_vsn_clusters"
POPULATIONS = (MULTI_TEXT, MULTI_VSN)
SEED = 42


def find_multi_text_clusters(
    df: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return clusters with multiple distinct texts, the only ones where a query has a relevant result to retrieve.

    ``multi_vsn`` flags those that span multiple vendor styles, which exact matching cannot resolve.
    """
    members = labelled(df, spec).select(
        VARIANT, spec.label_col, TEXT, vendor_style_number(spec).alias("vsn")
    )
    return (
        members.groupBy(VARIANT, spec.label_col)
        .agg(
            count("*").alias("row_count"),
            count_distinct(TEXT).alias("cluster_texts"),
            count_distinct("vsn").alias("cluster_vsns"),
        )
        .filter("cluster_texts > 1")
        .selectExpr("*", "cluster_vsns > 1 AS multi_vsn")
    )


def population() -> Column:
    """Explode each row of an eligible cluster into one row per population it belongs to."""
    return expr(
        f"explode(if(multi_vsn, array{POPULATIONS}, array('{MULTI_TEXT}'))) AS population"
    )


def draw_sample(
    df: DataFrame,
    sample_size: int,
    spec: MatchSpec = DEFAULT_SPEC,
    populations: Sequence[str] = POPULATIONS,
    seed: int = SEED,
    draw_by: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Sample up to ``sample_size`` rows per variant and population, adding ``sample_no`` and ``cluster_texts``.

    Rows are ordered by the MD5 hash of the seed and ``draw_by`` (the id by default), so the sample does not
    depend on input order or partitioning. No cluster can contribute more than ``sample_size`` rows, so each
    is capped before the join and large clusters need no skew handling.
    """
    if sample_size < 1:
        raise ConfigError("the sample size must be at least 1")
    for name in populations:
        require_choice("population", name, POPULATIONS)
    cluster_cols = [VARIANT, spec.label_col]
    order_cols = ["lot", *spec.hit_columns]
    sample_hash = md5(concat(lit(str(seed)), draw_by or spec.id_col))
    hashed = labelled(df, spec).select(
        VARIANT, *spec.hit_columns, *carry, sample_hash.alias("lot")
    )
    eligible = (
        top_n_per_group(hashed, cluster_cols, order_cols, sample_size)
        .drop(RANK)
        .join(find_multi_text_clusters(df, spec).hint("merge"), cluster_cols)
        .select("*", population())
        .filter(col("population").isin(*populations))
    )
    return top_n_per_group(
        eligible, [VARIANT, "population"], order_cols, sample_size, "sample_no"
    ).select(
        VARIANT,
        "population",
        "sample_no",
        spec.id_col,
        spec.label_col,
        TEXT,
        "cluster_texts",
        *carry,
    )
