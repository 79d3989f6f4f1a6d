"""Profiling reports on search rows: filter value distributions and text duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    sha2,
    unhex,
    when,
)

from linekin.errors import ConfigError
from linekin.functions.cleaning import clean_value, is_country_code, is_in_ignore_case
from linekin.functions.ratios import safe_divide, total
from linekin.operators.joins import adaptive_join
from linekin.operators.ranking import top_n_per_group, top_n_rows
from linekin.operators.reshape import cells, fill_missing_groups
from linekin.operators.search_rows import build_search_rows
from linekin.sources.scratch import materialize
from linekin.spec import DEFAULT_SPEC, TEXT, MatchSpec

MAX_FACET_VALUES = 200


def facets(
    rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC, limit: int = MAX_FACET_VALUES
) -> DataFrame:
    """Return the first ``limit`` distinct values of each filter field, for a search form's drop-downs."""
    values = cells(rows, spec.filter_fields).dropna().distinct()
    ranked = top_n_per_group(
        values, ["field_name"], ["field_value"], limit, "value_rank"
    )
    return ranked.select("field_name", "value_rank", "field_value")


def profile_country_by_trade_flag(
    rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC, domestic_flag: str = "DOMESTIC"
) -> DataFrame:
    """Count, per trade flag, the countries that are missing, a code, free text, or excluded from the search text."""
    gate = spec.gate
    if gate is None:
        raise ConfigError("no gate is configured")
    trade_flag = (
        when(is_in_ignore_case(gate.flag, [gate.open_on]), gate.open_on)
        .when(is_in_ignore_case(gate.flag, [domestic_flag]), domestic_flag)
        .otherwise("OTHER")
    )
    country = col("country")
    return (
        rows.select(trade_flag.alias("trade_flag"), col(gate.field).alias("country"))
        .groupBy("trade_flag")
        .agg(
            count("*").alias("line_count"),
            count_if(country.isNull()).alias("missing_lines"),
            count_if(is_country_code(country)).alias("iso3_lines"),
            count_if(~is_country_code(country)).alias("free_text_lines"),
            safe_divide(count_if(country.isNull()), count("*")).alias("missing_share"),
            count_if(country.isNotNull() & (col("trade_flag") != gate.open_on)).alias(
                "gated_lines"
            ),
        )
    )


def find_irregular_values(
    rows: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    country_col: str = "export_country",
    region_col: str = "source_region",
    region_count: int = 5,
) -> DataFrame:
    """Find countries that are not three-letter codes and regions outside the ``region_count`` most frequent."""
    value_counts = materialize(
        cells(rows, [country_col, region_col], keep=[spec.id_col])
        .dropna()
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("line_count"), F.min(spec.id_col).alias("example_rec_id"))
    )
    is_region = col("field_name") == region_col
    top_regions = (
        value_counts.filter(is_region)
        .orderBy(desc("line_count"), "field_value")
        .limit(region_count)
    )
    candidates = value_counts.filter(is_region | ~is_country_code(col("field_value")))
    return adaptive_join(
        candidates, top_regions, ["field_name", "field_value"], "left_anti"
    )


def profile_text_duplication(rows: DataFrame) -> DataFrame:
    """Summarize text duplication in a single row.

    ``redundant_share`` is the fraction of lines that deduplication would remove. ``twinned_share`` is
    larger because it also counts the first occurrence of each duplicated text.
    """
    line_count = total("count")
    is_duplicated = col("count") > 1
    return (
        rows.groupBy(TEXT)
        .count()
        .agg(
            line_count.alias("line_count"),
            count("*").alias("distinct_texts"),
            expr("nvl(max(count), 0) AS max_repeats"),
            count_if(is_duplicated).alias("repeated_texts"),
            safe_divide(line_count - count("*"), line_count).alias("redundant_share"),
            safe_divide(total("count", is_duplicated), line_count).alias(
                "twinned_share"
            ),
        )
    )


def most_frequent_texts(
    lines: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    limit: int = 100,
    order_col: str = "po_mstr_num",
    month_col: str = "lp_yyyy_mm",
) -> DataFrame:
    """Return the ``limit`` most frequent texts in raw ``lines``, counting orders and months for those texts only."""
    rows = build_search_rows(lines, spec, carry=[order_col, month_col])
    text_counts = materialize(rows.groupBy(TEXT).agg(count("*").alias("line_count")))
    top_texts = top_n_rows(text_counts, [desc("line_count"), TEXT], limit, "text_rank")
    return (
        adaptive_join(rows, top_texts, [TEXT])
        .groupBy("text_rank", TEXT, "line_count")
        .agg(
            count_distinct(clean_value(order_col, spec.placeholders)).alias(
                "order_count"
            ),
            count_distinct(clean_value(month_col, spec.placeholders)).alias(
                "month_count"
            ),
        )
        .withColumn(
            "line_share",
            safe_divide("line_count", text_counts.agg(F.sum("line_count")).scalar()),
        )
    )


def measure_filter_loss(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Count, per filter field, the values and lines that filters miss when each product keeps only one value.

    Groups by a hash of the text to avoid shuffling the full text once per field.
    """
    hashed_rows = rows.withColumn("text", unhex(sha2(TEXT, 256)))
    per_text = (
        cells(hashed_rows, spec.filter_fields, keep=["text"])
        .dropna(subset="field_value")
        .groupBy("field_name", "text", "field_value")
        .count()
        .groupBy("field_name", "text")
        .agg(
            expr("count(*) - 1 AS other_values"),
            expr("sum(count) - max(count) AS other_lines"),
        )
    )
    report = per_text.groupBy("field_name").agg(
        count("*").alias("texts_with_value"),
        expr("count_if(other_values > 0) AS varying_texts"),
        F.sum("other_values").alias("hidden_values"),
        F.sum("other_lines").alias("min_hidden_lines"),
    )
    return fill_missing_groups(report, "field_name", spec.filter_fields)
