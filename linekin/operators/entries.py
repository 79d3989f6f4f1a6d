"""Index entries: search rows or products enriched with their tokens and vector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from linekin.functions.text import field_tokens
from linekin.functions.vectors import is_usable_vector, vector_problem
from linekin.operators.joins import adaptive_join
from linekin.sources.scratch import stored
from linekin.spec import DEFAULT_SPEC, TEXT, TOKENS, VECTOR, MatchSpec

# The source of an entry's vector as of its last write.
VECTOR_SOURCE = "vector_source"
KEPT, REUSED, EMBEDDED, PENDING = VECTOR_SOURCES = (
    "kept",
    "reused",
    "embedded",
    "pending",
)


def with_tokens(rows: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the tokens column used for keyword search."""
    return rows.withColumn(TOKENS, field_tokens(spec))


def with_vectors(
    rows: DataFrame,
    vectors: DataFrame,
    spec: MatchSpec = DEFAULT_SPEC,
    required: bool = False,
) -> DataFrame:
    """Join each row to its valid vector. Rows without one get null, or are dropped if ``required`` is set.

    ``vectors`` has one row per id, or per text when written by the embedding jobs. It grows with ``rows``, so it is
    never broadcast. Adaptive query execution splits the join's skewed partitions when one id or text dominates.
    """
    join_key = spec.id_col if spec.id_col in vectors.columns else TEXT
    valid = vectors.filter(is_usable_vector(VECTOR, spec.vector_size)).select(
        join_key, VECTOR
    )
    return rows.join(
        valid.hint("merge"), join_key, "inner" if required else "left"
    ).select(*rows.columns, VECTOR)


def build_index_entries(
    rows: DataFrame, vectors: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each row's search columns, vector and tokens. Rows without a vector are kept for keyword search."""
    return with_tokens(
        with_vectors(rows.select(*spec.search_columns), vectors, spec), spec
    )


def with_existing_vectors(
    rows: DataFrame,
    entries: DataFrame,
    spec: MatchSpec,
    key_col: str,
    reuse: bool = True,
) -> DataFrame:
    """Look up vectors for ``rows`` by text in the existing ``entries`` and record their origin in ``vector_source``.

    A vector is 'kept' from the entry with the same text and ``key_col``. Failing that, if ``reuse`` is set, it is
    'reused' from the lowest id with the same text. Otherwise it is 'pending'. An id whose text has changed never
    retains its old vector.
    """
    join_keys = {KEPT: sorted({key_col, TEXT})} | (
        {REUSED: [TEXT]} if reuse and key_col != TEXT else {}
    )
    embedded = entries.filter(isnotnull(VECTOR)).select(spec.id_col, TEXT, VECTOR)
    existing = adaptive_join(embedded, rows.select(TEXT).distinct(), [TEXT])
    enriched = rows
    for source, join_key in join_keys.items():
        min_id_agg = [F.min(spec.id_col).alias(spec.id_col)] * (
            spec.id_col not in join_key
        )
        existing = stored(
            existing.groupBy(*join_key).agg(
                min_by(VECTOR, spec.id_col).alias(VECTOR), *min_id_agg
            )
        )
        enriched = enriched.join(
            existing.select(*join_key, col(VECTOR).alias(source)), join_key, "left"
        )
    source = coalesce(
        *[when(isnotnull(name), name) for name in join_keys], lit(PENDING)
    )
    return enriched.select(
        *rows.columns, coalesce(*join_keys).alias(VECTOR), source.alias(VECTOR_SOURCE)
    )


def fill_pending_vectors(
    rows: DataFrame, vectors: DataFrame, spec: MatchSpec
) -> DataFrame:
    """Fill pending vectors in ``rows`` and mark them 'embedded'. Vectors keyed by id also overwrite differing ones."""
    joined = with_vectors(rows.withColumnRenamed(VECTOR, "held"), vectors, spec)
    new_vector = col(VECTOR).cast("array<float>")
    is_replaceable = (
        ~new_vector.eqNullSafe(col("held"))
        if spec.id_col in vectors.columns
        else isnull("held")
    )
    should_update = isnotnull(VECTOR) & is_replaceable
    return joined.withColumns(
        {
            VECTOR: when(should_update, new_vector).otherwise(col("held")),
            VECTOR_SOURCE: when(should_update, EMBEDDED).otherwise(col(VECTOR_SOURCE)),
        }
    ).select(rows.columns)


def find_vector_problems(
    rows: DataFrame, vectors: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return ids whose vector is missing or invalid, with the reason, and 'orphan' vectors with no matching row."""
    ids = rows.select(spec.id_col).distinct().withColumn("has_row", lit(True))
    checks = vectors.select(
        spec.id_col,
        coalesce(vector_problem(VECTOR, spec.vector_size), lit("")).alias("flaw"),
    )
    problem = expr("if(has_row, nvl(flaw, 'missing'), 'orphan') AS problem")
    return (
        ids.join(checks, spec.id_col, "full")
        .select(spec.id_col, problem)
        .filter("problem != ''")
    )
