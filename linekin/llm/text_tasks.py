"""Helpers for applying Arrow array functions to a DataFrame's text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from linekin.llm.corpus import null_to_empty
from linekin.llm.words import chunks
from linekin.sources.scratch import session_defaults, stored

BATCH_BYTES = 4_000_000


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns that ``func`` computes from chunks of whole, non-null texts."""
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                [*chunk.select(passthrough_schema.names).columns, *func(chunk["text"])],
                names=schema.names,
            )

    return with_valid_text(df).mapInArrow(transform_batches, schema)


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a plan that sends text to Python, using ``stored`` with small Arrow batches.

    This limits memory use, as the JVM and the Python worker each hold several copies of a batch.
    """
    with session_defaults(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    ):
        return stored(df)


def with_valid_text(df: DataFrame) -> DataFrame:
    """Sanitize ``text`` for Arrow's string functions: fill nulls with empty strings and replace invalid UTF-8."""
    return df.withColumn("text", make_valid_utf8(null_to_empty("text")))
