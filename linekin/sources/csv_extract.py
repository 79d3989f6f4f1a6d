"""CSV I/O for the extract and the label file, using Spark's CSV reader and writer."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from linekin.errors import DataCheckError
from linekin.sources.schemas import LINE_COLUMNS, string_schema

# Embedded quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LABEL_FILE_COLUMNS = ("rec_id", "ps_product_id")


def read_extract(
    spark: SparkSession, path: str, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Read a CSV file, directory or glob as raw strings. Empty fields become null.

    Quoted fields may span lines, so files are not splittable: deliver a large extract as many files.
    The read fails if a header does not list ``columns`` in order; by default Spark would map such
    a file's columns by position.
    """
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema=string_schema(columns),
        header=True,
        multiLine=True,
        enforceSchema=False,
    )


def write_extract(lines: DataFrame, path: str) -> None:
    """Write lines to a new directory in the format that ``read_extract`` expects."""
    lines.write.options(**CSV_DIALECT).csv(path, header=True, emptyValue="")


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV file of IDs and labels. ``line_no`` increases monotonically in file order.

    The header must list those two columns in that order. Names are case-insensitive and may have a position prefix.
    """
    labels = spark.read.options(**CSV_DIALECT).csv(path, header=True)
    if len(labels.inputFiles()) != 1:
        raise DataCheckError(
            f"{path} is not one file, so there is no telling which label of an id comes first"
        )
    if (
        tuple(re.sub(r"^c[0-9]+_", "", name.lower()) for name in labels.columns)
        != LABEL_FILE_COLUMNS
    ):
        raise DataCheckError(
            f"the header of {path} is {labels.columns}, not {list(LABEL_FILE_COLUMNS)}"
        )
    # A split has fewer rows than bytes, so its start offset plus the row index within it preserves file order.
    row_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    return labels.select(col("_metadata.file_block_start") + row_index, "*").toDF(
        "line_no", *LABEL_FILE_COLUMNS
    )
