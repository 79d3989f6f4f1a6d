"""Input tables, each a Parquet file or directory named ``<table>.parquet`` under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linekin.errors import require_choice
from linekin.sources import schemas

INPUT_SCHEMAS = {
    "po_lines": schemas.LINE_SCHEMA,
    "po_line_changes": schemas.CHANGE_SCHEMA,
    "extract_files": schemas.FILE_SCHEMA,
    "cluster_labels": schemas.LABEL_SCHEMA,
    "line_vectors": schemas.VECTOR_SCHEMA,
    "change_vectors": schemas.CHANGE_VECTOR_SCHEMA,
    "index_responses": schemas.RESPONSE_SCHEMA,
    "search_requests": schemas.SEARCH_REQUEST_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUEST_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table with its declared schema."""
    require_choice("table", table, tuple(INPUT_SCHEMAS))
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )
