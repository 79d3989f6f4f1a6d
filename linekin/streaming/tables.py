"""Streaming jobs that incrementally update the bronze, search and deduplicated tables and the index."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from linekin.functions.cleaning import is_shifted
from linekin.functions.sieve import split_by_bloom_filter
from linekin.operators.products import deduplicate_rows, merge_deduplicated
from linekin.operators.search_rows import (
    is_indexable,
    build_search_rows,
    get_shifted_lines,
)
from linekin.plans.index import SearchIndex, Vectors
from linekin.sources.csv_parts import Delivery, zero_byte_files
from linekin.sources.schemas import FILE_SCHEMA
from linekin.sources.scratch import create_small_dataframe, stored
from linekin.sources.table import DELETED, Table
from linekin.sources.warehouse import Warehouse
from linekin.spec import FULL, TEXT
from linekin.streaming.runner import MicroBatch, read_path_stream, run_available_now

log = logging.getLogger(__name__)


def stream_files_to_bronze(warehouse: Warehouse, files_df: DataFrame) -> Table:
    """Append records from incoming CSV part files to the bronze table, and list invalid files in 'rejected_files'.

    ``files_df`` is a stream of paths from ``read_path_stream``, or of rows with file contents in ``csv_text``.
    """
    rejected_files = warehouse.table("rejected_files")

    def write_batch(batch: MicroBatch) -> None:
        delivery = _delivery_from_batch(batch.rows)
        if not batch.is_in(rejected_files) and (count := delivery.rejected.count()):
            rejected_files.append(delivery.rejected, **batch.stamp)
            log.warning(
                "%d files are empty or have a wrong header; they are listed in %s",
                count,
                rejected_files.path,
            )
        if not batch.is_in(warehouse.bronze):
            warehouse.bronze.append(delivery.records, **batch.stamp)

    run_available_now(warehouse, "files", files_df, write_batch)
    return warehouse.bronze


def stream_folder_to_bronze(warehouse: Warehouse, input_dir: str) -> Table:
    """Run ``stream_files_to_bronze`` on a directory, then reject zero-byte files, which file streams skip."""
    bronze = stream_files_to_bronze(
        warehouse, read_path_stream(warehouse.spark, input_dir)
    )
    rejected_files = warehouse.table("rejected_files")
    empty_files_df = zero_byte_files(warehouse.spark, input_dir)
    unreported_df = (
        empty_files_df.join(rejected_files.read(), "file_id", "left_anti")
        if rejected_files.exists()
        else empty_files_df
    )
    if count := unreported_df.count():
        rejected_files.append(unreported_df)
        log.warning(
            "%d files have no bytes; they are listed in %s", count, rejected_files.path
        )
    return bronze


def stream_lines_to_search_table(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Append incoming lines to the search or quarantine table, keeping running counts in the search table's facts."""
    spec = warehouse.spec
    shifted = is_shifted(spec.score_col)
    indexable = is_indexable(spec)
    count_exprs = [
        F.count("*").alias("bronze"),
        count_if(shifted).alias("quarantined"),
        count_if(~shifted & ~indexable).alias("dropped_unusable"),
        count_if(indexable).alias("indexable"),
    ]

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_in(warehouse.quarantine):
            warehouse.quarantine.append(
                get_shifted_lines(batch.rows, spec), **batch.stamp
            )
        if not batch.is_in(warehouse.full):
            previous_counts = warehouse.full.facts()
            batch_counts = batch.rows.agg(*count_exprs).first().asDict()
            totals = {
                name: previous_counts.get(name, 0) + count
                for name, count in batch_counts.items()
            }
            warehouse.full.append(
                build_search_rows(batch.rows, spec),
                ids_unique=None,
                **totals,
                **batch.stamp,
            )
            log.info("appended to %s; in all %s", warehouse.full.path, totals)

    run_available_now(warehouse, "search_table", lines, write_batch)
    return warehouse.full


def stream_lines_to_dedupe_table(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Deduplicate each batch of lines and upsert the affected products.

    Text keys never expire, so the target table serves as the state, avoiding unbounded state on the executors.
    """
    spec, table = warehouse.spec, warehouse.dedupe

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            return
        updates_df = deduplicate_rows(build_search_rows(batch.rows, spec), spec)
        if table.exists():
            updates_df = stored(updates_df)
            existing_df, _ = split_by_bloom_filter(table.read(), updates_df, [TEXT])
            updates_df = merge_deduplicated(
                existing_df, updates_df, spec, touched_only=True
            )
        table.upsert(
            updates_df.withColumn(DELETED, lit(False)),
            [TEXT],
            ids_unique=None,
            **batch.stamp,
        )

    run_available_now(warehouse, "dedupe_table", lines, write_batch)
    return table


def stream_changes_to_index(
    warehouse: Warehouse, changes_df: DataFrame, vectors: Vectors = None
) -> Table:
    """Apply a stream of line changes to the full index.

    The index tracks the latest change per ID, so stale, duplicate and replayed changes are no-ops and
    no watermark is needed to drop them.
    """
    index = SearchIndex(warehouse, FULL)
    run_available_now(
        warehouse,
        "index",
        changes_df,
        lambda batch: index.apply_feed(batch.rows, vectors),
    )
    return index.table


def _delivery_from_batch(files_df: DataFrame) -> Delivery:
    """Build a ``Delivery`` from one micro-batch. A batch of paths is bounded in size, so it is safe to collect.

    Spark treats paths as globs, so special characters are escaped. Paths are also deduplicated, because a glob
    character in a file name makes the stream list that batch's files more than once.
    """
    if "csv_text" in files_df.columns:
        return Delivery.of_texts(files_df)
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in set(files_df.collect())
    ]
    if paths:
        return Delivery.of_files(files_df.sparkSession, paths)
    return Delivery.of_texts(
        create_small_dataframe(files_df.sparkSession, [], FILE_SCHEMA)
    )
