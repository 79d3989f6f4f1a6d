"""Helpers for streaming into warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linekin.sources.table import Facts, Table
from linekin.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. ``stamp`` identifies the batch and is saved in the metadata of its commits."""

    rows: DataFrame
    stamp: Facts

    def is_in(self, table: Table) -> bool:
        """Return whether ``table`` already has this batch. Spark replays a batch that was not checkpointed."""
        return self.stamp.items() <= table.facts().items()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories, using an explicit schema.

    Avoid glob characters such as ``[`` and ``*`` in file names: they cause Spark to read files more than once.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def read_path_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``path`` of each new file in ``input_dir`` without opening the files."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return (
        reader.format("binaryFile")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(input_dir)
        .select("path")
    )


def run_available_now(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Pass all unprocessed input to ``write_batch`` in micro-batches. Progress is checkpointed under ``name``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(MicroBatch(batch_df, {f"{name}_batch": f"{query_id}/{batch_id}"}))

    (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option(
            "checkpointLocation",
            f"{warehouse.root}/{warehouse.base_name}_progress/{name}",
        )
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
