"""Daily health metrics for the change feed and the search service's responses.

Both monitors deduplicate events and aggregate by event date, however late the events arrive. This needs one
state entry per event ID, so state is stored on disk in RocksDB. If a source guarantees a maximum delay, pass
it as ``lateness`` to set a watermark that evicts older IDs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    lit,
    unix_micros,
    unix_seconds,
)

from linekin.functions.cleaning import is_not_blank, is_shifted
from linekin.operators.scoring import is_self_retrieved
from linekin.sources.scratch import session_defaults
from linekin.sources.table import DELETED, Table
from linekin.sources.warehouse import Warehouse
from linekin.spec import DEFAULT_SPEC, VARIANT, MatchSpec
from linekin.streaming.runner import MicroBatch, run_available_now

_DAY_SECONDS = 24 * 60 * 60
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def change_quality(
    changes_df: DataFrame, spec: MatchSpec = DEFAULT_SPEC, lateness: str | None = None
) -> DataFrame:
    """Count changes per commit day: total, deletes, shifted fields, blank IDs and arrivals over a day late."""
    delay_micros = unix_micros("arrived_at") - unix_micros("committed_at")
    flags = {
        "deletes": col("change_type") == "delete",
        "shifted_changes": is_shifted(spec.score_col),
        "blank_id_changes": ~is_not_blank(spec.id_col),
        "late_changes": delay_micros > _DAY_SECONDS * 1_000_000,
    }
    flagged_df = changes_df.select(
        "change_id", "committed_at", *[flag.alias(name) for name, flag in flags.items()]
    )
    return (
        _deduplicate_events(flagged_df, "change_id", "committed_at", lateness)
        .groupBy(_utc_day("committed_at").alias("commit_day"))
        .agg(
            count("*").alias("changes"), *[count_if(name).alias(name) for name in flags]
        )
    )


def self_retrieval(
    responses: DataFrame, spec: MatchSpec = DEFAULT_SPEC, lateness: str | None = None
) -> DataFrame:
    """Count responses whose hits omit the query line, per day and variant. These misses indicate a stale index."""
    flagged_df = responses.filter(is_not_blank(spec.id_col)).select(
        "response_id",
        "asked_at",
        VARIANT,
        expr("nvl(array_size(hits), 0) = 0 AS empty"),
        (~is_self_retrieved(spec)).alias("missed"),
    )
    return (
        _deduplicate_events(flagged_df, "response_id", "asked_at", lateness)
        .groupBy(_utc_day("asked_at").alias("asked_day"), VARIANT)
        .agg(
            count("*").alias("responses"),
            count_if("empty").alias("empty_responses"),
            count_if("missed").alias("self_not_returned"),
            (count_if("missed") / count("*")).alias("miss_share"),
        )
    )


def watch_change_quality(
    warehouse: Warehouse, changes_df: DataFrame, lateness: str | None = None
) -> Table:
    """Update the 'change_quality' table from a stream of changes."""
    return _upsert_daily_counts(
        warehouse,
        "change_quality",
        change_quality(changes_df, warehouse.spec, lateness),
        ["commit_day"],
    )


def watch_self_retrieval(
    warehouse: Warehouse, responses: DataFrame, lateness: str | None = None
) -> Table:
    """Update the 'self_retrieval' table from a stream of search responses."""
    counts_df = self_retrieval(responses, warehouse.spec, lateness)
    return _upsert_daily_counts(
        warehouse, "self_retrieval", counts_df, ["asked_day", VARIANT]
    )


def _upsert_daily_counts(
    warehouse: Warehouse, table_name: str, counts_df: DataFrame, key: Sequence[str]
) -> Table:
    """Upsert daily counts into a table. Each batch holds full totals for the affected days, so replay is idempotent."""
    table = warehouse.table(table_name)

    def write_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows.withColumn(DELETED, lit(False)), key)

    with session_defaults(counts_df.sparkSession, _ROCKSDB_STATE_CONF):
        run_available_now(
            warehouse, table_name, counts_df, write_batch, output_mode="update"
        )
    return table


def _deduplicate_events(
    events_df: DataFrame, id_col: str, time_col: str, lateness: str | None
) -> DataFrame:
    """Deduplicate events by ID. Duplicates share an event time, so state can expire once the watermark passes it."""
    if lateness is None:
        return events_df.dropDuplicates([id_col])
    return events_df.withWatermark(time_col, lateness).dropDuplicates(
        [id_col, time_col]
    )


def _utc_day(time_col: str) -> Column:
    """Return the UTC date of ``time_col``, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(time_col) / _DAY_SECONDS).cast("int"))
