"""Streaming jobs match their batch equivalents across restarts and micro-batch replays."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linekin.operators.products import deduplicate_rows
from linekin.operators.search_rows import build_search_rows, get_shifted_lines
from linekin.plans.sync import get_applied_changes
from linekin.queries.inputs import read_lines
from linekin.sources.schemas import (
    CHANGE_SCHEMA,
    FILE_SCHEMA,
    LINE_SCHEMA,
    RESPONSE_SCHEMA,
)
from linekin.sources.table import Table
from linekin.streaming import monitors, tables
from linekin.streaming.runner import read_parquet_stream
from tests.comparison import collect_sorted_rows
from tests.made_up import START, make_arrow_table, make_change


@pytest.fixture
def crash_after_one_write(monkeypatch):
    """Run a stream and fail it right after its first table write, before Spark commits the micro-batch."""

    def inject_failure(write_func):
        def write_then_fail(*args, **kwargs):
            write_func(*args, **kwargs)
            raise InterruptedError

        return write_then_fail

    def run(start_stream) -> None:
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patcher.setattr(Table, "append", inject_failure(Table.append))
            patcher.setattr(Table, "upsert", inject_failure(Table.upsert))
            start_stream()

    return run


@pytest.fixture
def deliver(spark, warehouse, tmp_path, crash_after_one_write):
    """Feed two batches to a streaming job, crashing and restarting it once during the second."""

    def run(
        stream_job, schema: str, first_batch: list[dict], second_batch: list[dict]
    ) -> Table:
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def start_stream() -> Table:
            return stream_job(
                warehouse, read_parquet_stream(spark, str(input_dir), schema)
            )

        pq.write_table(
            make_arrow_table(first_batch, schema), input_dir / "first.parquet"
        )
        start_stream()
        pq.write_table(
            make_arrow_table(second_batch, schema), input_dir / "second.parquet"
        )
        crash_after_one_write(start_stream)
        return start_stream()

    return run


@pytest.fixture
def halves(awkward_dir) -> tuple[list[dict], list[dict]]:
    lines = pq.read_table(f"{awkward_dir}/po_lines.parquet").to_pylist()
    return lines[::2], lines[1::2]


def test_each_line_is_written_to_its_table_exactly_once(
    spark, warehouse, awkward_dir, deliver, halves
):
    deliver(tables.stream_lines_to_search_table, LINE_SCHEMA, *halves)
    lines_df = read_lines(spark, awkward_dir)
    counts = warehouse.full.facts()
    assert collect_sorted_rows(warehouse.full.read()) == collect_sorted_rows(
        build_search_rows(lines_df)
    )
    assert collect_sorted_rows(warehouse.quarantine.read()) == collect_sorted_rows(
        get_shifted_lines(lines_df)
    )
    assert (
        counts["bronze"]
        == lines_df.count()
        == counts["quarantined"] + counts["dropped_unusable"] + counts["indexable"]
    )


def test_streaming_deduplication_matches_batch(spark, awkward_dir, deliver, halves):
    table = deliver(tables.stream_lines_to_dedupe_table, LINE_SCHEMA, *halves)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        deduplicate_rows(build_search_rows(read_lines(spark, awkward_dir)))
    )


def test_stale_change_does_not_restore_or_overwrite_index_entry(warehouse, deliver):
    first_batch = [
        make_change(5, "delete", 9, "R1"),
        make_change(6, "update", 9, "R2", ps_product_id="NEW"),
        make_change(1, "insert", 1, "R3"),
    ]
    second_batch = [
        make_change(9, "insert", 1, "R1", late_hours=500),
        make_change(4, "update", 9, "R2", ps_product_id="OLD"),
        make_change(7, "update", 2, "R3", confidence_score="R3"),
        make_change(8, "upsert", 2, "R4"),
        make_change(10, "insert", 2, " "),
        *first_batch,
    ]
    table = deliver(
        tables.stream_changes_to_index, CHANGE_SCHEMA, first_batch, second_batch
    )
    states_df = get_applied_changes(table, warehouse.spec).drop("embed_text")
    assert collect_sorted_rows(states_df) == [
        ("R1", 5, "deleted", None),
        ("R2", 6, "indexed", "NEW"),
        ("R3", 7, "rejected", None),
    ]
    assert collect_sorted_rows(table.read().select("rec_id")) == [("R2",)]


def test_changes_are_deduplicated_and_counted_by_utc_date(deliver):
    first_batch = [
        make_change(1, "insert", 1, "R1", late_hours=24),
        make_change(2, "delete", 900, None),
    ]
    second_batch = [
        make_change(3, "update", 1, " ", late_hours=2_000, confidence_score="x"),
        make_change(4, "insert", 2, "R4"),
        *first_batch,
    ]
    table = deliver(
        monitors.watch_change_quality, CHANGE_SCHEMA, first_batch, second_batch
    )
    assert collect_sorted_rows(table.read()) == [
        (date(2026, 3, 1), 2, 0, 1, 1, 1),
        (date(2026, 3, 2), 1, 0, 0, 0, 0),
        (date(2026, 4, 8), 1, 1, 0, 1, 0),
    ]


@pytest.mark.parametrize("lateness", [None, "10 days"])
def test_self_retrieval_misses_are_counted(deliver, lateness):
    def make_response(
        response_id: int, rec_id: str | None, hit_ids: list | None, hour: int = 0
    ) -> dict:
        hits = hit_ids and [hit_id and {"rec_id": hit_id} for hit_id in hit_ids]
        asked_at = START + timedelta(hours=hour)
        return {
            "response_id": response_id,
            "asked_at": asked_at,
            "index_variant": "full",
            "rec_id": rec_id,
            "hits": hits,
        }

    def run_monitor(warehouse, responses_df):
        return monitors.watch_self_retrieval(warehouse, responses_df, lateness)

    first_batch = [
        make_response(1, "R1", [None, "R1"]),
        make_response(2, "R2", None),
        make_response(3, "R3", ["R3"], hour=48),
    ]
    second_batch = [
        make_response(4, "R4", [" R4", None]),
        make_response(5, "R5", []),
        make_response(6, " ", []),
        *first_batch,
    ]
    assert collect_sorted_rows(
        deliver(run_monitor, RESPONSE_SCHEMA, first_batch, second_batch).read()
    ) == [
        (date(2026, 3, 1), "full", 4, 2, 3, 0.75),
        (date(2026, 3, 3), "full", 1, 0, 0, 0.0),
    ]
