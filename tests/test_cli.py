from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from linekin.cli import main
from linekin.sources.csv_extract import write_extract
from linekin.sources.schemas import CHANGE_SCHEMA, PART_COLUMNS, SEARCH_REQUEST_SCHEMA
from tests.comparison import collect_sorted_rows
from tests.made_up import HEADER, make_arrow_table, make_change, make_dataframe, line


def make_part_csv(lines: list[dict]) -> str:
    return "\n".join(
        [
            HEADER,
            *[
                ",".join(record[name] or "" for name in PART_COLUMNS)
                for record in lines
            ],
        ]
    )


@pytest.fixture
def linekin(spark, warehouse, capsys):
    """Provide a function that runs a subcommand, checks its exit status and returns its parsed JSON output."""

    def run(*args, status: int = 0) -> list[dict]:
        assert main([*map(str, args), "--warehouse", warehouse.root]) == status
        return [json.loads(text) for text in capsys.readouterr().out.splitlines()]

    return run


def test_batch_pipeline_end_to_end(linekin, tmp_path):
    lines_by_cluster = {
        "C1": [
            line("R1"),
            line("R2"),
            line("R3", vendor_style="KT00417-RED", source_region="ISLES"),
        ],
        "C2": [
            line(
                f"R{n}",
                vendor_name="ZEFU",
                vendor_style=f"W{n}",
                product_description="IRON WOK",
            )
            for n in (4, 5)
        ],
    }
    (tmp_path / "parts").mkdir()
    for label, members in lines_by_cluster.items():
        (tmp_path / "parts" / f"{label}.csv").write_text(make_part_csv(members))
    labels = [
        f"{member['rec_id']},{label}"
        for label, members in lines_by_cluster.items()
        for member in members
    ]
    (tmp_path / "labels.csv").write_text("\n".join(["REC_ID,PS_PRODUCT_ID", *labels]))

    input_args = [
        "--parts-path",
        tmp_path / "parts",
        "--labels-path",
        tmp_path / "labels.csv",
    ]
    assert (
        linekin("union-parts", *input_args, "--csv-path", tmp_path / "extract")[0][
            "clusters"
        ]
        == 2
    )
    assert (
        linekin("ingest", "--source-path", tmp_path / "extract", "--expected-rows", 5)[
            0
        ]["rows"]
        == 5
    )
    assert linekin("build-table")[0]["indexable"] == 5
    assert linekin("build-dedupe")[0]["collapse_ratio"] == 1.25
    assert linekin("embed") == [{"model": "fitted:1"}]
    assert (
        linekin(
            "create-index", "--variant", "dedupe", "--store-keywords", "--store-cells"
        )[0]["action"]
        == "created"
    )

    (metrics,) = linekin(
        "evaluate", "--variant", "dedupe", "--multi-vsn-only", "--k", 1
    )
    assert (
        metrics["sampled"],
        metrics["precision_at_k"],
        metrics["self_not_returned"],
    ) == (4, 1.0, 0)
    hits = linekin(
        "search", "iron wok w5", "--query-type", "ANN", "--k", 2, "--cluster", "C2"
    )
    assert [(hit["rec_id"], hit["cluster_match"]) for hit in hits] == [
        ("R5", True),
        ("R4", True),
    ]
    (hit,) = linekin("search", "mug", "--filter", "source_region=ISLES")
    assert (hit["rec_id"], hit["vendor_style"], hit["source_region"]) == (
        "R3",
        "KT00417-RED",
        "ISLES",
    )
    (hit,) = linekin(
        "search", "wok", "--filter", "source_region=ISLES", "--approximate"
    )
    assert hit["rec_id"] == "R3"
    assert [hit["rec_id"] for hit in linekin("lookup", "--style", "kt004")] == [
        "R1",
        "R3",
    ]
    assert [
        row["rec_id"]
        for row in linekin("browse", "dedupe", "--offset", 1, "--limit", 2)
    ] == ["R3", "R4"]
    assert len(linekin("samples", "--size", 3)) == 3
    assert {
        "field_name": "source_region",
        "value_rank": 2,
        "field_value": "WEB",
    } in linekin("facets")
    assert linekin("resolve") == [{"products": 4, "entities": 2}]
    assert linekin("build-master")[0]["entities"] == 2

    pq.write_table(
        make_arrow_table([make_change(1, "delete", 0, "R3")], CHANGE_SCHEMA),
        tmp_path / "feed.parquet",
    )
    assert (
        linekin("merge-changes", "--changes-path", tmp_path / "feed.parquet")[0][
            "touched_products"
        ]
        == 1
    )
    linekin("compact", "dedupe")
    (report,) = linekin("create-index", "--variant", "dedupe")
    assert (report["action"], report["entries"]) == ("synced", 3)
    assert (
        linekin("search", "wok", "--filter", "source_region=ISLES", "--approximate")
        == []
    )


def test_streaming_pipeline_end_to_end(linekin, warehouse, tmp_path):
    for name in ("parts", "changes"):
        (tmp_path / name).mkdir()
    (tmp_path / "parts" / "first.csv").write_text(
        make_part_csv([line("R1"), line("R2", product_description="IRON WOK")])
    )
    (tmp_path / "labels.csv").write_text("REC_ID,PS_PRODUCT_ID\nR2,C9")
    linekin("stream", "bronze", "--source-path", tmp_path / "parts")
    assert (
        linekin("build-table", "--labels-path", tmp_path / "labels.csv")[0]["labelled"]
        == 1
    )
    linekin("create-index")

    changes = [
        make_change(1, "delete", 0, "R1"),
        make_change(2, "insert", 0, "R3", product_description="WOK"),
    ]
    pq.write_table(
        make_arrow_table(changes, CHANGE_SCHEMA), tmp_path / "changes" / "first.parquet"
    )
    linekin("stream", "index", "--source-path", tmp_path / "changes")
    assert linekin("sync-index", "--changes-path", tmp_path / "changes")[0]["ready"]

    request = {"request_id": 7, "query_text": "orvel wok", "index_variant": "full"}
    pq.write_table(
        make_arrow_table([request], SEARCH_REQUEST_SCHEMA),
        tmp_path / "requests.parquet",
    )
    linekin("answer", "--requests-path", tmp_path / "requests.parquet")
    answers_df = (
        warehouse.table("answers").read().select("hit_rank", "rec_id", "ps_product_id")
    )
    assert collect_sorted_rows(answers_df) == [(1, "R3", "C1"), (2, "R2", "C9")]


def test_exit_statuses(spark, linekin, tmp_path):
    write_extract(
        make_dataframe(spark, [line("R1"), line("R1")]), str(tmp_path / "csv")
    )
    linekin("ingest", "--source-path", tmp_path / "csv", "--expected-rows", 3, status=1)
    tasks = linekin(
        "run", "--source-path", tmp_path / "csv", "--no-row-check", status=1
    )
    assert [task["status"] for task in tasks] == ["succeeded", "failed", "skipped"]
    linekin("create-index", status=1)
    linekin("ingest", "--source-path", tmp_path / "nowhere", "--no-row-check", status=2)
    linekin("evaluate", status=1)
    linekin("search", "mug", "--filter", "hue=RED", status=2)
