from __future__ import annotations

import csv
import io
import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from linekin import DataCheckError
from linekin.plans.ingest import ingest_csv, union_parts
from linekin.queries.profiles import extract_file_audit
from linekin.queries.tables import union_extract_parts
from linekin.sources.csv_extract import read_label_file, write_extract
from linekin.sources.schemas import (
    FILE_SCHEMA,
    LABEL_SCHEMA,
    LINE_COLUMNS,
    PART_COLUMNS,
)
from tests.comparison import in_order, collect_sorted_rows
from tests.made_up import make_dataframe, line


def parse_with_python_csv(text: str | None) -> tuple[str, list[list[str]]]:
    """Parse a file's text with the standard library CSV reader and return its status and records."""
    records = [
        record for record in csv.reader(io.StringIO(text or "", newline="")) if record
    ]
    if not records:
        return "empty", []
    header = tuple(re.sub(r"^c[0-9]+_", "", name.lower()) for name in records[0])
    return "ok" if header == PART_COLUMNS else "bad_header", records[1:]


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_part_parsing_matches_python_csv_reader(spark, data_dir):
    labels = {}
    for entry in (
        pq.read_table(f"{data_dir}/cluster_labels.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        rec_id = entry["rec_id"] or ""
        label = entry["ps_product_id"] or ""
        labels.setdefault(
            rec_id, label if rec_id.strip(" ") and label.strip(" ") else None
        )
    expected = []
    for file in pq.read_table(f"{data_dir}/extract_files.parquet").to_pylist():
        status, records = parse_with_python_csv(file["csv_text"])
        for record in records if status == "ok" else []:
            values = [value or None for value in (record + [""] * 30)[:30]]
            expected.append(
                (
                    file["file_id"],
                    *values,
                    labels.get(values[PART_COLUMNS.index("rec_id")]),
                )
            )
    assert collect_sorted_rows(union_extract_parts(spark, data_dir)) == in_order(
        expected
    )


def test_audit_counts_match_python_csv_reader(spark, data_dir):
    expected, seen_names = [], set()
    for file in (
        pq.read_table(f"{data_dir}/extract_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    ):
        status, records = parse_with_python_csv(file["csv_text"])
        file_stats = (
            len(records),
            sum("\n" in "".join(record) for record in records),
            sum(len(record) < 30 for record in records),
            sum(len(record) > 30 for record in records),
            (file["csv_text"] or "").endswith("\n"),
        )
        expected.append(
            (
                file["file_id"],
                file["file_name"],
                status,
                *file_stats,
                file["file_name"] in seen_names,
            )
        )
        seen_names.add(file["file_name"])
    assert collect_sorted_rows(extract_file_audit(spark, data_dir)) == in_order(
        expected
    )


def test_csv_round_trip_preserves_special_characters(spark, warehouse, tmp_path):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product('",\\\n #é', repeat=length)
    ]
    lines = [
        line(
            f"R{number}",
            import_domestic=value,
            product_description=value,
            ps_product_id=value,
        )
        for number, value in enumerate(
            [*values, "007", "NULL", "\t", "\U0001f381", "x" * 50_000, None]
        )
    ]
    lines.append(dict.fromkeys(LINE_COLUMNS))
    write_extract(make_dataframe(spark, lines), str(tmp_path / "csv"))
    for _ in range(2):
        ingest_csv(warehouse, str(tmp_path / "csv"), len(lines))
    expected = [
        tuple(record[name] or None for name in LINE_COLUMNS) for record in lines
    ]
    assert collect_sorted_rows(warehouse.bronze.read()) == in_order(expected)


def test_failed_ingest_leaves_existing_table_unchanged(spark, warehouse, tmp_path):
    valid_path, extra_rows_path, reordered_path = (
        str(tmp_path / name) for name in ("good", "longer", "reordered")
    )
    write_extract(make_dataframe(spark, [line("R1")]), valid_path)
    write_extract(make_dataframe(spark, [line("R2"), line("R3")]), extra_rows_path)
    write_extract(
        make_dataframe(spark, [line("R4")]).select(*reversed(LINE_COLUMNS)),
        reordered_path,
    )
    ingest_csv(warehouse, valid_path, 1)
    with pytest.raises(DataCheckError, match="expected 1 rows but found 2"):
        ingest_csv(warehouse, extra_rows_path, 1)
    with pytest.raises(Exception, match="header"):
        ingest_csv(warehouse, reordered_path, 1)
    assert [row.rec_id for row in warehouse.bronze.read().collect()] == ["R1"]
    assert ingest_csv(warehouse, extra_rows_path, None)["rows"] == 2


def test_read_label_file_preserves_order_across_partitions(spark, tmp_path, configured):
    ids = [f"R{number}" for number in range(3_000)]
    (tmp_path / "labels.csv").write_text(
        "c28_REC_ID,c1_PS_PRODUCT_ID\n" + "".join(f"{rec_id},C1\n" for rec_id in ids)
    )
    configured("spark.sql.files.maxPartitionBytes", "4096")
    labels_df = read_label_file(spark, str(tmp_path / "labels.csv"))
    assert labels_df.rdd.getNumPartitions() > 3
    assert [row.rec_id for row in labels_df.orderBy("line_no").collect()] == ids


def test_read_label_file_requires_valid_header_and_single_file(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("PS_PRODUCT_ID,REC_ID\nC1,R1")
    (tmp_path / "sound.csv").write_text("REC_ID,PS_PRODUCT_ID\nR1,C1")
    with pytest.raises(DataCheckError, match="header"):
        read_label_file(spark, str(tmp_path / "swapped.csv"))
    with pytest.raises(DataCheckError, match="not one file"):
        read_label_file(spark, str(tmp_path))
