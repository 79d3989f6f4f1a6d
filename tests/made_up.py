"""Test data builders. All vendors, products and data quality issues are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linekin.sources.inputs import INPUT_SCHEMAS
from linekin.sources.schemas import LINE_COLUMNS, LINE_SCHEMA, PART_COLUMNS

START = datetime(2026, 3, 1, 22, tzinfo=UTC)
HEADER = ",".join(
    f"c{position}_{name.upper()}" for position, name in enumerate(PART_COLUMNS, start=2)
)


def line(rec_id: str | None = "R1", **overrides: str | None) -> dict:
    """Build a valid import line with optional column overrides."""
    return {
        **dict.fromkeys(LINE_COLUMNS),
        "rec_id": rec_id,
        "ps_product_id": "C1",
        "confidence_score": "1.0",
        "vendor_name": "ORVEL MILLS",
        "vendor_style": "KT00417",
        "product_description": "GLAZED MUG",
        "department_description": "HOME",
        "class_name": "CORE MUG",
        "import_domestic": "IMPORT",
        "export_country": "PRT",
        "source_region": "WEB",
        "department_num": "007",
        "class_num": "010",
        **overrides,
    }


def make_change(
    change_id: int,
    change_type: str,
    commit_hour: int,
    rec_id: str | None,
    late_hours: int = 0,
    **overrides,
) -> dict:
    committed_at = START + timedelta(hours=commit_hour)
    timestamps = {
        "committed_at": committed_at,
        "arrived_at": committed_at + timedelta(hours=late_hours),
    }
    return {
        "change_id": change_id,
        "change_type": change_type,
        **timestamps,
        **line(rec_id, **overrides),
    }


def make_arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(
    spark: SparkSession, records: list[dict], schema: str = LINE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(output_dir: Path, **tables: list[dict]) -> None:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write small, low-cardinality tables so that ties, duplicates and malformed values are common."""
    rng = random.Random(seed)
    ids = [f"R{number}" for number in range(330)] + [
        " R1",
        "r1",
        "Ré",
        "R\U0001f381",
        "R～",
        "",
        " ",
        None,
    ]
    labels = ["C1", "C2", "C3", "C4", "C10", " C1", "", " ", None]
    lines = [_make_edge_case_line(rng, rng.choice(ids), labels) for _ in range(260)]
    lines += [
        line(rng.choice(ids), source_region=rng.choice(["WEB", "ISLES"]))
        for _ in range(130)
    ]
    lines += rng.sample(lines, 20)
    lines += [
        {**dict.fromkeys(LINE_COLUMNS), "rec_id": "R900", "export_country": "PRT"},
        {
            **dict.fromkeys(LINE_COLUMNS),
            "rec_id": "R901",
            "ps_product_id": "ALONE",
            "buyer_name": "?!",
        },
        dict.fromkeys(LINE_COLUMNS),
        *[
            line(f"R91{n}", product_description="DISPUTED", ps_product_id=f"C{label}")
            for n, label in enumerate("233")
        ],
        line(
            "B7",
            product_description='WOK 12\\"',
            department_num=' RED"',
            confidence_score="R902",
            class_num=" 1.0",
        ),
        line(
            "B8",
            product_description='PAN 9\\"',
            department_num=None,
            confidence_score="R903",
            class_num="1",
        ),
        line(
            "B9",
            product_description='POT 5\\"',
            confidence_score="R904",
            class_num=None,
        ),
    ]
    change_types = ["insert", "update", "update", "delete", "UPDATE"]
    changes = [
        make_change(
            change_id,
            rng.choice(change_types),
            rng.randrange(9) * 6,
            None,
            rng.choice([0, 24, 25, 200]),
        )
        | rng.choice(
            [
                _make_edge_case_line(
                    rng, rng.choice([*ids[:60], "N1", "N2", None]), labels
                ),
                rng.choice(lines),
            ]
        )
        for change_id in range(120)
    ]
    base_vectors = [
        [rng.choice([-1.0, 0.0, 0.5, 1.0]) for _ in range(4)] + [0.25] * 28
        for _ in range(25)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 31,
        [0.0] * 32,
        *[
            [bad_value] + [1.0] * 31
            for bad_value in (None, float("nan"), float("-inf"))
        ],
    ]
    vectors = [
        *base_vectors * 2,
        *[[factor * x for x in base_vectors[0]] for factor in (3, -1)],
        *invalid_vectors,
    ]
    responses = [
        _make_edge_case_response(rng, response_id, ids) for response_id in range(60)
    ]
    write_tables(
        output_dir,
        po_lines=lines,
        po_line_changes=changes + rng.sample(changes, 10),
        extract_files=make_edge_case_files(),
        cluster_labels=[
            {
                "line_no": line_no,
                "rec_id": rng.choice([*ids, "X1", "X2"]),
                "ps_product_id": rng.choice(labels),
            }
            for line_no in rng.sample(range(400), 400)
        ],
        line_vectors=[
            {"rec_id": rec_id, "embedding": rng.choice(vectors)}
            for rec_id in [*ids[10:-1], "R901"]
        ],
        index_responses=responses + rng.sample(responses, 6),
        search_requests=[
            _make_edge_case_request(rng, request_id, vectors, labels)
            for request_id in range(60)
        ],
        lookup_requests=[
            {
                "lookup_id": lookup_id,
                "vendor_style": rng.choice(
                    [None, "", " kt0 ", "0", "7-", "_", "%", "KT00417", "é"]
                ),
                "vendor_name": rng.choice([None, None, " ", "mills", "MÖ", "'s", "l"]),
                "max_rows": rng.choice([None, None, 0, 1, 100, 101]),
            }
            for lookup_id in range(50)
        ],
        change_vectors=[
            {"change_id": change_id, "embedding": rng.choice(vectors)}
            for change_id in range(10, 130)
        ],
    )


def make_edge_case_files() -> list[dict]:
    def make_csv_record(rec_id: str, description: str) -> str:
        return ",".join(
            line(rec_id, product_description=description)[name] or ""
            for name in PART_COLUMNS
        )

    unquoted = make_csv_record("R11", " MUG \\ ")
    quoted = make_csv_record("R12", '"12"" WOK, ""RED""\nLID"')
    ragged_records = [
        unquoted + ",extra,more",
        "IMPORT,short",
        '""',
        "  ",
        "#1,,",
        make_csv_record("R13", '"a,b\r\n\r\nc\\"'),
    ]
    csv_texts = [
        "\n".join([HEADER, unquoted, quoted, unquoted]),
        "\r\n".join([",".join(PART_COLUMNS), quoted, "", unquoted, ""]),
        "\n".join(
            [
                ",".join(f'"{name}"' for name in HEADER.split(",")),
                *ragged_records,
                "",
                "",
            ]
        ),
        "\n".join(
            [
                HEADER.replace(
                    "c7_VENDOR_NAME,c8_VENDOR_STYLE", "c8_VENDOR_STYLE,c7_VENDOR_NAME"
                ),
                unquoted,
                quoted,
            ]
        ),
        "\n".join([HEADER + ",PS_PRODUCT_ID", unquoted + ",C1"]),
        unquoted,
        HEADER,
        "\r\n\n",
        "",
        None,
    ]
    return [
        {
            "file_id": 20 - number,
            "file_name": f"part_{number % 8}.csv",
            "received_at": START,
            "csv_text": text,
        }
        for number, text in enumerate(csv_texts)
    ]


def _make_edge_case_line(rng: random.Random, rec_id: str | None, labels: list) -> dict:
    words = [
        "GLAZED",
        "glazed",
        "MUG",
        "MUG",
        "CRÈME",
        "Straße",
        '12"',
        "RED",
        "工房",
        "TALL\nLID",
        "\U0001f381",
    ]
    description = " ".join(rng.choices(words, k=rng.randint(1, 6)))
    choices = {
        "ps_product_id": labels,
        "confidence_score": ["1.0"] * 20
        + [" 1.0 ", "1", "", None, "1.", ".9", "-1", "None", "1.0\n", "٣"],
        "vendor_name": ["ORVEL MILLS"] * 4
        + [" ORVEL MILLS ", "Orvel Mills", "ZEFU MÖBEL", "ST. BRISKO'S", "N/A"],
        "vendor_style": [
            "KT00417",
            "KT00417-RED",
            "KT00418",
            "KT0041",
            "KT0",
            "KT00",
            "K_00417",
            "KTÉ0417",
            "7",
            "-",
        ],
        "product_description": [description] * 9 + ["***", "A | banner: B", None],
        "department_description": ["HOME"] * 5 + ["nan", "HOME\t"],
        "class_name": ["CORE MUG"] * 4 + ["DNU MUG", " DNU MUG", "dnu mug", "."],
        "category_name": [None] * 3 + ["OLDNUMBER", " "],
        "buyer_name": [None, "NONE", "TUSAL FIROKIL"],
        "import_domestic": [
            "IMPORT",
            " import ",
            "DOMESTIC",
            "Domestic",
            "TRANSFER",
            None,
        ],
        "export_country": ["PRT", "VNM", "prt", "PORT NEVER", " None ", ""],
        "source_region": [
            "WEB",
            "WEB",
            "ISLES",
            "NORTH",
            "MAINLAND",
            "OVERSEAS",
            "042",
            "web",
            None,
        ],
        "banner": ["QUILLET", "ORVEL'S", "null"],
        "department_num": ["007", "007", "7", None],
        "class_num": ["010", "010", "011", "NA"],
        "po_mstr_num": ["001", " 001", "002", "n/a"],
        "lp_yyyy_mm": ["2025-01", "2025-02", ""],
    }
    return line(
        rec_id, **{name: rng.choice(values) for name, values in choices.items()}
    )


def _make_edge_case_response(rng: random.Random, response_id: int, ids: list) -> dict:
    query_rec_id = rng.choice(ids)
    hits = [
        {"rec_id": rec_id, "score": rng.random()}
        for rec_id in [query_rec_id, *rng.choices(ids, k=12)]
    ] + [None]
    return {
        "response_id": response_id,
        "asked_at": START + timedelta(hours=response_id),
        "index_variant": rng.choice(["full", "dedupe", "FULL"]),
        "query_type": rng.choice(["ANN", "HYBRID", None]),
        "rec_id": query_rec_id,
        "hits": rng.choice(
            [None, [], hits[:2], hits, hits[1:2] * 6, rng.choices(hits, k=14)]
        ),
    }


def _make_edge_case_request(
    rng: random.Random, request_id: int, vectors: list, labels: list
) -> dict:
    conditions = [
        ("source_region", ["WEB"]),
        ("source_region", ["ISLES", "WEB", "WEB", "", None]),
        ("source_region", [" WEB"]),
        ("banner", ["ORVEL'S"]),
        ("export_country", ["PRT"]),
        ("class_num", None),
        ("colour", [""]),
        ("colour", ["RED"]),
        (None, ["WEB"]),
    ]
    filters = [
        {"field_name": name, "allowed": allowed} for name, allowed in conditions
    ] + [None]
    unmatched_query = "unheard" if request_id % 2 else "class_name: "
    return {
        "request_id": request_id,
        "query_text": rng.choice(
            [
                "glazed MUG mug",
                "kt00417",
                "vendor_name: crème 工房",
                "prt",
                unmatched_query,
                "",
                None,
            ]
        ),
        "embedding": rng.choice(vectors),
        "top_k": rng.choice([None, 0, -1, 1, 3, 3, 25, 2**31 - 1]),
        "query_type": rng.choice(["ANN", "HYBRID", "ann", None]),
        "index_variant": rng.choice(["full", "full", "dedupe", "FULL", None]),
        "filters": rng.choice(
            [None, [], rng.sample(filters, 1), rng.sample(filters, 2)]
        ),
        "query_cluster_id": rng.choice(labels),
    }
