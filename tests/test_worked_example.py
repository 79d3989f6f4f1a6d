"""Check reports on nine synthetic lines against manually calculated results."""

from __future__ import annotations

import pytest

from linekin.queries import clusters, evaluation, matching, profiles, retrieval, tables
from tests.comparison import in_order, collect_sorted_rows
from tests.made_up import START, line, write_tables

ORVEL = "ORVEL MILLS"
ZEFU = {"vendor_name": "ZEFU", "ps_product_id": "C3", "class_num": "011"}
# R1, R2, R3 and R7 share a text. R4 adds a suffix to their style and shares R8's description. R9 has shifted columns.
LINES = [
    line("R1", po_mstr_num="1"),
    line("R2", po_mstr_num=" 1", source_region="ISLES"),
    line("R3", po_mstr_num="2", ps_product_id="C2"),
    line("R4", vendor_style="KT00417-RED", product_description="RED MUG"),
    line("R5", **ZEFU, product_description="IRON WOK", class_name="DNU WOK"),
    line(
        "R6",
        **ZEFU,
        vendor_style="W9",
        product_description="PAN",
        import_domestic="DOMESTIC",
        export_country="PORT",
    ),
    line("R7", ps_product_id=None, buyer_name="N/A"),
    line("R8", vendor_style="ZZ1", product_description="RED MUG", ps_product_id="C4"),
    line("R9", confidence_score="R9"),
]
LABELS = zip(["R1", "R1", "R2", "R3", "R4", "R5", "R6", " ", "R99"], "XYYY ZZXX")
VECTORS = {
    **dict.fromkeys(["R1", "R2", "R3", "R4", "R6", "R99"], [1.0] * 32),
    "R5": [0.0] * 32,
    "R7": [1.0],
}
RESPONSES = {"R1": ["R1", "R2", "R4", "R5"], "R5": ["R1", "R2", "R3", "R6"]}
MUG_STYLES = ["KT00417", "KT00417-RED", "ZZ1"]
CONSTANT_FIELDS = ("export_country", "import_domestic", "department_num", "class_num")

# The expected rows omit the embed_text and first_text columns.
EXPECTED = {
    clusters.ambiguous_label_texts: [("C1", 2, "R1", True), ("C2", 1, "R3", False)],
    clusters.cluster_shape_profile: [(7, 4, 1.75, 3, 0.5, 1.5, 0.5)],
    clusters.cluster_slot_distribution: [
        (1, 4, 2, 2, 0.5, 1.0),
        *[(k, 4, 2, 0, 0.0, 1 / k) for k in range(2, 11)],
    ],
    clusters.style_key_purity: [(2, 0, 2, 0.0, 5, 1, 2)],
    clusters.style_keys_spanning_clusters: [(ORVEL, "KT00417", 2, 3, "C1", 1)],
    clusters.styles_reused_across_vendors: [("KT00417", 2, 5, 3)],
    clusters.loose_clusters: [("C1", 2, 5, 2, 1), ("C3", 2, 2, 2, 0)],
    clusters.cluster_label_crosswalk: [
        ("C1", "X", 1, 2, 1, "split", True),
        ("C1", "Y", 1, 2, 2, "regrouped", False),
        ("C2", "Y", 1, 1, 2, "merged", True),
        ("C3", "Z", 2, 2, 2, "same", True),
    ],
    profiles.text_duplication_profile: [(8, 5, 4, 1, 3 / 8, 4 / 8)],
    profiles.most_repeated_texts: [
        (1, 4, 2, 0, 4 / 8),
        *[(rank, 1, 0, 0, 1 / 8) for rank in range(2, 6)],
    ],
    profiles.dnu_marker_counts: [
        ("class_name", 1, 1, 1 / 8),
        ("category_name", 0, 0, 0.0),
    ],
    profiles.placeholder_census: [("buyer_name", "N/A", 1)],
    profiles.label_coverage: [
        ("shifted", 1, 1 / 9),
        ("absent_from_file", 2, 2 / 9),
        ("blank_label", 1, 1 / 9),
        ("labelled", 5, 5 / 9),
    ],
    profiles.label_file_audit: [(9, 1, 1, 7, 1, 1, 1, 3)],
    profiles.index_coverage: [
        ("R5", "zero"),
        ("R7", "wrong_length"),
        ("R8", "missing"),
        ("R99", "orphan"),
    ],
    profiles.irregular_filter_values: [("export_country", "PORT", 1, "R6")],
    profiles.export_country_by_gate: [
        ("IMPORT", 7, 0, 7, 0, 0.0, 0),
        ("DOMESTIC", 1, 0, 0, 1, 0.0, 1),
    ],
    profiles.dedupe_filter_loss: [
        ("source_region", 5, 1, 1, 1),
        ("banner", 0, 0, 0, 0),
        *[(name, 5, 0, 0, 0) for name in CONSTANT_FIELDS],
    ],
    tables.dedupe_audit: [(8, 5, 5, 5, 1, 1.6, True)],
    evaluation.score_responses: [
        (0, 2, 1, 1, 1, 1.0, True, True),
        (1, 3, 0, 1, 1, 0.0, False, False),
    ],
    evaluation.response_metrics: [("full", "ANN", 2, 0.5, 0.5, 0.5, 1, 1, 2, 2, 1)],
    evaluation.duplicate_crowding: [("full", 2, 8, 3, 3 / 8, 0)],
    retrieval.lookup_products: [
        (1, 1, "R1", "C1", ORVEL, "KT00417", 4, 2),
        (1, 2, "R4", "C1", ORVEL, "KT00417-RED", 1, 2),
        (1, 3, "R5", "C3", "ZEFU", "KT00417", 1, 1),
    ],
    matching.block_profile: [
        ("007", "010", 6, 3, 3, 0.75),
        ("007", "011", 2, 2, 1, 0.25),
    ],
    matching.fill_missing_labels: [("R7", ORVEL, "KT00417", "C1", 2, 3)],
    matching.resolve_product_identities: [
        *[(rec_id, "R1", 3, 6) for rec_id in ("R1", "R4", "R8")],
        *[(rec_id, rec_id, 1, 1) for rec_id in ("R5", "R6")],
    ],
    matching.resolution_quality: [(5, 3, 2, 1, 1 / 3, 0.5, 1, 1)],
    matching.build_product_master: [
        (
            "R1",
            ORVEL,
            "KT00417",
            "GLAZED MUG",
            "HOME",
            "CORE MUG",
            None,
            "C1",
            MUG_STYLES,
            3,
            6,
            2,
        ),
        (
            "R5",
            "ZEFU",
            "KT00417",
            "IRON WOK",
            "HOME",
            "DNU WOK",
            None,
            "C3",
            ["KT00417"],
            1,
            1,
            0,
        ),
        ("R6", "ZEFU", "W9", "PAN", "HOME", "CORE MUG", None, "C3", ["W9"], 1, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("example")
    response_metadata = {"asked_at": START, "index_variant": "full"}
    write_tables(
        data_dir,
        po_lines=LINES,
        cluster_labels=[
            {"line_no": n, "rec_id": key, "ps_product_id": label}
            for n, (key, label) in enumerate(LABELS)
        ],
        line_vectors=[
            {"rec_id": rec_id, "embedding": vector}
            for rec_id, vector in VECTORS.items()
        ],
        index_responses=[
            {
                "response_id": n,
                "rec_id": query_rec_id,
                "hits": [{"rec_id": hit} for hit in hits],
                **response_metadata,
            }
            for n, (query_rec_id, hits) in enumerate(RESPONSES.items())
        ],
        lookup_requests=[{"lookup_id": 1, "vendor_style": " kt00417"}],
    )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, example_dir, query):
    assert collect_sorted_rows(
        query(spark, example_dir).drop("embed_text", "first_text")
    ) == in_order(EXPECTED[query])
