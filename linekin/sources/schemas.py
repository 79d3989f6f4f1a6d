"""Explicit schemas for all inputs. Schema inference is avoided because it would strip leading zeros from codes."""

from __future__ import annotations

from collections.abc import Iterable

# The columns of a delivered CSV part, in file order.
PART_COLUMNS = (
    "import_domestic",
    "channel",
    "po_pre_num",
    "po_mstr_num",
    "sku",
    "vendor_name",
    "vendor_style",
    "product_description",
    "department_num",
    "department_description",
    "lp_yyyy_mm",
    "total_current_units",
    "total_original_units",
    "total_ordered_units",
    "export_country",
    "buyer_name",
    "banner",
    "vendor_number",
    "master_vendor_number",
    "con_can_date",
    "class_name",
    "category_name",
    "po_create_date",
    "source_region",
    "dc_num",
    "buyer_code",
    "rec_id",
    "confidence_score",
    "class_num",
    "category_num",
)
# The columns of the extract: the part columns plus the cluster label, which is delivered separately.
LINE_COLUMNS = (*PART_COLUMNS, "ps_product_id")


def string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema with every column as a nullable string."""
    return ", ".join(f"`{name}` string" for name in columns)


PART_SCHEMA = string_schema(PART_COLUMNS)
LINE_SCHEMA = string_schema(LINE_COLUMNS)
CHANGE_SCHEMA = f"change_id bigint, change_type string, committed_at timestamp, arrived_at timestamp, {LINE_SCHEMA}"
FILE_SCHEMA = "file_id bigint, file_name string, received_at timestamp, csv_text string"
LABEL_SCHEMA = "line_no bigint, rec_id string, ps_product_id string"
VECTOR_SCHEMA = "rec_id string, embedding array<float>"
CHANGE_VECTOR_SCHEMA = "change_id bigint, embedding array<float>"
RESPONSE_SCHEMA = (
    "response_id bigint, asked_at timestamp, index_variant string, query_type string, rec_id string, "
    "hits array<struct<rec_id: string, score: double>>"
)
FILTERS_TYPE = "array<struct<field_name: string, allowed: array<string>>>"
SEARCH_REQUEST_SCHEMA = (
    "request_id bigint, query_text string, embedding array<float>, top_k int, query_type string, "
    f"index_variant string, filters {FILTERS_TYPE}, query_cluster_id string"
)
LOOKUP_REQUEST_SCHEMA = (
    "lookup_id bigint, vendor_style string, vendor_name string, max_rows int"
)
