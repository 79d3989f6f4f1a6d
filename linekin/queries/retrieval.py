"""Queries that build indexes and serve search and lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, least, lit, size

from linekin.functions.vectors import unit_vector
from linekin.operators import browse, filters
from linekin.operators.entries import with_tokens, with_vectors
from linekin.operators.keyword_search import postings, with_document_frequencies
from linekin.operators.products import products
from linekin.operators.requests import requests_to_queries
from linekin.operators.reshape import union_with_source
from linekin.operators.search import ANN, HYBRID, KEYWORD, expand_hits_to_lines, search
from linekin.operators.search_rows import build_search_rows
from linekin.plans import embed, serve
from linekin.plans.cell_index import CellIndex
from linekin.plans.index import SearchIndex
from linekin.queries.inputs import (
    read_embedded_products,
    read_lines,
    read_products,
    read_search_rows,
    read_vectors,
)
from linekin.sources.inputs import read_input
from linekin.sources.schemas import FILTERS_TYPE
from linekin.sources.scratch import materialize, stored
from linekin.sources.warehouse import Warehouse
from linekin.spec import (
    DEDUPE,
    DEFAULT_SPEC,
    FULL,
    RANK,
    TEXT,
    TOKENS,
    VARIANT,
    VARIANTS,
    VECTOR,
)


def create_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the full and deduplicated indexes, and return their entries with unit vectors."""
    warehouse = _build_indexed_warehouse(spark, data_dir)
    full_entries, dedupe_entries = (
        SearchIndex(warehouse, variant).entries(require_ready=False)
        for variant in VARIANTS
    )
    return full_entries.unionByName(dedupe_entries).select(
        VARIANT,
        "rec_id",
        "ps_product_id",
        TEXT,
        unit_vector(VECTOR).alias("unit_vector"),
    )


def build_keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product postings: each product's tokens and their term frequencies."""
    warehouse = Warehouse.scratch(spark)
    catalogue = materialize(_read_tokenised_products(spark, data_dir))
    entry_count, mean_length = catalogue.agg(count("*"), avg(size(TOKENS))).first()
    table = warehouse.table("product_postings")
    product_postings = with_document_frequencies(
        postings(catalogue, [TEXT]).drop("repeats")
    )
    table.overwrite(product_postings, entry_count=entry_count, mean_length=mean_length)
    return table.read()


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each request against the stored indexes, using its own variant, query type, top-k and filters."""
    warehouse = _build_indexed_warehouse(spark, data_dir)
    requests = read_input(spark, data_dir, "search_requests")
    for variant in VARIANTS:
        SearchIndex(warehouse, variant).store_keywords()
    return serve.answer_requests(warehouse, requests, require_ready=False).drop(
        "ps_product_id"
    )


def search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index both variants with a locally fitted model, search by request text, and return hits with display fields."""
    warehouse = Warehouse.scratch(spark)
    rows = stored(read_search_rows(spark, data_dir))
    embed.fit_and_embed(warehouse, rows)
    for variant, variant_rows in ((FULL, rows), (DEDUPE, products(rows))):
        index = SearchIndex(warehouse, variant)
        index.create_or_sync(variant_rows)
        index.store_keywords()
    hits = serve.answer_by_text(
        warehouse, read_input(spark, data_dir, "search_requests"), require_ready=False
    )
    entry_columns = ["rec_id", "ps_product_id", TEXT, *DEFAULT_SPEC.cleaned_fields]
    return hits.select("request_id", RANK, "score", "cluster_match", *entry_columns)


def keyword_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k products for each request by BM25."""
    return _search_products(
        spark, data_dir, KEYWORD, materialize(_read_tokenised_products(spark, data_dir))
    )


def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k products for each request by exact cosine similarity."""
    return _search_products(
        spark, data_dir, ANN, read_embedded_products(spark, data_dir)
    )


def hybrid_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k products for each request by fusing the keyword and vector rankings."""
    catalogue = with_vectors(
        _read_tokenised_products(spark, data_dir), read_vectors(spark, data_dir)
    )
    return _search_products(spark, data_dir, HYBRID, materialize(catalogue))


def filtered_vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each request's filters, then return the top-k lines by exact cosine similarity."""
    requests = read_input(spark, data_dir, "search_requests")
    serve.store_rejected_requests(Warehouse.scratch(spark), requests)
    queries = requests_to_queries(requests).withColumns(
        {VARIANT: lit(FULL), "query_type": lit(ANN)}
    )
    rows = with_vectors(
        read_search_rows(spark, data_dir), read_vectors(spark, data_dir), required=True
    )
    return _format_request_hits(
        search(queries, union_with_source({FULL: rows}, VARIANT))
    )


def ann_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ANN index and run each request against it."""
    index = CellIndex(Warehouse.scratch(spark))
    index.build(read_embedded_products(spark, data_dir))
    return _format_request_hits(
        index.search(_read_product_queries(spark, data_dir, ANN))
    )


def expand_matches_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source purchase-order lines for each request's nearest product."""
    order_columns = ["po_mstr_num", "po_create_date", "total_ordered_units"]
    queries = _read_product_queries(spark, data_dir, ANN).withColumn(
        "k", least("k", lit(1))
    )
    top_hits = search(
        queries,
        union_with_source({DEDUPE: read_embedded_products(spark, data_dir)}, VARIANT),
    )
    lines = expand_hits_to_lines(
        top_hits, build_search_rows(read_lines(spark, data_dir), carry=order_columns)
    )
    return lines.select(
        col("query_id").alias("request_id"), "product_rec_id", "rec_id", *order_columns
    )


def filter_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request's filters are valid and how many lines match them."""
    return filters.count_filter_matches(
        read_input(spark, data_dir, "search_requests"),
        read_search_rows(spark, data_dir),
    )


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose style and vendor contain each lookup request's terms."""
    return browse.look_up_products(
        read_input(spark, data_dir, "lookup_requests"), read_products(spark, data_dir)
    )


def _build_indexed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    vectors = read_vectors(spark, data_dir)
    full_index, dedupe_index = (SearchIndex(warehouse, variant) for variant in VARIANTS)
    full_index.create_or_sync(read_search_rows(spark, data_dir), vectors)
    dedupe_index.create_or_sync(products(full_index.table.read()), vectors)
    return warehouse


def _read_tokenised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tokens(read_products(spark, data_dir)).select(
        *DEFAULT_SPEC.hit_columns, TOKENS
    )


def _read_product_queries(
    spark: SparkSession, data_dir: str, query_type: str
) -> DataFrame:
    """Read the requests as ``query_type`` queries over all products, ignoring their own variant, type and filters."""
    requests = read_input(spark, data_dir, "search_requests").withColumn(
        "filters", lit(None).cast(FILTERS_TYPE)
    )
    return requests_to_queries(requests).withColumns(
        {VARIANT: lit(DEDUPE), "query_type": lit(query_type)}
    )


def _search_products(
    spark: SparkSession, data_dir: str, query_type: str, catalogue: DataFrame
) -> DataFrame:
    return _format_request_hits(
        search(
            _read_product_queries(spark, data_dir, query_type),
            union_with_source({DEDUPE: catalogue}, VARIANT),
        )
    )


def _format_request_hits(hits: DataFrame) -> DataFrame:
    return hits.select(
        col("query_id").alias("request_id"), RANK, "rec_id", TEXT, "score"
    )
