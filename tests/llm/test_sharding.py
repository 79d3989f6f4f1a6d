from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from linekin import ConfigError
from linekin.llm.queries import stratified_shards
from linekin.llm.sharding import assign_shards, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_IDS, documents, make_edge_case_documents, table

MIXTURE = {"web": 1_201, "books": 500, None: 160, "code": 83, "law": 7}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = Counter(MIXTURE).elements()
    return table(
        spark,
        "documents",
        [{"doc_id": n, "source": source} for n, source in enumerate(sources)],
    )


def assert_balanced_and_contiguous(assignments: list, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(assignments)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_shards_and_shard_prefixes_match_source_mixture(corpus, configured):
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assignments = assign_shards(corpus, 7).collect()
    assert_balanced_and_contiguous(assignments, 7)
    for shard in range(7):
        for prefix_length in (50, len(assignments)):
            counts = Counter(
                row.source
                for row in assignments
                if row.shard == shard and row.slot < prefix_length
            )
            assert all(
                abs(counts[source] - size * counts.total() / len(assignments)) < 2
                for source, size in MIXTURE.items()
            )


def test_order_depends_on_seed_not_partitioning(corpus):
    assignments = collect_sorted_rows(assign_shards(corpus, 4, seed=1))
    assert assignments == collect_sorted_rows(
        assign_shards(corpus.repartition(5), 4, seed=1)
    )
    assert (
        len(
            set(assignments)
            & set(collect_sorted_rows(assign_shards(corpus, 4, seed=2)))
        )
        < 20
    )


def test_single_document_sources_are_distributed_across_shards(spark):
    records = [
        {"doc_id": n, "source": "web" if n % 5 else f"site {n}"} for n in range(2_000)
    ]
    long_tail_docs = assign_shards(table(spark, "documents", records), 4).filter(
        "source != 'web'"
    )
    assert all(
        70 < count < 130
        for count in Counter(row.shard for row in long_tail_docs.collect()).values()
    )


def test_writes_shards_in_slot_order(spark, tmp_path, configured):
    configured("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_shards(
        documents(spark, [f"text {n}" for n in range(90)]), str(tmp_path / "out"), 3
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(30))
        assert all(row["text"] == f"text {row['doc_id']}" for row in rows)


def test_handles_edge_cases_and_empty_input(spark):
    assignments = assign_shards(make_edge_case_documents(spark), 11).collect()
    assert sorted(row.doc_id for row in assignments) == EDGE_CASE_IDS
    assert_balanced_and_contiguous(assignments, 11)
    assert all(row["size"] == {"not": "mine"} for row in assignments)
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ConfigError):
        assign_shards(documents(spark, []), 0)


def test_manifest_lists_every_document(spark, small_dir):
    manifest = stratified_shards(spark, small_dir).collect()
    assert_balanced_and_contiguous(manifest, 8)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    assert {row[:4] for row in manifest} == {
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
