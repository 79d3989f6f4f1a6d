from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq
import pytest

from linekin.llm.exact_dedup import KEY_BITS, find_exact_duplicates
from linekin.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from tests.comparison import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_documents, random_text


def connect_with_documents(arrow_table) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.register("documents", arrow_table)
    return connection


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [random_text(rng, 6) for _ in range(300)]
    variants = [
        "Mug",
        "mUG",
        "mug ",
        "Émile",
        "émile",
        "ÉMILE",
        "K",
        "\u212a",
        "İ",
        "i",
        "",
        None,
    ]
    return documents(
        spark,
        rng.sample([*texts, *texts[:40], *variants, *["the hot text"] * 200], 552),
    )


def test_query_matches_reference_sql(spark, medium_dir):
    result = exact_copies(spark, medium_dir).toArrow()
    assert False in result["kept"].to_pylist()
    assert_same_rows(
        result,
        connect_with_documents(pq.read_table(f"{medium_dir}/documents.parquet")),
        EXACT_DUPLICATES_SQL,
    )


@pytest.mark.parametrize("key_bits", [2, 9])
def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(
    corpus, tmp_path, key_bits
):
    result = find_exact_duplicates(corpus, str(tmp_path / "index"), key_bits=key_bits)
    assert_same_rows(
        result, connect_with_documents(corpus.toArrow()), EXACT_DUPLICATES_SQL
    )
    entries = pq.read_table(tmp_path / "index" / "buckets").to_pylist()
    assert max(entry["link"] for entry in entries) > 1
    assert (
        len({(entry["key"], entry["link"]) for entry in entries})
        == len(entries)
        == result.filter("kept").count()
    )


def test_overflowing_buckets_split_into_disjoint_key_ranges(corpus, tmp_path):
    result = find_exact_duplicates(corpus, str(tmp_path / "index"), bucket_keys=20)
    assert_same_rows(
        result, connect_with_documents(corpus.toArrow()), EXACT_DUPLICATES_SQL
    )
    directory = (
        pq.read_table(tmp_path / "index" / "directory").sort_by("slot").to_pydict()
    )
    global_depth = max(directory["local_depth"])
    assert (
        directory["slot"] == list(range(2**global_depth))
        and min(directory["local_depth"]) < global_depth
    )
    for bucket, local_depth in zip(directory["bucket"], directory["local_depth"]):
        (file,) = (tmp_path / "index" / "buckets" / f"bucket={bucket}").glob(
            "*.parquet"
        )
        keys = pq.ParquetFile(file).read()["key"].to_pylist()
        assert len(keys) <= 20 and keys == sorted(keys)
        assert directory["bucket"].count(bucket) == 2 ** (global_depth - local_depth)
        assert {
            directory["bucket"][key >> KEY_BITS - global_depth] for key in keys
        } == {bucket}


def test_handles_edge_cases_and_empty_input(spark):
    actual = {
        row.doc_id: row[1:4]
        for row in find_exact_duplicates(make_edge_case_documents(spark)).collect()
    }
    singletons = {doc_id: (doc_id, 1, True) for doc_id in (-7, 3, 6, 2**62)}
    assert actual == {
        1: (2, 2, False),
        2: (2, 2, True),
        4: (5, 2, False),
        5: (5, 2, True),
        **singletons,
    }
    assert find_exact_duplicates(documents(spark, [])).collect() == []
