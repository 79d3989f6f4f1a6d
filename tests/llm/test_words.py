from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from linekin.llm import words
from linekin.llm.corpus import deduplicate_by_id
from linekin.llm.text_tasks import map_texts
from tests.llm.made_up import EDGE_CASE_IDS, make_edge_case_documents

TEXTS = st.lists(
    st.text("ab é工\n.", max_size=40) | st.sampled_from(["a" * 17, "a" * 16 + "b"]),
    min_size=1,
)


def split_by_text(values: np.ndarray, bounds: np.ndarray) -> list[list]:
    return [values[start:end].tolist() for start, end in pairwise(bounds)]


def assert_one_to_one(items: list[list], hashes: list[list]) -> None:
    assert list(map(len, items)) == list(map(len, hashes))
    pairs = set(zip(sum(items, []), sum(hashes, [])))
    assert (
        len(pairs)
        == len({item for item, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@given(TEXTS)
def test_words_and_shingles_map_one_to_one_to_hashes(texts):
    tokenized = words.split_words(pa.array(["sliced off", *texts])[1:])
    expected_words = [text.split() for text in texts]
    assert_one_to_one(
        expected_words, split_by_text(tokenized.hashes(), tokenized.bounds)
    )
    trigrams = [
        [tuple(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, 1))]
        for tokens in expected_words
    ]
    assert_one_to_one(
        trigrams,
        split_by_text(*words.hash_shingles(tokenized.hashes(), tokenized.bounds, 3)),
    )


@given(TEXTS)
def test_repeats_are_counted_within_each_text(texts):
    tokenized = words.split_words(pa.array(texts))
    hashes, bounds = words.hash_shingles(tokenized.hashes(), tokenized.bounds, 1)
    expected = {
        start + n: values[:n].count(value)
        for start, values in zip(bounds, split_by_text(hashes, bounds))
        for n, value in enumerate(values)
        if values.count(value) > 1
    }
    assert dict(zip(*words.repeats(hashes, bounds))) == expected


def test_non_ascii_punctuation_separates_words():
    text = "“quoted”—and «so», 工房。x2"
    tokenized = words.split_words(pa.array([text]), keep_punctuation=False)
    tokens = [
        bytes(tokenized.data[start : start + length]).decode()
        for start, length in zip(tokenized.starts, tokenized.lengths)
    ]
    assert tokens == re.findall(r"\w+", text)


def test_chunking_keeps_every_text_intact():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (0, 5_000, 10, 10, 900, 0)]}
    )
    chunks = list(words.chunks(iter([batch[:0], batch]), size=1_000))
    assert len(chunks) > 2 and pa.concat_batches(chunks) == batch


def test_invalid_utf8_is_replaced_before_arrow_conversion(spark):
    # Deliberately corrupted: the byte 0xFF never occurs in valid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert map_texts(invalid_df, lambda texts: [texts], "seen string").first() == (
        "a\ufffdb",
    )


def test_deduplicate_by_id_drops_duplicates_and_null_ids(spark):
    rows = (
        deduplicate_by_id(make_edge_case_documents(spark))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(doc_id for doc_id, _ in rows) == EDGE_CASE_IDS
    assert dict(rows)[2**62] == "the second text under this id"
