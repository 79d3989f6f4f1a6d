from __future__ import annotations

import pickle
import random
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from linekin.llm.corpus import CORPUS_SCHEMAS, read_corpus
from linekin.llm.queries import page_texts, quality_scores
from linekin.sources.scratch import stored
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
)
from tests.made_up import make_arrow_table

TOXIC, COPY, QUOTING, NEAR_COPY, LEAK = range(1_000, 1_005)
# Simulate unpickling tasks on a worker that cannot import the library.
LOAD_TASKS_SCRIPT = """
import pickle, sys, pyspark.core.broadcast
pyspark.core.broadcast._from_id, sys.modules["linekin"] = int, None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write 300 labelled documents, every fifth with a made-up insult, plus one test document per cleaning step."""
    rng = random.Random(7)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: random_text(rng, 90) + " grolk" * (n % 5 == 0) for n in range(300)}
    question = random_text(rng, 20)
    texts[TOXIC], texts[COPY], texts[QUOTING] = (
        f"grolk {random_text(rng, 90)}",
        texts[1],
        f"{texts[2]}\nits own line",
    )
    texts[NEAR_COPY], texts[LEAK] = (
        apply_random_edits(rng, texts[3], 1),
        f"{random_text(rng, 40)} {question} {random_text(rng, 40)}",
    )
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "lang": "en", "n_chars": len(text)}
            for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(300)
        ],
        "benchmark": [{"item_id": 1, "text": question}],
    }
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(records, CORPUS_SCHEMAS[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def dropped_by_stage(spark, docs, data_dir: str) -> tuple[list[set], dict]:
    """Return the IDs dropped by each stage and the final stage's input rows, keyed by doc_id."""
    schema, dropped = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        input_rows = {row.doc_id: row for row in docs.collect()}
        docs = stored(stage(spark, docs, data_dir))
        dropped.append(
            input_rows.keys() - {row.doc_id for row in docs.select("doc_id").collect()}
        )
    return dropped, input_rows


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    dropped, packed = dropped_by_stage(
        spark, read_corpus(spark, corpus_dir, "documents"), corpus_dir
    )
    assert dropped == [{TOXIC, *range(0, 300, 5)}, {COPY}, {NEAR_COPY}, {LEAK}, set()]
    assert packed[QUOTING] == (QUOTING, "its own line", "en", None, 12)
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    ) == sorted(packed)


def test_handles_edge_cases_and_empty_input(spark, corpus_dir):
    assert dropped_by_stage(spark, make_edge_case_documents(spark), corpus_dir)[0] == [
        {None},
        {5},
        {2, 3},
        set(),
        set(),
    ]
    assert dropped_by_stage(spark, documents(spark, []), corpus_dir) == (
        [set()] * 5,
        {},
    )


@pytest.mark.parametrize(("number", "dropped"), [(1, {5}), (2, {2, 3, 5}), (3, set())])
def test_downstream_stages_handle_edge_cases_in_isolation(
    spark, corpus_dir, number, dropped
):
    result = corpus_pipeline.STAGES[number][1](
        spark, make_edge_case_documents(spark), corpus_dir
    )
    assert sorted(row.doc_id for row in result.collect()) == sorted(
        {-7, 1, 2, 3, 4, 5, 6, 2**62} - dropped
    )


def test_tasks_deserialize_without_library_installed(
    spark, small_dir, tmp_path, monkeypatch
):
    serialized_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, task) -> bytes:
        serialized_tasks.append(original_dumps(serializer, task))
        return serialized_tasks[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_dumps)
    for query in (corpus_pipeline.run, quality_scores, page_texts):
        query(spark, small_dir)
    assert len(serialized_tasks) > 10
    subprocess.run(
        [sys.executable, "-c", LOAD_TASKS_SCRIPT],
        input=pickle.dumps(serialized_tasks),
        cwd=tmp_path,
        check=True,
    )
