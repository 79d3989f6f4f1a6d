"""Test document generators. All words, texts and corruptions are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from linekin.llm.corpus import CORPUS_SCHEMAS
from tests.made_up import make_dataframe

SYLLABLES = "ka lo mi ren tu sa vor el din po qua zé ni bar 工 fu".split()
LONG_TEXT = "\n".join(
    " ".join(f"w{line}x{word}" for word in range(20)) for line in range(6_000)
)

# Covers nulls in every column, blank and very long texts, a very long token, duplicate texts and duplicate IDs.
EDGE_CASE_ROWS = [
    {"doc_id": 1, "text": None},
    {"doc_id": 2, "text": "", "lang": "en", "source": ""},
    {"doc_id": 3, "text": " \n\t\n", "lang": "", "source": "web"},
    {
        "doc_id": 4,
        "text": LONG_TEXT,
        "lang": "en",
        "source": "web",
        "n_chars": len(LONG_TEXT),
    },
    {"doc_id": 5, "text": LONG_TEXT, "lang": "en", "source": "web"},
    {"doc_id": 6, "text": "\U0001f381" * 100_000, "lang": "zz"},
    {"doc_id": -7, "text": "one row that was delivered twice"},
    {"doc_id": -7, "text": "one row that was delivered twice"},
    {"doc_id": 2**62, "text": "the first text under this id"},
    {"doc_id": 2**62, "text": "the second text under this id"},
    {"doc_id": None, "text": "a row without an id"},
]
EDGE_CASE_IDS = [-7, 1, 2, 3, 4, 5, 6, 2**62]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    bytes count draw form hash hub key kept label length line position rank row score shard size slot start words
""".split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` random word replacements, insertions or deletions."""
    words = text.split()
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_removed] = [
            f"edit{rng.randrange(10**6)}"
        ] * num_added
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return table(
        spark, "documents", [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(table(spark, "documents", EDGE_CASE_ROWS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns({name: create_map(lit("not"), lit("mine")) for name in names})


def make_labels(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return make_dataframe(
        spark,
        [{"doc_id": doc_id, "label": label} for doc_id, label in labels],
        "doc_id bigint, label int",
    )


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return make_dataframe(spark, records, CORPUS_SCHEMAS[name])
