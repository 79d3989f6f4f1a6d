"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

A line's *source* is the first document that contains it. Each document is aligned with the sources of its rare lines,
and with the source of its rarest line regardless of frequency. A document therefore has fewer candidate sources than
lines, and documents that share a line never need an all-pairs comparison.

A frequent line does not indicate where a document was copied from, so its source is not fetched. It is instead
aligned with the source positions recorded in the line table, which also removes boilerplate and widely quoted passages.

A line's source does not necessarily contain the surrounding block. The shortest runs of lines that qualify as a block
are therefore also matched to the first document that contains the whole run. Every common block is either covered by
such runs or is a single long line, so the removed text does not depend on line frequency.

Alignment operates on *outlines*: the ordered digests and positions of each document's shared lines. Texts are
shuffled at most once, to apply the removals.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linekin.errors import require_positive
from linekin.llm.corpus import document_texts, join_by_id
from linekin.llm.patience import patience_matches, add_moved_matches
from linekin.sources.scratch import stored

_BLOCK_COLUMNS = ("doc_id", "source_id", "first_line", "last_line")
_RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "run": pa.binary(),
        "first_line": pa.int64(),
        "last_line": pa.int64(),
        "needed": pa.bool_(),
    }
)
_OUTLINE_BATCH_SIZE = 256


def remove_repeated_lines(
    docs: DataFrame, min_block_chars: int = 20, max_rare_count: int = 100
) -> DataFrame:
    """Return each document's ``doc_id``, remaining ``text``, ``removed_lines`` count and those lines' ``source_ids``.

    Documents are ordered by id, and the first document that contains a line keeps it. Lines are compared after
    trimming whitespace. A block is a run of lines that are consecutive in both documents, ignoring blank lines. It is
    removed if it has at least ``min_block_chars`` characters, so an isolated "Thanks!" is kept. A line is rare if it
    occurs at most ``max_rare_count`` times; this affects ``source_ids`` but not the output text. Lines repeated only
    within one document are kept.

    Null texts are treated as empty, a document with every line removed is returned with an empty text, and texts are
    processed without truncation. Rows with a null id are dropped, duplicate ids count once and other columns are
    ignored. Empty input returns no rows.
    """
    require_positive(min_block_chars=min_block_chars, max_rare_count=max_rare_count)
    texts = document_texts(docs)
    removals = (
        _find_common_blocks(_find_shared_lines(texts), min_block_chars, max_rare_count)
        .withColumn("position", explode(sequence("first_line", "last_line")))
        .groupBy("doc_id")
        .agg(
            collect_set(col("position").cast("int")).alias("cut"),
            collect_set("source_id").alias("sources"),
        )
    )
    annotated = join_by_id(texts, removals, "left").select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("cut", array()).alias("cut"),
        "sources",
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "cut")
    return annotated.select(
        "doc_id",
        concat_ws(
            "\n", transform(retained_positions, lambda position: col("lines")[position])
        ).alias("text"),
        size("cut").alias("removed_lines"),
        sort_array(coalesce("sources", array())).alias("source_ids"),
    )


def _find_shared_lines(texts: DataFrame) -> DataFrame:
    """Return every occurrence of a line found in multiple documents, with its ``rank`` among the non-blank lines."""
    indexed_lines = transform(
        split("text", "\n"),
        lambda line, i: struct(
            i.alias("position"), trim(line, lit(" \t\r")).alias("text")
        ),
    )
    lines = stored(
        texts.select(
            "doc_id",
            posexplode(F.filter(indexed_lines, lambda line: line["text"] != "")),
        ).selectExpr(
            "doc_id",
            "pos AS rank",
            "col.position",
            "unhex(md5(col.text)) AS line",
            "length(col.text) AS chars",
        )
    )
    sources = (
        lines.groupBy("line")
        .agg(
            F.min(struct("doc_id", "rank")).alias("first"),
            F.max("doc_id").alias("last"),
            count("*").alias("n"),
        )
        .where("first.doc_id < last")
        .selectExpr(
            "line",
            "first.doc_id AS source_id",
            "first.rank AS source_rank",
            "n AS occurrences",
        )
    )
    return stored(lines.join(stored(sources), "line"))


def _find_common_blocks(
    shared_lines: DataFrame, min_block_chars: int, max_rare_count: int
) -> DataFrame:
    """Return the aligned blocks. A task receives each document's outline once, followed by those of its sources."""
    outline = sort_array(
        collect_set(struct("rank", "line", "position", "chars"))
    ).alias("outline")
    outlines = stored(shared_lines.groupBy("doc_id").agg(outline))
    duplicate_lines = shared_lines.where("source_id < doc_id")
    is_rare = col("occurrences") <= max_rare_count
    rarest_line_source = min_by("source_id", struct("occurrences", "source_id"))
    candidate_pairs = duplicate_lines.groupBy("doc_id").agg(
        explode(
            array_union(
                collect_set(when(is_rare, col("source_id"))), array(rarest_line_source)
            )
        ).alias("source_id")
    )
    source_outlines = candidate_pairs.join(
        outlines.withColumnRenamed("doc_id", "source_id"), "source_id"
    )
    frequent_lines = duplicate_lines.where(~is_rare).withColumns(
        {"rank": col("source_rank"), "position": lit(0)}
    )
    return (
        outlines.unionByName(source_outlines, allowMissingColumns=True)
        .unionByName(frequent_lines.groupBy("doc_id", "source_id").agg(outline))
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "source_id")
        .mapInArrow(
            partial(_align_outlines, min_block_chars),
            ", ".join(f"{name} bigint" for name in _BLOCK_COLUMNS),
        )
        .unionByName(_find_repeated_runs(outlines, min_block_chars))
    )


def _find_repeated_runs(outlines: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the shortest runs that also appear in an earlier document, as blocks.

    Runs of directly adjacent long lines are skipped because line alignment already removes them.
    """
    runs = stored(
        outlines.mapInArrow(
            partial(_list_runs, min_block_chars), from_arrow_schema(_RUN_SCHEMA)
        )
    )
    sources = (
        runs.groupBy("run")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.max(when(col("needed"), col("doc_id"))).alias("last"),
        )
        .where("source_id < last")
        .drop("last")
    )
    matched = runs.where("needed").join(stored(sources).hint("shuffle_hash"), "run")
    return matched.where("source_id < doc_id").select(*_BLOCK_COLUMNS)


def _list_runs(
    min_block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_OUTLINE_BATCH_SIZE)
    ):
        run_rows = []
        for row in chunk.to_pylist():
            for run in _shortest_runs(row["outline"], min_block_chars):
                first = run[0]["position"]
                last = run[-1]["position"]
                needs_match = last - first >= len(run) or any(
                    line["chars"] < min_block_chars for line in run
                )
                digest = hashlib.blake2b(
                    b"".join(line["line"] for line in run), digest_size=16
                ).digest()
                run_rows.append((row["doc_id"], digest, first, last, needs_match))
        if run_rows:
            yield pa.record_batch(list(zip(*run_rows)), schema=_RUN_SCHEMA)


def _shortest_runs(outline: list[dict], min_block_chars: int) -> Iterator[list[dict]]:
    """Yield the shortest runs starting or ending at each line with at least two lines and ``min_block_chars``."""
    for _, segment in groupby(
        enumerate(outline), lambda pair: pair[1]["rank"] - pair[0]
    ):
        lines, spans = [line for _, line in segment], set()
        char_offsets = [0, *accumulate(line["chars"] for line in lines)]
        for i in range(len(lines)):
            spans.add(
                (
                    i,
                    max(
                        i + 2,
                        bisect_left(char_offsets, char_offsets[i] + min_block_chars),
                    ),
                )
            )
            spans.add(
                (
                    min(
                        i - 1,
                        bisect_right(
                            char_offsets, char_offsets[i + 1] - min_block_chars
                        )
                        - 1,
                    ),
                    i + 1,
                )
            )
        yield from (
            lines[start:end] for start, end in spans if start >= 0 and end <= len(lines)
        )


def _align_outlines(
    min_block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines_by_digest = {}
    for chunk in (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(_OUTLINE_BATCH_SIZE)
    ):
        block_rows = []
        for row in chunk.to_pylist():
            if row["source_id"] is None:
                lines_by_digest = defaultdict(list)
                for line in row["outline"]:
                    lines_by_digest[line["line"]].append(line)
                continue
            for block in _iter_aligned_blocks(lines_by_digest, row["outline"]):
                if sum(line["chars"] for line in block) >= min_block_chars:
                    block_rows.append(
                        (
                            row["doc_id"],
                            row["source_id"],
                            block[0]["position"],
                            block[-1]["position"],
                        )
                    )
        if block_rows:
            yield pa.record_batch(dict(zip(_BLOCK_COLUMNS, zip(*block_rows))))


def _iter_aligned_blocks(
    lines_by_digest: dict[bytes, list[dict]], source: list[dict]
) -> Iterator[list[dict]]:
    """Yield the runs of a document's lines that align with consecutive lines of ``source``."""
    source_digests = [line["line"] for line in source]
    common = sorted(
        (
            line
            for digest in set(source_digests)
            for line in lines_by_digest.get(digest, ())
        ),
        key=lambda line: line["rank"],
    )
    doc_digests = [line["line"] for line in common]
    matches = add_moved_matches(
        patience_matches(doc_digests, source_digests), doc_digests, source_digests
    )
    for _, run in groupby(
        range(len(common)),
        lambda i: (common[i]["rank"] - i, source[matches[i]]["rank"] - i),
    ):
        yield [common[i] for i in run]
