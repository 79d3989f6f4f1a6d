"""Main text extraction from web pages by removing site boilerplate.

Each page is parsed once into text blocks and hashed subtrees. Spark counts the subtrees per host, and those that
appear on many of a host's pages form its *template*. The count shuffles only digests and uses map-side aggregation,
so it tolerates any skew between hosts. Because a template subtree must appear on a fixed fraction of the pages,
template size does not grow with page count. Each *section* of a host (pages that share their first URL path segment)
has an additional template of its own.

Boilerplate that varies between pages, such as reader comments, cannot be detected by frequency. It is identified by
its markup or its position outside the article. These are also the only signals for hosts with few pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from linekin.errors import require_positive, require_fraction
from linekin.llm.page_outline import (
    BOX,
    FURNITURE,
    Outline,
    Subtree,
    hash_text,
    extract_article_text,
    parse_outline,
)
from linekin.llm.text_tasks import map_texts, materialize_in_small_batches
from linekin.sources.scratch import stored

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
_SECTION_PATTERN = _HOST_PATTERN + r"[^/?#]*(?<!:)/([^/?#]+)"
_OUTLINE_SCHEMA = """
    blocks array<string>, link_chars array<int>,
    subtrees array<struct<digest: bigint, kind: bigint, first: bigint, end: bigint>>, content bigint
"""
_SECTION_KEYS = ["host", "section"]
_PAGE_BATCH_SIZE = 256


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.6,
    min_box_share: float = 0.01,
    min_section_pages: int = 20,
) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. A subtree is removed if it appears on at least ``min_pages`` of its host's pages and at least
    ``min_share`` of them. Short boxes, such as rotating adverts, use ``min_box_share`` instead. Pages with the same
    article count once, so duplicate content is not mistaken for boilerplate. The same fractions apply within a section,
    but a subtree must also appear on ``min_section_pages`` pages, as a few pages under one path may be versions of the
    same article.

    Null or empty HTML yields empty text, and pages are parsed in full regardless of length or depth. A page whose URL
    has no host has no template. Null and duplicate ids get no special handling, extra columns are ignored, and empty
    input returns no rows.
    """
    require_positive(min_pages=min_pages, min_section_pages=min_section_pages)
    require_fraction(min_share=min_share, min_box_share=min_box_share)
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias("host")
    section = regexp_extract(lower("url"), _SECTION_PATTERN, 2).alias("section")
    raw_pages = pages.select("page_id", "url", host, section, col("html").alias("text"))
    outlines = materialize_in_small_batches(
        map_texts(raw_pages, _outline_columns, _OUTLINE_SCHEMA)
    )
    host_templates = stored(
        _detect_templates(outlines, ["host"], min_pages, min_share, min_box_share)
    )
    section_templates = stored(
        _detect_templates(
            outlines,
            _SECTION_KEYS,
            max(min_pages, min_section_pages),
            min_share,
            min_box_share,
        )
    )
    return (
        outlines.drop("content")
        .join(host_templates, "host", "left")
        .join(
            section_templates.withColumnRenamed("template", "section_template"),
            _SECTION_KEYS,
            "left",
        )
        .mapInArrow(
            _extract_article_batches, raw_pages.select("page_id", "url", "text").schema
        )
    )


def _detect_templates(
    outlines: DataFrame,
    group_cols: list[str],
    min_pages: int,
    min_share: float,
    min_box_share: float,
) -> DataFrame:
    """Return the ``template`` subtree digests for each group of pages, omitting groups without a template."""
    distinct_subtrees = expr(
        f"array_distinct(transform(subtrees, t -> struct(t.digest, t.kind IN ({BOX}, {FURNITURE}) AS box)))"
    )
    pages_with_host = outlines.filter("host IS NOT NULL").select(
        *group_cols, "content", distinct_subtrees.alias("subtrees")
    )
    distinct_pages = pages_with_host.groupBy(*group_cols, "content").agg(
        F.min("subtrees").alias("subtrees")
    )
    page_counts = stored(
        pages_with_host.groupBy(*group_cols).agg(
            count_distinct("content").alias("all_pages")
        )
    )
    required_share = when(col("box"), min_box_share).otherwise(min_share)
    return (
        distinct_pages.select(*group_cols, inline("subtrees"))
        .groupBy(*group_cols, "digest")
        .agg(count("*").alias("pages"), bool_and("box").alias("box"))
        .filter(col("pages") >= min_pages)
        .join(page_counts, group_cols)
        .filter(col("pages") >= required_share * col("all_pages"))
        .groupBy(*group_cols)
        .agg(collect_list("digest").alias("template"))
    )


def _outline_columns(html: pa.Array) -> list[pa.Array]:
    outlines = [parse_outline(page) for page in html.to_pylist()]
    element_types = [
        pa.string(),
        pa.int32(),
        pa.struct([(name, pa.int64()) for name in Subtree._fields]),
    ]
    content_hashes = pa.array(
        [hash_text(extract_article_text(outline)) for outline in outlines], pa.int64()
    )
    return [
        *(
            pa.array(column, pa.list_(dtype))
            for column, dtype in zip(zip(*outlines), element_types)
        ),
        content_hashes,
    ]


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in (
        pages
        for batch in batches
        for pages in pa.table(batch).to_batches(_PAGE_BATCH_SIZE)
    ):
        texts, templates = [], {}
        for i, page in enumerate(
            pages.select([*_SECTION_KEYS, *Outline._fields]).to_pylist()
        ):
            if (section_key := (page["host"], page["section"])) not in templates:
                templates[section_key] = set(pages["template"][i].as_py() or ())
                templates[section_key].update(
                    pages["section_template"][i].as_py() or ()
                )
            outline = Outline(
                page["blocks"],
                page["link_chars"],
                [Subtree(**subtree) for subtree in page["subtrees"]],
            )
            texts.append(extract_article_text(outline, templates[section_key]))
        yield pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
