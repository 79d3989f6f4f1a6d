"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Both sides are normalised to *templates*: "Tom ran 5 km" and "Ann Lee ran twelve miles" both become
``<name> ran <number> <unit>``. Sliding windows over the templates are joined by hash. Windows with the same offset
between document and item form an alignment, which is *consistent* if it maps equal values to equal values and
distinct names to distinct names.

Windows are hashed and prefiltered map-side, so only those that occur in the benchmark are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from linekin.errors import require_positive, require_fraction
from linekin.llm.corpus import document_texts
from linekin.sources.scratch import stored

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards
    mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons ml l liter liters
    litre litres gallon gallons cup cups second seconds minute minutes hour hours day days week weeks month months
    year years mph kph $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees
""".split()
# Words that are capitalised because they start a sentence, and must not be treated as names.
SENTENCE_STARTERS = """
    After An And As At Before But Each Every Find For He Her His How If In It On She So That The Then There They This
    To We What When Where Which Who Why You
""".split()

# The broadcast prefilter holds one 8-byte hash per window. Larger benchmarks are joined without prefiltering.
MAX_SCREEN_WINDOWS = 10_000_000

_NAME_PART = rf"(?=\p{{Lu}})(?!(?:{'|'.join(SENTENCE_STARTERS)})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}[\p{{L}}\p{{M}}]*+"
_TOKEN_PATTERN = "|".join(
    [
        rf"{_NAME_PART}(?: {_NAME_PART}){{0,3}}",
        r"[\p{L}\p{M}]++",
        r"[0-9](?:[0-9.,/:]*[0-9])?",
        r"[$€£¥](?= ?[0-9])",
        r"(?<=[0-9] ?)[$€£¥%°]",
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.6,
    min_verbatim: int = 13,
    min_item_tokens: int = 4,
) -> DataFrame:
    """Return each document's ``doc_id``, a ``contaminated`` flag and its ``matches`` among the ``benchmark`` items.

    An item (``item_id``, ``text``) matches if consistent alignments cover at least ``min_coverage`` of its tokens, or
    if one alignment has at least ``min_verbatim`` unchanged tokens. Each match contains ``item_id``, ``coverage`` and
    ``verbatim_tokens``. Punctuation and whitespace are ignored, and all-lowercase or all-uppercase copies also match.

    An item shorter than ``window`` must occur in full. Null items and items with fewer than ``min_item_tokens`` tokens
    are not distinctive and are skipped; duplicate items count once. Texts are searched without truncation. Null or
    empty texts are never flagged, and an empty benchmark flags nothing. Rows with a null id are dropped, duplicate ids
    count once and other columns are ignored. Empty input returns no rows.
    """
    require_positive(
        window=window, min_verbatim=min_verbatim, min_item_tokens=min_item_tokens
    )
    require_fraction(min_coverage=min_coverage)
    texts = document_texts(docs)
    item_windows, widths = _item_windows(benchmark, window, min_item_tokens)
    doc_windows = _explode_windows(with_template(texts), widths).selectExpr(
        "doc_id", "start AS doc_start", "hash", "words AS found"
    )
    if item_windows.count() <= MAX_SCREEN_WINDOWS:
        doc_windows = doc_windows.join(
            broadcast(item_windows.select("hash")), "hash", "left_semi"
        )

    covered_count = size(
        _flatten_distinct(collect_set(when(col("consistent"), col("covered"))))
    )
    matches = (
        _aggregate_alignments(doc_windows.join(item_windows, "hash"))
        .groupBy("doc_id", "item_id", "form", "item_tokens")
        .agg(
            (covered_count / col("item_tokens")).alias("coverage"),
            F.max("verbatim_tokens").alias("verbatim_tokens"),
        )
        .filter(
            (col("coverage") >= min_coverage) | (col("verbatim_tokens") >= min_verbatim)
        )
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("coverage").alias("coverage"),
            F.max("verbatim_tokens").alias("verbatim_tokens"),
        )
        .groupBy("doc_id")
        .agg(
            sort_array(
                collect_list(struct("item_id", "coverage", "verbatim_tokens"))
            ).alias("matches")
        )
    )
    return (
        texts.select("doc_id")
        .join(matches, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "matches IS NOT NULL AS contaminated",
            "nvl(matches, array()) AS matches",
        )
    )


def with_template(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with two arrays of equal length: its lowercased ``words`` and their ``template``."""
    tokenised = rows.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    lowercased = tokenised.withColumn(
        "words", transform("tokens", lambda token: lower(token))
    )
    return lowercased.withColumn(
        "template", zip_with("tokens", "words", _canonicalize_token)
    ).drop("tokens")


def _canonicalize_token(token: Column, word: Column) -> Column:
    return (
        when(((word < ":") & (word >= "0")) | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .when((token != word) & token.rlike(f"^{_NAME_PART}"), NAME)
        .otherwise(word)
    )


def _explode_windows(templates: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per window of each width, with its ``start``, ``hash``, and ``words`` and ``template`` slices."""
    start = col("start")
    width = col("width")
    template = col("template")
    hashes = [
        when(
            width == n,
            xxhash64(*[get(template, start + offset) for offset in range(n)]),
        )
        for n in widths
    ]
    # explode_outer prevents Spark from inferring a filter that would tokenise every text a second time.
    starts = explode_outer(sequence(lit(0), greatest(size(template) - width, lit(0))))
    return (
        templates.withColumn("width", explode(lit(list(widths))))
        .withColumn("start", starts)
        .withColumn("hash", coalesce(*hashes, lit(0)))
        .withColumns(
            {name: F.slice(name, start + 1, width) for name in ("words", "template")}
        )
    )


def _item_windows(
    benchmark: DataFrame, window: int, min_item_tokens: int
) -> tuple[DataFrame, list[int]]:
    """Return the windows of every benchmark item and the distinct window widths.

    Name detection depends on capitalisation, so each item also gets a lowercase variant, identified by ``form``.
    """
    variants = benchmark.select(
        "item_id", explode(array("text", lower("text"))).alias("text")
    ).distinct()
    items = with_template(variants.withColumn("form", xxhash64("text"))).withColumn(
        "item_tokens", size("words")
    )
    items = stored(items).filter(col("item_tokens") >= min_item_tokens)
    item_width = least("item_tokens", lit(window))
    widths = sorted(
        width for (width,) in items.select(item_width).distinct().collect()
    ) or [window]
    return (
        stored(_explode_windows(items, widths).filter(col("width") == item_width)),
        widths,
    )


def _aggregate_alignments(hits: DataFrame) -> DataFrame:
    """Compute each alignment's ``covered`` item positions, verbatim token count and ``consistent`` flag."""
    bindings = F.filter(
        arrays_zip("template", "words", "found"),
        lambda token: token["template"] != token["words"],
    )
    is_verbatim = col("words") == col("found")
    positions = sequence("start", col("start") + col("width") - 1)
    return (
        hits.withColumn("bindings", bindings)
        # A window that is nearly all placeholders would match any table of numbers, so require a verbatim match.
        .filter(is_verbatim | (size("bindings") <= 0.75 * col("width")))
        .repartition("doc_id")
        .groupBy(
            "doc_id", "item_id", "form", "item_tokens", col("doc_start") - col("start")
        )
        .agg(
            _flatten_distinct(collect_list(positions)).alias("covered"),
            size(_flatten_distinct(collect_list(when(is_verbatim, positions)))).alias(
                "verbatim_tokens"
            ),
            _flatten_distinct(collect_list("bindings")).alias("bindings"),
        )
        .withColumn("consistent", _is_consistent(col("bindings")))
    )


def _is_consistent(bindings: Column) -> Column:
    """Given distinct bindings, check that each item value has one replacement and that no two names share one."""
    name_bindings = F.filter(bindings, lambda binding: binding["template"] == NAME)
    return _all_distinct(bindings["words"]) & _all_distinct(name_bindings["found"])


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)


def _flatten_distinct(arrays: Column) -> Column:
    return array_distinct(flatten(arrays))
