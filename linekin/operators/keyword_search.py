"""BM25 keyword search (Robertson and Zaragoza, 2009), which matches exact codes that embeddings cannot distinguish.

Some tokens appear in a quarter of all products, so joining queries to postings on every token would pair each query
with most of the catalogue. The search uses lossless MaxScore pruning instead (Turtle and Flood, 1995). A first pass
scores the entries that contain a query's rarest tokens. Its k-th best score is a lower bound on the final top-k scores.
The most frequent tokens cannot reach that threshold even when combined, so only the remaining tokens are joined.

Even so, each token produces a pair for every query and entry that contain it. Hot tokens are therefore scored in tiles,
which take one row per query and per entry and return only each query's top matches. Their pairs are never shuffled.

Term statistics always cover the whole variant, regardless of a query's filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    log1p,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from linekin.functions.text import token_hashes
from linekin.operators import kernels
from linekin.operators.filters import CONDITIONS, passes
from linekin.operators.joins import Measured, join_spread
from linekin.operators.tiles import merge_top_k_matches, tile_matches
from linekin.sources.scratch import materialize
from linekin.spec import RANK, TOKENS, VARIANT, MatchSpec

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6
# Stored postings are sorted into this many token hash buckets, so a search reads only the buckets it needs.
TOKEN_BUCKETS = 4096
# A token is hot if it produces more than this many query-entry pairs.
CROWDED_PAIRS = 300
# Up to this many pairs across all hot tokens, a plain join is faster than tiling.
MAX_JOINED_PAIRS = 250_000

_SEEDS_PER_HIT = 4
# Additional tokens are used as seeds while the total postings exceed the seed target by at most this many.
_EXTRA_SEEDS = 30
_TERM_KEY = [VARIANT, "token"]
_HOT_TOKEN_KEY = [*_TERM_KEY, CONDITIONS]
_TERM_FREQUENCY_SQL = f"size({TOKENS}) - size(array_remove({TOKENS}, token))"


@dataclass(frozen=True)
class KeywordIndex:
    """An inverted index of ``postings``, with each variant's entry count and mean entry length in ``totals``."""

    postings: DataFrame
    totals: Mapping[str, tuple[int, float]]

    @classmethod
    def of(cls, entries: DataFrame, spec: MatchSpec) -> KeywordIndex:
        """Build an index whose postings are recomputed on every read, for entries that are searched only once."""
        totals = entries.groupBy(VARIANT).agg(struct(count("*"), avg(size(TOKENS))))
        return cls(
            postings(entries, [VARIANT, spec.id_col, *spec.filter_fields]),
            dict(totals.collect()),
        )

    def total(self, position: int) -> Column:
        """Return the entry count (``position`` 0) or mean entry length (``position`` 1) of each row's variant."""
        cases = [
            when(col(VARIANT) == variant, stats[position])
            for variant, stats in self.totals.items()
        ]
        return coalesce(*cases, lit(1.0))


def postings(entries: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per entry and distinct ``token``, with the counts needed for BM25 and any ``keep`` columns.

    Sorting makes duplicate tokens adjacent, so only repeated tokens need an array lookup to get their frequency.
    """
    num_repeats = size(TOKENS) - size(array_distinct(TOKENS))
    sorted_tokens = entries.withColumns(
        {"in_order": sort_array(TOKENS), "repeats": num_repeats}
    )
    occurrences = sorted_tokens.select(
        "*", posexplode_outer("in_order").alias("token_no", "token")
    )
    run_length = "if(token = get(in_order, token_no - 1), token_no + 2 - array_position(in_order, token), 1)"
    return occurrences.filter("NOT token <=> get(in_order, token_no + 1)").selectExpr(
        "token",
        *[f"`{name}`" for name in keep if name in entries.columns],
        f"bigint({run_length}) AS term_count",
        "bigint(size(in_order)) AS text_length",
        "repeats",
    )


def cluster_by_token(postings_df: DataFrame) -> DataFrame:
    """Sort postings by token bucket within each partition, so searches can skip most of each stored file."""
    return postings_df.withColumn("token_bucket", _token_bucket()).sortWithinPartitions(
        "token_bucket"
    )


def with_document_frequencies(df: DataFrame) -> DataFrame:
    """Add ``product_frequency``, the number of entries that contain the token, to each posting."""
    return join_spread(
        df, df.groupBy("token").agg(count("*").alias("product_frequency")), ["token"]
    )


def match_keywords(
    queries: Measured,
    entries: DataFrame,
    index: KeywordIndex,
    spec: MatchSpec,
    hit_columns: Sequence[str],
) -> DataFrame:
    """Return a superset of each query's top ``depth`` matches among the entries that pass its filter."""
    query_tokens = queries.rows.select(
        "query_id", "depth", CONDITIONS, VARIANT, explode(TOKENS).alias("token")
    )
    postings_df = index.postings
    if "token_bucket" in postings_df.columns:
        buckets = [
            bucket
            for (bucket,) in query_tokens.select(_token_bucket()).distinct().collect()
        ]
        postings_df = postings_df.filter(
            f"token_bucket IN ({', '.join(map(str, buckets))})"
        )
    profiles = Measured(
        _build_query_profiles(
            query_tokens,
            postings_df.join(queries.side(query_tokens), _TERM_KEY, "left_semi"),
            index,
        )
    )
    passes_filter = (
        passes(spec.filter_fields) if queries.figures["has_filters"] else lit(True)
    )

    def find_matches(
        query_profiles: DataFrame, term_predicate: str, candidate_predicate: str
    ) -> DataFrame:
        probes = (
            query_profiles.selectExpr("*", "inline(terms)")
            .drop("terms")
            .filter(term_predicate)
        )
        hot_tokens = _find_hot_tokens(probes)
        needs_tiles = hot_tokens.figures["pairs"] > MAX_JOINED_PAIRS
        join_probes = (
            probes.join(hot_tokens.side(), _HOT_TOKEN_KEY, "left_anti")
            if needs_tiles
            else probes
        )
        candidates = (
            postings_df.join(profiles.side(join_probes.drop("idf_of")), _TERM_KEY)
            .filter(passes_filter)
            .groupBy("query_no", spec.id_col)
            .agg(expr(f"{candidate_predicate} AS may_rank"))
            .filter("may_rank")
            .drop("may_rank")
        )
        if needs_tiles:
            candidates = candidates.union(
                _top_k_for_hot_tokens(probes, entries, hot_tokens, passes_filter, spec)
            ).distinct()
        matched = entries.join(Measured(candidates).side(), spec.id_col).withColumn(
            TOKENS, token_hashes(TOKENS)
        )
        pairs = matched.join(profiles.side(), ["query_no", VARIANT]).filter(
            passes_filter
        )
        return pairs.select(
            "query_id", "depth", *hit_columns, explode(_bm25_score()).alias("score")
        )

    seed_profiles = profiles.rows.withColumn("floor", lit(0.0))
    seed_matches = merge_top_k_matches(
        find_matches(seed_profiles, "is_seed", "count(*) > 0"),
        [],
        queries.figures["max_depth"],
    )
    thresholds = seed_matches.filter(f"{RANK} = depth").selectExpr(
        "query_id", f"score - 1e-{SCORE_DECIMALS} AS floor"
    )
    bounded_profiles = profiles.rows.join(
        profiles.side(thresholds), "query_id", "left"
    ).fillna({"floor": 0.0})
    bounded_profiles = bounded_profiles.selectExpr(
        "*",
        "filter(terms, term -> term.reach < floor).idf AS unjoined",
        "aggregate(unjoined, 0D, (total, idf) -> total + idf) AS unjoined_sum",
        "nvl(array_max(unjoined), 0) AS unjoined_most",
    )
    # The upper bound assumes an entry contains every pruned token and that all its repeats are of the rarest one.
    # Hot tokens can be left out of the bound: an entry that contains one is fully scored in that token's tiles.
    tf1_weight = _tf_saturation_sql("1")
    tf2_weight = _tf_saturation_sql("2")
    upper_bound = f"unjoined_sum * {tf1_weight} + repeats * unjoined_most * ({tf2_weight} - {tf1_weight})"
    can_reach_threshold = f"sum(idf * {_tf_saturation_sql('term_count')}) + max({upper_bound} - floor) >= 0"
    return find_matches(
        materialize(bounded_profiles), "reach >= floor", can_reach_threshold
    )


def _find_hot_tokens(probes: DataFrame) -> Measured:
    """Return one row per hot token, variant and filter, with the total pair count as the ``pairs`` metric."""
    sizes = probes.groupBy(*_HOT_TOKEN_KEY).agg(
        count("*").alias("left_rows"), F.max("holders").alias("right_rows")
    )
    num_pairs = col("left_rows") * col("right_rows").cast("double")
    hot_tokens = sizes.filter(num_pairs > CROWDED_PAIRS).withColumn(
        "crowd_no", monotonically_increasing_id()
    )
    return Measured(hot_tokens, coalesce(F.sum(num_pairs), lit(0)).alias("pairs"))


def _top_k_for_hot_tokens(
    probes: DataFrame,
    entries: DataFrame,
    hot_tokens: Measured,
    passes_filter: Column,
    spec: MatchSpec,
) -> DataFrame:
    """Return ``query_no`` and entry ID for each query's top ``depth`` entries per hot token it probes."""
    queries = probes.join(hot_tokens.side(), _HOT_TOKEN_KEY).selectExpr(
        *("crowd_no", "query_no AS query_id", "depth", "floor", "mean_length"),
        f"map_keys(idf_of) AS {TOKENS}",
        "map_values(idf_of) AS idfs",
    )
    items = (
        entries.withColumn("token", explode(array_distinct(TOKENS)))
        .join(hot_tokens.side(), _TERM_KEY)
        .filter(passes_filter & isnotnull(spec.id_col))
        .select("crowd_no", spec.id_col, token_hashes(TOKENS).alias(TOKENS))
    )
    scorer = kernels.bm25_scorer(K1, B)
    matches = tile_matches(
        queries,
        items,
        ["crowd_no"],
        scorer,
        SCORE_DECIMALS,
        [spec.id_col],
        sizes=hot_tokens.rows,
    )
    return matches.select(col("query_id").alias("query_no"), spec.id_col)


def _build_query_profiles(
    query_tokens: DataFrame, postings_df: DataFrame, index: KeywordIndex
) -> DataFrame:
    """Return one row per query with the IDFs of its indexed tokens (``idf_of``) and pruning metadata (``terms``).

    ``reach`` is an upper bound on the combined score of a token and all more frequent ones. ``is_seed`` marks
    the rarest tokens, enough to retrieve several times ``depth`` candidates. ``query_no`` is a surrogate key
    for ``query_id``, which may be a long string.
    """
    term_stats = (
        postings_df.withColumn("mean_length", index.total(1))
        .groupBy(*_TERM_KEY, "mean_length")
        .agg(
            count("*").alias("holders"),
            expr(f"max({_tf_saturation_sql('term_count')}) AS peak"),
        )
        .withColumn(
            "idf",
            log1p((index.total(0) - col("holders") + 0.5) / (col("holders") + 0.5)),
        )
    )
    doc_freq_window = Window.partitionBy("query_id").orderBy("holders", "token")
    suffix_window = doc_freq_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    cum_postings = F.sum("holders").over(doc_freq_window)
    target = _SEEDS_PER_HIT * col("depth")
    term = struct(
        "token",
        "idf",
        "holders",
        F.sum(col("idf") * col("peak")).over(suffix_window).alias("reach"),
        (
            (cum_postings - col("holders") < target)
            | (cum_postings <= target + _EXTRA_SEEDS)
        ).alias("is_seed"),
    )
    return (
        query_tokens.join(term_stats, _TERM_KEY)
        .withColumn("term", term)
        .groupBy("query_id", VARIANT, "depth", CONDITIONS, "mean_length")
        .agg(collect_list("term").alias("terms"))
        .withColumn("idf_of", map_from_arrays(token_hashes("terms.token"), "terms.idf"))
        .withColumn("query_no", monotonically_increasing_id())
    )


def _bm25_score() -> Column:
    """Return an entry's BM25 score as a single-element array, or an empty array if no query token matches."""
    term_score = (
        f"idf_of[token] * {_tf_saturation_sql(_TERM_FREQUENCY_SQL, f'size({TOKENS})')}"
    )
    return expr(f"""aggregate(
            array_intersect({TOKENS}, map_keys(idf_of)), 0D, (total, token) -> total + {term_score},
            total -> if(total > 0, array(round(total, {SCORE_DECIMALS})), array())
        )""")


def _tf_saturation_sql(term_freq: str, length: str = "text_length") -> str:
    return f"({K1 + 1}D / (1 + {K1}D * ({1 - B}D + {B}D * {length} / mean_length) / ({term_freq})))"


def _token_bucket() -> Column:
    return pmod(F.hash("token"), lit(TOKEN_BUCKETS))
