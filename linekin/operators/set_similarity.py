"""Exact similarity joins on token sets within blocks, without comparing all pairs in a block.

The score is a weighted sum of Jaccard similarities, one per set column. Candidates come from prefix
filtering (Xiao, Wang, Lin and Yu, 2008), extended here to several weighted sets.

Sort each record's tokens by ascending frequency within its block, and take the first token that two
records share. Their overlap cannot exceed the tokens either has remaining from that position. With u the
remaining fraction of a set, the weighted sum of u must reach the threshold for both records. Tokens that
satisfy this form a record's *probing prefix* (``open_tokens``). Jaccard similarity is bounded by the
harmonic mean of the two records' u / (2 - u), so the weighted sum of that must also reach the threshold
for at least one of them. Tokens that satisfy this form the *indexing prefix* (``is_leading``). Indexing
prefixes contain only a few rare tokens, and only they need to be joined against the probing prefixes.

Records are shuffled by prefix token and scored within each partition. The number of candidate pairs is
quadratic in token frequency, so the pairs themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from linekin.errors import ConfigError
from linekin.functions.text import jaccard, token_hashes
from linekin.operators import kernels
from linekin.operators.joins import (
    PAIRED_ROWS_PER_SLICE,
    Measured,
    adaptive_join,
    join_spread,
)
from linekin.operators.ranking import top_n_per_group
from linekin.operators.tiles import (
    match_small_groups,
    tile_matches,
    with_score_thresholds,
)
from linekin.sources.scratch import materialize
from linekin.spec import RANK

HOT_TOKEN_THRESHOLD = 250

# Token sets take longer to compare than vectors, so their tiles are smaller.
_TILE_ROWS = 4_096
_EPSILON = 1e-6
# Sets whose combined weight is at most this fraction of the threshold cannot produce a match on their own. They are
# excluded from candidate generation: the prefix filter assumes they are equal, and only the final score compares them.
_LOW_WEIGHT_FRACTION = 0.25


class SetSimilarity:
    """Similarity self-join of ``records`` with equal ``block`` columns. ``weights`` is keyed by token set column."""

    def __init__(
        self,
        records: DataFrame,
        block: Sequence[str],
        weights: Mapping[str, float],
        threshold: float,
    ) -> None:
        if threshold <= _EPSILON:
            raise ConfigError(
                "the threshold must be positive: at 0 every pair of a block qualifies"
            )
        self._block = list(block)
        self._weights = dict(weights)
        self._threshold = threshold
        self._parts = _select_high_weight_sets(
            weights, _LOW_WEIGHT_FRACTION * threshold
        )
        hashed_sets = {name: token_hashes(name) for name in weights}
        records = records.dropna(subset=self._block)
        records = materialize(
            records.withColumns(
                {**hashed_sets, "record_no": monotonically_increasing_id()}
            )
        )
        self._columns = records.columns
        self._records = materialize(
            records.join(self._find_open_tokens(records).hint("merge"), "record_no")
        )

    def pairs(self) -> DataFrame:
        """Return every unordered pair that reaches the threshold, as structs ``a`` and ``b`` with their ``score``.

        Two records may share several prefix tokens. To avoid duplicates, a pair is emitted only for the rarest one.
        """

        def jaccard_upper_bound(set_index: int) -> str:
            max_overlap = f"least(x.left_{set_index}, y.left_{set_index})"
            return f"{max_overlap}, x.size_{set_index} + y.size_{set_index} - {max_overlap}"

        pairs = (
            self._meetings()
            .filter("x.record.record_no < y.record.record_no OR NOT y.is_leading")
            .filter(self._may_qualify(jaccard_upper_bound))
            .filter("token = get(array_intersect(x.tokens, y.tokens), 0)")
            .selectExpr("x.record AS a", "y.record AS b")
        )
        a, b = col("a"), col("b")
        for name in self._block:
            pairs = pairs.filter(a[name] == b[name])
        score = sum(
            weight * jaccard(a[name], b[name]) for name, weight in self._weights.items()
        )
        return pairs.select("a", "b", score.alias("score")).filter(
            col("score") >= self._threshold
        )

    def best_matches(
        self,
        id_col: str,
        hit_columns: Sequence[str],
        k: int,
        decimals: int,
        hot_threshold: int = HOT_TOKEN_THRESHOLD,
    ) -> DataFrame:
        """Return distinct matches that reach the threshold, including the top ``k`` for every record.

        Nearly all pairs that share a token may qualify, so they are scored in tiles that return only each record's
        top matches. Tokens in at most ``hot_threshold`` records are processed first, many per tile. A record then
        skips any hot token whose score upper bound is below the k-th best score found through its rarer tokens.
        ``id_col`` and ``hit_columns`` are replicated for every token, so narrow columns are cheapest.
        """
        records = self._records.select(
            col(id_col).alias("query_id"), *hit_columns, *self._weights, "open_tokens"
        )
        meets_threshold = col("score") >= self._threshold
        rare_postings = _explode_tokens(records).filter(col("holders") <= hot_threshold)
        rare_postings = rare_postings.select(
            "token", "query_id", *hit_columns, *self._weights
        )
        matches = match_small_groups(
            rare_postings,
            "token",
            self._weights,
            k,
            self._threshold,
            decimals,
            hit_columns,
            _TILE_ROWS,
        )
        matches = matches.filter(meets_threshold).repartition("query_id").distinct()
        hot_tokens = Measured(
            _explode_tokens(records)
            .filter(f"holders > {hot_threshold:d} AND is_leading")
            .select("token")
            .distinct()
        )
        if not hot_tokens.count:
            return matches
        matches = materialize(
            top_n_per_group(
                matches, ["query_id"], [desc("score"), *hit_columns], k
            ).drop(RANK)
        )
        hot_records = records.filter(array_max("open_tokens.holders") > hot_threshold)
        matches = matches.unionByName(
            self._tile_matches(
                hot_records, hot_tokens, matches, hit_columns, k, decimals
            )
        )
        return matches.filter(meets_threshold).repartition("query_id").distinct()

    def _find_open_tokens(self, records: DataFrame) -> DataFrame:
        """Compute each record's probing prefix (``open_tokens``), rarest first, omitting tokens unique in the block."""
        set_indices = range(len(self._parts))
        postings = records.select(
            "record_no",
            *[size(name).alias(f"size_{i}") for i, name in enumerate(self._parts)],
            xxhash64(*self._block).alias("block"),
            posexplode(array(*self._parts)).alias("part", "tokens"),
        )
        postings = postings.select("*", explode("tokens").alias("word"))
        postings = postings.withColumn("token", xxhash64("block", "part", "word")).drop(
            "block", "tokens", "word"
        )
        shared_tokens = (
            postings.groupBy("token")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        frequency_window = Window.partitionBy("record_no").orderBy(
            desc("holders"), desc("token")
        )
        ranked = join_spread(postings, shared_tokens, ["token"]).withColumns(
            {
                f"left_{i}": count_if(col("part") == i).over(frequency_window)
                for i in set_indices
            }
        )
        prefix_tokens = ranked.filter(
            self._may_qualify(lambda i: f"left_{i}, size_{i}")
        ).withColumn(
            "is_leading",
            self._may_qualify(lambda i: f"left_{i}, 2 * size_{i} - left_{i}"),
        )
        count_columns = [
            f"{stat}_{i}" for i in set_indices for stat in ("left", "size")
        ]
        token_list = collect_list(
            struct("holders", "token", "is_leading", *count_columns)
        )
        return prefix_tokens.groupBy("record_no").agg(
            sort_array(token_list).alias("open_tokens")
        )

    def _meetings(self) -> DataFrame:
        """Generate candidate pairs by joining indexing prefixes (``x``) to probing prefixes (``y``) on token.

        Hot tokens are split across tasks to limit skew.
        """
        records = self._records.select(
            struct(*self._columns).alias("record"),
            col("open_tokens.token").alias("tokens"),
            "open_tokens",
        )
        postings = _explode_tokens(records).select(
            "token", "holders", struct("*").dropFields("token", "holders").alias("y")
        )
        is_hot = col("holders") > HOT_TOKEN_THRESHOLD
        posting_lists = (
            postings.filter(~is_hot)
            .groupBy("token")
            .agg(collect_list("y").alias("group"))
        )
        rare_index = posting_lists.select(
            "token", explode("group").alias("x"), "group"
        ).filter("x.is_leading")
        hot_postings = postings.filter(is_hot).drop("holders")
        hot_index = hot_postings.filter("y.is_leading").withColumnRenamed("y", "x")
        hot_pairs = join_spread(
            hot_index, hot_postings, ["token"], rows_per_slice=PAIRED_ROWS_PER_SLICE
        )
        return rare_index.select("token", "x", explode("group").alias("y")).unionByName(
            hot_pairs
        )

    def _tile_matches(
        self,
        records: DataFrame,
        hot_tokens: Measured,
        prior_matches: DataFrame,
        hit_columns: Sequence[str],
        k: int,
        decimals: int,
    ) -> DataFrame:
        """Score the records that share each of ``hot_tokens``, in tiles.

        Records with the token in their indexing prefix are compared with all records that have it in their
        probing prefix. The rest are compared only with the former.
        """
        group_keys = ["token", "is_leading"]
        scorer = kernels.weighted_jaccard_scorer(self._weights)
        upper_bound = self._weighted(lambda i: f"left_{i}, size_{i}")
        queries = _explode_tokens(
            with_score_thresholds(records, prior_matches, k, self._threshold)
        ).filter(upper_bound >= col("floor") - _EPSILON)
        queries = queries.select(
            *group_keys, "query_id", "floor", lit(k + 1).alias("depth"), *self._weights
        )
        queries = materialize(
            adaptive_join(queries, hot_tokens, ["token"], "left_semi")
        )
        target_groups = expr(
            "explode(if(is_leading, array(true, false), array(true))) AS is_leading"
        )
        items = _explode_tokens(records).select(
            "token", target_groups, *hit_columns, *self._weights
        )
        items = adaptive_join(
            items, queries.select(*group_keys).distinct(), group_keys, "left_semi"
        )
        return tile_matches(
            queries, items, group_keys, scorer, decimals, hit_columns, _TILE_ROWS
        ).drop("depth")

    def _may_qualify(self, fraction_sql: Callable[[int], str]) -> Column:
        return self._weighted(fraction_sql) >= self._threshold - _EPSILON

    def _weighted(self, fraction_sql: Callable[[int], str]) -> Column:
        """Build a weighted sum of fractions given as SQL 'numerator, denominator'. Low-weight sets count in full."""
        low_weight_terms = [
            f"{weight}D"
            for name, weight in self._weights.items()
            if name not in self._parts
        ]
        terms = [
            f"{self._weights[name]}D * nvl(try_divide({fraction_sql(i)}), 0)"
            for i, name in enumerate(self._parts)
        ]
        return expr(" + ".join(terms + low_weight_terms))


def _select_high_weight_sets(weights: Mapping[str, float], cutoff: float) -> list[str]:
    """Drop the lowest-weight sets whose weights sum to at most ``cutoff``, always keeping the highest-weight set."""
    names = sorted(weights, key=weights.get)
    return [
        name
        for name, total in zip(names, accumulate(map(weights.get, names)))
        if total > cutoff
    ] or names[-1:]


def _explode_tokens(records: DataFrame) -> DataFrame:
    """Explode ``open_tokens`` into postings: one row per record and prefix token."""
    return records.select("*", inline("open_tokens")).drop("open_tokens")
