"""Train a model on labelled clusters to match products within the same vendor, department and class."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    exp,
    expr,
    levenshtein,
    lit,
    log,
    md5,
    rint,
    struct,
    substring,
    transform,
    translate,
)

from linekin.functions.ratios import safe_divide, total
from linekin.functions.text import field_tokens, jaccard, tier_token_sets, token_hashes
from linekin.operators.joins import PAIRED_ROWS_PER_SLICE, join_spread
from linekin.operators.search_rows import labelled
from linekin.sources.scratch import materialize
from linekin.spec import DEFAULT_SPEC, TEXT, MatchSpec

# L2 regularization strength: the objective is the mean log loss plus this times the sum of the squared weights.
REG_PARAM = 0.0005
PAIR_COLUMNS = ("text_a", "text_b", "same_cluster")

_FEATURE_STEPS = 20


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model of match probability from pair features, with its training pair counts."""

    intercept: float
    weights: dict[str, float]
    pair_count: int
    matching_pairs: int

    @classmethod
    def fit(cls, pairs: DataFrame, feature_cols: Sequence[str]) -> LogisticModel:
        """Fit on all ``pairs``, falling back to the smoothed match rate if either class is missing.

        Features have low cardinality, so pairs are pre-aggregated by feature values and the solver uses
        the counts as sample weights. Individual pairs are never materialized or shuffled.
        """
        counts = materialize(
            pairs.groupBy(
                *feature_cols, col("same_cluster").cast("double").alias("label")
            ).count()
        )
        pair_count, match_count = counts.agg(
            total("count"), total("count", col("label") == 1)
        ).first()
        if match_count in (0, pair_count):
            odds = (match_count + 1) / (pair_count - match_count + 1)
            return cls(
                math.log(odds),
                dict.fromkeys(feature_cols, 0.0),
                pair_count,
                match_count,
            )
        estimator = LogisticRegression(
            weightCol="count", regParam=2 * REG_PARAM, standardization=False, tol=1e-5
        )
        model = estimator.fit(
            VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(counts)
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
            pair_count,
            match_count,
        )

    @property
    def saw_both_outcomes(self) -> bool:
        return 0 < self.matching_pairs < self.pair_count

    def probability(self) -> Column:
        """Return the match probability as an expression over the feature columns."""
        log_odds = sum(
            (weight * col(name) for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def select_training_products(
    catalogue: DataFrame, spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Select labelled products with no null ``peer_fields``, packing feature inputs into a ``product`` struct."""
    description_tokens = field_tokens(spec, [spec.description_col])
    token_sets = {
        **tier_token_sets(spec),
        # Buyers abbreviate by dropping vowels.
        "consonants": array_distinct(
            transform(description_tokens, lambda token: translate(token, "aeiou", ""))
        ),
    }
    product = struct(
        col(TEXT).alias("text"),
        col(spec.label_col).alias("label"),
        col(spec.style_col).alias("style"),
        *[token_hashes(tokens).alias(name) for name, tokens in token_sets.items()],
    )
    eligible = labelled(catalogue, spec).dropna(subset=list(spec.peer_fields))
    return materialize(eligible.select(*spec.peer_fields, product.alias("product")))


def is_held_out(spec: MatchSpec = DEFAULT_SPEC) -> Column:
    """Flag a deterministic 25% of vendors as the holdout set, so the matcher is tested on unseen styles."""
    return substring(md5(spec.vendor_col), 1, 1).isin("0", "1", "2", "3")


def tier_features(spec: MatchSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Return the Jaccard token similarity of each tier, keyed by tier name."""
    return {
        tier.name: jaccard(col("a")[tier.name], col("b")[tier.name])
        for tier in spec.tiers
    }


def matcher_features(spec: MatchSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Build tier similarities and character-level features from text fields only, in steps of 0.05 from 0 to 1."""
    features = {
        **tier_features(spec),
        "consonants": jaccard("a.consonants", "b.consonants"),
        "same_first_word": expr("double(get(a.consonants, 0) = get(b.consonants, 0))"),
        "style_extends": expr(
            "double(startswith(a.style, b.style) OR startswith(b.style, a.style))"
        ),
        "style_likeness": 1
        - levenshtein("a.style", "b.style")
        / expr("greatest(len(a.style), len(b.style))"),
        # Missing-value indicators let the model distinguish a missing value from a complete mismatch.
        "lacks_description": expr(
            "double(size(a.consonants) = 0 OR size(b.consonants) = 0)"
        ),
        "lacks_style": expr("double(a.style IS NULL OR b.style IS NULL)"),
    }
    return {
        name: coalesce(rint(value * _FEATURE_STEPS) / _FEATURE_STEPS, lit(0.0))
        for name, value in features.items()
    }


def build_training_pairs(
    products: DataFrame, features: dict[str, Column], spec: MatchSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build unordered product pairs, blocking on ``peer_fields``, with ``same_cluster`` and ``features``.

    ``products`` is the output of ``select_training_products``. Every pair is part of the training set, so
    none can be pruned; large blocks are spread across tasks to limit skew.
    """
    left, right = (products.withColumnRenamed("product", side) for side in "ab")
    return (
        join_spread(left, right, spec.peer_fields, rows_per_slice=PAIRED_ROWS_PER_SLICE)
        .filter("a.text < b.text")
        .select(
            expr("a.text AS text_a"),
            expr("b.text AS text_b"),
            expr("a.label = b.label AS same_cluster"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )


def evaluate_predictions(
    predictions: DataFrame, model: LogisticModel
) -> dict[str, float | None]:
    """Compute log loss and ROC AUC for ``match_probability``, and a baseline log loss from the training match rate."""
    counts = materialize(
        predictions.groupBy(
            "match_probability", col("same_cluster").cast("double").alias("label")
        ).count()
    )

    def log_loss(probability: Column) -> Column:
        return safe_divide(
            F.sum(-log(F.abs(probability - 1 + col("label"))) * col("count")),
            F.sum("count"),
        )

    metrics = counts.agg(
        total("count").alias("pairs"),
        total("count", col("label") == 1).alias("matching_pairs"),
        log_loss(col("match_probability")).alias("log_loss"),
        log_loss(lit((model.matching_pairs + 1) / (model.pair_count + 2))).alias(
            "baseline_log_loss"
        ),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="match_probability", weightCol="count"
    )
    roc_auc = (
        evaluator.evaluate(counts)
        if 0 < metrics.matching_pairs < metrics.pairs
        else None
    )
    return {**metrics.asDict(), "roc_auc": roc_auc}
