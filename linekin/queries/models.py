"""Queries that fit text embeddings, vector cells and matchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linekin.errors import ConfigError
from linekin.operators.pretrained import get_pretrained_model
from linekin.plans import embed, match
from linekin.plans.cell_index import CellIndex
from linekin.queries.inputs import (
    read_embedded_products,
    read_products,
    read_search_rows,
)
from linekin.sources.scratch import create_small_dataframe
from linekin.sources.warehouse import Warehouse
from linekin.spec import TEXT

MODEL_SETTING = "spark.linekin.model"
WAREHOUSE_SETTING = "spark.linekin.warehouse"


def fit_text_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a text model on the products, save it, and return each product's embedding."""
    return embed.fit_and_embed(
        Warehouse.scratch(spark), read_search_rows(spark, data_dir)
    )


def hosted_model_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each distinct text with the model set in ``spark.linekin.model``, such as ``onnx:/models/encoder``.

    Embeddings are persisted in the warehouse at ``spark.linekin.warehouse``, so an interrupted run can resume.
    """
    model, root = (
        spark.conf.get(key, None) for key in (MODEL_SETTING, WAREHOUSE_SETTING)
    )
    if not (model and root):
        raise ConfigError(
            f"set {MODEL_SETTING} to a model and {WAREHOUSE_SETTING} to a folder for its vectors"
        )
    return embed.embed_pending(
        Warehouse(spark, root),
        read_search_rows(spark, data_dir),
        get_pretrained_model(model),
    )


def train_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the product vectors into cells, save the index, and return each product's cell assignment."""
    index = CellIndex(Warehouse.scratch(spark))
    index.build(read_embedded_products(spark, data_dir))
    return index.members.read().select(TEXT, "cell_id", "squared_distance")


def learned_pair_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a matcher on most vendors, and return match probabilities for pairs from the held-out vendors."""
    return match.train_pair_matcher(
        Warehouse.scratch(spark), read_products(spark, data_dir)
    )


def learned_tier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression weights for the three tiers; null unless both matching and non-matching pairs exist."""
    model = match.train_tier_weights(
        Warehouse.scratch(spark), read_products(spark, data_dir)
    )
    coefficients = {
        "intercept": model.intercept,
        **{f"{tier}_weight": value for tier, value in model.weights.items()},
    }
    values = (
        coefficients.values() if model.saw_both_outcomes else [None] * len(coefficients)
    )
    schema = "pair_count bigint, matching_pairs bigint, " + ", ".join(
        f"{name} double" for name in coefficients
    )
    return create_small_dataframe(
        spark, [(model.pair_count, model.matching_pairs, *values)], schema
    )
