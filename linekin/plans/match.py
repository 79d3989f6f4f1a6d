"""Jobs that match the catalogue against itself: entity resolution and model training on labelled clusters."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from linekin.errors import DataCheckError
from linekin.operators import learning
from linekin.operators.entities import line_entities, product_master, resolve_entities
from linekin.operators.learning import LogisticModel
from linekin.operators.products import products
from linekin.operators.search_rows import build_search_rows
from linekin.sources.scratch import create_small_dataframe, stored
from linekin.sources.table import Table
from linekin.sources.warehouse import Warehouse
from linekin.spec import MatchSpec

PAIR_MATCHER = "pair_matcher"
TIER_WEIGHTS = "tier_weights"
# Text fields that describe the order rather than the product, so they are excluded from the master record.
ORDER_FIELDS = ("buyer_name", "export_country")

log = logging.getLogger(__name__)


def resolve(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Write the row-to-entity mapping to the 'entities' table and return the product-to-entity mapping."""
    entities = resolve_entities(products(rows, warehouse.spec), warehouse.spec)
    warehouse.table("entities").overwrite(line_entities(rows, entities, warehouse.spec))
    return entities


def build_product_master(
    warehouse: Warehouse, lines: DataFrame, order_col: str = "po_mstr_num"
) -> Table:
    """Overwrite the 'product_master' table (the normalised catalogue) with one record per entity in raw ``lines``."""
    spec = warehouse.spec
    table = warehouse.table("product_master")
    rows = build_search_rows(
        lines, spec, carry=[order_col] if order_col not in spec.search_columns else []
    )
    product_fields = [name for name in spec.text_fields if name not in ORDER_FIELDS]
    table.overwrite(
        product_master(
            rows,
            resolve_entities(products(rows, spec), spec),
            product_fields,
            order_col,
            spec,
        )
    )
    log.info("wrote %s", table.path)
    return table


def train_pair_matcher(warehouse: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Train on 75% of vendors, save the model with its holdout metrics, and return the holdout predictions."""
    spec = warehouse.spec
    labelled_products = learning.select_training_products(catalogue, spec)
    features = learning.matcher_features(spec)
    is_holdout = learning.is_held_out(spec)
    model = LogisticModel.fit(
        learning.build_training_pairs(
            labelled_products.filter(~is_holdout), features, spec
        ),
        list(features),
    )
    holdout_pairs = learning.build_training_pairs(
        labelled_products.filter(is_holdout), features, spec
    )
    predictions = stored(
        holdout_pairs.select(
            *learning.PAIR_COLUMNS, model.probability().alias("match_probability")
        )
    )
    _save_model(
        warehouse,
        PAIR_MATCHER,
        model,
        held_out=learning.evaluate_predictions(predictions, model),
    )
    return predictions


def train_tier_weights(warehouse: Warehouse, catalogue: DataFrame) -> LogisticModel:
    """Fit and save a logistic regression that predicts a match from per-tier similarities."""
    spec = warehouse.spec
    features = learning.tier_features(spec)
    model = LogisticModel.fit(
        learning.build_training_pairs(
            learning.select_training_products(catalogue, spec), features, spec
        ),
        list(features),
    )
    _save_model(warehouse, TIER_WEIGHTS, model)
    return model


def load_model(warehouse: Warehouse, name: str) -> LogisticModel:
    """Load the saved 'pair_matcher' or 'tier_weights' model."""
    table = warehouse.table(name)
    version = table.version()
    facts = version.facts
    weights = dict(table.read(version.number).collect())
    return LogisticModel(
        facts["intercept"], weights, facts["pair_count"], facts["matching_pairs"]
    )


def spec_with_learned_tiers(warehouse: Warehouse) -> MatchSpec:
    """Return the warehouse's spec with the saved tier weights, clipped at 0 and normalised to sum to 1."""
    weights = {
        name: max(weight, 0.0)
        for name, weight in load_model(warehouse, TIER_WEIGHTS).weights.items()
    }
    if not any(weights.values()):
        raise DataCheckError("no tier has a positive learned weight")
    tiers = tuple(
        replace(tier, weight=weights[tier.name] / sum(weights.values()))
        for tier in warehouse.spec.tiers
    )
    return replace(warehouse.spec, tiers=tiers)


def _save_model(warehouse: Warehouse, name: str, model: LogisticModel, **facts) -> None:
    weights = create_small_dataframe(
        warehouse.spark, model.weights.items(), "feature string, weight double"
    )
    version = warehouse.table(name).overwrite(
        weights,
        intercept=model.intercept,
        pair_count=model.pair_count,
        matching_pairs=model.matching_pairs,
        **facts,
    )
    log.info("trained %s: %s, weights %s", name, version.facts, model.weights)
