"""Build the vector table with a locally fitted or pretrained model. Each distinct text is embedded once."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from linekin.errors import DataCheckError
from linekin.operators.pretrained import PretrainedModel, get_pretrained_model
from linekin.operators.text_model import TextModel
from linekin.sources.scratch import materialize, new_scratch_path
from linekin.sources.warehouse import Warehouse
from linekin.spec import TEXT

TEXTS_PER_BATCH = 1_000_000

_FITTED_PREFIX = "fitted:"

log = logging.getLogger(__name__)


def fit_and_embed(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Fit and save a text model on the distinct texts in ``rows``, then overwrite and return the vector table."""
    texts = materialize(rows.select(TEXT).distinct())
    model = TextModel.fit(texts, warehouse.spec)
    model_version = warehouse.table("text_model").overwrite(
        model.frequencies, text_count=model.text_count, field_names=model.field_names
    )
    warehouse.vectors.overwrite(
        _load_fitted_model(warehouse, model_version.number).embed(texts),
        model=f"{_FITTED_PREFIX}{model_version.number}",
    )
    log.info("embedded %d texts into %s", model.text_count, warehouse.vectors.path)
    return warehouse.vectors.read()


def embed_pending(
    warehouse: Warehouse,
    rows: DataFrame,
    model: PretrainedModel | TextModel,
    texts_per_instalment: int = TEXTS_PER_BATCH,
    max_batches: int | None = None,
) -> DataFrame:
    """Embed and append the distinct texts in ``rows`` that are missing from the vector table, and return the table.

    Results are committed in batches, up to ``max_batches`` if given, and each batch reads only its own partition.
    After an interruption, a rerun skips the texts already in the table and embeds only the rest.
    """
    table = warehouse.vectors
    pending = rows.select(TEXT).distinct()
    if table.exists():
        if table.facts()["model"] != model.name:
            raise DataCheckError(
                f"{table.path} holds vectors of {table.facts()['model']}, not of {model.name}"
            )
        pending = pending.join(table.read(), TEXT, "left_anti")
    pending = materialize(pending)
    batch_count = math.ceil(pending.count() / texts_per_instalment)
    staging_path = new_scratch_path(warehouse.spark)
    if batch_count:
        batched = pending.withColumn("instalment", pmod(xxhash64(TEXT), batch_count))
        batched.write.partitionBy("instalment").parquet(staging_path)
        batched = warehouse.spark.read.schema(batched.schema).parquet(staging_path)
        for batch_id in range(batch_count)[:max_batches]:
            table.append(
                model.embed(batched.filter(col("instalment") == batch_id).select(TEXT)),
                model=model.name,
            )
            log.info(
                "stored instalment %d of %d in %s",
                batch_id + 1,
                batch_count,
                table.path,
            )
    if not table.exists():
        table.append(model.embed(pending.limit(0)), model=model.name)
    return table.read()


def load_embedding_model(
    warehouse: Warehouse, name: str | None = None
) -> TextModel | PretrainedModel:
    """Load the named model, defaulting to the vector table's so queries and new texts are embedded consistently."""
    name = name or warehouse.vectors.version().facts["model"]
    return (
        _load_fitted_model(warehouse, int(name.removeprefix(_FITTED_PREFIX)))
        if name.startswith(_FITTED_PREFIX)
        else get_pretrained_model(name)
    )


def _load_fitted_model(warehouse: Warehouse, version: int) -> TextModel:
    table = warehouse.table("text_model")
    facts = table.version(version).facts
    return TextModel(
        table.read(version),
        facts["text_count"],
        tuple(facts["field_names"]),
        f"{_FITTED_PREFIX}{version}",
    )
