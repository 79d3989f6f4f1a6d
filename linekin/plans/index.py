"""Persisted search index over the full or deduplicated table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnull, lit, when

from linekin.errors import ConfigError, DataCheckError
from linekin.operators.changes import (
    FEED_METADATA_COLUMNS,
    diff_snapshots,
    rekey_vectors_by_text,
)
from linekin.operators.entries import (
    KEPT,
    PENDING,
    VECTOR_SOURCE,
    VECTOR_SOURCES,
    with_existing_vectors,
    fill_pending_vectors,
    with_tokens,
    with_vectors,
)
from linekin.operators.keyword_search import KeywordIndex, cluster_by_token, postings
from linekin.plans.build import check_primary_key
from linekin.plans.embed import embed_pending, load_embedding_model
from linekin.plans.sync import merge_feed, with_feed_metadata
from linekin.sources import scratch
from linekin.sources.scratch import ROW_GROUP_BYTES, session_defaults
from linekin.sources.table import DELETED, Facts, Table
from linekin.sources.warehouse import Warehouse
from linekin.spec import FULL, TEXT, TOKENS, VARIANT, VECTOR

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExternalVectors:
    """Vectors from an external model, keyed by id, text or ``change_id``. ``name`` identifies the model."""

    table: DataFrame
    name: str = "outside"


Vectors = ExternalVectors | DataFrame | None


@dataclass(frozen=True)
class _VectorSource:
    """An external ``table`` if set, otherwise the warehouse's model. If ``name`` is None, there are no vectors."""

    name: str | None
    size: int
    table: DataFrame | None = None

    @property
    def facts(self) -> Facts:
        return {
            "vectors_from": self.name,
            "vector_size": self.size,
            "model": self.name if self.table is None else None,
        }


class SearchIndex:
    """Search index with one entry per row: id, label, text, text and filter fields, vector and tokens.

    The index is *ready* once it is fully written and its ids are unique. When ``vectors`` is omitted, the
    warehouse's embedding model is used; if there is none, entries support keyword search only.

    A sync preserves the vectors of unchanged texts and never leaves a stale vector on a changed text. Texts without
    a vector are embedded once each, or stay 'pending'. Cosine similarity is meaningless across models, so the index
    records its vector source and rejects a sync whose source is different or missing.
    """

    def __init__(self, warehouse: Warehouse, variant: str) -> None:
        self.warehouse = warehouse
        self.variant = variant
        self.spec = warehouse.spec
        self.table = warehouse.variant_table(variant, "index")
        self.postings = warehouse.variant_table(variant, "index", "postings")
        # Lines are keyed by id. Products are keyed by text, since their representative id can change.
        self._identity = self.spec.id_col if variant == FULL else TEXT

    @property
    def is_ready(self) -> bool:
        return bool(self.table.facts().get("ready"))

    @property
    def revision(self) -> int:
        """The latest table version that modified entries."""
        return self.table.version().facts["revision"]

    def entries(self, require_ready: bool = True) -> DataFrame:
        """Return the current entries with an ``index_variant`` column."""
        if require_ready and not self.is_ready:
            raise DataCheckError(
                f"{self.table.path} is not ready: it is absent, or its ids repeat"
            )
        return self.table.read().withColumn(VARIANT, lit(self.variant))

    def create_or_sync(
        self, rows: DataFrame, vectors: Vectors = None, rebuild: bool = False, **facts
    ) -> Facts:
        """Create the index from ``rows``, or write only the changed entries if it exists with the same schema.

        Vectors keyed by id are assumed to be current for ``rows``. Changing the vector source requires ``rebuild``.
        """
        source = self._vector_source(vectors)
        rows = rows.select(*self.spec.search_columns)
        if not rebuild and self.table.facts().get("vectors_from"):
            self._require_same(source)
        existing = self.table.read() if self.table.exists() and not rebuild else None
        if existing is None or sorted(
            existing.drop(VECTOR, VECTOR_SOURCE, TOKENS).dtypes
        ) != sorted(rows.dtypes):
            entries = self._as_entries(rows, source)
            facts = facts | self._facts_of_write(source, "created")
            return self._finished(
                self.table.overwrite(entries, self._readiness, **facts).facts
            )
        desired = scratch.stored(self._as_entries(rows, source, existing))
        removed_count = existing.join(desired, self._identity, "left_anti").count()
        patch = diff_snapshots(
            existing, desired, self.spec, repeats=True, ignore=[VECTOR_SOURCE]
        )
        report = self._upsert(patch.select(*desired.columns, DELETED), source, **facts)
        return self._finished(report | {"removed": removed_count})

    def apply_patch(self, patch: DataFrame, vectors: Vectors = None) -> Facts:
        """Apply a patch of search rows, such as the one written by ``write_row_changes``."""
        source = self._source_for_changes(vectors)
        rows = patch.select(*self.spec.search_columns, DELETED)
        return self._finished(
            self._upsert(self._as_entries(rows, source, self.table.read()), source)
        )

    def apply_feed(self, feed: DataFrame, vectors: Vectors = None) -> Facts:
        """Apply a line change feed. Each changed id ends up with at most one entry, so a ready index stays ready."""
        source, existing = self._source_for_changes(vectors), (
            self.table.read() if self.table.exists() else None
        )
        if source.table is not None and "change_id" in source.table.columns:
            source = replace(
                source, table=rekey_vectors_by_text(feed, source.table, self.spec)
            )
        ready = self.is_ready or existing is None
        observation = Observation()

        def build_entries(patch: DataFrame) -> DataFrame:
            rows = patch.select(
                *self.spec.search_columns, DELETED, *FEED_METADATA_COLUMNS
            )
            return _observe_patch_counts(
                self._as_entries(rows, source, existing), observation
            )

        facts = {
            "ready": ready,
            "entries": None,
            **self._facts_of_write(source, "synced"),
        }
        report = merge_feed(self.table, feed, self.spec, build_entries, **facts)
        if not ready:
            report = self.table.record(**self._readiness(self.table.read())).facts
        return self._finished(report | observation.get)

    def store_keywords(self) -> Facts:
        """Persist the postings so a search reads only those for its tokens. Later syncs keep them up to date."""
        entry_count, mean_length = (
            self.table.read().agg(count("*"), avg(F.size(TOKENS))).first()
        )
        passthrough_columns = [self.spec.id_col, *self.spec.filter_fields]
        corpus_stats = {"entry_count": entry_count, "mean_length": mean_length}
        # Postings are many times larger than their entries. Read one row group per task so the sort does not spill.
        with session_defaults(
            self.warehouse.spark,
            {"spark.sql.files.maxPartitionBytes": str(ROW_GROUP_BYTES)},
        ):
            return self.update_derived(
                self.postings,
                lambda rows: cluster_by_token(postings(rows, passthrough_columns)),
                **corpus_stats,
            )

    def stored_keywords(self) -> KeywordIndex | None:
        """Load the persisted postings, or return None if they are missing or stale after an interrupted sync."""
        facts = self.postings.facts()
        if facts.get("revision") != self.revision:
            return None
        stored_postings = self.postings.read().withColumn(VARIANT, lit(self.variant))
        return KeywordIndex(
            stored_postings,
            {self.variant: (facts["entry_count"], facts["mean_length"])},
        )

    def can_update(self, derived: Table) -> bool:
        """Return whether ``derived`` was computed from this index at or after its last full load."""
        return derived.facts().get("revision", -1) >= self.table.version().last_load

    def update_derived(
        self, derived: Table, transform: Callable[[DataFrame], DataFrame], **facts
    ) -> Facts:
        """Refresh ``derived`` by applying ``transform`` to the entries, rewriting only changed ids where possible.

        The source revision is committed with the data, so this is idempotent and safe to interrupt.
        """
        synced_revision = derived.facts().get("revision")
        facts = facts | {"revision": self.revision}
        if not self.can_update(derived):
            derived.overwrite(transform(self.table.read()), **facts)
        elif synced_revision != self.revision:
            patch = self.table.history(since=synced_revision)
            upserts = transform(patch.filter(f"NOT {DELETED}")).withColumn(
                DELETED, lit(False)
            )
            tombstones = patch.select(self.spec.id_col, lit(True).alias(DELETED))
            derived.upsert(
                upserts.unionByName(tombstones, allowMissingColumns=True),
                [self.spec.id_col],
                **facts,
            )
        return derived.facts()

    def _vector_source(self, vectors: Vectors) -> _VectorSource:
        if vectors is not None:
            external = (
                vectors
                if isinstance(vectors, ExternalVectors)
                else ExternalVectors(vectors)
            )
            return _VectorSource(external.name, self.spec.vector_size, external.table)
        vector_table = self.warehouse.vectors
        if vector_table.exists() and (first_row := vector_table.read().first()):
            return _VectorSource(vector_table.facts()["model"], len(first_row[VECTOR]))
        return _VectorSource(None, self.spec.vector_size)

    def _source_for_changes(self, vectors: Vectors) -> _VectorSource:
        source = self._vector_source(vectors)
        if self._is_by_id(source):
            raise ConfigError(
                "vectors by id cannot tell an old text from a new one; key them by text or change_id"
            )
        if self.table.exists():
            self._require_same(source)
        return source

    def _is_by_id(self, source: _VectorSource) -> bool:
        return source.table is not None and self.spec.id_col in source.table.columns

    def _require_same(self, source: _VectorSource) -> None:
        facts = self.table.facts()
        if not source.facts.items() <= facts.items():
            raise DataCheckError(
                f"{self.table.path} holds vectors of another model ({facts['vectors_from']}, not {source.name}); "
                "pass those, or rebuild it"
            )

    def _as_entries(
        self, rows: DataFrame, source: _VectorSource, existing: DataFrame | None = None
    ) -> DataFrame:
        """Add vectors and tokens to ``rows``. An initial build marks vectors 'kept', matching a no-op sync."""
        spec = replace(self.spec, vector_size=source.size)
        if source.name is None:
            rows = rows.withColumns(
                {VECTOR: lit(None).cast("array<float>"), VECTOR_SOURCE: lit(PENDING)}
            )
        elif existing is None:
            rows = with_vectors(rows, self._offered(rows, source), spec).withColumns(
                {
                    VECTOR: col(VECTOR).cast("array<float>"),
                    VECTOR_SOURCE: when(isnull(VECTOR), PENDING).otherwise(KEPT),
                }
            )
        else:
            rows = with_existing_vectors(
                scratch.stored(rows),
                existing,
                spec,
                self._identity,
                not self._is_by_id(source),
            )
            active_rows = (
                rows.filter(f"NOT {DELETED}") if DELETED in rows.columns else rows
            )
            rows = fill_pending_vectors(
                rows, self._offered(active_rows.filter(isnull(VECTOR)), source), spec
            )
        return with_tokens(rows, spec)

    def _offered(self, rows: DataFrame, source: _VectorSource) -> DataFrame:
        """Return the source's vectors. For the warehouse's model, first embed any new texts in ``rows``."""
        if source.table is not None:
            return source.table
        return embed_pending(
            self.warehouse, rows, load_embedding_model(self.warehouse, source.name)
        )

    def _upsert(self, patch: DataFrame, source: _VectorSource, **facts) -> Facts:
        patch = with_feed_metadata(patch, self.table, self.spec)
        observation = Observation()
        in_progress_facts = {"ready": False, **self._facts_of_write(source, "synced")}
        self.table.upsert(
            _observe_patch_counts(patch, observation),
            [self.spec.id_col],
            list(FEED_METADATA_COLUMNS),
            **in_progress_facts,
        )
        self._refresh_keywords()
        return (
            self.table.record(**self._readiness(self.table.read()), **facts).facts
            | observation.get
        )

    def _facts_of_write(self, source: _VectorSource, action: str) -> Facts:
        revision = self.table.version().number + 1 if self.table.exists() else 1
        return {"action": action, "revision": revision, **source.facts}

    def _refresh_keywords(self) -> None:
        if (
            self.postings.exists()
            and self.postings.facts()["revision"] != self.revision
        ):
            self.store_keywords()

    def _readiness(self, entries: DataFrame) -> Facts:
        counts = check_primary_key(entries, self.spec)
        return {"entries": counts["rows"], "ready": counts["ids_unique"]}

    def _finished(self, report: Facts) -> Facts:
        self._refresh_keywords()
        log.info("%s %s: %s", report["action"], self.table.path, report)
        return report


def create_index(
    warehouse: Warehouse,
    variant: str,
    vectors: Vectors = None,
    allow_repeated_ids: bool = False,
    rebuild: bool = False,
) -> Facts:
    """Create or sync the index for a stored table. By default, reject a table that failed its primary key check."""
    source = warehouse.variant_table(variant)
    version = source.version()
    if version.facts.get("ids_unique") is False and not allow_repeated_ids:
        raise DataCheckError(
            f"ids repeat in {source.path}, so they cannot be the primary key of an index"
        )
    index = SearchIndex(warehouse, variant)
    return index.create_or_sync(
        source.read(version.number), vectors, rebuild, source_version=version.number
    )


def _observe_patch_counts(patch: DataFrame, observation: Observation) -> DataFrame:
    """Attach metrics that count entries per vector source and deleted ids while the patch is written."""
    counts = [
        expr(f"count_if(NOT {DELETED} AND {VECTOR_SOURCE} = '{name}') AS {name}")
        for name in VECTOR_SOURCES
    ]
    return patch.observe(observation, *counts, count_if(DELETED).alias("removed"))
