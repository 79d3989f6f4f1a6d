"""The set of tables for one extract, which share a base name as their prefix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from linekin.errors import require_choice
from linekin.sources.scratch import new_scratch_path
from linekin.sources.table import Table
from linekin.spec import DEFAULT_SPEC, FULL, VARIANTS, MatchSpec

DEFAULT_BASE_NAME = "po_products"


@dataclass(frozen=True)
class Warehouse:
    """The storage location and column roles of the tables that the jobs use."""

    spark: SparkSession
    root: str
    base_name: str = DEFAULT_BASE_NAME
    spec: MatchSpec = DEFAULT_SPEC

    @classmethod
    def scratch(cls, spark: SparkSession, spec: MatchSpec = DEFAULT_SPEC) -> Warehouse:
        """Create an empty warehouse under the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark), spec=spec)

    def table(self, *suffixes: str) -> Table:
        """Return the table named ``<base name>_<suffix>``."""
        return Table(self.spark, f"{self.root}/{'_'.join((self.base_name, *suffixes))}")

    def variant_table(self, variant: str, *suffixes: str) -> Table:
        """Return the full or deduplicated table, or a table derived from it if ``suffixes`` are given."""
        require_choice("variant", variant, VARIANTS)
        return (
            self.table(*suffixes) if variant == FULL else self.table(variant, *suffixes)
        )

    @property
    def bronze(self) -> Table:
        """The raw extract, as delivered."""
        return self.table("bronze")

    @property
    def quarantine(self) -> Table:
        """Bronze lines whose values are shifted into the wrong columns."""
        return self.table("quarantine")

    @property
    def full(self) -> Table:
        """The search table: one cleaned row per usable line."""
        return self.table()

    @property
    def dedupe(self) -> Table:
        """The deduplicated table: one product per distinct text."""
        return self.table("dedupe")

    @property
    def vectors(self) -> Table:
        """The embeddings table: one vector per distinct text, all from the same model."""
        return self.table("vectors")
