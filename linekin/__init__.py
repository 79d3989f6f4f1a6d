"""Product matching for purchase-order lines on Spark."""

from linekin.errors import ConfigError, DataCheckError
from linekin.sources.warehouse import Warehouse
from linekin.spec import DEFAULT_SPEC, Gate, MatchSpec, Tier, load_spec

__all__ = [
    "DEFAULT_SPEC",
    "ConfigError",
    "DataCheckError",
    "Gate",
    "MatchSpec",
    "Tier",
    "Warehouse",
    "load_spec",
]
