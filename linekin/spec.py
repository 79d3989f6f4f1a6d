"""Column role configuration for matching, and the names of derived columns."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace
from pathlib import Path
from typing import Any

from linekin.errors import ConfigError

TEXT = "embed_text"
TOKENS = "tokens"
VECTOR = "embedding"
VARIANT = "index_variant"
RANK = "hit_rank"

FULL = "full"
DEDUPE = "dedupe"
VARIANTS = (FULL, DEDUPE)


@dataclass(frozen=True)
class Gate:
    """A rule that includes ``field`` in the text only where column ``flag`` equals ``open_on`` (case-insensitive)."""

    field: str
    flag: str
    open_on: str


@dataclass(frozen=True)
class Tier:
    """A group of text fields that are compared together, and its weight in the tiered score."""

    name: str
    fields: tuple[str, ...]
    weight: float


@dataclass(frozen=True)
class MatchSpec:
    """Column roles for matching. The defaults describe the 31-column purchase-order extract."""

    id_col: str = "rec_id"
    label_col: str = "ps_product_id"
    score_col: str = "confidence_score"
    vendor_col: str = "vendor_name"
    style_col: str = "vendor_style"
    description_col: str = "product_description"
    text_fields: tuple[str, ...] = (
        "vendor_name",
        "vendor_style",
        "product_description",
        "department_description",
        "class_name",
        "category_name",
        "buyer_name",
        "export_country",
    )
    filter_fields: tuple[str, ...] = (
        "source_region",
        "export_country",
        "import_domestic",
        "banner",
        "department_num",
        "class_num",
    )
    block_fields: tuple[str, ...] = ("department_num", "class_num")
    # Products with equal values in these fields form the training pairs for matchers.
    peer_fields: tuple[str, ...] = (
        "vendor_name",
        "department_description",
        "class_name",
    )
    # Values treated as missing (whole-value match, case-insensitive).
    placeholders: tuple[str, ...] = ("none", "null", "n/a", "na", "nan", "-", ".")
    gate: Gate | None = Gate(
        field="export_country", flag="import_domestic", open_on="IMPORT"
    )
    tiers: tuple[Tier, ...] = (
        Tier("primary", ("vendor_name", "vendor_style"), 0.6),
        Tier("supporting", ("product_description",), 0.3),
        Tier(
            "secondary",
            (
                "department_description",
                "class_name",
                "category_name",
                "buyer_name",
                "export_country",
            ),
            0.1,
        ),
    )
    vector_size: int = 32

    def __post_init__(self) -> None:
        if not self.text_fields:
            raise ConfigError("text_fields must name at least one column")
        _reject_duplicates(self.text_fields, "text_fields")
        _reject_duplicates(self.filter_fields, "filter_fields")
        _reject_duplicates([tier.name for tier in self.tiers], "tiers")
        if {self.id_col, self.label_col} & set(self.cleaned_fields):
            raise ConfigError("the id and the label cannot be text or filter fields")
        if any(tier.weight < 0 for tier in self.tiers):
            raise ConfigError("tier weights cannot be negative")

    @property
    def cleaned_fields(self) -> tuple[str, ...]:
        """Text fields followed by filter fields, without duplicates."""
        return tuple(dict.fromkeys(self.text_fields + self.filter_fields))

    @property
    def search_columns(self) -> tuple[str, ...]:
        """The columns of the search table, in order."""
        return (self.id_col, self.label_col, *self.cleaned_fields, TEXT)

    @property
    def style_key(self) -> tuple[str, str]:
        """The composite (vendor, style) key. Both are needed because style numbers are not unique across vendors."""
        return (self.vendor_col, self.style_col)

    @property
    def hit_columns(self) -> tuple[str, str, str]:
        """The columns returned for each search hit, in tie-breaking order for equal scores."""
        return (self.id_col, TEXT, self.label_col)

    def without_text_fields(self, *excluded: str) -> MatchSpec:
        """Return a copy of this spec without the given text fields."""
        unknown = sorted(set(excluded) - set(self.text_fields))
        if unknown:
            raise ConfigError(f"not text fields: {', '.join(unknown)}")
        return replace(
            self,
            text_fields=tuple(
                name for name in self.text_fields if name not in excluded
            ),
        )

    def require_columns(self, columns: Iterable[str]) -> None:
        """Raise a ``ConfigError`` listing every column that cleaning requires but ``columns`` lacks."""
        required = [self.id_col, self.label_col, self.score_col, *self.cleaned_fields]
        if self.gate and self.gate.field in self.text_fields:
            required.append(self.gate.flag)
        available = {name.lower() for name in columns}
        missing = [
            name for name in dict.fromkeys(required) if name.lower() not in available
        ]
        if missing:
            raise ConfigError(
                f"configured columns are absent from the data: {', '.join(missing)}"
            )


def load_spec(path: str | Path) -> MatchSpec:
    """Load a spec from a JSON or YAML file. Omitted keys keep their defaults."""
    path = Path(path)
    text = path.read_text(encoding="utf-8")
    is_json = path.suffix == ".json"
    return spec_from_mapping(
        json.loads(text, object_pairs_hook=_dict_with_unique_keys)
        if is_json
        else _parse_yaml(text)
    )


def spec_from_mapping(settings: Mapping[str, Any]) -> MatchSpec:
    """Build roles from plain data. Unknown keys are errors, since a typo would otherwise go unnoticed."""
    if not isinstance(settings, Mapping):
        raise ConfigError("the configuration must be a mapping")
    defaults = {field.name: field.default for field in fields(MatchSpec)}
    unknown = sorted(set(settings) - set(defaults))
    if unknown:
        raise ConfigError(f"unknown keys {unknown}; known keys are {sorted(defaults)}")
    return MatchSpec(
        **{
            key: _parse_setting(key, value, defaults[key])
            for key, value in settings.items()
        }
    )


def _parse_setting(key: str, value: Any, default: Any) -> Any:
    try:
        if key == "gate":
            return Gate(**value) if value else None
        if key == "tiers":
            return tuple(
                Tier(
                    name,
                    _parse_string_list(name, tier["fields"]),
                    float(tier["weight"]),
                )
                for name, tier in value.items()
            )
    except (AttributeError, KeyError, TypeError) as error:
        raise ConfigError(f"{key} is malformed: {error}") from error
    if isinstance(default, tuple):
        return _parse_string_list(key, value)
    if not isinstance(value, type(default)):
        raise ConfigError(f"{key} must be of type {type(default).__name__}")
    return value


def _parse_string_list(key: str, value: Any) -> tuple[str, ...]:
    if not isinstance(value, list | tuple) or not all(
        isinstance(item, str) for item in value
    ):
        raise ConfigError(f"{key} must be a list of strings")
    return tuple(value)


def _reject_duplicates(names: Iterable[str], context: str) -> None:
    duplicates = [str(name) for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ConfigError(f"repeated in {context}: {', '.join(duplicates)}")


def _dict_with_unique_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    _reject_duplicates([key for key, _ in pairs], "the configuration")
    return dict(pairs)


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ConfigError(
            "YAML configuration needs PyYAML; a .json file works without it"
        ) from error

    class UniqueKeyLoader(yaml.SafeLoader):
        def construct_mapping(self, node, deep=False):
            return _dict_with_unique_keys(self.construct_pairs(node, deep=True))

    return yaml.load(text, UniqueKeyLoader)


DEFAULT_SPEC = MatchSpec()
