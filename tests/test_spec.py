from __future__ import annotations

from pathlib import Path

import pytest

from linekin import DEFAULT_SPEC, ConfigError, MatchSpec, load_spec
from linekin.spec import spec_from_mapping


def test_example_config_matches_defaults():
    pytest.importorskip("yaml")
    assert (
        load_spec(Path(__file__).parents[1] / "examples" / "roles.yaml") == DEFAULT_SPEC
    )


def test_config_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "roles.json"
    path.write_text('{"text_fields": ["vendor_style", "vendor_name"], "gate": null}')
    assert load_spec(path) == MatchSpec(
        text_fields=("vendor_style", "vendor_name"), gate=None
    )


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("roles.json", '{"id_col": "a", "id_col": "b"}'),
        ("roles.yaml", "id_col: a\nid_col: b\n"),
    ],
)
def test_duplicate_keys_are_rejected(tmp_path, name, text):
    pytest.importorskip("yaml")
    (tmp_path / name).write_text(text)
    with pytest.raises(ConfigError, match="repeated.*id_col"):
        load_spec(tmp_path / name)


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"text_fields": []}, "at least one"),
        ({"text_fields": "sku"}, "list of strings"),
        ({"text_fields": ["sku", "sku"]}, "repeated"),
        ({"text_fields": ["ps_product_id"]}, "label cannot"),
        ({"text_field": ["sku"]}, "known keys are"),
        ({"vector_size": "32"}, "of type int"),
        ({"gate": {"field": "sku"}}, "malformed"),
        ({"tiers": {"only": {"fields": ["sku"], "weight": -1}}}, "negative"),
        (["id_col"], "mapping"),
    ],
)
def test_invalid_settings_are_rejected(settings, complaint):
    with pytest.raises(ConfigError, match=complaint):
        spec_from_mapping(settings)


def test_field_with_two_roles_appears_once_in_search_columns():
    assert DEFAULT_SPEC.search_columns.count("export_country") == 1
    assert (
        "export_country"
        in DEFAULT_SPEC.without_text_fields("export_country").search_columns
    )
