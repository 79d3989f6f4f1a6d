from __future__ import annotations

import pytest

from linekin import DEFAULT_SPEC, ConfigError, MatchSpec
from linekin.functions.cleaning import clean_value, is_shifted
from linekin.operators.entries import with_tokens
from linekin.operators.products import deduplicate_rows, merge_deduplicated, products
from linekin.operators.search_rows import build_search_rows
from tests.comparison import collect_sorted_rows
from tests.made_up import make_dataframe, line


def evaluate_by_value(spark, values, column):
    df = make_dataframe(spark, [{"value": value} for value in values], "value string")
    return dict(df.select("value", column).collect())


def test_cleaning_nulls_only_whole_value_placeholders(spark):
    null_cases = dict.fromkeys(
        [None, "", "  ", "None", " nOnE ", "N/A", "nan", "-", "."]
    )
    valid_cases = {
        "ST. BRISKO": "ST. BRISKO",
        " 007 ": "007",
        "NANO": "NANO",
        "\tNA": "\tNA",
        "--": "--",
    }
    assert (
        evaluate_by_value(
            spark,
            null_cases | valid_cases,
            clean_value("value", DEFAULT_SPEC.placeholders),
        )
        == null_cases | valid_cases
    )


@pytest.mark.parametrize("placeholder", ["it's\\", "not available", "néant"])
def test_cleaning_supports_arbitrary_placeholder_strings(spark, placeholder):
    expected = {placeholder.upper(): None, " ": None, "none": "none"}
    assert (
        evaluate_by_value(spark, expected, clean_value("value", [placeholder]))
        == expected
    )


def test_non_numeric_score_marks_line_as_shifted(spark):
    expected = dict.fromkeys([None, "", " ", "1", " 1.0 ", "007.50"], False)
    expected |= dict.fromkeys(["1.", ".9", "-1", "1e0", "None", '042"', "1.0\n"], True)
    assert evaluate_by_value(spark, expected, is_shifted("value")) == expected


def test_embed_text_labels_fields_in_order_and_skips_missing_values(spark):
    row = build_search_rows(
        make_dataframe(
            spark, [line(vendor_style=" NONE", product_description=" TALL\nMUG ")]
        )
    ).first()
    assert row.embed_text == (
        "vendor_name: ORVEL MILLS | product_description: TALL\nMUG | department_description: HOME"
        " | class_name: CORE MUG | export_country: PRT"
    )


def test_embed_text_uses_configured_fields(spark):
    spec = MatchSpec(text_fields=("sku", "vendor_name"), filter_fields=())
    search_df = build_search_rows(make_dataframe(spark, [line(sku="0042")]), spec)
    assert collect_sorted_rows(search_df) == [
        ("R1", "C1", "0042", "ORVEL MILLS", "sku: 0042 | vendor_name: ORVEL MILLS")
    ]


def test_non_import_country_is_excluded_from_text_but_kept_for_filters(spark):
    flags = {"R1": " import ", "R2": "DOMESTIC", "R3": None}
    lines_df = make_dataframe(
        spark, [line(rec_id, import_domestic=flag) for rec_id, flag in flags.items()]
    )
    search_df = with_tokens(build_search_rows(lines_df))
    actual = {
        row.rec_id: (row.export_country, "PRT" in row.embed_text, "prt" in row.tokens)
        for row in search_df.collect()
    }
    assert actual == {
        "R1": ("PRT", True, True),
        "R2": ("PRT", False, False),
        "R3": ("PRT", False, False),
    }


def test_product_has_no_country_token_when_flag_and_country_come_from_different_lines(
    spark,
):
    lines_df = make_dataframe(
        spark, [line("R1", export_country=None), line("R2", import_domestic="TRANSFER")]
    )
    (product,) = with_tokens(products(build_search_rows(lines_df))).collect()
    assert (product.import_domestic, product.export_country) == ("IMPORT", "PRT")
    assert "prt" not in product.tokens


@pytest.mark.parametrize(
    ("mode", "ids"),
    [("quarantine", {" R1"}), ("drop", {" R1"}), ("keep", {" R1", "R2"})],
)
def test_build_search_rows_filters_invalid_lines_by_mode(spark, mode, ids):
    empty_text_line = line(
        "R3",
        **dict.fromkeys(DEFAULT_SPEC.text_fields[:-1], "n/a"),
        import_domestic="DOMESTIC",
    )
    lines = [
        line(" R1", ps_product_id=""),
        line("R2", confidence_score="R9"),
        line(" "),
        line(None),
        empty_text_line,
    ]
    assert {
        row.rec_id
        for row in build_search_rows(
            make_dataframe(spark, lines), on_malformed=mode
        ).collect()
    } == ids


def test_invalid_config_fails_fast(spark):
    lines_df = make_dataframe(spark, [line()])
    with pytest.raises(ConfigError, match="on_malformed"):
        build_search_rows(lines_df, on_malformed="ignore")
    with pytest.raises(ConfigError, match="buyer_name, banner"):
        build_search_rows(lines_df.drop("banner", "buyer_name"))


def test_deduplication_keeps_row_count_and_first_ids_in_lexicographic_order(spark):
    ids = [f"R{i}" for i in range(5, 40)]
    (product,) = deduplicate_rows(
        build_search_rows(make_dataframe(spark, [line(rec_id) for rec_id in ids * 2]))
    ).collect()
    assert (product.rec_id, product.source_row_count, product.source_rec_ids) == (
        "R10",
        70,
        sorted(ids)[:20],
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (["C2", "", " ", None], ("C2", False)),
        (["C2", "C10"], ("C10", True)),
        ([""], (None, False)),
    ],
)
def test_label_ambiguity_ignores_null_and_blank_labels(spark, labels, expected):
    (product,) = products(
        build_search_rows(
            make_dataframe(spark, [line(ps_product_id=label) for label in labels])
        )
    ).collect()
    assert (product.ps_product_id, product.label_ambiguous) == expected


def test_merging_deduplicated_subsets_matches_full_deduplication(spark, awkward_dir):
    search_df = build_search_rows(spark.read.parquet(f"{awkward_dir}/po_lines.parquet"))
    is_web = search_df.source_region.eqNullSafe("WEB")
    deduplicated_subsets = deduplicate_rows(search_df.filter(is_web)), deduplicate_rows(
        search_df.filter(~is_web)
    )
    assert collect_sorted_rows(
        merge_deduplicated(*deduplicated_subsets)
    ) == collect_sorted_rows(deduplicate_rows(search_df.repartition(7)))
