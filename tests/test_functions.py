import math

import numpy as np
import pytest

from cytobin.config import DEFAULTS
from cytobin.functions.calls import bin_start, context_matches
from cytobin.functions.cell_ids import (
    barcode_from_raw,
    canonical_cell_id,
    infer_sample_id,
)
from cytobin.functions.text import TRUE_WORDS_AND_INITIALS, is_true, null_if_missing
from cytobin.graph.affinities import parse_target_weights
from cytobin.plans.guided import weight_tag


@pytest.fixture
def assert_maps(frame):
    def check(expression, cases: dict, column: str = "text string") -> None:
        assert (
            dict(
                frame(column, [(value,) for value in cases])
                .select("*", expression)
                .collect()
            )
            == cases
        )

    return check


def test_cell_id_variants_are_normalized(assert_maps):
    variants = [
        "IR01_AAC",
        "IR01__AAC",
        "IR01-AAC",
        "12345_IR01_Met__AAC",
        "\N{NO-BREAK SPACE}IR01_AAC\n",
    ]
    edge_cases = {
        "P60-AA-BB": "P60_AA-BB",
        "P60_AA-BB": "P60_AA-BB",
        "-A-B": "-A-B",
        "ir01-A": "ir01_A",
        None: None,
    }
    assert_maps(
        canonical_cell_id("text"),
        {**dict.fromkeys(variants, "IR01__AAC"), **edge_cases},
    )


def test_sample_id_is_inferred_with_default_or_custom_pattern(assert_maps):
    assert_maps(
        infer_sample_id("text"),
        {"NR05__AC": "NR05", "run_IR01_AC": "IR01", "P60_AC": "Unknown"},
    )
    assert_maps(
        infer_sample_id("text", "([^_]+_[^_]+)_"),
        {"IR_01_cellA": "IR_01", "_A_B_C": "Unknown"},
    )


def test_barcode_parsing_strips_each_suffix_and_prefix_once(frame):
    cases = {
        "/qc/7_IR01_Met__AC.cov.gz": "AC",
        "IR01_IR01_AC.cov.cov": "IR01_AC.cov",
        "NR02_AC ": "NR02_AC ",
    }
    lines = frame(
        "raw string, directory string",
        [(raw, "7_IR01_Met") for raw in (*cases, "IR01__.cov")],
    )
    assert dict(
        lines.select("raw", barcode_from_raw("raw", "directory")).collect()
    ) == {**cases, "IR01__.cov": None}


@pytest.mark.parametrize(
    "requested, matching",
    [("CGN", {"CGA", "cg"}), ("chn", {"CAC", "cac", "CN"}), ("CAC", {"CAC", "cac"})],
)
def test_contexts_match_by_class_or_exactly(assert_maps, requested, matching):
    contexts = ["CGA", "cg", " CG", "CAC", "cac", "CN", "C", "", "GCG"]
    assert_maps(
        context_matches(requested, "text"),
        {context: context in matching for context in contexts},
    )


def test_bin_end_position_is_inclusive(assert_maps):
    assert_maps(bin_start(5000), {1: 0, 5000: 0, 5001: 5000, 0: None}, "pos bigint")


def test_null_tokens_and_boolean_flags_are_parsed(assert_maps):
    assert_maps(
        null_if_missing("text"),
        {"NA": None, "": None, "#N/A N/A": None, " NA": " NA", "NAN": "NAN"},
    )
    assert_maps(is_true("text"), {" YES ": True, "1": True, "t": False, None: False})
    assert_maps(
        is_true("text", TRUE_WORDS_AND_INITIALS), {"T": True, "y": True, "no": False}
    )


def test_target_weights_are_parsed_and_tagged():
    assert [weight_tag(weight) for weight in parse_target_weights("0.2, 0.75 1,0")] == [
        "0p2",
        "0p75",
        "1",
        "0",
    ]


@pytest.mark.parametrize(
    "text", ["", " , ", "0.2 0.20", "1.5", "-0.1", "nan", "strong"]
)
def test_invalid_target_weights_are_rejected(text):
    with pytest.raises(ValueError):
        parse_target_weights(text)


def test_settings_are_overridden_by_dotted_name():
    updated = DEFAULTS.override(
        {"qc.min_sites": "none", "qc.max_meth": "90.5", "strict": "true", "seed": 3}
    )
    assert (
        updated.qc.min_sites,
        updated.qc.max_meth,
        updated.strict,
        updated.seed,
    ) == (None, 90.5, True, 3)
    assert updated.model == DEFAULTS.model


@pytest.mark.parametrize(
    "name, value",
    [
        ("model.size", 1),
        ("model", 1),
        ("strict", "maybe"),
        ("counts.width", "int8"),
        ("seed", "x"),
    ],
)
def test_invalid_settings_are_rejected(name, value):
    with pytest.raises(ValueError):
        DEFAULTS.override({name: value})
