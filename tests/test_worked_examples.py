"""Test statistics on small tables against hand-computed expected values."""

from math import log, sqrt

import pytest

from cytobin.graph.affinities import fuzzy_pairs
from cytobin.graph.quality import (
    measure_label_purity,
    measure_preservation,
    measure_sample_mixing,
    score_modularity,
)
from cytobin.operators.embeddings import decompose_variance
from cytobin.operators.region_models import contrast_conditions, estimate_dispersion
from cytobin.operators.tabulations import count_funnel
from tests.comparison import collect_sorted_rows

EDGE_SCHEMA = "representation string, src string, dst string"


def assert_rows_approx_equal(df, expected):
    assert collect_sorted_rows(df) == [pytest.approx(row, abs=1e-9) for row in expected]


@pytest.fixture
def labelled(frame):
    cells = [
        ("a", "S1", "T"),
        ("b", "S1", "T"),
        ("c", "S2", "NK"),
        ("d", "S2", "B"),
        ("e", "S3", None),
    ]
    return frame("cell_id string, sample_id string, label string", cells)


@pytest.fixture
def hypomethylated(frame):
    cells_by_bin = {0: "abc", 10: "ae", 20: "b"}
    rows = [
        (cell, "chr1", start, start + 10)
        for start, cells in cells_by_bin.items()
        for cell in cells
    ]
    return frame("cell_id string, chrom string, start_pos bigint, end_pos bigint", rows)


def test_fuzzy_weights_sum_to_log2_k_per_cell(frame):
    # With k = 4 the weights sum to 2: 1 + 1/2 + 1/2 for a and c, and 1 + x + x^2 for b, where x = 1 / golden ratio.
    distances = {
        "a": {"b": 1, "c": 2, "d": 2},
        "b": {"a": 1, "c": 2, "d": 3},
        "c": {"d": 1, "a": 2, "b": 2},
    }
    rows = [
        (src, rank, *edge)
        for src, edges in distances.items()
        for rank, edge in enumerate(edges.items(), start=1)
    ]
    x = (sqrt(5) - 1) / 2
    assert_rows_approx_equal(
        fuzzy_pairs(
            frame("src string, neighbor_rank int, dst string, distance double", rows), 4
        ),
        [
            ("a", "b", 1, True),
            ("a", "c", 0.75, True),
            ("a", "d", 0.5, False),
            ("b", "c", (1 + x) / 2, True),
            ("b", "d", x * x, False),
            ("c", "d", 1, False),
        ],
    )


def test_dispersion_is_clamped_method_of_moments_estimate(frame):
    # Region 0: the Pearson chi-squared statistic is 1 + 1 + 4 + 4, so the estimate is (10 - 3) / (16 - 4 - 3).
    mc_by_region = {0: (1, 3, 0, 4), 1: (0, 4, 2), 2: (2, 2), 3: (1,), 4: (4, 4)}
    rows = [(region, mc, 4) for region, counts in mc_by_region.items() for mc in counts]
    assert_rows_approx_equal(
        estimate_dispersion(frame("feature_index bigint, mc bigint, cov bigint", rows)),
        [
            (0, 4, 16, 0.5, 7 / 9),
            (1, 3, 12, 0.5, 0.99),
            (2, 2, 8, 0.5, 0),
            (3, 1, 4, 0.25, 0),
            (4, 2, 8, 1, 0),
        ],
    )


def test_condition_contrast_uses_welch_t_on_sample_rates(frame):
    rates = {
        0: ((0.5, 0.9), (0.1, 0.4)),
        1: ((0.5, 0.5), (0.25, 0.25)),
        2: ((0.5,), (0.1, 0.4)),
    }
    rows = [
        ("T", region, condition, rate)
        for region in rates
        for condition, sample_rates in zip(("IR", "NR"), rates[region])
        for rate in sample_rates
    ]
    assert_rows_approx_equal(
        contrast_conditions(
            frame(
                "label string, feature_index bigint, condition string, rate double",
                rows,
            )
        ),
        [
            ("T", 0, 2, 2, 0.7, 0.25, 0.45, 0.45 / 0.25),
            ("T", 1, 2, 2, 0.5, 0.25, 0.25, None),
        ],
    )


def test_modularity_of_two_pairs_with_a_weak_bridge(frame, labelled):
    pairs_df = frame(
        "cell_a string, cell_b string, weight double",
        [("a", "b", 2), ("b", "c", 1), ("c", "d", 2)],
    )
    assert_rows_approx_equal(
        score_modularity(pairs_df, labelled, ["label", "sample_id"]),
        [
            ("label", 0.5, 4, 0.21),
            ("label", 1, 4, 0.02),
            ("sample_id", 0.5, 3, 0.55),
            ("sample_id", 1, 3, 0.3),
        ],
    )


def test_neighborhood_sample_mixing_and_label_purity(frame, labelled):
    edges_df = frame(
        EDGE_SCHEMA,
        [
            ("latent", *pair)
            for pair in ("ab", "ac", "bc", "bd", "ca", "ce", "ea", "eb")
        ],
    )
    assert_rows_approx_equal(
        measure_sample_mixing(edges_df, labelled).drop("representation"),
        [("NK", 1, 0, log(2)), ("T", 2, 0.25, log(2) / 2), ("Unannotated", 1, 0, 0)],
    )
    assert_rows_approx_equal(
        measure_label_purity(edges_df, labelled).drop("representation"),
        [("NK", 1, 0, "T"), ("T", 4, 0.25, "NK")],
    )


def test_neighbor_preservation(frame, labelled):
    pairs = {
        "latent": ("ab", "ac", "ba", "cd"),
        "uncorrected": ("ac", "ad", "ba", "ce"),
    }
    edges_df = frame(
        EDGE_SCHEMA, [(name, *pair) for name in pairs for pair in pairs[name]]
    )
    expected = [
        ("a", 1, 1 / 3),
        ("b", 1, 1),
        ("c", 0, 0),
        ("d", 0, None),
        ("e", 0, None),
    ]
    assert_rows_approx_equal(measure_preservation(edges_df, labelled), expected)


def test_variance_decomposes_into_condition_sample_and_residual(frame):
    # Condition means are 3 from the grand mean of 5; samples deviate by a further 1, and cells by 1 on a second axis.
    means = {("IR", "S1"): 1, ("IR", "S2"): 3, ("NR", "S3"): 7, ("NR", "S4"): 9}
    rows = [
        ("T", *sample, [mean, residual])
        for sample, mean in means.items()
        for residual in (-1, 1)
    ]
    rows += [
        ("B", "IR", "S1", [2, 2]),
        ("T", "Unknown", "S5", [99, 0]),
        (None, "IR", "S1", [99, 0]),
    ]
    cells_df = frame(
        "label string, condition string, sample_id string, latent array<float>", rows
    )
    expected = [
        ("latent", "B", 1, 1, 0, 0, None, None),
        ("latent", "T", 8, 2, 2, 11, 9 / 11, 1 / 11),
    ]
    assert_rows_approx_equal(decompose_variance(cells_df, ["latent"]), expected)


def test_funnel_deduplicates_cells_by_normalized_id(frame):
    raw_df, passed_df, selected_df = (
        frame("cell_id string", zip(cell_ids.split()))
        for cell_ids in (
            "IR01__A IR01_A IR01__B IR01__C NR02__A",
            "IR01__A IR01__B",
            "IR01-A IR01_A IR01_B NR02_A other",
        )
    )
    exclusion_flags = [("IR01__A", "no"), ("IR01__B", "True"), ("IR01__C", None)]
    assert_rows_approx_equal(
        count_funnel(
            raw_df,
            passed_df,
            selected_df,
            frame(
                "match_id string, exclude_from_main_analysis string", exclusion_flags
            ),
        ),
        [
            ("IR01", 3, 2, 2, 2, 1),
            ("NR02", 1, 0, 1, 0, 0),
            ("TOTAL", 4, 2, 4, 2, 1),
            ("Unknown", 0, 0, 1, 0, 0),
        ],
    )
