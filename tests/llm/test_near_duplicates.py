import itertools
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from cytobin.llm import queries
from cytobin.llm.minhash import SimilaritySettings
from cytobin.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from cytobin.llm.statements import NEAR_DUPLICATES_SQL
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.texts import DOC_SCHEMA, apply_random_edits, run_sql, random_words


def brute_force_groups(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in components.items()
    )


@pytest.mark.parametrize("size", [8, 60, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    similarity = SimilaritySettings()
    rng = np.random.default_rng(size)
    shingles = rng.integers(2**64, size=(300, size), dtype=np.uint64)
    left_signatures, right_signatures = (
        similarity.signatures(list(np.sort(subset)))
        for subset in (shingles[:, size // 4 :], shingles[:, : -size // 4])
    )
    assert left_signatures.all() and (
        left_signatures == right_signatures
    ).mean() == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("size", [20, 200])
def test_pairs_at_similarity_threshold_share_an_lsh_bucket(size):
    similarity = SimilaritySettings(percent=85)
    word_lists = [random_words(size + 4, seed) for seed in range(1000)]
    original_buckets, truncated_buckets = (
        similarity.buckets(
            similarity.shingle_sets(
                pa.array([" ".join(words[start:]) for words in word_lists])
            )
        )
        for start in (0, size * 15 // 100)
    )
    assert (original_buckets == truncated_buckets).any(axis=1).all()


@pytest.mark.parametrize(
    "settings", [{"percent": 101}, {"percent": 40}, {"width": 0}, {"miss_rate": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SimilaritySettings(**settings)


def test_connects_near_duplicate_cluster_with_single_star_graph():
    similarity = SimilaritySettings()
    base_words = random_words(300, 1)
    texts = pa.array(
        [
            " ".join(apply_random_edits(base_words, min(seed, 2), seed))
            for seed in range(50)
        ]
    )
    with patch("numpy.bitwise_count", wraps=np.bitwise_count) as bitwise_count_spy:
        labels = similarity.connect(similarity.shingle_sets(texts), np.arange(50) + 7)
    assert labels.tolist() == [7] * 50 and bitwise_count_spy.call_count == 1


@pytest.mark.parametrize("block_texts", [256, 24, 3])
def test_groups_match_brute_force_across_block_sizes(
    frame, many_partitions, block_texts
):
    base_words = random_words(200, 1)
    chain_words = random_words(400, 2)
    boilerplate = random_words(80, 3)
    threshold_words = random_words(24, 4)
    distant_variants = [
        apply_random_edits(base_words, 4, 500 + seed) for seed in range(15)
    ]
    word_lists = [
        *(apply_random_edits(base_words, seed % 8, seed) for seed in range(90)),
        *distant_variants,
        *(
            apply_random_edits(variant, 1, 600 + seed)
            for seed, variant in enumerate(distant_variants)
        ),
        *(chain_words[start : start + 200] for start in range(0, 200, 12)),
        *(boilerplate + random_words(10, 100 + seed) for seed in range(30)),
        *([threshold_words, threshold_words[:21], threshold_words[4:]]),
        *(["Two", "words"], ["two", "WORDS"], ["words", "two"], ["É"], ["é"], [], []),
    ]
    rows = list(
        zip(
            random.Random(0).sample(range(10_000), len(word_lists)),
            map(" ".join, word_lists),
        )
    )
    groups_df = near_duplicate_groups(
        frame(DOC_SCHEMA, rows), SimilaritySettings(percent=85), block_texts
    )
    assert sorted(collect_sorted_rows(groups_df)) == brute_force_groups(rows, 85)


def test_handles_edge_case_rows(odd_docs):
    actual = collect_sorted_rows(near_duplicate_groups(odd_docs))
    assert actual == sorted(
        [
            *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, None)),
            *((doc_id, 1, doc_id, True) for doc_id in (4, 5)),
            (6, 179_996, 6, True),
            *((doc_id, 96, doc_id, True) for doc_id in (7, 7, 9, 9, None, -(2**63))),
            (8, 96, 7, False),
        ],
        key=repr,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected_ids = (1, 2, 3, 4, 5, 6, 7, 9, None, None, -(2**63))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == sorted(
        ((doc_id, "extra") for doc_id in expected_ids), key=repr
    )


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    documents = queries.read_table(spark, small_dir, "documents").toArrow()
    assert_same_rows(
        queries.near_duplicates(spark, small_dir),
        run_sql(NEAR_DUPLICATES_SQL, documents=documents),
    )
