import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cytobin.llm import queries, tokens
from cytobin.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from tests.comparison import collect_sorted_rows
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_ROWS, random_text


def tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, capacity, tokenizer_name=queries.TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def count_valid_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_replaces_smallest_chunk_with_better_fitting_pair():
    # Greedy packing alone needs three bins: 5 + 4, 3 + 3 + 3, and 2.
    lengths = np.array([5, 4, 3, 3, 3, 2])
    assert [lengths[indices].tolist() for indices in best_two_fit(lengths, 10)] == [
        [5, 3, 2],
        [4, 3, 3],
    ]


def test_packs_equal_lengths_in_order_and_rejects_oversized_chunks():
    assert list(best_two_fit(np.array([5, 5, 5]), 10)) == [[0, 1], [2]]
    with pytest.raises(ValueError):
        list(best_two_fit(np.array([11]), 10))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50), max_size=80))
def test_packs_each_chunk_once_and_leaves_no_mergeable_bins(sizes):
    lengths = np.array(sizes, np.int64)
    bins = list(best_two_fit(lengths, 50))
    loads = sorted(int(lengths[indices].sum()) for indices in bins)
    assert (
        sorted(sum(bins, [])) == list(range(len(sizes))) and max(loads, default=0) <= 50
    )
    assert len(loads) < 2 or loads[0] + loads[1] > 50


def test_packing_is_near_optimal_and_independent_of_partitioning(
    spark, many_partitions
):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(xxhash64(id), 600) AS length"
    )
    single_partition_rows, multi_partition_rows = (
        sorted(pack_pieces(chunks_df.repartition(num_partitions), 1000, 500).collect())
        for num_partitions in (1, 5)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and len(single_partition_rows) == 3000
    )
    assert (
        count_valid_sequences(single_partition_rows, 1000)
        <= sum(row.length for row in single_partition_rows) / 1000 + 7
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(frame, monkeypatch, name):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 1000)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 6000)
    texts = ["It's  ΟΔΟΣ e\u0301 \u0301a\u00a0b\x1cc 2024!", "a <|endoftext|>b"]
    rows = list(enumerate(texts + [random_text(60, i % 7) for i in range(30)]))
    chunks_df = tokens.tokenize_pieces(
        frame(DOC_SCHEMA, rows).coalesce(1), tokenizer_path(name), 64, 1
    )
    assert collect_sorted_rows(chunks_df) == sorted(
        reference_chunks(rows, 64, name), key=repr
    )


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    chunks_df = tokens.tokenize_pieces(odd_docs, tokenizer_path(), 4096, 1).selectExpr(
        "*", "'' AS offset", "'' AS rank"
    )
    packed_df = pack_pieces(chunks_df, 4096)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in rows
    ]
    assert sorted(unpacked, key=repr) == sorted(
        reference_chunks(EDGE_CASE_ROWS, 4096), key=repr
    )
    assert count_valid_sequences(rows, 4096) == len(sequences)


def test_handles_empty_input(no_docs):
    assert (
        assemble_sequences(
            pack_pieces(queries.checksummed_pieces(no_docs), 4096)
        ).collect()
        == []
    )


def test_query_matches_reference_chunks_with_near_optimal_packing(spark, small_dir):
    documents = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.packed_pieces(spark, small_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(documents, 4096)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        count_valid_sequences(packed_rows, 4096)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )
