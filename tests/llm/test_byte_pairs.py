import itertools
import os
import random
from base64 import b64decode, b64encode
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from cytobin.llm import queries
from cytobin.llm.byte_pairs import BytePairCodec, decode_documents, encode_documents
from cytobin.llm.infilling import InfillingSettings, apply_infilling
from cytobin.llm.token_automaton import TokenAutomaton
from tests.comparison import collect_sorted_rows
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns

# Pre-tokenization regex for the vocabularies in the tiktoken rank files.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_path(name=queries.BYTE_TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(tokenizer_path())


@pytest.fixture
def library():
    return Tokenizer.from_file(tokenizer_path())


def apply_merges_sequentially(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_sequential_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    tokens = list(b"ab")
    while len(merges) < 14:
        left, right = rng.choices(
            tokens, [len(vocab[token]) ** -2 for token in tokens], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            tokens.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton.compile(vocab, range(256), merges)

    words = [
        bytes(word)
        for size in range(10)
        for word in itertools.product(b"ab", repeat=size)
    ]
    ids, offsets = automaton.encode(pa.array(words))
    assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == [
        apply_merges_sequentially(word, merges) for word in words
    ]
    assert all(
        automaton.encode(pa.array([word]))[0].tolist()
        == apply_merges_sequentially(word, merges)
        for word in words
    )
    reachable = [
        token
        for token in tokens
        if apply_merges_sequentially(vocab[token], merges) == [token]
    ]
    pairs = list(itertools.product(reachable, repeat=2))
    is_canonical = [
        apply_merges_sequentially(vocab[left] + vocab[right], merges) == [left, right]
        for left, right in pairs
    ]
    assert automaton.has_arc(*np.array(pairs).T).tolist() == is_canonical


def test_round_trip_matches_reference_tokenizer_on_edge_cases(frame, codec, library):
    rng = random.Random(0)
    parts = [
        *"'''  \n\tstdmlrev1.é日😀\u00a0\u0085\x1c\0²",
        "'ll",
        "'re",
        "<|endoftext|>",
        "<|",
        "|>",
        "aaaa",
        "----",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    texts += [
        "a" * 20_001,
        "-" * 5_003,
        " " * 999,
        "".join(rng.choices("ACGT", k=9_000)),
        "<|endof",
        "text|>",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    expected = zip(rows, reference_token_ids(library, [text or "" for _, text in rows]))
    actual_df = decode_documents(
        encode_documents(with_conflicting_columns(frame(DOC_SCHEMA, rows)), codec),
        codec,
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (
            (row[0], len(ids), pack_token_ids(ids), row[1] or "")
            for row, ids in expected
        ),
        key=repr,
    )


def test_encodes_megabyte_words_without_splitting(frame, codec, library):
    texts = [
        "".join(random.Random(2).choices("ACGT", k=10**6)),
        " " * 10**6,
        "語" * 333_334,
    ]
    actual = dict(
        collect_sorted_rows(
            encode_documents(frame(DOC_SCHEMA, enumerate(texts)), codec),
            "doc_id",
            "ids",
        )
    )
    assert actual == dict(
        enumerate(map(pack_token_ids, reference_token_ids(library, texts)))
    )


def test_pretokenization_matches_reference_across_unicode_scripts(
    frame, codec, library
):
    code_points = itertools.chain(range(0xD800), range(0xE000, 0x33500))
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in batch)
        for batch in itertools.batched(code_points, 2000)
    ]
    actual = dict(
        collect_sorted_rows(
            encode_documents(frame(DOC_SCHEMA, enumerate(texts)), codec),
            "doc_id",
            "ids",
        )
    )
    assert actual == dict(
        enumerate(map(pack_token_ids, reference_token_ids(library, texts)))
    )


def test_added_tokens_can_be_encoded_as_plain_text(frame, codec, library):
    library.encode_special_tokens = True
    encoded_df = encode_documents(
        frame(DOC_SCHEMA, [(1, "one <|endoftext|>two")]), codec, match_added=False
    )
    assert encoded_df.first().ids == pack_token_ids(
        *reference_token_ids(library, ["one <|endoftext|>two"])
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(frame, name):
    with open(tokenizer_path(name), "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokenizer = tiktoken.Encoding(
        name,
        pat_str=WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={"<end>": len(ranks)},
    )
    rng = random.Random(3)
    tokens = [*ranks, *[b"<end>"] * 500]
    texts = [
        b"".join(rng.choices(tokens, k=30)).decode(errors="ignore") for _ in range(3000)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    codec = BytePairCodec.load_ranks(tokenizer_path(name), ["<end>"])
    actual = collect_sorted_rows(
        encode_documents(frame(DOC_SCHEMA, rows), codec, round_trip=True),
        "doc_id",
        "ids",
        "text",
    )
    expected = [
        (
            doc_id,
            pack_token_ids(tokenizer.encode(text or "", allowed_special="all")),
            text or "",
        )
        for doc_id, text in rows
    ]
    assert actual == sorted(expected, key=repr)


@pytest.mark.parametrize("first_byte, message", [(1, "some bytes"), (0, "no merge")])
def test_rejects_rank_files_with_missing_bytes_or_merges(tmp_path, first_byte, message):
    vocab = [*(bytes([byte]) for byte in range(first_byte, 256)), b"abc"]
    (tmp_path / "ranks").write_bytes(
        b"".join(
            b"%s %d\n" % (b64encode(token), rank) for rank, token in enumerate(vocab)
        )
    )
    with pytest.raises(ValueError, match=message):
        BytePairCodec.load_ranks(str(tmp_path / "ranks"))


def test_infilling_sentinels_encode_as_single_tokens(odd_docs, library):
    extra_tokens = [*InfillingSettings().marks, "<|endoftext|>"]
    library.add_special_tokens(extra_tokens)
    examples_df = apply_infilling(odd_docs).selectExpr("doc_id", "output AS text")
    encoded_df = encode_documents(
        examples_df, BytePairCodec.load(tokenizer_path(), extra_tokens), round_trip=True
    )
    expected = [
        (doc_id, pack_token_ids(*reference_token_ids(library, [text])), text)
        for doc_id, text in collect_sorted_rows(examples_df)
    ]
    assert collect_sorted_rows(encoded_df, "doc_id", "ids", "text") == sorted(
        expected, key=repr
    )
    assert any(ids.startswith(pack_token_ids([50_257])) for _, ids, _ in expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(frame, codec, library):
    rng = random.Random(1)
    candidate_ids = [
        *range(256),
        *rng.sample(range(50_256), 100),
        50_256,
        50_257,
        2**32 - 1,
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(3000)]
    rows = [
        (-2, pack_token_ids([64]) + b"\1"),
        (-1, None),
        *enumerate(map(pack_token_ids, sequences)),
    ]
    actual = dict(
        collect_sorted_rows(
            decode_documents(frame("doc_id bigint, ids binary", rows), codec),
            "doc_id",
            "text",
        )
    )
    assert actual == {
        -2: "a",
        -1: "",
        **dict(enumerate(library.decode_batch(sequences, skip_special_tokens=False))),
    }


def test_rejects_unsupported_tokenizers_and_out_of_order_merges():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        BytePairCodec.load(tokenizer_path(queries.TOKENIZER_NAME))
    vocab = [*(bytes([byte]) for byte in range(256)), b"ab", b"abc"]
    with pytest.raises(ValueError, match="earlier ones"):
        TokenAutomaton.compile(
            vocab, range(256), [(256, ord("c"), 257), (ord("a"), ord("b"), 256)]
        )


def test_handles_empty_input_and_null_text(frame, no_docs, codec):
    assert decode_documents(encode_documents(no_docs, codec), codec).collect() == []
    assert collect_sorted_rows(
        decode_documents(encode_documents(frame(DOC_SCHEMA, [(1, None)]), codec), codec)
    ) == [(1, 0, b"", "")]


def test_query_matches_reference_tokenizer(spark, small_dir, library):
    docs = collect_sorted_rows(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(library.decode(ids, False).encode()).hexdigest(),
        )
        for (doc_id, _), ids in zip(
            docs, reference_token_ids(library, [text or "" for _, text in docs])
        )
    ]
    assert collect_sorted_rows(
        queries.byte_pair_round_trips(spark, small_dir)
    ) == sorted(expected, key=repr)
