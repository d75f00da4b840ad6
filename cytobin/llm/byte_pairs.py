"""Encode text to byte-level BPE token ids and decode it again, using a compiled tokenization automaton.

Neither direction needs a shuffle. The automaton is compiled once, and its size depends only on the vocabulary.
"""

import json
import sys
from base64 import b64decode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from cytobin.llm.corpus import Columns, iter_chunks, apply_text_udf
from cytobin.llm.presplit import DIGIT, LETTER, OTHER, SPACE, split_words
from cytobin.llm.token_automaton import Merge, TokenAutomaton
from cytobin.llm.tokens import ID_TYPE
from cytobin.llm.words import to_flat_bytes, from_flat_bytes

# Vocabulary files map these bytes to the code point of the same value, and all other bytes to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class BytePairCodec:
    """A vocabulary's `automaton` and the ids of its `added` tokens, which are matched before pre-tokenization."""

    automaton: TokenAutomaton
    added: dict[bytes, int]

    @classmethod
    def load(
        cls, tokenizer_path: str, extra_tokens: Sequence[str] = ()
    ) -> "BytePairCodec":
        """Compile a byte-level BPE file from the tokenizers library. The file is only needed on the driver.

        Truncation and padding are ignored. Other options that would change the ids are rejected. Any
        `extra_tokens`, such as the `InfillingSettings` sentinels, become added tokens; new ones get the next free ids.
        """
        with open(tokenizer_path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | dict(
            zip(map(chr, range(256, 512)), unprintable)
        )
        if not char_to_byte.keys() <= vocab.keys():
            raise ValueError(f"{tokenizer_path} lacks a token for some bytes")
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = [b""] * (max((vocab | added).values()) + 1)
        for text, token_id in (vocab | added).items():
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, text))
                if char_to_byte.keys() >= set(text)
                else text.encode()
            )
        added_ids = {
            text.encode(): token_id for text, token_id in added.items()
        } | _register_tokens(id_to_bytes, extra_tokens)
        return cls(
            TokenAutomaton.compile(
                id_to_bytes, [vocab[char] for char in char_to_byte], merges
            ),
            added_ids,
        )

    @classmethod
    def load_ranks(
        cls, ranks_path: str, extra_tokens: Sequence[str] = ()
    ) -> "BytePairCodec":
        """Compile a tiktoken file, which has a base64 token and its rank on each line, and no special tokens.

        The file doesn't specify a pre-tokenizer, so its vocabulary must have been trained on the splits that
        `split_words` produces. It is rejected unless every multi-byte token is a merge of two with lower ranks.
        """
        with open(ranks_path, "rb") as file:
            ranks = {
                b64decode(token): int(rank)
                for token, rank in filter(None, map(bytes.split, file))
            }
        alphabet = [rank for token, rank in ranks.items() if len(token) == 1]
        if len(alphabet) < 256:
            raise ValueError(f"{ranks_path} lacks a token for some bytes")
        id_to_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            id_to_bytes[rank] = token
        merges = [
            _find_last_merge(token, ranks) for token in id_to_bytes if len(token) > 1
        ]
        added_ids = _register_tokens(id_to_bytes, extra_tokens)
        return cls(TokenAutomaton.compile(id_to_bytes, alphabet, merges), added_ids)


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    match_added: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens` and `ids` packed as little-endian uint32 values.

    The ids match the tokenizers library with no special tokens inserted; null or empty text has no ids.
    If `match_added` is false, added tokens such as `<|endoftext|>` are encoded as ordinary text. Setting
    `round_trip` also adds the `text` that `decode_documents` would, without a second Python worker per task.
    """
    lookup_tables = docs.sparkSession.sparkContext.broadcast(
        (vars(codec.automaton), _build_char_class_table())
    )
    added_tokens = codec.added if match_added else {}

    def encode(texts: pa.Array) -> Columns:
        automaton = TokenAutomaton(**lookup_tables.value[0])
        char_classes = lookup_tables.value[1]
        columns = encode_texts(texts, automaton, added_tokens, char_classes)
        return (
            {**columns, "text": decode_ids(columns["ids"], automaton)}
            if round_trip
            else columns
        )

    encoded = apply_text_udf(
        encode, "n_tokens bigint, ids binary" + ", text string" * round_trip
    )
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_documents(encoded_docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing column of that name.

    Any sequence can be decoded, even one the encoder would never produce. Special tokens are written out; unknown
    ids and a truncated final id are skipped. Invalid UTF-8 becomes U+FFFD. Null `ids` decode to an empty string.
    """
    lookup_tables = encoded_docs.sparkSession.sparkContext.broadcast(
        vars(codec.automaton)
    )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = TokenAutomaton(**lookup_tables.value)
        return (
            decode_ids(ids[chunk], automaton)
            for ids in batches
            for chunk in iter_chunks(ids)
        )

    aligned_ids_sql = (
        f"coalesce(substr(ids, 1, length(ids) - length(ids) % {ID_TYPE.itemsize}), X'')"
    )
    return encoded_docs.withColumn("text", decode(F.expr(aligned_ids_sql)))


def encode_texts(
    texts: pa.Array,
    automaton: TokenAutomaton,
    added_tokens: dict[bytes, int],
    char_classes: np.ndarray,
) -> Columns:
    """Return `n_tokens` and `ids` per text, given each code point's class. Each distinct word is encoded once."""
    words = split_words(texts, char_classes, list(added_tokens))
    word_indices, unique_words = words.numbered()
    ids, offsets = automaton.encode(unique_words)
    # Every occurrence of an added token has already been split off, so a word that equals one is that token.
    added_indices = (
        pc.index_in(unique_words, pa.array(list(added_tokens), unique_words.type))
        .fill_null(-1)
        .to_numpy()
    )
    lookup_indices = np.where(
        added_indices < 0,
        np.arange(len(unique_words)),
        len(unique_words) + added_indices,
    )
    ids = np.append(ids, list(added_tokens.values())).astype(ID_TYPE)
    offsets = np.append(offsets, np.arange(offsets[-1], len(ids)) + 1)
    data, word_offsets = to_flat_bytes(
        from_flat_bytes(ids, offsets * ID_TYPE.itemsize).take(
            lookup_indices[word_indices]
        )
    )
    text_offsets = word_offsets[words.bounds]
    return {
        "n_tokens": np.diff(text_offsets) // ID_TYPE.itemsize,
        "ids": from_flat_bytes(data, text_offsets),
    }


def decode_ids(sequences: pa.Array, automaton: TokenAutomaton) -> pa.Array:
    """Decode sequences of little-endian uint32 token ids into strings."""
    data, offsets = to_flat_bytes(sequences)
    decoded_bytes, token_offsets = automaton.emit(data.view(ID_TYPE))
    raw_texts = from_flat_bytes(
        decoded_bytes, token_offsets[offsets // ID_TYPE.itemsize]
    )
    return pa.array(
        [text.decode(errors="replace") for text in raw_texts.to_pylist()], pa.string()
    )


def _register_tokens(
    id_to_bytes: list[bytes], tokens: Sequence[str]
) -> dict[bytes, int]:
    """Append any new tokens to `id_to_bytes` in place, and return the ids of all the given tokens."""
    if not all(tokens):
        raise ValueError("an added token can't be empty")
    unique_tokens = dict.fromkeys(map(str.encode, tokens))
    id_to_bytes += [token for token in unique_tokens if token not in id_to_bytes]
    return {token: id_to_bytes.index(token) for token in unique_tokens}


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> Merge:
    """Find the merge that produces a token by applying lower-rank merges to its bytes until two parts remain."""
    token_rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(left + right, token_rank), pos)
            for pos, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"the token {token!r} is no merge of two earlier ones")
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]], token_rank


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    for option in ("single_word", "lstrip", "rstrip"):
        unsupported += [f"added tokens with {option}"] * any(
            token[option] for token in config["added_tokens"]
        )
    if model.get("type", "BPE") != "BPE" or config["normalizer"]:
        unsupported.append("another model or a normalizer")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        unsupported.append("another pre-tokenizer")
    if unsupported:
        raise ValueError(
            f"only plain byte-level BPE can be compiled, but this one has {', '.join(unsupported)}"
        )


@cache
def _build_char_class_table() -> np.ndarray:
    """Classify every code point, using the tokenizers library's own tables since Unicode versions differ."""
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    block_size = 2**11
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (DIGIT, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for offset in range(0, len(char_classes), block_size):
            # The surrogates fill exactly one block, and are skipped.
            block = (
                np.arange(offset, offset + block_size, dtype="<u4")
                .tobytes()
                .decode("utf-32-le", "ignore")
            )
            for _, (start, stop) in matcher.pre_tokenize_str(block):
                char_classes[offset + start : offset + stop] = char_class
    return char_classes
