"""Tokenize documents and split long ones into pieces that fit a training sequence."""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cytobin.llm.corpus import Columns, apply_text_udf
from cytobin.llm.words import Words, to_flat_bytes

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 64 * 2**20
_TEXTS_PER_CALL = 4096
_PROBE_TEXT = "It's  a Test,\tof 12 wörds:\n\nend. (x)"


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: `doc_id`, zero-based `piece`, `start` offset in the document, `length` and `ids`.

    Each document is encoded without special tokens and terminated with `eos_id`, so an empty text yields one
    token. Only documents longer than `capacity` are split. `ids` holds little-endian unsigned 32-bit
    integers. The tokenizer file is only needed on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ignores_whitespace = _encode(tokenizer, [_PROBE_TEXT]) == [
        b"".join(_encode(tokenizer, _PROBE_TEXT.split()))
    ]
    # Workers reuse broadcast values across tasks, so the encoded-word cache stored here is reused too.
    state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    eos = np.array(eos_id, ID_TYPE).tobytes()
    piece_bytes = capacity * ID_TYPE.itemsize

    def tokenize_and_split(texts: pa.Array) -> Columns:
        if ignores_whitespace:
            encoded = _encode_by_word(state.value, texts)
        else:
            encoded = _encode(state.value["tokenizer"], texts.to_pylist())
        # Otherwise Arrow's pool retains the memory used for this chunk's words for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        documents = (ids + eos for ids in encoded)
        return {
            "pieces": [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in documents
            ]
        }

    pieces = apply_text_udf(tokenize_and_split, "pieces array<binary>", _CHUNK_BYTES)[
        "pieces"
    ]
    return docs.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        np.array(encoding.ids, ID_TYPE).tobytes()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )
    ]


def _encode_by_word(state: dict, texts: pa.Array) -> list[bytes]:
    """Encode each distinct word once and concatenate the ids per text. The tokenizer must ignore whitespace."""
    words = Words.of(texts)
    word_ids, vocabulary = words.numbered()
    cache = state.get("known")
    if cache is None or cache.nbytes > _REMEMBERED_BYTES:
        cache = pa.record_batch(
            {"word": vocabulary[:0], "ids": pa.array([], pa.binary())}
        )
    vocab_idx = pc.index_in(cache["word"], vocabulary).fill_null(-1).to_numpy()
    cache_idx = np.full(len(vocabulary), -1)
    cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
    new_words = vocabulary.filter(cache_idx < 0)
    cache_idx[cache_idx < 0] = len(cache) + np.arange(len(new_words))
    encoded = pa.array(
        _encode(state["tokenizer"], new_words.to_numpy(zero_copy_only=False).tolist()),
        pa.binary(),
    )
    state["known"] = cache = pa.concat_batches(
        [cache, pa.record_batch({"word": new_words, "ids": encoded})]
    )
    data, offsets = to_flat_bytes(cache["ids"].take(cache_idx).take(word_ids))
    return [ids.tobytes() for ids in np.split(data, offsets[words.bounds[1:-1]])]
