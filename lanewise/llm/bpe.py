"""BPE encoding and decoding using a compiled automaton.

The automaton is compiled once and broadcast; its size depends only on the vocabulary. Texts are
encoded within their input partitions, with no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.batches import make_vectorized_udf, broadcast_model
from lanewise.llm.bpe_automaton import Automaton
from lanewise.llm.bpe_words import BYTE_LABELS, SPECIAL_TOKEN_MARKER, WordSplitter
from lanewise.llm.documents import sanitize_text
from lanewise.llm.tokenizer_files import get_stage_steps

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct([("ids", _TOKEN_IDS_TYPE), ("decoded", pa.string())])

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BpeCodec:
    """Column functions for a byte-level BPE tokenizer in the `tokenizers` library's JSON format.

    Output matches that library with truncation, padding and special token insertion disabled.
    Special tokens in the input are encoded as their ids and preserved when decoding. Encoding uses
    the library only for normalization and pre-tokenization; the merges are never passed to it.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: Path | str) -> None:
        self._tables = broadcast_model(
            spark, _CodecTables(json.loads(Path(tokenizer_path).read_bytes()))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text returns an empty array."""
        tables = self._tables
        return make_vectorized_udf(
            lambda texts: tables.value.encode(texts), _TOKEN_IDS_TYPE
        )(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, skipping null and unknown ids. A null array returns an empty string."""
        tables = self._tables
        ids_or_empty = F.coalesce(ids, F.array().cast("array<int>"))
        return make_vectorized_udf(lambda ids: tables.value.decode(ids), pa.string())(
            ids_or_empty
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single pass, returning a struct of `ids` and `decoded`."""
        tables = self._tables

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = tables.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, tables.value.decode(ids)], fields=_ROUND_TRIP_TYPE
            )

        return make_vectorized_udf(encode_and_decode, _ROUND_TRIP_TYPE)(
            sanitize_text(text)
        )


class _CodecTables:
    """Lookup tables and tokenizer state broadcast to tasks for encoding and decoding."""

    def __init__(self, config: dict) -> None:
        _check_supported(config)
        model = config["model"]
        vocab = config["model"]["vocab"]
        suffixes = ("", model.get("end_of_word_suffix") or "")
        symbols = np.array(
            [[vocab[byte + suffix] for byte in BYTE_LABELS] for suffix in suffixes]
        )
        self._inner_symbols, self._last_symbols = symbols.astype(np.int32)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self._automaton = Automaton(np.unique(symbols).tolist(), merges)

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        marked_tokens = [
            SPECIAL_TOKEN_MARKER + text.encode() for text in special_tokens
        ]
        self._special_words = pa.array(marked_tokens, pa.binary())
        self._special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], _TOKEN_IDS_TYPE
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        self._labels = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._splitter = WordSplitter(config)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if self._splitter.drops_spaces:
            return _encode_parts(pc.ascii_split_whitespace(texts), self._encode_texts)
        return self._encode_texts(texts)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each id sequence to text. If no decoder is configured, join tokens with spaces."""
        ids = sequences.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._labels)))
        tokens = self._labels.take(pc.if_else(in_range, ids, None))
        offsets = sequences.offsets.to_numpy() - sequences.offsets[0].as_py()
        if tokens.null_count:
            offsets = np.append(0, np.cumsum(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        token_lists = _lists(tokens, offsets)
        if (decoder := self._splitter.library.decoder) is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return _encode_parts(self._splitter.split(texts), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = np.append(0, np.cumsum(pc.binary_length(words)))
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        symbols = self._inner_symbols[word_bytes]
        symbols[offsets[1:] - 1] = self._last_symbols[word_bytes[offsets[1:] - 1]]
        ids = _lists(*self._automaton.encode(symbols, offsets))

        special_indices = pc.add(pc.index_in(words, self._special_words), len(words))
        indices = pc.coalesce(special_indices, pa.array(np.arange(len(words))))
        return pa.concat_arrays([ids, self._special_ids]).take(indices)


def _encode_parts(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct part once, then concatenate the token ids for each row's parts."""
    dict_encoded = parts.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return _lists(ids.values, ids.offsets.take(parts.offsets))


def _lists(
    values: pa.Array | np.ndarray, offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _check_supported(config: dict) -> None:
    model = config["model"]
    is_byte_level = any(
        step["type"] == "ByteLevel" for step in get_stage_steps(config, "pre_tokenizer")
    )
    if model.get("type") != "BPE" or not is_byte_level:
        raise ValueError("Only byte-level BPE tokenizers can be compiled")
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    for token in config["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
