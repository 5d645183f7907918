"""Normalize and pre-tokenize text into the words that a BPE tokenizer encodes independently."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lanewise.llm.tokenizer_files import (
    SPACELESS_PATTERN,
    get_stage_steps,
    supports_wordwise_encoding,
)

# Vocabularies represent these bytes as Latin-1 characters and remap the rest starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_LABELS = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]

# This byte never occurs in valid UTF-8, so it is a safe prefix for marking special tokens.
SPECIAL_TOKEN_MARKER = b"\xff"

# Common Latin and Cyrillic characters that are unchanged by NFC and stable across Unicode versions.
_PLAIN_TEXT_PATTERN = (
    r"^[!-~\x{A1}-\x{12F}\x{131}-\x{17F}\x{400}-\x{45F}\x{2010}-\x{2027}]+$"
)


class WordSplitter:
    """Pre-tokenizer built from a tokenizer config, using `tokenizers` without the merges."""

    def __init__(self, config: dict) -> None:
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens[::-1])) or '.^'})"
        )
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.library = Tokenizer.from_str(json.dumps(config | overrides))
        self._bytes = {ord(label): byte for byte, label in enumerate(BYTE_LABELS)}

        normalizers = {step["type"] for step in get_stage_steps(config, "normalizer")}
        first_step, *remaining_steps = get_stage_steps(config, "pre_tokenizer")
        self._lowers = "Lowercase" in normalizers
        self.drops_spaces = (
            supports_wordwise_encoding(config)
            and first_step.get("pattern") == {"Regex": SPACELESS_PATTERN}
            and (first_step["behavior"], first_step["invert"]) == ("Removed", True)
            and not any(step["use_regex"] for step in remaining_steps)
            and "NFD" not in normalizers
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into words, as bytes. Plain texts without spaces use a vectorized path."""
        if not self.drops_spaces:
            return self._split_each(texts)
        is_plain = pc.and_not(
            pc.match_substring_regex(texts, _PLAIN_TEXT_PATTERN),
            pc.match_substring_regex(texts, self._specials.pattern),
        )
        plain_texts = (
            pc.utf8_lower(texts.filter(is_plain))
            if self._lowers
            else texts.filter(is_plain)
        )
        delimited = pc.ascii_rtrim(
            pc.replace_substring_regex(plain_texts, SPACELESS_PATTERN, r"\0 "), " "
        )
        words = pa.concat_arrays(
            [
                self._split_each(texts.filter(pc.invert(is_plain))),
                pc.split_pattern(delimited.cast(pa.binary()), " "),
            ]
        )
        return words.take(pc.rank(is_plain).to_numpy() - np.uint64(1))

    def _split_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._words, texts.to_pylist()), pa.list_(pa.binary()))

    def _words(self, text: str) -> list[bytes]:
        normalizer, words = self.library.normalizer, []
        for index, part in enumerate(self._specials.split(text)):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
                continue
            normalized = part if normalizer is None else normalizer.normalize_str(part)
            pre_tokens = self.library.pre_tokenizer.pre_tokenize_str(normalized)
            words += (
                word.translate(self._bytes).encode("latin-1") for word, _ in pre_tokens
            )
        return words
