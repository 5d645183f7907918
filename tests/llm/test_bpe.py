import hashlib
import json
import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from lanewise.llm import tokenizer_files
from lanewise.llm.bpe import BpeCodec
from lanewise.llm.bpe_automaton import Automaton
from lanewise.llm.queries import bpe_digests
from lanewise.llm.tokenizer_files import WordCache, resolve_tokenizer_path
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    jumble,
    generate_text,
    table,
    add_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(0, 300, lang) for lang in ("en", "de", "ru")),
]
TEXTS += map(jumble, range(200))
TEXTS.append(
    " ".join(f"{char} a{char}b'{char}1{char}" for char in map(chr, range(0x2100)))
)


def apply_merges_in_order(word, merges):
    for left, right, merged in merges:
        result = []
        for token in word:
            if token == right and result[-1:] == [left]:
                result[-1] = merged
            else:
                result.append(token)
        word = result
    return list(word)


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab, merges = ["a", "b"], []
    while len(merges) < 14:
        left, right = (min(rng.choices(range(len(vocab)), k=2)) for _ in "lr")
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])

    words = [word for length in range(10) for word in product([0, 1], repeat=length)]
    words += [rng.choices([0, 1], k=300), [0] * 101]

    symbols, offsets = np.concatenate(words), np.cumsum([0, *map(len, words)])
    tokens, offsets = Automaton([0, 1], merges).encode(symbols, offsets)

    encodings = [ids.tolist() for ids in np.split(tokens, offsets[1:-1])]
    assert encodings == [apply_merges_in_order(word, merges) for word in words]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier"):
        Automaton([0, 1], [(2, 1, 3), (0, 1, 2)])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_matches_tokenizers_library(spark, name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    codec = BpeCodec(spark, resolve_tokenizer_path(name))
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    edge_case_ids = [None, [], [320, None, -1, 10**6, 321]]

    docs_df = documents(spark, enumerate(TEXTS)).coalesce(1)
    encoded = sorted_rows(docs_df.select("doc_id", codec.encode("text")))
    ids_df = table(
        spark, list(enumerate(expected_ids + edge_case_ids)), "n int, ids array<int>"
    ).coalesce(1)
    decoded = sorted_rows(ids_df.select("n", codec.decode("ids")))

    assert encoded == list(enumerate(expected_ids))
    expected_texts = [
        tokenizer.decode(ids, skip_special_tokens=False)
        for ids in [*expected_ids, [], [], [320, 321]]
    ]
    assert decoded == list(enumerate(expected_texts))
    if tokenizer.decoder is not None:
        assert expected_texts[: len(TEXTS)] == [text or "" for text in TEXTS]
    assert docs_df.limit(0).select(codec.round_trip("text")).isEmpty()


def test_digests_handle_edge_cases_and_duplicate_rows(spark, tmp_path):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (99, "twice"), (99, "twice")]
    docs_df = add_conflicting_columns(documents(spark, rows))
    docs_df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))

    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    assert sorted_rows(bpe_digests(spark, str(tmp_path))) == [
        build_expected_row(*row) for row in rows
    ]


def test_rejects_options_that_change_token_ids(spark, tmp_path):
    config = json.loads(resolve_tokenizer_path("byte_bpe_50k.json").read_bytes())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))

    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(spark, tmp_path / "random.json")


def test_word_cache_is_bounded_and_returns_correct_results(monkeypatch):
    monkeypatch.setattr(tokenizer_files, "_REMEMBERED_WORDS", 8)
    cache = WordCache(str.upper)
    text = f" {generate_text(1, 200)}  \n end "

    assert "".join(cache.over(text)) == text.upper()
    assert len(cache) <= 8
