import hashlib
import json

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lanewise.llm import token_counts
from lanewise.llm.queries import document_token_counts
from lanewise.llm.token_counts import count_tokens, tokenizer_digest
from lanewise.llm.tokenizer_files import resolve_tokenizer_path
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    jumble,
    table,
    add_conflicting_columns,
)


@pytest.fixture
def byte_bpe():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def test_counts_match_tokenizers_library(spark, tmp_path, byte_bpe):
    texts = [*EDGE_CASE_TEXTS, *map(jumble, range(300)), " the" * 1024, " the" * 1025]
    rows = [(None, "no id"), *enumerate(texts), (999, "twice"), (999, "twice")]
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokenizer = Tokenizer.from_file(str(byte_bpe))

    def build_expected_row(doc_id, text):
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        return doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024

    assert sorted_rows(document_token_counts(spark, str(tmp_path))) == [
        build_expected_row(*row) for row in rows
    ]


@pytest.mark.parametrize("few_misses", [True, False])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, byte_bpe, monkeypatch, few_misses
):
    monkeypatch.setattr(token_counts, "is_small", lambda misses: few_misses)
    # Seed the cache with a deliberately wrong count, stored twice, to show hits are not recomputed.
    cached_rows = [(hashlib.sha256(b"known").digest(), 77)] * 2
    partition_path = f"{tmp_path}/tokenizer={tokenizer_digest(byte_bpe)}"
    table(spark, cached_rows, "content binary, n_tokens long").write.parquet(
        f"{partition_path}/run=earlier"
    )
    docs = documents(spark, enumerate(["known", "a b", "a b", None, ""]))

    for _ in range(2):
        counts = sorted_rows(
            count_tokens(docs, byte_bpe, str(tmp_path)), "doc_id", "n_tokens"
        )

        assert counts == [(0, 77), (1, 2), (2, 2), (3, 0), (4, 0)]
        assert sorted_rows(spark.read.parquet(partition_path), "n_tokens") == [
            (0,),
            (2,),
            (77,),
            (77,),
        ]


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path, byte_bpe):
    config = json.loads(byte_bpe.read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_path = tmp_path / byte_bpe.name
    sentencepiece_path = resolve_tokenizer_path("piece_bpe_32k.model")
    modified_path.write_text(json.dumps(config))
    text = "unbelievable  ünïcode <s> 12345"
    expected = {
        byte_bpe: len(Tokenizer.from_file(str(byte_bpe)).encode(text)),
        modified_path: len(Tokenizer.from_file(str(modified_path)).encode(text)),
        sentencepiece_path: len(
            SentencePieceProcessor(model_file=str(sentencepiece_path)).encode(text)
        ),
    }
    assert len(set(expected.values())) == 3

    for path, n_tokens in expected.items():
        counts_df = count_tokens(
            documents(spark, [(1, text)]), path, f"{tmp_path}/cache"
        )
        assert sorted_rows(counts_df, "n_tokens") == [(n_tokens,)]


def test_empty_table(spark, tmp_path, byte_bpe):
    assert count_tokens(documents(spark, []), byte_bpe, str(tmp_path)).isEmpty()
