"""Token counting with a content-addressed cache to avoid encoding the same text twice.

The cache is a Parquet table of `content` digests and `n_tokens`, partitioned by `tokenizer` digest.
Each run appends its own directory. Failed or concurrent runs can leave harmless duplicate entries,
but cannot lose entries or write incorrect ones.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lanewise.llm.batches import broadcast_model, make_elementwise_udf
from lanewise.llm.documents import sanitize_text
from lanewise.llm.tokenizer_files import WordCache, supports_wordwise_encoding
from lanewise.operators.joins import join_summary, is_small
from lanewise.sources.files import Folder
from lanewise.sources.formats import PARQUET
from lanewise.sources.staging import Staging, materialize

_ENTRY = "content binary, n_tokens long"

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}


def count_tokens(
    docs: DataFrame, tokenizer_path: Path | str, cache_path: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, appending new counts to the cache.

    Accepts a `tokenizers` `.json` file or a `sentencepiece` `.model` file. Counts cover the full
    text, with no added special tokens, truncation or padding. Normalisation never affects a count:
    null becomes an empty string, and invalid UTF-8 is repaired as required for encoding. Duplicate
    rows and rows with null ids are counted normally.
    """
    spark = docs.sparkSession
    tokenizer_path = Path(tokenizer_path)
    partition_path = f"{cache_path}/tokenizer={tokenizer_digest(tokenizer_path)}"
    content_digest = F.unhex(F.sha2(sanitize_text(), 256)).alias("content")
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    digests = materialize(docs.select("doc_id", n_bytes, content_digest))

    with Staging(spark) as staging:
        distinct_digests = digests.select("content").distinct()
        cache_misses = staging.store(
            distinct_digests.join(
                _read_cache(spark, partition_path), "content", "left_anti"
            )
        )
        if not cache_misses.isEmpty():
            counter = broadcast_model(spark, _make_token_counter(tokenizer_path))
            count_udf = make_elementwise_udf(
                lambda text: counter.value(text), pa.int64()
            )
            texts = _fetch_uncached_texts(
                docs.select(content_digest, "text"), cache_misses
            )
            new_counts = texts.select(
                "content", count_udf(sanitize_text()).alias("n_tokens")
            )
            PARQUET.write(new_counts, f"{partition_path}/run={uuid.uuid4().hex}")

    counts = (
        _read_cache(spark, partition_path)
        .groupBy("content")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_summary(digests, counts, "content").drop("content")


def tokenizer_digest(path: Path) -> str:
    """Return a cache key from the tokenizer file and library version, which determine the counts."""
    if path.suffix not in _LIBRARIES:
        raise ValueError(
            f"A tokenizer's file must end in {' or '.join(_LIBRARIES)}: {path.name}"
        )
    library = _LIBRARIES[path.suffix]
    library_version = f"{library} {version(library)}\n"
    return hashlib.sha256(library_version.encode() + path.read_bytes()).hexdigest()


def _read_cache(spark: SparkSession, entries: str) -> DataFrame:
    paths = [f"{entries}/{run}" for run in Folder(spark, entries).names()]
    return PARQUET.read(spark, paths, StructType.fromDDL(_ENTRY))


def _fetch_uncached_texts(texts: DataFrame, cache_misses: DataFrame) -> DataFrame:
    """Return one text per cache miss.

    A small set of misses is broadcast to filter at the scan. Otherwise, texts are deduplicated
    before the join to reduce the shuffle.
    """
    if is_small(cache_misses):
        return texts.join(
            F.broadcast(cache_misses), "content", "left_semi"
        ).dropDuplicates(["content"])
    return texts.dropDuplicates(["content"]).join(cache_misses, "content", "left_semi")


def _make_token_counter(path: Path) -> Callable[[str], int]:
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_proto=path.read_bytes())
        return lambda text: len(processor.encode(text))

    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_text_tokens(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    if not supports_wordwise_encoding(json.loads(path.read_bytes())):
        return count_text_tokens
    word_cache = WordCache(count_text_tokens)
    return lambda text: sum(word_cache.over(text))
