"""Queries that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import (
    embeddings,
    language,
    main_text,
    mixing,
    sharding,
    simhash,
    toxicity,
)
from lanewise.llm.bpe import BpeCodec
from lanewise.llm.documents import is_held_out, read_table
from lanewise.llm.token_counts import count_tokens
from lanewise.llm.tokenizer_files import resolve_tokenizer_path
from lanewise.session import make_unique_shared_path

SHARDS = 40
WEIGHT_CYCLE = (3, 1, 2)
ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by byte size.

    Shards are split by language, source and length. Within ties, identical texts are adjacent.
    """
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    assignments = sharding.assign_shards(
        read_table(spark, sf_dir),
        keep=[checksum, "doc_id"],
        size=sharding.stored_size(),
        dimensions=["lang", "source", F.log1p("n_chars")],
        shards=SHARDS,
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    docs = read_table(spark, sf_dir)
    plan = mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE))
    return plan.taken().select(
        "identity.doc_id", "size", "source_size", "target", "taken"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and the page from the same host it was compared with."""
    texts = main_text.extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "paired_path", "shared_lines"
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group and its keep flag."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings")
    )


def bpe_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BpeCodec(spark, resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    tokenized = read_table(spark, sf_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    token_ids_str = F.array_join(F.col("coded.ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences. Training excludes held-out labels."""
    docs = read_table(spark, sf_dir)
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, train_labels)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "offending"
    )


def document_token_counts(
    spark: SparkSession,
    sf_dir: str,
    tokenizer_dir: str | None = None,
    cache_path: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts. Uses a new cache if `cache_path` is not set."""
    counts = count_tokens(
        read_table(spark, sf_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
        cache_path or make_unique_shared_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language. Training excludes held-out documents."""
    docs = read_table(spark, sf_dir)
    model = language.train_language_model(docs.where(~is_held_out()))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
