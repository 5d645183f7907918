"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes a SparkSession, the previous stage's output and the source table directory. All
stages except the last preserve the input schema and do not modify the rows they keep. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import language, mixing, simhash, toxicity
from lanewise.llm.bpe import BpeCodec
from lanewise.llm.documents import is_held_out, read_table
from lanewise.llm.queries import ENCODING_TOKENIZER, WEIGHT_CYCLE
from lanewise.llm.tokenizer_files import resolve_tokenizer_path
from lanewise.sources.staging import Staging, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`; keep null texts."""
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    model = toxicity.train_toxicity_model(read_table(spark, sf_dir), train_labels)
    return toxicity.drop_toxic(docs, model)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a corpus language.

    The filter ignores a document's `lang` column, so rows with a null or wrong value may be kept.
    """
    model = language.train_language_model(
        read_table(spark, sf_dir).where(~is_held_out())
    )
    return language.drop_unidentified(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Repeated documents keep their id."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE)
    ).documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids` and `decoded` text. Null text produces no tokens."""
    codec = BpeCodec(spark, resolve_tokenizer_path(ENCODING_TOKENIZER))
    encoded_df = docs.select(
        "doc_id", "lang", "source", codec.round_trip("text").alias("coded")
    )
    n_tokens = F.size("coded.ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "coded.*")


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage as Parquet.

    Outputs are written under `spark.checkpoint.dir`; only the final output is retained.
    """
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with Staging(spark) as staging:
        for _, stage in intermediate_stages:
            docs = staging.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
