"""End-to-end tests for the corpus pipeline. The toxic text is synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lanewise.llm.documents import read_table
from lanewise.llm.tokenizer_files import resolve_tokenizer_path
from lanewise.sources.staging import materialize
from tests.comparison import sorted_rows
from tests.llm.corpus import documents, generate_text, table, add_conflicting_columns

LANGUAGES = ["en", "de"] * 60
CLEAN = [
    *(
        (n, generate_text(n, 90, lang), lang, "abc"[n % 3])
        for n, lang in enumerate(LANGUAGES)
    ),
    (120, generate_text("long", 3000), None, None),
    (None, generate_text("no id"), "en", "a"),
]
TOXIC = [
    (n, f"{generate_text(n)} You blockhead. {generate_text(-n)}", "en", "a")
    for n in range(200, 240)
]
UNIDENTIFIED = [(300, None), (301, ""), (302, "12 34", "en", "a")]
DUPLICATES = [CLEAN[0], (400, *CLEAN[1][1:]), (401, CLEAN[120][1] + " more", "en", "b")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = add_conflicting_columns(
        documents(spark, CLEAN + TOXIC + UNIDENTIFIED + DUPLICATES)
    )
    docs_df.coalesce(2).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(row[0], int(row in TOXIC)) for row in CLEAN + TOXIC[:30]]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, folder):
    results = [read_table(spark, folder)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    return results


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_filter_removes_only_expected_rows(outputs):
    input_df, non_toxic_df, identified_df, deduplicated_df, mixed_df, _ = outputs

    assert ids(non_toxic_df.collect()) == ids(CLEAN + UNIDENTIFIED + DUPLICATES)
    assert ids(identified_df.collect()) == ids(CLEAN + DUPLICATES)
    assert ids(deduplicated_df.collect()) == ids(CLEAN)
    assert all(
        df.dtypes == input_df.dtypes
        for df in (non_toxic_df, identified_df, deduplicated_df, mixed_df)
    )


def test_mixing_upsamples_and_downsamples_whole_documents(outputs):
    row_counts = Counter(sorted_rows(outputs[4], "doc_id", "text", "lang", "source"))

    assert set(row_counts) < set(CLEAN)
    assert {row_counts[row] for row in CLEAN if row[3] == "a"} == {2}
    assert {row_counts[row] for row in CLEAN if row[3] == "b"} == {0, 1}


def test_pipeline_tokenizes_every_mixed_row(spark, folder, outputs):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))

    encoded = sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "ids", "decoded"
    )

    expected_encodings = [
        (n, tokenizer.encode(text).ids)
        for n, text in sorted_rows(outputs[4], "doc_id", "text")
    ]
    assert encoded == [
        (n, token_ids, tokenizer.decode(token_ids))
        for n, token_ids in expected_encodings
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_empty_output_for_empty_input(spark, folder, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, []), folder
    ).isEmpty()
