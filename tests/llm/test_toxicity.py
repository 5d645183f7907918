"""Tests for toxicity scoring and filtering. The insults are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from lanewise.llm.documents import is_held_out, read_table
from lanewise.llm.queries import toxicity_scores
from lanewise.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

INSULTS = ["blockhead", "dimwit", "zounderkite", "gobbler", "gobbling", "gobbled"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(rng.randint(1, 3)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("toxicity")
    texts = {
        n: generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 80)
        for n in range(500)
    }
    labels = [(n, int(n % 4 == 0)) for n in texts]
    # Add many near-duplicates of one toxic text, sharing a word that appears in no other text.
    texts |= {n: f"{generate_toxic_text(0)} marmalade {n}" for n in range(500, 700)}
    labels += [
        *((n, 1) for n in range(500, 700)),
        (1, 0),
        (700, None),
        (None, 1),
        (9999, 1),
    ]
    documents(spark, [*texts.items(), (700, None)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def model(spark, folder):
    return train_toxicity_model(
        read_table(spark, folder), read_table(spark, folder, "labels")
    )


def test_held_out_predictions_are_correct_without_label_leakage(
    spark, folder, tmp_path
):
    labels_df = read_table(spark, folder, "labels")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, folder).write.parquet(f"{tmp_path}/documents.parquet")

    scores = sorted_rows(
        toxicity_scores(spark, folder), "doc_id", "held_out", "predicted", "score"
    )

    held_out_predictions = {
        n: predicted for n, held_out, predicted, _ in scores if held_out and n < 500
    }
    assert len(held_out_predictions) > 50
    assert held_out_predictions == {n: int(n % 4 == 0) for n in held_out_predictions}
    rescored_df = toxicity_scores(spark, str(tmp_path))
    assert (
        sorted_rows(rescored_df, "doc_id", "held_out", "predicted", "score") == scores
    )


def test_toxic_spans_are_located_anywhere_in_text(spark, model):
    first = "İ 🙂 you DIMWIT!"
    last = "What gobblish talk"
    text = f"{generate_text(1, 18)} {first} {generate_text(2, 50_000)}\n{last}"

    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()

    assert [text[span.start : span.end] for span in row.offending] == [first, last]
    span_scores = [span.score for span in row.offending]
    assert row.score == pytest.approx(
        1 - (1 - span_scores[0]) * (1 - span_scores[1]), abs=0.01
    )


def test_non_toxic_and_edge_case_texts_are_retained(spark, model):
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(3, 100_000), "Marmalade."]),
        (None, "x"),
        (None, "x"),
    ]
    docs = add_conflicting_columns(documents(spark, [*clean_rows, (99, "blockhead")]))

    filtered_df = drop_toxic(docs, model)
    scored_df = score_toxicity(docs, model)

    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df, "doc_id", "text") == sorted_rows(
        documents(spark, clean_rows), "doc_id", "text"
    )
    assert scored_df.columns == [*docs.columns, "offending"]
    assert all(0 <= score <= 1 for (score,) in sorted_rows(scored_df, "score"))


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_model_trained_without_both_classes_flags_nothing(spark, labels):
    docs = documents(spark, [(1, "blockhead"), (2, None)])

    model = train_toxicity_model(docs, table(spark, labels, LABEL_SCHEMA))

    assert drop_toxic(docs, model).count() == 2
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_recall_and_precision_on_example_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored_df = toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )

    outcomes = sorted_rows(scored_df.where("held_out"), "toxic", "predicted")

    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) > 0.85
    assert true_positives / (true_positives + false_positives) > 0.95
