import math

import pytest
from pyspark.sql import functions as F

from lanewise.llm.documents import read_table
from lanewise.llm.examples import sample_examples, text_reference
from lanewise.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_model,
)
from lanewise.llm.queries import document_languages
from lanewise.sources.staging import materialize
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 100, lang), lang) for n in range(30) for lang in SYLLABLES
    ]
    rows += [
        (90, "schungkeit", "en"),
        (91, "unlabelled"),
        (92, None, "de"),
        (93, "123", "xx"),
    ]
    return train_language_model(documents(spark, rows))


def collect_predictions(spark, model, texts):
    predictions_df = identify_language(documents(spark, enumerate(texts)), model)
    return [
        row[1:] for row in sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    ]


def test_known_words_take_precedence_over_character_features(spark, model):
    predictions = collect_predictions(
        spark, model, ["Schungkeit", "schungkeitverzuber", "qüq", "шов"]
    )

    assert [lang for lang, _ in predictions] == ["en", "de", "de", "ru"]


def test_scores_reflect_word_frequencies(spark):
    model = train_language_model(
        documents(spark, [(1, "x x x y", "a"), (2, "x y y y", "b")])
    )

    predictions = collect_predictions(spark, model, ["x", "y Y, y y!", "x y"])

    assert predictions == [
        ("a", pytest.approx(3 / 4)),
        ("b", pytest.approx(9 / 10)),
        ("a", 0.5),
    ]


def test_prediction_uses_full_text(spark, model):
    text = (
        f"{generate_text('start', 20_000, 'en')} {generate_text('rest', 60_000, 'de')}"
    )

    assert collect_predictions(spark, model, [text]) == [("de", 1.0)]


def test_handles_texts_with_no_letters_or_unknown_script(spark, model):
    predictions = collect_predictions(spark, model, [None, "", "12 ½ _ ́ 🙂", "日本語"])

    assert predictions == [("und", 0.0)] * 3 + [("de", pytest.approx(1 / 3))]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    identifiable_rows = [
        (None, generate_text(1), None),
        *[(50, generate_text(2, lang="ru"), "en")] * 2,
    ]
    unidentifiable_rows = [(60, None, "en"), (61, "42", "en"), (62, "日本語", "en")]
    docs_df = add_conflicting_columns(
        documents(spark, identifiable_rows + unidentifiable_rows)
    )

    identified_df = drop_unidentified(docs_df, model)

    assert identified_df.columns == docs_df.columns
    assert sorted_rows(identified_df, "doc_id", "text", "lang") == identifiable_rows
    assert identify_language(docs_df, model).columns == [*docs_df.columns, "lang_pred"]
    scores = [score for _, score in collect_predictions(spark, model, EDGE_CASE_TEXTS)]
    assert all(math.isfinite(score) and 0 <= score <= 1 for score in scores)


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))

    assert collect_predictions(spark, model, ["some text"]) == [("und", 0.0)]
    assert collect_predictions(spark, model, []) == []


def test_sample_is_bounded_and_keeps_all_rare_label_examples(spark):
    rows = [(n, generate_text(n) if n < 900 else "copy", "common") for n in range(1400)]
    rows += [(n, f"too long {n} " * 5000, "common") for n in range(60)]
    docs_df = documents(
        spark, [*rows, (1, "first", "rare"), (2, "second", "rare"), (3, "unlabelled")]
    )
    labels_df = docs_df.select(F.col("lang").alias("label"), text_reference())

    sample = sorted_rows(sample_examples(docs_df, labels_df, 100_000, materialize))

    common_texts = [text for label, text in sample if label == "common"]
    assert sample[len(common_texts) :] == [("rare", "first"), ("rare", "second")]
    assert len(set(common_texts)) == len(common_texts)
    assert 20_000 < sum(map(len, common_texts)) <= 50_000


def test_accuracy_on_example_corpus(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    predictions_df = document_languages(spark, corpus_dir).join(
        read_table(spark, corpus_dir), "doc_id"
    )

    held_out_rows = sorted_rows(predictions_df.where("held_out"), "lang", "lang_pred")

    assert (
        sum(lang == lang_pred for lang, lang_pred in held_out_rows) / len(held_out_rows)
        > 0.99
    )
