"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any language's training examples is scored by its log frequency in each language.
An out-of-vocabulary word gets the mean score of its known n-grams, at the largest n with a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import make_vectorized_udf, broadcast_model, iter_slices
from lanewise.llm.documents import sanitize_text
from lanewise.llm.examples import sample_examples, text_reference
from lanewise.sources.staging import Staging

UNDETERMINED = "und"

_NGRAM_LENGTHS = (4, 3, 2, 1)

# Pseudocount for terms unseen in a language, normalized by the largest language's total count.
_SMOOTHING_COUNT = 0.1

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


class _TermFrequencies:
    """Per-language term gains: each term's log frequency minus that of an unseen term."""

    def __init__(self, counts: pa.Table, languages: pa.Array) -> None:
        counts = counts.sort_by([("term", "ascending"), ("label", "ascending")])
        runs = pc.run_end_encode(counts["term"].combine_chunks())
        self._terms = runs.values
        self._starts = np.append(0, runs.run_ends)
        self._width = len(languages)
        self._languages = pc.index_in(counts["label"], languages).to_numpy()
        term_counts = counts["count"].to_numpy()
        totals = np.bincount(self._languages, term_counts)
        unseen_frequency = _SMOOTHING_COUNT / totals.max(initial=1)
        self._gains = np.log(term_counts / totals[self._languages] / unseen_frequency)

    def mean_gains(
        self, terms: pa.Array, word_ids: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Return each word's mean gain per language over its known terms, or zeros if none."""
        term_ids = pc.index_in(terms, self._terms)
        word_ids = word_ids[np.asarray(term_ids.is_valid())]
        term_ids = term_ids.drop_null().to_numpy()
        sizes = self._starts[term_ids + 1] - self._starts[term_ids]
        entries = _concat_ranges(self._starts[term_ids], sizes)
        flat_indices = (
            np.repeat(word_ids, sizes) * self._width + self._languages[entries]
        )
        sums = np.bincount(flat_indices, self._gains[entries], num_words * self._width)
        known_counts = np.maximum(np.bincount(word_ids, minlength=num_words), 1)
        return sums.reshape(num_words, self._width) / known_counts[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram frequencies from a sample of each language."""

    languages: list[str]
    words: _TermFrequencies
    grams: dict[int, _TermFrequencies]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and a confidence score for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        words, text_ids = _words(texts)
        if self.languages and len(words):
            encoded = words.dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            gains = self._word_gains(encoded.dictionary).T.copy()
            totals = np.stack(
                [np.bincount(text_ids, row[word_ids], len(texts)) for row in gains], 1
            )
            # Words in a text are not independent, so scale by the square root of the word count.
            totals /= np.sqrt(
                np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
            )[:, None]
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            labels[has_letter] = np.array(self.languages, object)[
                totals.argmax(axis=1)[has_letter]
            ]
            scores[has_letter] = 1 / odds.sum(axis=1)[has_letter]
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, fields=_PREDICTION_TYPE)

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = self.words.mean_gains(words, np.arange(len(words)), len(words))
        for length, frequencies in self.grams.items():
            unseen = np.flatnonzero(~gains.any(axis=1))
            if not len(unseen):
                break
            gains[unseen] = frequencies.mean_gains(
                *_extract_ngrams(words.take(unseen), length), len(unseen)
            )
        return gains


def train_language_model(
    docs: DataFrame, sample_bytes: int = 24_000_000
) -> LanguageModel:
    """Train a model on the deduplicated `text` of rows with a non-null `lang`.

    `sample_bytes` limits the training sample, and therefore the model size. It is split evenly
    across languages, and every sampled word is kept. With no training examples, the model
    classifies every text as undetermined.
    """
    labelled = docs.select(F.col("lang").alias("label"), text_reference())
    with Staging(docs.sparkSession) as staging:
        examples = sample_examples(docs, labelled, sample_bytes, staging.store)
        partial_counts = examples.mapInArrow(
            _count_terms, "label string, term string, count long, n long"
        )
        counts = (
            partial_counts.groupBy("label", "term", "n")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    languages = counts["label"].unique().sort()
    words, *ngrams = (
        _TermFrequencies(counts.filter(pc.equal(counts["n"], n)), languages)
        for n in (0, *_NGRAM_LENGTHS)
    )
    return LanguageModel(
        languages.to_pylist(), words, dict(zip(_NGRAM_LENGTHS, ngrams))
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based only on each row's full text.

    Text that is null or has no letters gets `und` with score 0. Ties go to the language that sorts
    first, so text in an unknown script gets that language with a score of 1 / number of languages.
    """
    predicted = docs.withColumn("score", _predict_language(docs, model))
    return predicted.withColumns(
        {name: F.col("score")[name] for name in _PREDICTION_TYPE.names}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows in a known language with a score above `min_score`, leaving them unchanged."""
    return docs.where(_predict_language(docs, model)["score"] > min_score)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return make_vectorized_udf(
        lambda texts: model_broadcast.value.predict(texts), _PREDICTION_TYPE
    )(sanitize_text())


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize into lowercase runs of letters and marks; return the tokens and their text indices."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM \n]+", " ")
    tokens = pc.ascii_split_whitespace(normalized)
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def _extract_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return character n-grams and their word indices, space-padding words except for unigrams."""
    padding = " " if length > 1 else ""
    padded = [padding + word + padding for word in words.to_pylist()]
    sizes = [max(len(word) - length + 1, 0) for word in padded]
    ngrams = [
        word[i : i + length] for word, size in zip(padded, sizes) for i in range(size)
    ]
    return pa.array(ngrams, pa.string()), np.repeat(
        np.arange(len(padded)), np.array(sizes, int)
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words (`n` = 0) and n-grams per label within each slice of the examples."""

    def aggregate_counts(
        labels: pa.Array, terms: pa.Array, counts: np.ndarray, n: int
    ) -> pa.Table:
        rows = pa.table({"label": labels, "term": terms, "count": counts})
        sums = rows.group_by(["label", "term"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        columns = [
            sums["label"],
            sums["term"],
            sums["count_sum"],
            np.full(len(sums), n),
        ]
        return pa.table(columns, ["label", "term", "count", "n"])

    for batch in batches:
        for examples in iter_slices(batch):
            words, parent_indices = _words(examples["text"])
            word_counts = aggregate_counts(
                examples["label"].take(parent_indices),
                words,
                np.ones(len(words), int),
                0,
            )
            yield from word_counts.to_batches()
            for n in _NGRAM_LENGTHS:
                ngrams, parent_indices = _extract_ngrams(word_counts["term"], n)
                parents = word_counts.select(["label", "count"]).take(parent_indices)
                yield from aggregate_counts(
                    parents["label"], ngrams, parents["count"], n
                ).to_batches()
