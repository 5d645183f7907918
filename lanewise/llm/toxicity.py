"""Toxicity classification by multiple-instance learning: document labels, sentence scores.

A sentence's score is a logistic function of the cues (words and word prefixes) it contains. A
document is toxic if any sentence is, so sentence scores are combined with noisy-OR. Fitting the
combined score to document labels lets the model identify the toxic sentences.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import broadcast_model, make_elementwise_udf
from lanewise.llm.documents import sanitize_text
from lanewise.llm.examples import sample_examples, text_reference
from lanewise.llm.sketches import sketch
from lanewise.sources.staging import Staging

THRESHOLD = 0.5

_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s+|[\n。！？]\s*")
_PUNCTUATION_PATTERN = re.compile(r"[^\w ]")

_STEM_LENGTHS = range(3, 9)

# Minimum lift (toxic vs. clean frequency) and G-test statistic for a cue to be selected.
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 20.0

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
_L2_PENALTY = 0.02
_INITIAL_BIAS = -6.0
_DROPOUT = 0.5
_SEED = 42

_WORD_CONTEXTS_TYPE = pa.list_(
    pa.struct([("word", pa.string()), ("context", pa.int64())])
)
_CUE_MATCHES_TYPE = pa.list_(pa.struct([("sentence", pa.int32()), ("cue", pa.int32())]))
_SENTENCE_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
)
_PREDICTION_TYPE = pa.struct(
    [("score", pa.float64()), ("offending", pa.list_(_SENTENCE_TYPE))]
)


class _CueMatcher:
    """Single-pass Aho-Corasick cue matcher. A space in a cue matches a word boundary."""

    def __init__(self, cues: Sequence[str]) -> None:
        self._matcher = ahocorasick.Automaton()
        for cue_id, cue in enumerate(cues):
            self._matcher.add_word(cue, (cue_id, len(cue)))
        self._matcher.make_automaton()

    def hits(self, text: str) -> tuple[list[tuple[int, int]], list[int]]:
        """Return distinct (sentence, cue) index pairs and the sentence boundary offsets.

        Both lists are empty if no cue matches.
        """
        matches = (
            list(self._matcher.iter(f" {_normalize_text(text)} "))
            if len(self._matcher)
            else []
        )
        if not matches:
            return [], []
        bounds = [
            0,
            *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text)),
            len(text),
        ]
        hits = {
            (bisect_right(bounds, end + 1 - length) - 1, cue)
            for end, (cue, length) in matches
        }
        return sorted(hits), bounds


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with cue weights, a sentence-level `bias` and a `leak` term.

    The leak accounts for toxicity that no cue explains. A sentence without cues scores 0, so
    length alone never makes a document toxic.
    """

    cues: list[str]
    weights: np.ndarray
    bias: float
    leak: float
    finder: _CueMatcher

    def assess(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the document score and the span and score of each offending sentence."""
        hits, bounds = self.finder.hits(text)
        if not hits:
            return _hazard_to_probability(_logit_to_hazard(self.leak)), []
        sentence_ids, cue_ids = np.array(hits).T
        sentence_ids, inverse = np.unique(sentence_ids, return_inverse=True)
        hazards = _logit_to_hazard(
            self.bias + np.bincount(inverse, self.weights[cue_ids])
        )
        doc_score = _hazard_to_probability(_logit_to_hazard(self.leak) + hazards.sum())
        scores = _hazard_to_probability(hazards)

        flagged = (doc_score >= THRESHOLD) & (scores >= min(THRESHOLD, scores.max()))
        spans = []
        for sentence_id, sentence_score in zip(
            sentence_ids[flagged], scores[flagged], strict=True
        ):
            start, end = bounds[sentence_id : sentence_id + 2]
            spans.append((start, start + len(text[start:end].rstrip()), sentence_score))
        return doc_score, spans


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = 64_000_000
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    `sample_bytes` caps the training sample, half per class, and so bounds the data collected to
    the driver. Exact duplicates and most near-duplicates are removed so that repeated texts cannot
    dominate. If either class has no examples, the model has no cues and flags nothing as toxic.
    """
    label = F.col("toxic").cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1)).select("doc_id", label.alias("label")).distinct()
    )
    labelled = valid_labels.join(docs.select("doc_id", text_reference()), "doc_id")
    with Staging(docs.sparkSession) as staging:
        sample = sample_examples(docs, labelled, sample_bytes, staging.store)
        by_sketch = sample.withColumn("family", sketch("text", k=1)).groupBy(
            "label", "family"
        )
        examples = staging.store(by_sketch.agg(F.min("text").alias("text")))

        cues = _select_cues(examples, staging)
        matcher = _CueMatcher(cues)
        match_udf = make_elementwise_udf(
            lambda text: matcher.hits(text)[0], _CUE_MATCHES_TYPE
        )
        sort_key = F.xxhash64("label", "text").alias("order")
        bags = examples.select(
            sort_key, "label", match_udf(F.col("text")).alias("hits")
        ).toArrow()
    return ToxicityModel(cues, *_fit(bags.sort_by("order"), len(cues)), matcher)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, based only on the full text, and an `offending` array.

    `offending` lists the `start` and `end` (zero-based code point offsets) and `score` of each
    sentence at or above the threshold. A toxic document with no such sentence lists its
    highest-scoring one; a clean document lists none. Null and empty texts get the minimum score.
    """
    scored = docs.withColumn("score", _predict_toxicity(docs, model))
    return scored.withColumns(
        {name: F.col("score")[name] for name in _PREDICTION_TYPE.names}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below the threshold, unchanged. This includes null and empty text."""
    return docs.where(_predict_toxicity(docs, model)["score"] < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)
    return make_elementwise_udf(
        lambda text: model_bc.value.assess(text), _PREDICTION_TYPE
    )(sanitize_text())


def _normalize_text(text: str) -> str:
    """Lowercase the text and replace non-word characters with spaces, preserving offsets.

    U+0130 is replaced first because it is the only character that lowercases to two code points.
    """
    return _PUNCTUATION_PATTERN.sub(" ", text.replace("İ", "i").lower())


def _extract_word_contexts(text: str) -> list[tuple[str, int]]:
    """Return each distinct word with a hash of the two words around its last occurrence."""
    words = _normalize_text(text).split()
    contexts = dict(zip(words, zip(["", *words], [*words[1:], ""])))
    return [
        (word, zlib.crc32(" ".join(pair).encode())) for word, pair in contexts.items()
    ]


def _select_cues(examples: DataFrame, staging: Staging) -> list[str]:
    """Select all words and stems that are significantly more frequent in toxic examples.

    Toxic occurrences are deduplicated by context, so a passage shared by toxic texts counts once.
    """
    is_toxic = F.col("label") == 1
    word_counts = staging.store(
        examples.select(
            "label",
            make_elementwise_udf(_extract_word_contexts, _WORD_CONTEXTS_TYPE)(
                F.col("text")
            ).alias("uses"),
        )
        .select("label", F.inline("uses"))
        .groupBy("word")
        .agg(
            F.count_distinct(F.when(is_toxic, F.col("context"))).alias("toxic"),
            F.count_if(~is_toxic).alias("clean"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    n_toxic, n_clean = word_counts.agg(*sums).first()
    if not (n_toxic and n_clean):
        return []

    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    forms = F.array_distinct(
        F.array(padded, *(padded.substr(1, n + 1) for n in _STEM_LENGTHS))
    )
    cue_counts = (
        word_counts.withColumn("cue", F.explode(forms)).groupBy("cue").agg(*sums)
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    g_stat = 2 * sum(
        F.zeroifnull(observed * F.log(observed / (pooled_rate * total)))
        for observed, total in ((toxic, n_toxic), (clean, n_clean))
    )
    is_significant = (toxic / n_toxic >= _MIN_LIFT * clean / n_clean) & (
        g_stat >= _MIN_EVIDENCE
    )
    return sorted(cue_counts.where(is_significant).toArrow()["cue"].to_pylist())


def _logit_to_hazard(logit: np.ndarray | float) -> np.ndarray:
    """Return the hazard -log(1 - p), where p = sigmoid(logit). Hazards add under noisy-OR."""
    return np.logaddexp(0, logit)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _fit(bags: pa.Table, cue_count: int) -> tuple[np.ndarray, float, float]:
    """Fit non-negative weights, bias and leak by penalized maximum likelihood, using Adam.

    Each step applies dropout to the sentences of toxic examples. Otherwise one known insult would
    explain a document's label, and the model would not learn the other cues in it.
    """
    hits = bags["hits"].combine_chunks()
    rng = np.random.default_rng(_SEED)
    sentence_positions, cue_ids = (
        field.to_numpy() for field in hits.flatten().flatten()
    )
    sentence_keys = pc.list_parent_indices(hits).to_numpy() << 32 | sentence_positions
    sentence_keys, sentence_ids = np.unique(sentence_keys, return_inverse=True)
    doc_indices = sentence_keys >> 32
    is_toxic = bags["label"].to_numpy() == 1

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        hazards = _logit_to_hazard(bias + np.bincount(sentence_ids, weights[cue_ids]))
        hazards[is_toxic[doc_indices] & (rng.random(len(doc_indices)) < _DROPOUT)] = 0
        doc_hazards = _logit_to_hazard(leak) + np.bincount(
            doc_indices, hazards, len(bags)
        )
        doc_grad = np.where(is_toxic, 1 - 1 / _hazard_to_probability(doc_hazards), 1)
        sentence_grad = doc_grad[doc_indices] * _hazard_to_probability(hazards)
        cue_grad = (
            np.bincount(cue_ids, sentence_grad[sentence_ids], cue_count)
            + _L2_PENALTY * weights
        )
        return np.r_[
            cue_grad,
            sentence_grad.sum(),
            doc_grad.sum() * _hazard_to_probability(_logit_to_hazard(leak)),
        ]

    params = np.r_[np.zeros(cue_count), _INITIAL_BIAS, _INITIAL_BIAS]
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1 if cue_count else 0):
        grad = compute_gradient(params[:-2], *params[-2:])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        params -= (
            _LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params[:-2] = np.maximum(params[:-2], 0)
    return params[:-2], *params[-2:]
