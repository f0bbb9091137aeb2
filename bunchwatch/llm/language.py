"""Language identification with averaged embeddings of hashed subwords and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained on a bounded sample, and Spark then runs inference on the full text of every document.
"""

from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bunchwatch.llm.batches import with_arrow_columns
from bunchwatch.llm.ragged import Ragged, sizes_to_offsets, concat_ranges, split_words
from bunchwatch.llm.samples import sample_labelled_docs

UNDETERMINED = "und"

_BUCKET_BITS = 18
_LONGEST_SUBWORD = 5
_MAX_DIMENSIONS = 16
_BATCH = 64
_LEARNING_RATE = 3.0
_LONGEST_SNIPPET = 48
_CALIBRATION_SNIPPETS = 8000


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights and calibration parameters of the language classifier.

    Logits are scaled by ``sharpness * subwords ** evidence``, since a long text warrants more
    confidence than a short one with the same mean embedding. A prediction is accepted if its
    probability is at least ``min_score`` and the fraction of the text's subwords ``seen`` in
    training is at least ``min_familiarity``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    min_score: float
    sharpness: float = 1.0
    evidence: float = 0.0
    min_familiarity: float = 0.0


class _TokenizedTexts(NamedTuple):
    """The word ids of each text and the subword hash buckets of each distinct word."""

    words: Ragged
    subwords: Ragged


class _TextScores(NamedTuple):
    logits: np.ndarray
    subwords: np.ndarray
    familiarity: np.ndarray


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 6000,
    excerpt_chars: int = 600,
    steps: int = 500,
    min_score: float = 0.6,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_rows`` excerpts of ``docs``.

    Stochastic gradient descent runs on snippets from 80% of the sample. Snippets from the holdout
    set are used to calibrate the scores as probabilities and to set the minimum subword coverage
    expected of a known language. ``min_score`` is the minimum probability to accept a prediction.
    Rows with no language or no letters are ignored.
    """
    labels = docs.selectExpr("doc_id", "string(lang) AS label")
    sample = sample_labelled_docs(docs, labels, sample_rows, excerpt_chars)
    languages, targets = np.unique(sample["label"].to_numpy(), return_inverse=True)
    texts = _tokenize(sample["text"].combine_chunks())
    valid_rows = np.flatnonzero(texts.words.sizes)
    # Stratified split: hold out every fifth text per language so rare ones keep training data.
    sorted_rows = valid_rows[np.argsort(targets[valid_rows], kind="stable")]
    is_holdout = concat_ranges(0, np.bincount(targets[valid_rows])) % 5 == 4

    rng = np.random.default_rng(seed)
    dimensions = min(len(languages), _MAX_DIMENSIONS)
    model = LanguageModel(
        tuple(languages),
        embeddings=np.zeros((1 << _BUCKET_BITS, dimensions), np.float32),
        output=np.linalg.qr(rng.normal(size=(len(languages), dimensions)))[0].T,
        seen=np.zeros(1 << _BUCKET_BITS, bool),
        min_score=min_score,
    )
    for step in range(steps if len(valid_rows) else 0):
        rows = rng.choice(sorted_rows[~is_holdout], _BATCH)
        learning_rate = _LEARNING_RATE * (1 - step / steps)
        _gradient_step(
            model, _sample_snippets(texts, rows, rng), targets[rows], learning_rate
        )
    if not is_holdout.any():
        return model
    rows = rng.choice(sorted_rows[is_holdout], _CALIBRATION_SNIPPETS)
    return _calibrate(model, _sample_snippets(texts, rows, rng), targets[rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its probability ``score`` and ``accepted``.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. A model
    trained without labelled data also labels all other texts ``und``, but accepts them.
    Rows are scored independently. Existing columns with these three names are overwritten.
    """

    def predict_batch(texts: pa.Array) -> tuple:
        has_letters = pc.match_substring_regex(texts.fill_null(""), r"\p{L}")
        has_letters = has_letters.to_numpy(zero_copy_only=False)
        if not model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), has_letters
        text_scores = _score_texts(model, _tokenize(texts))
        probs = _probabilities(text_scores, model.sharpness, model.evidence)
        labels = np.where(
            has_letters, np.array(model.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(has_letters, probs.max(axis=1), 0.0)
        accepted = (scores >= model.min_score) & (
            text_scores.familiarity >= model.min_familiarity
        )
        return labels, scores, has_letters & accepted

    return with_arrow_columns(
        docs, predict_batch, "lang_pred string, score double, accepted boolean"
    )


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    """Split into words and hash the 2- to 5-byte n-grams of their lowercased letters in "<>"."""
    words, vocabulary = split_words(texts)
    letters = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", ""
    )
    word_bytes = Ragged.of_bytes(
        pc.binary_join_element_wise("<", letters.cast("string"), ">", "")
    )
    padded = np.concatenate([word_bytes.values, np.zeros(_LONGEST_SUBWORD, np.uint8)])
    n_bytes = len(word_bytes.values)
    remaining_bytes = np.repeat(word_bytes.offsets[1:], word_bytes.sizes) - np.arange(
        n_bytes
    )

    buckets = np.empty((n_bytes, _LONGEST_SUBWORD - 1), np.uint32)
    rolling_hash = np.ones(n_bytes, np.uint32)
    for offset in range(_LONGEST_SUBWORD):
        # Multiplicative hashing, with 2 ** 32 divided by the golden ratio.
        rolling_hash = (rolling_hash + padded[offset : offset + n_bytes]) * np.uint32(
            0x9E3779B1
        )
        if offset:
            buckets[:, offset - 1] = rolling_hash >> np.uint32(32 - _BUCKET_BITS)
    lengths = np.arange(2, _LONGEST_SUBWORD + 1)
    counts = np.maximum(word_bytes.sizes[:, None] - lengths + 1, 0).sum(axis=1)
    subwords = Ragged(
        buckets[remaining_bytes[:, None] >= lengths], sizes_to_offsets(counts)
    )
    return _TokenizedTexts(words.where((word_bytes.sizes > 2)[words.values]), subwords)


def _score_texts(model: LanguageModel, texts: _TokenizedTexts) -> _TextScores:
    """Score each text from its mean subword embedding, summing each distinct word only once."""
    words, subwords = texts
    buckets = subwords.values.astype(np.intp)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return Ragged(word_values[words.values], words.offsets).sums(np.float64)

    counts = np.maximum(sum_per_text(subwords.sizes), 1)
    columns = np.vstack([model.seen, model.embeddings.T])
    coverage, *hidden = (
        sum_per_text(Ragged(column.take(buckets), subwords.offsets).sums(np.float32))
        / counts
        for column in columns
    )
    return _TextScores(np.column_stack(hidden) @ model.output, counts, coverage)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _probabilities(
    text_scores: _TextScores, sharpness: float, evidence: float
) -> np.ndarray:
    # Cap the length scaling at roughly the longest snippet used in calibration.
    n_subwords = np.minimum(text_scores.subwords, 20 * _LONGEST_SNIPPET)
    return _softmax(text_scores.logits * (sharpness * n_subwords**evidence)[:, None])


def _sample_snippets(
    texts: _TokenizedTexts, rows: np.ndarray, rng: np.random.Generator
) -> _TokenizedTexts:
    """Sample a span of words from each of ``rows``, favouring short spans as the harder cases."""
    sizes = texts.words.sizes[rows]
    lengths = np.minimum(
        (_LONGEST_SNIPPET ** rng.random(len(rows))).astype(np.int64), sizes
    )
    starts = texts.words.offsets[rows] + rng.integers(sizes - lengths + 1)
    words = Ragged(
        texts.words.values[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
    )
    return _TokenizedTexts(words, texts.subwords)


def _gradient_step(
    model: LanguageModel,
    batch: _TokenizedTexts,
    targets: np.ndarray,
    learning_rate: float,
) -> None:
    """Update the model in place with one gradient descent step on a batch's cross-entropy loss."""
    subwords = batch.subwords.take(batch.words.values)
    counts = np.diff(subwords.offsets[batch.words.offsets])
    buckets, column_indices = np.unique(subwords.values, return_inverse=True)
    flat_indices = (
        np.repeat(np.arange(len(targets)) * len(buckets), counts) + column_indices
    )
    features = np.bincount(
        flat_indices, np.repeat(1 / counts, counts), len(targets) * len(buckets)
    )
    features = features.reshape(len(targets), len(buckets))

    hidden = features @ model.embeddings[buckets]
    error = _softmax(hidden @ model.output)
    error[np.arange(len(targets)), targets] -= 1
    model.embeddings[buckets] -= learning_rate * (features.T @ (error @ model.output.T))
    model.output[:] -= learning_rate / len(targets) ** 2 * (hidden.T @ error)
    model.seen[buckets] = True


def _calibrate(
    model: LanguageModel, snippets: _TokenizedTexts, targets: np.ndarray
) -> LanguageModel:
    text_scores = _score_texts(model, snippets)

    def loss(scaling: tuple[float, float]) -> float:
        target_probs = _probabilities(text_scores, *scaling)[
            np.arange(len(targets)), targets
        ]
        return -np.log(target_probs + 1e-4).mean()

    sharpness, evidence = min(
        product(np.geomspace(0.02, 4, 24), (0, 0.25, 0.5, 0.75)), key=loss
    )
    # Use half the 2nd percentile of subword coverage. An unseen script has near-zero coverage.
    threshold = float(np.quantile(text_scores.familiarity, 0.02)) / 2
    return replace(
        model, sharpness=float(sharpness), evidence=evidence, min_familiarity=threshold
    )
