"""A small convolutional text classifier in NumPy, based on Kim, "Convolutional neural networks for sentence
classification" (2014): hashed word embeddings, filters of several widths, max pooling and a logistic output.

A word's embedding is the sum of the embeddings of its hashed features: the word and its prefixes. Prefixes let the
model generalise to unseen inflections of a stem. Pooling keeps each filter's top three activations (the k-max pooling
of Kalchbrenner, Grefenstette and Blunsom, 2014), which distinguishes a text with one ambiguous word from one with many.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsift.llm.batches import (
    dictionary_encode_words,
    hash_words,
    counts_to_offsets,
    slice_bounds,
)

_PREFIX_LENGTHS = (3, 5, 7)
_FILTER_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 4
_EMBEDDING_DIM = 4
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
# Padding guarantees at least this many windows, even for an empty text.
_POOL_TOP_K = _MAX_FILTER_WIDTH

_MIN_DOC_FREQUENCY = 3
_EM_ITERATIONS = 40
# Noisy-OR: the pseudocount of negative texts per feature, and the probability of a positive that no feature explains.
_NOISY_OR_SMOOTHING = 5
_LEAK_PROBABILITY = 0.01
# Prior: the fraction of features expected to raise the log odds, and the maximum increase.
_MIN_PREDICTIVE_SHARE = 0.002
_MAX_LOG_ODDS_LIFT = 7

_TRAINING_STEPS = 150
_BATCH_SIZE_PER_CLASS = 32
_LEARNING_RATE = 0.02
# The embeddings have enough capacity to memorise the training set, so use a lower rate to limit overfitting.
_EMBEDDING_LEARNING_RATE = 0.003


@dataclass
class TextCNN:
    """A convolutional text classifier and its weights.

    Attributes:
        features: sorted feature hashes that have an embedding. Unknown hashes map to the last row, which is zero.
        filters: shape (filter, word offset, embedding dimension). Narrow filters are zero-padded.
        output: shape (k, filter), with the highest pooled activation first.
    """

    features: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text. Texts are not truncated."""
        scores = np.empty(len(texts))
        for start, end in slice_bounds(texts):
            word_counts, word_ids, hashes = _featurize(texts[start:end])
            vocab_embeddings = self.embeddings[self._rows(hashes)].sum(axis=1)
            embedded, starts = _pad_texts(
                vocab_embeddings.take(word_ids, axis=0), word_counts, 0
            )
            pooled, _ = _k_max_pool(self._convolve(embedded), starts)
            scores[start:end] = self._classify(pooled)[1]
        return scores

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self.features, hashes)
        return np.where(
            np.append(self.features, -1)[rows] == hashes, rows, len(self.features)
        ).astype(np.int32)

    def _convolve(self, embedded: np.ndarray) -> np.ndarray:
        num_windows = len(embedded) - _MAX_FILTER_WIDTH + 1
        return sum(
            self.filters[:, offset] @ embedded[offset : offset + num_windows].T
            for offset in range(_MAX_FILTER_WIDTH)
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        return hidden, 0.5 + 0.5 * np.tanh(
            (np.tensordot(hidden, self.output) + self.output_bias) / 2
        )

    def gradients(
        self, rows: np.ndarray, word_counts: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        """Compute gradients of the mean log loss for a batch of texts, given as their words' embedding row indices.

        Returns the embedding rows to update and the gradient of each weight. The ``embeddings`` gradient is sparse and
        covers only those rows.
        """
        rows, starts = _pad_texts(rows, word_counts, len(self.features))
        embedded = sum(self.embeddings.take(column, axis=0) for column in rows.T)
        pooled, top_indices = _k_max_pool(self._convolve(embedded), starts)
        hidden, probabilities = self._classify(pooled)

        grad_logits = (probabilities - labels) / len(labels)
        grad_pooled = grad_logits[:, None, None] * self.output * (hidden > 0)
        word_positions = top_indices[..., None] + np.arange(_MAX_FILTER_WIDTH)
        active_rows, inverse = np.unique(rows[word_positions], return_inverse=True)
        grad_embeddings = np.zeros((len(active_rows), _EMBEDDING_DIM))
        np.add.at(
            grad_embeddings,
            inverse,
            (grad_pooled[..., None, None] * self.filters)[..., None, :],
        )
        is_known = active_rows < len(self.features)
        return active_rows[is_known], {
            "embeddings": grad_embeddings[is_known],
            "filters": np.einsum(
                "tpf,tpfod->fod", grad_pooled, embedded[word_positions]
            )
            * _filter_mask(),
            "filter_bias": grad_pooled.sum(axis=(0, 1)),
            "output": np.tensordot(grad_logits, hidden, 1),
            "output_bias": grad_logits.sum(keepdims=True),
        }


def fit(texts: pa.Array, labels: Sequence[bool], seed: int = 0) -> TextCNN:
    """Train on untruncated texts with Adam, using class-balanced mini-batches.

    If either class has no examples, training is skipped and the model scores every text as negative.
    """
    labels = np.asarray(labels, bool)
    rng = np.random.default_rng(seed)
    encoded_texts = []
    for start, end in slice_bounds(texts):
        word_counts, word_ids, hashes = _featurize(texts[start:end])
        encoded_texts += [
            (text_word_ids, hashes)
            for text_word_ids in np.split(
                word_ids, counts_to_offsets(word_counts)[1:-1]
            )
        ]
    model = _initialize_model(
        [np.unique(hashes[word_ids]) for word_ids, hashes in encoded_texts], labels, rng
    )
    if labels.all() or not labels.any():
        model.output[:] = 0
        return model

    indices_by_class = np.flatnonzero(labels), np.flatnonzero(~labels)
    moments = {
        name: np.zeros((2, *weights.shape), np.float32)
        for name, weights in vars(model).items()
    }
    for step in range(1, _TRAINING_STEPS + 1):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE_PER_CLASS) for indices in indices_by_class]
        )
        features = [
            hashes[word_ids] for word_ids, hashes in (encoded_texts[i] for i in batch)
        ]
        word_counts = np.array([len(text_features) for text_features in features])
        active_rows, gradients = model.gradients(
            model._rows(np.concatenate(features)), word_counts, labels[batch]
        )
        for name, gradient in gradients.items():
            rows, learning_rate = (
                (active_rows, _EMBEDDING_LEARNING_RATE)
                if name == "embeddings"
                else (slice(None), _LEARNING_RATE)
            )
            mean, mean_square = moments[name]
            mean[rows] += 0.1 * (gradient - mean[rows])
            mean_square[rows] += 0.01 * (gradient**2 - mean_square[rows])
            direction = (
                mean[rows]
                / (1 - 0.9**step)
                / (np.sqrt(mean_square[rows] / (1 - 0.99**step)) + 1e-3)
            )
            getattr(model, name)[rows] -= (
                learning_rate * (1 - step / (_TRAINING_STEPS + 1)) * direction
            )
    return model


def _initialize_model(
    features_by_text: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCNN:
    """Initialize the weights so that one embedding dimension and one filter detect words predictive of a positive.

    Max pooling propagates gradients to only a few windows per filter. With purely random initialization, the model
    would need far more labelled texts to find the few predictive words among thousands.
    """
    empty = np.empty(0, np.uint32)
    features, doc_freqs = np.unique(
        np.concatenate([empty, *features_by_text]), return_counts=True
    )
    positives = list(compress(features_by_text, labels))
    text_ids = np.repeat(
        np.arange(len(positives)), [len(text_features) for text_features in positives]
    )
    feature_ids = np.searchsorted(features, np.concatenate([empty, *positives]))
    feature_scores = (
        _fit_noisy_or(feature_ids, text_ids, doc_freqs)
        + _estimate_log_odds_lift(feature_ids, doc_freqs)
    ) / 2
    features = features[doc_freqs >= _MIN_DOC_FREQUENCY]
    feature_scores = feature_scores[doc_freqs >= _MIN_DOC_FREQUENCY]
    embeddings = np.zeros((len(features) + 1, _EMBEDDING_DIM), np.float32)
    embeddings[:-1] = rng.normal(0, 0.01, (len(features), _EMBEDDING_DIM))
    embeddings[:-1, 0] = feature_scores

    mask = _filter_mask()
    filters = (
        rng.normal(0, 0.3, (len(mask), _MAX_FILTER_WIDTH, _EMBEDDING_DIM)) * mask
    ).astype(np.float32)
    output = rng.normal(0, 0.1, (_POOL_TOP_K, len(mask)))
    filters[0, 0, 0], output[:, 0] = 3, 3
    return TextCNN(
        features,
        embeddings,
        filters,
        np.zeros(len(mask), np.float32),
        output,
        np.array([-4.0]),
    )


def _fit_noisy_or(
    feature_ids: np.ndarray, text_ids: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Return the square root of each feature's estimated probability of making a text positive.

    Fits a noisy-OR model to the feature occurrences in positive texts by expectation maximisation. A feature that only
    co-occurs with stronger predictors, such as a rare word in a heavily duplicated text, is explained away by them.
    """
    probabilities = np.full(len(doc_freqs), 0.01)
    for _ in range(_EM_ITERATIONS):
        likelihoods = -np.expm1(
            np.bincount(text_ids, np.log1p(-probabilities)[feature_ids])
            - _LEAK_PROBABILITY
        )
        probabilities *= np.bincount(
            feature_ids, 1 / likelihoods[text_ids], len(doc_freqs)
        ) / (doc_freqs + _NOISY_OR_SMOOTHING)
    return np.sqrt(probabilities)


def _estimate_log_odds_lift(
    feature_ids: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Estimate how much each feature alone raises a text's log odds, as a fraction of ``_MAX_LOG_ODDS_LIFT``.

    Predictive words tend to co-occur, in which case the noisy-OR model credits only one of them. This posterior mean
    credits all of them, while its prior shrinks the long tail of rare words to zero.
    """
    positive_counts = np.bincount(feature_ids, minlength=len(doc_freqs))
    packed_counts, inverse = np.unique(
        doc_freqs << 32 | positive_counts, return_inverse=True
    )
    lifts = np.arange(_MAX_LOG_ODDS_LIFT + 1)
    log_odds = (
        np.log(
            (positive_counts.sum() + 1) / (doc_freqs.sum() - positive_counts.sum() + 1)
        )
        + lifts
    )
    log_likelihoods = np.outer(packed_counts & 0xFFFFFFFF, log_odds) - np.outer(
        packed_counts >> 32, np.logaddexp(0, log_odds)
    )
    posterior = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ) * np.where(lifts, _MIN_PREDICTIVE_SHARE / _MAX_LOG_ODDS_LIFT, 1)
    return (posterior @ lifts / posterior.sum(axis=1) / _MAX_LOG_ODDS_LIFT)[inverse]


def _k_max_pool(
    activations: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k activations and their window indices, both shaped (text, k, filter). Mutates ``activations``."""
    num_filters, num_windows = activations.shape
    flat = activations.ravel()
    segment_starts = (num_windows * np.arange(num_filters)[:, None] + starts).ravel()
    lengths, pooled, top_indices = np.diff(segment_starts, append=len(flat)), [], []
    for _ in range(_POOL_TOP_K):
        pooled.append(np.maximum.reduceat(flat, segment_starts))
        max_indices = np.flatnonzero(flat == np.repeat(pooled[-1], lengths))
        top_indices.append(max_indices[np.searchsorted(max_indices, segment_starts)])
        flat[top_indices[-1]] = -np.inf
    pooled, top_indices = (
        np.reshape(values, (_POOL_TOP_K, num_filters, -1)).transpose(2, 0, 1)
        for values in (pooled, top_indices)
    )
    return pooled, top_indices % num_windows


def _filter_mask() -> np.ndarray:
    return (
        np.arange(_MAX_FILTER_WIDTH)
        < np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)[:, None]
    )[:, :, None]


def _featurize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count of each text, the vocabulary index of each word, and the vocabulary's feature hashes."""
    word_counts, word_ids, vocab = dictionary_encode_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )
    variants = {0: vocab} | {
        length: pc.utf8_slice_codeunits(vocab, 0, length) for length in _PREFIX_LENGTHS
    }
    columns = [
        (hash_words(tokens) + length).astype(np.uint32)
        for length, tokens in variants.items()
    ]
    return word_counts, word_ids, np.stack(columns, axis=1)


def _pad_texts(
    words: np.ndarray, word_counts: np.ndarray, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text so that no window spans two texts. Return the padded array and each text's first window index."""
    starts = counts_to_offsets(word_counts + _MAX_FILTER_WIDTH)
    padded = np.full(
        (starts[-1] + _MAX_FILTER_WIDTH - 1, words.shape[1]), pad_value, words.dtype
    )
    padded[
        np.arange(len(words))
        + np.repeat(_MAX_FILTER_WIDTH * np.arange(1, len(word_counts) + 1), word_counts)
    ] = words
    return padded, starts[:-1]
