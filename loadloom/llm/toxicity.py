"""Toxicity scoring with FTRL-Proximal logistic regression (McMahan et al., 2013).

Features indicate the presence of hashed word n-grams and skip-grams, so a toxic term contributes equally regardless
of text length. Words are lowercased and stripped of surrounding punctuation. Each feature has its own learning rate,
and L1 regularisation drives most weights to exactly zero. Only the non-zero weights are stored and broadcast.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadloom.llm.examples import (
    collect_examples,
    sample_balanced_examples,
    sigmoid,
    shuffled_example_indices,
)
from loadloom.llm.tasks import pack_binary, make_arrow_udf, sanitise_text
from loadloom.llm.words import hash_to_bucket, hash_ngrams, split_words

_PRIOR_COUNT = 10
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a text to a set of feature indices below ``2 ** bits``. Each shape lists an n-gram's word offsets."""

    bits: int = 22
    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct ``(text index, feature index)`` pairs as two arrays.

        Each shape has its own index range, so the many rare word pairs never collide with unigrams.
        """
        words = split_words(texts)
        words = words.respelled(
            pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
        )
        word_hashes = words.hashes()
        n_buckets = (1 << self.bits) // len(self.shapes)
        keys = []
        for i, shape in enumerate(self.shapes):
            hashes, starts = hash_ngrams(word_hashes, words.owners, shape)
            keys.append(
                (words.owners[starts] << self.bits)
                + i * n_buckets
                + hash_to_bucket(hashes, n_buckets)
            )
        keys = np.sort(np.concatenate(keys))
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return keys >> self.bits, (keys & ((1 << self.bits) - 1)).astype(np.uint32)

    def features(self, texts: pa.Array) -> pa.Array:
        """Return each text's feature indices, packed as a binary value."""
        text_indices, feature_indices = self.present(texts)
        return pack_binary(
            feature_indices, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: sorted feature indices, their non-zero weights, and the intercept."""

    hasher: NgramHasher
    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Predict the probability that each text is toxic."""
        text_indices, feature_indices = self.hasher.present(texts)
        has_weight = np.isin(feature_indices, self.coordinates, kind="table")
        weights = self.weights[
            np.searchsorted(self.coordinates, feature_indices[has_weight])
        ]
        return pa.array(
            sigmoid(
                np.bincount(text_indices[has_weight], weights, len(texts))
                + self.intercept
            )
        )


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser with a per-feature learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``.

    Each step drops a ``dropout`` fraction of the example's features, so that co-occurring toxic terms all gain weight.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    dropout: float = 0.2
    steps: int = 30_000
    seed: int = 0

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit weights and an intercept. Examples list feature indices; feature ``i`` always has value ``values[i]``."""
        intercept_index = len(values)
        values = np.append(values, 1.0)
        z = np.zeros(len(values))
        squared_grad_sums = np.zeros(len(values))
        rng = np.random.default_rng(self.seed)
        for example_index in shuffled_example_indices(
            len(labels), self.steps, self.seed
        ):
            feature_indices = examples[example_index]
            active = np.append(
                feature_indices[rng.random(len(feature_indices)) >= self.dropout],
                intercept_index,
            )
            old_sums = squared_grad_sums[active]
            weights = self._weights(z[active], old_sums)
            gradients = (
                sigmoid(weights @ values[active]) - labels[example_index]
            ) * values[active]
            squared_grad_sums[active] = new_sums = old_sums + gradients**2
            z[active] += (
                gradients
                - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
            )
        weights = self._weights(z, squared_grad_sums)
        return weights[:intercept_index], float(weights[intercept_index])

    def _weights(self, z: np.ndarray, squared_grad_sums: np.ndarray) -> np.ndarray:
        """Compute the closed-form proximal step. Weights are zero where the linear accumulator has ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    optimiser: FtrlOptimiser = FtrlOptimiser(),
    max_examples: int = 12_000,
    max_bytes: int = 96 << 20,
) -> ToxicityModel:
    """Train a model on the full texts of ``docs(doc_id, text)`` and ``labels(doc_id, label)``, where 1 is toxic.

    Spark draws and featurises a class-balanced sample of at most ``max_examples`` documents, and at most ``max_bytes``
    of features are collected to the driver. See :func:`~loadloom.llm.examples.sample_balanced_examples` for how
    irregular labels are handled. With no training examples, the model scores every text 0.5.
    """
    features_udf = make_arrow_udf(docs.sparkSession, hasher.features, "binary")
    sample = sample_balanced_examples(docs, labels, max_examples).withColumn(
        "features", features_udf("text")
    )
    raw_examples, example_labels = collect_examples(sample, np.uint32, max_bytes)
    selected_features, feature_values = _compute_log_count_ratios(
        raw_examples, example_labels, 1 << hasher.bits
    )
    is_selected = np.zeros(1 << hasher.bits, bool)
    is_selected[selected_features] = True
    examples = [
        np.searchsorted(selected_features, indices[is_selected[indices]])
        for indices in raw_examples
    ]
    weights, intercept = optimiser.fit(examples, example_labels, feature_values)
    weights *= feature_values
    return ToxicityModel(
        hasher, selected_features[weights != 0], weights[weights != 0], intercept
    )


def _compute_log_count_ratios(
    examples: list[np.ndarray], labels: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the features that are more than twice as frequent in toxic examples.

    Each value is the smoothed log-count ratio (Wang and Manning, 2012) minus ``log(2)``. Other features are dropped,
    because benign text should never offset a toxic term.
    """
    counts = np.zeros((2, size), np.float32)
    for feature_indices, label in zip(examples, labels, strict=True):
        counts[label, feature_indices] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    counts *= totals.sum() / totals
    ratios = (counts[1] + _PRIOR_COUNT) / (counts[0] + _PRIOR_COUNT) / 2
    selected_features = np.flatnonzero(ratios > 1).astype(np.uint32)
    return selected_features, np.log(ratios[selected_features], dtype=np.float64)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that the full ``text`` is toxic, without a shuffle.

    Null, empty and blank texts get the intercept-only score. Identical texts get identical scores. Other columns
    are preserved; an existing ``score`` is overwritten.
    """
    return docs.withColumn(
        "score",
        make_arrow_udf(docs.sparkSession, model, "double")(sanitise_text("text")),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose :func:`score_toxicity` score is below ``threshold``."""
    return docs.filter(
        make_arrow_udf(docs.sparkSession, model, "double")(sanitise_text("text"))
        < threshold
    )
