"""Quality classifier using supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

A word's vector is the mean of the hashed vectors of the word and its character n-grams. A document's vector is the
mean over its words, its word bigrams and one end-of-text token, and a softmax layer turns it into probabilities.
All bigrams that repeat the same word share one vector, so repetition is detected even for out-of-vocabulary words.
Case and punctuation are preserved because they are strong quality signals.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadloom.llm.examples import (
    collect_examples,
    sample_balanced_examples,
    shuffled_example_indices,
)
from loadloom.llm.tasks import (
    sizes_to_offsets,
    concat_ranges,
    make_arrow_udf,
    sanitise_text,
)
from loadloom.llm.words import Words, hash_to_bucket, hash_ngrams, split_words

_END_OF_TEXT = 0
_DOUBLED_WORD = 1
_RESERVED_ROWS = 2
_WEIGHTED_ROW = np.dtype([("row", "<i4"), ("weight", "<f4")])


class _EmbeddingRows(NamedTuple):
    """Embedding table row indices, each paired with the index of the vocabulary entry or text it belongs to."""

    rows: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class SubwordHasher:
    """Maps words, character n-grams and word bigrams to the ``buckets`` rows of an embedding table."""

    buckets: int = 1 << 18
    gram_lengths: tuple[int, ...] = (2, 3, 4)

    def subwords(self, vocabulary: pa.Array) -> _EmbeddingRows:
        """Return each vocabulary entry's embedding rows: one for the word and one per character n-gram of ``<word>``."""
        word_ids = np.arange(len(vocabulary))
        delimited_words = "".join(
            [f"<{word}>" for word in vocabulary.to_numpy(zero_copy_only=False)]
        )
        code_points = np.frombuffer(delimited_words.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        char_to_word = np.repeat(word_ids, pc.utf8_length(vocabulary).to_numpy() + 2)
        rows = [
            self._rows(Words(vocabulary, word_ids, word_ids, len(word_ids)).hashes())
        ]
        row_word_ids = [word_ids]
        for length in self.gram_lengths:
            hashes, starts = hash_ngrams(code_points, char_to_word, range(length))
            rows.append(self._rows(hashes))
            row_word_ids.append(char_to_word[starts])
        return _EmbeddingRows(np.concatenate(rows), np.concatenate(row_word_ids))

    def bigrams(self, words: Words) -> _EmbeddingRows:
        """Return the embedding rows for each text's word bigrams."""
        hashes, starts = hash_ngrams(words.hashes(), words.owners, (0, 1))
        is_repeat = words.ids[starts] == words.ids[starts + 1]
        return _EmbeddingRows(
            np.where(is_repeat, _DOUBLED_WORD, self._rows(hashes)), words.owners[starts]
        )

    def features(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct embedding rows and their mean-pooling weights, packed as bytes."""
        words = split_words(texts)
        subwords = self.subwords(words.vocabulary)
        bigrams = self.bigrams(words)
        rows_by_word = subwords.rows[np.argsort(subwords.owners, kind="stable")]
        row_counts = np.bincount(subwords.owners)
        word_offsets = sizes_to_offsets(row_counts)
        bigram_offsets = np.searchsorted(bigrams.owners, np.arange(len(texts) + 1))
        packed = []
        for i, (start, end) in enumerate(pairwise(sizes_to_offsets(words.counts()))):
            word_ids, term_freqs = np.unique(words.ids[start:end], return_counts=True)
            extra_rows = np.append(
                bigrams.rows[bigram_offsets[i] : bigram_offsets[i + 1]], _END_OF_TEXT
            )
            rows = np.concatenate(
                (
                    rows_by_word[
                        concat_ranges(word_offsets[word_ids], row_counts[word_ids])
                    ],
                    extra_rows,
                )
            )
            weights = np.concatenate(
                (
                    np.repeat(term_freqs / row_counts[word_ids], row_counts[word_ids]),
                    np.ones(len(extra_rows)),
                )
            )
            unique_rows, inverse = np.unique(rows, return_inverse=True)
            pooling_weights = np.bincount(inverse, weights) / weights.sum()
            packed.append(
                np.rec.fromarrays(
                    (unique_rows, pooling_weights), dtype=_WEIGHTED_ROW
                ).tobytes()
            )
        return pa.array(packed, pa.binary())

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return (
            hash_to_bucket(hashes, self.buckets - _RESERVED_ROWS).astype(np.int32)
            + _RESERVED_ROWS
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: ``buckets x dimensions`` embeddings and a ``dimensions x 2`` output layer with its bias."""

    hasher: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scorer(self) -> "_Scorer":
        """Return a callable that maps texts to the probability of label 1.

        The output layer is linear, so it is applied to the embedding table up front. Tasks then only need to
        receive and average two logits per row.
        """
        return _Scorer(
            self.hasher,
            np.ascontiguousarray((self.embeddings @ self.output).T),
            self.bias,
        )


@dataclass(frozen=True)
class _Scorer:
    hasher: SubwordHasher
    row_logits: np.ndarray
    bias: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        subwords = self.hasher.subwords(words.vocabulary)
        bigrams = self.hasher.bigrams(words)
        row_counts = np.bincount(subwords.owners)
        logit_sums = [
            words.total(
                np.bincount(subwords.owners, logits[subwords.rows]) / row_counts
            )
            + np.bincount(bigrams.owners, logits[bigrams.rows], len(texts))
            + float(logits[_END_OF_TEXT])
            for logits in self.row_logits
        ]
        token_counts = np.maximum(2 * words.counts(), 1)
        return pa.array(
            _softmax(np.stack(logit_sums, axis=1) / token_counts[:, None] + self.bias)[
                :, 1
            ]
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    hasher: SubwordHasher = SubwordHasher(),
    max_examples: int = 4_000,
    max_bytes: int = 64 << 20,
    **sgd_params: float,
) -> QualityClassifier:
    """Fit a classifier on the full texts of ``docs(doc_id, text)`` and ``labels(doc_id, label)``, where 1 is good.

    Spark draws and featurises a class-balanced sample of at most ``max_examples`` documents, and at most
    ``max_bytes`` of features are collected to the driver. See
    :func:`~loadloom.llm.examples.sample_balanced_examples` for label edge cases.
    ``sgd_params`` are passed to :func:`fit_sgd`. With no training examples, the model scores every text 0.5.
    """
    features_udf = make_arrow_udf(docs.sparkSession, hasher.features, "binary")
    sample = sample_balanced_examples(docs, labels, max_examples).withColumn(
        "features", features_udf("text")
    )
    return fit_sgd(
        hasher, *collect_examples(sample, _WEIGHTED_ROW, max_bytes), **sgd_params
    )


def fit_sgd(
    hasher: SubwordHasher,
    examples: list[np.ndarray],
    labels: np.ndarray,
    dimensions: int = 8,
    steps: int = 12_000,
    embedding_lr: float = 20.0,
    output_lr: float = 0.02,
    seed: int = 0,
) -> QualityClassifier:
    """Minimise cross-entropy with SGD, using one example per step and learning rates that decay linearly to zero.

    Each embedding receives only a small fraction of a document's gradient, so its learning rate is much higher.
    """
    embeddings = np.zeros((hasher.buckets, dimensions), np.float32)
    output = (
        np.random.default_rng(seed)
        .normal(0, dimensions**-0.5, (dimensions, 2))
        .astype(np.float32)
    )
    bias = np.zeros(2, np.float32)
    for step, example_idx in enumerate(
        shuffled_example_indices(len(labels), steps, seed)
    ):
        features = examples[example_idx]
        rows = features["row"].astype(np.intp)
        weights = np.ascontiguousarray(features["weight"])
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ output + bias)
        error[labels[example_idx]] -= 1
        error *= 1 - step / steps
        embeddings[rows] = vectors - np.outer(weights, embedding_lr * (output @ error))
        output -= output_lr * np.outer(hidden, error)
        bias -= output_lr * error
    return QualityClassifier(hasher, embeddings, output, bias)


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality. Requires no shuffle.

    Null, empty and blank texts are scored on the end-of-text token alone. Identical texts get identical scores.
    An existing ``score`` column is overwritten; all other columns pass through.
    """
    return docs.withColumn(
        "score",
        make_arrow_udf(docs.sparkSession, model.scorer(), "double")(
            sanitise_text("text")
        ),
    )


def keep_high_quality(
    docs: DataFrame, model: QualityClassifier, threshold: float
) -> DataFrame:
    """Filter ``docs`` to rows whose :func:`score_quality` score is at least ``threshold``, leaving them unchanged."""
    return docs.filter(
        make_arrow_udf(docs.sparkSession, model.scorer(), "double")(
            sanitise_text("text")
        )
        >= threshold
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
