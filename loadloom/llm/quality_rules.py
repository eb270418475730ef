"""Quality filtering with two fixed rules, followed by gradient-boosted trees over document statistics.

Monotonic constraints keep the learned rules interpretable: more symbols, uppercase words, exclamations or
repetition can never raise a document's score, regardless of the training labels.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.boosted_trees import GradientBoostingTrainer, Forest
from loadloom.llm.examples import sample_balanced_examples
from loadloom.llm.tasks import to_struct_array, make_arrow_udf, sanitise_text
from loadloom.llm.text_statistics import STATISTICS, text_statistics

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


class Feature(NamedTuple):
    """A text statistic, optionally divided by the statistic named in ``per``.

    ``direction`` is the monotonic constraint on the score: increasing (1), decreasing (-1) or unconstrained (0).
    """

    statistic: str
    per: str | None = None
    direction: int = 0


FEATURES = (
    Feature("n_symbols", "n_words", -1),
    Feature("n_upper_words", "n_words", -1),
    Feature("n_exclamations", "n_words", -1),
    Feature("n_doubled_words", "n_words", -1),
    Feature("n_repeat_words", "n_words", -1),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_words", None, 1),
    Feature("n_words", "n_lines"),
    Feature("word_chars", "n_words"),
    Feature("n_digits", "word_chars"),
)


@dataclass(frozen=True)
class LearnedRules:
    """A fitted tree ensemble and the features it was trained on."""

    features: tuple[Feature, ...]
    forest: Forest

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Compute the statistics and score of each text."""
        statistics = text_statistics(texts)
        return to_struct_array(
            **statistics,
            score=self.forest.predict(_build_feature_matrix(statistics, self.features)),
        )


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    features: tuple[Feature, ...] = FEATURES,
    trainer: GradientBoostingTrainer = GradientBoostingTrainer(),
    max_examples: int = 20_000,
) -> LearnedRules:
    """Fit boosted trees on the full texts of ``docs(doc_id, text)`` and ``labels(doc_id, label)``, where 1 is good.

    Spark draws a class-balanced sample of at most ``max_examples`` documents, and only their statistics are
    collected to the driver. See :func:`~loadloom.llm.examples.sample_balanced_examples` for label edge cases.
    With no training examples, the model scores every text 0.5.
    """
    stats_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: to_struct_array(**text_statistics(texts)),
        _STATISTICS_SCHEMA,
    )
    sample = sample_balanced_examples(docs, labels, max_examples).select(
        "turn", "label", stats_udf("text").alias("measured")
    )
    table = sample.select("turn", "label", "measured.*").toArrow().sort_by("turn")
    matrix = _build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}, features
    )
    return LearnedRules(
        features,
        trainer.fit(matrix, table["label"].to_numpy(), [f.direction for f in features]),
    )


def apply_rules(
    docs: DataFrame,
    rules: LearnedRules,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``STATISTICS`` of the full ``text``, the model ``score``, and the ``base_failed`` and ``kept`` flags.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated windows. Otherwise it is kept if it scores at least ``threshold``. A null or empty text has
    all-zero statistics. Rows are evaluated independently, without a shuffle. Existing columns with these names are
    overwritten; all others pass through.
    """
    score_udf = make_arrow_udf(
        docs.sparkSession, rules, f"{_STATISTICS_SCHEMA}, score double"
    )
    scored_df = docs.withColumn("score", score_udf(sanitise_text("text")))
    scored_df = scored_df.withColumns(
        {name: F.col("score")[name] for name in (*STATISTICS, "score")}
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return scored_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= threshold),
        }
    )


def _build_feature_matrix(
    statistics: Mapping[str, np.ndarray], features: tuple[Feature, ...]
) -> np.ndarray:
    columns = [
        statistics[f.statistic] / (np.maximum(statistics[f.per], 1) if f.per else 1)
        for f in features
    ]
    return np.stack(columns, axis=1)
