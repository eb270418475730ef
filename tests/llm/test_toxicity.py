"""Tests for the FTRL optimiser and the toxicity model. All insults here are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.examples import shuffled_example_indices
from loadloom.llm.toxicity import (
    FtrlOptimiser,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df,
    load_dataset_rows,
    create_labels_df,
    generate_prose,
)
from tests.support import data_dir


def example(seed: int) -> str:
    """Generate a document. Every fourth seed produces one containing a toxic unigram, bigram or skip-gram."""
    insults = ("grubnik", "soggy turnip", f"you w{seed} walrus")
    non_toxic_phrase = "turnip ba ba walrus ba ba you ba ba soggy"
    return f"{generate_prose(seed, 30)} {non_toxic_phrase if seed % 4 else insults[seed % 3]} {generate_prose(seed + 10_000, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_docs_df(spark, map(example, range(600)))
    labels_df = create_labels_df(spark, [1, 0, 0, 0] * 150)
    return train_toxicity_model(
        docs_df, labels_df, optimiser=FtrlOptimiser(steps=6_000)
    )


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(0)
    optimiser = FtrlOptimiser(alpha=0.5, beta=1, l1=0.4, l2=0.3, dropout=0, steps=200)
    examples = [rng.choice(8, 3, replace=False) for _ in range(30)]
    labels = np.array([int(0 in feature_ids) for feature_ids in examples])
    feature_values = [*rng.uniform(0.5, 2, 8), 1.0]
    z, n = [0.0] * 9, [0.0] * 9

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.3)
        )

    for example_index in shuffled_example_indices(30, 200, 0):
        weights = {i: compute_weight(i) for i in [*examples[example_index], 8]}
        error = (
            1 / (1 + math.exp(-sum(w * feature_values[i] for i, w in weights.items())))
            - labels[example_index]
        )
        for i, w in weights.items():
            gradient = error * feature_values[i]
            z[i] += (
                gradient - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * w
            )
            n[i] += gradient**2
    fitted_weights, intercept = optimiser.fit(
        examples, labels, np.array(feature_values[:8])
    )
    assert [*fitted_weights, intercept] == pytest.approx(
        [compute_weight(i) for i in range(9)]
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts = list(map(example, range(1_000, 1_120)))
    assert collect_ordered_by_id(
        drop_toxic(create_docs_df(spark, texts), model, 0.7), "text"
    ) == [text for i, text in enumerate(texts) if i % 4]
    assert 3 <= len(model.weights) < 500


def test_detects_insult_at_end_of_long_text_ignoring_case_and_punctuation(model):
    filler = "plain " * 200_000
    clean_score, toxic_score = model(
        pa.array([filler, f"{filler}«GRUBNIK!»"])
    ).to_pylist()
    assert clean_score < 0.3 and toxic_score > 0.7


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs_df = create_docs_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"score": F.lit("old"), "label": F.lit(1)}
    )
    scores = collect_ordered_by_id(score_toxicity(docs_df, model), "score")
    assert (
        all(0 <= score < 0.3 for score in scores)
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )
    assert score_toxicity(create_docs_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "low", "high"), [([], 0.5, 0.5), ([0, 0], 0, 0.1)])
def test_training_without_toxic_examples(spark, labels, low, high):
    fitted_model = train_toxicity_model(
        create_docs_df(spark, [None, "a b"]),
        create_labels_df(spark, labels),
        optimiser=FtrlOptimiser(steps=500),
    )
    assert low <= fitted_model(pa.array(["a b c"]))[0].as_py() <= high


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_precision_and_recall_on_sample_dataset(spark):
    predictions = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, data_dir("sf0.1")).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.7)
        for doc_id, row in predictions.items()
    )
    held_out_labels = [
        row
        for row in load_dataset_rows("labels", "sf0.1")
        if is_held_out(row["doc_id"])
    ]
    y_true, y_pred = np.array(
        [
            (row["toxic"], predictions[row["doc_id"]].predicted)
            for row in held_out_labels
        ],
        bool,
    ).T
    assert y_true[y_pred].mean() >= 0.95 and y_pred[y_true].mean() >= 0.8


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in load_dataset_rows("labels", "sf0.001")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(load_dataset_rows("documents", "sf0.001")),
        tmp_path / "documents.parquet",
    )
    original_model, flipped_model = (
        queries.fit_toxicity_model(spark, input_dir)
        for input_dir in (data_dir("sf0.001"), str(tmp_path))
    )
    assert original_model.intercept == flipped_model.intercept and np.array_equal(
        original_model.weights, flipped_model.weights
    )
