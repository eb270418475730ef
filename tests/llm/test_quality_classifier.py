"""Tests for the subword quality classifier, including held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.quality_classifier import (
    SubwordHasher,
    keep_high_quality,
    score_quality,
    train_quality_classifier,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df,
    load_dataset_rows,
    create_labels_df,
    generate_prose,
    generate_corrupted_prose,
)
from tests.support import data_dir, get_physical_plan


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_corrupted_prose(seed, 80) if seed % 2 else generate_prose(seed, 80)
        for seed in range(120)
    ]
    labels_df = create_labels_df(spark, [1, 0] * 60)
    return train_quality_classifier(
        create_docs_df(spark, texts),
        labels_df,
        SubwordHasher(buckets=1 << 14),
        steps=3_000,
    )


def test_classifies_unseen_texts(spark, model):
    texts = [generate_prose(seed, 150) for seed in range(500, 530)] + [
        generate_corrupted_prose(seed, 150) for seed in range(600, 630)
    ]
    high_quality_df = keep_high_quality(create_docs_df(spark, texts), model, 0.5)
    assert collect_ordered_by_id(high_quality_df, "text") == texts[:30]
    assert "Exchange" not in get_physical_plan(high_quality_df)


def test_scores_match_softmax_of_mean_embedding_logits(model):
    texts = pa.array(
        [text or "" for text in EDGE_CASE_TEXTS]
        + [f"{generate_prose(1, 30)} {generate_corrupted_prose(2, 20)}"]
    )
    for packed_features, score in zip(
        model.hasher.features(texts).to_pylist(),
        model.scorer()(texts).to_pylist(),
        strict=True,
    ):
        features = np.frombuffer(packed_features, [("row", "<i4"), ("weight", "<f4")])
        assert features["weight"].sum() == pytest.approx(1)
        negative_logit, positive_logit = (
            features["weight"] @ model.embeddings[features["row"]] @ model.output
            + model.bias
        )
        assert score == pytest.approx(
            0.5 + 0.5 * np.tanh((positive_logit - negative_logit) / 2), abs=1e-4
        )


def test_scores_long_text_without_truncation(model):
    clean_prefix = generate_prose(0, 5_000)
    clean_score, corrupted_score = model.scorer()(
        pa.array(
            [clean_prefix, f"{clean_prefix} {generate_corrupted_prose(1, 100_000)}"]
        )
    ).to_pylist()
    assert clean_score > 0.5 > corrupted_score


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs_df = create_docs_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"score": F.lit("old"), "label": F.lit(9)}
    )
    scores = collect_ordered_by_id(score_quality(docs_df, model), "score")
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and scores[0] == scores[1] == scores[2]
    )
    assert score_quality(create_docs_df(spark, []), model).isEmpty()


def test_empty_training_set_yields_neutral_scores(spark):
    untrained_model = train_quality_classifier(
        create_docs_df(spark, []), create_labels_df(spark, [])
    )
    assert collect_ordered_by_id(
        score_quality(create_docs_df(spark, [None, "some words"]), untrained_model),
        "score",
    ) == [0.5, 0.5]


def test_held_out_accuracy_on_sample_dataset(spark):
    predictions = {
        row.doc_id: row
        for row in queries.quality_scores(spark, data_dir("sf0.01")).collect()
    }
    assert len(predictions) == len(load_dataset_rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    held_out_labels = [
        label
        for label in load_dataset_rows("labels")
        if predictions[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]].predicted == label["quality"]
                for label in held_out_labels
            ]
        )
        >= 0.97
    )
