"""Tests for text statistics (against a pure-Python reference) and gradient-boosted trees."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.boosted_trees import GradientBoostingTrainer
from loadloom.llm.quality_rules import apply_rules, learn_rules
from loadloom.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df,
    load_dataset_rows,
    create_labels_df,
    generate_prose,
    generate_corrupted_prose,
)
from tests.support import data_dir, to_sorted_tuples

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def plain_statistics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def rules(spark):
    texts = [
        generate_corrupted_prose(seed, 80) if seed % 2 else generate_prose(seed, 80)
        for seed in range(120)
    ]
    return learn_rules(
        create_docs_df(spark, texts), create_labels_df(spark, [1, 0] * 60)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "b ", "A", "é#", "\n", "\n", "\r", " ", "<"])
        ).map("".join)
    )
)
def test_statistics_match_python_reference(texts):
    actual = text_statistics(pa.array(["left out", *texts])[1:])
    assert list(zip(*(actual[metric] for metric in BASE_METRICS), strict=True)) == list(
        map(plain_statistics, texts)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    model = GradientBoostingTrainer().fit(features[:2_000], labels[:2_000], [0, 0, 0])
    assert ((model.predict(features[2_000:]) > 0.5) == labels[2_000:]).mean() > 0.97


@pytest.mark.parametrize("direction", [1, -1, 0])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    rng = np.random.default_rng(1)
    features = rng.random((2_000, 2))
    labels = (
        np.sin(12 * features[:, 0]) + features[:, 1] + rng.normal(0, 0.3, 2_000) > 0.5
    ).astype(int)
    model = GradientBoostingTrainer().fit(features, labels, [direction, 0])
    grid = np.mgrid[0:1:200j, 0:1:20j]
    deltas = np.diff(model.predict(grid.reshape(2, -1).T).reshape(200, 20), axis=0)
    assert (deltas.min() < -1e-12, deltas.max() > 1e-12) == (
        direction != 1,
        direction != -1,
    )


def test_base_rules_at_boundary_values(spark, rules):
    def build_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["x"] * n_repeated])

    result_df = apply_rules(
        create_docs_df(
            spark,
            [
                build_text(49, 0),
                build_text(50, 0),
                build_text(25, 25),
                build_text(25, 26),
            ],
        ),
        rules,
        threshold=0,
    )
    assert to_sorted_tuples(result_df, "doc_id", "base_failed", "kept") == [
        (i, i in (0, 3), i in (1, 2)) for i in range(4)
    ]


def test_boosted_trees_reject_corrupted_texts_that_pass_base_rules(spark, rules):
    result_df = apply_rules(
        create_docs_df(
            spark,
            [
                generate_prose(900, 200),
                generate_corrupted_prose(900, 200),
                generate_corrupted_prose(901, 200),
            ],
        ),
        rules,
    )
    assert collect_ordered_by_id(result_df, "base_failed") == [
        False
    ] * 3 and collect_ordered_by_id(result_df, "kept") == [True, False, False]


def test_handles_edge_case_rows_and_column_name_collisions(spark, rules):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(0, 200_000)]
    docs_df = create_docs_df(spark, texts).withColumns(
        dict.fromkeys(("score", "n_words", "kept"), F.lit("old"))
    )
    assert to_sorted_tuples(apply_rules(docs_df, rules), "doc_id", *BASE_METRICS) == [
        (doc_id, *plain_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    untrained_rules = learn_rules(
        create_docs_df(spark, []), create_labels_df(spark, [])
    )
    assert collect_ordered_by_id(
        apply_rules(create_docs_df(spark, ["a"]), untrained_rules), "score"
    ) == [0.5]
    assert apply_rules(create_docs_df(spark, []), rules).isEmpty()


def test_statistics_and_filter_accuracy_on_sample_dataset(spark):
    actual = to_sorted_tuples(
        queries.quality_rule_verdicts(spark, data_dir("sf0.01")),
        "doc_id",
        *BASE_METRICS,
        "base_failed",
        "kept",
    )
    assert [row[1:6] for row in actual] == [
        plain_statistics(row["text"]) for row in load_dataset_rows("documents")
    ]
    labelled_results = [
        (*actual[label["doc_id"]][6:], label["quality"])
        for label in load_dataset_rows("labels")
    ]
    assert (
        np.mean(
            [
                is_kept == (is_high_quality and not base_failed)
                for base_failed, is_kept, is_high_quality in labelled_results
            ]
        )
        > 0.99
    )
