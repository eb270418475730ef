"""Tests for the size-limited sample used to train classifiers."""

from pyspark.sql import functions as F

from loadloom.llm.examples import collect_examples, sample_balanced_examples
from tests.llm.support import create_docs_df, create_labels_df, create_df
from tests.support import to_sorted_tuples


def test_sample_retains_minority_class_and_is_independent_of_partitioning(spark):
    docs = create_docs_df(spark, map(str, range(200)))
    labels = create_labels_df(spark, [1] * 6 + [0] * 194)
    sample = to_sorted_tuples(sample_balanced_examples(docs, labels, 20))
    assert sorted(label for _, label, _ in sample) == [0] * 14 + [1] * 6
    assert (
        to_sorted_tuples(
            sample_balanced_examples(docs.repartition(5), labels.repartition(3), 20)
        )
        == sample
    )


def test_sample_ignores_invalid_labels_and_removes_duplicates(spark):
    rows = [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")]
    docs = create_df(spark, rows, "doc_id long, text string")
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 2),
        (6, 1),
        (None, 1),
    ]
    sample = sample_balanced_examples(
        docs, create_df(spark, labels, "doc_id long, label int"), 10
    )
    assert to_sorted_tuples(sample, "label", "text") == [(0, ""), (1, "a")]


def test_example_over_size_budget_is_skipped_not_truncated(spark):
    sample = sample_balanced_examples(
        create_docs_df(spark, ["aa", "b" * 100, "cc"]),
        create_labels_df(spark, [0, 1, 1]),
        10,
    )
    features, labels = collect_examples(
        sample.withColumn("features", F.col("text").cast("binary")), "u1", 50
    )
    assert (list(map(bytes, features)), labels.tolist()) == ([b"aa", b"cc"], [0, 1])
