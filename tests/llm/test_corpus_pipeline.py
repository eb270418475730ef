"""Tests for the corpus pipeline: each stage on targeted inputs, and the full pipeline end to end."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadloom.llm import queries
from loadloom.llm.packing import assemble_sequences
from loadloom.runtime import materialize
from tests.llm.support import load_dataset_rows, create_df
from tests.llm.test_packing import tokenizer
from tests.support import data_dir, to_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def labelled():
    docs_by_id = {row["doc_id"]: row for row in load_dataset_rows("documents")}
    return [
        docs_by_id[label["doc_id"]] | label for label in load_dataset_rows("labels")
    ]


def test_each_stage_filters_or_redacts_its_target_documents(spark, labelled):
    english_docs = [
        row
        for row in labelled
        if row["lang"] == "en" and row["quality"] and row["n_chars"] > 3_000
    ]
    first_text, second_text, *_ = (
        row["text"]
        for row in english_docs
        if not row["toxic"] and not any(map(str.isdigit, row["text"]))
    )
    toxic_text = next(row["text"] for row in english_docs if row["toxic"])
    # The all-caps text and the password are synthetic test data.
    texts = [
        first_text,
        first_text.upper().replace(" ", "!! "),
        toxic_text,
        f"{first_text} and",
        f"{second_text} password=made-up-for-tests",
    ]
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in enumerate(texts)]
    docs = create_df(
        spark, [*rows, rows[0], (None, first_text, None, None, None)], DOCUMENT_SCHEMA
    )
    docs = docs.withColumns(
        dict.fromkeys(("score", "label", "digest", "secrets", "length"), F.lit("own"))
    )

    expected_ids_by_stage = [[None, 0, 0, 2, 3, 4], [None, 0, 0, 3, 4], [0, 4], [0, 4]]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        result = materialize(stage(spark, docs, data_dir("sf0.01")))
        assert result.dtypes == docs.dtypes and to_sorted_tuples(
            result, "doc_id", "score"
        ) == [(doc_id, "own") for doc_id in expected_ids], name
        docs = result
    assert to_sorted_tuples(docs.filter("doc_id = 4"), "text", "n_chars") == [
        (f"{second_text} [REDACTED]", len(second_text) + 11)
    ]
    assert to_sorted_tuples(docs.filter("doc_id = 0"), "text") == [(first_text,)]
    assert set(
        to_sorted_tuples(
            corpus_pipeline.pack_sequences(spark, docs, data_dir("sf0.01")), "doc_id"
        )
    ) == {(0,), (4,)}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input_and_null_rows(spark, stage):
    assert stage(
        spark, create_df(spark, [], DOCUMENT_SCHEMA), data_dir("sf0.001")
    ).isEmpty()
    assert stage(
        spark, create_df(spark, [(None,) * 5] * 2, DOCUMENT_SCHEMA), data_dir("sf0.001")
    ).count() in (0, 2)


def test_full_pipeline_retains_clean_documents(spark, labelled):
    packed_doc_ids = {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            corpus_pipeline.run(spark, data_dir("sf0.01")), "doc_id"
        )
    }
    texts = [
        row["text"]
        for row in load_dataset_rows("documents")
        if row["doc_id"] in packed_doc_ids
    ]
    assert len(set(texts)) == len(texts)

    def retention_rate(*labels):
        return np.mean(
            [
                row["doc_id"] in packed_doc_ids
                for row in labelled
                if (row["quality"], row["toxic"]) == labels
            ]
        )

    assert (
        retention_rate(1, 0) > 0.8
        and retention_rate(1, 1) < 0.15
        and retention_rate(0, 0) < 0.05
    )


def test_packed_sequences_match_tokenized_documents(spark):
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    sequences = dict(to_sorted_tuples(assemble_sequences(packed), "sequence_id", "ids"))
    token_ids_by_doc = defaultdict(list)
    placements = to_sorted_tuples(
        packed, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in placements:
        token_ids_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()

    docs = queries.read_table(spark, data_dir("sf0.001"), "documents")
    texts = dict(
        to_sorted_tuples(
            corpus_pipeline.remove_secrets(spark, docs, data_dir("sf0.001")),
            "doc_id",
            "text",
        )
    )
    assert any("[REDACTED]" in texts[doc_id] for doc_id in token_ids_by_doc)
    for doc_id, ids in token_ids_by_doc.items():
        assert ids == [
            *tokenizer().encode(texts[doc_id], add_special_tokens=False).ids,
            queries.END_OF_DOCUMENT_ID,
        ]
