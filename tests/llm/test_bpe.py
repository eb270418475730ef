"""Tests for the backtracking BPE encoder: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.bpe import (
    BacktrackingEncoder,
    Decoder,
    decode_ids,
    encode_texts,
    read_ranks,
    round_trip,
)
from loadloom.llm.token_ids import (
    SPLIT_PATTERN,
    CachingChunkEncoder,
    resolve_vocabulary_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df,
    load_dataset_rows,
    generate_prose,
)
from tests.support import data_dir

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\r\x0b  　\x1c'stdlm1.,!-éß漢🙂€") | st.text()


@cache
def ranks():
    return read_ranks(resolve_vocabulary_path(queries.MULTILINGUAL_RANKS))


@cache
def library():
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


@cache
def forgetful_memo():
    return CachingChunkEncoder(BacktrackingEncoder(ranks()).encode_all, max_bytes=2_000)


def expected_ids(text):
    return np.array(library().encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_encoding_matches_tiktoken_for_arbitrary_texts(texts):
    assert forgetful_memo()(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # These tokens reveal whether a character shares a pre-token with the preceding letter, digit or punctuation mark.
    probe_tokens = [
        prefix + bytes([byte]) for prefix in (b"a", b"1", b"!") for byte in range(256)
    ]
    vocabulary = BYTE_VOCAB | {
        token: 256 + rank for rank, token in enumerate(probe_tokens)
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    text = "".join(
        f"a{character}1{character}!{character}" for character in map(chr, code_points)
    )
    (ids,) = BacktrackingEncoder(vocabulary).encode_all([text])
    np.testing.assert_array_equal(ids, reference.encode_ordinary(text))


@pytest.mark.parametrize("seed", range(20))
def test_arbitrary_ranks_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    vocabulary = BYTE_VOCAB | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(200)]
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
    assert BacktrackingEncoder(vocabulary).encode_all(texts) == list(
        map(reference.encode_ordinary, texts)
    )


def test_long_piece_needs_few_merge_checks(monkeypatch):
    encoder = BacktrackingEncoder(ranks())
    merge_calls = []
    original_merged = encoder._merged
    monkeypatch.setattr(
        encoder,
        "_merged",
        lambda content: merge_calls.append(content) or original_merged(content),
    )
    assert encoder.encode_piece(b"ab" * 20_000) == library().encode_ordinary(
        "ab" * 20_000
    )
    assert len(merge_calls) < 100


def test_rejects_incomplete_vocabulary_and_unknown_ids():
    with pytest.raises(ValueError, match="every byte"):
        BacktrackingEncoder({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        Decoder(BYTE_VOCAB)(pa.array([np.array([256], "<u4").tobytes()]))


def in_two_steps(docs, vocabulary):
    return decode_ids(encode_texts(docs, vocabulary), vocabulary)


@pytest.mark.parametrize("convert", [round_trip, in_two_steps])
def test_edge_case_rows_round_trip(spark, convert):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(0, 100_000)]
    docs = create_docs_df(spark, texts).withColumns(
        {"ids": F.lit(1), "decoded": F.lit(2)}
    )
    table = convert(docs, ranks()).toArrow().sort_by("doc_id")
    assert table["ids"].to_pylist() == list(map(expected_ids, texts))
    assert table["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert convert(create_docs_df(spark, []), ranks()).collect() == []


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text, deliberately corrupted for this test.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert collect_ordered_by_id(encode_texts(docs, ranks()), "ids") == [
        expected_ids("a�b")
    ]


def test_dataset_documents_round_trip(spark):
    texts = [row["text"] for row in load_dataset_rows("documents")]
    actual = (
        queries.bpe_round_trip(spark, data_dir("sf0.01"))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = list(map(expected_ids, texts))
    assert actual["n_tokens"] == [len(id_bytes) // 4 for id_bytes in expected]
    assert actual["ids_sha256"] == [
        hashlib.sha256(id_bytes).hexdigest() for id_bytes in expected
    ]
    assert actual["decoded_sha256"] == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]
