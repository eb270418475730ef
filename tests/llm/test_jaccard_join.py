"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.jaccard_join import JaccardJoin
from loadloom.llm.overlap import symmetric_difference_lower_bound, overlap_if_similar
from loadloom.llm.shingles import build_frequency_ordered_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    load_dataset_rows,
    generate_prose,
    create_df,
)
from tests.support import data_dir, get_physical_plan, to_sorted_tuples

SET_STRATEGY = st.sets(st.integers(0, 25), min_size=1)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def find_expected_pairs(sets, threshold):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    similarities = {
        (a, b): Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def brute_force_clusters(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    roots = np.arange(len(texts))
    for a, b in find_expected_pairs(sets, threshold):
        roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    return [
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]


def generate_near_duplicates(seed):
    """Generate groups of texts by lightly editing earlier ones, producing transitive matches and near misses."""
    rng, texts = random.Random(seed), []
    for group_id in range(6):
        variants = [generate_prose(group_id, rng.choice((6, 40, 150))).split()]
        for edit_id in range(30):
            words = rng.choice(variants)[:]
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = [
                f"w{edit_id}"
            ] * rng.randrange(3)
            variants.append(words)
        texts += [
            " ".join(words) + rng.choice(("", "\nA line that many texts share"))
            for words in variants
        ]
    rng.shuffle(texts)
    return texts


@given(
    SET_STRATEGY,
    SET_STRATEGY,
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_suffix_filter_has_no_false_negatives(left, right, threshold):
    arrays = [np.array(sorted(shingle_set), np.uint64) for shingle_set in (left, right)]
    assert symmetric_difference_lower_bound(*arrays, 3) <= len(left ^ right)
    is_similar = len(left & right) >= threshold * len(left | right)
    assert overlap_if_similar(*arrays, threshold) == (
        len(left & right) if is_similar else 0
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(
            5, 0.8, first_probes=1, probe_growth=6, lane_size=4, chunk_bytes=10_000
        ),
    ],
    ids=["defaults", "many passes, lanes and chunks"],
)
def test_components_match_brute_force(spark, join):
    texts = [
        *generate_near_duplicates(join.width),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\tWORDS ",
        "É",
        "é",
    ]
    actual = to_sorted_tuples(
        join.components(create_docs_df(spark, texts)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force_clusters(texts, join.width, join.threshold)


def test_emits_each_edge_once_with_inclusive_threshold(spark):
    boundary_texts = [" ".join(map(str, range(n_words))) for n_words in (9, 11, 12)]
    texts = list(dict.fromkeys([*boundary_texts, *generate_near_duplicates(0)]))
    edges_df, members_df = JaccardJoin(3, 0.9, lane_size=5).links(
        create_docs_df(spark, texts)
    )
    doc_id_by_digest = {
        digest: doc_id for doc_id, digest in to_sorted_tuples(members_df)
    }
    actual = sorted(
        (*sorted((doc_id_by_digest[a], doc_id_by_digest[b])), similarity)
        for a, b, similarity in to_sorted_tuples(edges_df)
    )
    expected = find_expected_pairs([shingles(text, 3) for text in texts], 0.9)
    assert actual == [
        (*pair, float(similarity)) for pair, similarity in expected.items()
    ]
    assert actual[0] == (1, 2, 0.9)


def test_large_near_duplicate_cluster_verifies_few_pairs_without_repeats(
    spark, monkeypatch
):
    words = generate_prose(0, 300).split()
    verified_pairs = []
    original_verify = JaccardJoin._verified
    texts = [
        " ".join([*words[: i % 300], f"w{i}", *words[i % 300 + 1 :]])
        for i in range(1_500)
    ]

    def record_and_verify(self, pairs_df, sets_df):
        verified_pairs.extend(to_sorted_tuples(pairs_df, "a", "b"))
        return original_verify(self, pairs_df, sets_df)

    monkeypatch.setattr(JaccardJoin, "_verified", record_and_verify)
    components_df = JaccardJoin(3, 0.9).components(
        create_docs_df(spark, texts + texts[:1] * 1_500)
    )
    assert set(to_sorted_tuples(components_df, "component_id", "component_size")) == {
        (0, 3_000)
    }
    assert len(set(verified_pairs)) == len(verified_pairs) < 15 * len(texts)


def test_frequency_ordering_shuffles_texts_once_plus_packed_counts(spark):
    sets_df = build_frequency_ordered_sets(
        create_docs_df(spark, generate_near_duplicates(0)), 3, Fraction(9, 10), chunks=5
    )
    assert len(sets_df.collect()) == len(set(generate_near_duplicates(0)))
    final_plan = get_physical_plan(sets_df).split("== Initial Plan ==")[0]
    assert (
        re.findall(r"\b(?:Reused)?Exchange", final_plan).count("Exchange") == 3
        and "Generate" not in final_plan
    )


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (7, "A b"),
        (7, "A b"),
        (9, "a  b"),
        (3, None),
        (3, None),
        (4, ""),
        (None, "c"),
        (9, "d"),
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(("digest", "label", "row", "size", "place"), F.lit("own"))
    )
    assert to_sorted_tuples(
        JaccardJoin().components(docs_df), "doc_id", "component_id", "component_size"
    ) == [
        *[(None, None, 1), (None, 7, 4), (3, 3, 1), (3, 3, 1), (4, 4, 1)],
        *[(7, 7, 4), (7, 7, 4), (9, 7, 4), (9, 9, 1)],
    ]
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        to_sorted_tuples(deduplicated_df, "digest", "row")
    ) == {("own", "own")}
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (3, None),
        (3, None),
        (4, ""),
        (7, "A b"),
        (9, "d"),
    ]


@pytest.mark.parametrize("texts", [[], [None, " "], ["one text", "and another"]])
def test_handles_input_without_similar_pairs(spark, texts):
    docs_df = create_docs_df(spark, texts)
    assert to_sorted_tuples(
        JaccardJoin().components(docs_df), "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(texts, 5, 0.8)


def test_components_match_brute_force_on_sample_dataset(spark):
    components_df = queries.near_duplicate_components(spark, data_dir("sf0.01"))
    expected = brute_force_clusters(
        [row["text"] for row in load_dataset_rows("documents")], 3, 0.9
    )
    assert (
        to_sorted_tuples(components_df, "doc_id", "n_shingles", "component_id")
        == expected
    )
