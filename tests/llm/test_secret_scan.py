"""Tests for the secret scanner's automata against Python's ``re`` module. All credentials here are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.automata import Matcher, compile_patterns
from loadloom.llm.secret_scan import (
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df,
    load_dataset_rows,
)
from tests.support import data_dir

SCANNER = SecretScanner()
BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = "token|PassWd|api_key|apiKey|secret|toKen|=|:| |'|\"|AKIA|ABCDEFG|0123456|abcdef01|x|é|🙂|\n".split(
    "|"
)
REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", "(?i:C)", "."]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["*", "+", "?", "{2}", "{1,2}"])
    ),
    max_leaves=5,
)


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(*texts):
    return [
        [tuple(span.values()) for span in spans]
        for spans in SCANNER.spans(pa.array(texts, pa.string())).to_pylist()
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(REGEX_STRATEGY, min_size=1, max_size=3), st.text("abc", max_size=8))
def test_combined_automaton_finds_all_match_starts_for_each_pattern(patterns, text):
    automaton = compile_patterns(patterns, find_starts=True)
    states = automaton.states_along(
        np.frombuffer(text.encode()[::-1], np.uint8), np.empty(0, int)
    )[::-1]
    expected = [
        sum(
            bool(re.match(pattern, text[start:])) << i
            for i, pattern in enumerate(patterns)
        )
        for start in range(len(text))
    ]
    assert automaton.accepts[states].tolist() == expected


def test_automata_are_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).accepts) == 4 + 1
    assert (
        len(compile_patterns(["aa*|a+a|a"]).accepts)
        == len(compile_patterns(["a+"]).accepts)
        == 3
    )
    assert Matcher("a|ab|abcd").longest(b"xabcx", 1) == 3


@pytest.mark.parametrize("pattern", ["^a", r"a\b", "a(?=b)", "a+?", r"(a)\1", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="pattern"):
        SecretScanner([SecretRule("unfit", pattern)])


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=8)
)
def test_base_spans_match_regular_expressions(texts):
    assert scan(*texts) == list(map(base_spans, texts))


def test_rejected_match_consumes_input_and_matches_do_not_cross_documents():
    assert (
        scan(
            'token=secret="longer-than-twelve"',
            "0123456789",
            "abcdef",
            "token=",
            "longer-than-twelve",
        )
        == [[]] * 5
    )


def test_finds_matches_spanning_one_or_more_lane_boundaries():
    texts = [f"{'é' * offset} Token  = 'abcdef0123456789' " for offset in range(300)]
    texts += [f"token{' ' * 3_000}={'a' * 200_000}", "token=" * 5_000, "AKIA" * 5_000]
    assert scan(*texts) == list(map(base_spans, texts))


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", "ghp_" + "Zx" * 18),
        ("slack", "xoxb-" + "Zx-" * 4),
        ("stripe", "sk_live_" + "Zx" * 8),
        ("google", "AIza" + "Z" * 35),
        ("jwt", "eyJZx.eyJZx." + "Zx" * 5),
        ("bearer", "Bearer " + "Zx" * 12),
        ("url_password", "://nobody:made-up@"),
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\nZx+/\nZx==\n-----END RSA PRIVATE KEY-----",
        ),
    ],
)
def test_detects_additional_secret_types(kind, secret):
    assert scan(f"ü {secret} ü", f"ü {secret[:9]} ü") == [
        [(kind, 2, 2 + len(secret))],
        [],
    ]


def test_scan_and_redaction_handle_edge_case_rows_and_column_name_collisions(spark):
    text_with_secrets = f"é token='{'ab' * 10}' and AKIA{'Z' * 14}."
    texts = [*EDGE_CASE_TEXTS, text_with_secrets, text_with_secrets]
    docs_df = create_docs_df(spark, texts).withColumn("secrets", F.lit("old"))
    actual = collect_ordered_by_id(find_secrets(docs_df), "secrets")
    assert [[tuple(span.values()) for span in spans] for spans in actual] == list(
        map(base_spans, texts)
    )
    redacted_df = redact_secrets(docs_df)
    assert collect_ordered_by_id(redacted_df, "text") == [
        *EDGE_CASE_TEXTS,
        *["é [REDACTED]' and [REDACTED]."] * 2,
    ]
    assert (
        redacted_df.columns == docs_df.columns
        and find_secrets(create_docs_df(spark, [])).isEmpty()
    )


def test_spans_match_regular_expressions_on_sample_dataset(spark):
    expected = [base_spans(row["text"]) for row in load_dataset_rows("documents")]
    formatted_spans = [
        ",".join("{}:{}:{}".format(*span) for span in spans) for spans in expected
    ]
    actual = (
        queries.secret_spans(spark, data_dir("sf0.01"))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert actual["spans"] == formatted_spans and any(formatted_spans)
    assert actual["base_sha256"] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in formatted_spans
    ]
    for kind in BASE_RULES:
        assert actual[f"n_{kind}"] == [
            sum(span[0] == kind for span in spans) for spans in expected
        ]
