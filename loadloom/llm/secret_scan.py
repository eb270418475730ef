"""Detect and redact credentials using a single deterministic finite automaton (DFA) for all rules.

One reverse scan over the bytes marks every position where a match of any rule starts. Forward matching to find the
end of a match runs only from those positions, which are rare.
"""

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.automata import Matcher, compile_patterns
from loadloom.llm.tasks import (
    to_struct_array,
    unpack_binary,
    make_arrow_udf,
    sanitise_text,
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret, using leftmost-longest, non-overlapping matches of ``pattern``.

    If ``confirm`` is set, a match that it does not fully match is discarded and scanning resumes after that match.
    Put length constraints in ``confirm``: each counted repetition in ``pattern`` multiplies the combined DFA's states.
    """

    kind: str
    pattern: str
    confirm: str | None = None


def build_prefix_rule(
    kind: str, prefix: str, char_class: str, min_length: int
) -> SecretRule:
    """Build a rule matching ``prefix`` followed by at least ``min_length`` characters from ``char_class``."""
    return SecretRule(
        kind, f"{prefix}{char_class}+", f"{prefix}{char_class}{{{min_length},}}"
    )


BASE_RULES = (
    build_prefix_rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]",
        12,
    ),
    build_prefix_rule("access", "AKIA", "[A-Z0-9]", 14),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Published formats of common tokens, and of credentials in headers, URLs and key files.
RULES = (
    *BASE_RULES,
    build_prefix_rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    build_prefix_rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    build_prefix_rule("stripe", "[rs]k_live_", "[A-Za-z0-9]", 16),
    build_prefix_rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    build_prefix_rule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 10
    ),
    build_prefix_rule("bearer", "Bearer ", "[A-Za-z0-9+/_.=-]", 24),
    SecretRule("url_password", r"://[A-Za-z0-9_.%-]+:[^\s/@]+@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\sA-Za-z0-9+/=\\]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)


class _Span(NamedTuple):
    """A match in the text at index ``text``, with byte offsets into the batch's concatenated texts."""

    text: int
    start: int
    rule: int
    end: int


class SecretScanner:
    """Scans texts with a compiled rule set. See :mod:`loadloom.llm.automata` for the supported pattern syntax."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self.kinds = [rule.kind for rule in rules]
        self.automaton = compile_patterns(
            [rule.pattern for rule in rules], find_starts=True
        )
        self._matchers = [
            (Matcher(rule.pattern), rule.confirm and Matcher(rule.confirm))
            for rule in rules
        ]

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return a list of ``(kind, start, end)`` matches for each text, with offsets in code points."""
        data, offsets = unpack_binary(texts)
        text_indices, starts, rule_indices, ends = (
            np.array(list(self._find(data, offsets)), np.int64).reshape(-1, 4).T
        )
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        base, start, end = (
            pos - continuations.searchsorted(pos)
            for pos in (offsets[text_indices], starts, ends)
        )
        matches = to_struct_array(
            kind=pa.array(self.kinds, pa.string()).take(rule_indices),
            start=start - base,
            end=end - base,
        )
        return pa.ListArray.from_arrays(
            text_indices.searchsorted(np.arange(len(texts) + 1)), matches
        )

    def redacted(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Replace secrets with ``placeholder``, merging overlapping spans. Texts without secrets yield null."""
        data, offsets = unpack_binary(texts)
        results = [None] * len(texts)
        for text_index, spans in groupby(self._find(data, offsets), attrgetter("text")):
            clean_parts, position = [], offsets[text_index]
            for span in spans:
                if span.start >= position:
                    clean_parts.append(data[position : span.start])
                position = max(position, span.end)
            results[text_index] = placeholder.encode().join(
                [*clean_parts, data[position : offsets[text_index + 1]]]
            )
        return pa.array(results, pa.string())

    def _find(self, data: np.ndarray, offsets: np.ndarray) -> list[_Span]:
        """Find all secrets in a batch of texts, sorted by start offset and then by rule."""
        states = self.automaton.states_along(
            data[::-1], len(data) - offsets[offsets > 0]
        )
        accept_positions = np.flatnonzero((self.automaton.accepts != 0).take(states))[
            ::-1
        ]
        starts = len(data) - 1 - accept_positions
        rule_masks = self.automaton.accepts[states[accept_positions]]
        spans = []
        for rule_index, (matcher, confirm_matcher) in enumerate(self._matchers):
            rule_starts = starts[rule_masks & np.uint64(1 << rule_index) != 0]
            position = 0
            while (next_index := rule_starts.searchsorted(position)) < len(rule_starts):
                start = int(rule_starts[next_index])
                text_index = int(offsets.searchsorted(start, "right")) - 1
                search_buffer = data.data[: offsets[text_index + 1]]
                position = matcher.longest(search_buffer, start)
                if (
                    not confirm_matcher
                    or confirm_matcher.longest(search_buffer[:position], start)
                    == position
                ):
                    spans.append(_Span(text_index, start, rule_index, position))
        return sorted(spans)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column listing every ``(kind, start, end)`` in ``text``, sorted by start and then rule order.

    Offsets are in code points and ends are exclusive. Secrets of different kinds may overlap. Null or empty text
    yields an empty list. No shuffle is needed. Other columns are preserved; an existing ``secrets`` is overwritten.
    """
    spans_udf = make_arrow_udf(
        docs.sparkSession, SecretScanner(rules).spans, _SPANS_SCHEMA
    )
    return docs.withColumn("secrets", spans_udf(sanitise_text("text")))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``. All rows are kept; clean or null texts are unchanged."""
    scanner = SecretScanner(rules)
    redact_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: scanner.redacted(texts, placeholder), "string"
    )
    return docs.withColumn(
        "text", F.coalesce(redact_udf(sanitise_text("text")), "text")
    )
