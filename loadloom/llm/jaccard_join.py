"""Exact Jaccard self-join on word shingles using prefix filtering, based on PPJoin+ (Xiao et al., 2008).

Two similar sets must share one of their rarest tokens, so those prefix tokens serve as the join key. Candidate
pairs are pruned by the length and positional filters, then go through the suffix filter and are verified once.

Exact duplicates collapse into one node, and near-duplicate clusters are never expanded into all pairs. The first
pass compares only a few *probe* texts per token with all texts that have that token. Texts that end up connected
need no further comparison, so later passes, each with more probes, only target the texts outside a token's largest
component (flagged ``is_stray``), until none remain.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count, pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.overlap import overlap_if_similar
from loadloom.llm.shingles import (
    CHUNK_BYTES,
    PARITY_WORDS,
    build_frequency_ordered_sets,
    text_digest,
)
from loadloom.llm.tasks import unpack_binary
from loadloom.operators.graph import connected_components
from loadloom.operators.skew import lookup_side, prepare_for_skew_join, top_k_per_group
from loadloom.runtime import (
    IterationCheckpointer,
    discarding_intermediates,
    materialize,
    materialize_with_metrics,
    shared_path,
    task_count,
)

_POSTING_COLUMNS = ("token", "node", "size", "position", "largest_partner", "parity")


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace (space, and tab through carriage return), and only A-Z is lowercased. A text
    with fewer than ``width`` words has one shingle. A null, empty or blank text has none and is never linked, even
    to its duplicates. The threshold is inclusive.

    The remaining fields affect performance only: each token starts with about ``first_probes`` probes, multiplied
    by ``probe_growth`` on every pass, and its postings are split into salt buckets (lanes) of ``lane_size`` rows.
    """

    width: int = 5
    threshold: float = 0.8
    first_probes: int = 4
    probe_growth: int = 64
    lane_size: int = 256
    chunk_bytes: int = CHUNK_BYTES

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not 0 < self._ratio <= 1
            or self.first_probes < 1
            or self.probe_growth < 2
        ):
            raise ValueError(
                "A join needs a positive width, a threshold in (0, 1] and a growing number of probes"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row of ``docs(doc_id, text)``.

        ``component_id`` is the smallest id in the row's connected component, and ``component_size`` is its row count.
        Duplicate rows are preserved. Links depend only on the text, so rows with a null id are included.
        """
        doc_digests, text_components = self._classes(docs)
        has_shingles = F.col("size") > 0
        return doc_digests.join(text_components, "digest").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(has_shingles, F.col("component_id"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
            F.when(has_shingles, F.col("component_size"))
            .otherwise(1)
            .alias("component_size"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` (nulls last) in each component, preserving all columns."""
        _, text_components = self._classes(docs)
        duplicate_labels = lookup_side(
            text_components.filter("size > 0 AND component_size > 1").select(
                "digest", "label"
            )
        )
        if duplicate_labels is None:
            return docs
        rows = docs.select(
            text_digest("text").alias("digest"), "doc_id", F.struct("*").alias("row")
        )
        order_by = [F.col("doc_id").asc_nulls_last(), "digest"]
        canonical_rows = top_k_per_group(
            rows.join(duplicate_labels, "digest"), ["label"], order_by, 1, "place"
        )
        return (
            rows.join(duplicate_labels, "digest", "left_anti")
            .select("row.*")
            .union(canonical_rows.select("row.*"))
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return links between distinct texts as ``(digest_a, digest_b, similarity)``, plus ``(doc_id, digest)``.

        The link count is quadratic in the size of a near-duplicate cluster; :meth:`components` avoids listing them.
        """
        doc_digests, n_chunks = self._members(docs)
        shingle_sets = self._sets(docs, n_chunks)
        postings = materialize(
            self._with_probes(self._postings(shingle_sets), quota=float("inf"))
        )
        pairs = self._candidates(postings.withColumn("is_probe", F.lit(True)))
        matches = self._verified(materialize(pairs), shingle_sets).filter(
            F.col("similarity") > 0
        )
        for side in "ab":
            matches = matches.join(
                shingle_sets.select(
                    F.col("node").alias(side), F.col("digest").alias(f"digest_{side}")
                ),
                side,
            )
        return matches.select("digest_a", "digest_b", "similarity"), doc_digests

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _members(self, docs: DataFrame) -> tuple[DataFrame, int]:
        """Return ``(doc_id, digest)`` for each row, and the number of chunks to partition the texts into."""
        rows = docs.select(
            "doc_id",
            text_digest("text").alias("digest"),
            F.octet_length("text").alias("bytes"),
        )
        doc_digests, metrics = materialize_with_metrics(
            rows, bytes=F.coalesce(F.sum("bytes"), F.lit(0))
        )
        return doc_digests.drop("bytes"), max(
            -(-metrics["bytes"] // self.chunk_bytes), task_count(docs.sparkSession)
        )

    def _sets(self, docs: DataFrame, n_chunks: int) -> DataFrame:
        shingle_sets = build_frequency_ordered_sets(
            docs, self.width, self._ratio, n_chunks
        )
        return materialize(
            shingle_sets.withColumn("node", F.monotonically_increasing_id())
        )

    def _classes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the document digests, and ``(digest, size, label, component_id, component_size)`` per distinct text."""
        doc_digests, n_chunks = self._members(docs)
        output_path = shared_path(docs.sparkSession, "classes")
        with discarding_intermediates(docs.sparkSession):
            shingle_sets = self._sets(docs, n_chunks)
            texts = _with_component_label(
                shingle_sets.select("node", "digest", "size"), self._roots(shingle_sets)
            )
            totals = doc_digests.join(texts, "digest").groupBy("label")
            totals = totals.agg(
                F.min("doc_id").alias("component_id"),
                F.count("*").alias("component_size"),
            )
            return doc_digests, materialize(
                texts.drop("node").join(prepare_for_skew_join(totals), "label"),
                output_path,
            )

    def _roots(self, shingle_sets: DataFrame) -> DataFrame | None:
        """Return ``(node, root)`` for every linked text, or None if no links are found."""
        postings = self._postings(shingle_sets)
        checkpointer = IterationCheckpointer()
        checked_pairs = None
        roots = None
        for iteration in count():
            postings, probe_metrics = checkpointer.store(
                self._with_probes(
                    postings, self.first_probes * float(self.probe_growth) ** iteration
                ),
                probes=F.count_if("is_probe"),
                waiting=F.count_if(F.col("is_stray") & ~F.col("is_probe")),
            )
            if probe_metrics["probes"]:
                pairs = self._candidates(postings)
                pairs = (
                    pairs
                    if checked_pairs is None
                    else pairs.join(checked_pairs, ["a", "b"], "left_anti")
                )
                scored_pairs = self._verified(materialize(pairs), shingle_sets)
                scored_pairs, link_metrics = materialize_with_metrics(
                    scored_pairs, links=F.count_if(F.col("similarity") > 0)
                )
                checked_pairs = (
                    scored_pairs
                    if checked_pairs is None
                    else checked_pairs.union(scored_pairs)
                )
                if link_metrics["links"]:
                    roots = connected_components(
                        checked_pairs.filter(F.col("similarity") > 0)
                    )
            if not probe_metrics["waiting"]:
                return roots
            postings = _with_component_label(
                postings.filter(~F.col("is_probe")).select(*_POSTING_COLUMNS), roots
            )

    def _postings(self, shingle_sets: DataFrame) -> DataFrame:
        """Build the inverted index: one row per text and prefix token, with each text initially its own component.

        If this is the first token that two texts share, only tokens from this position onward can overlap. That
        bounds the size of the other text by ``largest_partner``, which is the positional filter.
        """
        num = self._ratio.numerator
        denom = self._ratio.denominator
        rows = shingle_sets.select(
            "node",
            "size",
            "n_unique",
            "parity",
            F.posexplode("prefix").alias("place", "token"),
        )
        rows = rows.withColumn("position", F.col("n_unique") + F.col("place"))
        rows = rows.withColumn(
            "largest_partner",
            F.expr(f"(size - position) * {num + denom} div {num} - size"),
        )
        return _with_component_label(rows.select(*_POSTING_COLUMNS), None)

    def _with_probes(self, postings: DataFrame, quota: float) -> DataFrame:
        """Keep postings that could still link two components, adding ``is_stray``, ``is_probe`` and ``lanes``.

        ``lanes`` is the token's salt bucket count, and ``is_stray`` marks texts outside its largest component. If
        there are at most ``quota`` such texts, all become probes. Otherwise about ``quota`` are sampled by node hash,
        so the sample is consistent across tokens. The text with the token at the earliest position is then a probe
        too: it has the least unique content, so it matches the most near-duplicates.
        """
        label_stats = postings.groupBy("token", "label").agg(
            F.count("*").alias("texts"),
            F.min("size").alias("least_size"),
            F.max("largest_partner").alias("most_partner"),
            F.min(F.struct("position", "node")).alias("earliest"),
        )
        token_stats = label_stats.groupBy("token").agg(
            F.ceil(F.sum("texts") / self.lane_size).alias("lanes"),
            (F.sum("texts") - F.max("texts")).alias("strays"),
            F.max(F.struct("texts", "label"))["label"].alias("home"),
            F.min("least_size").alias("least_size"),
            F.max("most_partner").alias("most_partner"),
            F.min("earliest")["node"].alias("central"),
        )
        is_unmerged = F.col("label") != F.col("home")
        n_unmerged = F.col("strays")
        hash_fraction = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / (1 << 40)
        is_probe = is_unmerged & (hash_fraction * n_unmerged < quota) | (
            n_unmerged > quota
        ) & (F.col("node") == F.col("central"))
        return (
            postings.join(
                prepare_for_skew_join(token_stats.filter(n_unmerged > 0)), "token"
            )
            .filter("least_size <= largest_partner AND size <= most_partner")
            .select(
                *_POSTING_COLUMNS,
                "label",
                "lanes",
                is_unmerged.alias("is_stray"),
                is_probe.alias("is_probe"),
            )
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return the distinct candidate pairs ``a < b`` that pass the length, positional and parity filters.

        Each pair is a ``probe`` and a ``partner`` from another component. Hot tokens are salted: their texts are
        hashed into buckets (``lane``) and their probes are replicated to every bucket. This mitigates skew both in
        this join and when verifying a probe with many partners.
        """
        probes = postings.filter("is_probe").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )
        partners = postings.withColumn(
            "lane", F.pmod(F.xxhash64("node"), F.col("lanes"))
        )
        x, y = (
            {name: F.col(f"{side}.{name}") for name in postings.columns}
            for side in "xy"
        )
        joined = probes.alias("x").join(partners.alias("y"), ["token", "lane"])
        joined = joined.filter((x["label"] != y["label"]) & self._may_link(x, y))
        lookup_keys = F.struct(
            x["node"].alias("probe"), y["node"].alias("partner"), "lane"
        )
        pair_keys = F.least(x["node"], y["node"]).alias("a"), F.greatest(
            x["node"], y["node"]
        ).alias("b")
        return (
            joined.groupBy(*pair_keys)
            .agg(F.min(lookup_keys).alias("route"))
            .select("a", "b", "route.*")
        )

    def _may_link(self, x: Mapping[str, Column], y: Mapping[str, Column]) -> Column:
        num = self._ratio.numerator
        denom = self._ratio.denominator
        length_filter = num * F.greatest(x["size"], y["size"]) <= denom * F.least(
            x["size"], y["size"]
        )
        positional_filter = (y["size"] <= x["largest_partner"]) & (
            x["size"] <= y["largest_partner"]
        )
        bit_diffs = (
            F.bit_count(x["parity"][word].bitwiseXOR(y["parity"][word]))
            for word in range(PARITY_WORDS)
        )
        parity_filter = (num + denom) * reduce(add, bit_diffs).cast("long") <= (
            denom - num
        ) * (x["size"] + y["size"])
        return length_filter & positional_filter & parity_filter

    def _verified(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return ``(a, b, similarity)`` for each candidate pair, with similarities below the threshold set to 0."""
        threshold = self._ratio

        @F.arrow_udf("double")
        def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            return _compute_similarities(left, right, threshold)

        candidate_nodes = lookup_side(
            pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        )
        tokens = shingle_sets.filter(F.length("tokens") > 0).select("node", "tokens")
        tokens = (
            tokens
            if candidate_nodes is None
            else tokens.join(candidate_nodes, "node", "left_semi")
        )
        probes = (
            pairs.select("probe", "lane")
            .distinct()
            .join(tokens.toDF("probe", "left"), "probe")
        )
        pair_tokens = pairs.join(tokens.toDF("partner", "right"), "partner").join(
            probes, ["probe", "lane"]
        )
        return pair_tokens.select(
            "a", "b", similarity("left", "right").alias("similarity")
        )


def _with_component_label(df: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Add ``label``: the component root of the row's ``node``, or the node itself if it has no links."""
    if roots is None:
        return df.withColumn("label", F.col("node"))
    return (
        df.join(roots, "node", "left")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )


def _compute_similarities(
    left: pa.Array, right: pa.Array, threshold: Fraction
) -> pa.Array:
    def iter_token_sets(packed: pa.Array) -> Iterator[np.ndarray]:
        tokens, offsets = unpack_binary(packed, np.uint64)
        return (tokens[start:end] for start, end in pairwise(offsets.tolist()))

    similarities = []
    for x, y in zip(iter_token_sets(left), iter_token_sets(right), strict=True):
        overlap = overlap_if_similar(x, y, threshold)
        similarities.append(overlap / (len(x) + len(y) - overlap))
    return pa.array(similarities, pa.float64())
