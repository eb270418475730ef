"""Noisy-neighbour analysis of the pair table: VMs with correlated or simultaneously high CPU usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import MICROS_PER_SECOND
from loadloom.functions.cpu import HIGH_CPU_THRESHOLD, clamp, is_high, is_percentage
from loadloom.operators.graph import symmetrise_edges, connected_components, page_rank
from loadloom.operators.pairs import BUCKET_SECONDS
from loadloom.operators.sequences import find_consecutive_runs
from loadloom.operators.skew import prepare_for_skew_join
from loadloom.runtime import materialize

MIN_BUCKETS = 3

_PAIR_KEY_COLUMNS = ["vm_id_a", "vm_id_b"]


def _both_high(threshold: float) -> Column:
    return is_high(F.col("cpu_a"), threshold) & is_high(F.col("cpu_b"), threshold)


def pair_correlation(pairs: DataFrame, min_buckets: int = MIN_BUCKETS) -> DataFrame:
    """Compute the Pearson correlation of each pair's CPU over shared buckets; null if either series is constant."""
    both_vary = (F.min("cpu_a") < F.max("cpu_a")) & (F.min("cpu_b") < F.max("cpu_b"))
    # Computed explicitly because ``corr`` raises on a constant series in ANSI mode.
    pearson = F.try_divide(
        F.covar_pop("cpu_a", "cpu_b"), F.stddev_pop("cpu_a") * F.stddev_pop("cpu_b")
    )
    return (
        pairs.filter(is_percentage(F.col("cpu_a")) & is_percentage(F.col("cpu_b")))
        .groupBy(*_PAIR_KEY_COLUMNS)
        .agg(
            F.count("*").alias("bucket_count"),
            F.avg("cpu_a").alias("mean_a"),
            F.avg("cpu_b").alias("mean_b"),
            F.when(both_vary, clamp(pearson, -1.0, 1.0)).alias("correlation"),
        )
        .filter(F.col("bucket_count") >= min_buckets)
    )


def find_noisy_pairs(
    pairs: DataFrame,
    threshold: float = HIGH_CPU_THRESHOLD,
    min_buckets: int = MIN_BUCKETS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Find pairs where both VMs had high CPU in at least ``min_buckets`` buckets, with their longest consecutive run."""
    high_cpu_pairs = (
        find_consecutive_runs(
            pairs.filter(_both_high(threshold)),
            _PAIR_KEY_COLUMNS,
            F.unix_micros("window_start"),
            bucket_seconds * MICROS_PER_SECOND,
        )
        .groupBy(*_PAIR_KEY_COLUMNS)
        .agg(
            F.sum("length").alias("hot_buckets"),
            F.timestamp_micros(F.min("low")).alias("first_hot"),
            F.timestamp_micros(F.max("high")).alias("last_hot"),
            F.max("length").alias("longest_run"),
        )
        .filter(F.col("hot_buckets") >= min_buckets)
    )
    return (
        pairs.groupBy(*_PAIR_KEY_COLUMNS)
        .agg(F.count("*").alias("shared_buckets"))
        .join(high_cpu_pairs, _PAIR_KEY_COLUMNS)
    )


def build_contention_graph(
    pairs: DataFrame, threshold: float = HIGH_CPU_THRESHOLD
) -> DataFrame:
    """Build one edge ``(a, b, weight)`` per VM pair, weighted by the number of buckets in which both had high CPU."""
    return (
        pairs.filter(_both_high(threshold) & (F.col("vm_id_a") != F.col("vm_id_b")))
        .groupBy(
            F.least(*_PAIR_KEY_COLUMNS).alias("a"),
            F.greatest(*_PAIR_KEY_COLUMNS).alias("b"),
        )
        .agg(F.count("*").alias("weight"))
    )


def find_noisy_groups(
    pairs: DataFrame,
    threshold: float = HIGH_CPU_THRESHOLD,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Find connected components of VMs linked by repeated CPU contention. A group's ID is its smallest VM ID."""
    edges = materialize(
        build_contention_graph(pairs, threshold).filter(F.col("weight") >= min_buckets)
    )
    components = connected_components(edges)
    group_sizes = components.groupBy("root").agg(F.count("*").alias("group_size"))
    degrees = (
        symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("neighbour_count"))
    )
    return (
        components.join(degrees, "node")
        .join(prepare_for_skew_join(group_sizes), "root")
        .select(
            F.col("node").alias("vm_id"),
            F.col("root").alias("group_id"),
            "group_size",
            "neighbour_count",
        )
    )


def rank_noisy_neighbours(
    pairs: DataFrame, threshold: float = HIGH_CPU_THRESHOLD
) -> DataFrame:
    """Score VMs by their PageRank centrality in the graph from :func:`build_contention_graph`."""
    scores = page_rank(build_contention_graph(pairs, threshold))
    return scores.withColumnsRenamed({"node": "vm_id", "strength": "hot_rows"})
