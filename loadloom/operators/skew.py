"""Data skew helpers that prevent a hot key (a VM, tick or time bucket) from overloading a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.clock import floor_div

MAX_BROADCAST_ROWS = 100_000


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark also applies this window group limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def with_chunks(
    df: DataFrame,
    position: Column,
    chunk_width: int,
    lookback: int = 0,
    lookahead: int = 0,
) -> DataFrame:
    """Split integer positions into chunks of ``chunk_width`` so a window function can be partitioned by ``chunk``.

    Rows up to ``lookback`` before and ``lookahead`` after each chunk are replicated into it, covering any window
    frame within those bounds. Replicas are flagged ``is_copy`` and should be dropped once the window is computed.
    """
    chunks = F.sequence(
        floor_div(position - lookahead, chunk_width),
        floor_div(position + lookback, chunk_width),
    )
    replicated = df.withColumn("chunk", F.explode_outer(chunks))
    return replicated.withColumn(
        "is_copy", F.col("chunk") != floor_div(position, chunk_width)
    )


def prepare_for_skew_join(aggregates: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to source rows that may be skewed.

    Adaptive query execution splits a skewed join key only when both sides come directly from a shuffle, and an
    aggregate would reuse its existing partitioning. An aggregate that is small at run time is broadcast instead.
    """
    return aggregates.hint("rebalance")


def lookup_side(lookup: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """Prepare a typically small lookup table for a join, or return None if it is empty.

    A lookup of up to ``limit`` rows is computed once and broadcast to avoid shuffling the other side. A larger
    one falls back to a shuffle join on the full lookup.
    """
    head = lookup.limit(limit + 1).toArrow()
    if head.num_rows == 0:
        return None
    if head.num_rows > limit:
        return prepare_for_skew_join(lookup)
    return F.broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))
