"""Ranks and running maxima over data too large to sort in a single task.

Rows are range-partitioned into blocks of similar size. A window function processes each block, and one aggregate
per block propagates the result across boundaries. Sampling only determines the boundaries, so results are exact.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loadloom.functions.literals import array_literal
from loadloom.runtime import task_count

ROWS_PER_BLOCK = 2_000_000
MAX_BLOCKS = 65_536
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16
_MIN_SAMPLES = 512


def sample_range_boundaries(
    keys: DataFrame, rows_per_block: int, min_blocks: int
) -> list[Row]:
    """Sample fewer than ``MAX_BLOCKS`` ascending boundaries that split ``keys`` into blocks of similar size."""
    row_count = max(keys.count(), 1)
    num_blocks = min(max(math.ceil(row_count / rows_per_block), min_blocks), MAX_BLOCKS)
    fraction = max(num_blocks * _SAMPLES_PER_BLOCK, _MIN_SAMPLES) / row_count
    sample = sorted(keys.sample(min(fraction, 1.0), seed=0).collect())
    return (
        [sample[len(sample) * block // num_blocks] for block in range(1, num_blocks)]
        if sample
        else []
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``block`` number that is non-decreasing in ``order_by``, whose columns must be non-null numbers or strings."""
    keys = df.select(*order_by)
    boundaries = sample_range_boundaries(
        keys, ROWS_PER_BLOCK, _BLOCKS_PER_TASK * task_count(df.sparkSession)
    )
    boundary_arrays = {
        field.name: array_literal(
            [boundary[field.name] for boundary in boundaries], field.dataType
        )
        for field in keys.schema
    }

    def advance_search(index: Column, step: Column) -> Column:
        is_at_or_after = F.lit(True)
        for name in reversed(order_by):
            boundary = F.try_element_at(boundary_arrays[name], index + step)
            is_at_or_after = (F.col(name) > boundary) | (
                (F.col(name) == boundary) & is_at_or_after
            )
        return F.when(is_at_or_after, index + step).otherwise(index)

    # Binary search for the number of boundaries at or before each row. This must be a fold: with chained projections
    # the optimizer would inline each step into the next, and the plan would grow exponentially.
    steps = [
        1 << power for power in reversed(range(max(len(boundaries).bit_length(), 1)))
    ]
    return df.withColumn("block", F.aggregate(F.lit(steps), F.lit(0), advance_search))


def _aggregate_preceding_blocks(
    blocks: DataFrame, agg_expr: Column, combine: Callable[[tuple[int, int]], int]
) -> Column:
    """For each row, reduce the ``agg_expr`` values of all preceding blocks with ``combine``; null if there are none."""
    block_aggregates = dict(blocks.groupBy("block").agg(agg_expr).collect())
    prefix_aggregates, acc = [], None
    for block in range(max(block_aggregates, default=0) + 1):
        prefix_aggregates.append(acc)
        if block in block_aggregates:
            acc = (
                block_aggregates[block]
                if acc is None
                else combine((acc, block_aggregates[block]))
            )
    return F.get(array_literal(prefix_aggregates, LongType()), F.col("block"))


def with_global_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based global row index, ordered by ``order_by``."""
    blocks = with_range_blocks(df, order_by)
    block_offset = F.coalesce(
        _aggregate_preceding_blocks(blocks, F.count("*"), sum), F.lit(0)
    )
    local_index = (
        F.row_number().over(Window.partitionBy("block").orderBy(*order_by)) - 1
    )
    return blocks.withColumn(output_col, block_offset + local_index).drop("block")


def with_running_max(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col``, a non-null integer column, over all preceding rows; null for the first row."""
    blocks = with_range_blocks(df, order_by)
    preceding_window = (
        Window.partitionBy("block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = F.greatest(
        _aggregate_preceding_blocks(blocks, F.max(value_col), max),
        F.max(value_col).over(preceding_window),
    )
    return blocks.withColumn(output_col, running_max).drop("block")


def with_group_rank(
    df: DataFrame, key_col: str, value_col: str, row_id_col: str
) -> DataFrame:
    """Add each row's zero-based ``rank`` by ``value_col`` within its ``key_col`` group, and the ``group_size``.

    A skewed group is spread over many blocks even if all its values are equal, because ``row_id_col`` breaks ties.
    """
    blocks = with_range_blocks(
        df.withColumn("key_hash", F.xxhash64(key_col)),
        ["key_hash", value_col, row_id_col],
    )
    group_window = Window.partitionBy(key_col)
    preceding_window = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only groups that span a block boundary appear here, so there are at most two rows per block.
    split_groups = (
        blocks.groupBy(key_col, "block")
        .count()
        .withColumns(
            {
                "rows_before": F.sum("count").over(preceding_window),
                "rows_in_all": F.sum("count").over(group_window),
            }
        )
        .filter(F.col("rows_in_all") > F.col("count"))
    )
    block_window = Window.partitionBy("key_hash", "block", key_col).orderBy(value_col)
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return blocks.join(F.broadcast(split_groups), [key_col, "block"], "left").select(
        *df.columns,
        (
            F.coalesce("rows_before", F.lit(0)) + F.row_number().over(block_window) - 1
        ).alias("rank"),
        F.coalesce("rows_in_all", F.count("*").over(unbounded_window)).alias(
            "group_size"
        ),
    )


def percentile_of_ranked(value_col: str, fraction: float) -> Column:
    """Aggregate the output of :func:`with_group_rank` to an exact percentile, interpolating between adjacent ranks."""
    position = fraction * (F.col("group_size") - 1)
    lower = F.max(F.when(F.col("rank") == F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col("rank") == F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))
