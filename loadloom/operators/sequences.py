"""Gaps-and-islands detection over integer positions, per key, without sorting all of a key's rows in one task.

Every operator has two stages. The first processes each chunk of the position range independently. The second
resolves chunk boundaries, combining only the first and last row or span of each chunk.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.clock import floor_div

STEPS_PER_CHUNK = 16_384
_WORD_BITS = 64

AggregateFunction = Callable[[str], Column]


def find_gaps(
    df: DataFrame, keys: Sequence[str], position: Column, max_step: int
) -> DataFrame:
    """Find consecutive positions per key, ``before`` and ``after``, that are more than ``max_step`` apart."""
    # A bucket of this width cannot contain a gap, so its rows reduce to a min and max before the shuffle.
    buckets = df.groupBy(*keys, floor_div(position, max_step).alias("cell"))
    spans = buckets.agg(F.min(position).alias("low"), F.max(position).alias("high"))
    return _find_gaps_between_spans(spans, keys, max_step, max_step * STEPS_PER_CHUNK)


def find_counter_gaps(df: DataFrame, keys: Sequence[str], counter: Column) -> DataFrame:
    """Like :func:`find_gaps`, for a counter that should increment by one. Shuffles one bitmask per 64 values."""
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(counter, F.lit(_WORD_BITS)).cast("int"),
    )
    bitmasks = df.groupBy(*keys, floor_div(counter, _WORD_BITS).alias("word")).agg(
        F.bit_or(bit).alias("mask")
    )
    all_bits_set = F.col("mask") == -1
    low = F.col("word") * _WORD_BITS + F.col("bit")
    spans = (
        bitmasks.withColumn(
            "bit",
            F.explode(
                F.sequence(F.lit(0), F.when(all_bits_set, 0).otherwise(_WORD_BITS - 1))
            ),
        )
        .filter(F.bit_get("mask", "bit") == 1)
        .select(
            *keys,
            low.alias("low"),
            (low + F.when(all_bits_set, _WORD_BITS - 1).otherwise(0)).alias("high"),
        )
    )
    return _find_gaps_between_spans(spans, keys, 1, _WORD_BITS * STEPS_PER_CHUNK)


def _find_gaps_between_spans(
    spans: DataFrame, keys: Sequence[str], max_step: int, chunk_width: int
) -> DataFrame:
    """Find gaps larger than ``max_step`` between disjoint ``[low, high]`` spans."""
    is_gap = F.col("low") - F.col("previous") > max_step
    gaps = filter_by_previous_value(
        spans, keys, F.col("low"), "high", chunk_width, is_gap
    )
    return gaps.select(
        *keys, F.col("previous").alias("before"), F.col("low").alias("after")
    )


def filter_by_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value_col: str,
    chunk_width: int,
    condition: Column,
) -> DataFrame:
    """Filter rows by a ``condition`` on ``previous``, the per-key lag of the non-null column ``value_col``.

    ``previous`` is null for a key's first row. Positions must be unique within a key.
    """
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("position")
    boundary_window = Window.partitionBy(
        *keys, F.when(~F.col("at_edge"), F.col("chunk"))
    ).orderBy("position")
    previous_value = F.lag(value_col).over(chunk_window)
    next_value = F.lead(value_col).over(chunk_window)
    return (
        df.withColumns(
            {"position": position, "chunk": floor_div(position, chunk_width)}
        )
        .withColumns(
            {
                "previous": previous_value,
                "at_edge": previous_value.isNull() | next_value.isNull(),
            }
        )
        .filter(F.col("at_edge") | condition)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(value_col).over(boundary_window))
        )
        .filter(condition)
        .select(*df.columns, "previous")
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    max_step: int,
    aggregations: Mapping[str, AggregateFunction] | None = None,
) -> DataFrame:
    """Find each key's maximal runs of rows whose consecutive positions are at most ``max_step`` apart.

    Each run has ``low`` and ``high`` positions and a ``length`` in rows. ``aggregations`` maps additional columns
    to aggregate functions, which must be safe to reapply to partial results: sum, min or max.
    """
    aggregations = {
        "low": F.min,
        "high": F.max,
        "length": F.sum,
        **(aggregations or {}),
    }
    chunk_width = max_step * STEPS_PER_CHUNK
    single_row_spans = df.withColumns(
        {
            "low": position,
            "high": position,
            "length": F.lit(1),
            "chunk": floor_div(position, chunk_width),
        }
    )
    partial_runs = _merge_adjacent_spans(single_row_spans, keys, max_step, aggregations)
    is_interior = floor_div(F.col("low") - max_step, chunk_width) == floor_div(
        F.col("high") + max_step, chunk_width
    )
    regrouped_runs = partial_runs.withColumn(
        "chunk", F.when(is_interior, F.col("chunk"))
    )
    return _merge_adjacent_spans(regrouped_runs, keys, max_step, aggregations).drop(
        "chunk"
    )


def _merge_adjacent_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_step: int,
    aggregations: Mapping[str, AggregateFunction],
) -> DataFrame:
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("low")
    return (
        spans.withColumn(
            "opens_run", F.col("low") - F.lag("high").over(chunk_window) > max_step
        )
        .withColumn("run", F.count_if("opens_run").over(chunk_window))
        .groupBy(*keys, "chunk", "run")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .drop("run")
    )
