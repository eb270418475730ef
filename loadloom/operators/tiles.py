"""Tiled self-joins within groups, which spread a skewed group across multiple tasks.

The VMs in a group are bucketed into *blocks* (the ``lane`` columns). Each pair of blocks, a *tile*, is a separate
join key, and any two VMs are matched in exactly one tile. Each member row has a ``vm_id`` and other ``columns``,
which appear twice in a pair, as ``<name>_a`` and ``<name>_b``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.runtime import task_count

RUN_ROWS = 64
MAX_MEMBERS_PER_TASK = 8192
MIN_PAIRS_PER_TASK = 2**20
MAX_TASKS = 2**16


def assign_block(num_blocks: Column) -> Column:
    """Hash ``vm_id`` to a block index, aliased as ``lane``."""
    return F.pmod(F.xxhash64("vm_id"), num_blocks).alias("lane")


def as_join_side(
    members: DataFrame, keys: Sequence[str], columns: Sequence[str], suffix: str
) -> DataFrame:
    """Select the join ``keys`` and suffix ``columns`` for side ``a`` or ``b`` of a join."""
    return members.select(
        *keys, *(F.col(name).alias(f"{name}_{suffix}") for name in columns)
    )


def build_tiled_join_sides(
    left: DataFrame,
    right: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str],
    block: Column,
    num_blocks: Column,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the keys for tiles ``lane_a <= lane_b``. Filter the join by :func:`is_canonical_pair`."""
    keys = [*group_keys, "lane_a", "lane_b"]
    left_tiles = left.withColumn("lane_a", block).withColumn(
        "lane_b", F.explode(F.sequence("lane_a", num_blocks - 1))
    )
    right_tiles = right.withColumn("lane_b", block).withColumn(
        "lane_a", F.explode(F.sequence(F.lit(0), "lane_b"))
    )
    return (
        as_join_side(left_tiles, keys, columns, "a"),
        as_join_side(right_tiles, keys, columns, "b"),
        keys,
    )


def is_canonical_pair() -> Column:
    """Return a predicate that keeps each pair once, dropping self-pairs and mirrored duplicates within a block."""
    return (F.col("lane_a") < F.col("lane_b")) | (F.col("vm_id_a") < F.col("vm_id_b"))


def repartition_and_join(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Join with a fixed partition count, since AQE would size partitions by the input, not the far larger output."""
    num_tasks = task_count(left.sparkSession)
    return left.repartition(num_tasks, *keys).join(
        right.repartition(num_tasks, *keys).hint("merge"), keys
    )


def self_join_in_runs(
    members: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str],
    num_blocks: Column,
) -> DataFrame:
    """Return all ordered pairs within each group, including self-pairs, in a row order that compresses well.

    Each block of a tile is split into chunks of ``RUN_ROWS`` members (the ``cycle`` column), and each chunk is joined
    to the whole opposite block. Side ``a`` forms runs and side ``b`` repeats, which columnar formats encode compactly.
    """
    keys = [*group_keys, "lane_a", "lane_b"]
    replicated = (
        members.select(
            *group_keys,
            *columns,
            assign_block(num_blocks),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
        )
        .withColumns(
            {"lane_a": F.least("lane", "other"), "lane_b": F.greatest("lane", "other")}
        )
        .select(*keys, "lane", *columns)
    )
    blocks = (
        replicated.repartition(_estimate_task_count(replicated, keys), *keys)
        .groupBy(*keys, "lane")
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("members"))
    )
    offsets = blocks.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("members"), F.lit(RUN_ROWS)))
    )
    chunks = offsets.select(
        *keys,
        F.col("lane").alias("other"),
        F.slice("members", "start", RUN_ROWS).alias("cycle"),
    )
    # Spark buffers all output from one input row in memory. The join limits that row to a chunk, not a whole tile.
    return (
        chunks.join(blocks.hint("merge"), keys)
        .filter(
            (F.col("lane_a") == F.col("lane_b")) | (F.col("lane") != F.col("other"))
        )
        .select(*group_keys, "cycle", F.explode("members").alias("a"))
        .select(*group_keys, "a", F.explode("cycle").alias("b"))
        .select(
            *group_keys,
            *(
                F.col(side)[name].alias(f"{name}_{side}")
                for name in columns
                for side in "ab"
            ),
        )
    )


def swap_sides(
    pairs: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Select ``window_start`` and both sides of each pair, swapping the sides where ``condition`` is true."""
    swapped_columns = [
        F.when(condition, F.col(f"{name}_{other}"))
        .otherwise(F.col(f"{name}_{side}"))
        .alias(f"{name}_{side}")
        for name in columns
        for side, other in ("ab", "ba")
    ]
    return pairs.select("window_start", *swapped_columns)


def order_pair_by_id(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`swap_sides` so that ``vm_id_a`` sorts before ``vm_id_b``."""
    return swap_sides(pairs, F.col("vm_id_a") > F.col("vm_id_b"), columns)


def _estimate_task_count(replicated: DataFrame, keys: Sequence[str]) -> int:
    """Choose enough tasks for each task's IDs to fit a Parquet dictionary, unless that leaves too few pairs per task."""
    tile_size = F.col("count").cast("double")
    estimate = F.least(
        F.sum(tile_size) / MAX_MEMBERS_PER_TASK,
        F.sum(tile_size * tile_size) / MIN_PAIRS_PER_TASK,
    )
    num_tasks = replicated.groupBy(*keys).count().agg(F.ceil(estimate)).first()[0] or 0
    return max(task_count(replicated.sparkSession), min(num_tasks, MAX_TASKS))
