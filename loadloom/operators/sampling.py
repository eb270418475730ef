"""Fixed-size sampling per tick. Results depend only on the seed and the data, not on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.operators.cleaning import filter_identified, filter_valid_trace
from loadloom.operators.skew import lookup_side, top_k_per_group

SAMPLE_SIZE = 50

_SLOTS = 4096
# Each sample is only a few numbers, so this covers a month of five-minute ticks in about 20 MB.
_MAX_BROADCAST_SAMPLES = 500_000


def sample_per_tick(
    trace: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per tick uniformly without replacement, keeping all rows of smaller ticks.

    Adds ``draw_no`` (1-based within each tick) and ``tick_size`` (the row count before sampling). A tick's sample
    depends only on its own rows, which are ordered by hash slot and then by value, and sampled by position.
    Per-slot counts identify the slot containing each position, so only the rows in those slots are shuffled.
    """
    slot_keys = ["trace_time", "slot"]
    value_columns = trace.drop("trace_time").columns
    slot = F.pmod(F.hash(*trace.columns), F.lit(_SLOTS))
    hashed_trace = trace.filter(F.col("trace_time").isNotNull()).withColumn(
        "slot", slot
    )
    start = F.col("start")
    end = F.col("end")
    position = F.col("position")
    samples_in_slot = F.filter(
        "draws",
        lambda sample: (sample["position"] >= start) & (sample["position"] < end),
    )
    sample_positions = (
        _compute_position_ranges(hashed_trace, ["trace_time"], ["slot"])
        .groupBy("trace_time")
        .agg(
            F.max(end).alias("tick_size"),
            F.collect_list(F.struct("slot", start, end)).alias("slots"),
        )
        .withColumn("draws", _sample_distinct_positions(size, seed))
        .select("trace_time", "tick_size", "draws", F.inline("slots"))
        .select(*slot_keys, "tick_size", start, F.inline(samples_in_slot))
        .select(
            *slot_keys, "tick_size", "draw_no", (position - start).alias("position")
        )
    )
    sample_positions = (
        lookup_side(sample_positions, _MAX_BROADCAST_SAMPLES) or sample_positions
    )
    candidates = _compute_position_ranges(
        hashed_trace.join(sample_positions, slot_keys, "left_semi"),
        slot_keys,
        value_columns,
    )
    sampled = candidates.join(sample_positions, slot_keys).filter(
        (position >= start) & (position < end)
    )
    return sampled.select("trace_time", "draw_no", "tick_size", *value_columns)


def _compute_position_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute the position range ``[start, end)`` of each distinct ``order_by`` value within its group."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = (
        df.groupBy(*keys, *order_by)
        .count()
        .withColumn("end", F.sum("count").over(cumulative_window))
    )
    return counts.withColumn("start", F.col("end") - F.col("count"))


def _sample_distinct_positions(size: int, seed: int) -> Column:
    """Uniformly sample and number up to ``size`` distinct positions below ``tick_size`` using Floyd's algorithm."""
    tick_size = F.col("tick_size")

    def sample_next_position(acc: Column, upper_bound: Column) -> Column:
        position = F.pmod(
            F.xxhash64(F.lit(seed), "trace_time", upper_bound), upper_bound + 1
        )
        return F.concat(
            acc,
            F.array(
                F.when(F.array_contains(acc, position), upper_bound).otherwise(position)
            ),
        )

    upper_bounds = F.sequence(F.greatest(tick_size - size, F.lit(0)), tick_size - 1)
    positions = F.aggregate(
        upper_bounds, F.array().cast("array<long>"), sample_next_position
    )
    return F.transform(
        positions,
        lambda position, index: F.struct(
            position.alias("position"), (index + 1).alias("draw_no")
        ),
    )


def sample_stable_cohort(
    trace: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Select the first ``size`` VMs per tick, using the same seeded hash order for all ticks.

    Independent samples from a large fleet rarely select a VM twice, leaving too few points for a moving
    average. Consistent sampling tracks the same VMs for as long as they report.
    """
    vms = (
        filter_identified(trace, "trace_time").select("trace_time", "vm_id").distinct()
    )
    counts = vms.groupBy("trace_time").agg(F.count("*").alias("vm_count"))
    hashed_vms = vms.withColumn("lot", F.xxhash64(F.lit(seed), "vm_id"))
    cohort = top_k_per_group(
        hashed_vms, ["trace_time"], ["lot", "vm_id"], size, "draw_no"
    )
    return cohort.join(counts, "trace_time", "left").select(
        "trace_time", "draw_no", "vm_count", "vm_id"
    )


def get_cohort_readings(
    trace: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return all readings for the VMs that :func:`sample_stable_cohort` selects in each tick."""
    return trace.join(
        sample_stable_cohort(trace, size, seed), ["trace_time", "vm_id"], "left_semi"
    )


def estimate_fleet_mean(
    trace: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Estimate mean fleet CPU per tick from a sample of valid readings."""
    readings = filter_valid_trace(trace).select("trace_time", "avg_cpu")
    return (
        sample_per_tick(readings, size, seed)
        .groupBy("trace_time", "tick_size")
        .agg(F.count("*").alias("sample_size"), F.avg("avg_cpu").alias("estimated_cpu"))
    )
