"""Per-machine CPU baselines, computed by iterative outlier removal (sigma clipping)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.operators.cleaning import filter_valid_readings
from loadloom.operators.skew import lookup_side
from loadloom.runtime import IterationCheckpointer, materialize

# About 24 MB of values and counts. Percentages with four decimals, as in the wire format, never reach this limit.
MAX_VALUES_PER_TASK = 1_500_000

# Prevents floating-point error from removing values that lie exactly on the clipping threshold.
_TOLERANCE = 1e-6
_BASELINE_SCHEMA = "vm_id string, kept_count long, removed_count long, baseline_cpu double, low_cpu double, high_cpu double"


def compute_sigma_clipped_baseline(
    readings: DataFrame, num_sigmas: float = 3.0, max_values: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Per machine, drop values more than ``num_sigmas`` standard deviations from the mean until convergence.

    Readings are first aggregated to a count per distinct value. A machine with up to about ``max_values`` distinct
    values runs all its iterations in one task. Higher-cardinality machines use distributed iterations, with the
    same result.
    """
    if num_sigmas < 1:
        raise ValueError("Below one deviation a pass could remove every value")
    valid_readings = filter_valid_readings(readings)
    value_counts = valid_readings.groupBy("vm_id", F.col("avg_cpu").alias("cpu")).agg(
        F.count("*").alias("weight")
    )
    cardinalities = valid_readings.groupBy("vm_id").agg(
        F.approx_count_distinct("avg_cpu", rsd=0.15).alias("values")
    )
    skewed_keys = lookup_side(
        cardinalities.filter(F.col("values") > max_values).select("vm_id")
    )
    if skewed_keys is None:
        return _clip_in_tasks(value_counts, num_sigmas)
    local_baselines = _clip_in_tasks(
        value_counts.join(skewed_keys, "vm_id", "left_anti"), num_sigmas
    )
    return local_baselines.unionByName(
        _clip_across_tasks(
            value_counts.join(skewed_keys, "vm_id", "left_semi"), num_sigmas
        )
    )


def _clip_in_tasks(value_counts: DataFrame, num_sigmas: float) -> DataFrame:
    def clip_batches(batches):
        for batch in batches:
            num_vms = batch.num_rows
            cpu, weight = (
                batch[name].flatten().to_numpy() for name in ("cpu", "weight")
            )
            vm_index = np.repeat(
                np.arange(num_vms), batch["cpu"].value_lengths().to_numpy()
            )
            total_count = np.bincount(vm_index, weight, num_vms).astype(np.int64)
            while True:
                inlier_count = np.bincount(vm_index, weight, num_vms).astype(np.int64)
                mean = np.bincount(vm_index, weight * cpu, num_vms) / inlier_count
                deviation = np.abs(cpu - mean[vm_index])
                threshold = (
                    num_sigmas
                    * np.sqrt(
                        np.bincount(vm_index, weight * deviation**2, num_vms)
                        / inlier_count
                    )
                    + _TOLERANCE
                )
                is_inlier = deviation <= threshold[vm_index]
                if is_inlier.all():
                    break
                vm_index = vm_index[is_inlier]
                cpu = cpu[is_inlier]
                weight = weight[is_inlier]
            starts = np.searchsorted(vm_index, np.arange(num_vms))
            yield pa.record_batch(
                {
                    "vm_id": batch["vm_id"],
                    "kept_count": inlier_count,
                    "removed_count": total_count - inlier_count,
                    "baseline_cpu": mean,
                    "low_cpu": np.minimum.reduceat(cpu, starts),
                    "high_cpu": np.maximum.reduceat(cpu, starts),
                }
            )

    histogram = F.collect_list(F.struct("cpu", "weight"))
    machines = (
        value_counts.repartition("vm_id").groupBy("vm_id").agg(histogram.alias("tally"))
    )
    return machines.select("vm_id", "tally.cpu", "tally.weight").mapInArrow(
        clip_batches, _BASELINE_SCHEMA
    )


def _clip_across_tasks(value_counts: DataFrame, num_sigmas: float) -> DataFrame:
    """Run distributed sigma clipping. Inliers always form a range, so each iteration only narrows per-machine bounds."""
    value_counts = materialize(value_counts)
    cpu, weight = F.col("cpu"), F.col("weight")
    # Centre the moments on the previous mean for numerical stability when the variance is tiny.
    deviation = cpu - F.col("baseline_cpu")
    mean_shift = F.sum(weight * deviation) / F.sum(weight)
    stddev = F.sqrt(
        F.greatest(
            F.sum(weight * deviation**2) / F.sum(weight) - mean_shift**2, F.lit(0.0)
        )
    )
    checkpointer = IterationCheckpointer()
    state, _ = checkpointer.store(
        value_counts.groupBy("vm_id").agg(
            F.sum(weight).alias("total"),
            (F.sum(weight * cpu) / F.sum(weight)).alias("baseline_cpu"),
            F.lit(float("inf")).alias("limit"),
            F.min(cpu).alias("low_cpu"),
            F.max(cpu).alias("high_cpu"),
        )
    )
    max_deviation = F.greatest(
        F.col("high_cpu") - F.col("baseline_cpu"),
        F.col("baseline_cpu") - F.col("low_cpu"),
    )
    while True:
        next_state = (
            value_counts.join(state, "vm_id")
            .filter(
                cpu.between(F.col("low_cpu"), F.col("high_cpu"))
                & (F.abs(deviation) <= F.col("limit"))
            )
            .groupBy("vm_id", "total")
            .agg(
                F.sum(weight).alias("kept_count"),
                (F.max("baseline_cpu") + mean_shift).alias("baseline_cpu"),
                (num_sigmas * stddev + _TOLERANCE).alias("limit"),
                F.min(cpu).alias("low_cpu"),
                F.max(cpu).alias("high_cpu"),
            )
        )
        state, metrics = checkpointer.store(
            next_state, unsettled=F.count_if(max_deviation > F.col("limit"))
        )
        if not metrics["unsettled"]:
            removed_count = (F.col("total") - F.col("kept_count")).alias(
                "removed_count"
            )
            return state.select(
                "vm_id",
                "kept_count",
                removed_count,
                "baseline_cpu",
                "low_cpu",
                "high_cpu",
            )
