"""Estimate the probability that a machine reaches a high CPU level within the next hour.

Each example has three features, binned in steps of ten percentage points: current CPU, the last hour's peak, and
yesterday's peak for the coming hour. The risk is the overload rate of training examples with the same bins.
Sparse combinations are smoothed towards the rate for examples with the same highest bin, which is in turn smoothed
towards the global rate. Training is one aggregation of integer counts, so the model is independent of partitioning.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import DAY, HOUR
from loadloom.functions.cpu import HIGH_CPU_THRESHOLD, round_for_comparison
from loadloom.functions.literals import array_literal
from loadloom.models.history import time_range_window, chunk_time_series
from loadloom.runtime import materialize
from loadloom.schemas import REAL

_BIN_WIDTH = 10
# Bin 0 is reserved for missing values; 100 percent has its own bin.
_NUM_BINS = 100 // _BIN_WIDTH + 2
_BIN_GRID_SHAPE = (_NUM_BINS,) * 3


def _bin_cpu(cpu: Column) -> Column:
    return F.coalesce(
        F.floor(round_for_comparison(cpu) / _BIN_WIDTH).cast("int") + 1, F.lit(0)
    )


def build_overload_examples(
    trace: DataFrame, level: float = HIGH_CPU_THRESHOLD
) -> DataFrame:
    """Build a labelled example for each point below ``level`` that has data in the following hour.

    ``situation`` encodes the three feature bins, and ``overloaded`` is true if CPU reaches ``level`` in that hour.
    """

    def peak_cpu(start: int, end: int) -> Column:
        return F.max("cpu").over(time_range_window(start, end))

    cpu = F.col("cpu")
    history = chunk_time_series(trace).withColumns(
        {
            "last_hour": peak_cpu(-HOUR, -1),
            "yesterday": peak_cpu(1 - DAY, HOUR - DAY),
            "next_hour": peak_cpu(1, HOUR),
        }
    )
    grid_index = (
        _bin_cpu(cpu) * _NUM_BINS + _bin_cpu(F.col("last_hour"))
    ) * _NUM_BINS + _bin_cpu(F.col("yesterday"))
    return history.filter(
        ~F.col("is_copy")
        & (round_for_comparison(cpu) < level)
        & F.isnotnull("next_hour")
    ).select(
        "vm_id",
        "trace_time",
        cpu.alias("current_cpu"),
        (round_for_comparison(F.col("next_hour")) >= level).alias("overloaded"),
        grid_index.alias("situation"),
    )


@dataclass(frozen=True)
class OverloadModel:
    """A lookup table of overload probabilities, one per combination of feature bins."""

    risks: tuple[float, ...]

    @classmethod
    def fit(cls, examples: DataFrame, prior_weight: float = 20.0) -> "OverloadModel":
        """Estimate the overload rate per ``situation``, smoothed with a pseudo-count of ``prior_weight``."""
        totals, positives = np.zeros((2, np.prod(_BIN_GRID_SHAPE)))
        for grid_index, *counts in (
            examples.groupBy("situation")
            .agg(F.count("*"), F.count_if("overloaded"))
            .collect()
        ):
            totals[grid_index], positives[grid_index] = counts

        def smooth_rate(positive_count, total_count, prior_rate):
            return (positive_count + prior_weight * prior_rate) / (
                total_count + prior_weight
            )

        max_bin = np.indices(_BIN_GRID_SHAPE).max(axis=0).ravel()
        global_rate = (positives.sum() + 1) / (totals.sum() + 2)
        bin_rates = smooth_rate(
            np.bincount(max_bin, positives), np.bincount(max_bin, totals), global_rate
        )
        return cls(tuple(smooth_rate(positives, totals, bin_rates[max_bin]).tolist()))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the predicted ``risk`` and drop the ``situation`` column."""
        risk = F.get(array_literal(list(self.risks), REAL), F.col("situation"))
        return examples.withColumn("risk", risk).drop("situation")


def backtest_overload(
    trace: DataFrame, split: int, level: float = HIGH_CPU_THRESHOLD
) -> DataFrame:
    """Train on examples whose label was known before trace time ``split``, and score those from ``split`` onwards."""
    examples = materialize(build_overload_examples(trace, level))
    model = OverloadModel.fit(examples.filter(F.col("trace_time") < split - HOUR))
    return model.predict(examples.filter(F.col("trace_time") >= split))
