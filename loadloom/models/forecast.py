"""One-step-ahead CPU forecasting that improves on a naive last-value baseline.

The model is a ridge regression on the *change* from the last value, with one feature for each failure mode of
the baseline:

- ``drift``: noise reverts to the last hour's mean. It is clamped, since a large gap indicates a level shift.
- ``blip``: an isolated spike reverts to the median of the last three points.
- ``routine``: a jump from a similar level at the same time yesterday, such as a scheduled job, recurs.

There is no intercept, so a model with zero weights predicts the last value.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import DAY, HOUR
from loadloom.functions.cpu import clamp
from loadloom.models.history import TICK_SECONDS, time_range_window, chunk_time_series
from loadloom.runtime import materialize

FEATURES = ("drift", "blip", "routine")

# All in percentage points of CPU.
_DRIFT_LIMIT = 5.0
_SIMILAR_CPU_TOLERANCE = 10.0
_JUMP_THRESHOLD = 20.0


def build_forecast_examples(trace: DataFrame) -> DataFrame:
    """Build an example for each point with a value one tick earlier (``held_cpu``). Features use only past data."""

    def lag_cpu(seconds: int) -> Column:
        return F.max("cpu").over(time_range_window(-seconds, -seconds))

    history = chunk_time_series(trace).withColumns(
        {
            "held_cpu": lag_cpu(TICK_SECONDS),
            "second_last": lag_cpu(2 * TICK_SECONDS),
            "third_last": lag_cpu(3 * TICK_SECONDS),
            "hour_mean": F.avg("cpu").over(time_range_window(-HOUR, -1)),
            "yesterday": lag_cpu(DAY),
            "yesterday_held": lag_cpu(DAY + TICK_SECONDS),
        }
    )
    prev_cpu = F.col("held_cpu")
    yesterday = F.col("yesterday")
    yesterday_prev = F.col("yesterday_held")
    older_lags = [F.coalesce(name, prev_cpu) for name in ("second_last", "third_last")]
    median = F.greatest(
        F.least(*older_lags), F.least(F.greatest(*older_lags), prev_cpu)
    )
    is_daily_jump = (F.abs(yesterday_prev - prev_cpu) < _SIMILAR_CPU_TOLERANCE) & (
        F.abs(yesterday - yesterday_prev) > _JUMP_THRESHOLD
    )
    return history.filter(~F.col("is_copy") & prev_cpu.isNotNull()).select(
        "vm_id",
        "trace_time",
        F.col("cpu").alias("actual_cpu"),
        "held_cpu",
        clamp(F.col("hour_mean") - prev_cpu, -_DRIFT_LIMIT, _DRIFT_LIMIT).alias(
            "drift"
        ),
        (median - prev_cpu).alias("blip"),
        F.when(is_daily_jump, yesterday - prev_cpu).otherwise(0.0).alias("routine"),
    )


@dataclass(frozen=True)
class ForecastModel:
    """A ridge regression model with one weight per feature in ``FEATURES``."""

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, examples: DataFrame, l2_penalty: float = 100.0) -> "ForecastModel":
        """Solve the normal equations, computing their twelve sums in a single aggregation over all examples."""
        terms = [*map(F.col, FEATURES), F.col("actual_cpu") - F.col("held_cpu")]
        sums = examples.agg(
            *(F.sum(F.col(feature) * term) for feature in FEATURES for term in terms)
        ).first()
        moments = np.array([value or 0.0 for value in sums]).reshape(
            len(FEATURES), len(terms)
        )
        weights = np.linalg.solve(
            moments[:, :-1] + l2_penalty * np.eye(len(FEATURES)), moments[:, -1]
        )
        # Round so that floating-point summation order does not affect the predictions.
        return cls(tuple(weights.round(6).tolist()))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_cpu`` and drop the feature columns."""
        delta = sum(
            weight * F.col(feature) for feature, weight in zip(FEATURES, self.weights)
        )
        return examples.withColumn(
            "predicted_cpu", clamp(F.col("held_cpu") + delta, 0.0, 100.0)
        ).drop(*FEATURES)


def backtest_forecast(trace: DataFrame, split: int) -> DataFrame:
    """Train on the points before trace time ``split`` and return predicted and actual CPU for the rest."""
    examples = materialize(build_forecast_examples(trace))
    is_train = F.col("trace_time") < split
    return ForecastModel.fit(examples.filter(is_train)).predict(
        examples.filter(~is_train)
    )
