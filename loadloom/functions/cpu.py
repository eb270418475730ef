"""Predicates and rounding for CPU percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# CPU percentage at which a machine is considered under high load and the dashboard turns red.
HIGH_CPU_THRESHOLD = 80.0

# Doubles of this magnitude or greater have no fractional part to round.
_DOUBLE_INTEGRAL_THRESHOLD = 2.0**52


def is_percentage(cpu: Column) -> Column:
    """Check whether ``cpu`` is between 0 and 100 inclusive. NaN is out of range."""
    return cpu.between(0.0, 100.0)


def is_high(cpu: Column, threshold: float = HIGH_CPU_THRESHOLD) -> Column:
    """Check whether ``cpu`` is at least ``threshold``, excluding NaN, which Spark sorts above every number."""
    return (cpu >= threshold) & ~F.isnan(cpu)


def round_half_up(value: Column, digits: int) -> Column:
    """Round half away from zero in floating point; Spark's ``round`` allocates a decimal object for every value."""
    scale = 10.0**digits
    scaled = F.abs(value) * scale
    return F.when(
        scaled < _DOUBLE_INTEGRAL_THRESHOLD,
        F.signum(value) * F.floor(scaled + 0.5) / scale,
    ).otherwise(value)


def round_for_comparison(mean: Column) -> Column:
    """Round a mean to six decimal places so that summation order does not affect ties or threshold checks."""
    return round_half_up(mean, 6)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
