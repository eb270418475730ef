"""Reconcile the result tables row by row against results recomputed from retained readings."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.clock import TimeRange, utc_date
from loadloom.plans.backfill import CPU_COLUMNS, recompute_results
from loadloom.schemas import TableSpec

TOLERANCE = 1e-6


def reconcile(
    stored: DataFrame,
    readings: DataFrame,
    spec: TableSpec,
    span: TimeRange | None = None,
) -> DataFrame:
    """Run :func:`count_differences` on a result table and its valid recomputed rows, optionally within ``span``."""
    expected = recompute_results(spec, readings, tiebreak="avg_cpu", span=span).filter(
        spec.violation.isNull()
    )
    stored = stored if span is None else stored.filter(span.holds())
    return count_differences(stored, expected, spec.key, CPU_COLUMNS[spec.name])


def count_differences(
    stored: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Count the missing (expected only), extra (stored only), equal and differing rows per date.

    Rows are equal if all ``value_columns`` match within the tolerance. NaN matches only NaN, and null never matches.
    Keys are unique on each side, so the join has no hot key however many readings a VM or timestamp has.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*value_columns).alias(name))

    def column_matches(name: str) -> Column:
        stored_value = F.col("stored")[name]
        expected_value = F.col("expected")[name]
        return F.coalesce(
            (stored_value == expected_value)
            | (F.abs(stored_value - expected_value) <= tolerance),
            F.lit(False),
        )

    exists_in_both = F.isnotnull("stored") & F.isnotnull("expected")
    is_equal = reduce(operator.and_, map(column_matches, value_columns))
    return (
        pack_values(stored, "stored")
        .join(pack_values(expected, "expected"), list(keys), "full")
        .groupBy(utc_date("window_start").alias("window_date"))
        .agg(
            F.count_if(F.isnull("stored")).alias("missing_rows"),
            F.count_if(F.isnull("expected")).alias("extra_rows"),
            F.count_if(is_equal).alias("equal_rows"),
            F.count_if(exists_in_both & ~is_equal).alias("differing_rows"),
        )
    )
