from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadloom.operators import sampling, ticks
from loadloom.queries import sql_parts as sql
from loadloom.schemas import TRACE_READING_FIELDS
from loadloom.sources.dataset import Dataset
from tests.support import (
    T0_SECONDS,
    assert_same_rows,
    run_sql,
    create_trace_df,
    to_sorted_tuples,
)


def test_first_ticks_are_rebased_to_consecutive_seconds(spark):
    trace_df = create_trace_df(
        spark, [(time, "a", 1.0) for time in (900, 0, None, 300, 1200, 900)]
    )
    rebased_df = ticks.rebase_time(ticks.filter_first_ticks(trace_df, 3), T0_SECONDS)
    assert to_sorted_tuples(rebased_df, "trace_time", "event_time") == [
        (0, 0),
        (300, 1),
        (900, 2),
        (900, 2),
    ]


def test_samples_up_to_fifty_rows_from_each_tick(spark, dataset_dir):
    source_rows = (
        Dataset(spark, dataset_dir).trace.dropna(subset="trace_time").collect()
    )
    sampled_rows = sampling.sample_per_tick(Dataset(spark, dataset_dir).trace).collect()
    tick_sizes = Counter(row.trace_time for row in source_rows)
    expected = [
        (tick, i + 1, size)
        for tick, size in sorted(tick_sizes.items())
        for i in range(min(size, 50))
    ]
    assert (
        max(tick_sizes.values()) > 50
        and sorted(row[:3] for row in sampled_rows) == expected
    )

    def to_multiset(rows):
        return Counter(
            repr([row[name] for name in TRACE_READING_FIELDS]) for row in rows
        )

    assert to_multiset(sampled_rows) <= to_multiset(source_rows)


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, awkward_dir):
    trace_df = Dataset(spark, awkward_dir).trace
    sample = partial(sampling.sample_per_tick, size=5)
    sampled_df = sample(trace_df)
    assert_same_rows(
        sample(trace_df.repartition(7).sortWithinPartitions(F.desc("avg_cpu"))),
        sampled_df,
    )
    assert not sample(trace_df, seed=1).exceptAll(sampled_df).isEmpty()


def test_tick_sample_is_independent_of_other_ticks(spark):
    trace_df = spark.range(51_000).selectExpr(
        "bigint(id >= 1000) AS trace_time", "string(id) AS vm_id"
    )
    single_tick_sample_df, all_ticks_sample_df = (
        sampling.sample_per_tick(df)
        for df in (trace_df.filter("trace_time = 0"), trace_df)
    )
    assert_same_rows(
        all_ticks_sample_df.filter("trace_time = 0"), single_tick_sample_df
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    rows = [("copy", 1.0)] * 6 + [(f"single{i}", 1.0) for i in range(6)]
    tick_count = 3000
    trace_df = create_trace_df(
        spark, [(tick, *row) for tick in range(tick_count) for row in rows]
    )
    sampled_df = sampling.sample_per_tick(trace_df, 3)
    sampled_rows = sampled_df.select("trace_time", "vm_id").collect()
    for vm_id, count in Counter(
        row.vm_id for row in sampled_rows if row.vm_id != "copy"
    ).items():
        assert count / tick_count == pytest.approx(3 / 12, abs=0.03), vm_id
    copies_histogram = Counter(
        Counter(row.trace_time for row in sampled_rows if row.vm_id == "copy").values()
    )
    hypergeometric_pmf = {1: 90 / 220, 2: 90 / 220, 3: 20 / 220}
    observed_pmf = {
        copies: count / tick_count for copies, count in copies_histogram.items()
    }
    assert observed_pmf == pytest.approx(hypergeometric_pmf, abs=0.03)


def test_cohort_readings_preserve_duplicates(spark):
    trace_df = create_trace_df(
        spark, [(tick, vm_id, 1.0) for tick in (0, 300) for vm_id in "abcabc"]
    )
    cohort_rows = to_sorted_tuples(
        sampling.get_cohort_readings(trace_df, size=1), "trace_time", "vm_id"
    )
    assert [tick for tick, _ in cohort_rows] == [0, 0, 300, 300] and len(
        {vm_id for _, vm_id in cohort_rows}
    ) == 1
