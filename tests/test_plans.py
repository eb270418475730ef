"""Tests for the physical plan properties that determine how queries scale to a large fleet."""

import re

import pytest

from loadloom.queries import health, pairs, readings
from loadloom.queries.catalogue import QUERIES
from loadloom.runtime import overridden
from tests.support import get_physical_plan


def count_plan_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["cpu_series", "pair_series", "held_series", "throughput_series", "top_vms"]
)
def test_panel_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(window_start", plan)
    assert not re.search("ReadSchema: .*(window_end|max_cpu|cpu_b)", plan)


@pytest.mark.parametrize(
    "name, shuffles",
    [("decode_events", 0), ("moving_average", 1), ("sample_hold", 2)],
)
def test_core_operators_avoid_unnecessary_shuffles(spark, awkward_dir, name, shuffles):
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "1k"}
    with overridden(spark, small_split_conf):
        assert (
            count_plan_operators(
                "Exchange", get_physical_plan(QUERIES[name](spark, awkward_dir))
            )
            == shuffles
        )


def test_single_split_text_is_parsed_at_default_parallelism(spark, awkward_dir):
    assert (
        health.decode_events(spark, awkward_dir).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_sample_hold_explodes_overlapping_windows_after_last_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(readings.sample_hold(spark, awkward_dir))
    assert count_plan_operators("Expand", plan) == 0 and plan.index(
        "Generate"
    ) < plan.index("Exchange")


@pytest.mark.parametrize("name", ["top_vms_per_window"])
def test_partial_group_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(QUERIES[name](spark, awkward_dir)),
    )
