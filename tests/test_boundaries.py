"""Boundary tests for the built-in queries, using small inputs and hand-calculated expected values."""

import math

import pytest

from loadloom.functions.clock import DAY, HOUR
from loadloom.queries.catalogue import QUERIES
from tests import awkward_data
from tests.support import NAN, timestamp_at, data_dir, run_sql, to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, rounding doubles and converting NaN to a string."""

    def normalise_value(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else round(value, 9)
        return value

    def run_query(name, tables):
        return [
            tuple(map(normalise_value, row))
            for row in to_sorted_tuples(
                QUERIES[name](spark, awkward_data.write(tmp_path, tables))
            )
        ]

    return run_query


def readings(*rows):
    """Build ``vm_readings`` from ``(second, vm_id, cpu)`` plus an optional arrival second. IDs start at 0."""
    padded_rows = enumerate((*row, 0)[:4] for row in rows)
    return {
        "vm_readings": [
            (
                reading_id,
                timestamp_at(event_time),
                vm_id,
                cpu,
                cpu,
                cpu,
                timestamp_at(arrival_time),
            )
            for reading_id, (event_time, vm_id, cpu, arrival_time) in padded_rows
        ]
    }


def trace(*rows):
    return {
        "trace_readings": [(time, vm_id, cpu, cpu, cpu) for time, vm_id, cpu in rows]
    }


def aggregates(*rows):
    """Build ``past_aggregates`` from ``(start, vm_id, cpu)`` plus optional max CPU, min CPU and record count."""
    padded_rows = ((*row, None, None, 1)[:6] for row in rows)
    return {
        "past_aggregates": [
            (timestamp_at(start), timestamp_at(start + 60), *rest)
            for start, *rest in padded_rows
        ]
    }


def pairs(*rows):
    return {"past_pairs": [(timestamp_at(start), *rest) for start, *rest in rows]}


def test_clock_skew_detection(run):
    rows = [
        (0, "exact", 1.0, 0),
        (1, "ahead", 1.0, 0),
        (0, "slow link", 1.0, 30),
        (0, "behind", None, 31),
    ]
    rows += [
        (0, "delayed", 1.0, 0),
        (-DAY, "delayed", 1.0, 0),
        (0, "reset", 1.0, 2),
        (-DAY, "reset", 1.0, 1),
    ]
    assert run("wrong_clocks", readings(*rows, (None, "untimed", 1.0))) == [
        ("ahead", 1, 1, 1, 0, "ahead"),
        ("behind", 1, -31, -31, 0, "behind"),
        ("reset", 2, -2, -DAY - 1, 1, "fell_back"),
    ]


def test_clock_skew_detection_reports_every_vm_reset_to_2001(spark):
    folder = data_dir("sf0.1")
    reset_vms = run_sql(
        "SELECT vm_id FROM vm_readings WHERE year(event_time) = 2001 AND vm_id IS NOT NULL",
        folder,
    )
    reported_vms = (
        QUERIES["wrong_clocks"](spark, folder).filter("stale_readings > 0").toArrow()
    )
    assert set(reported_vms["vm_id"]) == set(reset_vms["vm_id"]) != set()


def test_late_reading_audit(run):
    event_times = [0, 100, 70, 69, 59, 39, 19.5]
    assert run(
        "late_reading_audit",
        readings((500, None, 1.0), *((time, "a", None) for time in event_times)),
    ) == [
        (4, "a", 69, 100, 31, 0),
        (5, "a", 59, 100, 41, 1),
        (6, "a", 39, 100, 61, 2),
        (7, "a", 19.5, 100, 80, 3),
    ]


def test_lateness_limit_evaluation(run):
    event_times = [HOUR, HOUR, HOUR - 1, HOUR - 30, HOUR - 31, 0, -1, HOUR + 1]
    stats_by_limit = {
        limit: stats
        for limit, *stats in run(
            "lateness_budget", readings(*((time, "a", 1.0) for time in event_times))
        )
    }
    assert (stats_by_limit[0], stats_by_limit[30], stats_by_limit[HOUR]) == (
        [5, 8, 0.625],
        [3, 8, 0.375],
        [1, 8, 0.125],
    )


def test_topic_health(run):
    # Synthetic malformed payloads.
    valid_payload = b'{"vm_id": "", "event_time": 0, "avg_cpu": NaN}'
    missing_id_payloads = [
        None,
        b'{"vm_id": null}',
        valid_payload + b',"x":1',
        b'1,"event":' + valid_payload,
        b'{"vm_id":"b"},"complete":true} junk',
    ]
    invalid_time_payloads = [
        b'{"vm_id": 1, "event_time": "5"}',
        b'{"vm_id": "a", "event_time": -1, "avg_cpu": 1}',
    ]
    payloads = [
        *missing_id_payloads,
        *invalid_time_payloads,
        b'{"vm_id": "a", "event_time": 5, "avg_cpu": "1"}',
        valid_payload,
        valid_payload,
        valid_payload,
    ]
    messages = [
        (0, offset, timestamp_at(59.999), payload)
        for offset, payload in enumerate(payloads)
    ] + [(1, 0, timestamp_at(60), valid_payload)]
    assert run("topic_health", {"topic_messages": messages}) == [
        (0, 11, 5, 2, 1, 3),
        (60, 1, 0, 0, 0, 1),
    ]


def test_cpu_trend(run):
    rows = [
        (0, "rising", 30.0),
        (0, "rising", 50.0),
        (DAY, "rising", 100.0),
        (2 * DAY, "rising", 100.0),
    ]
    rows += [
        (0, "flat", 5.0),
        (DAY, "flat", 5.0000005),
        (0, "one tick", 1.0),
        (0, "one tick", 2.0),
    ]
    assert run("cpu_trend", trace(*rows)) == [
        ("flat", 2, 0, DAY, 5.0000005),
        ("rising", 3, 30, 2 * DAY, 110),
    ]


def test_pair_correlation(run):
    cpus_by_vm = {
        "half": (1.0, 3.0, 2.0),
        "opposite": (100.0, 50.0, 0.0),
        "steady": (0.1,) * 3,
        "two": (1.0, 2.0, NAN),
    }
    rows = [
        (10 * i, "a", vm_id, i + 1.0, cpu)
        for vm_id, cpus in cpus_by_vm.items()
        for i, cpu in enumerate(cpus)
    ]
    assert run("pair_correlation", pairs(*rows)) == [
        ("a", "half", 3, 2, 2, 0.5),
        ("a", "opposite", 3, 2, 50, -1),
        ("a", "steady", 3, 2, 0.1, None),
    ]


def test_noisy_neighbour_pairs(run):
    neighbour_cpus = [79.9, 80.0, 90.0, NAN, 90.0, None]
    rows = [(10 * i, "a", "b", 80.0, cpu) for i, cpu in enumerate(neighbour_cpus)] + [
        (60, "a", "b", 150.0, 80.0)
    ]
    rows += [(start, "a", "only twice", 90.0, 90.0) for start in (0, 10)]
    assert run("noisy_neighbour_pairs", pairs(*rows)) == [("a", "b", 7, 4, 10, 60, 2)]


def test_hourly_rollup(run):
    rows = [
        (0, "a", 10.0, 30.0, None, 3),
        (20, "a", 99.0, 99.0, 0.0, 9),
        (HOUR - 60, "a", 50.0, 60.0, 5.0, 1),
    ]
    rows += [(HOUR, "a", 7.0, NAN, 1.0, 0), (40, "off the minute", 1.0)]
    assert run("hourly_rollup", aggregates(*rows)) == [
        (0, "a", 20, 60, 5, 4),
        (HOUR, "a", None, "NaN", 1, 0),
    ]


def test_high_cpu_episodes(run):
    cpu_by_window_start = {
        0: 80.0,
        20: 100.0,
        40: 79.9,
        60: 85.0,
        100: 90.0,
        120: NAN,
        140: 95.0,
    }
    assert run(
        "high_cpu_episodes",
        aggregates(*((start, "a", cpu) for start, cpu in cpu_by_window_start.items())),
    ) == [
        ("a", 0, 80, 2, 90, 100),
        ("a", 60, 120, 1, 85, 85),
        ("a", 100, 160, 1, 90, 90),
        ("a", 140, 200, 1, 95, 95),
    ]


def test_spikes_over_moving_average(run):
    rows = [
        (-1, "a", 100.0),
        (0, "a", 10.0),
        (59, "a", 20.0),
        (60, "a", 35.0),
        (79, "a", 34.9),
        (61, "a", 101.0),
    ]
    assert run("spikes_over_moving_average", readings(*rows, (60, "b", 90.0))) == [
        (3, "a", 60, 35, 15)
    ]


def test_forward_filled_fleet_load(run):
    fleet_load = run(
        "held_fleet_load",
        readings((0, "a", 99.0), (0, "a", 80.0), (1, "b", 20.0), (5, "b", -1.0)),
    )
    both_stale_rows = [(time, 2, 2, 1, 50) for time in range(20, 300, 10)]
    assert fleet_load == [
        (0, 1, 0, 1, 80),
        (10, 2, 1, 1, 50),
        *both_stale_rows,
        (300, 1, 1, 0, 20),
    ]


def test_series_stats(run):
    rows = [
        (-1220, "a", 99.0),
        (-1200, "a", 60.0),
        (0, "a", 10.0),
        (5, "a", 30.0),
        (600, "a", 10.0),
        (620, "a", 99.0),
    ]
    assert run("series_stats", aggregates(*rows, (0, "b", NAN), (20, "b", 1.0))) == [
        ("a", 30, 60, 10),
        ("b", "NaN", "NaN", 1),
    ]


def test_flag_threshold(run):
    rows = [(0, "a", 70.0), (9, "a", 90.0), (10, "a", 79.9999), (-DAY, "b", NAN)]
    assert run("flag_threshold", aggregates(*rows)) == [
        (-DAY, "b", "NaN", True),
        (0, "a", 80, True),
        (10, "a", 79.9999, False),
    ]
