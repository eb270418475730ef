import pytest

from loadloom.operators import holds, panels, windows
from tests.support import T0_SECONDS, create_readings_df, to_sorted_tuples


def test_moving_average_assigns_each_reading_to_three_end_exclusive_windows(spark):
    averages = windows.moving_average(
        create_readings_df(spark, [(0, "a", 10.0), (59, "a", 20.0), (60, "a", None)])
    )
    assert to_sorted_tuples(averages, "window_start", "avg_cpu", "record_count") == [
        (-40, 10.0, 1),
        (-20, 10.0, 1),
        (0, 15.0, 2),
        (20, 20.0, 2),
        (40, 20.0, 2),
        (60, None, 1),
    ]


def test_ranking_uses_mean_of_window_means(spark):
    readings = create_readings_df(
        spark, [(0, "a", 10.0), (1, "a", 10.0), (20, "a", 40.0)]
    )
    assert to_sorted_tuples(panels.get_top_vms_from_readings(readings)) == [
        ("a", 22.5, 9)
    ]


def test_ranking_breaks_ties_at_six_decimals_by_lowest_vm_id(spark):
    readings = create_readings_df(
        spark, [(0, "b", 50.0000001), (0, "a", 50.0), (0, "c", 50.00001)]
    )
    assert [
        row.vm_id for row in panels.get_top_vms_from_readings(readings, k=2).collect()
    ] == ["c", "a"]


def test_sample_hold_emits_thirty_windows_for_single_reading(spark):
    held_df = holds.sample_hold(create_readings_df(spark, [(5, "a", 7.0)]))
    assert to_sorted_tuples(held_df) == [
        (start, start + 300, "a", 7.0, 5) for start in range(-290, 1, 10)
    ]


def test_sample_hold_orders_by_event_time_and_ignores_nulls(spark):
    readings = create_readings_df(
        spark,
        [
            (20, "a", 9.0),
            (20, "a", 2.0),
            (10, "a", 1.0),
            (25, "a", None),
            (5, "b", None),
        ],
    )
    assert to_sorted_tuples(holds.sample_hold(readings, 30, 30, fill=-1.0)) == [
        (0, 30, "a", 2.0, 25),
        (0, 30, "b", -1.0, 5),
    ]


def test_sample_hold_spans_chunk_boundaries(spark):
    boundary = -T0_SECONDS % (holds.PANES_PER_CHUNK * 10)
    readings = create_readings_df(
        spark, [(boundary - 15, "a", 7.0), (boundary + 5, "a", None)]
    )
    held_rows = to_sorted_tuples(
        holds.sample_hold(readings, 30, 10),
        "window_start",
        "cpu_held",
        "last_event_time",
    )
    assert [
        (start - boundary, cpu, last_event_time - boundary)
        for start, cpu, last_event_time in held_rows
    ] == [
        (-40, 7.0, -15),
        (-30, 7.0, -15),
        (-20, 7.0, 5),
        (-10, 0.0, 5),
        (0, 0.0, 5),
    ]


def test_forward_fill_has_no_lookahead_and_expires_at_max_age(spark):
    filled_df = holds.forward_fill(
        create_readings_df(spark, [(5, "a", 1.0), (20, "a", 2.0), (35, "a", None)]),
        max_age=30,
    )
    assert to_sorted_tuples(filled_df, "grid_time", "cpu_held") == [
        (10, 1.0),
        (20, 2.0),
        (30, 2.0),
        (40, 2.0),
    ]


def test_forward_fill_handles_pre_epoch_timestamps(spark):
    filled_df = holds.forward_fill(
        create_readings_df(spark, [(-T0_SECONDS - 15.5, "a", 1.0)]), max_age=30
    )
    assert [
        grid_time + T0_SECONDS
        for (grid_time,) in to_sorted_tuples(filled_df, "grid_time")
    ] == [-10, 0, 10]


def test_time_weighted_cpu_splits_intervals_at_hour_boundary(spark):
    weighted_df = holds.time_weighted_cpu(
        create_readings_df(spark, [(-100, "a", 90.0), (100, "a", 10.0)])
    )
    assert to_sorted_tuples(weighted_df) == [
        (-3600, "a", 100, 100, 90.0),
        (0, "a", 400, 100, 30.0),
    ]


def test_sample_hold_requires_size_to_be_multiple_of_slide(spark):
    with pytest.raises(ValueError):
        holds.sample_hold(create_readings_df(spark, []), size=25, slide=10)
