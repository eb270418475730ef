import json
import math

import pytest
from pyspark.sql import functions as F

from loadloom.functions.clock import floor_div
from loadloom.functions.cpu import round_half_up
from loadloom.operators.codec import decode_events, encode_events, parse_trace_lines
from loadloom.schemas import INTEGER, MESSAGE_FIELDS, READING_FIELDS, REAL, TEXT
from loadloom.sources.dataset import Dataset
from tests.support import (
    NAN,
    assert_same_rows,
    create_df,
    get_physical_plan,
    create_readings_df,
    run_sql,
    to_sorted_tuples,
)


def decode_payloads(spark, *payloads):
    messages_df = create_df(
        spark,
        {"payload": MESSAGE_FIELDS["payload"]},
        [(payload,) for payload in payloads],
    )
    return (
        decode_events(messages_df)
        .withColumn("event_time", F.unix_seconds("event_time"))
        .collect()
    )


def test_decode_drops_payloads_that_are_malformed_or_missing_vm_id(spark):
    # Synthetic malformed payloads.
    malformed_payloads = [
        None,
        b"",
        b"text",
        b"\xff",
        b'{"vm_id": "a"',
        b'{"vm_id": "a"} x',
    ]
    malformed_payloads += [b'[{"vm_id": "a"}]', b'{"VM_ID": "a"}']
    assert (
        decode_payloads(
            spark, *malformed_payloads, b'{"vm_id": null}', b'{"x": {"vm_id": "a"}}'
        )
        == []
    )


def test_decode_rejects_json_injection_into_envelope(spark):
    # Synthetic payloads that try to extend or close the JSON envelope.
    event = b'{"vm_id":"a","event_time":5,"avg_cpu":1}'
    injection_payloads = [
        event + b',"x":1',
        b'1,"event":' + event,
        b'{"vm_id":"b"},"complete":true} junk',
    ]
    injection_payloads += [
        event + b"," + event,
        event + b',{"seal":0}] junk',
        event + b"]",
        event + b",",
        b"null," + event,
    ]
    assert decode_payloads(spark, *injection_payloads) == []
    assert [
        row.vm_id for row in decode_payloads(spark, b' {"seal": "own", "vm_id": "a"}\n')
    ] == ["a"]


def test_invalid_field_does_not_affect_other_fields(spark):
    (row,) = decode_payloads(
        spark,
        b'{"event_time": "x", "vm_id": 7, "min_cpu": "2.5", "max_cpu": 3, "avg_cpu": NaN, "y": 1}',
    )
    assert row[:4] == (None, "7", None, 3.0) and math.isnan(row.avg_cpu)


def test_nan_is_parsed_only_when_unquoted(spark):
    (row,) = decode_payloads(
        spark,
        b'{"vm_id": "NaN", "min_cpu": "NaN", "max_cpu": Infinity, "avg_cpu": NaN}',
    )
    assert row[1:4] == ("NaN", None, None) and math.isnan(row.avg_cpu)


def test_out_of_range_or_fractional_event_times_are_null(spark):
    event_times = [0, 253402300799, 253402300800, -1, 1.5, 10**30]
    rows = decode_payloads(
        spark,
        *(
            json.dumps({"vm_id": "", "event_time": time}).encode()
            for time in event_times
        )
    )
    assert [row.event_time for row in rows] == [0, 253402300799, None, None, None, None]


def test_encode_decode_round_trip(spark):
    readings_df = create_readings_df(
        spark,
        [(0, 'q"\\\n é🖥', 1.25), (1, "", None), (None, "a ", NAN), (2, "b", 0.0001)],
    )
    assert_same_rows(
        decode_events(encode_events(readings_df).select("payload")),
        readings_df.select(*READING_FIELDS),
    )


def test_trace_line_classification(spark):
    lines_by_status = {
        "good": ["0,c,1,2,3", "0,c,1,2,3,9", " 0 ,, 1e1,.5,2. \t"],
        "short": ["", "0,b,1", "0,e,1,2,", "0;a;1;2;3"],
        "bad": [
            "0,d,x,2,3",
            "0.0,d,1,2,3",
            "0,d,1,,3",
            "0,d,1,2,NaN",
            "0,d,1f,2,3",
            "0,d,0x1p3,2,3",
        ],
    }
    lines_df = create_df(
        spark,
        {"line": TEXT},
        [(line,) for lines in lines_by_status.values() for line in lines],
    )
    expected = sorted(
        (line, status) for status, lines in lines_by_status.items() for line in lines
    )
    assert to_sorted_tuples(parse_trace_lines(lines_df), "line", "verdict") == expected


def test_filter_does_not_duplicate_parsing_in_plan(spark, awkward_dir):
    valid_df = parse_trace_lines(Dataset(spark, awkward_dir).trace_lines).filter(
        "verdict = 'good'"
    )
    assert get_physical_plan(valid_df).count("split(") == 1


def test_floor_div_is_exact_at_int64_limits(spark):
    numbers = [-(2**63), -301, -300, -1, 0, 299, 2**53 + 1, 2**63 - 1]
    quotients_df = create_df(spark, {"n": INTEGER}, zip(numbers)).select(
        floor_div(F.col("n"), 300)
    )
    assert [row[0] for row in quotients_df.collect()] == [
        number // 300 for number in numbers
    ]


def test_round_half_up_preserves_special_values(spark):
    values = [1.23456, -1.23454, 1e300, float("inf"), NAN]
    *results, null_result = (
        create_df(spark, {"x": REAL}, zip([*values, None]))
        .select(round_half_up(F.col("x"), 4))
        .collect()
    )
    assert [row[0] for row in results] == pytest.approx(
        [1.2346, -1.2345, *values[2:]], nan_ok=True, rel=1e-15
    )
    assert null_result[0] is None
