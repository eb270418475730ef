"""A small test dataset of mostly edge cases. All of it is synthetic, including the corrupted text."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadloom.schemas import MEASURE_FIELDS, build_schema
from loadloom.sources.dataset import TABLES
from tests.support import NAN, T0_SECONDS, timestamp_at

# Ids that differ only in case or whitespace, sort differently in UTF-8 and UTF-16, or test the length limit.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "a ",
    "A",
    "ab",
    "a x b",
    "b",
    "éＡ",
    "é🖥",
    "🖥1",
    "🖥2",
    "🗄1",
    "🖥" * 255,
    "a" * 256,
]
EDGE_CASE_CPUS = [
    None,
    NAN,
    -1.0,
    0.0,
    0.0,
    20.0,
    40.0,
    79.9999,
    80.0,
    80.0,
    95.5,
    100.0,
    100.5,
]
YEAR_2001_OFFSET = 978_307_200 - T0_SECONDS

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"null",
    b"agent restarted",
    b"\x1f\x8b\xff",
    b'{"vm_id": "a\xff", "event_time": 1741564801}',
    b'{"vm_id": "a", "event_time": 1741564801',
    b'{"vm_id": "a", "event_time": 1741564801} and more',
    b'{"vm_id": "a"}{"vm_id": "b"}',
    b"{'vm_id': 'a'}",
    b'[{"vm_id": "a", "event_time": 1741564801}]',
    b'{"VM_ID": "a", "event_time": 1741564801}',
    b'{"agent": {"vm_id": "a"}, "event_time": 1741564801}',
    b' \n{"avg_cpu": 3, "event_time": 1741564801, "vm_id": 7}\t',
    b'{"vm_id": true, "event_time": "1741564801", "avg_cpu": 1}',
    b'{"vm_id": "a", "event_time": 1741564801.5, "avg_cpu": 1}',
    b'{"vm_id": "a", "event_time": 1741564801000, "avg_cpu": 1}',
    b'{"vm_id": "a", "event_time": 99999999999999999999999, "avg_cpu": 1}',
    b'{"vm_id": "a", "event_time": -1, "avg_cpu": 1}',
    b'{"vm_id": "a", "event_time": 0, "avg_cpu": 1}',
    b'{"vm_id": "NaN", "event_time": 1741564801, "min_cpu": "NaN", "max_cpu": "2.5", "avg_cpu": NaN}',
    b'{"vm_id": "a\\n\\"\\u00e9", "event_time": 1741564801, "min_cpu": [1], "max_cpu": "Infinity", "avg_cpu": 1e1}',
]

EDGE_CASE_LINES = [
    "",
    " \t",
    "300,a,1",
    "300,a,1,2,",
    "300,a,1,2, ",
    "300,a,1,2,3,,more",
    '300,"a",1,2,3',
    '300,"a,b",1,2,3',
    "300,,1,2,3",
    "  -300 ,a , +1.,.2 ,3e+1 \t\r",
    "300;a;1;2;3",
    "300.0,a,1,2,3",
    "99999999999999999999,a,1,2,3",
    "300,a,1d,2,3",
    "300,a,1,,3",
    "300,a,1,2,NaN",
    "300,a,1,2,3%",
    "timestamp,vm_id,min_cpu,max_cpu,avg_cpu",
]


def build() -> dict[str, list[tuple]]:
    rng = random.Random(7)

    def random_cpu():
        return (
            rng.choice(EDGE_CASE_CPUS)
            if rng.random() < 0.6
            else round(rng.uniform(0, 100), 4)
        )

    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    def random_seconds():
        burst_start = rng.choice([YEAR_2001_OFFSET, -3700, -1300, -640, -40, 560, 1100])
        return burst_start + rng.randrange(0, 90, rng.choice([1, 10]))

    readings = []
    for index in range(900):
        seconds = random_seconds()
        # Use few distinct arrival times, so that the id has to break ties.
        arrival_seconds = max(seconds, -3700) // 40 * 40 + rng.choice(
            [0, 0, 0, 40, 2000]
        )
        event_time = timestamp_at(seconds + rng.choice([0, 0, 0, 0.25]))
        reading_id = index * rng.choice([-1, 1]) * 10**15
        event_key = maybe_null(event_time), maybe_null(rng.choice(EDGE_CASE_IDS))
        readings.append(
            (
                reading_id,
                *event_key,
                random_cpu(),
                random_cpu(),
                random_cpu(),
                timestamp_at(arrival_seconds),
            )
        )
    readings += [
        (index, timestamp_at(5), "ab", 1.0, 1.0, 1.0, timestamp_at(5))
        for index in range(1, 60)
    ]
    readings += [
        (
            100 + n,
            timestamp_at(seconds),
            "null",
            None,
            None,
            None,
            timestamp_at(seconds),
        )
        for n, seconds in enumerate([0, 300, 601])
    ]

    events = [
        {
            "event_time": T0_SECONDS + random_seconds(),
            "vm_id": rng.choice(EDGE_CASE_IDS),
            **{name: random_cpu() for name in MEASURE_FIELDS},
        }
        for _ in range(500)
    ]
    payloads = [
        json.dumps(event).encode() for event in events + events[:60]
    ] + EDGE_CASE_PAYLOADS
    next_offset = {0: -70, 1: 2**40, 2: 0}
    messages = []
    for payload in payloads:
        partition = rng.choice([0, 0, 0, 1, 2])
        next_offset[partition] += (
            1
            if rng.random() < 0.99 - partition / 10
            else rng.choice([2, 64, 65, 5_000_000])
        )
        messages.append(
            (
                partition,
                next_offset[partition],
                timestamp_at(rng.uniform(-3700, 1300)),
                payload,
            )
        )

    trace_times = [
        -86_700,
        -300,
        0,
        300,
        3600,
        3900,
        86_400,
        86_700,
        *range(428_100, 436_000, 300),
    ]
    trace = [
        (
            maybe_null(rng.choice(trace_times)),
            maybe_null(rng.choice(EDGE_CASE_IDS)),
            random_cpu(),
            random_cpu(),
            random_cpu(),
        )
        for _ in range(900)
    ]
    trace += [(0, "a", 1.0, 2.0, 1.5)] * 200 + [(None, None, None, None, None)] * 2
    trace += [(300, f"crowd{index}", 1.0, 2.0, random_cpu()) for index in range(80)]
    for vm_index in range(9):
        hourly_load = [
            90.0 if hour % 24 == vm_index % 2 else float(vm_index // 3)
            for hour in range(-24, 24)
        ]
        trace += [
            (hour * 3600, f"daily{vm_index}", 0.0, 0.0, value)
            for hour, value in enumerate(hourly_load, start=-24)
        ]

    lines = []
    first_lines = {
        "1.csv.gz": "timestamp,vm_id",
        "10.csv.gz": "",
        "2.csv.gz": "0,a,1,2,3",
        "2.csv.gz.tmp": "0,a,1,2,3",
    }
    for suffix, first_line in first_lines.items():
        well_formed_lines = [
            f"{rng.randrange(200) * 300},{rng.choice(EDGE_CASE_IDS)},1,99,{rng.uniform(0, 100):.3f}"
            for _ in range(150)
        ]
        lines += [
            (f"vm_cpu_readings-file-{suffix}", *line)
            for line in enumerate(
                [first_line, *well_formed_lines, *EDGE_CASE_LINES], start=1
            )
        ]
    lines.append(("vm_cpu_readings-file-.csv.gz", 1, "0,only,1,2,3"))

    def random_keys(step, count, *id_pools):
        starts = [
            base + step * index
            for base in (-327_700 - T0_SECONDS % 327_680, -1240, 560)
            for index in range(8)
        ]
        return sorted(
            {
                (rng.choice([*starts, 3, 7.5]), *map(rng.choice, id_pools))
                for _ in range(count)
            }
        )

    def random_stored_cpu():
        return (
            rng.choice([0.0, 50.0, 80.0, 90.0, 99.0, 99.0, 101.0])
            if rng.random() < 0.98
            else NAN
        )

    return {
        "vm_readings": readings,
        "topic_messages": messages,
        "trace_lines": lines,
        "trace_readings": trace,
        "past_aggregates": [
            (
                timestamp_at(start),
                timestamp_at(start + 60),
                vm_id,
                random_stored_cpu(),
                random_cpu(),
                random_cpu(),
                rng.randrange(3),
            )
            for start, vm_id in random_keys(20, 700, EDGE_CASE_IDS)
        ],
        "past_pairs": [
            (
                timestamp_at(start),
                vm_a,
                vm_b,
                maybe_null(random_stored_cpu()),
                85.0 if vm_a == "a" else random_cpu(),
            )
            for start, vm_a, vm_b in random_keys(10, 1500, EDGE_CASE_IDS, EDGE_CASE_IDS)
        ],
        "past_held": [
            (
                timestamp_at(start),
                timestamp_at(start + 300),
                vm_id,
                random_stored_cpu(),
                timestamp_at(random_seconds()),
            )
            for start, vm_id in random_keys(10, 300, EDGE_CASE_IDS)
        ],
    }


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables to a dataset folder as Parquet. Omitted tables are written empty."""
    for name, columns in TABLES.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(build_schema(columns))),
            folder / f"{name}.parquet",
        )
    return str(folder)
