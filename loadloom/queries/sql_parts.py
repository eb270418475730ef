"""DuckDB SQL fragments shared across queries. ``t`` is a timestamp in epoch microseconds."""


def floor_sql(expr: str, step: int) -> str:
    """Build SQL that rounds an integer expression down to a multiple of ``step``."""
    return f"({expr} - ({expr} % {step} + {step}) % {step})"


def sliding_windows_sql(readings: str, size: int, slide: int) -> str:
    """Build SQL that expands each reading to one row per window containing it, with start ``w`` and end ``e``."""
    return f"""(
        SELECT r.*, {floor_sql("t", slide * 1_000_000)} - i * {slide * 1_000_000} AS w, w + {size * 1_000_000} AS e
        FROM {readings} r, range({size // slide}) steps(i))"""


def closed_windows_sql(readings: str, size: int, slide: int) -> str:
    """Filter :func:`sliding_windows_sql` to windows that end at least 30 seconds before the latest event time."""
    return f"(FROM {sliding_windows_sql(readings, size, slide)} WHERE e <= (SELECT max(t) FROM {readings}) - 30000000)"


def window_statistics_sql(windowed_readings: str) -> str:
    """Build SQL that aggregates CPU statistics per window and VM."""
    return f"""(
        SELECT make_timestamp(w) AS window_start, make_timestamp(e) AS window_end, vm_id,
               avg(avg_cpu) AS avg_cpu, max(max_cpu) AS max_cpu, min(min_cpu) AS min_cpu, count(*) AS record_count
        FROM {windowed_readings} GROUP BY w, e, vm_id)"""


def held_values_sql(windowed_readings: str, tiebreak: str) -> str:
    """Build SQL that selects the latest non-null CPU value per window and VM, defaulting to 0."""
    return f"""(
        SELECT make_timestamp(w) AS window_start, make_timestamp(e) AS window_end, vm_id,
               coalesce(last(avg_cpu ORDER BY t, {tiebreak}) FILTER (avg_cpu IS NOT NULL), 0) AS cpu_held,
               make_timestamp(max(t)) AS last_event_time
        FROM {windowed_readings} GROUP BY w, e, vm_id)"""


def self_join_sql(
    buckets: str,
    condition: str = "a.vm_id < b.vm_id AND left(a.vm_id, 1) = left(b.vm_id, 1)",
) -> str:
    """Build SQL that self-joins rows on their time bucket and ``condition``."""
    return f"""(
        SELECT make_timestamp(a.w) AS window_start, a.vm_id AS vm_id_a, b.vm_id AS vm_id_b,
               coalesce(a.avg_cpu, 0) AS cpu_a, coalesce(b.avg_cpu, 0) AS cpu_b
        FROM {buckets} a JOIN {buckets} b ON a.w = b.w AND {condition})"""


def vm_pairs_sql(buckets: str) -> str:
    """Build SQL that returns one row per time bucket and VM pair, with each VM's mean CPU."""
    return self_join_sql(
        f"(SELECT w, vm_id, avg(coalesce(avg_cpu, 0)) AS avg_cpu FROM {buckets} GROUP BY w, vm_id)"
    )


def ranking(aggregates: str) -> str:
    """Build SQL that selects the top 10 VMs by mean CPU from a table of moving averages."""
    return f"""(
        SELECT vm_id, avg(a.avg_cpu) AS avg_cpu, sum(record_count)::BIGINT AS total_records
        FROM {aggregates} a GROUP BY vm_id ORDER BY round(avg(a.avg_cpu), 6) DESC, vm_id LIMIT 10)"""


def _utc_columns_sql(*timestamp_cols: str) -> str:
    return (
        "* REPLACE ("
        + ", ".join(
            f"make_timestamp(epoch_us({col})) AS {col}" for col in timestamp_cols
        )
        + ")"
    )


CPU_IN_RANGE = "avg_cpu BETWEEN 0 AND 100 AND NOT isnan(avg_cpu)"

READINGS = """(
    SELECT *, epoch_us(event_time) AS t FROM vm_readings WHERE event_time IS NOT NULL AND vm_id IS NOT NULL)"""
NON_NULL_CPU_READINGS = f"(FROM {READINGS} WHERE avg_cpu IS NOT NULL)"
VALID_READINGS = f"(FROM {READINGS} WHERE {CPU_IN_RANGE})"

VALID_TRACE = f"(FROM trace_readings WHERE trace_time IS NOT NULL AND vm_id IS NOT NULL AND {CPU_IN_RANGE})"
POINTS = (
    f"(SELECT vm_id, trace_time, avg(avg_cpu) AS cpu FROM {VALID_TRACE} GROUP BY ALL)"
)

STORED_AGGREGATES = (
    f"(SELECT {_utc_columns_sql('window_start', 'window_end')} FROM past_aggregates)"
)
STORED_PAIRS = f"(SELECT {_utc_columns_sql('window_start')} FROM past_pairs)"
STORED_HELD = f"(SELECT {_utc_columns_sql('window_start', 'window_end', 'last_event_time')} FROM past_held)"


def _json_measure_sql(name: str) -> str:
    value = f"try_cast(doc ->> '$.{name}' AS DOUBLE)"
    is_number = f"json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} AND NOT isinf({value}) THEN {value} END AS {name}"


PARSED_MESSAGES = f"""(
    SELECT partition_id, msg_offset, arrived_at,
           CASE WHEN json_type(doc, '$.event_time') IN ('BIGINT', 'UBIGINT')
                 AND try_cast(doc ->> '$.event_time' AS BIGINT) BETWEEN 0 AND 253402300799
                THEN try_cast(doc ->> '$.event_time' AS BIGINT) * 1000000 END AS t,
           make_timestamp(t) AS event_time, doc ->> '$.vm_id' AS vm_id,
           {", ".join(map(_json_measure_sql, ("min_cpu", "max_cpu", "avg_cpu")))}
    FROM (SELECT *, try(decode(payload)) AS text, CASE WHEN json_valid(text) THEN text END AS doc
          FROM topic_messages))"""
EVENTS = f"(FROM {PARSED_MESSAGES} WHERE t IS NOT NULL AND vm_id IS NOT NULL)"


def _decimal_field_sql(position: int, name: str) -> str:
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"CASE WHEN regexp_full_match(f[{position}], '{pattern}') THEN try_cast(f[{position}] AS DOUBLE) END AS {name}"


PARSED_LINES = rf"""(
    SELECT file_name, line_no, len(f) AS field_count,
           CASE WHEN regexp_full_match(f[1], '\s*[+-]?\d+\s*') THEN try_cast(f[1] AS BIGINT) END AS trace_time,
           f[2] AS vm_id,
           {_decimal_field_sql(3, "min_cpu")}, {_decimal_field_sql(4, "max_cpu")}, {_decimal_field_sql(5, "avg_cpu")},
           CASE WHEN len(f) < 5 OR f[5] = '' THEN 'short'
                WHEN trace_time + min_cpu + max_cpu + avg_cpu IS NULL THEN 'bad' ELSE 'good' END AS verdict
    FROM (SELECT *, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS f
          FROM trace_lines WHERE file_name GLOB 'vm_cpu_readings-file-*.csv.gz'))"""
LOADED_LINES = f"(FROM {PARSED_LINES} WHERE line_no > 1 AND verdict = 'good')"
