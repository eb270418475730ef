"""Data quality and completeness checks for trace files, the topic and the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators import audits, codec
from loadloom.queries import sql_parts as sql
from loadloom.schemas import TableSpec
from loadloom.sources.dataset import PAST_RESULTS, Dataset
from loadloom.sources.trace_files import is_trace_file

_STEPS = {
    name: audits.WINDOW_STEP_BY_TABLE[spec.name] for name, spec in PAST_RESULTS.items()
}


def trace_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded and skipped lines in each trace file.

    The loader silently skips malformed lines and always drops the first line, even if it is not a header.
    """
    return audits.audit_trace_files(
        Dataset(spark, data_dir).trace_lines.filter(is_trace_file(F.col("file_name")))
    )


TRACE_FILE_AUDIT_SQL = f"""
    SELECT file_name, bool_or(line_no = 1 AND verdict = 'good') AS first_line_good,
           count(*) FILTER (kind = 'short') AS short_lines, count(*) FILTER (kind = 'bad') AS bad_lines,
           count(*) FILTER (kind = 'good') AS good_lines,
           count(*) FILTER (kind = 'good' AND field_count > 5) AS long_lines,
           min(trace_time) FILTER (kind = 'good') AS first_time, max(trace_time) FILTER (kind = 'good') AS last_time
    FROM (SELECT *, CASE WHEN line_no > 1 THEN verdict END AS kind FROM {sql.PARSED_LINES}) GROUP BY file_name"""


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message that has a VM ID into a typed reading.

    Each reading keeps its partition and offset so that a suspect value can be traced to its source message.
    """
    return codec.decode_events(Dataset(spark, data_dir).messages.drop("arrived_at"))


DECODE_EVENTS_SQL = f"SELECT * EXCLUDE (arrived_at, t) FROM {sql.PARSED_MESSAGES} WHERE vm_id IS NOT NULL"


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per minute, with a breakdown of those the streaming jobs cannot use.

    A rise in one category of invalid messages shows when a faulty agent was rolled out.
    """
    return audits.topic_health(Dataset(spark, data_dir).messages)


TOPIC_HEALTH_SQL = f"""
    SELECT date_trunc('minute', make_timestamp(epoch_us(arrived_at))) AS minute_start, count(*) AS message_count,
           count(*) FILTER (vm_id IS NULL) AS unkeyed_count,
           count(vm_id) FILTER (t IS NULL) AS untimed_count,
           count(vm_id) FILTER (t IS NOT NULL AND avg_cpu IS NULL) AS unmeasured_count,
           count(vm_id) FILTER (t IS NOT NULL AND avg_cpu IS NOT NULL) AS good_count
    FROM {sql.PARSED_MESSAGES} GROUP BY minute_start"""


def lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic.

    The streaming jobs continue past offset gaps, so this is the only record of the data loss.
    """
    return audits.find_missing_offsets(Dataset(spark, data_dir).table("topic_messages"))


LOST_OFFSETS_SQL = """
    SELECT partition_id, lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) + 1 AS first_lost,
           msg_offset - 1 AS last_lost, last_lost - first_lost + 1 AS lost_count
    FROM topic_messages QUALIFY lost_count > 0"""


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that arrive behind the watermark and count the windows each could miss.

    Identifies the VMs and times that a backfill from the backup table would correct.
    """
    return audits.find_late_readings(Dataset(spark, data_dir).readings)


_WITH_NEWEST = f"""(
    SELECT *, max(t) OVER (ORDER BY arrived_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM {sql.READINGS})"""

LATE_READING_AUDIT_SQL = f"""
    SELECT reading_id, vm_id, make_timestamp(t) AS event_time, make_timestamp(newest) AS newest_seen,
           (newest - t) // 1000000 AS seconds_behind, (count(*) FILTER (e <= newest - 30000000))::INT AS closed_windows
    FROM {sql.sliding_windows_sql(_WITH_NEWEST, 60, 20)} WHERE newest - t > 30000000 GROUP BY reading_id, vm_id, t, newest"""


def lateness_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of readings that would be late for watermark delays from zero to one hour.

    A longer delay drops fewer readings but increases output latency and state size.
    """
    return audits.lateness_budget(Dataset(spark, data_dir).readings)


LATENESS_BUDGET_SQL = f"""
    SELECT lateness_seconds, count(*) FILTER (newest - t > lateness_seconds * 1e6) AS late_count,
           count(*) AS reading_count, late_count / reading_count AS late_share
    FROM (SELECT *, unnest({list(audits.LATENESS_CHOICES)}) AS lateness_seconds FROM {_WITH_NEWEST})
    GROUP BY lateness_seconds"""


def wrong_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect VMs whose clocks run ahead, lag enough to make every reading late, or occasionally jump back.

    Fixing one skewed clock often saves more readings than increasing the watermark delay would.
    """
    return audits.wrong_clocks(Dataset(spark, data_dir).readings)


WRONG_CLOCKS_SQL = f"""
    SELECT vm_id, count(*) AS reading_count, max(lead) AS offset_seconds, min(lead) AS least_offset_seconds,
           count(*) FILTER (lead < -86400) AS stale_readings,
           CASE WHEN max(lead) > 0 THEN 'ahead' WHEN max(lead) < -30 THEN 'behind' ELSE 'fell_back' END AS clock
    FROM (SELECT vm_id, (t - epoch_us(arrived_at)) / 1e6 AS lead FROM {sql.READINGS})
    GROUP BY vm_id HAVING offset_seconds NOT BETWEEN -30 AND 0 OR stale_readings > 0"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than five minutes in each VM's readings.

    Sample-and-hold cannot fill gaps this long, so the VM drops out of the held series until it reports again.
    """
    return audits.find_reporting_gaps(Dataset(spark, data_dir).readings)


REPORTING_GAPS_SQL = f"""
    SELECT vm_id, make_timestamp(t) AS last_seen, make_timestamp(next_t) AS next_seen,
           (next_t - t) // 1000000 AS gap_seconds
    FROM (SELECT *, lead(t) OVER (PARTITION BY vm_id ORDER BY t) AS next_t FROM {sql.READINGS})
    WHERE next_t - t > 300000000"""


def stored_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and time range of each stored table.

    This is a basic freshness check: a last window far in the past indicates a stalled job.
    """
    dataset = Dataset(spark, data_dir)
    return audits.union_table_reports(
        {name: audits.summarise_table(dataset.table(name)) for name in _STEPS}
    )


STORED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               make_timestamp(epoch_us(min(window_start))) AS first_window,
               make_timestamp(epoch_us(max(window_start))) AS last_window
        FROM {name}""" for name in _STEPS
)


def stored_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with constraint violations or duplicate keys in each stored table.

    File storage enforces no constraints, so a second writer or a lost checkpoint can leave rows a database would reject.
    """
    dataset = Dataset(spark, data_dir)
    return audits.union_table_reports(
        {
            name: audits.summarise_rule_violations(dataset.table(name), spec)
            for name, spec in PAST_RESULTS.items()
        }
    )


def _first_violation_sql(spec: TableSpec) -> str:
    when_clauses = []
    for column in spec.required:
        when_clauses.append(f"WHEN {column} IS NULL THEN 'null_{column}'")
        if column in spec.ids:
            when_clauses.append(f"WHEN length({column}) > 255 THEN 'long_{column}'")
    return f"CASE {' '.join(when_clauses)} END"


STORED_RULE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, violation, count(*) AS row_count, count(*) FILTER (copy_no > 1) AS repeated_rows
        FROM (SELECT {_first_violation_sql(spec)} AS violation,
                     row_number() OVER (PARTITION BY {", ".join(spec.key)} ORDER BY violation NULLS FIRST) AS copy_no
              FROM {name})
        GROUP BY violation"""
    for name, spec in PAST_RESULTS.items()
)


def stored_window_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing windows that need backfilling in each stored table.

    A gap means that either a write failed or no VM reported.
    """
    dataset = Dataset(spark, data_dir)
    return audits.union_table_reports(
        {
            name: audits.find_missing_windows(dataset.table(name), step)
            for name, step in _STEPS.items()
        }
    )


STORED_WINDOW_HOLES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, make_timestamp(t) AS last_before, make_timestamp(next_t) AS first_after,
               ceil((next_t - t) / {step}e6)::BIGINT - 1 AS missing_windows
        FROM (SELECT epoch_us(window_start) AS t, lead(t) OVER (ORDER BY t) AS next_t FROM {name})
        WHERE next_t - t > {step}e6"""
    for name, step in _STEPS.items()
)
