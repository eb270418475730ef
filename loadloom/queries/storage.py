"""Batch jobs that write tables to a new warehouse on each run and read the results back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.functions.clock import TimeRange
from loadloom.operators.audits import union_table_reports
from loadloom.plans import backfill, ingest
from loadloom.plans.latest_state import LatestState
from loadloom.plans.reconcile import reconcile
from loadloom.queries import sql_parts as sql
from loadloom.queries.defaults import DEFAULT_DASHBOARD_RANGE, create_warehouse
from loadloom.queries.pairs import PAIR_TABLE_SQL
from loadloom.queries.readings import MOVING_AVERAGE_SQL, SAMPLE_HOLD_SQL
from loadloom.schemas import AGGREGATES, HELD, PAIRS, RAW_READINGS, REAL
from loadloom.sources.compaction import compact
from loadloom.sources.dataset import PAST_RESULTS, Dataset
from loadloom.streaming.replay import Deliveries

# The date to backfill, and the date that the streaming jobs are still writing.
REBUILT_DATE = date(2025, 3, 9)
FIRST_UNFINISHED_DATE = date(2025, 3, 10)

_STORABLE_AVERAGES = (
    f"({MOVING_AVERAGE_SQL} WHERE avg_cpu IS NOT NULL AND length(vm_id) <= 255)"
)


def check_raw_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate readings against the backup table's constraints, marking each as accepted or quarantined.

    An invalid reading must not fail the whole write or be silently dropped.
    """
    return ingest.check_readings(
        Dataset(spark, data_dir).readings, create_warehouse(spark)
    )


CHECK_RAW_CONTRACT_SQL = """
    SELECT reading_id, violation IS NULL AS accepted, violation
    FROM (SELECT reading_id,
                 CASE WHEN event_time IS NULL THEN 'null_event_time' WHEN vm_id IS NULL THEN 'null_vm_id'
                      WHEN length(vm_id) > 255 THEN 'long_vm_id' WHEN avg_cpu IS NULL THEN 'null_avg_cpu'
                 END AS violation
          FROM vm_readings)"""


def backfill_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three result tables from readings and return a summary by date.

    Restores the tables after an outage or a logic change without replaying the stream.
    """
    return backfill.backfill(Dataset(spark, data_dir).readings, create_warehouse(spark))


BACKFILL_RESULT_TABLES_SQL = f"""
    SELECT table_name, window_start::DATE AS window_date, count(*) AS row_count,
           sum(CASE WHEN isnan(cpu) THEN 0 ELSE cpu END) AS cpu_sum
    FROM (SELECT 'vm_cpu_aggregates' AS table_name, window_start, avg_cpu AS cpu FROM {_STORABLE_AVERAGES}
          UNION ALL
          SELECT 'vm_metrics_held', window_start, cpu_held FROM ({SAMPLE_HOLD_SQL}) WHERE length(vm_id) <= 255
          UNION ALL
          SELECT 'vm_cpu_correlations', window_start, cpu_a FROM ({PAIR_TABLE_SQL})
          WHERE length(vm_id_a) <= 255 AND length(vm_id_b) <= 255)
    GROUP BY ALL"""


def _get_valid_raw_readings(dataset: Dataset) -> DataFrame:
    return dataset.readings.filter(RAW_READINGS.violation.isNull())


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = REBUILT_DATE,
    last: date = REBUILT_DATE,
) -> DataFrame:
    """Backfill a date range in copies of the three stored tables and return every row's key and CPU values.

    Only the requested dates are rebuilt from the backup table. The backfill does not read or rewrite other dates.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    warehouse.table(RAW_READINGS).replace(
        _get_valid_raw_readings(dataset).withColumn("batch", F.lit("loaded"))
    )
    for name, spec in PAST_RESULTS.items():
        warehouse.table(spec.unchecked()).replace(
            dataset.table(name), distinct_keys=True
        )
    backfill.backfill_dates(warehouse, first, last)
    empty_peer_id = F.lit("")
    null_peer_cpu = F.lit(None).cast(REAL)
    projections = [
        (AGGREGATES, "vm_id", empty_peer_id, "avg_cpu", null_peer_cpu),
        (HELD, "vm_id", empty_peer_id, "cpu_held", null_peer_cpu),
        (PAIRS, "vm_id_a", "vm_id_b", "cpu_a", "cpu_b"),
    ]
    output_cols = "window_start", "vm_id", "peer_id", "cpu", "peer_cpu"
    return union_table_reports(
        {
            spec.name: warehouse.table(spec)
            .read()
            .select("window_start", *cols)
            .toDF(*output_cols)
            for spec, *cols in projections
        }
    )


def _union_results_sql(aggregates: str, held: str, pairs: str) -> str:
    """Build SQL that unions the three result tables' keys and CPU values, tagged with ``table_name`` and ``source``."""
    return f"""(
        SELECT '{AGGREGATES.name}' AS table_name, 'past_aggregates' AS source, window_start, vm_id, '' AS peer_id,
               avg_cpu AS cpu, NULL::DOUBLE AS peer_cpu
        FROM {aggregates}
        UNION ALL SELECT '{HELD.name}', 'past_held', window_start, vm_id, '', cpu_held, NULL FROM {held}
        UNION ALL SELECT '{PAIRS.name}', 'past_pairs', window_start, vm_id_a, vm_id_b, cpu_a, cpu_b FROM {pairs})"""


_BACKUP = f"(FROM {sql.NON_NULL_CPU_READINGS} WHERE length(vm_id) <= 255)"
_STORED_ROWS = _union_results_sql(
    sql.STORED_AGGREGATES, sql.STORED_HELD, sql.STORED_PAIRS
)
_RECOMPUTED_ROWS = _union_results_sql(
    sql.window_statistics_sql(sql.sliding_windows_sql(_BACKUP, 60, 20)),
    sql.held_values_sql(sql.sliding_windows_sql(_BACKUP, 300, 10), "avg_cpu"),
    sql.vm_pairs_sql(sql.sliding_windows_sql(_BACKUP, 10, 10)),
)

BACKFILL_DATE_RANGE_SQL = f"""
    SELECT * EXCLUDE (source)
    FROM (FROM {_STORED_ROWS} WHERE window_start::DATE <> DATE '2025-03-09'
          UNION ALL FROM {_RECOMPUTED_ROWS} WHERE window_start::DATE = DATE '2025-03-09')"""


def reconcile_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored tables against backup readings, counting missing, extra, equal and differing rows per date.

    Identifies the dates that need a backfill because of skipped writes or late readings.
    """
    dataset = Dataset(spark, data_dir)
    return union_table_reports(
        {
            name: reconcile(dataset.table(name), _get_valid_raw_readings(dataset), spec)
            for name, spec in PAST_RESULTS.items()
        }
    )


RECONCILE_RESULT_TABLES_SQL = f"""
    SELECT source AS table_name, window_start::DATE AS window_date,
           count(*) FILTER (outcome = 'missing') AS missing_rows, count(*) FILTER (outcome = 'extra') AS extra_rows,
           count(*) FILTER (outcome = 'equal') AS equal_rows, count(*) FILTER (outcome = 'differing') AS differing_rows
    FROM (SELECT source, window_start,
                 CASE WHEN s.table_name IS NULL THEN 'missing' WHEN r.table_name IS NULL THEN 'extra'
                      WHEN (s.cpu = r.cpu OR abs(s.cpu - r.cpu) <= 1e-6)
                       AND (source <> 'past_pairs' OR s.peer_cpu = r.peer_cpu OR abs(s.peer_cpu - r.peer_cpu) <= 1e-6)
                      THEN 'equal' ELSE 'differing' END AS outcome
          FROM {_STORED_ROWS} s FULL JOIN {_RECOMPUTED_ROWS} r USING (source, window_start, vm_id, peer_id))
    GROUP BY ALL"""


def compact_result_table(
    spark: SparkSession,
    data_dir: str,
    first_unfinished: date = FIRST_UNFINISHED_DATE,
    appends: int = 4,
) -> DataFrame:
    """Append held values in batches, compact, and return each row with its partition's file counts before and after.

    Each micro-batch adds small files, and every file opened adds read overhead.
    """
    held_df = Dataset(spark, data_dir).held
    table = create_warehouse(spark).table(HELD.unchecked())
    append = table.run_writer()
    for batch_index in range(appends):
        append(
            held_df.filter(F.pmod(F.xxhash64(*HELD.key), F.lit(appends)) == batch_index)
        )
    # The report has one row per date, so it is small enough to broadcast.
    report_df = compact(table, first_unfinished).select(
        "window_date", "finished", "files_before", "files_after"
    )
    return (
        table.read()
        .join(F.broadcast(report_df), "window_date")
        .select(*HELD.columns, *report_df.columns)
    )


def upsert_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed moving averages into a copy of the stored aggregates table.

    Appending would create duplicate keys. The ``outcome`` column marks each row as inserted, updated or kept.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    warehouse.table(AGGREGATES.unchecked()).replace(
        dataset.aggregates, distinct_keys=True
    )
    return backfill.upsert_aggregates(dataset.readings, warehouse)


UPSERT_AGGREGATES_SQL = f"""
    WITH fresh AS {_STORABLE_AVERAGES}, stored AS {sql.STORED_AGGREGATES}
    SELECT *, 'updated' AS outcome FROM fresh SEMI JOIN stored USING (window_start, vm_id)
    UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN stored USING (window_start, vm_id)
    UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN fresh USING (window_start, vm_id)"""


def merge_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each VM's latest CPU by merging three batches of readings into state seeded from stored held values.

    The result has one current row per VM, even when readings arrive late or are delivered more than once.
    """
    dataset = Dataset(spark, data_dir)
    state = LatestState(create_warehouse(spark))
    state.seed(dataset.held)
    for batch_df in Deliveries.as_arrived(dataset.readings, 3):
        state.merge(batch_df)
    return state.read()


MERGE_LATEST_STATE_SQL = f"""
    FROM (SELECT vm_id, cpu_held, last_event_time, 'stored' AS origin FROM {sql.STORED_HELD}
          QUALIFY row_number() OVER (PARTITION BY vm_id ORDER BY window_start DESC) = 1
          UNION ALL
          SELECT vm_id, avg_cpu, make_timestamp(t), 'reading' FROM {sql.NON_NULL_CPU_READINGS}
          QUALIFY row_number() OVER (PARTITION BY vm_id ORDER BY t DESC, reading_id DESC) = 1)
    QUALIFY row_number() OVER (PARTITION BY vm_id ORDER BY last_event_time DESC, origin) = 1"""


def partitioned_range_read(
    spark: SparkSession, data_dir: str, span: TimeRange = DEFAULT_DASHBOARD_RANGE
) -> DataFrame:
    """Read a time range of held values from a date-partitioned copy of the table.

    With partition pruning, the cost of a dashboard read depends on its time range rather than on the table's size.
    """
    table = create_warehouse(spark).table(HELD.unchecked())
    table.replace(Dataset(spark, data_dir).held, distinct_keys=True)
    return table.read_range(span)


PARTITIONED_RANGE_READ_SQL = f"""
    SELECT *, window_start::DATE AS window_date FROM {sql.STORED_HELD}
    WHERE window_start BETWEEN TIMESTAMP '2025-03-09 23:40:00' AND TIMESTAMP '2025-03-10 00:10:00'"""
