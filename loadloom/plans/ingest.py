"""Ingest readings into typed, partitioned tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.operators.codec import parse_trace_lines
from loadloom.schemas import BY_EVENT_DATE, INTEGER, RAW_READINGS, TRACE
from loadloom.sources.trace_files import read_trace_lines
from loadloom.sources.warehouse import Table, Warehouse

CHECKED_READINGS = RAW_READINGS.variant(
    name="vm_checked_readings",
    adding={"reading_id": INTEGER},
    partitions=(BY_EVENT_DATE,),
    evidence={},
)


def ingest_trace(
    trace_dir: str, warehouse: Warehouse, header: bool = True, strict: bool = False
) -> Table:
    """Load a directory of trace files into the trace table, so downstream jobs avoid decompressing them again.

    Lines with too few fields are skipped. A line with a malformed number is quarantined or, with ``strict``, fails
    the job before anything is stored. Each run overwrites the trace days present in the input, as well as the
    quarantined lines that have no timestamp.
    """
    parsed = parse_trace_lines(read_trace_lines(warehouse.spark, trace_dir, header))
    error_message = F.format_string(
        "Bad number in %s, line %d: %s", "file_name", "line_no", "line"
    )
    violation = F.when(
        F.col("verdict") == "bad",
        F.raise_error(error_message) if strict else F.lit("bad_number"),
    )
    table = warehouse.table(TRACE)
    typed = parsed.filter(F.col("verdict") != "short").withColumn(
        "violation", violation.cast("string")
    )
    diagnostic_columns = {
        name: F.when(F.col("verdict") == "bad", F.col(name)) for name in TRACE.evidence
    }
    table.replace(
        table.gathered(typed.withColumns(diagnostic_columns)), covering=[None]
    )
    return table


def check_readings(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store readings that pass the backup table's rules and quarantine the rest, overwriting their date partitions.

    Revalidating a reading replaces its previous result, even if its timestamp was corrected to another date.
    Returns ``(reading_id, accepted, violation)`` for every reading in the written table.
    """
    table = warehouse.table(CHECKED_READINGS)
    output_df, stale_dates = readings.select(*CHECKED_READINGS.columns), []
    if not table.is_empty():
        stored = table.read_all()
        ids = readings.select("reading_id")
        previous_dates = stored.join(ids, "reading_id", "left_semi").select(
            "event_date"
        )
        stale_dates = [
            day
            for (day,) in previous_dates.subtract(
                output_df.select(BY_EVENT_DATE.value)
            ).collect()
        ]
        unchanged_df = table.read_partitions(stale_dates).join(
            ids, "reading_id", "left_anti"
        )
        output_df = output_df.union(unchanged_df.select(*CHECKED_READINGS.columns))
    table.replace(output_df, covering=stale_dates)
    return table.read_all().select(
        "reading_id", F.isnull("violation").alias("accepted"), "violation"
    )
