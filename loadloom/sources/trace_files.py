"""Read directories of gzip CSV trace files as ``(file_name, line_no, line)`` rows."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.sources import files

TRACE_FILE_PATTERN = "vm_cpu_readings-file-*.csv.gz"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def is_trace_file(file_name: Column) -> Column:
    """Return whether a file name matches ``TRACE_FILE_PATTERN``."""
    return file_name.rlike(
        "(?s)^" + ".*".join(map(re.escape, TRACE_FILE_PATTERN.split("*"))) + r"\z"
    )


def read_trace_lines(
    spark: SparkSession, directory: str, header: bool = True
) -> DataFrame:
    """Read a directory's trace files as lines. ``header`` drops each file's first line, regardless of content."""
    pattern = f"{directory}/{TRACE_FILE_PATTERN}"
    if not files.glob_exists(spark, pattern):
        raise FileNotFoundError(f"No file matches {pattern}")
    return with_line_numbers(
        _scan_one_file_per_task(spark, lambda session: session.read, directory), header
    )


def stream_trace_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream ``(file_name, line)`` rows, reading each trace file once and in full as it arrives.

    Apply :func:`with_line_numbers` to a micro-batch to add line numbers.
    """
    return _scan_one_file_per_task(spark, lambda session: session.readStream, directory)


def with_line_numbers(lines: DataFrame, header: bool) -> DataFrame:
    """Add line numbers within the task that reads each file, dropping the first line if ``header`` is set.

    The CSV reader's header option is unsuitable because it skips the first non-blank line.
    """
    line_no = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    return lines.select("file_name", line_no.alias("line_no"), "line").filter(
        F.col("line_no") > int(header)
    )


def _scan_one_file_per_task(
    spark: SparkSession, get_reader: Callable, directory: str
) -> DataFrame:
    """Scan each gzip file sequentially in its own task.

    Spark bin-packs files into tasks at execution time, using the config of the session that created the scan.
    The scan is therefore created in a cloned session with bin-packing disabled.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    scan_session.conf.set("spark.sql.files.openCostInBytes", 1 << 36)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    text_df = get_reader(scan_session).text(
        directory, lineSep="\n", pathGlobFilter=TRACE_FILE_PATTERN
    )
    return text_df.select("_metadata.file_name", F.col("value").alias("line"))
