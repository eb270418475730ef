"""Conversions between typed readings and text (JSON messages and trace lines), for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import trace_format, wire
from loadloom.functions.cpu import round_half_up
from loadloom.schemas import MEASURE_FIELDS, TRACE_READING_FIELDS


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so that predicate pushdown cannot duplicate its expression."""
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's ``payload`` and append the five reading columns.

    A missing or wrongly typed field becomes null without affecting the others. All five are null when
    the payload is not a UTF-8 JSON object.
    """
    text = wire.decode_payload(F.col("payload"))
    event = F.get("envelope", 0)
    is_complete = wire.has_valid_sentinel(F.col("envelope"), text)
    fields = {
        "event_time": wire.event_time(event),
        "vm_id": event["vm_id"],
        **{name: wire.measure(event, name, text) for name in MEASURE_FIELDS},
    }
    return _with_pushdown_barrier(
        messages, "envelope", wire.parse_envelope(text)
    ).select(
        *messages.columns,
        *(F.when(is_complete, value).alias(name) for name, value in fields.items()),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Replace each message's payload with the parsed reading columns and drop messages without a VM ID."""
    return parse_messages(messages).filter(F.col("vm_id").isNotNull()).drop("payload")


def encode_events(
    readings: DataFrame,
    epoch_second: Column | None = None,
    digits: int = wire.WIRE_DECIMAL_PLACES,
) -> DataFrame:
    """Serialize each reading, returning its five wire-format fields and their JSON ``payload``.

    If given, ``epoch_second`` overrides the reading's ``event_time``.
    """
    seconds = F.unix_seconds("event_time") if epoch_second is None else epoch_second
    measures = [
        round_half_up(F.col(name), digits).alias(name) for name in MEASURE_FIELDS
    ]
    return readings.select(seconds.alias("event_time"), "vm_id", *measures).withColumn(
        "payload", wire.to_payload()
    )


def parse_trace_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and append the five trace reading columns, ``verdict`` and ``has_extra_fields``.

    The verdict is ``short`` if the fifth field is missing, ``bad`` if a number fails to parse, and otherwise ``good``.
    """
    fields = F.col("fields")
    values = F.struct(
        trace_format.to_integer(F.get(fields, 0)).alias("trace_time"),
        F.get(fields, 1).alias("vm_id"),
        *(
            trace_format.to_decimal(F.get(fields, index)).alias(name)
            for index, name in enumerate(MEASURE_FIELDS, start=2)
        ),
    )
    verdict = F.when(trace_format.is_missing_last_field(fields), "short")
    for name in ("trace_time", *MEASURE_FIELDS):
        verdict = verdict.when(F.col("values")[name].isNull(), "bad")
    split_lines = lines.withColumn("fields", trace_format.split_fields(F.col("line")))
    return _with_pushdown_barrier(split_lines, "values", values).select(
        *lines.columns,
        "values.*",
        verdict.otherwise("good").alias("verdict"),
        (F.size(fields) > trace_format.FIELD_COUNT).alias("has_extra_fields"),
    )


def clean_trace(lines: DataFrame) -> DataFrame:
    """Parse trace lines into typed readings, dropping malformed lines."""
    return (
        parse_trace_lines(lines)
        .filter(F.col("verdict") == "good")
        .select(*TRACE_READING_FIELDS)
    )
