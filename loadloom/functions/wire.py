"""The wire format: each reading is a UTF-8 JSON object, with its timestamp in epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadloom.schemas import INTEGER, MEASURE_FIELDS, WIRE_EVENT_FIELDS, build_schema

WIRE_DECIMAL_PLACES = 4

# 9999-12-31 23:59:59 UTC. Larger numbers are milliseconds or nanoseconds from a misconfigured agent.
MAX_EPOCH_SECOND = 253_402_300_799

_ENVELOPE_SCHEMA = ArrayType(build_schema({**WIRE_EVENT_FIELDS, "seal": INTEGER}))


def to_payload() -> Column:
    """Serialise the five wire columns as single-line JSON. Nulls are omitted and numbers are never quoted."""
    text = F.to_json(F.struct(*WIRE_EVENT_FIELDS))
    # Spark writes NaN and infinities as strings, which a consumer would not accept as numeric measures.
    has_quoted_measure = F.greatest(*map(F.abs, MEASURE_FIELDS)) >= float("inf")
    return F.when(
        has_quoted_measure,
        F.regexp_replace(text, r'(_cpu":)"(NaN|-?Infinity)"', "$1$2"),
    ).otherwise(text)


def decode_payload(payload: Column) -> Column:
    """Decode a payload to a string, returning null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_envelope(text: Column) -> Column:
    """Parse a payload into an ``[event, sentinel]`` array. Check :func:`has_valid_sentinel` before using the event.

    ``from_json`` stops after the first value and ignores trailing content. With the payload wrapped in an array, the
    sentinel is the second and last element only if the payload is a single well-formed value. The sentinel is a hash
    of the payload, so a payload cannot inject its own sentinel and close the array early.
    """
    envelope_json = F.concat(
        F.lit("["),
        text,
        F.lit(',{"seal":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]"),
    )
    return F.from_json(envelope_json, _ENVELOPE_SCHEMA, {"allowSingleQuotes": "false"})


def has_valid_sentinel(envelope: Column, text: Column) -> Column:
    """Check whether a parsed envelope contains exactly one value followed by the sentinel for ``text``."""
    return (F.array_size(envelope) == 2) & (
        F.get(envelope, 1)["seal"] == F.xxhash64(text)
    )


def event_time(event: Column) -> Column:
    """Return the timestamp of a parsed event, or null if it is outside the years 1970 to 9999."""
    seconds = event["event_time"]
    return F.timestamp_seconds(F.when(seconds.between(0, MAX_EPOCH_SECOND), seconds))


def measure(event: Column, name: str, text: Column) -> Column:
    """Return a parsed event's measure if it was sent as a finite number or an unquoted NaN, otherwise null.

    The parser also reads the string ``"NaN"`` as a number. To detect this, the rare rows with a NaN are reparsed
    with NaN replaced by zero, which parses as a number only if it was unquoted.
    """
    value = event[name]
    is_unquoted = (
        F.get(parse_envelope(F.replace(text, F.lit("NaN"), F.lit("0"))), 0)[name] == 0
    )
    return F.when(F.abs(value) < float("inf"), value).when(
        F.isnan(value) & is_unquoted, value
    )
