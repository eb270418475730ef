"""The trace format: ``trace time,vm_id,min_cpu,max_cpu,avg_cpu`` on one line, without any quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_COUNT = 5

_WHITESPACE = " \t\r\n\f\v"
_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def split_fields(line: Column) -> Column:
    """Trim a line and split it into fields. Anything after the fifth field is left unsplit as a sixth element."""
    return F.split(F.btrim(line, F.lit(_WHITESPACE)), ",", FIELD_COUNT + 1)


def is_missing_last_field(fields: Column) -> Column:
    """Check whether the last expected field is missing or empty."""
    return F.coalesce(F.get(fields, FIELD_COUNT - 1), F.lit("")) == ""


def to_integer(field: Column) -> Column:
    """Parse a field as a 64-bit integer, returning null if it is invalid. Surrounding whitespace is allowed."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("long"))


def to_decimal(field: Column) -> Column:
    """Parse a field as a double, returning null if it is invalid.

    Surrounding whitespace and exponents are allowed. Unlike a plain cast, this rejects values like ``NaN`` and ``1d``.
    """
    return F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))
