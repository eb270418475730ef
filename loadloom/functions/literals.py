"""Literal expressions for small lookup arrays."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: list, element_type: DataType) -> Column:
    """Build a constant-folded array, sending its values to the JVM in one call; ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))
