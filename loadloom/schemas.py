"""Schemas for all inputs and stored tables. They are declared once here and never inferred."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from loadloom.functions.clock import DAY, floor_div, period_index, utc_date

MAX_ID_LENGTH = 255

TIME = TimestampType()
DATE = DateType()
TEXT = StringType()
REAL = DoubleType()
INTEGER = LongType()
SMALL_INTEGER = IntegerType()
FLAG = BooleanType()


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASURE_FIELDS = {"min_cpu": REAL, "max_cpu": REAL, "avg_cpu": REAL}
READING_FIELDS = {"event_time": TIME, "vm_id": TEXT, **MEASURE_FIELDS}
RECEIVED_READING_FIELDS = {"reading_id": INTEGER, **READING_FIELDS, "arrived_at": TIME}
WIRE_EVENT_FIELDS = {"event_time": INTEGER, "vm_id": TEXT, **MEASURE_FIELDS}
MESSAGE_FIELDS = {
    "partition_id": INTEGER,
    "msg_offset": INTEGER,
    "arrived_at": TIME,
    "payload": BinaryType(),
}
TRACE_LINE_FIELDS = {"file_name": TEXT, "line_no": INTEGER, "line": TEXT}
TRACE_READING_FIELDS = {"trace_time": INTEGER, "vm_id": TEXT, **MEASURE_FIELDS}


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column whose value is derived from a source column."""

    name: str
    kind: DataType
    source: str
    derive: Callable[[Column], Column]

    @property
    def value(self) -> Column:
        return self.derive(F.col(self.source)).cast(self.kind)


def partition_by_date(name: str, source_col: str) -> PartitionSpec:
    """Partition by the UTC date of ``source_col``."""
    return PartitionSpec(name, DATE, source_col, utc_date)


def partition_by_period(name: str, source_col: str, seconds: int) -> PartitionSpec:
    """Partition by fixed-length interval, using the interval's start in epoch seconds as the partition value."""
    return PartitionSpec(
        name,
        INTEGER,
        source_col,
        lambda timestamp: period_index(timestamp, seconds) * seconds,
    )


def partition_by_vm_hash(num_shards: int) -> PartitionSpec:
    """Hash-partition by ``vm_id`` to distribute VMs evenly over a fixed number of shards."""
    return PartitionSpec(
        "shard",
        SMALL_INTEGER,
        "vm_id",
        lambda vm_id: F.pmod(F.xxhash64(vm_id), F.lit(num_shards)),
    )


BY_WINDOW_DATE = partition_by_date("window_date", "window_start")
BY_EVENT_DATE = partition_by_date("event_date", "event_time")
BY_TRACE_DAY = PartitionSpec(
    "trace_day", INTEGER, "trace_time", lambda trace_time: floor_div(trace_time, DAY)
)
BY_BATCH = PartitionSpec("batch", TEXT, "batch", lambda batch: batch)


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its columns, partitioning, primary key and constraints.

    ``required`` columns must not be null, and ``ids`` must not exceed ``MAX_ID_LENGTH`` characters.
    ``evidence`` columns are stored only for quarantined rows, to trace them back to their source.
    """

    name: str
    columns: Mapping[str, DataType]
    partitions: tuple[PartitionSpec, ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()
    evidence: Mapping[str, DataType] = field(default_factory=dict)

    def variant(
        self, adding: Mapping[str, DataType] | None = None, **overrides
    ) -> "TableSpec":
        """Return a copy of this spec with additional columns or overridden fields."""
        return replace(self, columns={**self.columns, **(adding or {})}, **overrides)

    def unchecked(self) -> "TableSpec":
        """Return a copy of this spec with no constraints except its primary key."""
        return self.variant(required=(), ids=())

    @property
    def violation(self) -> Column:
        """The first row-level constraint violation in column order, such as ``null_vm_id``, or null if none."""
        checks = []
        for name in self.columns:
            if name in self.required:
                checks.append(F.when(F.col(name).isNull(), f"null_{name}"))
            if name in self.ids:
                checks.append(F.when(F.length(name) > MAX_ID_LENGTH, f"long_{name}"))
        return F.coalesce(*checks, F.lit(None).cast(TEXT))


AGGREGATES = TableSpec(
    "vm_cpu_aggregates",
    {
        "window_start": TIME,
        "window_end": TIME,
        "vm_id": TEXT,
        "avg_cpu": REAL,
        "max_cpu": REAL,
        "min_cpu": REAL,
        "record_count": INTEGER,
    },
    partitions=(BY_WINDOW_DATE,),
    key=("window_start", "vm_id"),
    required=("window_start", "window_end", "vm_id", "avg_cpu", "record_count"),
    ids=("vm_id",),
)

PAIRS = TableSpec(
    "vm_cpu_correlations",
    {
        "window_start": TIME,
        "vm_id_a": TEXT,
        "vm_id_b": TEXT,
        "cpu_a": REAL,
        "cpu_b": REAL,
    },
    partitions=(BY_WINDOW_DATE,),
    key=("window_start", "vm_id_a", "vm_id_b"),
    required=("window_start", "vm_id_a", "vm_id_b"),
    ids=("vm_id_a", "vm_id_b"),
)

HELD = TableSpec(
    "vm_metrics_held",
    {
        "window_start": TIME,
        "window_end": TIME,
        "vm_id": TEXT,
        "cpu_held": REAL,
        "last_event_time": TIME,
    },
    partitions=(BY_WINDOW_DATE,),
    key=("window_start", "vm_id"),
    required=("window_start", "window_end", "vm_id", "cpu_held", "last_event_time"),
    ids=("vm_id",),
)

RAW_READINGS = TableSpec(
    "vm_raw_telemetry",
    READING_FIELDS,
    partitions=(BY_EVENT_DATE, BY_BATCH),
    required=("event_time", "vm_id", "avg_cpu"),
    ids=("vm_id",),
    evidence=MESSAGE_FIELDS,
)

TRACE = TableSpec(
    "vm_trace",
    TRACE_READING_FIELDS,
    partitions=(BY_TRACE_DAY,),
    evidence=TRACE_LINE_FIELDS,
)

RESULT_TABLES = (AGGREGATES, PAIRS, HELD)
