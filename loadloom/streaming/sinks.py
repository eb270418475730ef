"""Idempotent micro-batch sinks: retrying a batch after a restart does not change the result."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from loadloom.functions.clock import TimeRange
from loadloom.runtime import cached
from loadloom.schemas import INTEGER, PartitionSpec, TableSpec
from loadloom.sources.database import DatabaseTable
from loadloom.sources.warehouse import Table, Warehouse
from loadloom.streaming.runner import Batch, Sink

KeyedTable = Table | DatabaseTable

_LOG = logging.getLogger(__name__)


def idempotent_append_sink(table: KeyedTable) -> Sink:
    """Create an append sink for a stream that emits each key once. Retries and lost checkpoints add no duplicates."""
    table.create()
    writer = None

    def write(batch: Batch) -> None:
        nonlocal writer
        if batch.may_repeat or writer is None:
            writer = table.run_writer()
        writer(batch.rows)

    return write


def batch_overwrite_sink(table: Table) -> Sink:
    """Create a sink for an unkeyed table partitioned by batch. A retried batch overwrites its earlier attempt."""
    table.create()
    return lambda batch: table.replace(
        batch.rows.withColumn("batch", F.lit(batch.label))
    )


@dataclass(frozen=True)
class RunningTotals:
    """Running aggregates by key, stored in a table that is the job's only state, so late data is never dropped.

    Upserts are merge-on-read: each batch appends one delta row per key under its own ``batch`` label, so write volume
    is proportional to batch size. The table's key therefore ends in ``batch``. ``folds`` aggregate the rows of each
    key, and ``derived`` columns are computed from the result. When a batch creates a new partition, the previous two
    are compacted to one row per key: the one that just closed, and the one before it, which may have late data.
    """

    table: Table
    folds: Mapping[str, Callable[[str], Column]]
    derived: Mapping[str, Column]

    def sink(self, aggregate_batch: Callable[[DataFrame], DataFrame]) -> Sink:
        """Create an idempotent sink that upserts each batch after ``aggregate_batch`` reduces it to one row per key."""
        append = idempotent_append_sink(self.table)

        def write(batch: Batch) -> None:
            existing_partitions = self.table.partition_values()
            deltas = aggregate_batch(batch.rows).withColumns(
                {**self.derived, "batch": F.lit(batch.label)}
            )
            append(replace(batch, rows=deltas))
            new_partitions = set(self.table.partition_values()) - set(
                existing_partitions
            )
            if to_compact := [
                value
                for value in existing_partitions
                if new_partitions and value < max(new_partitions)
            ][-2:]:
                # This batch may still be retried, so its own rows keep their label.
                label = F.when(F.col("batch") == batch.label, batch.label).alias(
                    "batch"
                )
                compacted = self._folded(self.table.read_partitions(to_compact), label)
                self.table.replace(self.table.gathered(compacted), distinct_keys=True)

        return write

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        """Return one merged row per key, optionally limited to a time range."""
        return self._folded(
            self.table.read()
            if time_range is None
            else self.table.read_range(time_range)
        )

    def _folded(self, df: DataFrame, *extra_group_cols: Column) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.folds.items()
        )
        return (
            df.groupBy(*self.table.spec.key[:-1], *extra_group_cols)
            .agg(*agg_exprs)
            .withColumns(dict(self.derived))
        )


def skip_failed_batches(sink: Sink) -> Sink:
    """Wrap a sink to log and skip failed batches, for tables where freshness matters more than completeness."""

    def write(batch: Batch) -> None:
        try:
            sink(batch)
        except Exception:
            _LOG.exception("Batch %s was not written and is lost", batch.label)
            # Force evaluation, because streaming state only advances once the batch has been computed.
            batch.rows.write.format("noop").mode("append").save()

    return write


def with_preview(sink: Sink, num_rows: int = 5) -> Sink:
    """Wrap a sink to print the first rows of each non-empty batch before writing it."""

    def write(batch: Batch) -> None:
        with cached(batch.rows):
            if batch.rows.count():
                batch.rows.show(num_rows, truncate=False)
            sink(batch)

    return write


class BatchStateStore:
    """A table that carries state from one micro-batch to the next, stored in the job's checkpoint directory.

    Batches alternate between two partitions (slots), so a retried batch can still read the previous batch's state.
    """

    _BY_SLOT = PartitionSpec(
        "slot", INTEGER, "batch_number", lambda batch_id: F.pmod(batch_id, F.lit(2))
    )

    def __init__(self, batch: Batch, columns: Mapping[str, DataType]):
        spec = TableSpec(
            "carry", {**columns, "batch_number": INTEGER}, partitions=(self._BY_SLOT,)
        )
        self._table = (
            Warehouse(batch.rows.sparkSession, batch.checkpoint).table(spec).create()
        )
        self._number = batch.number

    def received(self) -> DataFrame:
        """Return the state saved by the previous batch, which is empty for the first batch."""
        return self._left_by(self._number - 1)

    def hand_on(self, df: DataFrame) -> DataFrame:
        """Save the rows as state for the next batch, and return the stored copy."""
        self._table.replace(df.withColumn("batch_number", F.lit(self._number)))
        return self._left_by(self._number)

    def _left_by(self, batch_id: int) -> DataFrame:
        state_df = self._table.read().filter(
            (F.col("slot") == batch_id % 2) & (F.col("batch_number") == batch_id)
        )
        return state_df.drop("slot", "batch_number")
