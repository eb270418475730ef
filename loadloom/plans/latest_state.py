"""Maintain a table of each VM's last known CPU from batches that may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.operators.cleaning import filter_measured
from loadloom.schemas import INTEGER, REAL, TEXT, TIME, TableSpec, partition_by_vm_hash
from loadloom.sources.warehouse import Warehouse


class LatestState:
    """The latest-state table. ``num_shards`` sets its partition layout and must not change after creation."""

    def __init__(self, warehouse: Warehouse, num_shards: int = 4):
        columns = {
            "vm_id": TEXT,
            "last_event_time": TIME,
            "reading_id": INTEGER,
            "cpu_held": REAL,
        }
        spec = TableSpec(
            "vm_latest_state",
            columns,
            partitions=(partition_by_vm_hash(num_shards),),
            key=("vm_id",),
        )
        self.table = warehouse.table(spec).create()

    def seed(self, held: DataFrame) -> None:
        """Seed the state from each VM's latest window in the sample-and-hold table."""
        last_window = F.max(F.struct("window_start", "last_event_time", "cpu_held"))
        state = (
            held.groupBy("vm_id")
            .agg(last_window.alias("last"))
            .select("vm_id", "last.*")
        )
        self._upsert(state.withColumn("reading_id", F.lit(None)))

    def merge(self, readings: DataFrame) -> None:
        """Upsert each VM's latest reading from a batch, unless the stored state is newer."""
        renamed = filter_measured(readings).withColumnsRenamed(
            {"event_time": "last_event_time", "avg_cpu": "cpu_held"}
        )
        self._upsert(_get_latest_per_vm(renamed))

    def read(self) -> DataFrame:
        """Return each VM's state and its ``origin``: ``reading`` for a merged reading, ``stored`` for a seed value."""
        origin = F.when(F.isnull("reading_id"), "stored").otherwise("reading")
        return self.table.read().select(
            "vm_id", "cpu_held", "last_event_time", origin.alias("origin")
        )

    def _upsert(self, state: DataFrame) -> None:
        self.table.merge(
            state, lambda stored, new: _get_latest_per_vm(stored.unionByName(new))
        )


def _get_latest_per_vm(states: DataFrame) -> DataFrame:
    # Seeded rows have a null reading_id, which sorts first, so a reading with the same timestamp takes precedence.
    latest = F.max(F.struct("last_event_time", "reading_id", "cpu_held"))
    return (
        states.groupBy("vm_id").agg(latest.alias("newest")).select("vm_id", "newest.*")
    )
