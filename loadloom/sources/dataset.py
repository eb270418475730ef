"""Input dataset stored as a directory with one ``<name>.parquet`` per table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from loadloom import schemas

PAST_RESULTS = {
    "past_aggregates": schemas.AGGREGATES,
    "past_pairs": schemas.PAIRS,
    "past_held": schemas.HELD,
}

TABLES: Mapping[str, Mapping[str, DataType]] = {
    "vm_readings": schemas.RECEIVED_READING_FIELDS,
    "topic_messages": schemas.MESSAGE_FIELDS,
    "trace_lines": schemas.TRACE_LINE_FIELDS,
    "trace_readings": schemas.TRACE_READING_FIELDS,
    **{name: spec.columns for name, spec in PAST_RESULTS.items()},
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a dataset directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name, without transformations."""
        return self.spark.read.schema(schemas.build_schema(TABLES[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def readings(self) -> DataFrame:
        """Decoded live readings, before validation."""
        return self.table("vm_readings")

    @property
    def messages(self) -> DataFrame:
        """Archived topic messages."""
        return self._spread_for_parsing("topic_messages")

    @property
    def trace_lines(self) -> DataFrame:
        """Raw trace file lines with line numbers."""
        return self._spread_for_parsing("trace_lines")

    @property
    def trace(self) -> DataFrame:
        """Trace readings parsed into typed columns."""
        return self.table("trace_readings")

    @property
    def aggregates(self) -> DataFrame:
        """Moving averages written by a previous run."""
        return self.table("past_aggregates")

    @property
    def pairs(self) -> DataFrame:
        """VM pairs written by a previous run."""
        return self.table("past_pairs")

    @property
    def held(self) -> DataFrame:
        """Sample-and-hold values written by a previous run."""
        return self.table("past_held")

    def _spread_for_parsing(self, name: str) -> DataFrame:
        """Read a table, repartitioning if it has too few splits for the cores. Parsing costs far more than a shuffle."""
        df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if 2 * df.rdd.getNumPartitions() <= parallelism
            else df
        )
