"""Partitioned Parquet tables that enforce constraints and support repeated writes.

Each table is laid out as ``status=accepted/<partitions>`` and ``status=quarantined/<partitions>``, so a single
write routes rows to both. Rows are only ever removed by Spark's dynamic partition overwrite, which affects only
the partitions being written. It cannot write an empty partition, so a partition emptied by a rerun keeps a row of
nulls whose ``violation`` is ``placeholder``, which reads filter out. Concurrent writes to the same partition are
not supported.

Key uniqueness is enforced like any other constraint: duplicates are quarantined as ``repeated_key``. The check
requires a shuffle, which writers that guarantee unique keys can skip. Nothing else shuffles: each task writes one
file per table partition it has rows for. This suits micro-batches and input roughly ordered by time. Rebalance
other input with :meth:`Table.gathered` first.
"""

import operator
import secrets
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.clock import TimeRange, timestamp_literal
from loadloom.functions.literals import array_literal
from loadloom.runtime import cached, overridden, task_count
from loadloom.schemas import BY_BATCH, TEXT, TIME, TableSpec, build_schema
from loadloom.sources import files

ACCEPTED, QUARANTINED = "accepted", "quarantined"

# Spark's default timestamp encoding has no statistics, which prevents data skipping within a partition on range reads.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_PLACEHOLDER = "placeholder"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_MAX_PUSHDOWN_RANGES = 32
_WRITERS_PER_PARTITION = 4
_KEYS_PER_TASK = 500_000

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def status_for_violation(violation: Column | str) -> Column:
    """Return ``accepted`` where the violation is null and ``quarantined`` otherwise."""
    return F.when(F.isnull(violation), ACCEPTED).otherwise(QUARANTINED)


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables. For ``strict_keys``, see :meth:`Table.run_writer`."""

    spark: SparkSession
    root: str
    strict_keys: bool = False

    def table(self, spec: TableSpec) -> "Table":
        return Table(self.spark, f"{self.root}/{spec.name}", spec, self.strict_keys)


@dataclass(frozen=True)
class Table:
    """A Parquet table validated on write. Input rows that already have a ``violation`` are also quarantined."""

    spark: SparkSession
    path: str
    spec: TableSpec
    strict_keys: bool = False

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        for status in (ACCEPTED, QUARANTINED):
            files.make_folder(self.spark, self._folder(status))
        return self

    def is_empty(self) -> bool:
        """Return whether no rows, accepted or quarantined, have ever been written."""
        return not files.glob_exists(self.spark, f"{self._folder('*')}/*")

    def partition_values(self) -> list:
        """Return the sorted, non-null values of the existing top-level partitions."""
        return sorted(
            {value for _, value in self._first_level(ACCEPTED, QUARANTINED).collect()}
            - {None}
        )

    def read(self) -> DataFrame:
        """Read the accepted rows, with partition columns last."""
        return self._scan(ACCEPTED).select(*self.spec.columns, *self._partition_names)

    def read_quarantine(self) -> DataFrame:
        """Read the rows that failed validation, with their ``violation`` and evidence columns."""
        return self._scan(QUARANTINED)

    def read_all(self, time_range: TimeRange | None = None) -> DataFrame:
        """Read accepted and quarantined rows, optionally within a time range. Accepted rows have a null violation."""
        if time_range is None:
            return self._scan_both()
        return self._scan_both(self._touched_by(time_range)).filter(
            time_range.holds(self._time_column)
        )

    def read_range(self, time_range: TimeRange) -> DataFrame:
        """Read the accepted rows in a time range, scanning only the overlapping partitions."""
        df = self._scan(ACCEPTED, self._touched_by(time_range)).filter(
            time_range.holds(self._time_column)
        )
        return df.select(*self.spec.columns, *self._partition_names)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read accepted and quarantined rows from the given top-level partitions."""
        return self._scan_both(self._in_partitions(values))

    def census(self, values: Iterable | None = None) -> DataFrame:
        """Return statistics per ``status`` and top-level partition, optionally limited to the given partition values.

        The statistics are ``file_count``, ``row_count`` and ``written_at``, the latest file modification time in
        epoch milliseconds.
        """
        partition_filter = None if values is None else self._in_partitions(values)
        accepted_stats, quarantined_stats = (
            self._open(status, partition_filter)
            .groupBy(F.lit(status).alias("status"), self._partition_names[0])
            .agg(
                F.count_distinct("_metadata.file_path").alias("file_count"),
                F.count_if(~F.col("violation").eqNullSafe(_PLACEHOLDER)).alias(
                    "row_count"
                ),
                F.max(F.unix_millis("_metadata.file_modification_time")).alias(
                    "written_at"
                ),
            )
            for status in (ACCEPTED, QUARANTINED)
        )
        return accepted_stats.union(quarantined_stats)

    def gathered(
        self, rows: DataFrame, writers: int = _WRITERS_PER_PARTITION
    ) -> DataFrame:
        """Rebalance rows before a write to avoid small files.

        Each partition is salted across ``writers`` tasks, and adaptive query execution splits skewed ones further.
        """
        salt = F.pmod(F.xxhash64(*(self.spec.key or self.spec.columns)), F.lit(writers))
        shuffle_key = F.xxhash64(
            salt, *(partition.value for partition in self.spec.partitions)
        )
        return (
            rows.withColumn("writer", shuffle_key)
            .hint("rebalance", "writer")
            .drop("writer")
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows, quarantining any that duplicate the key of an existing row or another input row."""
        if not self.spec.key or (not self._is_partitioned_by_key and self.is_empty()):
            self._write(self._checked(rows), "append")
            return
        with self._located(rows, distinct_keys=True) as (validated_df, partition_stats):
            if partition_stats:
                self._write(
                    self._refusing_repeats(validated_df, partition_stats), "append"
                )

    def replace(
        self, rows: DataFrame, covering: Iterable = (), distinct_keys: bool = False
    ) -> None:
        """Overwrite both the accepted and quarantined data of every partition present in ``rows``.

        For tables with a single partition column, ``covering`` lists extra partitions to clear if they get no rows.
        """
        validated_df = self._checked(rows, distinct_keys)
        if len(self.spec.partitions) != 1 or self.is_empty():
            self._write(validated_df, "overwrite")
            return
        observation = Observation()
        partition_key = F.struct("status", *self._partition_names)
        self._write(
            validated_df.observe(
                observation, F.collect_set(partition_key).alias("folders")
            ),
            "overwrite",
        )
        written = set(map(tuple, observation.get["folders"]))
        target_values = {*covering, *(value for _, value in written)}
        self._vacate(
            {
                (status, value)
                for status in (ACCEPTED, QUARANTINED)
                for value in target_values
            }
            - written
        )

    def rewrite(self, existing_df: DataFrame) -> None:
        """Write back rows read from a table, overwriting only their directories. Status is kept without revalidation."""
        self._write(self._laid_out(existing_df, F.col("violation")), "overwrite")

    def insert_missing(
        self,
        rows: DataFrame,
        distinct_keys: bool = False,
        stored_until: int | None = None,
    ) -> None:
        """Insert rows whose key is not yet in the table, using null-safe key comparison.

        ``stored_until`` is the high-water mark of previous writers, in epoch microseconds. Partitions whose input
        rows are all later than it skip the key lookup.
        """
        if self.is_empty():
            self._write(self._checked(rows, distinct_keys), "append")
            return
        with self._located(rows, distinct_keys) as (validated_df, partition_stats):
            overlapping = [
                p
                for p in partition_stats
                if None in (p.first, stored_until) or p.first <= stored_until
            ]
            if overlapping:
                validated_df = self._join_by_key(
                    validated_df, self._near(overlapping), "left_anti"
                )
            if partition_stats:
                self._write(validated_df, "append")

    def run_writer(self) -> Callable[[DataFrame], None]:
        """Return an append function for one job run that skips keys written by previous runs.

        The job is assumed to emit each key once. With ``strict_keys``, every batch is checked instead and
        duplicates are quarantined.
        """
        if self.strict_keys:
            return self.append
        if self.is_empty():
            return lambda rows: self._write(
                self._checked(rows, distinct_keys=True), "append"
            )
        high_water_mark = (
            self.read_partitions(self.partition_values()[-1:])
            .agg(F.max(self._micros))
            .first()[0]
        )
        return partial(
            self.insert_missing, distinct_keys=True, stored_until=high_water_mark
        )

    def merge(self, rows: DataFrame, merge_fn: MergeFunction | None = None) -> None:
        """Upsert rows with unique keys, rewriting only the affected partitions.

        By default a new row replaces the existing row with the same key. ``merge_fn(existing, new)`` overrides this:
        it receives the existing rows of those partitions and the valid new rows, and returns the merged contents.
        """
        with self._located(rows, distinct_keys=True) as (validated_df, partition_stats):
            merged = []
            for status, resolve in (
                (ACCEPTED, merge_fn or self._prefer_new),
                (QUARANTINED, self._prefer_new),
            ):
                if partitions := [
                    p.value for p in partition_stats if p.status == status
                ]:
                    existing_df = self._scan(status, self._in_partitions(partitions))
                    cols = (
                        list(self.spec.columns)
                        if status == ACCEPTED
                        else existing_df.columns
                    )
                    new_df = validated_df.filter(F.col("status") == status)
                    # Rows are validated on ingestion. Existing rows keep their status even if the constraints change.
                    violation = (
                        F.lit(None) if status == ACCEPTED else F.col("violation")
                    )
                    merged.append(
                        self._laid_out(
                            resolve(existing_df.select(*cols), new_df.select(*cols)),
                            violation,
                        )
                    )
            if merged:
                self._write(
                    self.gathered(reduce(DataFrame.unionByName, merged)), "overwrite"
                )

    def compact_into(self, archive: Warehouse, time_range: TimeRange) -> None:
        """Compact the entire partitions overlapping a time range into an archive, leaving this table unchanged.

        Per-batch partitions are merged into a single ``batch=compacted`` partition.
        """
        df = self._scan_both(self._touched_by(time_range))
        if BY_BATCH in self.spec.partitions:
            df = df.withColumn(BY_BATCH.name, F.lit("compacted"))
        archive.table(self.spec.unchecked()).replace(
            self.gathered(df, writers=1), distinct_keys=True
        )

    @property
    def _partition_names(self) -> list[str]:
        return [partition.name for partition in self.spec.partitions]

    @property
    def _time_column(self) -> str | None:
        """The timestamp column the table is partitioned by, if any."""
        source_cols = (partition.source for partition in self.spec.partitions)
        return next(
            (name for name in source_cols if self.spec.columns.get(name) == TIME), None
        )

    @property
    def _is_partitioned_by_key(self) -> bool:
        return (
            len(self.spec.partitions) == 1
            and self.spec.partitions[0].source in self.spec.key
        )

    def _folder(self, status: str) -> str:
        return f"{self.path}/status={status}"

    def _scan(self, status: str, partition_filter: Column | None = None) -> DataFrame:
        """Scan the rows with the given status, optionally filtering on the top-level partition column."""
        return self._open(status, partition_filter).filter(
            ~F.col("violation").eqNullSafe(_PLACEHOLDER)
        )

    def _open(self, status: str, partition_filter: Column | None) -> DataFrame:
        """Scan like :meth:`_scan`, but include placeholder rows."""
        partition_types = {
            partition.name: partition.kind for partition in self.spec.partitions
        }
        schema = build_schema(
            {
                **self.spec.columns,
                "violation": TEXT,
                **self.spec.evidence,
                **partition_types,
            }
        )
        reader = self.spark.read.schema(schema)
        base_path = self._folder(status)
        if partition_filter is None:
            return reader.parquet(base_path)
        # Prune partitions by directory name. Given the base path, Spark would first list every file in the table.
        paths = [
            f"{base_path}/{row.folder}"
            for row in self._first_level(status).filter(partition_filter).collect()
        ]
        return (
            reader.option("basePath", base_path)
            .parquet(*paths)
            .filter(partition_filter)
        )

    def _scan_both(self, partition_filter: Column | None = None) -> DataFrame:
        return self._scan(ACCEPTED, partition_filter).union(
            self._scan(QUARANTINED, partition_filter)
        )

    def _first_level(self, *statuses: str) -> DataFrame:
        """List each top-level partition's directory name (``folder``) and parsed partition value."""
        partition = self.spec.partitions[0]
        dir_names = [
            name
            for status in statuses
            for name in files.list_names(self.spark, self._folder(status))
        ]
        dirs_df = self.spark.tvf.explode(array_literal(dir_names, TEXT)).toDF("folder")
        return dirs_df.withColumn(
            partition.name,
            F.substring_index("folder", "=", -1).try_cast(partition.kind),
        )

    @property
    def _micros(self) -> Column:
        return (
            F.unix_micros(self._time_column)
            if self._time_column
            else F.lit(None).cast("long")
        )

    def _vacate(self, partition_keys: Iterable[tuple[str, object]]) -> None:
        """Clear each given ``(status, partition value)`` that exists by overwriting it with a placeholder row."""
        (partition,) = self.spec.partitions

        def partition_exists(status: str, value: object) -> bool:
            dir_name = (
                f"{partition.name}={_NULL_PARTITION_VALUE if value is None else value}"
            )
            return files.exists(self.spark, f"{self._folder(status)}/{dir_name}")

        if stale_keys := [key for key in partition_keys if partition_exists(*key)]:
            df = self.spark.createDataFrame(
                stale_keys,
                build_schema({"status": TEXT, partition.name: partition.kind}),
            )
            nulls = {
                name: F.lit(None).cast(dtype)
                for name, dtype in {**self.spec.columns, **self.spec.evidence}.items()
            }
            self._write(
                df.withColumns({**nulls, "violation": F.lit(_PLACEHOLDER)}), "overwrite"
            )

    def _touched_by(self, time_range: TimeRange) -> Column:
        partition = self.spec.partitions[0]
        start_filter = F.col(partition.name) >= partition.derive(
            timestamp_literal(time_range.start)
        )
        return (
            start_filter
            if time_range.end is None
            else start_filter
            & (
                F.col(partition.name)
                <= partition.derive(timestamp_literal(time_range.end))
            )
        )

    def _checked(self, rows: DataFrame, distinct_keys: bool = False) -> DataFrame:
        upstream_violation = (
            F.col("violation") if "violation" in rows.columns else F.lit(None)
        )
        violation = F.coalesce(upstream_violation, self.spec.violation)
        if distinct_keys or not self.spec.key:
            return self._laid_out(rows, violation)
        salt = self._lane(violation)
        row_num = F.row_number().over(
            Window.partitionBy(*self.spec.key, salt).orderBy(*self.spec.columns)
        )
        return self._laid_out(
            rows, F.coalesce(violation, F.when(row_num > 1, "repeated_key"))
        )

    def _refusing_repeats(self, df: DataFrame, partition_stats: list[Row]) -> DataFrame:
        """Flag duplicate keys, both within the input and against existing rows, in a single shuffle.

        Rows are range-partitioned by key and the task count scales with the row count, so each task sorts a bounded
        number of rows and writes few files.
        """
        key, is_stored = self.spec.key, F.col("is_stored")
        existing = (
            self._near(partition_stats)
            .filter(F.isnull("violation"))
            .select(*key, F.lit(True).alias("is_stored"))
        )
        # IDs make up most of a key and only compress in the shuffle when equal values are adjacent.
        existing = existing.sortWithinPartitions(
            *sorted(key, key=lambda name: name == self._time_column)
        )
        combined = df.withColumn("lane", self._lane(F.col("violation"))).unionByName(
            existing, allowMissingColumns=True
        )
        num_tasks = max(
            task_count(df.sparkSession),
            sum(p.row_count for p in partition_stats) // _KEYS_PER_TASK,
        )
        row_num = F.row_number().over(
            Window.partitionBy(*key, "lane").orderBy(
                is_stored.desc(), *self.spec.columns
            )
        )
        ranked = combined.repartitionByRange(num_tasks, *key, "lane").withColumn(
            "copy_no", row_num
        )
        violation = F.coalesce(
            "violation", F.when(F.col("copy_no") > 1, "repeated_key")
        )
        return self._laid_out(ranked.filter(is_stored.isNull()), violation)

    def _lane(self, violation: Column) -> Column:
        """Return a salt for rows that are already invalid, such as those with a null ID, to avoid key skew."""
        return F.when(violation.isNotNull(), F.xxhash64(*self.spec.columns))

    def _laid_out(self, rows: DataFrame, violation: Column) -> DataFrame:
        """Project rows to the storage schema: declared columns, violation, evidence, status and partition columns."""
        input_cols = set(rows.columns)
        is_rejected = F.col("violation").isNotNull()
        evidence_cols = [
            F.when(is_rejected, F.col(name) if name in input_cols else None)
            .cast(dtype)
            .alias(name)
            for name, dtype in self.spec.evidence.items()
        ]
        return rows.withColumn("violation", violation.cast(TEXT)).select(
            *(F.col(name).cast(dtype) for name, dtype in self.spec.columns.items()),
            "violation",
            *evidence_cols,
            status_for_violation("violation").alias("status"),
            *(
                partition.value.alias(partition.name)
                for partition in self.spec.partitions
            ),
        )

    @contextmanager
    def _located(
        self, rows: DataFrame, distinct_keys: bool = False
    ) -> Iterator[tuple[DataFrame, list[Row]]]:
        """Validate and cache the rows, then yield them with statistics for each affected partition."""
        if not self._is_partitioned_by_key:
            raise ValueError(
                f"Writing {self.spec.name} by key needs one partition level, derived from its key"
            )
        self.create()
        with cached(self._checked(rows, distinct_keys)) as validated_df:
            grouped = validated_df.groupBy(
                "status", F.col(self._partition_names[0]).alias("value")
            )
            time_bounds = F.min(self._micros).alias("first"), F.max(self._micros).alias(
                "last"
            )
            yield validated_df, grouped.agg(
                *time_bounds, F.count("*").alias("row_count")
            ).collect()

    def _near(self, partition_stats: list[Row]) -> DataFrame:
        """Read the existing rows that could share a key with the input, based on its partitions and time ranges."""
        return self.read_partitions(p.value for p in partition_stats).filter(
            self._in_time_spans(partition_stats)
        )

    def _in_partitions(self, values: Iterable) -> Column:
        column = F.col(self._partition_names[0])
        values = set(values)
        return column.isin(list(values - {None})) | (
            column.isNull() & F.lit(None in values)
        )

    def _in_time_spans(self, partition_stats: list[Row]) -> Column:
        """Build a pushdown predicate that skips files and pages outside the time ranges of the input rows."""
        if len(partition_stats) > _MAX_PUSHDOWN_RANGES or any(
            p.first is None for p in partition_stats
        ):
            return F.lit(True)
        ranges = [
            [F.timestamp_micros(F.lit(bound)) for bound in (p.first, p.last)]
            for p in partition_stats
        ]
        return reduce(
            operator.or_,
            (F.col(self._time_column).between(*bounds) for bounds in ranges),
            F.lit(False),
        )

    def _prefer_new(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return self._join_by_key(existing_df, new_df, "left_anti").unionByName(new_df)

    def _join_by_key(
        self, rows: DataFrame, other_rows: DataFrame, how: str
    ) -> DataFrame:
        join_condition = [
            F.col(f"own.{name}").eqNullSafe(F.col(f"other.{name}"))
            for name in self.spec.key
        ]
        return rows.alias("own").join(other_rows.alias("other"), join_condition, how)

    def _write(self, validated_df: DataFrame, mode: str) -> None:
        self.create()
        partition_cols = ["status", *self._partition_names]
        sorted_df = validated_df.sortWithinPartitions(
            *partition_cols, *filter(None, [self._time_column])
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            # Use a unique staging directory so this write cannot commit files left behind by a crashed one.
            "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31)),
        }
        with overridden(validated_df.sparkSession, WRITE_SETTINGS):
            sorted_df.write.mode(mode).options(**options).partitionBy(
                *partition_cols
            ).parquet(self.path)
