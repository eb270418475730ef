"""Replay stored rows through streaming jobs in time-ordered chunks (deliveries), to backfill or to test a change."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions.clock import MICROS_PER_SECOND, epoch_micros, period_index
from loadloom.operators.codec import parse_messages
from loadloom.operators.ordering import sample_range_boundaries
from loadloom.runtime import scratch_folder, task_count
from loadloom.sources import files
from loadloom.streaming.runner import StreamJob, wait_until_caught_up, run_jobs

# The watermark only advances between batches, so all windows of a delivery are in the state store at once. A larger
# table is therefore split into more deliveries rather than larger ones.
ROWS_PER_TASK = 2_000_000

JobsBuilder = Callable[[DataFrame], Sequence[StreamJob]]


@dataclass(frozen=True)
class Deliveries:
    """Rows split into deliveries at ascending boundaries (``cuts``) of the ``time`` column. Null times come first.

    A delivery may be empty. It contains the given ``columns``, or all columns by default.
    """

    rows: DataFrame
    time: str
    cuts: Sequence[Column]
    columns: Sequence[str] = ("*",)

    @classmethod
    def every(
        cls,
        df: DataFrame,
        time_col: str,
        period: int,
        extra_boundaries: Iterable[datetime] = (),
    ) -> "Deliveries":
        """Create one delivery per non-empty epoch-aligned period, split further at ``extra_boundaries``.

        Use this for jobs whose result depends on the boundaries.
        """
        periods = sorted(
            index
            for (index,) in df.select(period_index(time_col, period))
            .dropna()
            .distinct()
            .collect()
        )
        boundaries = {
            index * period * MICROS_PER_SECOND for index in periods[1:]
        } | set(map(epoch_micros, extra_boundaries))
        return cls(
            df,
            time_col,
            [F.timestamp_micros(F.lit(boundary)) for boundary in sorted(boundaries)],
        )

    @classmethod
    def along(
        cls,
        df: DataFrame,
        time_col: str,
        min_deliveries: int = 2,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> "Deliveries":
        """Create roughly equal deliveries sized to the cluster, for jobs whose result is boundary-independent."""
        times = df.select(F.unix_micros(time_col).alias("micros")).dropna()
        boundaries = sample_range_boundaries(
            times, rows_per_task * task_count(df.sparkSession), min_deliveries
        )
        return cls(
            df,
            time_col,
            [F.timestamp_micros(F.lit(boundary.micros)) for boundary in boundaries],
        )

    @classmethod
    def as_arrived(cls, df: DataFrame, min_deliveries: int = 2) -> "Deliveries":
        """Split readings or messages by ``arrived_at`` using :meth:`along`, reproducing the original late arrivals."""
        return cls.along(df, "arrived_at", min_deliveries)

    @classmethod
    def on_time(cls, readings: DataFrame, min_deliveries: int = 2) -> "Deliveries":
        """Split readings by ``event_time`` using :meth:`along`, so that none arrives late."""
        return cls.along(readings, "event_time", min_deliveries)

    @classmethod
    def messages_on_time(
        cls, messages: DataFrame, min_deliveries: int = 2
    ) -> "Deliveries":
        """Split messages by the event time in their payload, leaving them encoded."""
        # Arrival times are close enough to event times to choose the boundaries, and need no decoding.
        return cls(
            parse_messages(messages),
            "event_time",
            cls.as_arrived(messages, min_deliveries).cuts,
            messages.columns,
        )

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def __iter__(self) -> Iterator[DataFrame]:
        """Yield each delivery using a time-range filter, which can be pushed down to skip the rest of the table."""
        time_col = F.col(self.time)
        for start, end in pairwise([None, *self.cuts, None]):
            past_end = F.lit(False) if end is None else time_col >= end
            in_range = (
                time_col.isNull() | ~past_end
                if start is None
                else (time_col >= start) & ~past_end
            )
            yield self.rows.filter(in_range).select(*self.columns)


@dataclass(frozen=True)
class ReplaySource:
    """A Parquet file source whose ``folder`` starts empty and receives the staged deliveries one at a time."""

    deliveries: Deliveries
    root: str

    @property
    def folder(self) -> str:
        return f"{self.root}/inbox"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"

    def stream(self) -> DataFrame:
        """Read the source folder as a streaming DataFrame."""
        df = self.deliveries.rows.select(*self.deliveries.columns)
        return df.sparkSession.readStream.schema(df.schema).parquet(
            self.folder, recursiveFileLookup=True
        )

    def arrivals(self) -> Iterator[int]:
        """Move one staged delivery into the source folder per iteration, and yield its index."""
        spark = self.deliveries.rows.sparkSession
        for index in range(len(self.deliveries)):
            if files.exists(
                spark, staged_path := f"{self.root}/waiting/delivery={index}"
            ):
                files.move(spark, staged_path, f"{self.folder}/{index}")
            yield index

    def deliver_all(self, queries: Sequence[StreamingQuery]) -> None:
        """Feed the deliveries to running queries, waiting for each one to be processed before sending the next."""
        for _ in self.arrivals():
            wait_until_caught_up(queries)


@contextmanager
def open_inbox(deliveries: Deliveries) -> Iterator[ReplaySource]:
    """Stage all deliveries in a single pass, and yield a replay source that lasts for the ``with`` block."""
    spark = deliveries.rows.sparkSession
    time_col = F.col(deliveries.time)
    delivery_index = F.size(
        F.filter(F.array(*deliveries.cuts), lambda boundary: time_col >= boundary)
    ).alias("delivery")
    with scratch_folder(spark, "replay") as root:
        deliveries.rows.select(*deliveries.columns, delivery_index).write.partitionBy(
            "delivery"
        ).parquet(f"{root}/waiting")
        source = ReplaySource(deliveries, root)
        files.make_folder(spark, source.folder)
        yield source


def replay(deliveries: Deliveries, build: JobsBuilder, restarts: int = 0) -> None:
    """Simulate scheduled runs: after each delivery, the jobs resume from their checkpoints, catch up and stop."""
    with open_inbox(deliveries) as source:
        stream = source.stream()
        for _ in source.arrivals():
            run_jobs(build(stream), source.checkpoints, restarts=restarts)


def replay_live(deliveries: Deliveries, build: JobsBuilder) -> None:
    """Start the jobs on an empty source, feed them deliveries while they run, and stop them once caught up."""
    with open_inbox(deliveries) as source:
        run_jobs(
            build(source.stream()),
            source.checkpoints,
            every=0,
            until=source.deliver_all,
        )
