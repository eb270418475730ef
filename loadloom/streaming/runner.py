"""Start streaming jobs from their checkpoints and await termination."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions.clock import format_interval
from loadloom.runtime import overridden, task_count
from loadloom.sources import files

_LOG = logging.getLogger(__name__)
_STREAMING = "org.apache.spark.sql.execution.streaming"

# Defaults for a job's own session; settings made by the caller take precedence.
STREAM_SETTINGS = {
    # Keep state on disk and checkpoint it incrementally, so a large fleet or backlog does not exhaust the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows costs a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume VM's readings into session windows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted file system Hadoop already keeps checksums, and its default rename spawns a process per file.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch and its metadata, as passed to a sink.

    ``number`` is the batch id, starting at 0 for each ``checkpoint``. ``label`` is also unique across checkpoints.
    Both are stable across retries. ``may_repeat`` marks the first batch of a run, the only one that can be a retry.
    """

    rows: DataFrame
    number: int
    label: str
    may_repeat: bool
    checkpoint: str


Sink = Callable[[Batch], None]
WaitFunction = Callable[[Sequence[StreamingQuery]], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its sink. An error in the sink fails the job before the batch is committed."""

    name: str
    rows: DataFrame
    sink: Sink

    def start(self, checkpoints: str, every: int | None = None) -> StreamingQuery:
        """Start the query, resuming from ``checkpoints/<name>`` if it exists.

        ``every`` is the trigger interval in seconds. If it is None, the job processes the available input and stops.
        """
        spark, checkpoint = self.rows.sparkSession, f"{checkpoints}/{self.name}"
        is_first_batch = True

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal is_first_batch
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.sink(
                Batch(
                    batch_df,
                    batch_id,
                    f"{query_id}_{batch_id}",
                    is_first_batch,
                    checkpoint,
                )
            )
            is_first_batch = False

        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": format_interval(every)}
        )
        writer = self.rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
        with overridden(spark, _get_missing_defaults(spark, checkpoint)):
            return writer.start(queryName=checkpoint, checkpointLocation=checkpoint)


def _get_missing_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    defaults = {
        **STREAM_SETTINGS,
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    if files.get_scheme(spark, checkpoint) == "file":
        defaults |= MOUNTED_CHECKPOINT_SETTINGS
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def _managed_queries(
    jobs: Sequence[StreamJob], checkpoints: str, every: int | None = None
) -> Iterator[list[StreamingQuery]]:
    """Run jobs concurrently and stop them all when the ``with`` block exits, even on error."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(checkpoints, every))
            stack.callback(queries[-1].stop)
        yield queries


def all_ended(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, and raise as soon as one fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]


def wait_until_caught_up(queries: Sequence[StreamingQuery]) -> None:
    """Wait until all queries have processed the available input."""
    for query in queries:
        query.processAllAvailable()


def run_jobs(
    jobs: Sequence[StreamJob],
    checkpoints: str,
    every: int | None = None,
    restarts: int = 0,
    until: WaitFunction = all_ended,
) -> None:
    """Run jobs concurrently, and stop them when ``until`` returns (by default, when all have terminated).

    If one job fails, the others are stopped and all are restarted from their checkpoints, up to ``restarts`` times;
    after that the error is raised.
    """
    for restarts_left in range(restarts, -1, -1):
        try:
            with _managed_queries(jobs, checkpoints, every) as queries:
                until(queries)
            return
        except StreamingQueryException:
            if not restarts_left:
                raise
            _LOG.warning(
                "A stream job failed; resuming from saved progress in %s", checkpoints
            )
