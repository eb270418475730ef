"""Progress logging for streaming queries."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

_LOG = logging.getLogger(__name__)


class ProgressLogListener(StreamingQueryListener):
    """Logs one line per micro-batch, and warns when the watermark drops late rows, which Spark does silently.

    Register it with ``spark.streams.addListener(ProgressLogListener())``.
    """

    def __init__(self) -> None:
        self._names = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._names[event.runId] = event.name
        _LOG.info("%s started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        _LOG.info(
            "%s finished batch %d in %d ms",
            progress.name,
            progress.batchId,
            progress.batchDuration,
        )
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            _LOG.warning(
                "%s dropped %d updates to closed windows in batch %d",
                progress.name,
                dropped_count,
                progress.batchId,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        _LOG.info(
            "%s %s",
            self._names.pop(event.runId, event.id),
            "failed" if event.exception else "stopped",
        )
