"""Registry of the streaming jobs that consume a topic, mapping each name to its builder and output table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from loadloom.operators.cleaning import filter_valid_event_times
from loadloom.operators.codec import decode_events
from loadloom.schemas import AGGREGATES, HELD, PAIRS, RAW_READINGS, TableSpec
from loadloom.streaming import landing, monitoring, processor
from loadloom.streaming.runner import StreamJob
from loadloom.streaming.sinks import KeyedTable


@dataclass(frozen=True)
class TopicJob:
    """A job's builder and output table spec. By default the builder takes decoded readings and an allowed lateness."""

    builder: Callable[..., StreamJob]
    spec: TableSpec
    takes_readings: bool = True
    takes_lateness: bool = True

    def build(
        self,
        messages: DataFrame,
        table: KeyedTable,
        lateness: int,
        max_lead: int | None = None,
        **builder_kwargs: int
    ) -> StreamJob:
        """Build the job for a message stream, forwarding ``builder_kwargs`` to its builder.

        Jobs that take ``lateness`` drop readings whose event time is more than ``max_lead`` seconds after arrival.
        """
        input_df = decode_events(messages) if self.takes_readings else messages
        if not self.takes_lateness:
            return self.builder(input_df, table, **builder_kwargs)
        return self.builder(
            filter_valid_event_times(input_df, max_lead),
            table,
            lateness,
            **builder_kwargs
        )


TOPIC_JOBS = {
    "moving_average": TopicJob(processor.moving_average_job, AGGREGATES),
    "pair_table": TopicJob(processor.pair_table_job, PAIRS),
    "sample_hold": TopicJob(processor.sample_hold_job, HELD),
    "pair_join": TopicJob(processor.pair_join_job, processor.READING_PAIRS),
    "live_average": TopicJob(
        processor.live_average_job, processor.LIVE_AGGREGATES, takes_lateness=False
    ),
    "land_raw": TopicJob(
        landing.land_raw_job, RAW_READINGS, takes_readings=False, takes_lateness=False
    ),
    "drop_resent": TopicJob(
        landing.drop_resent_job,
        landing.DISTINCT_READINGS,
        takes_readings=False,
        takes_lateness=False,
    ),
    "forward_fill": TopicJob(
        partial(monitoring.forward_fill_job, tiebreak="avg_cpu"),
        monitoring.FILLED_SERIES,
    ),
    "sessions": TopicJob(monitoring.sessions_job, monitoring.SESSIONS),
    "alerts": TopicJob(monitoring.alerts_job, monitoring.ALERTS),
    "ranking": TopicJob(monitoring.ranking_job, monitoring.RANKING),
}

DASHBOARD_JOBS = ("moving_average", "pair_table", "sample_hold")
