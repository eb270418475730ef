"""Publish a recorded trace as messages for the streaming jobs to consume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.codec import clean_trace, encode_events
from loadloom.operators.sampling import (
    SAMPLE_SIZE,
    get_cohort_readings,
    sample_per_tick,
)
from loadloom.operators.ticks import TICK_LIMIT, rank_ticks, rebase_time
from loadloom.runtime import materialize, materialize_with_metrics
from loadloom.sources.topics import Topic
from loadloom.sources.trace_files import read_trace_lines


def publish_trace_files(
    spark: SparkSession,
    trace_dir: str,
    topic: Topic,
    base_time: int,
    ticks: int | None = TICK_LIMIT,
    sample_size: int | None = SAMPLE_SIZE,
    header: bool = True,
    **options,
) -> DataFrame:
    """Parse a directory of trace files once and pass the valid rows to :func:`publish_trace`."""
    trace = materialize(clean_trace(read_trace_lines(spark, trace_dir, header)))
    return publish_trace(trace, topic, base_time, ticks, sample_size, **options)


def publish_trace(
    trace: DataFrame,
    topic: Topic,
    base_time: int,
    ticks: int | None = TICK_LIMIT,
    sample_size: int | None = SAMPLE_SIZE,
    seed: int = 0,
    stable_cohort: bool = False,
    ticks_per_send: int | None = None,
) -> DataFrame:
    """Publish a sample of the first ``ticks`` ticks, timestamped one second apart from epoch second ``base_time``.

    Pass None to disable the tick limit or sampling. Tasks publish in parallel with no ordering guarantee, which suits
    consumers that start afterwards. For a running consumer, set ``ticks_per_send`` to at most its allowed
    lateness: ticks are then published in ordered batches of that size, so none arrives late.

    Returns the ``message_count`` per tick in time order, from counts materialized before publishing starts.
    """
    ranked, metrics = materialize_with_metrics(
        rank_ticks(trace, ticks), last=F.max("trace_time")
    )
    trace = trace.filter(F.col("trace_time") <= metrics["last"])
    report = ranked.withColumn(
        "message_count", F.least("tick_size", F.lit(sample_size))
    )
    if sample_size is not None and stable_cohort:
        trace = materialize(get_cohort_readings(trace, sample_size, seed))
        counts = trace.groupBy("trace_time").agg(F.count("*").alias("message_count"))
        report = materialize(ranked.join(counts, "trace_time"))
    elif sample_size is not None:
        trace = sample_per_tick(trace, sample_size, seed)
    events = encode_events(rebase_time(trace, base_time, ticks=ranked))
    if ticks_per_send is None:
        topic.publish(events)
    else:
        _publish_in_order(events, topic, base_time, ticks_per_send)
    event_time = F.timestamp_seconds(base_time + F.col("tick_rank")).alias("event_time")
    return report.select("trace_time", event_time, "message_count").orderBy(
        "trace_time"
    )


def _publish_in_order(
    events: DataFrame, topic: Topic, first_second: int, batch_seconds: int
) -> None:
    # Materialize in time order so that each batch's filter can skip nearly all the data.
    events = materialize(events.orderBy("event_time", "vm_id"))
    last_second = events.agg(F.max("event_time")).first()[0]
    if last_second is not None:
        for start in range(first_second, last_second + 1, batch_seconds):
            topic.publish(
                events.filter(
                    F.col("event_time").between(start, start + batch_seconds - 1)
                )
            )
