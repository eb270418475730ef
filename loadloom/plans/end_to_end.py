"""End-to-end pipeline: publish trace files as messages, stream moving averages into a table and rank the VMs."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators.codec import decode_events
from loadloom.operators.panels import summarise_top_vms
from loadloom.plans.publish import publish_trace_files
from loadloom.schemas import AGGREGATES
from loadloom.sources.topics import FolderTopic
from loadloom.sources.warehouse import Warehouse
from loadloom.streaming.processor import moving_average_job
from loadloom.streaming.runner import run_jobs


def rank_trace_files(
    spark: SparkSession,
    trace_dir: str,
    output_dir: str,
    base_time: int,
    ticks: int | None = None,
    sample_size: int | None = None,
) -> DataFrame:
    """Replay the files in ``trace_dir`` through the moving-average stream and return the top VMs by CPU.

    The topic, checkpoints and table are written under ``output_dir``, which should be a new directory.
    """
    topic = FolderTopic(f"{output_dir}/topic")
    table = Warehouse(spark, f"{output_dir}/tables").table(AGGREGATES)
    publish_trace_files(spark, trace_dir, topic, base_time, ticks, sample_size)
    run_jobs(
        [moving_average_job(decode_events(topic.subscribe(spark)), table)],
        f"{output_dir}/checkpoints",
    )
    return summarise_top_vms(table.read())
