"""Helpers for Spark sessions, temporary config overrides, and intermediate results on shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from loadloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.loadloom.run.dir"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "loadloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Set master and sizing via ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that AQE cannot resize: the configured value, or one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def shared_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the folder that every executor can reach, named by ``spark.checkpoint.dir``."""
    parent = spark.conf.get(_RUN_FOLDER_SETTING, None) or _application_folder(spark)
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


def _application_folder(spark: SparkSession) -> str:
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or _fallback_folder(spark)
    return f"{root.rstrip('/')}/loadloom/{spark.sparkContext.applicationId}"


def _fallback_folder(spark: SparkSession) -> str:
    """Return the SparkContext checkpoint directory. If unset, create a temporary one in local mode, else raise."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadloom-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a unique directory on shared storage and delete it on exit."""
    directory = shared_path(spark, purpose)
    files.make_folder(spark, directory)
    try:
        yield directory
    finally:
        _remove_own_folder(spark, directory)


@contextmanager
def recovery_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under ``parent``. It is deleted on success and kept for recovery on failure."""
    directory = f"{parent}/{uuid.uuid4().hex}"
    files.make_folder(spark, directory)
    yield directory
    _remove_own_folder(spark, directory)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """Redirect a ``with`` block's intermediate results to one scratch directory, which is deleted on exit.

    DataFrames created in the block may read from that directory, so they must be written or collected before it exits.
    """
    with scratch_folder(spark, "run") as directory, overridden(
        spark, {_RUN_FOLDER_SETTING: directory}
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Partitions lost to executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage, or to a ``path`` that does not exist yet, and read them back.

    This truncates the lineage, survives executor loss, and gives the planner an actual size for choosing joins.
    """
    spark = rows.sparkSession
    path = path or shared_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the global aggregates in ``metrics`` in the same pass."""
    if not metrics:
        return materialize(rows, path), {}
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        path,
    )
    return result_df, observation.get


class IterationCheckpointer:
    """Checkpoints an iterative job's state. Only the latest iteration is kept, so each must be self-contained."""

    def __init__(self) -> None:
        self._newest: str | None = None

    def store(self, state: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint ``state`` with :func:`materialize_with_metrics`, then delete the previous checkpoint."""
        spark = state.sparkSession
        previous_path = self._newest
        path = shared_path(spark, "pass")
        result = materialize_with_metrics(state, path, **metrics)
        self._newest = path
        if previous_path:
            _remove_own_folder(spark, previous_path)
        return result


def _remove_own_folder(spark: SparkSession, directory: str) -> None:
    fs, path = files.resolve_path(spark, directory)
    fs.delete(path, True)
