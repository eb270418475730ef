"""Hadoop FileSystem helpers for operations that Spark's readers and writers lack, on any supported file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_scheme(spark: SparkSession, location: str) -> str:
    """Return the URI scheme of a location's file system, such as ``file``, ``hdfs`` or ``s3a``."""
    fs, _ = resolve_path(spark, location)
    return fs.getUri().getScheme()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, path = resolve_path(spark, pattern)
    return bool(fs.globStatus(path))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's entries, non-recursively."""
    fs, path = resolve_path(spark, directory)
    if not fs.exists(path):
        raise FileNotFoundError(f"There is no folder {directory}")
    return [status.getPath().getName() for status in fs.listStatus(path)]


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = resolve_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"Could not create {location}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
