"""Message topics backed by Kafka, or by a directory when no broker is available.

All implementations read ``(partition_id, msg_offset, arrived_at, payload)`` and publish the ``payload`` column,
unkeyed and compressed. ``subscribe`` takes the ``checkpoint_dir`` used by the consuming jobs.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from loadloom.runtime import task_count
from loadloom.schemas import MESSAGE_FIELDS, build_schema
from loadloom.sources import files

# Producer batching: compression, bytes per batch, and milliseconds to wait for a batch to fill.
_PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "5",
}

# Identify a file by hashing its path. Strip the scheme, which batch and streaming readers format differently.
_FILE_ID_SQL = (
    "xxhash64(trim(LEADING '/' FROM substring_index(_metadata.file_path, ':', -1)))"
)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires the ``spark-sql-kafka-0-10_2.13`` package.

    ``options`` are passed to Spark's connector and override the defaults.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str | None = None
    ) -> DataFrame:
        """Stream messages from the latest offset, or resume from a checkpoint, without failing on data loss."""
        options = self._consumer_options(
            spark, startingOffsets="latest", failOnDataLoss="false"
        )
        return self._as_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the broker."""
        return self._as_messages(
            spark.read.format("kafka").options(**self._consumer_options(spark)).load()
        )

    def publish(self, events: DataFrame) -> None:
        """Publish payloads with at-least-once delivery: a retried task resends its messages."""
        options = self._options({"topic": self.name, **_PRODUCER_OPTIONS})
        events.select(F.col("payload").alias("value")).write.format("kafka").options(
            **options
        ).mode("append").save()

    def _consumer_options(self, spark: SparkSession, **defaults: str) -> dict[str, str]:
        # ``minPartitions`` splits a large topic partition into offset ranges that are read and decoded in parallel.
        return self._options(
            {
                "subscribe": self.name,
                "minPartitions": str(task_count(spark)),
                **defaults,
            }
        )

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @staticmethod
    def _as_messages(raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            F.col("partition").cast("long").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").alias("payload"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of gzip files, one payload per line. Partition IDs and offsets are null."""

    path: str
    from_latest: bool = False

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str | None = None
    ) -> DataFrame:
        """Stream messages, starting with the existing files unless ``from_latest`` is set.

        ``from_latest`` skips the files present at the first subscription, regardless of their timestamps. That set
        is persisted in ``checkpoint_dir``, so files that arrive during downtime are still read after a restart.
        """
        files.make_folder(spark, self.path)
        raw_df = self._open(spark.readStream)
        if self.from_latest and (backlog_ids := self._backlog(spark, checkpoint_dir)):
            # A metadata-only predicate prunes the file listing, so backlog files are never opened.
            raw_df = raw_df.filter(
                f"{_FILE_ID_SQL} NOT IN ({', '.join(map(str, backlog_ids))})"
            )
        return self._as_messages(raw_df)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the directory."""
        return self._as_messages(self._open(spark.read))

    def publish(self, events: DataFrame) -> None:
        """Append the payloads as new files."""
        events.select("payload").write.mode("append").text(
            self.path, compression="gzip"
        )

    def _backlog(self, spark: SparkSession, checkpoint_dir: str | None) -> list[int]:
        """Return the IDs of the files that existed at the first subscription."""
        ids_df = spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).selectExpr(f"{_FILE_ID_SQL} AS id")
        if checkpoint_dir is not None:
            if not files.exists(spark, backlog_path := f"{checkpoint_dir}/backlog"):
                ids_df.write.parquet(
                    staging_path := f"{backlog_path}-{uuid.uuid4().hex}"
                )
                files.move(spark, staging_path, backlog_path)
            ids_df = spark.read.schema(ids_df.schema).parquet(backlog_path)
        return [row.id for row in ids_df.collect()]

    def _open(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.text(self.path)

    @staticmethod
    def _as_messages(raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            F.lit(None).cast("long").alias("partition_id"),
            F.lit(None).cast("long").alias("msg_offset"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").cast("binary").alias("payload"),
        )


class RecordedTopic(FolderTopic):
    """A topic backed by Parquet files of full broker records: binary payloads, offsets and arrival times."""

    def publish(self, events: DataFrame) -> None:
        """Append messages as new files. ``arrived_at`` defaults to the current time, other missing columns to null."""
        defaults = {
            name: F.current_timestamp() if name == "arrived_at" else F.lit(None)
            for name in MESSAGE_FIELDS
        }
        columns = defaults | {name: F.col(name) for name in events.columns}
        messages = events.select(
            *(
                columns[name].cast(dtype).alias(name)
                for name, dtype in MESSAGE_FIELDS.items()
            )
        )
        messages.write.mode("append").parquet(self.path)

    def _open(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.schema(build_schema(MESSAGE_FIELDS)).parquet(
            self.path, recursiveFileLookup=True
        )

    @staticmethod
    def _as_messages(raw_df: DataFrame) -> DataFrame:
        return raw_df.select(*MESSAGE_FIELDS)


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return the topic at ``kafka://host:port[,host:port...]/name[?option=value&...]``.

    Any other address is treated as a directory. Append ``?from=latest`` to skip its existing files when subscribing.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(
            address.removesuffix("?from=latest"),
            from_latest=address.endswith("?from=latest"),
        )
    location, _, query_string = address.removeprefix("kafka://").partition("?")
    servers, _, name = location.partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://servers/topic, got kafka://{location}")
    return KafkaTopic(servers, name, dict(parse_qsl(query_string)))
