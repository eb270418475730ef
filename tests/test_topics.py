"""Tests for topic URI parsing and calls to Spark's Kafka connector. The connector is mocked, so no broker is needed."""

from unittest.mock import MagicMock

import pytest

from loadloom.schemas import INTEGER, MESSAGE_FIELDS, SMALL_INTEGER, TIME, build_schema
from loadloom.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import T0, create_df, to_sorted_tuples


def test_open_topic_parses_uris():
    assert open_topic("kafka://one:9092,two:9092/cpu") == KafkaTopic(
        "one:9092,two:9092", "cpu"
    )
    assert open_topic("kafka://one/cpu?startingOffsets=earliest").options == {
        "startingOffsets": "earliest"
    }
    assert open_topic("hdfs:///topics/cpu") == FolderTopic("hdfs:///topics/cpu")
    assert open_topic("topic?from=latest") == FolderTopic("topic", from_latest=True)
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_subscribe_starts_at_latest_offset_and_tolerates_data_loss(spark):
    kafka_fields = {
        "partition": SMALL_INTEGER,
        "offset": INTEGER,
        "timestamp": TIME,
        "value": MESSAGE_FIELDS["payload"],
    }
    mock_spark = MagicMock(conf=spark.conf)
    mock_options = mock_spark.readStream.format("kafka").options
    mock_options.return_value.load.return_value = create_df(
        spark, kafka_fields, [(3, 7, T0, b"{}")]
    )
    messages = KafkaTopic(
        "broker:9092", "cpu", {"maxOffsetsPerTrigger": "5"}
    ).subscribe(mock_spark)
    assert messages.schema == build_schema(MESSAGE_FIELDS) and to_sorted_tuples(
        messages
    ) == [(3, 7, 0, b"{}")]
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "cpu",
        "minPartitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
    }


def test_publish_sends_unkeyed_compressed_values(spark):
    mock_events = MagicMock()
    KafkaTopic("broker:9092", "cpu", {"kafka.linger.ms": "50"}).publish(mock_events)
    assert [str(column) for column in mock_events.select.call_args.args] == [
        "Column<'payload AS value'>"
    ]
    mock_format = mock_events.select.return_value.write.format
    mock_format.assert_called_once_with("kafka")
    assert mock_format.return_value.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "cpu",
        "kafka.compression.type": "gzip",
        "kafka.batch.size": "16384",
        "kafka.linger.ms": "50",
    }
    mock_format.return_value.options.return_value.mode(
        "append"
    ).save.assert_called_once_with()
