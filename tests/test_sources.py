"""Test topic sources. No broker is available, so Kafka tests cover only options and columns."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemeter.sources.replay import Replay
from linemeter.sources.topics import (
    MESSAGE_SCHEMA,
    ArchivedTopic,
    KafkaTopic,
    from_kafka_columns,
)
from linemeter.storage.parquet import empty_frame
from linemeter.streaming.suite import AverageThenCounts
from tests.datasets import write_topic_file, make_table_df, make_message, make_messages
from tests.support import assert_rows_equal


def test_kafka_defaults_to_latest_offsets_and_fail_on_data_loss(spark):
    assert KafkaTopic(spark, "broker:9092", "calls").stream_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "calls",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
    }


def test_kafka_options_set_data_loss_starting_offsets_and_rate_limit(spark):
    topic = KafkaTopic(
        spark, "broker:9092", "calls", min_partitions=64, max_offsets_per_trigger=9
    )
    options = topic.stream_options(fail_on_data_loss=False, start={0: 2**33, 2: 7})
    assert json.loads(options["startingOffsets"]) == {
        "calls": {"0": 2**33, "1": -2, "2": 7}
    }
    assert options["failOnDataLoss"] == "false"
    assert (options["minPartitions"], options["maxOffsetsPerTrigger"]) == ("64", "9")


@pytest.mark.parametrize(
    "options", [{}, {"startingOffsets": "latest"}, {"startingTimestamp": "5"}]
)
def test_chained_jobs_read_kafka_from_earliest_offsets(spark, store, options):
    topic = KafkaTopic(
        spark, "broker:9092", "chargedata", options=options | {"minPartitions": "9"}
    )
    for job in AverageThenCounts(topic, store).jobs().values():
        actual = job.topic.stream_options()
        assert (actual["startingOffsets"], actual["minPartitions"]) == ("earliest", "9")
        assert "startingTimestamp" not in actual


def test_kafka_records_map_to_message_schema(spark):
    records_df = empty_frame(
        spark,
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT",
    )
    assert from_kafka_columns(records_df).schema == StructType.fromDDL(MESSAGE_SCHEMA)


def test_archive_streams_bounded_batches_from_starting_offsets(spark, tmp_path):
    for start in (0, 3, 6):
        write_topic_file(tmp_path / "topic", make_messages("a", "b", "c", start=start))
    topic = ArchivedTopic(spark, str(tmp_path / "topic"), max_bytes_per_trigger=1)
    batch_sizes = []
    writer = topic.stream(start={0: 2}).writeStream.trigger(availableNow=True)
    writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count())).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert sorted(batch_sizes) == [1, 3, 3]


def test_missing_archive_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no archive"):
        ArchivedTopic(spark, str(tmp_path / "absent")).stream()


def test_replay_delivers_whole_weeks_in_order(spark, tmp_path):
    days = [
        "2024-01-08",
        "1969-12-25",
        "2024-01-07T23:59:59",
        "2024-01-01",
        "2024-01-14",
    ]
    messages_df = make_table_df(
        spark, [make_message("", offset, ts=day) for offset, day in enumerate(days)]
    )
    replay = Replay.weekly(messages_df.repartition(3), str(tmp_path))
    offset_bitmasks = [
        replay.topic.read().agg(F.sum(F.pow(2, "msg_offset"))).first()[0]
        for _ in replay.deliveries()
    ]
    assert offset_bitmasks == [0b00010, 0b01110, 0b11111]
    assert_rows_equal(replay.topic.read().exceptAll(messages_df), [])
