"""A fake of Spark's Kafka connector, for testing the jobs' Kafka code path without a broker.

It has the connector's schema and follows the documented behaviour of ``startingOffsets`` and
``failOnDataLoss``. The bootstrap servers option points to a folder of Parquet files for each topic.
"""

import json
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)


class FolderConnector(DataSource):
    def schema(self):
        return (
            "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
            "timestamp TIMESTAMP, timestampType INT"
        )

    def reader(self, schema):
        return _BatchLogReader(self.options)

    def streamReader(self, schema):
        return _StreamLogReader(self.options)


class _BaseLogReader:
    def __init__(self, options):
        self.options = options

    def records(self):
        folder = Path(
            self.options["kafka.bootstrap.servers"], self.options["subscribe"]
        )
        return [
            row
            for path in folder.glob("*.parquet")
            for row in pq.read_table(path).to_pylist()
        ]

    def read(self, partition):
        return (tuple(record.values()) for record in partition.value)


class _BatchLogReader(_BaseLogReader, DataSourceReader):
    def partitions(self):
        return [InputPartition(self.records())]


class _StreamLogReader(_BaseLogReader, DataSourceStreamReader):
    def initialOffset(self):
        earliest = dict(
            sorted(map(_get_partition_offset, self.records()), reverse=True)
        )
        starting = self.options.get("startingOffsets", "latest")
        latest = self.latestOffset()
        if starting in ("earliest", "latest"):
            return earliest if starting == "earliest" else latest
        requested_offsets = json.loads(starting)[self.options["subscribe"]]
        if requested_offsets.keys() != latest.keys():
            raise ValueError("specific offsets must name all partitions")
        return {
            p: {-2: earliest[p], -1: latest[p]}.get(n, n)
            for p, n in requested_offsets.items()
        }

    def latestOffset(self):
        return {
            p: offset + 1
            for p, offset in sorted(map(_get_partition_offset, self.records()))
        }

    def partitions(self, start, end):
        records, splits = self.records(), []
        for partition, end_offset in end.items():
            by_offset = {
                r["msg_offset"]: r
                for r in records
                if _get_partition_offset(r)[0] == partition
            }
            start_offset, fail_on_data_loss = (
                start.get(partition, 0),
                self.options["failOnDataLoss"] == "true",
            )
            if fail_on_data_loss and start_offset < min(by_offset, default=end_offset):
                raise LookupError(
                    f"partition {partition} no longer has offset {start_offset}"
                )
            splits.append(
                InputPartition(
                    [
                        by_offset[n]
                        for n in sorted(by_offset)
                        if start_offset <= n < end_offset
                    ]
                )
            )
        return splits


def _get_partition_offset(record):
    return str(record["msg_partition"]), record["msg_offset"]
