"""Small test datasets. All customers, names and corrupted payloads are synthetic."""

import os
import random
import time
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
MESSAGE_SCHEMA = pa.schema(
    {
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "topic": pa.string(),
        "msg_partition": pa.int32(),
        "msg_offset": pa.int64(),
        "msg_ts": TIMESTAMP_TYPE,
        "ts_type": pa.int32(),
    }
)
SCHEMAS = {
    "calls_topic": MESSAGE_SCHEMA,
    "charge_topic": MESSAGE_SCHEMA,
    "churn_topic": MESSAGE_SCHEMA,
    "partner_calls_topic": MESSAGE_SCHEMA,
    "partner_charge_topic": MESSAGE_SCHEMA,
    "stored_average": pa.schema({"avg_value": pa.float64()}),
    "subscribers": pa.schema(
        {
            "customer_key": pa.string(),
            "full_name": pa.string(),
            "age": pa.int32(),
            "area_code": pa.string(),
            "plan_code": pa.string(),
            "call_quota": pa.int32(),
            "joined_on": pa.date32(),
        }
    ),
    "roster_lines": pa.schema(
        {
            "file_id": pa.int64(),
            "line_no": pa.int64(),
            "delivered_at": TIMESTAMP_TYPE,
            "line_text": pa.string(),
        }
    ),
}


class Message(NamedTuple):
    msg_key: bytes | None
    msg_value: bytes | None
    topic: str
    msg_partition: int
    msg_offset: int
    msg_ts: datetime
    ts_type: int = 0


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_message(
    value: str | bytes | None,
    offset: int = 0,
    key: str | None = "C1",
    ts: str | datetime = "2024-01-15",
    partition: int = 0,
) -> Message:
    """Build a message, with defaults for the fields a test does not set."""
    return Message(
        None if key is None else key.encode(),
        value.encode() if isinstance(value, str) else value,
        "topic",
        partition,
        offset,
        at(ts) if isinstance(ts, str) else ts,
    )


def make_messages(*values: str | bytes | None, start: int = 0) -> list[Message]:
    """Build messages that differ only in payload and offset."""
    return [make_message(value, offset) for offset, value in enumerate(values, start)]


def log(*entries: tuple[str | None, str | None, str]) -> list[Message]:
    """Build messages at consecutive offsets from (key, payload, timestamp in 2024) tuples."""
    return [
        make_message(value, n, key, f"2024-{ts}")
        for n, (key, value, ts) in enumerate(entries)
    ]


def _table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_table_df(
    spark: SparkSession, rows: Iterable[Sequence], table: str = "calls_topic"
) -> DataFrame:
    """Create a DataFrame from the rows, using the schema of the named table."""
    return spark.createDataFrame(_table(rows, SCHEMAS[table]))


def write_topic_file(
    folder: Path, messages: Iterable[Message], age: timedelta | None = None
) -> None:
    """Atomically add a file to an archived topic, backdating its mtime by ``age`` if given."""
    folder.mkdir(parents=True, exist_ok=True)
    file_number = (
        max((int(path.stem) for path in folder.glob("*.parquet")), default=-1) + 1
    )
    temp_path = folder / "_draft"
    pq.write_table(_table(messages, MESSAGE_SCHEMA), temp_path)
    if age is not None:
        os.utime(temp_path, (time.time(), time.time() - age.total_seconds()))
    temp_path.rename(folder / f"{file_number}.parquet")


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a dataset to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(_table(tables.get(name, ()), schema), folder / f"{name}.parquet")
    return str(folder)


UNPARSABLE_PAYLOADS = [
    None,
    b"",
    b" ",
    b";7",
    b"N/A",
    b"day calls",
    b"\xef\xbb\xbf12",
    b"12\xc2\xa0",
    b"\xc3(12;sw01",
    b"\xf0;12",
    b'"12"',
    b"12|sw01|7",
    "１２".encode(),
    b"1 2",
    b"0x10",
    b"12d",
    b".",
    b"-",
    b"inf",
    b"nan",
]
EDGE_CASE_CALLS = [
    b" 42 ",
    b"42\r",
    b"\x0042\n",
    b"42.9",
    b"-7.5",
    b"+42",
    b"42.",
    b"-900",
    b"0",
]
EDGE_CASE_CALLS += [
    b"1000",
    b"1e2",
    b".5",
    b"2147483647",
    b"2147483648",
    b"-2147483648",
]
EDGE_CASE_CALLS += [b"0" * 30 + b"9"]
EDGE_CASE_CHARGES = [
    b" 27.5 ",
    b"27,5",
    b"$27.5",
    b"2.75e+01",
    b".30",
    b"27.",
    b"-26.37",
    b"0",
    b"-0",
]
EDGE_CASE_CHARGES += [
    b"2750",
    b"1e6",
    b"24.41272440944885",
    b"36.61908661417328",
    b"37.5",
    b"25",
]
EDGE_CASE_FLAGS = [
    b"true",
    b"FALSE",
    b"True ",
    b"True;1",
    b"1",
    b"True\xff",
    b"\xef\xbb\xbfTrue",
]
PAYLOAD_SUFFIXES = [
    b"",
    b";sw01;17",
    b";;",
    b";sw\xff; 7.9 ",
    b";sw02;9999999999;" + b'a;"b",\n' * 600,
]

# Six weeks in total, skipping February. Some dates are exactly 1, 7, 30 or 56 days apart.
BOUNDARY_DATES = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-08",
    "2024-01-31",
    "2024-03-01",
    "2024-03-04",
]
TIMESTAMP_DELTAS = [timedelta(0)] * 4 + [
    timedelta(microseconds=1),
    timedelta(hours=1),
    timedelta(days=1),
]
TIMESTAMP_DELTAS += [
    timedelta(days=1, microseconds=1),
    timedelta(hours=23, minutes=59, seconds=59),
]


def generate_edge_case_tables(
    seed: int = 7, num_reports: int = 1500
) -> dict[str, list]:
    """Generate tables with ties, boundary values, malformed data, duplicates, gaps and key skew."""
    rng = random.Random(seed)
    customers = [f"C{number:03d}" for number in range(60)] + [
        "",
        "c001",
        "C001 ",
        "Ünï",
    ]

    def random_key() -> str | None:
        return rng.choices(["WHALE", None, rng.choice(customers)], [33, 7, 60])[0]

    def random_timestamp() -> datetime:
        jitter = (
            timedelta(seconds=rng.randrange(86_400))
            if rng.random() < 0.4
            else timedelta(0)
        )
        return at(rng.choice(BOUNDARY_DATES)) + rng.choice(TIMESTAMP_DELTAS) + jitter

    def random_payload(
        valid: str, edge_cases: list[bytes], suffixes: list[bytes]
    ) -> bytes | None:
        value = rng.choices(
            [valid.encode(), rng.choice(edge_cases), rng.choice(UNPARSABLE_PAYLOADS)],
            [8, 1, 1],
        )[0]
        return None if value is None else value + rng.choice(suffixes)

    calls, charges, flags = [], [], []
    for _ in range(num_reports):
        key, ts, call_count = random_key(), random_timestamp(), rng.randrange(300)
        for _ in range(rng.choices([0, 1, 2], [1, 8, 1])[0]):
            calls.append(
                (
                    key,
                    random_payload(str(call_count), EDGE_CASE_CALLS, PAYLOAD_SUFFIXES),
                    ts,
                )
            )
        for _ in range(rng.choices([0, 1, 2], [1, 8, 1])[0]):
            charge = f"{call_count * 0.2 + rng.uniform(-3, 3):.2f}"
            charges.append(
                (key, random_payload(charge, EDGE_CASE_CHARGES, PAYLOAD_SUFFIXES), ts)
            )
        if rng.random() < 0.5:
            flag = str(rng.random() < 0.3)
            flags.append(
                (
                    random_key(),
                    random_payload(flag, EDGE_CASE_FLAGS, [b""]),
                    random_timestamp(),
                )
            )
    calls += [("WHALE", b"5;sw01", at("2024-01-08"))] * 200 + rng.sample(calls, 60)
    calls += [("EARLY", b"7", at("2023-12-31")), ("STRANGER", b"N/A", at("2024-01-01"))]

    plans = ["basic", "flex", "Flex", "", None]
    areas = ["Z01", "Z02", "z01", "", None]
    subscribers = [
        (
            key,
            rng.choice(["Ada Example", " Bo ", "", None]),
            rng.choice([-1, 0, 9, 10, 34, 57, 119, 120, 999, None]),
            rng.choice(areas),
            rng.choice(plans),
            rng.choice([0, 500, 2_000_000_000, None]),
            rng.choice([date(2015, 5, 1), date(2024, 3, 20), None]),
        )
        for key in [*customers[:50], "", "WHALE", "EARLY", "MUTE"]
    ]
    lines = []
    for file_id in range(6):
        delivered_at = at(rng.choice(["2024-02-01", "2024-02-02"]))
        lines.append(
            (
                file_id,
                1,
                delivered_at,
                rng.choice(["\ufeffName;Age;Customer", "Cy;5;C001"]),
            )
        )
        for line_no in range(2, 40):
            name = rng.choice(["Ada Example", " Dee ", "", '"Eve; Jr"', "Žoë"])
            age = rng.choice(["34", " 007 ", "", "1000", "-1", "3.5", "３４"])
            fields = f"{name};{age};{rng.choice([*customers, ' NEW ', ' '])}"
            invalid_line = rng.choice([None, " \r", "Name;Age;Customer", "a,1,C001"])
            line = rng.choices([fields, fields + "\r", invalid_line], [5, 4, 2])[0]
            lines.append((file_id, line_no, delivered_at, line))
    return {
        "calls_topic": _assign_partitions_and_offsets(calls, rng),
        "charge_topic": _assign_partitions_and_offsets(charges, rng),
        "churn_topic": _assign_partitions_and_offsets(flags, rng),
        "stored_average": [(31.25,)],
        "subscribers": subscribers + subscribers[::5],
        "roster_lines": lines,
    }


def _assign_partitions_and_offsets(
    records: list[tuple], rng: random.Random
) -> list[Message]:
    """Assign partitions and offsets to records, mostly in timestamp order, leaving offset gaps."""
    delays = [timedelta(0)] * 8 + [timedelta(days=2), timedelta(days=45)]
    next_offset = {0: 0, 1: 2**18 - 70, 2: 3_000_000_000, 5: 60}
    messages = []
    for key, value, ts in sorted(records, key=lambda row: row[2] + rng.choice(delays)):
        # Partition 5 has no offset gaps and no March timestamps.
        partition = rng.choice([0, 0, 1, 2, 5] if ts < at("2024-03-01") else [0, 1, 2])
        messages.append(make_message(value, next_offset[partition], key, ts, partition))
        gap = (
            0
            if partition == 5
            else rng.choices([0, 1, 63, 64, 2**19], [200, 2, 1, 1, 1])[0]
        )
        next_offset[partition] += 1 + gap
    return messages
