"""Tests for column expressions: payload parsing, UTC periods, quota and charge bands.

All payloads, including the malformed ones, are synthetic.
"""

import math
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from linemeter.functions import periods
from linemeter.functions.literals import is_below_offsets
from linemeter.functions.measures import ChargeBand
from linemeter.functions.payload import fingerprint
from linemeter.operators import bands
from linemeter.operators.records import FULL_CHARGE_RECORD_SCHEMA, parse_records
from linemeter.plans import core
from linemeter.plans.charges import decode_records
from tests.datasets import (
    UNPARSABLE_PAYLOADS,
    at,
    make_table_df,
    make_message,
    make_messages,
)
from tests.support import assert_rows_equal

PADDING_CHARS = "".join(map(chr, range(0x21)))


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parses_calls_and_computes_remaining_quota(any_mode):
    cases = {
        "42": (42, 958),
        "42;x;y": (42, 958),
        " 42 ": (42, 958),
        "42\r": (42, 958),
        "42.9": (42, 958),
        "-7.9": (-7, 1007),
        "0": (0, 1000),
        "1200": (1200, -200),
        "-2147483648": (-2147483648, None),
        "2147483648": (None, None),
        "1e2": (None, None),
        ".5": (None, None),
        "42\x7f": (None, None),
    } | dict.fromkeys(UNPARSABLE_PAYLOADS, (None, None))
    result_df = core.remaining_calls(
        make_table_df(any_mode, make_messages(*cases)), keep=["msg_offset"]
    )
    assert_rows_equal(
        result_df,
        [(offset, *expected) for offset, expected in enumerate(cases.values())],
    )


def test_parses_charges(any_mode):
    cases = {
        "27.64;sw01": 27.64,
        "\t-2.5E+1\n": -25.0,
        ".30": 0.3,
        "7.": 7.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
        "1e999": math.inf,
        "27,64": None,
        "1e": None,
        "0x1p3": None,
    } | dict.fromkeys(UNPARSABLE_PAYLOADS)
    parsed_df = parse_records(
        make_table_df(any_mode, make_messages(*cases)),
        "charge DOUBLE",
        keep=["msg_offset"],
    )
    assert_rows_equal(parsed_df, enumerate(cases.values()))


def test_parsing_random_payloads_matches_python_reference(spark):
    rng = random.Random(1)
    alphabet = "0123456789" * 2 + ".+-eE ;\r\0x"
    payloads = [
        "".join(rng.choices(alphabet, k=rng.randrange(13))) for _ in range(4000)
    ]

    def parse_in_python(payload: str) -> tuple[int | None, float | None]:
        first_field = payload.split(";")[0].strip(PADDING_CHARS)
        int_value = (
            int(first_field.split(".")[0])
            if re.fullmatch(r"[+-]?\d+(\.\d*)?", first_field)
            else None
        )
        is_double = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", first_field)
        fits_int32 = int_value is not None and -(2**31) <= int_value < 2**31
        return int_value if fits_int32 else None, (
            float(first_field) if is_double else None
        )

    calls_df = parse_records(
        make_table_df(spark, make_messages(*payloads)),
        "n INT",
        keep=["msg_offset", "msg_value"],
    )
    parsed_df = parse_records(calls_df, "x DOUBLE", keep=["msg_offset", "n"])
    assert_rows_equal(
        parsed_df,
        [
            (offset, *parse_in_python(payload))
            for offset, payload in enumerate(payloads)
        ],
    )


def test_long_malformed_number_parses_to_null(spark):
    messages_df = make_table_df(spark, make_messages("9" * 500_000 + "x"))
    assert_rows_equal(parse_records(messages_df, "x DOUBLE"), [(None,)])
    assert_rows_equal(parse_records(messages_df, "n INT"), [(None,)])


def test_decode_records_uses_custom_schema_and_separator(spark):
    messages_df = make_table_df(
        spark, make_messages("a||9999999999||x||y", "a;b", "", None, b"\xff||1")
    )
    decoded_df = decode_records(messages_df, "name STRING, n BIGINT", "||")
    assert_rows_equal(
        decoded_df.drop("msg_partition", "customer"),
        [
            (0, 4, "a", 9999999999),
            (1, 1, "a;b", None),
            (2, 1, "", None),
            (3, None, None, None),
            (4, 2, None, 1),
        ],
    )


def test_missing_fields_are_null_and_unsupported_types_raise(spark):
    messages_df = make_table_df(spark, make_messages("1.5"))
    assert_rows_equal(
        parse_records(messages_df, FULL_CHARGE_RECORD_SCHEMA), [(1.5, None, None)]
    )
    with pytest.raises(ValueError, match="day is date"):
        parse_records(messages_df, "day DATE")


def test_fingerprints_are_distinct_and_have_bounded_length(spark):
    payloads = [None, b"", b"x" * 31, b"x" * 32, b"x" * 9000, b"x" * 8999 + b"y"]
    messages_df = make_table_df(spark, make_messages(*payloads))
    fingerprints = [
        row[0] for row in messages_df.select(fingerprint(F.col("msg_value"))).collect()
    ]
    assert len(set(fingerprints)) == len(payloads)
    assert max(len(fp) for fp in fingerprints if fp) == 32


@pytest.mark.parametrize(
    "values, expected",
    [
        (["True", "True", "False", "true", "True ", "True;1", "header", None], (2, 1)),
        (["junk"], (0, 0)),
        ([], (None, None)),
    ],
)
def test_churn_totals_count_only_exact_flag_matches(spark, values, expected):
    assert_rows_equal(
        core.churn_totals(make_table_df(spark, make_messages(*values))), [expected]
    )


CHARGES_AROUND_100 = [
    "120.01",
    "NaN",
    "80",
    "1e2",
    "120",
    "79.99",
    "-5",
    "header",
    "99,5",
    None,
]


def test_unparsable_charges_count_as_below_fixed_band(spark):
    counts_df = core.charge_bands(
        make_table_df(spark, make_messages(*CHARGES_AROUND_100)), mean=100.0
    )
    assert counts_df.collect() == [("Above avg", 2), ("Under avg", 5), ("in avg", 3)]


@pytest.mark.parametrize(
    "baselines, expected",
    [
        ([100.0], (2, 2, 3)),
        ([100.0, 100.0], (4, 4, 6)),
        ([], (0, 0, 0)),
        ([None], (0, 0, 0)),
        ([math.nan], (0, 6, 1)),
        ([-5.0], (7, 1, 0)),
    ],
)
def test_baseline_counts_exclude_unparsable_charges(spark, baselines, expected):
    messages_df = make_table_df(spark, make_messages(*CHARGES_AROUND_100))
    baselines_df = make_table_df(
        spark, [(value,) for value in baselines], "stored_average"
    )
    assert_rows_equal(
        core.charge_counts(messages_df, bands.Baselines.pin(baselines_df)), [expected]
    )


def test_band_filters_split_parsable_charges(spark):
    charges_df = parse_records(
        make_table_df(spark, make_messages("121", "120", "80", "79", "junk")),
        "x DOUBLE",
    )
    band = ChargeBand.scaled(F.lit(100.0))
    assert_rows_equal(bands.above_band(charges_df, F.col("x"), band), [(121.0,)])
    assert_rows_equal(
        bands.within_band(charges_df, F.col("x"), band), [(120.0,), (80.0,)]
    )
    assert_rows_equal(bands.below_band(charges_df, F.col("x"), band), [(79.0,)])


def test_around_and_scaled_bands_round_differently(spark):
    mean = 30.515905511811063
    lower_bounds = (
        spark.range(1)
        .select(ChargeBand.around(mean).low, ChargeBand.scaled(F.lit(mean)).low)
        .first()
    )
    assert lower_bounds == (24.41272440944885, 24.412724409448852)


def test_logs_when_baseline_row_count_is_not_one(spark, caplog):
    bands.Baselines.pin(make_table_df(spark, [(1.0,)], "stored_average"))
    assert not caplog.records
    bands.Baselines.pin(make_table_df(spark, [], "stored_average"))
    assert "holds 0 rows" in caplog.text
    baselines = bands.Baselines.pin(
        spark.range(5000).select(F.col("id").alias("avg_value"))
    )
    assert "holds 5000 rows" in caplog.text
    joined_df = bands.attach_baseline(spark.range(3), baselines)
    assert_rows_equal(
        joined_df,
        [(row_id, float(value)) for row_id in range(3) for value in range(5000)],
    )


def test_periods_use_utc_boundaries(spark):
    timestamps = ["2024-03-31T23:59:59.999999", "2024-04-01", "1969-12-31T23:30"]
    ts = F.col("msg_ts")
    periods_df = make_table_df(
        spark, [make_message("", ts=timestamp) for timestamp in timestamps]
    ).select(
        periods.utc_hour(ts),
        periods.utc_day(ts),
        periods.utc_week(ts),
        periods.utc_month(ts),
    )
    assert_rows_equal(
        periods_df,
        [
            (
                at("2024-03-31T23:00"),
                date(2024, 3, 31),
                date(2024, 3, 25),
                date(2024, 3, 1),
            ),
            (at("2024-04-01"), date(2024, 4, 1), date(2024, 4, 1), date(2024, 4, 1)),
            (
                at("1969-12-31T23:00"),
                date(1969, 12, 31),
                date(1969, 12, 29),
                date(1969, 12, 1),
            ),
        ],
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        periods.timestamp_literal(datetime(2024, 3, 1))


@pytest.mark.parametrize("limits", [{0: 5, 1: 2}, {1: 2, 7: 3}, {}])
def test_offset_limits_match_only_listed_partitions(spark, limits):
    positions = [(partition, offset) for partition in (0, 1, 7) for offset in range(6)]
    messages_df = make_table_df(
        spark,
        [
            make_message("", offset, partition=partition)
            for partition, offset in positions
        ],
    )
    filtered_df = messages_df.where(is_below_offsets(limits)).select(
        "msg_partition", "msg_offset"
    )
    assert_rows_equal(
        filtered_df,
        [(p, offset) for p, offset in positions if offset < limits.get(p, 0)],
    )
