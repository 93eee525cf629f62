"""Test the standard reports on small synthetic inputs against hand-computed results."""

import math
from datetime import date

from tests.datasets import at, log, make_message, make_messages
from tests.support import assert_rows_equal

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
# Lower and upper bounds of the fixed charge band.
LOW = "24.41272440944885"
HIGH = "36.61908661417328"


def make_subscriber(key, plan=None, area=None, age=None, quota=None) -> tuple:
    return key, None, age, area, plan, quota, None


def test_monthly_quota_is_inclusive_and_does_not_carry_over(report):
    calls = log(
        *(
            ("A", "600", "01-01"),
            ("A", "400.9", "01-31T23:59:59.999999"),
            ("A", "1001", "02-01"),
        ),
        *(("a", "1200", "01-05"), ("a", "-300", "01-02"), ("a", "x", "02-02")),
        (None, "5", "01-01"),
    )
    assert_rows_equal(
        report("customer_monthly_quota", calls_topic=calls),
        [
            ("A", JANUARY, 2, 1000, 0, False),
            ("A", FEBRUARY, 1, 1001, -1, True),
            ("a", JANUARY, 2, 900, 100, False),
        ],
    )


def test_running_balance_orders_by_timestamp_partition_and_offset(report):
    calls = log(("A", "900", "01-09"), ("A", "200", "01-09"), ("A", "1", "01-02"))
    calls += [
        make_message("7", 3, "A", "2024-02-01"),
        make_message("-50", 0, "A", "2024-01-09", partition=1),
    ]
    result_df = report("quota_running_balance", calls_topic=calls)
    assert_rows_equal(
        result_df.select("total_day_calls", "used_so_far", "remaining_calls"),
        [(1, 1, 999), (900, 901, 99), (200, 1101, -101), (-50, 1051, -51), (7, 7, 993)],
    )


def test_unused_quota_does_not_offset_overage_and_zero_quota_is_valid(report):
    usage = {
        "zero": "3",
        "exact": "50",
        "spare": "10",
        "default": "1002",
        "unknown": "1001",
    }
    subscribers = [
        make_subscriber("zero", "p", quota=0),
        *[make_subscriber("exact", "p", quota=50)] * 2,
    ]
    subscribers += [
        make_subscriber("spare", "p", quota=500),
        make_subscriber("default"),
    ]
    calls = log(*((key, value, "01-01") for key, value in usage.items()))
    assert_rows_equal(
        report("quota_use_by_plan", calls_topic=calls, subscribers=subscribers),
        [(JANUARY, "p", 3, 63, 1, 3), (JANUARY, None, 2, 2003, 2, 3)],
    )


def test_top_overage_breaks_ties_by_byte_order_and_limits_to_100(report):
    tied = [(f"C{n:03d}", "1001", "01-01") for n in range(99)]
    calls = log(
        *tied, ("a", "1002", "01-01"), ("Z", "1002", "01-01"), ("Z", "1000", "02-01")
    )
    expected = [
        ("Z", 1002, 2),
        ("a", 1002, 2),
        *((key, 1001, 1) for key, *_ in tied[:98]),
    ]
    result_df = report("top_quota_overage", calls_topic=calls)
    assert_rows_equal(
        result_df, [(JANUARY, rank, *row) for rank, row in enumerate(expected, 1)]
    )


def test_histogram_buckets_floor_positive_and_negative_values(report):
    calls = make_messages("0", "1", "25", "1001", "junk", "-2147483648")
    assert_rows_equal(
        report("remaining_calls_histogram", calls_topic=calls),
        [(-25, 1, 0.25), (975, 2, 0.75), (1000, 1, 1.0), (None, 2, None)],
    )


def test_band_shares_use_inclusive_bounds(report):
    charges = [
        *make_messages("8", "12", "12.01", "7.99", "NaN"),
        make_message("99", 9, ts="2024-02-01"),
    ]
    assert_rows_equal(
        report("charge_band_shares", charge_topic=charges, stored_average=[(10.0,)]),
        [
            (JANUARY, 4, 25.0, 25.0, 50.0),
            (FEBRUARY, 1, 100.0, 0.0, 0.0),
            (None, 5, 40.0, 20.0, 40.0),
        ],
    )


def test_tolerance_sweep_includes_more_charges_as_band_widens(report):
    result_df = report(
        "charge_tolerance_sweep",
        charge_topic=make_messages("48", "88", "107", "126", "131"),
    )
    counts = [(3, 2, 0), (2, 2, 1), *[(2, 1, 2)] * 3, (1, 1, 3), *[(0, 1, 4)] * 4]
    assert_rows_equal(
        result_df, [(5 * step, 100.0, *row) for step, row in enumerate(counts, 1)]
    )


def test_bands_are_per_area_and_unknown_customers_use_null_area(report):
    amounts = [("A", "8"), ("A", "12"), ("B", "10"), (None, "40"), ("stranger", "100")]
    charges = log(*((key, value, "01-01") for key, value in amounts))
    subscribers = [*[make_subscriber("A", area="Z01")] * 2, make_subscriber("B")]
    assert_rows_equal(
        report(
            "charge_counts_vs_area_average",
            charge_topic=charges,
            subscribers=subscribers,
        ),
        [("Z01", 10.0, 0, 0, 2), (None, 50.0, 1, 1, 1)],
    )


def test_moving_average_is_weighted_by_message_count_over_seven_days(report):
    charges = log(("A", "10", "01-01"), ("A", "20", "01-01"), ("A", "60", "01-02"))
    charges.append(make_message("5", 3, ts="2024-01-10"))
    daily_stats = [(2, 15.0, 15.0), (1, 60.0, 30.0), *[(0, None, 30.0)] * 5]
    daily_stats += [(0, None, 60.0), (0, None, None), (1, 5.0, 5.0)]
    result_df = report("charge_moving_average", charge_topic=charges)
    assert_rows_equal(
        result_df, [(date(2024, 1, n), *row) for n, row in enumerate(daily_stats, 1)]
    )


def test_percentiles_use_nearest_rank_without_interpolation(report):
    charges = make_messages(*map(str, range(20, 0, -1)), "Infinity")
    charges += [
        make_message(v, n, ts="2024-02-01") for n, v in enumerate(["-1", "7", "7"], 30)
    ]
    assert_rows_equal(
        report("charge_percentiles", charge_topic=charges),
        [
            (JANUARY, 20, 5.0, 10.0, 15.0, 19.0, 20.0),
            (FEBRUARY, 3, -1.0, 7.0, 7.0, 7.0, 7.0),
        ],
    )


def test_charge_per_call_uses_only_days_with_calls_and_charges(report):
    calls = log(
        *(
            ("A", "1", "01-01"),
            ("A", "1", "01-02"),
            ("A", "1", "01-02T09:00"),
            ("A", "3", "01-03"),
        ),
        *(("A", "99", "01-04"), ("B", "0", "01-01"), ("B", "0", "01-02")),
    )
    charges = log(
        *(("A", "2", "01-01"), ("A", "6", "01-02T23:00"), ("A", "4", "01-03")),
        *(("B", "1", "01-01"), ("B", "2", "01-02")),
    )
    tables = {
        "calls_topic": calls,
        "charge_topic": charges,
        "subscribers": [make_subscriber("A", "p")],
    }
    result_df = report("charge_per_call_by_plan", **tables)
    assert_rows_equal(result_df, [("p", 3, 2.0, 0.5), (None, 2, None, None)])


def test_churn_by_band_uses_latest_flag_and_mean_charge(report):
    just_above_high = repr(math.nextafter(float(HIGH), math.inf))
    amounts = [
        ("low", LOW),
        ("high", HIGH),
        ("over", just_above_high),
        ("mixed", "0"),
        ("mixed", "40"),
    ]
    charges = log(
        *((key, value, "01-01") for key, value in [*amounts, ("unflagged", "1")])
    )
    flags = log(
        *(
            ("low", "True", "01-09"),
            ("low", "False", "01-02"),
            ("over", "True", "01-01"),
        ),
        *(
            ("high", "True", "01-01"),
            ("high", "False", "01-01"),
            ("high", "true", "01-05"),
        ),
        *(("mixed", "False", "01-01"), ("idle", "True", "01-01")),
    )
    assert_rows_equal(
        report("churn_rate_by_charge_band", charge_topic=charges, churn_topic=flags),
        [
            *(("in avg", 2, 1, 0.5), ("Above avg", 1, 1, 1.0)),
            *(("Under avg", 1, 0, 0.0), ("no charge", 1, 1, 1.0)),
        ],
    )


def test_segments_distinguish_null_values_from_subtotals(report):
    subscribers = [
        *[make_subscriber("A", "p", age=119)] * 2,
        make_subscriber("B", "p", age=120),
        make_subscriber("C"),
    ]
    flags = log(
        ("A", "True", "01-01"), ("B", "False", "01-01"), ("stranger", "True", "01-01")
    )
    groups = {"": None, "plan": "p", "area": None, "plan+area": "p"}
    expected = [
        (name or "all", plan, None, None, 2, 1, 0.5) for name, plan in groups.items()
    ]
    for name, plan in groups.items():
        age_grouping = f"{name}+age".lstrip("+")
        expected += [
            (age_grouping, plan, None, 110, 1, 1, 1.0),
            (age_grouping, plan, None, None, 1, 0, 0.0),
        ]
    assert_rows_equal(
        report("churn_rate_by_segment", churn_topic=flags, subscribers=subscribers),
        expected,
    )


def test_usage_before_churn_respects_exact_week_boundaries(report):
    flags = log(("A", "True", "03-01"), ("A", "False", "03-02"), ("A", "True", "03-20"))
    calls = log(
        *(
            ("A", "999", "03-01"),
            ("A", "10", "02-29T23:59:59.999999"),
            ("A", "20", "02-23"),
        ),
        *(
            ("A", "7", "02-22T23:59:59.999999"),
            ("A", "8", "01-05"),
            ("B", "999", "02-28"),
        ),
        ("A", "999", "01-04T23:59:59.999999"),
    )
    result_df = report("usage_before_churn", calls_topic=calls, churn_topic=flags)
    assert_rows_equal(result_df, [(1, 1, 2, 15.0), (2, 1, 1, 7.0), (8, 1, 1, 8.0)])


def test_profile_includes_customers_from_every_source(report):
    result_df = report(
        "customer_profile",
        calls_topic=log(
            *[("A", "4", "01-01")] * 2, ("junk", "x", "01-01"), (None, "1", "01-01")
        ),
        charge_topic=log(
            ("A", "20", "01-01"), ("A", "40", "01-02"), ("A", "NaN", "01-03")
        ),
        churn_topic=log(
            ("A", "True", "01-02"), ("A", "False", "01-01"), ("a", "False", "01-01")
        ),
        subscribers=[*[make_subscriber("A", "p", age=30)] * 2, make_subscriber("mute")],
    )
    assert_rows_equal(
        result_df,
        [
            ("A", True, "p", 30, 8, 30.0, "in avg", True),
            ("a", False, *[None] * 5, False),
            ("junk", False, *[None] * 6),
            ("mute", True, *[None] * 6),
        ],
    )


def test_padded_and_empty_keys_are_unknown_customers(report):
    result_df = report(
        "unknown_customers",
        calls_topic=log(
            ("A", "1", "01-01"), *[("A ", "x", "01-05")] * 2, (None, "1", "01-01")
        ),
        charge_topic=log(("", "1", "01-02")),
        churn_topic=log(("A ", "True", "01-03")),
        subscribers=[make_subscriber("A")] * 2,
    )
    assert_rows_equal(
        result_df,
        [
            ("A ", 2, 0, 1, at("2024-01-03"), at("2024-01-05")),
            ("", 0, 1, 0, at("2024-01-02"), at("2024-01-02")),
        ],
    )


def test_silent_customers_are_inactive_over_30_days_and_not_churned(report):
    calls = log(
        *((None, "1", "02-01"), ("exact", "junk", "01-02"), ("left", "1", "01-01")),
        *(("over", "1", "01-01T23:59:59.999999"), ("back", "1", "01-01")),
    )
    flags = log(
        ("left", "True", "01-05"), ("back", "False", "01-09"), ("back", "True", "01-05")
    )
    subscribers = [
        make_subscriber(key, "p")
        for key in ("exact", "over", "over", "left", "back", "never")
    ]
    assert_rows_equal(
        report(
            "silent_customers",
            calls_topic=calls,
            churn_topic=flags,
            subscribers=subscribers,
        ),
        [
            ("over", "p", at("2024-01-01T23:59:59.999999"), 30),
            ("back", "p", at("2024-01-01"), 31),
            ("never", "p", None, None),
        ],
    )


def test_one_message_can_count_as_keyless_malformed_and_duplicate(report):
    calls = log(
        *[(None, None, "01-01")] * 3, ("A", "1", "01-01"), ("A", "1;x", "01-01")
    )
    result_df = report(
        "topic_health_daily",
        calls_topic=calls,
        charge_topic=log(("A", "NaN", "01-01T23:59:59"), ("", "1e2", "01-02")),
        churn_topic=log(("A", "True;1", "01-01"), ("a", "True", "01-01")),
    )
    assert_rows_equal(
        result_df,
        [
            ("calls_topic", JANUARY, 5, 3, 1, 3, 2),
            ("charge_topic", JANUARY, 1, 0, 1, 1, 0),
            ("charge_topic", date(2024, 1, 2), 1, 0, 1, 0, 0),
            ("churn_topic", JANUARY, 2, 0, 2, 1, 0),
        ],
    )


def test_hour_and_day_lateness_thresholds_are_exclusive(report):
    times = ["03", "03", "02T23:00", "02", "01T23:59:59.999999"]
    calls = [
        *log(*((None, None, f"01-{time}") for time in times)),
        make_message("", 9, partition=1),
    ]
    assert_rows_equal(
        report("late_message_report", calls_topic=calls),
        [
            ("calls_topic", 0, 5, 3, 2, 1, 86_400_000_001),
            ("calls_topic", 1, 1, 0, 0, 0, 0),
        ],
    )


def test_reconciliation_compares_counts_not_values(report):
    calls = log(
        *[("A", "2", "01-01")] * 2, ("A", "9", "01-02"), ("B", "5", "01-01T23:59:59")
    )
    charges = log(
        ("A", "1.5", "01-01"),
        ("A", "0", "01-02"),
        ("B", "3", "01-02"),
        ("B", "NaN", "01-01"),
    )
    assert_rows_equal(
        report("reconcile_calls_with_charges", calls_topic=calls, charge_topic=charges),
        [
            ("A", JANUARY, 2, 1, 4, 1.5, "count_differs"),
            ("B", JANUARY, 1, 0, 5, None, "no_charge"),
            ("B", date(2024, 1, 2), 0, 1, None, 3.0, "no_calls"),
        ],
    )
