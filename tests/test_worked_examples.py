"""Report tests for ties and boundary values, using synthetic messages and hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from linemeter.defaults import MEAN_CHARGE
from tests.datasets import at, log, make_message, make_messages
from tests.support import assert_rows_equal

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def test_survival_curve_censors_retained_customers_at_last_flag(report):
    flags = log(
        *(
            ("A", "False", "01-01T23:00"),
            ("A", "True", "01-03T01:00"),
            ("A", "True", "01-09"),
        ),
        *(("B", "False", "01-01"), ("B", "False", "01-03")),
        *(("C", "False", "01-01"), ("C", "True", "01-06"), ("C", "False", "02-01")),
        *(("D", "False", "01-01"), ("D", "true", "01-02")),
        *(("unlisted", "True", "01-04"), (None, "True", "01-04")),
    )
    subscribers = [
        (customer, None, None, None, "basic", None, None) for customer in "AABCD"
    ]
    curve_df = report(
        "churn_survival_curve", churn_topic=flags, subscribers=subscribers
    )
    assert_rows_equal(
        curve_df,
        [("basic", 2, 3, 1, 2 / 3), ("basic", 5, 1, 1, 0.0), (None, 0, 1, 1, 0.0)],
    )


def test_churn_movement_uses_last_flag_per_month_and_forward_fills_gaps(report):
    flags = log(
        *(("A", "False", "01-05"), ("A", "True", "02-10"), ("A", "False", "04-01")),
        *(
            ("B", "False", "01-31T23:59:59"),
            ("B", "True", "02-03"),
            ("B", "False", "02-03"),
        ),
        *(("C", "True", "01-09"), ("D", "False", "02-01")),
    )
    assert_rows_equal(
        report("monthly_churn_movement", churn_topic=flags),
        [
            (JANUARY, 0, 0, 0, 2, 2, None),
            (FEBRUARY, 2, 1, 0, 1, 2, 0.5),
            (MARCH, 2, 0, 0, 0, 2, 0.0),
            (APRIL, 2, 0, 1, 0, 3, 0.0),
        ],
    )


def test_conflicting_flags_at_same_timestamp_create_zero_length_period(report):
    flags = log(
        *(("A", "True", "01-05"), ("A", "False", "01-05"), ("A", "junk", "01-06")),
        *(("A", "False", "01-01"), ("A", "False", "01-01"), ("A", "False", "01-09")),
    )
    jan_1, jan_5 = at("2024-01-01"), at("2024-01-05")
    assert_rows_equal(
        report("churn_status_periods", churn_topic=flags),
        [
            ("A", 1, False, jan_1, jan_5, 2),
            ("A", 2, True, jan_5, jan_5, 1),
            ("A", 3, False, jan_5, None, 2),
        ],
    )


def test_churn_flag_effective_timestamp_is_inclusive(report):
    flags = log(
        *(("A", "True", "01-10"), ("A", "True", "01-12"), ("A", "False", "01-20")),
        *(("B", "True", "01-10"), ("B", "False", "01-10")),
    )
    charges = log(
        *(
            ("A", "1", "01-09T23:59:59.999999"),
            ("A", "2", "01-10"),
            ("A", "3", "01-15"),
        ),
        *(
            ("A", "NaN", "01-15"),
            ("A", "5", "01-20"),
            ("B", "6", "01-10"),
            ("a", "7", "01-15"),
        ),
    )
    assert_rows_equal(
        report("charges_after_churn", churn_topic=flags, charge_topic=charges),
        [
            (0, 1, "A", 2.0, at("2024-01-10"), at("2024-01-10")),
            (0, 2, "A", 3.0, at("2024-01-15"), at("2024-01-12")),
        ],
    )


def test_middle_band_bounds_are_inclusive_and_missing_month_maps_to_none(report):
    low = MEAN_CHARGE - MEAN_CHARGE * 0.2
    high = MEAN_CHARGE + MEAN_CHARGE * 0.2
    charges = log(
        *(("A", repr(high), "01-31"), ("A", repr(math.nextafter(high, 99)), "02-01")),
        *(("B", repr(low), "01-02"), ("B", "1", "03-01")),
        *(
            ("C", "0", "01-02"),
            ("C", "60", "01-03"),
            ("C", repr(math.nextafter(low, 0)), "02-05"),
        ),
        *(("C", "99", "03-05"), (None, "99", "04-05")),
    )
    assert_rows_equal(
        report("charge_band_migration", charge_topic=charges),
        [
            (JANUARY, "in avg", "Above avg", 1, 1 / 3),
            (JANUARY, "in avg", "none", 1, 1 / 3),
            (JANUARY, "in avg", "Under avg", 1, 1 / 3),
            (FEBRUARY, "Above avg", "none", 1, 1.0),
            (FEBRUARY, "Under avg", "Above avg", 1, 1.0),
        ],
    )


def test_lookback_window_is_exactly_thirty_days_and_excludes_current_timestamp(report):
    start = at("2024-01-01")
    day_thirty = start + timedelta(days=30)
    timestamps = [
        start,
        start,
        start,
        day_thirty,
        day_thirty,
        day_thirty + timedelta(microseconds=1),
    ]
    values = ["10", "10", "10", "12.0000005", "12.00001", "500"]
    charges = [
        make_message(value, offset, ts=ts)
        for offset, (value, ts) in enumerate(zip(values, timestamps))
    ]
    spikes_df = report("charge_spikes_vs_own_history", charge_topic=charges)
    assert_rows_equal(spikes_df, [(0, 4, "C1", 12.00001, 3, 10.0)])


def test_fitted_bands_use_lower_median_and_empty_band_keeps_its_center(report):
    # Centers converge to 10 and 26: 18 lies on their midpoint and 24 is reassigned to band 2.
    charges = make_messages("2", "10", "18", "24", "26", "30", "junk")
    assert_rows_equal(
        report("fitted_charge_bands", charge_topic=charges),
        [
            (1, 10.0, 3, 2.0, 18.0),
            (2, 26.0, 3, 24.0, 30.0),
            (3, MEAN_CHARGE * 1.4, 0, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("charges", "expected"),
    [
        # With mean 1 and standard deviation 3, 10 is exactly on the upper bound and is kept.
        (["0"] * 9 + ["10"], (0, 10, 0, 1.0, 3.0)),
        # 11 is only detected as an outlier after 1000 has been removed.
        (["0"] * 10 + ["11", "1000", "NaN"], (2, 10, 2, 0.0, 0.0)),
    ],
)
def test_removes_outliers_strictly_beyond_three_standard_deviations(
    report, charges, expected
):
    assert_rows_equal(
        report("robust_average_charge", charge_topic=make_messages(*charges)),
        [expected],
    )
