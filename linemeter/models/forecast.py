"""Monthly call forecasts per customer, based on historical reports."""

import calendar
import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemeter.defaults import CALL_QUOTA, CUTOVER
from linemeter.functions.periods import (
    DAY,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_day,
    utc_month,
)
from linemeter.models.features import log_scale
from linemeter.operators.records import filter_keyed, parse_valid_calls
from linemeter.storage.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CallsForecast:
    """Forecasts, their median absolute error, and that of a naive previous-month baseline."""

    forecasts: DataFrame
    error: float | None
    naive_error: float | None


def forecast_calls(
    calls: DataFrame,
    month_start: datetime = CUTOVER,
    quota: int = CALL_QUOTA,
    half_life_days: float = 60.0,
    prior_days: float = 7.0,
) -> CallsForecast:
    """Forecast the month beginning at ``month_start`` for each customer with earlier calls.

    The forecast is the expected report count times the customer's mean calls per report. The
    report rate decays older reports exponentially and, since small samples are noisy, is smoothed
    with a prior of ``prior_days`` at the population mean rate. Both means are geometric, for
    robustness to a mistyped report or a wholesale account. Messages from the forecast month are
    used only for evaluation.
    """
    ts = F.col("msg_ts")
    call_count = F.col("total_day_calls")
    start_ts = timestamp_literal(month_start)
    age_days = F.when(ts < start_ts, micros_between(ts, start_ts) / to_micros(DAY))
    decay_weight = F.pow(0.5, age_days / half_life_days)
    month_offset = F.months_between(utc_month(ts), utc_day(start_ts))
    customer_stats = materialize(
        parse_valid_calls(filter_keyed(calls))
        .groupBy("customer")
        .agg(
            F.zeroifnull(F.sum(F.when(month_offset == -1, call_count))).alias(
                "previous_calls"
            ),
            F.zeroifnull(F.sum(F.when(month_offset == 0, call_count))).alias(
                "actual_calls"
            ),
            F.sum(decay_weight).alias("reports"),
            F.expm1(F.avg(F.when(ts < start_ts, log_scale(call_count)))).alias(
                "typical_calls"
            ),
            F.max(age_days).alias("oldest_days"),
        )
        .where(F.col("reports").isNotNull())
    )
    geomean_reports, history_days = customer_stats.agg(
        F.zeroifnull(F.expm1(F.avg(F.log1p("reports")))),
        F.zeroifnull(F.max("oldest_days")),
    ).first()
    # Compute the effective history length, applying the same decay to days as to reports.
    oldest_weight = 0.5 ** (history_days / half_life_days)
    effective_days = max((1 - oldest_weight) * half_life_days / math.log(2), 1)
    prior_reports = prior_days * geomean_reports / effective_days
    daily_report_rate = (F.col("reports") + prior_reports) / (
        effective_days + prior_days
    )
    days_in_month = calendar.monthrange(month_start.year, month_start.month)[1]
    forecast = daily_report_rate * days_in_month * F.col("typical_calls")
    forecasts = customer_stats.select(
        "customer",
        "previous_calls",
        "actual_calls",
        forecast.alias("forecast_calls"),
        (quota - forecast).alias("forecast_remaining"),
    )
    error, naive_error = forecasts.agg(
        *(
            F.percentile_approx(
                F.abs(F.col(prediction_col) - F.col("actual_calls")), 0.5
            )
            for prediction_col in ("forecast_calls", "previous_calls")
        )
    ).first()
    log.info(
        "calls forecast: median absolute error %s, against %s naively",
        error,
        naive_error,
    )
    return CallsForecast(forecasts, error, naive_error)
