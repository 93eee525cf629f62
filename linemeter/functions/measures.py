"""Business metrics: remaining quota, flag indicators and tolerance bands."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemeter.defaults import (
    ABOVE_LABEL,
    CALL_QUOTA,
    MEAN_CHARGE,
    TOLERANCE,
    UNDER_LABEL,
    WITHIN_LABEL,
)


def remaining_quota(used: Column, quota: int | Column = CALL_QUOTA) -> Column:
    """Return quota minus usage: negative on overage, null on null usage or overflow."""
    return F.try_subtract(F.lit(quota), used)


def match_indicator(text: Column, expected: str) -> Column:
    """Return 1 for an exact match and 0 for everything else, including null."""
    return F.when(text == expected, 1).otherwise(0)


@dataclass(frozen=True, eq=False)
class ChargeBand:
    """The inclusive range of normal charges around a mean.

    The two constructors can round a bound differently in the last bit, so they are not
    interchangeable. A negative mean inverts the bounds: a charge can then be both above and below.
    """

    low: Column
    high: Column

    @classmethod
    def around(cls, mean: float = MEAN_CHARGE, tolerance: float = TOLERANCE) -> Self:
        """Build a band from a constant mean, plus or minus ``mean * tolerance``."""
        margin = mean * tolerance
        return cls(F.lit(mean - margin), F.lit(mean + margin))

    @classmethod
    def scaled(cls, baseline: Column, tolerance: float = TOLERANCE) -> Self:
        """Build a band by scaling a baseline column by ``1 - tolerance`` and ``1 + tolerance``."""
        return cls(baseline * (1 - tolerance), baseline * (1 + tolerance))

    def above(self, charge: Column) -> Column:
        """Check if the charge exceeds the upper bound. NaN counts as above."""
        return charge > self.high

    def below(self, charge: Column) -> Column:
        """Check if the charge is below the lower bound."""
        return charge < self.low

    def within(self, charge: Column) -> Column:
        """Check if the charge is within the bounds, inclusive."""
        return charge.between(self.low, self.high)

    def label(self, charge: Column) -> Column:
        """Return the charge's band label. A null charge gets ``UNDER_LABEL``."""
        return (
            F.when(self.above(charge), ABOVE_LABEL)
            .when(charge >= self.low, WITHIN_LABEL)
            .otherwise(UNDER_LABEL)
        )
