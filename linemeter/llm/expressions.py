"""Array column expressions that have no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum.

    Element i combines the first i + 1 values. Each pass doubles the stride. Appending to an array
    instead would copy it once per element, which is quadratic.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(initial) - 1, F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), initial, scan_step)

    return let(values.cast("array<long>"), scan)


def running_sum(values: Column) -> Column:
    """Return the cumulative sum, where element i is the sum of the first i + 1 values."""
    return prefix_scan(values, lambda acc, x: acc + x)


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. A string join copies the bytes once, unvalidated."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")
