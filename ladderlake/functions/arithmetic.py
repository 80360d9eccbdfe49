"""Column expressions for division and bucketing.

Means are computed by summing decimals and dividing once. This makes them independent of row order
and rounds exact ties correctly, which Spark's ``avg`` doesn't guarantee.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright, try_divide, when


def decimal_divide(total: Column, count: Column) -> Column:
    """Divide a total (scale up to 4) by a count, to 20 decimal places; null if the count is 0."""
    quotient = try_divide(total.cast("decimal(22,4)"), count.cast("decimal(19,0)"))
    return quotient.cast("decimal(34,20)")


def mean_usage(total: Column, count: Column) -> Column:
    """Compute the reported mean usage percentage, rounded half away from zero to 8 decimal places."""
    return when(count == 1, total.cast("decimal(12,8)")).otherwise(
        decimal_divide(total, count).cast("decimal(12,8)")
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if the denominator is 0."""
    return safe_divide(numerator.cast("double") * 100, denominator)


def sum_of_squares(value: Column) -> Column:
    """Aggregate integers of up to 8 digits into an exact decimal sum of squares.

    High-precision decimals are slow to add per row, so the high and low bits are summed as two bigints.
    """
    square, split_bits = value * value, 27
    high_sum = F.sum(shiftright(square, split_bits))
    low_sum = F.sum(square.bitwiseAND(2**split_bits - 1))
    return (high_sum.cast("decimal(19,0)") * 2**split_bits + low_sum).cast(
        "decimal(28,0)"
    )


def sum_squared_deviations(count: Column, total: Column, sum_sq: Column) -> Column:
    """Compute the sum of squared deviations from the mean, given exact decimal sums of integers.

    The sums are first centred on the integer nearest the mean to avoid catastrophic cancellation.
    """
    int_mean = F.round(safe_divide(total, count)).cast("bigint")
    residual = total - count.cast("decimal(20,0)") * int_mean
    return (sum_sq - int_mean * (total + residual)).cast("double") - safe_divide(
        F.pow(residual, 2), count
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def label_by_threshold(
    value: Column, thresholds: Mapping[int, object], otherwise: object
) -> Column:
    """Return the label of the highest threshold met, or ``otherwise`` if the value is null or meets none."""
    max_threshold, *lower_thresholds = sorted(thresholds, reverse=True)
    label = when(value >= max_threshold, thresholds[max_threshold])
    for threshold in lower_thresholds:
        label = label.when(value >= threshold, thresholds[threshold])
    return label.otherwise(otherwise)
