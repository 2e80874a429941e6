"""Rounding and summation that are robust to floating-point error and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_sql(value: str, scale: int) -> str:
    """Build a SQL expression that rounds a double to ``scale`` decimal places, with ties away from zero.

    A value that differs from a tie only beyond six more decimal places counts as a tie, so the double
    nearest to 0.54705 gives 0.5471 whichever side it lies on. This is equivalent to rounding to
    ``scale + 6`` and then to ``scale`` places, without allocating two decimals per row.
    """
    return f"(rint(({value}) * 1e{scale}D + signum({value}) * 5e-7D) / 1e{scale}D + 0D)"


def round_half_up(value: str, scale: int) -> Column:
    """Round the column or SQL expression ``value`` using :func:`round_half_up_sql`."""
    return F.expr(round_half_up_sql(value, scale))


def total(amount: Column | str) -> Column:
    """Sum amounts rounded to six decimal places, with ties away from zero. Return null for empty input.

    Summing integer millionths is exact up to nine billion, so such totals are independent of row
    order. Larger totals are as accurate as an ordinary sum of doubles and cannot overflow.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(F.rint(amount * 1e6 + F.signum(amount) * 5e-7)) / 1e6


def total_or_zero(amount: Column | str) -> Column:
    return F.coalesce(total(amount), F.lit(0.0))


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build a sort key that preserves the ordering and ties of the exact ratio of two integer columns.

    A double lacks the precision to distinguish close fractions for very large groups, so the key
    uses long division: integer part, next eighteen digits, then the remainder.
    """
    remainder = f"pmod({numerator}, {denominator})"
    scaled_remainder = f"(cast({remainder} AS decimal(18,0)) * 1000000000000000000BD)"
    return F.expr(
        f"struct(({numerator} - {remainder}) / {denominator} AS whole,"
        f" {scaled_remainder} div {denominator} AS digits,"
        f" cast({scaled_remainder} % {denominator} AS double) / {denominator} AS rest)"
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
