"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp_col: str) -> Column:
    micros = f"unix_micros({timestamp_col})"
    epoch_days = F.expr(
        f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed microseconds between two timestamps, treating every day as 24 hours."""
    return F.unix_micros(end_col) - F.unix_micros(start_col)


def explode_months(first_month: date, last_month: date) -> Column:
    """Generate one row for the first day of each month from ``first_month`` through ``last_month``."""
    return F.explode(
        F.sequence(
            F.lit(first_month.replace(day=1)),
            F.lit(last_month),
            F.expr("INTERVAL 1 MONTH"),
        )
    )


def is_lease_active(as_of: date) -> Column:
    """Return whether a lease is active on ``as_of``. Start and end dates are inclusive."""
    return (F.col("start_date") <= as_of) & (
        F.col("end_date").isNull() | (F.col("end_date") >= as_of)
    )
