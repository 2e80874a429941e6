"""Parsers for imported text. Malformed values become null instead of raising an error.

Spark's casts accept more than an import should ('NaN', '12d', a date without a day), so each
parser first validates the format with a regex. Leading and trailing spaces are ignored and digits must be ASCII.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthplan.schema import AREA, BILL, CONSUMPTION, EXPIRY_DATE, YEAR_BUILT

_DATE_PATTERN = r"\A *\d{1,2}/\d{1,2}/(?!0000)\d{4} *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++(?:[.,]\d*+)?|[.,]\d++)(?:[eE][+-]?\d++)? *\z"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in day/month/year format with a four-digit year."""
    day, month, year = (
        F.substring_index(F.substring_index(F.trim(text), "/", part), "/", -1)
        for part in (1, 2, 3)
    )
    return F.when(
        text.rlike(_DATE_PATTERN), F.concat_ws("-", year, month, day).try_cast("date")
    )


def parse_year(text: Column) -> Column:
    """Parse a year as a 16-bit integer. Plausibility checks are left to the quality reports."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("smallint"))


def parse_amount(text: Column) -> Column:
    """Parse a finite number with a decimal comma or point and no thousands separator."""
    amount = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(amount) < math.inf), amount)


PARSERS = {
    EXPIRY_DATE: parse_date,
    YEAR_BUILT: parse_year,
    AREA: parse_amount,
    CONSUMPTION: parse_amount,
    BILL: parse_amount,
}


def cast_column(name: str) -> Column:
    """Cast the named string column to its target type. Columns without a parser are returned unchanged."""
    return PARSERS[name](F.col(name)).alias(name) if name in PARSERS else F.col(name)
