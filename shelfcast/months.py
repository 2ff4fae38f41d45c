"""Conversions between the two representations of a month.

Tables and settings use the *period*, a `yyyyMM` string that sorts chronologically. Arithmetic uses the *month number*,
the count of months since January of year 0. See `shelfcast.functions.periods` for the column equivalents.
"""

import re

PERIOD_PATTERN = r"(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])"


def to_month_number(period: str) -> int:
    """Convert a period to its month number. Raises ValueError unless it is a valid `yyyyMM` month."""
    if not re.fullmatch(PERIOD_PATTERN, period):
        raise ValueError(f"{period!r} is not a month written as yyyyMM")
    return int(period[:4]) * 12 + int(period[4:]) - 1


def period_of(month_no: int) -> str:
    """Convert a month number to its period."""
    year, month_index = divmod(month_no, 12)
    return f"{year:04d}{month_index + 1:02d}"


def add_months(period: str, months: int) -> str:
    """Shift a period forward by `months`, or backward if negative."""
    return period_of(to_month_number(period) + months)
