"""Column expressions for dates, periods (`yyyyMM` strings) and month numbers; see `shelfcast.months`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    lit,
    lpad,
    make_date,
    substring_index,
    when,
)

_DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"


def parse_sale_date(text: Column) -> Column:
    """Parse a date in strict day.month.year format, such as `7.3.2014`. Return null for anything else."""
    # Reordering the parts and casting takes about half the time of parsing with a datetime pattern.
    day = substring_index(text, ".", 1)
    month = substring_index(substring_index(text, ".", 2), ".", -1)
    year = substring_index(text, ".", -1)
    return when(
        text.rlike(_DATE_PATTERN), concat_ws("-", year, month, day).try_cast("date")
    )


def weekday_name(date: Column) -> Column:
    """Return the full English name of the weekday."""
    return date_format(date, "EEEE")


def date_to_month_no(date: Column) -> Column:
    """Convert a date to a month number."""
    return F.year(date) * 12 + F.month(date) - 1


def extract_year(month_no: Column) -> Column:
    """Extract the year from a month number."""
    return (month_no / 12).cast("int")


def extract_month(month_no: Column) -> Column:
    """Extract the calendar month (1 to 12) from a month number."""
    return (month_no % 12 + 1).cast("int")


def month_start_date(month_no: Column) -> Column:
    """Return the first day of the month."""
    return make_date(extract_year(month_no), extract_month(month_no), lit(1))


def to_period(month_no: Column) -> Column:
    """Convert a month number to a period."""
    digits = (extract_year(month_no) * 100 + extract_month(month_no)).cast("string")
    return when(month_no < 1000 * 12, lpad(digits, 6, "0")).otherwise(digits)


def to_month_no(period: Column) -> Column:
    """Convert a period to a month number."""
    yyyymm = period.cast("int")
    return (yyyymm / 100).cast("int") * 12 + yyyymm % 100 - 1


def shift_period(period: Column, months: Column | int) -> Column:
    """Shift a period by `months` (backward if negative), handling year boundaries."""
    return to_period(to_month_no(period) + months)


def period_diff(end: Column, start: Column) -> Column:
    """Return the number of months from period `start` to period `end`."""
    return to_month_no(end) - to_month_no(start)


def in_period_range(start: Column | str, end: Column | str) -> Column:
    """Return whether the row's `period` is in the half-open range `[start, end)`."""
    return (col("period") >= start) & (col("period") < end)
