"""Parsers for source date formats, and month arithmetic. A month is represented by its first day."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    datediff,
    floor,
    lit,
    make_date,
    pmod,
    sequence,
    transform,
    when,
)

from monthwise.window import MonthSpan

# Icelandic month names, January to December.
MONTH_NAMES = (
    "Janúar",
    "Febrúar",
    "Mars",
    "Apríl",
    "Maí",
    "Júní",
    "Júlí",
    "Ágúst",
    "September",
    "Október",
    "Nóvember",
    "Desember",
)


def _make_month_start(year: Column, month: Column) -> Column:
    return make_date(year.try_cast("int"), month.try_cast("int"), lit(1))


def parse_period_code(code: Column) -> Column:
    """Parse the year from characters 1-4 and the month from 6-7, ignoring the rest: `2020M03`, `2020-3`, `2020M03*`."""
    is_valid = code.rlike(r"(?s)\A[0-9]{4}.(?:0[1-9]|1[0-2]|[1-9]\z)")
    return when(is_valid, _make_month_start(code.substr(1, 4), code.substr(6, 2)))


def is_yyyymm(code: Column) -> Column:
    """Check whether the code is exactly six digits ending in a month from 01 to 12."""
    return code.isNotNull() & code.rlike(r"\A[0-9]{4}(?:0[1-9]|1[0-2])\z")


def yyyymm_to_month_index(code: Column) -> Column:
    """Convert a valid `yyyyMM` code to a `month_index`. Uses plain arithmetic, as it runs on every member record."""
    yyyymm = code.try_cast("int")
    return (yyyymm / 100).cast("int") * 12 + yyyymm % 100 - 1


def parse_year_month(text: Column) -> Column:
    """Parse a month such as `2020-03` or `2020-3`. Return null for daily, quarterly and annual periods."""
    is_valid = text.rlike(r"\A[0-9]{4}-(?:0?[1-9]|1[0-2])\z")
    return when(is_valid, _make_month_start(text.substr(1, 4), text.substr(6, 2)))


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format."""
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def month_name_to_number(name: Column) -> Column:
    """Return the month number (1 to 12) for an exact match in `MONTH_NAMES`."""
    position = array_position(lit(list(MONTH_NAMES)), name)
    return when(position > 0, position.cast("int"))


def parse_named_month(year: Column, name: Column) -> Column:
    """Parse a month from a four-digit year and a month name."""
    return when(
        year.rlike(r"\A[0-9]{4}\z"), _make_month_start(year, month_name_to_number(name))
    )


def month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_index_to_date(index: Column) -> Column:
    """Convert a `month_index` back to the first day of its month."""
    return _make_month_start(floor(index / 12), pmod(index, lit(12)) + 1)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return month_index(end) - month_index(start)


def days_since(day: Column | str, as_of: date) -> Column:
    """Return the number of days from `day` to the run date `as_of`."""
    return datediff(lit(as_of), day)


def month_sequence(span: MonthSpan) -> Column:
    """Return an array of the months in the span."""
    if span.n_months == 0:
        return array().cast("array<date>")
    return transform(
        sequence(lit(0), lit(span.n_months - 1)),
        lambda n: add_months(lit(span.first), n),
    )


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day`, for comparison with `timestamp_ntz` columns."""
    return lit(day).cast("timestamp_ntz")
