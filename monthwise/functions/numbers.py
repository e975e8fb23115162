"""Number parsing, and ratios that return null on division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, try_divide, when


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_plain_number(text: Column) -> Column:
    """Parse a double from digits with an optional minus sign and an optional fractional part."""
    return when(
        text.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), finite(text.try_cast("double"))
    )


def normalize_number_format(
    text: Column, decimal_mark: str = ",", grouping_mark: str = "."
) -> Column:
    """Convert `1.234,5` to `1234.5`. Grouping marks are removed regardless of position, so `38.5` becomes `385`."""
    return replace(replace(text, lit(grouping_mark)), lit(decimal_mark), lit("."))


def relative_change(value: Column | str, baseline: Column | str) -> Column:
    """Return the change from `baseline` to `value` as a fraction of `baseline`."""
    return try_divide(value, baseline) - 1


def share_of_total(part: Column, rest: Column) -> Column:
    """Return `part` as a fraction of `part + rest`."""
    return try_divide(part, part + rest)
