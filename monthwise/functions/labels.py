"""Published labels for member segments, and formatting of display text."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    get,
    lit,
    regexp_replace,
    rint,
    when,
)

# Inclusive lower bounds of every age band after the first.
AGE_BOUNDS = (25, 35, 45, 55)

# The register's label for male, and the labour statistics' labels for men, women and the total.
MALE_LABEL = "Karl"
MEN, WOMEN, TOTAL = "Karlar", "Konur", "Alls"

# The home country, and the labels for domestic and foreign citizens.
HOME_COUNTRY = "Ísland"
DOMESTIC, FOREIGN = "islenskt", "erlent"


def label_by_condition(condition: Column, if_true: str, if_false: str) -> Column:
    """Return `if_true` or `if_false` according to the condition, or null if the condition is null."""
    return when(condition, if_true).when(~condition, if_false)


def age_band_index(age: Column, bounds: Sequence[int] = AGE_BOUNDS) -> Column:
    """Return the 0-based index of the first band whose upper bound exceeds the age. Null maps to the oldest band."""
    return coalesce(
        *[when(age < bound, index) for index, bound in enumerate(bounds)],
        lit(len(bounds)),
    )


def age_band(age: Column, bounds: Sequence[int] = AGE_BOUNDS) -> Column:
    """The label of the age's band: `Undir 25 ára`, `25-34 ára` and so on, up to `55 ára og eldri`."""
    middle_labels = (f"{lower}-{upper - 1} ára" for lower, upper in pairwise(bounds))
    return get(
        lit([f"Undir {bounds[0]} ára", *middle_labels, f"{bounds[-1]} ára og eldri"]),
        age_band_index(age, bounds),
    )


def sex_group(sex: Column) -> Column:
    """Map the register's sex to the labour statistics' groups: `MEN` for male, `WOMEN` for any other non-null value."""
    return label_by_condition(sex == MALE_LABEL, MEN, WOMEN)


def citizenship(country: Column, home_country: str = HOME_COUNTRY) -> Column:
    """Return `DOMESTIC` for an exact match with the home country and `FOREIGN` for any other non-null value."""
    return label_by_condition(country == home_country, DOMESTIC, FOREIGN)


def strip_code_prefix(name: Column) -> Column:
    """Strip a leading two-letter country code: `IS: Iceland` becomes `Iceland`."""
    return regexp_replace(name, r"(?U)\A[A-Z]{2}:\s*", "")


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal, rounding half to even: 0.0625 becomes `6.2%`."""
    # Adding zero normalizes negative zero to positive zero.
    return when(
        fraction.isNotNull(), format_string("%.1f%%", rint(fraction * 1000) / 10 + 0.0)
    )


def concat_label_parts(*parts: Column) -> Column:
    """Concatenate the parts with spaces, replacing nulls with `NA`."""
    return concat_ws(" ", *[coalesce(part, lit("NA")) for part in parts])
