"""Configurable parameters for the published indicators."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from monthwise.functions.labels import AGE_BOUNDS, HOME_COUNTRY
from monthwise.indicators import RATE_COUNTRIES
from monthwise.sources.members import ACTIVE_STATUSES
from monthwise.sources.rates import POLICY_RATE_DATASET
from monthwise.sources.unemployed import COUNTS_CELLS, FIRST_MONTH, COUNTS_SHEET
from monthwise.sources.workbooks import SheetRange


@dataclass(frozen=True)
class Settings:
    """Settings for member filtering and segmentation, the unemployment workbook range, and published policy rates.

    `age_bounds` are the ages at which a new band starts. `sheet` is a 1-based index in tab order, the first row of
    `cells` is the header, and `first_month` is the month of the first value below it. `countries` are localised
    names. With `link_fallback`, an area whose first workbook link yields no data falls back to the next one that does.
    """

    statuses: Sequence[str] = ACTIVE_STATUSES
    home_country: str = HOME_COUNTRY
    age_bounds: Sequence[int] = AGE_BOUNDS
    sheet: int = COUNTS_SHEET
    cells: str = COUNTS_CELLS
    first_month: date = FIRST_MONTH
    dataset_id: str = POLICY_RATE_DATASET
    countries: Sequence[str] = RATE_COUNTRIES
    link_fallback: bool = False

    def __post_init__(self):
        SheetRange.of(self.sheet, self.cells)
        if not self.age_bounds or list(self.age_bounds) != sorted(set(self.age_bounds)):
            raise ValueError(f"expected rising age bounds, got {self.age_bounds}")
        if self.first_month.day != 1:
            raise ValueError(
                f"expected the first day of a month, got {self.first_month}"
            )
