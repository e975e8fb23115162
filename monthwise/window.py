"""Reporting periods, derived from an explicit run date and never from the system clock."""

from dataclasses import dataclass
from datetime import date, timedelta

# Default run date for jobs called without one. Scheduled runs pass their own.
DEFAULT_AS_OF = date(2025, 8, 15)


def shift_months(day: date, months: int) -> date:
    """Return the first day of the month that is `months` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def one_year_before(day: date) -> date:
    """Return the same date one year earlier, mapping a leap day to 28 February."""
    return day.replace(
        year=day.year - 1, day=min(day.day, 28) if day.month == 2 else day.day
    )


@dataclass(frozen=True)
class MonthSpan:
    """An inclusive range of months, each represented by its first day."""

    first: date
    last: date

    @property
    def n_months(self) -> int:
        return max(
            0,
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1,
        )

    def reaching_back(self, months: int) -> "MonthSpan":
        """Return this span extended backwards by `months` months."""
        return MonthSpan(shift_months(self.first, -months), self.last)


@dataclass(frozen=True)
class ReportingWindow:
    """The date ranges published by a run on `as_of`.

    Employers report on members weeks after a month ends, so member metrics are held back until a month is
    `hold_back_days` old. Statistical feeds have no such cutoff.
    """

    as_of: date
    lookback_months: int = 60
    hold_back_days: int = 75

    @property
    def start(self) -> date:
        """1 January of the year in which the lookback period begins."""
        return shift_months(self.as_of, -self.lookback_months).replace(month=1)

    @property
    def current_month(self) -> date:
        return self.as_of.replace(day=1)

    @property
    def mature(self) -> MonthSpan:
        """Months old enough for their member counts to be published."""
        return MonthSpan(
            self.start,
            (self.as_of - timedelta(days=self.hold_back_days)).replace(day=1),
        )

    @property
    def to_date(self) -> MonthSpan:
        """All months through the current one, including those that are not yet mature."""
        return MonthSpan(self.start, self.current_month)

    @property
    def settled(self) -> MonthSpan:
        """Months at least a year old, for which practically every report has arrived."""
        return MonthSpan(self.start, shift_months(self.as_of, -12))
