from datetime import date

import pytest

from monthwise.window import MonthSpan, ReportingWindow, shift_months, one_year_before
from tests.support.build import month


def test_spans_are_derived_from_run_date():
    window = ReportingWindow(date(2025, 8, 15))
    assert window.mature == MonthSpan(month("2020-01"), month("2025-06"))
    assert window.to_date == MonthSpan(month("2020-01"), month("2025-08"))
    assert window.settled == MonthSpan(month("2020-01"), month("2024-08"))
    assert window.mature.n_months == 66
    assert window.mature.reaching_back(11).first == month("2019-02")


@pytest.mark.parametrize(("day", "last_mature"), [(14, "2001-05"), (15, "2001-06")])
def test_month_matures_75_days_after_its_start(day, last_mature):
    assert ReportingWindow(date(2001, 8, day)).mature.last == month(last_mature)


def test_handles_leap_day_run_date():
    assert ReportingWindow(date(2024, 2, 29)).start == month("2019-01")
    assert one_year_before(date(2024, 2, 29)) == date(2023, 2, 28)
    assert one_year_before(date(2024, 3, 31)) == date(2023, 3, 31)


def test_shift_months_crosses_year_boundaries():
    assert shift_months(date(2020, 1, 31), -1) == month("2019-12")
    assert shift_months(date(2020, 12, 31), 13) == month("2022-01")
    assert MonthSpan(month("2020-05"), month("2020-01")).n_months == 0
