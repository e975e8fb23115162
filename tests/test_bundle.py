import os
import shutil
from dataclasses import replace
from datetime import date

import pytest
from monthwise.plans import publish
from monthwise.sources.inputs import load
from tests.support.build import month, tables

AS_OF = date(2025, 8, 15)
YEAR_BEFORE = date(2024, 8, 15)


@pytest.fixture(scope="module")
def bundle_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("bundle"))


def test_member_indicators_are_sorted_by_date(spark, small_data):
    dates = [
        row.date
        for row in publish.market_share(spark, small_data, as_of=YEAR_BEFORE).collect()
    ]
    assert dates == sorted(dates)
    assert (dates[0], dates[-1]) == (month("2019-01"), month("2024-06"))
