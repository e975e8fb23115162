"""Tests for pay gap regressions and lagged correlations, checked against explicit reference calculations."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from monthwise.operators.correlation import compute_lagged_correlations
from monthwise.operators.regression import fit_indicator_effects
from monthwise.plans.series import series_lead_lag
from tests.support.build import (
    make_feed_file,
    make_feed_text,
    make_df,
    make_monthly_rows,
    tables,
)
from tests.support.compare import assert_rows_equal

JOBS_SQL = """
WITH records AS (SELECT DISTINCT member_id, date, status_code, age, employer_id, wage, received_at FROM mature)
SELECT date, employer_id, ln(sum(wage)) AS outcome, sex != 'Karl' AS Konur, country != 'Ísland' AS erlent,
       least(greatest((coalesce(max(age), 99) - 15) // 10, 0), 4) AS band
FROM records JOIN members USING (member_id)
WHERE employer_id IS NOT NULL AND sex IS NOT NULL AND country IS NOT NULL
GROUP BY member_id, date, employer_id, sex, country
HAVING sum(wage) > 0
"""


def fit_dummy_ols(
    pdf: pd.DataFrame, indicators: list[str], factors: list[str]
) -> list[tuple]:
    """Fit OLS with one dummy per factor level. A coefficient is identifiable if its column increases the rank."""
    design_matrix = pd.get_dummies(pdf[indicators + factors], columns=factors).to_numpy(
        float
    )
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, pdf.outcome, rcond=1e-9)
    results = []
    for i, name in enumerate(indicators):
        raw_effect = pdf.outcome[pdf[name]].mean() - pdf.outcome[~pdf[name]].mean()
        adjusted_effect = (
            coefficients[i]
            if np.linalg.matrix_rank(np.delete(design_matrix, i, axis=1)) < rank
            else None
        )
        results.append(
            (
                name,
                len(pdf),
                int(pdf[name].sum()),
                None if math.isnan(raw_effect) else raw_effect,
                adjusted_effect,
            )
        )
    return results


def test_small_sample_effects_match_ols_and_are_null_when_unidentifiable(spark):
    rng = random.Random(0)
    rows = [
        (
            fit_id,
            rng.randrange(3),
            *(rng.random() < 0.4 for _ in "abc"),
            rng.gauss(13, 1),
        )
        for fit_id in range(400)
        for _ in range(1 + fit_id % 9)
    ]
    df = make_df(
        spark,
        "fit int, site int, a boolean, b boolean, c boolean, outcome double",
        rows,
    )
    groups = df.toPandas().groupby("fit")
    expected = [
        (fit_id, *effect)
        for fit_id, group in groups
        for effect in fit_dummy_ols(group, [*"abc"], ["site"])
    ]
    assert 300 < sum(row[-1] is None for row in expected) < 900
    assert_rows_equal(
        fit_indicator_effects(df, ["fit"], "outcome", [*"abc"], "site"), expected, 1e-7
    )


def test_correlation_aligns_by_calendar_month_and_is_null_for_constant_series(spark):
    values_by_measure = {
        "early": [1, 5, ..., 2, 9, 4],
        "late": [7, 10, 50, 3, 20, None, 40],
        "flat": [0.1] * 7,
    }
    rows = [
        (1, *row)
        for measure, values in values_by_measure.items()
        for row in make_monthly_rows(measure, "2020-01", values)
    ]
    series_df = make_df(
        spark, "area_id int, measure string, date date, value double", rows
    )
    result_df = compute_lagged_correlations(
        series_df, ["area_id"], list(values_by_measure), 1
    ).where("leader = 'early' AND lag_months = 1")
    assert_rows_equal(
        result_df.select("follower", "n_pairs", "correlation"),
        [("late", 4, 1.0), ("flat", 5, None)],
    )


def test_detects_synthetic_three_month_lead_regardless_of_scale(spark):
    signal = random.Random(0).choices(range(100, 200), k=63)
    constant_growth = [round(1e14 * 1.01**n) for n in range(60)]
    files = [
        make_feed_file(
            1, "prices", make_feed_text("2019-01", signal[3:], constant_growth)
        ),
        make_feed_file(
            2,
            "slack",
            make_feed_text("2019-01", [1000 * value for value in signal[:-3]]),
        ),
    ]
    results = series_lead_lag(spark, tables(spark, feed_files=files)).collect()
    assert {row.leader for row in results} == {"cpi", "slack"}
    assert max(results, key=lambda row: row.mean_correlation) == (
        "cpi",
        "slack",
        3,
        1,
        45,
        pytest.approx(1),
    )
