"""Decomposition of monthly series into seasonal, trend and remainder components.

Spark determines which series can be fitted and with what parameters, and packs each into one row whose size is
bounded by its number of months. Tasks then fit whole Arrow batches at once, so work scales with the number of series.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    forall,
    get,
    greatest,
    least,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from monthwise.functions.dates import calendar_months_between
from monthwise.functions.numbers import finite
from monthwise.operators import stl
from monthwise.operators.columns import with_pushdown_barrier
from monthwise.operators.series import MONTHS_PER_YEAR
from monthwise.operators.skew import repartition_by_keys

TREND_YEARS = 5
TREND_WINDOW = TREND_YEARS * MONTHS_PER_YEAR + 1

_MONTHS_PER_QUARTER = 3
# Matrices of about this many points fit in the CPU cache.
_POINTS_PER_FIT = 10_000
# Sampling intervals that divide a year evenly, largest first.
_CANDIDATE_STEP_MONTHS = (12, 6, 4, 3, 2, 1)


def _fit_batch(
    slots: pd.Series, values: pd.Series, periods: pd.Series, windows: pd.Series
) -> pd.DataFrame:
    """Fit a batch of series, vectorizing over those of the same shape. `slots` holds each value's grid index."""
    shapes = pd.DataFrame(
        {
            "length": [indices[-1] + 1 for indices in slots],
            "period": periods,
            "window": windows,
        }
    )
    shapes = shapes.dropna().astype(int)
    shapes["chunk"] = (
        shapes.groupby(list(shapes)).cumcount() * shapes["length"] // _POINTS_PER_FIT
    )
    seasons = [None] * len(slots)
    trends = [None] * len(slots)
    for (length, period, window, _), row_indices in shapes.groupby(
        list(shapes)
    ).groups.items():
        grid = np.full((len(row_indices), length), np.nan)
        for grid_row, i in zip(grid, row_indices, strict=True):
            grid_row[slots[i]] = values[i]
        for i, season, trend in zip(
            row_indices, *stl.fit(grid, period, window), strict=True
        ):
            seasons[i], trends[i] = season[slots[i]], trend[slots[i]]
    return pd.DataFrame({"season": seasons, "trend": trends}, dtype=object)


def _pack_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into one row: sorted `points`, month `offsets` from the first, non-null count `n_known`."""
    point = struct(
        "date", *[name for name in series.columns if name not in (*keys, "date")]
    )
    by_series = repartition_by_keys(series, *keys).groupBy(*keys)
    packed = by_series.agg(
        sort_array(collect_list(point)).alias("points"),
        F.min("date").alias("first_date"),
        count("value").alias("n_known"),
    )
    return packed.withColumn(
        "offsets",
        transform(
            "points", lambda point: calendar_months_between("first_date", point["date"])
        ),
    )


def _fit_packed_series(
    packed: DataFrame,
    keys: Sequence[str],
    carried: Sequence[str] = (),
    base_from: date | None = None,
) -> DataFrame:
    """Fit packed series using their `step_months`, `period` and `trend_window`, skipping any with a null period."""
    fit_udf = pandas_udf(_fit_batch, "season array<double>, trend array<double>")
    grid_indices = transform(
        "offsets", lambda offset: (offset / col("step_months")).cast("int")
    )
    fitted = packed.withColumn(
        "fit", fit_udf(grid_indices, "points.value", "period", "trend_window")
    )
    if base_from is not None:
        base_index = size(F.filter("points", lambda point: point["date"] < base_from))
        base = get("points.value", base_index) - finite(get("fit.season", base_index))
        fitted = with_pushdown_barrier(fitted, base=base)
        carried = (*carried, "base")
    points = fitted.select(
        *keys, *carried, "fit", posexplode("points").alias("place", "point")
    )
    season, trend = (
        finite(get(col("fit")[component], "place")) for component in ("season", "trend")
    )
    value = col("point.value")
    return points.select(
        *keys,
        "point.*",
        season.alias("season"),
        trend.alias("trend"),
        (value - season - trend).alias("remainder"),
        (value - season).alias("seasadj"),
        *carried,
    )


def _has_enough_cycles(n_phases: Column | int) -> Column:
    """Check whether a series has enough values to separate a cycle of `n_phases` phases from its trend."""
    return col("n_known") > 2 * n_phases


def decompose(
    series: DataFrame,
    keys: Sequence[str],
    period: int = MONTHS_PER_YEAR,
    trend_window: int = TREND_WINDOW,
    allow_gaps: bool = False,
    base_from: date | None = None,
) -> DataFrame:
    """Add `season`, `trend`, `remainder` and `seasadj` (value minus season) to `(keys, date, value)` rows.

    All four columns are null for a series with at most two full periods. They are also null for a series with a
    missing month or a null value, unless `allow_gaps` is set, in which case the fit uses the available values.

    With `base_from`, each row also gets its series' `base`: the first `seasadj` on or after that date. Computing it
    while the series is packed lets callers build an index without the shuffle that `rebase` needs.
    """
    if period < 1 or trend_window < 3 or trend_window % 2 == 0:
        raise ValueError(
            f"expected a positive period and an odd trend window from 3, got {period} and {trend_window}"
        )
    is_complete = col("n_known") == array_max("offsets") + 1
    fit_params = {
        "step_months": lit(1),
        "period": when(
            _has_enough_cycles(period) & (is_complete | lit(allow_gaps)), period
        ),
        "trend_window": lit(trend_window),
    }
    return _fit_packed_series(
        _pack_series(series, keys).withColumns(fit_params), keys, base_from=base_from
    )


def decompose_adaptively(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `decompose`, but fit every series that has a value, inferring and returning per-series parameters.

    * `step_months` is the largest sampling interval that all its months align to, e.g. 3 for a quarterly series.
    * `period`, in steps, is a year if the series has over two values per calendar month it covers, else a quarter
      if it has over two quarters of values, else 1 (no seasonality).
    * `trend_window`, in steps, is half the series length, but at least 1.5 periods and at most five years.
    """

    def is_aligned_to(step: int) -> Column:
        return forall("offsets", lambda offset: offset % step == 0)

    steps_per_year = (MONTHS_PER_YEAR / col("step_months")).cast("int")
    n_calendar_months = size(
        array_distinct(transform("offsets", lambda offset: offset % MONTHS_PER_YEAR))
    )
    length = array_max("offsets") / col("step_months") + 1
    period = (
        when(_has_enough_cycles(n_calendar_months), steps_per_year)
        .when(
            (col("step_months") == 1) & _has_enough_cycles(_MONTHS_PER_QUARTER),
            _MONTHS_PER_QUARTER,
        )
        .when(col("n_known") > 0, 1)
    )
    window_size = least(
        greatest(length / 2, col("period") * 1.5, lit(5)), steps_per_year * TREND_YEARS
    )
    packed = (
        _pack_series(series, keys)
        .withColumn(
            "step_months",
            coalesce(
                *[when(is_aligned_to(step), step) for step in _CANDIDATE_STEP_MONTHS]
            ),
        )
        .withColumn("period", period)
        .withColumn(
            "trend_window",
            when(col("period").isNotNull(), window_size.cast("int").bitwiseOR(1)),
        )
    )
    return _fit_packed_series(
        packed, keys, carried=("step_months", "period", "trend_window")
    )


def flag_anomalies(
    series: DataFrame, keys: Sequence[str], iqr_multiplier: float = 3.0
) -> DataFrame:
    """Add `is_anomaly`, true where `remainder` is more than `iqr_multiplier` IQRs outside its series' quartiles.

    Also adds `lower_limit` and `upper_limit`. Rows with a null remainder are dropped.
    """
    quartiles = percentile("remainder", [0.25, 0.75]).over(Window.partitionBy(*keys))
    q1 = get("quartiles", 0)
    q3 = get("quartiles", 1)
    margin = iqr_multiplier * (q3 - q1)
    return (
        series.where(col("remainder").isNotNull())
        .withColumn("quartiles", quartiles)
        .withColumns({"lower_limit": q1 - margin, "upper_limit": q3 + margin})
        .withColumn(
            "is_anomaly",
            ~col("remainder").between(col("lower_limit"), col("upper_limit")),
        )
        .drop("quartiles")
    )
