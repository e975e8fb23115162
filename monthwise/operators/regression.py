"""Least squares on 0/1 indicators, with fixed effects for any number of groups, such as employers.

The fixed effects are absorbed rather than estimated. Demeaning within each group removes them without changing the
other coefficients (Frisch and Waugh, 1933), so a fit needs only a few sums, regardless of row and group counts.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    try_divide,
)


def _solve_coefficients(
    products: list[float], moments: list[float], contrasts: list[list[int]]
) -> list[float | None]:
    """Solve the normal equations in the span of the contrasts. Coefficients outside it are unidentified (None).

    The contrasts are small integers, so rounding errors in the sums cannot affect which coefficients are identified.
    """
    basis = np.linalg.svd(contrasts)[2][: np.linalg.matrix_rank(contrasts)].T
    gram = np.reshape(products, (len(moments), len(moments)))
    solution = basis @ np.linalg.solve(basis.T @ gram @ basis, basis.T @ moments)
    is_identified = np.isclose((basis**2).sum(axis=1), 1, rtol=0, atol=1e-9)
    return np.where(is_identified, solution, None).tolist()


def _solve_batch(*columns: pa.Array) -> pa.Array:
    return pa.array(
        map(_solve_coefficients, *(column.to_pylist() for column in columns)),
        pa.list_(pa.float64()),
    )


def fit_indicator_effects(
    df: DataFrame,
    keys: Sequence[str],
    outcome: str,
    indicators: Sequence[str],
    fixed_effect: str,
) -> DataFrame:
    """Regress a non-null outcome on a few non-null boolean columns per `keys`, returning one row per indicator.

    Each row has the `indicator` name, the fit's `n_rows`, the count `n_marked` of rows where the indicator is true,
    the `raw_effect` (an unadjusted difference in means) and the `adjusted_effect`, which controls for the other
    indicators and for every level of `fixed_effect`. Effects that the data does not identify are null.

    Rows are pre-aggregated by group and indicator combination, so a group of any size reduces to a few rows.
    """
    dummies = [col(name).cast("int") for name in indicators]
    cells = df.groupBy(*keys, fixed_effect, *indicators).agg(
        count("*").alias("n"), avg(outcome).alias("mean")
    )
    n = col("n")
    mean = col("mean")
    group_window = Window.partitionBy(*keys, fixed_effect)

    def demean(value: Column) -> Column:
        return value - F.sum(n * value).over(group_window) / F.sum(n).over(group_window)

    def build_raw_stats(name: str, dummy: Column) -> Column:
        mean_if_true, mean_if_false = (
            try_divide(F.sum(n * mask * mean), F.sum(n * mask))
            for mask in (dummy, 1 - dummy)
        )
        stats = {
            "indicator": lit(name),
            "n_marked": F.sum(n * dummy),
            "raw_effect": mean_if_true - mean_if_false,
        }
        return struct(*(stat.alias(field) for field, stat in stats.items()))

    demeaned = cells.withColumns(
        {
            "x": array(*map(demean, dummies)),
            "y": demean(mean),
            "first": F.min(array(*dummies)).over(group_window),
        }
    )
    regressors = [col("x")[i] for i in range(len(dummies))]
    sums = demeaned.groupBy(*keys).agg(
        F.sum(n).alias("n_rows"),
        array(*map(build_raw_stats, indicators, dummies)).alias("raw"),
        array(
            *(F.sum(n * x_i * x_j) for x_i in regressors for x_j in regressors)
        ).alias("products"),
        array(*(F.sum(n * x_i * col("y")) for x_i in regressors)).alias("moments"),
        collect_set(
            array(*(dummy - col("first")[i] for i, dummy in enumerate(dummies)))
        ).alias("contrasts"),
    )
    solved = sums.withColumn(
        "adjusted_effect", arrow_udf(_solve_batch, "array<double>")(*sums.columns[-3:])
    )
    effects = solved.select(
        *keys, "n_rows", inline(arrays_zip("raw", "adjusted_effect"))
    )
    return effects.select(
        *keys,
        "raw.indicator",
        "n_rows",
        "raw.n_marked",
        "raw.raw_effect",
        "adjusted_effect"
    )
