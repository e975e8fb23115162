"""Lagged cross-correlations between all pairs in a fixed list of monthly measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    covar_pop,
    get,
    inline,
    least,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from monthwise.functions.dates import month_index
from monthwise.operators.columns import pivot_measures


def compute_lagged_correlations(
    series: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    max_lag: int,
    stddev_threshold: float = 0.0,
) -> DataFrame:
    """Return `(keys, leader, follower, lag_months, n_pairs, correlation)` for `(keys, measure, date, value)` series.

    A pair is the leader's value in a month and the follower's exactly `lag_months` later, both non-null. The Pearson
    correlation is null if either side's standard deviation is at most `stddev_threshold`.

    Pairs are generated from one row per month and aggregated directly, without a join. No shuffle is needed if the
    input is already partitioned by `keys`.
    """
    wide = pivot_measures(series, [*keys, "date"], measures)
    monthly = wide.select(
        *keys, month_index("date").alias("month"), array(*measures).alias("values")
    )
    lookahead_window = (
        Window.partitionBy(*keys).orderBy("month").rangeBetween(0, max_lag)
    )
    pairs = (
        monthly.withColumn(
            "coming", collect_list(struct("month", "values")).over(lookahead_window)
        )
        .select(
            *keys,
            "month",
            "values",
            inline("coming").alias("later_month", "later_values")
        )
        .select("*", posexplode("values").alias("leader", "x"))
        .filter(col("x").isNotNull())
        .select("*", posexplode("later_values").alias("follower", "y"))
        .filter(col("y").isNotNull() & (col("leader") != col("follower")))
    )
    stddevs = stddev_pop("x"), stddev_pop("y")
    correlation = when(
        least(*stddevs) > stddev_threshold,
        try_divide(covar_pop("x", "y"), stddevs[0] * stddevs[1]),
    )
    return (
        pairs.groupBy(
            *keys,
            "leader",
            "follower",
            (col("later_month") - col("month")).alias("lag_months")
        )
        .agg(count("*").alias("n_pairs"), correlation.alias("correlation"))
        .withColumns(
            {side: get(lit(list(measures)), side) for side in ("leader", "follower")}
        )
    )
