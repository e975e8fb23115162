"""Completeness by age and reporting-lag adjustment for monthly counts with late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from monthwise.functions.dates import days_since
from monthwise.window import ReportingWindow


def with_lag_factor(
    counts: DataFrame, lag_factors: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Add each month's `age_days` as of the run date and the `factor` for that exact age, defaulting to 1."""
    # One row per age within the reporting window is a few thousand rows at most, so this is safe to broadcast.
    factors = lag_factors.filter(
        col("age_days").between(0, (window.as_of - window.start).days)
    )
    return (
        counts.withColumn("age_days", days_since("date", window.as_of))
        .join(broadcast(factors), "age_days", "left")
        .withColumn("factor", coalesce("factor", lit(1.0)))
    )


def count_reported_by_age(ages: DataFrame, arrivals: DataFrame) -> DataFrame:
    """For each `(date, age_days)` row, add the month's count by that age (`n_reported`) and in total (`n_final`).

    `arrivals` has columns `(date, delay_days, n_members)`. A running sum over the union of both tables, ordered by
    age, avoids a non-equi join.
    """
    month_window = Window.partitionBy("date")
    frames = {"n_reported": month_window.orderBy("age_days"), "n_final": month_window}
    return (
        ages.unionByName(
            arrivals.withColumnRenamed("delay_days", "age_days"),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                name: coalesce(F.sum("n_members").over(frame), lit(0))
                for name, frame in frames.items()
            }
        )
        .filter(col("n_members").isNull())
        .drop("n_members")
    )
