"""Helpers for renaming, adding and pivoting DataFrame columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from monthwise.functions.names import clean_header


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to unique ASCII snake_case names."""
    (names,) = (
        df.sparkSession.range(1, numPartitions=1)
        .select(clean_header(lit(df.columns)))
        .first()
    )
    return df.toDF(*names)


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a barrier that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, once per reference.
    Filters on a generator's output cannot be pushed below it, so the columns come from a single-row generator.
    """
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def pivot_measures(
    series: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot long-format `(keys, measure, value)` rows to one column per measure. Missing values are null, not zero."""
    return (
        series.filter(col("measure").isin(*measures))
        .groupBy(*keys)
        .agg(
            *[
                F.max(when(col("measure") == measure, col("value"))).alias(measure)
                for measure in measures
            ]
        )
    )


def with_published_names(series: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Filter to the measures in `names` and add each measure's published name as `name`."""
    lookup = create_map(*[lit(text) for pair in names.items() for text in pair])
    return series.filter(col("measure").isin(*names)).withColumn(
        "name", try_element_at(lookup, col("measure"))
    )
