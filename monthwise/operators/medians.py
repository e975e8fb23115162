"""Exact medians for groups of any size. Spark's built-in `median` collects a group's distinct values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    reflect,
    shiftright,
    when,
)

from monthwise.storage.scratch import materialize

_BITS_PER_PASS = 16


def _flip_negatives(bits: Column) -> Column:
    return when(bits < 0, bits.bitwiseXOR(2**63 - 1)).otherwise(bits)


def _to_sortable_bits(value: Column) -> Column:
    return _flip_negatives(
        reflect(lit("java.lang.Double"), lit("doubleToLongBits"), value).cast("bigint")
    )


def _from_sortable_bits(bits: Column) -> Column:
    return reflect(
        lit("java.lang.Double"), lit("longBitsToDouble"), _flip_negatives(bits)
    ).cast("double")


def _count_by_bucket(values: DataFrame, keys: Sequence[str], shift: int) -> DataFrame:
    """Count rows per group, bucketed by the value's leading bits."""
    return values.groupBy(*keys, shiftright("value", shift).alias("bucket")).agg(
        count("*").alias("n")
    )


def _select_rank_buckets(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each target `rank` as `prefix`, and make the rank relative to that bucket."""
    n_preceding = F.sum("n").over(
        Window.partitionBy(*keys, "side").orderBy("bucket")
    ) - col("n")
    return (
        candidates.withColumn("rank", col("rank") - n_preceding)
        .filter(col("rank").between(1, col("n")))
        .select(*keys, "n_values", "side", "rank", col("bucket").alias("prefix"))
    )


class Distribution:
    """The non-null values of an integer or double column per group, materialized once without repartitioning.

    Only per-bucket counts are shuffled. Keys must be non-null and low-cardinality, such as a reporting window's
    months by sex, because two rows per group are broadcast.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], column: str):
        self.keys = keys
        self._is_double = dict(df.dtypes)[column] == "double"
        value = (
            _to_sortable_bits(col(column))
            if self._is_double
            else col(column).cast("bigint")
        )
        self._values = materialize(
            df.filter(col(column).isNotNull()).select(*keys, value.alias("value"))
        )

    def n_positive(self) -> DataFrame:
        """Count the positive values in each group, as `(keys, n_positive)`."""
        return self._values.groupBy(*self.keys).agg(
            count_if(col("value") > 0).alias("n_positive")
        )

    def median(self) -> DataFrame:
        """Return the exact median of each group as `(keys, n_values, median)`.

        Radix selection finds the two middle values 16 bits at a time, most significant first. Each pass counts rows
        by bucket and descends into the bucket containing the middle rank, so no window partition exceeds 65,536 rows.
        """
        values, keys = self._values, self.keys
        max_magnitude = (
            values.agg(F.max(greatest("value", bitwise_not("value")))).first()[0] or 0
        )
        top_shift, *lower_shifts = reversed(
            range(0, max_magnitude.bit_length() + 1, _BITS_PER_PASS)
        )

        middle_ranks = array(
            *[shiftright(col("n_values") + offset, 1) for offset in (1, 2)]
        )
        target_buckets = _select_rank_buckets(
            _count_by_bucket(values, keys, top_shift)
            .withColumn("n_values", F.sum("n").over(Window.partitionBy(*keys)))
            .select("*", posexplode(middle_ranks).alias("side", "rank")),
            keys,
        )
        for shift in lower_shifts:
            prefixed = values.withColumn(
                "prefix", shiftright("value", shift + _BITS_PER_PASS)
            )
            candidates = prefixed.join(broadcast(target_buckets), [*keys, "prefix"])
            target_buckets = _select_rank_buckets(
                _count_by_bucket(
                    candidates, [*keys, "n_values", "side", "rank"], shift
                ),
                keys,
            )
        middle_values = (
            target_buckets.withColumn("prefix", _from_sortable_bits(col("prefix")))
            if self._is_double
            else target_buckets
        )
        return middle_values.groupBy(*keys, "n_values").agg(
            avg("prefix").alias("median")
        )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact median of a column per group as `(keys, n_values, median)`. See `Distribution`."""
    return Distribution(df, keys, column).median()
