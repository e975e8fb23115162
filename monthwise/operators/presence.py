"""Exact sets of months, stored as bitmaps of 64 months per row.

A `(keys, block, mask)` row records which months of a 64-month block the keys occur in. Packing deduplicates like
`distinct`, in one shuffle with partial aggregation, but produces one or two rows per key instead of one per
month. This shrinks downstream joins, shuffles and streaming state accordingly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, explode, getbit, lit, sequence

from monthwise.functions.dates import month_index_to_date

_MONTHS_PER_BLOCK = 64


def pack_months(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the `month_index` values of each key combination into bitmaps. Also supports streaming DataFrames."""
    month_masks = df.selectExpr(
        *keys,
        f"int(month_index div {_MONTHS_PER_BLOCK}) AS block",
        f"shiftleft(1L, month_index % {_MONTHS_PER_BLOCK}) AS mask",
    )
    return merge_months(month_masks, keys)


def merge_months(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the month bitmaps that share the same keys."""
    return packed.groupBy(*keys, "block").agg(bit_or("mask").alias("mask"))


def unpack_months(packed: DataFrame) -> DataFrame:
    """Explode each bitmap to one row per month, replacing `block` and `mask` with `date`."""
    return (
        packed.withColumn("bit", explode(sequence(lit(0), lit(_MONTHS_PER_BLOCK - 1))))
        .filter(getbit("mask", "bit") == 1)
        .withColumn(
            "date", month_index_to_date(col("block") * _MONTHS_PER_BLOCK + col("bit"))
        )
        .drop("block", "mask", "bit")
    )
