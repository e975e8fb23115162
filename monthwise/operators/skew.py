"""Partitioning and join helpers that balance tasks when keys are skewed or small rows are expensive to process."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lag,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from monthwise.session import using_settings
from monthwise.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
# Memory overhead of a narrow row in a broadcast table, excluding its string data.
_BYTES_PER_ROW = 64
# Aggregating this many narrow rows takes about 100 MB per task.
ROWS_PER_TASK = 2**19
# Repartitioning before an aggregation puts its partial and final phases in the same task.
SPREAD_ROWS_PER_TASK = ROWS_PER_TASK // 2


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that raises the shuffle partition count if it is too low for the row count."""
    n_partitions = max(get_shuffle_partitions(rows), ceil(rows.count() / ROWS_PER_TASK))
    return using_settings(
        rows.sparkSession, {"spark.sql.shuffle.partitions": n_partitions}
    )


def repartition_by_keys(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition rows that are far more expensive to process than their size suggests, such as compressed files.

    The explicit partition count stops adaptive query execution (AQE) from coalescing partitions that only look small.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def spread_further(rows: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition to `n_tasks` before an aggregation or join on `keys`, if its own shuffle might use fewer tasks.

    AQE considers only shuffle bytes and coalesces partitions down to one per core. This repartition replaces the
    next step's shuffle and sends all rows for a key to one task, so the keys must not be heavily skewed.
    """
    n_partitions = get_shuffle_partitions(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if n_tasks <= min(n_partitions, n_cores):
        return rows
    # Avoid the default partition count: Spark would optimize away a shuffle identical to the preceding one.
    return rows.repartition(n_tasks + (n_tasks == n_partitions), *keys)


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Estimate a partition count for tables of narrow rows. Each is counted, so they should be materialized."""
    return ceil(sum(table.count() for table in tables) / SPREAD_ROWS_PER_TASK)


def repartition_and_filter_files(
    files: DataFrame, selected_keys: DataFrame, key: str
) -> DataFrame:
    """Repartition files and filter to `selected_keys`. The join reuses that shuffle, so contents are shuffled once."""
    # Spark would push a semi-join below the repartition, causing two shuffles.
    return repartition_by_keys(files, key).join(
        selected_keys.select(key).distinct(), key
    )


def fits_in_broadcast(lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a narrow table is small enough to broadcast, based on its size after filtering."""
    string_columns = [name for name, dtype in lookup.dtypes if dtype == "string"]
    (size_bytes,) = lookup.agg(
        F.sum(octet_length(concat_ws("", *string_columns)) + _BYTES_PER_ROW)
    ).first()
    return (size_bytes or 0) <= max_bytes


def narrowed_to(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `existing` to a superset of the rows whose keys match `batch` (null-safe). `batch` is read twice.

    A small batch filters the scan with a broadcast semi-join on its key hashes, so a later join shuffles only the
    existing rows that could match. If the batch is too large to broadcast, `existing` is returned unfiltered.
    """
    key_hashes = batch.select(xxhash64(*keys).alias("wanted"))
    if not fits_in_broadcast(key_hashes):
        return existing
    return existing.join(
        broadcast(key_hashes), xxhash64(*keys) == col("wanted"), "left_semi"
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join skewed rows to a lookup that has one row per key and is too large to broadcast.

    Rows are salted with a hash of `salt_by`. A lookup row is replicated only for the salts that occur with its key,
    so a rare key needs one copy and a hot key is spread across all shuffle partitions. `rows` is read twice.
    """
    salted = rows.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(rows)))
    )
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the `order_by` columns of the preceding row in the group, for groups of any size.

    A plain `lag` sorts a whole group in one task. Here the table is range-partitioned evenly, `lag` runs within each
    partition, and a partition's first row takes the last row of the preceding one. `order_by` must be unique within
    a group. Range boundaries are sampled, so the partitions are materialized before anything depends on them.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    sort_key = struct(*order_by)
    partition_ends = partitioned.groupBy(*keys, "slice").agg(
        F.max(sort_key).alias("last")
    )
    previous_partition_ends = partition_ends.select(
        *keys,
        "slice",
        lag("last").over(Window.partitionBy(*keys).orderBy("slice")).alias("previous")
    )
    previous_in_partition = lag(sort_key).over(
        Window.partitionBy(*keys, "slice").orderBy(*order_by)
    )
    return (
        partitioned.join(previous_partition_ends, [*keys, "slice"], "left")
        .withColumn("previous", coalesce(previous_in_partition, "previous"))
        .drop("slice")
    )
