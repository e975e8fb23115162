"""Skew-tolerant joins, aggregates and running totals, and helpers for checkpointing intermediate DataFrames."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from monthwise.operators.skew import get_shuffle_partitions
from monthwise.storage.scratch import create_scratch_folder

# Applied while writing a checkpoint. Values already set on the session take precedence.
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default batch sizes assume small rows, and use hundreds of megabytes when the rows are documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
# A block has up to 4,096 rows: enough documents to justify a separate file, and few enough to collect into one array.
_BLOCK_BITS = 12


@contextmanager
def _use_checkpoint_conf(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _CHECKPOINT_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _CHECKPOINT_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the cluster's shared checkpoint folder and read it back, truncating its lineage.

    Losing an executor then costs a re-read instead of a full recomputation. This also lets Spark clean up the upstream
    shuffle files immediately, so a long job only needs disk space for one step at a time.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark).path
    with _use_checkpoint_conf(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_with_row_ids(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with a unique `row` id that distinguishes duplicate rows and is stable across reads."""
    return checkpoint_rows(df.withColumn("row", monotonically_increasing_id()))


def _block_id() -> Column:
    return shiftright("row", _BLOCK_BITS).alias("block")


def checkpoint_bucketed(df: DataFrame) -> DataFrame:
    """Checkpoint wide rows with `row` ids, bucketed by `block` so `with_row_flag` can join without shuffling them.

    A block is a range of consecutive rows from one task, so the write needs no shuffle and at most one file per block.
    Spark only tracks bucketing through its catalog, so a table is registered and then dropped once it has been
    resolved. The data files are kept.
    """
    spark = df.sparkSession
    table_name = f"monthwise_{uuid.uuid4().hex}"
    n_buckets = min(
        get_shuffle_partitions(df),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    blocks = df.withColumn("row", monotonically_increasing_id()).select(
        "*", _block_id()
    )
    writer = blocks.write.bucketBy(n_buckets, "block").options(
        path=create_scratch_folder(spark).path, compression="zstd"
    )
    with _use_checkpoint_conf(spark):
        writer.saveAsTable(table_name, format="parquet")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def with_row_flag(df: DataFrame, output_col: str, flagged: DataFrame) -> DataFrame:
    """Add a boolean column indicating whether each `row` id appears in `flagged`.

    `df` must come from `checkpoint_bucketed`. Only the row ids are shuffled, regardless of input size.
    """
    per_block = flagged.groupBy(_block_id()).agg(collect_set("row").alias(output_col))
    joined = df.join(per_block.hint("shuffle_hash"), "block", "left")
    return joined.withColumn(
        output_col, coalesce(array_contains(output_col, col("row")), lit(False))
    )


def join_row_results(df: DataFrame, results: DataFrame) -> DataFrame:
    """Add the columns of `results`, which must contain each `row` id exactly once.

    `df` must come from `checkpoint_bucketed`. Only `results` is shuffled.
    """
    columns = results.drop("row").columns
    per_block = results.groupBy(_block_id()).agg(
        sort_array(collect_list(struct("row", *columns))).alias("results")
    )
    row_result = col("results")[(col("row") % 2**_BLOCK_BITS).cast("int")]
    joined = df.join(per_block.hint("shuffle_hash"), "block", "left")
    return joined.withColumns({name: row_result[name] for name in columns}).drop(
        "results"
    )


def _with_salt(df: DataFrame, salt_by: str | Column) -> DataFrame:
    return df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(4 * get_shuffle_partitions(df)))
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str | Column, how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key, replicating each row only for the salts that occur with its key.

    `df` is read twice. For a null-safe join, wrap the join key in a struct.
    """
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def with_group_aggregate(
    df: DataFrame,
    key: str,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    salt_by: str | Column,
) -> DataFrame:
    """Add the sum, minimum or maximum of `value` over all rows with the same non-null key. `df` is read twice.

    Unlike a window over the key, this sends only one partial aggregate per salt to the key's partition.
    """
    salted = _with_salt(df, salt_by)
    partials = salted.groupBy(key, "salt").agg(agg_func(value).alias(output_col))
    totals = partials.withColumn(
        output_col, agg_func(col(output_col)).over(Window.partitionBy(key))
    )
    return salted.join(totals, [key, "salt"]).drop("salt")


def with_global_rank(df: DataFrame, output_col: str, order: Column) -> DataFrame:
    """Add a zero-based global rank by `order`, which must have no ties.

    The data is range-partitioned, and only the partition sizes are gathered in a single task. Range boundaries are
    sampled and may change on recomputation, so the partitioned data is checkpointed before use.
    """
    partitioned = checkpoint_rows(
        df.repartitionByRange(get_shuffle_partitions(df), order).withColumn(
            "slice", spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(Window.orderBy("slice")) - col("count")
    offsets = (
        partitioned.groupBy("slice")
        .count()
        .select("slice", preceding_count.alias(output_col))
    )
    local_rank = row_number().over(Window.partitionBy("slice").orderBy(order)) - 1
    return (
        partitioned.join(broadcast(offsets), "slice")
        .withColumn(output_col, col(output_col) + local_rank)
        .drop("slice")
    )


def with_running_total(df: DataFrame, key: str, weight: Column) -> DataFrame:
    """Add `before`, the exclusive running total of `weight` per key (including null), ordered by `draw`.

    `draw` must be a uniform 64-bit hash. Its leading bits split each key into ordered, evenly sized slices, and only
    the slice totals are gathered in a single task. `df` is read twice.
    """
    slice_bits = (4 * get_shuffle_partitions(df)).bit_length()
    slice_key = struct(
        col(key).alias("key"), shiftright("draw", 64 - slice_bits).alias("number")
    )
    sliced = df.withColumn("slice", slice_key)

    def sum_preceding(value: Column, partition_by: str, order_by: str) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    totals = sliced.groupBy("slice").agg(F.sum(weight).alias("total"))
    offsets = totals.select(
        "slice",
        sum_preceding(col("total"), "slice.key", "slice.number").alias("before"),
    )
    joined = sliced.join(offsets, "slice")
    return joined.withColumn(
        "before", col("before") + sum_preceding(weight, "slice", "draw")
    ).drop("slice")
