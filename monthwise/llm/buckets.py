"""Bucketed shuffle for records that are too small and numerous to shuffle as individual Spark rows.

Each task hash-partitions a batch of records into buckets, and Spark shuffles each bucket's slice as one serialized
Arrow value. To keep these payloads large, a batch is split into at most `FAN_OUT` slices. With more buckets than that,
the shuffle runs in multiple stages, routing each record to a nearby bucket first and then to its final one. A shuffle
partition can hold any number of buckets, in sorted order, and its task processes them one at a time.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from monthwise.llm.arrays import lengths_to_offsets
from monthwise.operators.skew import get_shuffle_partitions

FAN_OUT = 4096

Batches = Iterator[pa.RecordBatch]
# Yields record batches, each paired with the per-record hashes that determine bucket assignment.
Partitioner = Callable[[Batches], Iterator[tuple[pa.RecordBatch, np.ndarray]]]


def _shuffle_to_buckets(
    df: DataFrame, partitioner: Partitioner, count: int, group_size: int
) -> DataFrame:
    """Shuffle each record to the group of `group_size` consecutive buckets that contains its final bucket."""

    def serialize_slices(batches: Batches) -> Batches:
        rng = Random(TaskContext.get().partitionId())
        for records, hashes in partitioner(batches):
            bucket_ids = (hashes % count).astype(np.int32)
            group_ids = (bucket_ids // group_size).astype(np.min_scalar_type(count))
            sorted_records = records.append_column("bucket", pa.array(bucket_ids)).take(
                np.argsort(group_ids, kind="stable")
            )
            unique_groups, sizes = np.unique(group_ids, return_counts=True)
            payloads = (
                sorted_records.slice(*span).serialize()
                for span in zip(lengths_to_offsets(sizes), sizes, strict=False)
            )
            group_starts = unique_groups.astype(np.int32) * group_size
            targets = group_starts + rng.getrandbits(31) % np.minimum(
                count - group_starts, group_size
            )
            yield pa.record_batch(
                {
                    "target": targets,
                    "items": pa.array(map(bytes, payloads), pa.binary()),
                }
            )

    n_partitions = min(count, get_shuffle_partitions(df))
    shuffled_df = df.mapInArrow(
        serialize_slices, "target int, items binary"
    ).repartitionById(n_partitions, "target")
    return (
        shuffled_df
        if n_partitions == count
        else shuffled_df.sortWithinPartitions("target")
    )


def _deserialize_buckets(batches: Batches, schema: pa.Schema) -> Batches:
    payload_schema = schema.append(pa.field("bucket", pa.int32()))
    for _, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("target")
    ):
        yield pa.concat_batches(
            [pa.ipc.read_record_batch(row["items"], payload_schema) for row in rows]
        )


class Buckets:
    """Records of the given `schema`, produced from `df` by `partitioner` and hashed into `count` buckets.

    The caller must ensure that each bucket fits in a task's memory.
    """

    def __init__(
        self, df: DataFrame, partitioner: Partitioner, schema: pa.Schema, count: int
    ):
        def forward_records(
            batches: Batches,
        ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
            return (
                (records.drop_columns("bucket"), records["bucket"].to_numpy())
                for records in _deserialize_buckets(batches, schema)
            )

        group_size = 1
        while group_size * FAN_OUT < count:
            group_size *= FAN_OUT
        self._shares = _shuffle_to_buckets(df, partitioner, count, group_size)
        self._layout = schema
        self._count = count
        while group_size := group_size // FAN_OUT:
            self._shares = _shuffle_to_buckets(
                self._shares, forward_records, count, group_size
            )

    def deal_again(self, partitioner: Partitioner, schema: pa.Schema) -> "Buckets":
        """Apply `partitioner` to each complete bucket and shuffle its output into new buckets."""
        input_schema = self._layout
        return Buckets(
            self._shares,
            lambda batches: partitioner(_deserialize_buckets(batches, input_schema)),
            schema,
            self._count,
        )

    def gather(
        self, func: Callable[[pa.RecordBatch], pa.RecordBatch], output_schema: str
    ) -> DataFrame:
        """Apply `func` to each complete bucket and return the results as a DataFrame."""
        input_schema = self._layout
        return self._shares.mapInArrow(
            lambda batches: map(func, _deserialize_buckets(batches, input_schema)),
            output_schema,
        )
