"""Idempotent merges of an incoming batch into a stored table.

Only the partitions affected by the batch are scanned, only the existing rows it could match are shuffled, and only
its new rows are written.
"""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, every, lit, pmod, xxhash64

from monthwise.operators.skew import (
    narrowed_to,
    get_shuffle_partitions,
    scale_shuffle_partitions,
)
from monthwise.storage.folders import Folder
from monthwise.storage.scratch import cached
from monthwise.storage.tables import SavedTable, collect_partition_values

_MAX_BUCKETS = 64


def _union_with_existing(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Union the incoming and existing rows, flagging the incoming ones with `is_new`."""
    return batch.withColumn("is_new", lit(True)).union(
        existing.select(*batch.columns, lit(False))
    )


def insert_new_rows(table: SavedTable, batch: DataFrame, **audit_values) -> set[str]:
    """Insert the distinct rows not yet in a partitioned table, adding `audit_values` as literal columns.

    Rows are compared with null-safe equality. Returns every partition the batch has rows for, new or not.
    """
    audit_columns = {name: lit(value) for name, value in audit_values.items()}
    if not table.exists():
        with scale_shuffle_partitions(batch):
            table.replace(batch.distinct().withColumns(audit_columns))
        return table.partitions()
    # A batch can be as large as the table, so cache it on disk rather than on the heap.
    with cached(batch, StorageLevel.DISK_ONLY) as cached_batch:
        affected_partitions = collect_partition_values(cached_batch, table.partition_by)
        combined = _union_with_existing(
            cached_batch,
            narrowed_to(
                table.read(affected_partitions), cached_batch, cached_batch.columns
            ),
        )
        flagged = combined.groupBy(*cached_batch.columns).agg(
            every("is_new").alias("is_new")
        )
        with scale_shuffle_partitions(combined):
            table.append(
                flagged.filter("is_new").drop("is_new").withColumns(audit_columns)
            )
    table.compact()
    return affected_partitions


class LatestVersionTable:
    """A merge-on-read table that keeps the rows with the highest version for each key.

    An upsert appends only rows with a new key or a higher version. Superseded rows are filtered out on read and
    eventually removed by compaction. Hash bucketing on the first key lets a batch with few keys skip most of the
    scan; a bucket may span many tasks.
    """

    def __init__(self, folder: Folder, keys: Sequence[str], version: Sequence[str]):
        self.keys = list(keys)
        self.version = list(version)
        self.table = SavedTable(folder, partition_by="bucket")

    def read(self) -> DataFrame:
        return self._greatest(self.table.read()).drop("bucket")

    def upsert(self, batch: DataFrame) -> None:
        """Merge a batch with one version per key, in one or more rows. On a version tie, existing rows are kept."""
        # The first batch fixes the bucket count, so keys stay in the same bucket if the settings change later.
        n_buckets = self.table.properties().get("n_buckets") or min(
            get_shuffle_partitions(batch), _MAX_BUCKETS
        )
        batch = batch.withColumn("bucket", pmod(xxhash64(self.keys[0]), lit(n_buckets)))
        if not self.table.exists():
            self.table.replace(batch, n_buckets=n_buckets)
            return
        with cached(batch):
            existing = self.table.read(
                collect_partition_values(batch, "bucket")
            ).select(*self.keys, *self.version)
            candidate_matches = narrowed_to(existing, batch, self.keys).withColumn(
                "is_new", lit(False)
            )
            combined = batch.withColumn("is_new", lit(True)).unionByName(
                candidate_matches, allowMissingColumns=True
            )
            self.table.append(
                self._greatest(combined, "is_new").filter("is_new").drop("is_new")
            )
        self.table.compact(self._greatest)

    def _greatest(self, df: DataFrame, *tie_breakers: str) -> DataFrame:
        rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(
                *map(desc, self.version), *tie_breakers
            )
        )
        return df.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")
