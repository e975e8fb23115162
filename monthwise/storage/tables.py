"""Named Parquet tables that support full or partition-level overwrites alongside concurrent readers.

Overwriting a folder in place deletes the old rows before the new ones exist. Instead, every write goes to a new
`write=...` folder and is committed by a manifest in `_current` that lists the table's folders. A partial write is
never referenced by a manifest, so the table is unchanged and the write is safe to retry.

Data files are stored under `_writes`, a name that Parquet readers skip. Reading the table's root folder directly
therefore finds no data, rather than a mix of rows from several runs.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from monthwise.storage.folders import Folder, Journal
from monthwise.storage.scratch import resolve_output_folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WRITES_PER_MERGE = 8


def _partition_name(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(_NULL_PARTITION))


def collect_partition_values(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct partition values. Tables are partitioned by date or bucket number, so there are few."""
    return {
        value
        for (value,) in df.select(column)
        .distinct()
        .select(_partition_name(column))
        .collect()
    }


def in_partitions(column: str, partitions: Collection[str]) -> Column:
    """Return a predicate that matches rows in the given partitions."""
    return _partition_name(column).isin(*partitions)


def _parse_partition_value(folder_name: str) -> str:
    return folder_name.rpartition("=")[2]


def _parse_compaction_tier(folder_name: str) -> tuple[int, str]:
    """Return a folder's compaction level and its partition directory (empty if unpartitioned)."""
    write_dir, _, partition_dir = folder_name.partition("/")
    return int(write_dir.removeprefix("write=w").partition("-")[0]), partition_dir


class SavedTable:
    """A Parquet table stored in a folder, optionally partitioned by one date or integer column."""

    def __init__(self, folder: Folder, partition_by: str | None = None):
        self.folder = folder
        self.partition_by = partition_by
        self._journal = Journal(folder / "_current")
        self._writes = folder / "_writes"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._journal.latest() is not None

    def properties(self) -> dict:
        """Return the table properties set by writers, such as the last committed batch ID."""
        return (self._journal.latest() or {}).get("properties", {})

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions."""
        return {_parse_partition_value(name) for name in self._folder_names()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later writes do not affect the result."""
        manifest = self._journal.latest()
        if manifest is None:
            raise FileNotFoundError(f"no table has been saved in {self.folder.path}")
        folder_names = [
            name
            for name in manifest["folders"]
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        return self._read_folders(manifest, folder_names)

    def paths(self) -> list[str]:
        """Return the Parquet folder paths of the current snapshot, for use by external tools."""
        return [(self._writes / name).path for name in self._folder_names()]

    def replace(self, df: DataFrame, **properties) -> None:
        """Overwrite the whole table with `df`."""
        self._commit(df, self._journal.latest(), [], properties)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], **properties
    ) -> None:
        """Overwrite the given partitions with `df`. Other partitions are neither read nor rewritten."""
        previous = self._journal.latest()
        retained_folders = (
            [
                name
                for name in previous["folders"]
                if _parse_partition_value(name) not in partitions
            ]
            if previous
            else []
        )
        if (
            retained_folders
            and (
                stored_schema := StructType.fromJson(previous["schema"]).simpleString()
            )
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"{self.folder.path} holds {stored_schema}, not {df.schema.simpleString()}"
            )
        self._commit(df, previous, retained_folders, properties)

    def append(self, df: DataFrame, **properties) -> None:
        """Append `df` to the table."""
        self.replace_partitions(df, (), **properties)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the `batch_id` property shows that this micro-batch, or a later one, was committed."""
        return self.properties().get("batch_id", -1) >= batch_id

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, then compact the table."""
        if not self.has_batch(batch_id):
            self.append(df, batch_id=batch_id)
        self.compact()

    def compact(
        self, reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge a partition's writes, applying `reduce_fn`, once `WRITES_PER_MERGE` share a compaction level.

        This keeps both the folder count and the write amplification logarithmic in the number of appends.
        """
        while manifest := self._journal.latest():
            tier_sizes = Counter(map(_parse_compaction_tier, manifest["folders"]))
            full_tiers = {
                tier for tier, size in tier_sizes.items() if size >= WRITES_PER_MERGE
            }
            if not full_tiers:
                return
            level = min(full_tiers)[0]
            folders_to_merge = {
                name
                for name in manifest["folders"]
                if _parse_compaction_tier(name) in full_tiers
                and _parse_compaction_tier(name)[0] == level
            }
            retained_folders = [
                name for name in manifest["folders"] if name not in folders_to_merge
            ]
            merged_df = reduce_fn(self._read_folders(manifest, folders_to_merge))
            self._commit(
                merged_df if self.partition_by else merged_df.hint("rebalance"),
                manifest,
                retained_folders,
                {},
                level + 1,
            )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted writes, which a retention policy can delete once no job is using them."""
        in_use = {name.partition("/")[0] for name in self._folder_names()}
        return [
            (self._writes / name).path
            for name in self._writes.names()
            if name not in in_use
        ]

    def _folder_names(self) -> list[str]:
        return (self._journal.latest() or {}).get("folders", [])

    def _read_folders(self, manifest: dict, folder_names: Collection[str]) -> DataFrame:
        spark = self.folder.spark
        schema = StructType.fromJson(manifest["schema"])
        if not folder_names:
            return spark.range(0).select(
                *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
        reader = spark.read.schema(schema).option("basePath", self._writes.path)
        return reader.parquet(
            *[(self._writes / name).path for name in folder_names]
        ).select(*schema.names)

    def _commit(
        self,
        df: DataFrame,
        previous: dict | None,
        retained_folders: list[str],
        properties: dict,
        level: int = 0,
    ):
        if previous and previous["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.folder.path} is partitioned by {previous['partition_by']}"
            )
        manifest = {
            "partition_by": self.partition_by,
            "folders": retained_folders + self._write(df, level),
            "schema": df.schema.jsonValue(),
            "properties": {
                **(previous["properties"] if previous else {}),
                **properties,
            },
        }
        self._journal.add(manifest, after=previous)

    def _write(self, df: DataFrame, level: int) -> list[str]:
        write_dir = f"write=w{level}-{uuid.uuid4().hex[:12]}"
        target = self._writes / write_dir
        if self.partition_by is None:
            df.write.parquet(target.path)
            return [write_dir]
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        df.hint("rebalance", self.partition_by).write.partitionBy(
            self.partition_by
        ).parquet(target.path)
        return [f"{write_dir}/{partition_dir}" for partition_dir in target.names()]


def save_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table `name` with `df` and return the saved data, read back from storage."""
    table = SavedTable(resolve_output_folder(df.sparkSession, output_dir) / name)
    table.replace(df)
    return table.read()


def read_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the table that a job saved as `name`."""
    return SavedTable(Folder(spark, output_dir) / name).read()
