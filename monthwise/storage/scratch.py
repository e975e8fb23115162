"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from monthwise.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new, uniquely named folder under the cluster's shared checkpoint directory."""
    return Folder(spark, _get_checkpoint_dir(spark)) / f"monthwise-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder for a job's output tables: `output_dir` if given, or a scratch folder for a trial run."""
    return (
        Folder(spark, str(output_dir)) if output_dir else create_scratch_folder(spark)
    )


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, so later steps and task retries reuse the result."""
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder.path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()
