"""Shared input reading, checkpointing and execution for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from monthwise.operators.skew import scale_shuffle_partitions
from monthwise.session import ROCKSDB_STATE_CONFIG, using_defaults
from monthwise.sources.inputs import (
    SCHEMAS,
    Source,
    conform_to_schema,
    load,
    table_path,
)
from monthwise.storage.folders import Folder
from monthwise.storage.scratch import resolve_output_folder

REPLAY_BATCHES = 3
# A record takes under ten bytes on disk, so Spark's default split size would give each task 15 million records.
_SMALL_SPLITS_CONFIG = {"spark.sql.files.maxPartitionBytes": "16m"}
# Tracking the state row count costs a lookup per write and only feeds progress metrics that `catch_up` never returns.
_NO_STATE_ROW_TRACKING_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int
) -> DataFrame:
    """Read an input table's folder as a file stream, using its declared schema."""
    path = table_path(data_dir, name)
    # By default, Spark skips new files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFileAge="36500d", maxBytesPerTrigger=max_batch_bytes
    )
    # Spark can only stream a single file when partition discovery is disabled.
    return conform_to_schema(
        reader.parquet(path, recursiveFileLookup=Folder(spark, path).is_file()), name
    )


class StreamingJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in one folder.

    Records can arrive arbitrarily late, so no stream has a watermark. All batch writes are idempotent, which
    together with Spark's checkpoint gives exactly-once results across restarts.
    """

    inputs: tuple[str, ...]

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the transformations and sink for the streams named in `inputs`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Return a checkpointed writer for streams from any source. The caller sets the trigger and starts it."""
        return self.sink(*streams).option(
            "checkpointLocation", (self.folder / "_progress").path
        )

    def catch_up(self, data_dir: str, max_batch_bytes: int = 2**40) -> None:
        """Process the input files that have arrived since the last run, then stop.

        The first run permanently fixes the number of state partitions, so it is sized for the largest input.
        """
        spark = self.folder.spark
        streams = [
            read_input_stream(spark, data_dir, name, max_batch_bytes)
            for name in self.inputs
        ]
        with using_defaults(
            spark,
            _SMALL_SPLITS_CONFIG | ROCKSDB_STATE_CONFIG | _NO_STATE_ROW_TRACKING_CONFIG,
        ), ExitStack() as stack:
            if not (self.folder / "_progress").exists():
                for name in self.inputs:
                    backlog_df = spark.read.schema(SCHEMAS[name]).parquet(
                        table_path(data_dir, name)
                    )
                    stack.enter_context(scale_shuffle_partitions(backlog_df))
            self.writer(*streams).trigger(availableNow=True).start().awaitTermination()

    def replay(self, source: Source, n_batches: int = REPLAY_BATCHES) -> None:
        """Replay stored tables through a new job in `n_batches` batches, restarting the query between them."""
        spark = self.folder.spark
        input_root = self.folder / "inbox"
        staging_root = self.folder / "waiting"
        input_folders = {
            name: Folder(spark, table_path(input_root.path, name))
            for name in self.inputs
        }
        # Spark sorts a task's rows before writing unless it can keep one file open per batch, plus a spare.
        writer_config = {"spark.sql.maxConcurrentOutputFileWriters": n_batches + 1}
        for name in self.inputs:
            df = load(spark, source, name)
            # An empty file guarantees a first micro-batch, and therefore a result, even if the table has no rows.
            df.limit(0).write.parquet((input_folders[name] / "delivery=0").path)
            batched_df = df.withColumn(
                "delivery", monotonically_increasing_id() % n_batches + 1
            )
            with using_defaults(df.sparkSession, _SMALL_SPLITS_CONFIG | writer_config):
                batched_df.write.partitionBy("delivery").parquet(
                    (staging_root / name).path
                )
        for batch_dir in (
            f"delivery={batch_number}" for batch_number in range(1, n_batches + 1)
        ):
            for name in self.inputs:
                if batch_dir in (staging_root / name).names():
                    (staging_root / name / batch_dir).move_to(
                        input_folders[name] / batch_dir
                    )
            self.catch_up(input_root.path)


def run_stream(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    name: str,
    job_factory: Callable[[Folder], StreamingJob],
) -> DataFrame:
    """Run a streaming job on all available input and return its result.

    With an `output_dir`, the job reads the input folders under `source` incrementally, so each call processes only
    new files. Without one, the stored tables are replayed through it in scratch space.
    """
    streaming_job = job_factory(resolve_output_folder(spark, output_dir) / name)
    if output_dir:
        streaming_job.catch_up(source)
    else:
        streaming_job.replay(source)
    return streaming_job.result()
