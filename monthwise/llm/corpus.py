"""Shared helpers for corpus operators: table readers, text and word handling, folds, labels and record packing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    struct,
)
from pyspark.sql.types import StructField, StructType

from monthwise.operators.skew import fits_in_broadcast
from monthwise.sources.inputs import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column as `(doc_id, label)`."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", col(label_col).alias("label")
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that should not leak into training data: `item_id` and `text`."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat logs with one row per turn: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping all other columns to avoid name collisions."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join on `doc_id` to add a `label` of 0 or 1. Other labels are ignored, and a document with both gets 1."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return df.join(
        broadcast(doc_labels) if fits_in_broadcast(doc_labels) else doc_labels, "doc_id"
    )


def pack_record(documents: DataFrame) -> Column:
    """Pack all columns into a `record` struct, so they can pass through an operator without name collisions."""
    positional_fields = [
        StructField(f"c{index}", field.dataType)
        for index, field in enumerate(documents.schema)
    ]
    return struct("*").cast(StructType(positional_fields)).alias("record")


def get_record_text(documents: DataFrame) -> Column:
    """Extract the full text from a packed `record` of `documents`, which avoids storing it twice."""
    return text_or_empty(
        f"record.c{[name.lower() for name in documents.columns].index('text')}"
    )


def unpack_records(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Expand the `record` struct back into the original columns of `documents`."""
    return df.select("record.*").toDF(*documents.columns)
