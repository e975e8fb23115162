"""Parallel reading and writing of a corpus as a single entropy-coded stream of token ids.

A token folder contains:

- `blocks/`: one file per shard, in `doc_id` order. Each row is an independent rANS block of whole documents, with
  their ids and lengths. Parquet is only a container for the blocks, making writes retry-safe on any file system.
- `manifest.json`: the frequency table shared by all blocks, and each shard's start offset in the stream. It is
  written last, so a folder without it is incomplete.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    expr,
    from_json,
    greatest,
    least,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.llm import rans
from monthwise.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    chunk_batches,
    flatten_bytes,
)
from monthwise.llm.shuffles import checkpoint_with_row_ids
from monthwise.llm.tokens import tokenize, get_vocabulary_size
from monthwise.storage.folders import Folder

_MANIFEST_FILENAME = "manifest.json"
_FORMAT = "rans64-interleaved-1"


def _count_token_ids(tokenized: DataFrame, id_type: str, n_symbols: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_symbols, np.int64)
        for chunk in chunk_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(chunk["ids"])[0].view(id_type), minlength=n_symbols
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_symbols, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _blocks(
    sorted_df: DataFrame, frequencies: np.ndarray, id_type: str, block_ids: int
) -> DataFrame:
    header_ddl = "shard int, offset long, doc_ids array<long>, lengths array<long>"
    schema = StructType.fromDDL(f"{header_ddl}, {rans.BLOCK_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, offset = rans.RansCoder(frequencies), 0
        for chunk in chunk_batches(
            batches, "ids", block_ids * np.dtype(id_type).itemsize
        ):
            block = coder.encode(flatten_bytes(chunk["ids"])[0].view(id_type))
            block.update(shard=TaskContext.get().partitionId(), offset=offset)
            block.update(
                doc_ids=chunk["doc_id"].to_pylist(), lengths=chunk["length"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist([block], arrow_schema)
            offset += block["n_ids"]

    return sorted_df.select("doc_id", "length", "ids").mapInArrow(encode_shard, schema)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    block_ids: int = 2**21,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to a new token folder in `doc_id` order.

    A null or empty text produces only `end_id`. A document with more than `block_ids` tokens gets its own block. Null
    document ids sort last, and rows with duplicate ids are all written, ordered by a checksum of their content. Empty
    input produces a folder with no documents. Only `doc_id` and `text` are read.
    """
    folder = Folder(documents.sparkSession, path)
    n_symbols = max(get_vocabulary_size(tokenizer_path), end_id + 1)
    id_type = "<u2" if n_symbols <= 2**16 else "<u4"
    tokenized = checkpoint_with_row_ids(
        tokenize(documents, tokenizer_path, end_id, id_type=id_type).withColumn(
            "tie", crc32("ids")
        )
    )
    frequencies = rans.quantize_frequencies(
        _count_token_ids(tokenized, id_type, n_symbols)
    )

    order = [asc_nulls_last("doc_id"), "tie", "row"]
    blocks = _blocks(
        tokenized.repartitionByRange(*order).sortWithinPartitions(*order),
        frequencies,
        id_type,
        block_ids,
    )
    blocks.write.parquet((folder / "blocks").path, compression="none")

    written_blocks = folder.spark.read.schema(blocks.schema).parquet(
        (folder / "blocks").path
    )
    shard_sizes = dict(written_blocks.groupBy("shard").sum("n_ids").collect())
    shard_starts = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    manifest = {
        "format": _FORMAT,
        "n_ids": sum(shard_sizes.values()),
        "shard_starts": list(shard_starts),
    }
    folder.create_json(
        _MANIFEST_FILENAME, {**manifest, "frequencies": frequencies.tolist()}
    )


def _load_token_folder(spark: SparkSession, path: str) -> tuple[DataFrame, Broadcast]:
    """Return the blocks with their `start` offsets in the stream, and the broadcast frequency table."""
    folder = Folder(spark, path)
    manifest = folder.read_json(_MANIFEST_FILENAME)
    if manifest["format"] != _FORMAT:
        raise ValueError(f"{path} has the unknown format {manifest['format']}")
    shard_starts = from_json(lit(str(manifest["shard_starts"])), "array<long>")
    blocks = spark.read.parquet((folder / "blocks").path)
    frequencies = spark.sparkContext.broadcast(np.array(manifest["frequencies"]))
    return (
        blocks.withColumn("start", shard_starts[col("shard")] + col("offset")),
        frequencies,
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token folder as one row per document: `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

    Token ids are little-endian unsigned 32-bit integers. A corrupt block fails the job instead of returning wrong ids.
    """
    blocks, frequencies = _load_token_folder(spark, path)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequencies.value)
        for block in _iter_blocks(batches):
            offsets = lengths_to_offsets(block["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_column(coder.decode(block), offsets),
                }
            )

    return blocks.mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids in the stream range `[start, stop)` as one `(start, ids)` row per overlapping block.

    Decoding starts from the nearest rANS checkpoint.
    """
    blocks, frequencies = _load_token_folder(spark, path)

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequencies.value)
        for block in _iter_blocks(batches):
            ids = coder.decode(
                block, block["first"] - block["start"], block["stop"] - block["start"]
            )
            yield pa.record_batch({"start": [block["first"]], "ids": [ids.tobytes()]})

    overlap = {
        "first": greatest("start", lit(start)),
        "stop": least(expr("start + n_ids"), lit(stop)),
    }
    return (
        blocks.withColumns(overlap)
        .where("first < stop")
        .mapInArrow(decode_range, "start long, ids binary")
    )
