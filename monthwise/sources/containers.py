"""Executor-side reading of ZIP containers, used for both workbooks and bulk archives."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Exceptions the standard library raises for truncated, corrupt or encrypted files and unsupported compression.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
# Keep Arrow batches small, since a single row can hold a megabyte of text.
_ROWS_PER_BATCH = 16


def drain_entry(entry: IO[bytes]) -> None:
    """Read and discard the rest of an open ZIP entry, since its checksum is only verified at EOF."""
    while entry.read(2**20):
        pass


def map_containers(
    files: DataFrame,
    read_fn: Callable[[zipfile.ZipFile], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `read_fn` to each `(url, file_bytes)` container, returning `url`, `readable` and the `schema_ddl` columns.

    `read_fn` must detect corruption in the entries it uses before it returns. Other entries are ignored. A file that
    is corrupt or yields no rows produces a single row with the `schema_ddl` columns set to null.
    """
    schema = StructType.fromDDL(f"url string, readable boolean, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for url, file_bytes in zip(batch["url"], batch["file_bytes"], strict=True):
            try:
                file_rows, readable = (
                    iter(
                        read_fn(zipfile.ZipFile(io.BytesIO(file_bytes.as_py() or b"")))
                    ),
                    True,
                )
            except CORRUPT_FILE_ERRORS:
                file_rows, readable = iter(()), False
            for row in chain([next(file_rows, {})], file_rows):
                yield {"url": url.as_py(), "readable": readable, **row}

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(iter_rows, batches))
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return files.select("url", "file_bytes").mapInArrow(read_batches, schema)
