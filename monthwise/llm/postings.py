"""Inverted index, sharded by document so that each shard can be searched independently.

A shard is a group of consecutive documents read by one task. Building the index therefore needs no shuffle, and a
term that occurs in every document has a short posting list in each shard instead of a single long one.

The index is a regular table with one row per `shard` and `term`. `members` holds the shard-local positions of the
`n_documents` that contain the term, and `counts` holds their term frequencies, which sum to `n_uses`. The
`ALL_DOCUMENTS_TERM` row counts all terms, so it stores the document lengths. Its `doc_ids` maps positions to ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from monthwise.llm.arrays import (
    binary_column,
    chunk_batches,
    dictionary_encode_lists,
    flatten_bytes,
    parent_indices,
)
from monthwise.llm.corpus import text_or_empty
from monthwise.llm.shuffles import checkpoint_rows

ALL_DOCUMENTS_TERM = ""
SHARD_BYTES = 2**24

_INDEX_SCHEMA = "shard long, term string, n_documents long, n_uses long, members binary, counts binary, doc_ids array<long>"
_POSTING_DTYPE = np.dtype("<u4")
# Per-document overhead in a shard, excluding the text.
_BYTES_PER_DOCUMENT = 64
_NORMALIZATION_TABLE = np.array(
    [
        b if b > 127 else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ],
    np.uint8,
)


def searchable_text() -> Column:
    """Return the `text` column as non-null, valid UTF-8, as required by `extract_terms`."""
    return make_valid_utf8(text_or_empty()).alias("text")


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the distinct terms, each token's index into them, and the per-text offsets.

    A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """
    data, offsets = flatten_bytes(texts)
    return dictionary_encode_lists(
        pc.ascii_split_whitespace(
            binary_column(_NORMALIZATION_TABLE[data], offsets).view(pa.string())
        )
    )


def decode_postings(encoded_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a `members` or `counts` column into a flat integer array and per-list offsets."""
    data, offsets = flatten_bytes(encoded_lists)
    return (
        data.view(_POSTING_DTYPE).astype(np.int64),
        offsets // _POSTING_DTYPE.itemsize,
    )


def _batch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in chunk_batches(batches, "text", shard_bytes // 8):
        buffer.append(chunk)
        buffered_bytes += chunk["text"].nbytes + _BYTES_PER_DOCUMENT * len(chunk)
        if buffered_bytes >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_posting_lists(
    terms: pa.Array,
    doc_positions: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    doc_ids: pa.Array,
) -> dict:
    return {
        "term": terms,
        "n_documents": np.diff(offsets),
        "n_uses": np.add.reduceat(counts, offsets[:-1]),
        "members": binary_column(doc_positions.astype(_POSTING_DTYPE), offsets),
        "counts": binary_column(counts.astype(_POSTING_DTYPE), offsets),
        "doc_ids": doc_ids,
    }


def _invert_documents(documents: pa.RecordBatch) -> Iterator[dict]:
    """Yield a shard's posting lists. Positions follow `doc_id` order, nulls last, so searches can break ties on them."""
    sorted_docs = documents.sort_by("doc_id")
    terms, codes, offsets = extract_terms(sorted_docs["text"])
    if not len(terms):
        return
    non_empty = np.flatnonzero(np.diff(offsets))
    doc_ids = pa.ListArray.from_arrays([0, len(sorted_docs)], sorted_docs["doc_id"])
    yield _build_posting_lists(
        pa.array([ALL_DOCUMENTS_TERM]),
        non_empty,
        np.diff(offsets)[non_empty],
        np.array([0, len(non_empty)]),
        doc_ids,
    )
    postings, counts = np.unique(
        codes * len(sorted_docs) + parent_indices(offsets), return_counts=True
    )
    list_offsets = np.searchsorted(
        postings, np.arange(len(terms) + 1) * len(sorted_docs)
    )
    yield _build_posting_lists(
        terms,
        postings % len(sorted_docs),
        counts,
        list_offsets,
        pa.nulls(len(terms), doc_ids.type),
    )


def build_index(documents: DataFrame, *, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build a full-text inverted index. `shard_bytes` limits task memory and does not affect search results.

    Every row is indexed as a document, including duplicates and rows with a null id. A null text has no terms, and
    empty input produces an empty index. Only `doc_id` and `text` are read.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_docs in enumerate(
            _batch_into_shards(batches, shard_bytes),
            start=TaskContext.get().partitionId() << 32,
        ):
            for posting_lists in _invert_documents(shard_docs):
                yield pa.record_batch(
                    {
                        "shard": np.full(len(posting_lists["term"]), shard_id),
                        **posting_lists,
                    }
                )

    return checkpoint_rows(
        documents.select(col("doc_id").cast("long"), searchable_text()).mapInArrow(
            index_partition, _INDEX_SCHEMA
        )
    )


def build_incremental_shards(
    index: DataFrame, documents: DataFrame, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Index new documents and return the rows to append to an existing index. Existing shards are not rewritten.

    Searches aggregate statistics across all shards, so rankings match those of a full rebuild. Do not union two
    `build_index` results instead, because their shard ids would collide.
    """
    (next_shard_id,) = index.agg(coalesce(F.max("shard") + 1, lit(0))).first()
    return build_index(documents, shard_bytes=shard_bytes).withColumn(
        "shard", col("shard") + next_shard_id
    )
