"""Reduce a corpus before suffix sorting without losing any repeated window.

A window's anchor is the minimum hash of its shorter substrings (winnowing: Schleimer et al., 2003), and a phrase is
a run of consecutive windows with the same anchor. Equal windows have equal anchors, so a phrase with a unique anchor
contains no duplicates. Among identical phrases only the first needs sorting, as in prefix-free parsing (Boucher
et al., 2019). Hashes are only used to rule out duplicates: a collision adds work but never changes the result.

Passages are `(order, key, start, content)` rows: the document's sort order and hash, the passage's byte offset, and
its bytes. A range of windows in a document is packed into one integer as `start * RANGE_MULTIPLIER + count`.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, struct

from monthwise.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    chunk_batches,
    coverage,
    flatten_bytes,
    pack_byte_windows,
    concat_ranges,
    find_true_runs,
)
from monthwise.llm.buckets import Buckets
from monthwise.llm.shuffles import checkpoint_rows
from monthwise.operators.skew import get_shuffle_partitions

RANGE_MULTIPLIER = 2**31

_OCCURRENCE_COLUMNS = ("order", "key", "start")
_PASSAGE_SCHEMA = "order long, key long, start int, content binary"
_ANCHOR_SCHEMA = pa.schema(
    {"anchor": "uint32", "key": "int64", "start": "int32", "count": "int16"}
)
_RANGE_SCHEMA = pa.schema({"key": "int64", "stretch": "int64"})
_PHRASE_SCHEMA = pa.schema(
    {
        "order": "int64",
        "key": "int64",
        "start": "int32",
        "content": "binary",
        "anchor": "uint64",
        "contested": "bool",
    }
)
_TEXT_BYTES_PER_BUCKET = 2**24
# Hashing this many windows at a time keeps the arrays in the CPU cache.
_BLOCK_SIZE = 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine aggregates over sliding windows of `width` positions into aggregates over `target_width` positions."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def compute_window_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return, for each sliding window of `data`, the minimum hash of its substrings of length `anchor_bytes`."""
    anchors = np.empty(max(len(data) - window + 1, 0), np.uint64)
    word_bytes = min(anchor_bytes, 8)
    for start in range(0, len(anchors), _BLOCK_SIZE):
        word_hashes = _mix_hash(
            pack_byte_windows(
                data[start : start + _BLOCK_SIZE + window - 1], word_bytes
            )
        )
        hashes = _widen_windows(
            word_hashes,
            word_bytes,
            anchor_bytes,
            lambda left, right: _mix_hash(left) + right,
        )
        anchors[start : start + _BLOCK_SIZE] = _widen_windows(
            hashes, 1, window - anchor_bytes + 1, np.minimum
        )
    return anchors


def _split_phrases(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Split texts into phrases and return each phrase's text index, start offset in `data`, window count and anchor."""
    anchors = compute_window_anchors(data, window, anchor_bytes)
    long_enough = np.diff(offsets) >= window
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets[:-1][long_enough]] = is_boundary[
        offsets[1:][long_enough] - window + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    # Periodic text has the same anchor throughout, so split long runs to keep phrases short.
    max_windows = window - anchor_bytes + 1
    n_parts = np.where(
        boundaries[:-1] + window <= offsets[text_idx + 1],
        -(-np.diff(boundaries) // max_windows),
        0,
    )
    run_idx = np.repeat(np.arange(len(text_idx)), n_parts)
    starts = boundaries[run_idx] + concat_ranges(0, n_parts) * max_windows
    return (
        text_idx[run_idx],
        starts,
        np.minimum(boundaries[run_idx + 1] - starts, max_windows),
        anchors[starts],
    )


def _flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values that occur more than once, and one representative of each distinct value."""
    sort_idx = np.argsort(values)
    sorted_values = values[sort_idx]
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_duplicate, is_representative = np.empty((2, len(values)), bool)
    is_duplicate[sort_idx], is_representative[sort_idx] = (
        ~(is_new[:-1] & is_new[1:]),
        is_new[:-1],
    )
    return is_duplicate, is_representative


def _bucket_hash(anchors: np.ndarray) -> np.ndarray:
    return (_mix_hash(anchors) >> np.uint64(32)).astype(np.int64)


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate how many buckets are needed for each bucket's anchors or phrases to fit in a task's memory."""
    (n_bytes,) = texts.agg(F.sum(length("content"))).first()
    return max(get_shuffle_partitions(texts), (n_bytes or 0) // _TEXT_BYTES_PER_BUCKET)


def _deduplicate_ranges(
    keys: np.ndarray, ranges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_idx = np.lexsort((ranges, keys))
    keys, ranges = keys[sort_idx], ranges[sort_idx]
    is_new = (np.diff(keys, prepend=keys[:1]) != 0) | (np.diff(ranges, prepend=-1) != 0)
    return keys[is_new], ranges[is_new]


def _partition_shared_ranges(
    buckets: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the ranges that have a duplicate anchor, partitioned by document key."""
    for anchors in buckets:
        shared = anchors.filter(_flag_duplicates(anchors["anchor"].to_numpy())[0])
        keys, starts, counts = (
            shared[name].to_numpy().astype(np.int64)
            for name in ("key", "start", "count")
        )
        keys, ranges = _deduplicate_ranges(keys, starts * RANGE_MULTIPLIER + counts)
        yield pa.record_batch([keys, ranges], schema=_RANGE_SCHEMA), keys


def _group_by_document(bucket: pa.RecordBatch) -> pa.RecordBatch:
    keys, ranges = _deduplicate_ranges(
        bucket["key"].to_numpy(), bucket["stretch"].to_numpy()
    )
    doc_keys, sizes = np.unique(keys, return_counts=True)
    return pa.record_batch(
        {
            "key": doc_keys,
            "shared": pa.ListArray.from_arrays(lengths_to_offsets(sizes), ranges),
        }
    )


def find_shared_ranges(
    texts: DataFrame, window: int, anchor_bytes: int, n_buckets: int
) -> DataFrame:
    """Find the window ranges in `(key, content)` texts whose anchor occurs more than once, as `(key, shared)` rows.

    Each chunk sends one row per distinct anchor to that anchor's bucket. Duplicates within the chunk are routed
    together by a document key instead, so a frequent anchor does not cause bucket skew.
    """

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for chunk in chunk_batches(batches, "content"):
            (data, offsets), keys = (
                flatten_bytes(chunk["content"]),
                chunk["key"].to_numpy(),
            )
            text_idx, starts, counts, anchors = _split_phrases(
                data, offsets, window, anchor_bytes
            )
            columns = [
                anchors.astype(np.uint32),
                keys[text_idx],
                starts - offsets[text_idx],
                counts,
            ]
            anchor_batch = pa.record_batch(columns, schema=_ANCHOR_SCHEMA)
            is_duplicate, is_representative = _flag_duplicates(anchors)
            yield anchor_batch.filter(is_representative), _bucket_hash(
                anchors[is_representative]
            )
            yield anchor_batch.filter(is_duplicate), np.full(
                np.count_nonzero(is_duplicate), keys[0]
            )

    # Sort so that a retried task produces the same chunks and partitions them the same way.
    sorted_texts = texts.select("key", "content").sortWithinPartitions("key")
    range_buckets = Buckets(
        sorted_texts, partition_anchors, _ANCHOR_SCHEMA, n_buckets
    ).deal_again(_partition_shared_ranges, _RANGE_SCHEMA)
    return checkpoint_rows(
        range_buckets.gather(_group_by_document, "key long, shared array<long>")
    )


def ranges_to_mask(ranges: pa.Array, offsets: np.ndarray, window: int) -> np.ndarray:
    """Convert per-text lists of window ranges into a byte mask that is true where one of those windows starts."""
    text_idx = np.repeat(
        np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
    )
    local_starts, counts = np.divmod(ranges.flatten().to_numpy(), RANGE_MULTIPLIER)
    starts = offsets[text_idx] + local_starts
    return coverage(
        starts,
        np.minimum(starts + counts, offsets[text_idx + 1] - window + 1),
        offsets[-1],
    )


def _slice_passages(
    chunk: pa.RecordBatch, text_idx: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    """Return passage columns for the given byte ranges of a passage chunk's flattened content."""
    data, offsets = flatten_bytes(chunk["content"])
    order, key, parent_start = (
        chunk[name].to_numpy()[text_idx] for name in _OCCURRENCE_COLUMNS
    )
    content = binary_column(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    return {
        "order": order,
        "key": key,
        "start": (parent_start + starts - offsets[text_idx]).astype(np.int32),
        "content": content,
    }


def extract_shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """Merge the `shared` ranges of `(order, key, content)` texts into passages and keep each one's first occurrence."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "content"):
            _, offsets = flatten_bytes(chunk["content"])
            starts, stops = find_true_runs(
                ranges_to_mask(chunk["shared"], offsets, window)
            )
            text_idx = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.record_batch(
                _slice_passages(chunk, text_idx, starts, stops - starts + window - 1)
            )

    passages = texts.withColumn("start", lit(0)).mapInArrow(
        extract_passages, _PASSAGE_SCHEMA
    )
    return checkpoint_rows(
        passages.groupBy("content")
        .agg(F.min(struct(*_OCCURRENCE_COLUMNS)).alias("first"))
        .select("first.*", "content")
    )


def _keep_first_occurrences(phrases: pa.RecordBatch) -> pa.RecordBatch:
    codes = phrases["content"].dictionary_encode().indices.to_numpy()
    sort_idx = np.lexsort(
        [*(phrases[name].to_numpy() for name in reversed(_OCCURRENCE_COLUMNS)), codes]
    )
    return phrases.take(sort_idx[np.diff(codes[sort_idx], prepend=-1) != 0])


def _has_cross_document_anchor(phrases: pa.RecordBatch) -> np.ndarray:
    """Return whether each phrase's anchor occurs in more than one document within the batch."""
    anchor_codes = phrases["anchor"].dictionary_encode().indices.to_numpy()
    keys = phrases["key"].to_numpy()
    reference_keys = np.empty_like(keys)
    reference_keys[anchor_codes] = keys
    return (
        np.bincount(anchor_codes, keys != reference_keys[anchor_codes])[anchor_codes]
        > 0
    )


def build_phrase_dictionary(
    passages: DataFrame, window: int, anchor_bytes: int, n_buckets: int
) -> DataFrame:
    """Return the first occurrence of each phrase in the passages, with its `n_windows`.

    `content` is null when all phrases with that anchor first occur in the same document, since their windows then
    have no duplicate in an earlier one. Other phrases are `contested`, and a few of their later occurrences may also
    be returned: once a chunk finds an anchor in multiple documents, it sends one flagged phrase to the anchor's
    bucket and partitions the rest by content hash, so a frequent anchor does not cause bucket skew.
    """

    def partition_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for chunk in chunk_batches(batches, "content", 2**19):
            text_idx, starts, counts, anchors = _split_phrases(
                *flatten_bytes(chunk["content"]), window, anchor_bytes
            )
            columns = _slice_passages(chunk, text_idx, starts, counts + window - 1) | {
                "anchor": anchors
            }
            phrases = _keep_first_occurrences(pa.record_batch(columns))
            anchors = phrases["anchor"].to_numpy()
            is_cross_document = _has_cross_document_anchor(phrases)
            hashes = _bucket_hash(anchors)
            use_content_hash = is_cross_document & ~_flag_duplicates(anchors)[1]
            hashes[use_content_hash] = list(
                map(
                    zlib.crc32,
                    phrases["content"].filter(use_content_hash).to_numpy(False),
                )
            )
            yield phrases.append_column(
                "contested", pa.array(is_cross_document)
            ), hashes

    def deduplicate_bucket(bucket: pa.RecordBatch) -> pa.RecordBatch:
        phrases = _keep_first_occurrences(bucket)
        is_flagged = pc.is_in(
            phrases["anchor"], bucket["anchor"].filter(bucket["contested"])
        )
        content = pc.if_else(
            pc.or_(is_flagged, _has_cross_document_anchor(phrases)),
            phrases["content"],
            None,
        )
        n_windows = pc.binary_length(phrases["content"]).to_numpy() - window + 1
        return (
            phrases.select(_OCCURRENCE_COLUMNS)
            .append_column("content", content)
            .append_column("n_windows", pa.array(n_windows))
        )

    buckets = Buckets(passages, partition_phrases, _PHRASE_SCHEMA, n_buckets)
    return checkpoint_rows(
        buckets.gather(deduplicate_bucket, f"{_PASSAGE_SCHEMA}, n_windows int")
    )
