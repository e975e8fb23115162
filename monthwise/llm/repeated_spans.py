"""Exact substring deduplication across documents using a suffix array (Lee et al., 2022).

Sorting a suffix for every byte would shuffle the corpus dozens of times. To avoid that, `phrases` first filters out
provably unique text and deduplicates identical passages, and `suffix_array` sorts the rest. This identifies the first
occurrence of every window, and each document then drops the windows that first occur in an earlier document.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from monthwise.llm import phrases
from monthwise.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    chunk_batches,
    coverage,
    flatten_bytes,
    find_true_runs,
)
from monthwise.llm.corpus import select_id_and_text
from monthwise.llm.shuffles import checkpoint_with_row_ids, checkpoint_rows
from monthwise.llm.suffix_array import rank_windows
from monthwise.operators.skew import get_shuffle_partitions

_MAX_LONG = 2**63 - 1
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"


def _select_window_ranges(
    passages: DataFrame, output_col: str, offset: Column, count: Column
) -> DataFrame:
    packed_range = (
        col("start").cast("long") + offset
    ) * phrases.RANGE_MULTIPLIER + count
    return passages.select("order", "key", packed_range.alias(output_col))


def _find_later_occurrences(passages: DataFrame, window: int) -> DataFrame:
    """Return the passage windows that are preceded by an identical window in the suffix array."""
    # Positions follow document order, so the first window of each rank is the first occurrence.
    stride = 2 * window
    sort_cols = ("order", "key", "start")
    sorted_passages = checkpoint_with_row_ids(
        passages.repartitionByRange(
            get_shuffle_partitions(passages), *sort_cols
        ).sortWithinPartitions(*sort_cols)
    )
    ranks = rank_windows(
        sorted_passages.withColumn("position", col("row") * stride), window
    )
    later_windows = ranks.filter("NOT leads").selectExpr(
        f"position DIV {stride} AS row", f"position % {stride} AS skip"
    )
    return _select_window_ranges(
        later_windows.join(sorted_passages.select("row", *sort_cols), "row"),
        "later",
        col("skip"),
        lit(1),
    )


def _collect_occurrences(passages: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """Collect each document's deduplicated ranges (`distinct`) and the windows in them that are repeats (`later`)."""
    range_dfs = []
    # Long phrases remove most duplicates cheaply. Short phrases then trim what remains around the edits.
    for anchor_bytes, is_last_pass in (
        ((window + 1) // 2, False),
        (window - window // 7, True),
    ):
        dictionary = phrases.build_phrase_dictionary(
            passages, window, anchor_bytes, n_buckets
        )
        passages = dictionary.filter("content IS NOT NULL")
        final_phrases = (
            dictionary if is_last_pass else dictionary.filter("content IS NULL")
        )
        range_dfs.append(
            _select_window_ranges(final_phrases, "distinct", lit(0), col("n_windows"))
        )
    range_dfs.append(_find_later_occurrences(passages, window))
    all_ranges = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), range_dfs
    )
    aggregations = [
        sort_array(collect_list(name)).alias(name) for name in ("distinct", "later")
    ]
    return checkpoint_rows(all_ranges.groupBy("order", "key").agg(*aggregations))


def _find_intra_document_repeats(
    text: np.ndarray, is_repeat: np.ndarray, is_first: np.ndarray, window: int
) -> np.ndarray:
    """Return the positions of repeated windows whose first occurrence is in the same text."""
    hashes = phrases.compute_window_anchors(text, window, window)
    repeats, first_occurrences = np.flatnonzero(is_repeat), np.flatnonzero(is_first)
    first_occurrences = first_occurrences[np.argsort(hashes[first_occurrences])]
    candidates = first_occurrences[
        np.searchsorted(hashes[first_occurrences[:-1]], hashes[repeats])
    ]
    is_hash_match = hashes[candidates] == hashes[repeats]
    repeats, candidates = repeats[is_hash_match], candidates[is_hash_match]
    if not is_hash_match.any() or all(
        np.array_equal(text[offset:][repeats], text[offset:][candidates])
        for offset in range(window)
    ):
        return repeats
    # Hash collision: fall back to an exact substring search.
    content = text.tobytes()
    return repeats[
        is_first[[content.find(content[start : start + window]) for start in repeats]]
    ]


def _remove_spans_from_chunk(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(chunk["content"])
    masks = {
        name: phrases.ranges_to_mask(chunk[name], offsets, window)
        for name in ("shared", "distinct", "later")
    }
    is_first = masks["distinct"] & ~masks["later"]
    is_repeat = masks["shared"] & ~is_first
    for text_slice in map(slice, offsets[:-1], offsets[1:]):
        if is_repeat[text_slice].any() and is_first[text_slice].any():
            is_repeat[text_slice][
                _find_intra_document_repeats(
                    data[text_slice],
                    is_repeat[text_slice],
                    is_first[text_slice],
                    window,
                )
            ] = False

    starts, stops = find_true_runs(is_repeat)
    stops += window - 1
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_new_span = np.ones(len(starts) + 1, bool)
    is_new_span[1:-1] = (starts[1:] > stops[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = starts[is_new_span[:-1]]
    stops = stops[is_new_span[1:]]
    text_idx = text_idx[is_new_span[:-1]]

    span_offsets = np.searchsorted(starts, offsets)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], stops - offsets[text_idx]], ["start", "stop"]
    )
    deduplicated = binary_column(
        data[~coverage(starts, stops, len(data))],
        offsets - lengths_to_offsets(stops - starts)[span_offsets],
    )
    columns = [
        chunk["doc_id"],
        np.diff(offsets),
        pa.ListArray.from_arrays(span_offsets, spans),
        deduplicated,
    ]
    return pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_spans(documents: DataFrame, *, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-long substring that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` as `(start, stop)` byte offsets,
    and the `kept` bytes. Texts of any length are processed as UTF-8 bytes, so a span may end inside a character.
    Matches never cross document boundaries and are evaluated on the original input. Substrings that repeat only
    within one document are retained.

    A null text is treated as empty, and null ids sort last. Different texts with the same id are ordered by hash,
    and exact duplicate rows are treated as one document and get the same result. Empty input produces no rows.
    Only `doc_id` and `text` are read.
    """
    if not 2 <= min_bytes <= 512:
        raise ValueError("min_bytes must be 2 to 512")
    texts = select_id_and_text(documents).select(
        "doc_id",
        coalesce("doc_id", lit(_MAX_LONG)).alias("order"),
        xxhash64("doc_id", "text").alias("key"),
        col("text").cast("binary").alias("content"),
    )
    n_buckets = phrases.estimate_bucket_count(texts)
    shared_ranges = phrases.find_shared_ranges(
        texts, min_bytes, (min_bytes + 1) // 2, n_buckets
    )
    occurrences = _collect_occurrences(
        phrases.extract_shared_passages(texts.join(shared_ranges, "key"), min_bytes),
        min_bytes,
        n_buckets,
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_spans_from_chunk(chunk, min_bytes)
            for chunk in chunk_batches(batches, "content")
        )

    # A range predicate keeps `order` out of the join keys, so both joins reuse one shuffle of the texts.
    renamed_occurrences = occurrences.toDF(
        "found_order", "found_key", "distinct", "later"
    )
    join_condition = expr(
        "key = found_key AND `order` BETWEEN found_order AND found_order"
    )
    return (
        texts.join(shared_ranges, "key", "left")
        .join(renamed_occurrences, join_condition, "left")
        .mapInArrow(remove_spans, _RESULT_SCHEMA)
    )
