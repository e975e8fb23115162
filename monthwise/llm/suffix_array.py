"""Suffix array construction by distributed prefix doubling (Manber and Myers, 1993; Dementiev et al., 2008).

Each round pairs a suffix's rank with the rank of the suffix at a fixed offset, sorts the pairs in Spark, and reranks
them, which nearly doubles the prefix length the ranks represent. A suffix with a unique prefix cannot start a repeat
and is discarded. Iteration stops when all prefixes are unique or have reached the target length.
"""

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, broadcast, col, collect_set, explode, lit

from monthwise.llm.arrays import (
    binary_column,
    chunk_batches,
    coverage,
    flatten_bytes,
    parent_indices,
)
from monthwise.llm.shuffles import checkpoint_rows

# Prefixes up to this length are used directly as ranks, since sorting the raw bytes is cheaper than another round.
_MAX_INITIAL_PREFIX_BYTES = 16
_RANKS_PER_SLICE = 2**36
_RANKED_COLUMNS = ["left", "right", "rank", "position", "leads"]


def prefix_lengths(window: int) -> list[int]:
    """Return the prefix length that ranks represent in each round, e.g. 13, 25 and 50 for a window of 50."""
    lengths = [(window + 1) // 2, window]
    while lengths[0] > _MAX_INITIAL_PREFIX_BYTES:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _build_initial_pairs(passages: DataFrame, lengths: list[int]) -> DataFrame:
    """Build the first round's prefix pairs, only for positions that later rounds combine into a full window."""
    first_offset, *later_offsets = (
        longer - shorter for shorter, longer in pairwise(lengths)
    )
    shifts = np.array(
        [sum(choice) for choice in product(*((0, offset) for offset in later_offsets))]
    )[:, None]

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "content", 2**19):
            data, bounds = flatten_bytes(chunk["content"])
            stops = np.maximum(bounds[1:] - lengths[-1] + 1, bounds[:-1])
            indices = np.flatnonzero(
                coverage(
                    (bounds[:-1] + shifts).ravel(), (stops + shifts).ravel(), len(data)
                )
            )
            prefixes = sliding_window_view(np.pad(data, (0, lengths[0])), lengths[0])
            left, right = (
                binary_column(
                    prefixes[indices + offset], lengths[0] * np.arange(len(indices) + 1)
                )
                for offset in (0, first_offset)
            )
            positions = (chunk["position"].to_numpy() - bounds[:-1])[
                parent_indices(bounds)[indices]
            ] + indices
            yield pa.record_batch({"left": left, "right": right, "position": positions})

    return passages.select("position", "content").mapInArrow(
        generate_pairs, "left binary, right binary, position long"
    )


def _rank_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank one sorted partition, giving each pair the index of its first occurrence and dropping unique pairs.

    Equal pairs may continue in adjacent partitions, so the first and last pairs are always kept, and are emitted
    again as boundary rows with a null position.
    """
    first_rank = next_index = prev_rank = (
        TaskContext.get().partitionId() * _RANKS_PER_SLICE
    )
    first_pair = last_pair = None
    for batch in filter(len, batches):
        pairs = batch.select(["left", "right"])
        prev_pairs = pa.concat_batches(
            [pairs[:1] if last_pair is None else last_pair, pairs[:-1]]
        )
        differs = pc.or_(
            *map(pc.not_equal, pairs.columns, prev_pairs.columns)
        ).to_numpy(zero_copy_only=False)
        indices = next_index + np.arange(len(pairs))
        is_first = differs | (indices == first_rank)
        ranks = np.maximum.accumulate(np.where(is_first, indices, prev_rank))
        nulls = pa.nulls(len(pairs), pairs["left"].type)
        is_unique = differs & np.append(differs[1:], False)
        yield pa.record_batch(
            [nulls, nulls, ranks, batch["position"], is_first], _RANKED_COLUMNS
        ).filter(~is_unique)
        first_pair = pairs[:1] if first_pair is None else first_pair
        last_pair = pairs[-1:]
        next_index = next_index + len(pairs)
        prev_rank = ranks[-1]
    if last_pair is not None:
        boundary_cols = pa.concat_batches([first_pair, last_pair]).columns
        null_cols = [pa.nulls(2, pa.int64()), pa.nulls(2, pa.bool_())]
        yield pa.record_batch(
            [*boundary_cols, np.array([first_rank, prev_rank]), *null_cols],
            _RANKED_COLUMNS,
        )


def _rerank(pairs: DataFrame) -> DataFrame:
    # Include the position in the sort key so partitions stay balanced even when one pair dominates the data.
    sort_cols = ("left", "right", "position")
    sorted_pairs = pairs.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    key_type = dict(pairs.dtypes)["left"]
    schema = (
        f"left {key_type}, right {key_type}, rank long, position long, leads boolean"
    )
    ranked = checkpoint_rows(sorted_pairs.mapInArrow(_rank_slice, schema))
    boundaries = (
        ranked.filter(col("left").isNotNull())
        .groupBy("left", "right")
        .agg(collect_set("rank").alias("ranks"))
    )
    rank_map = boundaries.select(
        explode("ranks").alias("rank"), array_min("ranks").alias("earlier")
    )
    joined = ranked.filter("position IS NOT NULL").join(
        broadcast(rank_map.filter("earlier < rank")), "rank", "left"
    )
    return joined.selectExpr(
        "position",
        "coalesce(earlier, rank) AS rank",
        "leads AND earlier IS NULL AS leads",
    )


def rank_windows(passages: DataFrame, window: int) -> DataFrame:
    """Build the suffix array of `(position, content)` passages to a depth of `window` bytes.

    Returns `(position, rank, leads)`. Each passage's bytes must occupy consecutive positions that no other passage
    uses. Ranks follow the windows' byte order, equal windows have equal ranks, and `leads` marks the smallest position
    of each rank. Windows never cross a passage boundary, and windows that occur only once may be omitted. At most one
    row per partition is broadcast.
    """
    lengths = prefix_lengths(window)
    ranks = _rerank(_build_initial_pairs(passages, lengths))
    for shorter, longer in pairwise(lengths[1:]):
        if ranks.filter("NOT leads").isEmpty():
            return ranks.filter(lit(False))
        shifted = ranks.select(
            (col("position") - (longer - shorter)).alias("position"),
            col("rank").alias("right"),
        )
        ranks = _rerank(
            ranks.select("position", col("rank").alias("left")).join(
                shifted, "position"
            )
        )
    return ranks
