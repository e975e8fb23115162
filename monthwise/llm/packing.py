"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024).

Pieces of equal length are interchangeable, as are sequences with equal free space. The exact packing of a whole corpus
can therefore be computed from a histogram of piece lengths, which has at most `capacity` rows. Spark then ranks the
pieces of each length and joins them to their placements. Partitioning does not reduce packing efficiency.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    xxhash64,
)

from monthwise.llm.corpus import pack_record
from monthwise.llm.shuffles import (
    checkpoint_with_row_ids,
    checkpoint_rows,
    with_running_total,
)


class Placement(NamedTuple):
    """Assigns pieces `[first, stop)` of one length to consecutive sequences, `per_sequence` each, starting at `offset`."""

    length: int
    first: int
    stop: int
    first_sequence: int
    per_sequence: int
    offset: int


class OpenSequences:
    """Sequences indexed by free space. A segment tree stores the maximum free space available under each node."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, deque[range]] = defaultdict(deque)

    def tightest(self, length: int) -> int | None:
        """Return the smallest available free space that fits `length`, or None. Runs in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def add(self, free_space: int, sequences: range) -> None:
        self._with_room[free_space].append(sequences)
        self._refresh(free_space)

    def take(self, free_space: int, max_count: int) -> range:
        """Remove and return up to `max_count` consecutive sequences with the given free space."""
        sequences = self._with_room[free_space].popleft()
        if len(sequences) > max_count:
            self._with_room[free_space].appendleft(sequences[max_count:])
        self._refresh(free_space)
        return sequences[:max_count]

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield the best-fit decreasing placements for `counts[length]` pieces of each length.

    A sequence that receives a piece remains the best fit for that length while it has space, so whole runs are placed
    at once. Each length adds at most three groups of sequences, and a group holds fewer than `sqrt(2 * capacity)`
    distinct lengths, so the bound on the number of placements depends only on the capacity, not on the counts.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    open_sequences = OpenSequences(capacity)
    n_opened = 0
    for length, count in sorted(counts.items(), reverse=True):
        n_placed = 0
        while n_remaining := count - n_placed:
            free_space = open_sequences.tightest(length)
            if free_space is None:
                new_sequences = range(
                    n_opened, n_opened + -(-n_remaining // (capacity // length))
                )
                open_sequences.add(capacity, new_sequences)
                free_space = capacity
                n_opened = new_sequences.stop
            per_sequence = min(free_space // length, n_remaining)
            selected = open_sequences.take(free_space, n_remaining // per_sequence)
            open_sequences.add(free_space - per_sequence * length, selected)
            yield Placement(
                length,
                n_placed,
                n_placed + per_sequence * len(selected),
                selected.start,
                per_sequence,
                capacity - free_space,
            )
            n_placed += per_sequence * len(selected)


def _assign_shuffle_keys(rows: DataFrame) -> DataFrame:
    """Return `(row, length, draw)`, where `draw` is a separate shuffle key for every copy of a piece."""
    numbered_copies = with_running_total(
        rows.withColumn("draw", xxhash64("row")), "identity", lit(1)
    )
    return checkpoint_rows(
        numbered_copies.select(
            "row", "length", xxhash64("identity", "before").alias("draw")
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset`, both contiguous from 0, to pieces such as the tokenizer's output.

    Reads `doc_id`, `piece` and `length`. All columns are passed through, except an existing `sequence_id` or `offset`.
    Pieces of equal length are ordered by a hash of `doc_id`, `piece` and their copy number. This is deterministic, and
    copies of a document share a sequence no more often than any other pieces of that length. Duplicate rows and null
    ids each get their own position. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = xxhash64("doc_id", "piece", "length").alias("identity")
    rows = checkpoint_with_row_ids(
        pieces.select(pack_record(pieces), col("length").cast("long"), piece_hash)
    )
    plan = list(
        best_fit_decreasing(dict(rows.groupBy("length").count().collect()), capacity)
    )
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), list(Placement._fields))
    )

    ranked = with_running_total(_assign_shuffle_keys(rows), "length", lit(1))
    placed = ranked.join(broadcast(placements), "length").filter(
        "first <= before AND before < stop"
    )
    sequence_id = expr("first_sequence + (before - first) DIV per_sequence")
    offset = expr("offset + (before - first) % per_sequence * length")
    packed = (
        rows.select("row", "record")
        .join(placed, "row")
        .select("record.*", sequence_id, offset)
    )
    return packed.toDF(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training example per sequence, with its unpadded `ids` and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
