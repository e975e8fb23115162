"""Line-level deduplication: remove long lines shared by many documents from all but one of them.

Documents probe a `LineIndex`, so lines and texts are never shuffled. If the index's measured size is small, it is
broadcast. A larger index stays sharded, and the line hashes are shuffled to the matching shards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    sort_array,
    xxhash64,
)

from monthwise.llm.arrays import (
    lengths_to_offsets,
    broadcast_model,
    chunk_batches,
    parent_indices,
)
from monthwise.llm.corpus import select_id_and_text
from monthwise.llm.line_index import (
    LineIndex,
    LineShard,
    build_line_index,
    hash_lines,
    shard_id,
    split_lines,
)
from monthwise.llm.shuffles import (
    checkpoint_bucketed,
    checkpoint_rows,
    join_row_results,
)
from monthwise.operators.skew import MAX_BROADCAST_BYTES

PROBES_PER_TASK = 2**20

_RESULT_SCHEMA = "doc_id long, n_lines long, dropped_lines array<long>, text string"
_PROBE_SCHEMA = "row long, number long, holder long, high long, low long"


def _should_drop_lines(
    shard: LineShard,
    high: np.ndarray,
    low: np.ndarray,
    doc_ids: np.ndarray,
    min_documents: int,
) -> np.ndarray:
    counts, largest_ids = shard.probe(high, low)
    return (counts >= min_documents) & (doc_ids != largest_ids)


def _remove_lines(documents: pa.RecordBatch, dropped_lines: pa.Array) -> pa.RecordBatch:
    lines, offsets = split_lines(documents["text"])
    dropped_offsets = lengths_to_offsets(dropped_lines.value_lengths().to_numpy())
    keep_mask = np.ones(len(lines), bool)
    keep_mask[
        offsets[parent_indices(dropped_offsets)] + dropped_lines.flatten().to_numpy()
    ] = False
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets - dropped_offsets, lines.filter(keep_mask)),
        "\n",
    )
    columns = {
        "doc_id": documents["doc_id"],
        "n_lines": np.diff(offsets),
        "dropped_lines": dropped_lines,
        "text": texts,
    }
    return pa.record_batch(columns)


def _remove_lines_by_broadcast(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shards = {
        row["shard"]: LineShard.from_row(row)
        for row in index.shards.toArrow().to_pylist()
    }
    shards_broadcast = broadcast_model(texts.sparkSession, shards)
    n_shards = index.n_shards
    min_length = index.min_length

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            text_indices, line_numbers, doc_ids, high, low = hash_lines(
                chunk, min_length
            )
            shard_indices = high % n_shards
            drop_mask = np.zeros(len(text_indices), bool)
            for shard_index, shard in shards_broadcast.value.items():
                in_shard = shard_indices == shard_index
                drop_mask[in_shard] = _should_drop_lines(
                    shard,
                    high[in_shard],
                    low[in_shard],
                    doc_ids[in_shard],
                    min_documents,
                )
            offsets = lengths_to_offsets(
                np.bincount(text_indices[drop_mask], minlength=len(chunk))
            )
            yield _remove_lines(
                chunk, pa.ListArray.from_arrays(offsets, line_numbers[drop_mask])
            )

    return texts.mapInArrow(deduplicate_batches, _RESULT_SCHEMA)


def _find_dropped_lines(
    rows: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Return `(row, number)` of the lines to drop. Shards are replicated by probe count to avoid task skew."""
    min_length = index.min_length

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            lines = hash_lines(chunk, min_length)._asdict()
            yield pa.record_batch(
                {"row": chunk["row"].take(lines.pop("text")), **lines}
            )

    def probe_shard(lines: pa.Table, shards: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(lines), bool)
        for shard in map(LineShard.from_row, shards.to_pylist()):
            drop_mask = _should_drop_lines(
                shard,
                *(lines[name].to_numpy() for name in ("high", "low", "holder")),
                min_documents,
            )
        return lines.select(["row", "number"]).filter(drop_mask)

    probes = checkpoint_rows(
        rows.mapInArrow(generate_probes, _PROBE_SCHEMA).select(
            "*", shard_id(index.n_shards)
        )
    )
    # Safe to broadcast: there is one row per shard, so at most `MAX_SHARDS` rows.
    replica_counts = broadcast(
        checkpoint_rows(
            probes.groupBy("shard").agg(
                ceil(count("*") / probes_per_task).alias("n_copies")
            )
        )
    )
    salted_probes = probes.join(replica_counts, "shard").withColumn(
        "copy", pmod(xxhash64("row", "number"), "n_copies")
    )
    replicas = index.shards.join(replica_counts, "shard").withColumn(
        "copy", explode(expr("sequence(0L, n_copies - 1)"))
    )
    cogrouped = (
        salted_probes.drop("n_copies")
        .groupBy("shard", "copy")
        .cogroup(replicas.drop("n_copies").groupBy("shard", "copy"))
    )
    return cogrouped.applyInArrow(probe_shard, "row long, number long")


def _remove_lines_by_shuffle(
    texts: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_lines(chunk, chunk["dropped"])
            for chunk in chunk_batches(batches, "text")
        )

    rows = checkpoint_bucketed(texts)
    dropped_lines = _find_dropped_lines(rows, index, min_documents, probes_per_task)
    with_all_rows = dropped_lines.unionByName(
        rows.select("row"), allowMissingColumns=True
    )
    dropped_per_row = with_all_rows.groupBy("row").agg(
        sort_array(collect_list("number")).alias("dropped")
    )
    return join_row_results(rows, dropped_per_row).mapInArrow(
        deduplicate_batches, _RESULT_SCHEMA
    )


def remove_shared_lines(
    documents: DataFrame,
    index: LineIndex,
    *,
    min_documents: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    probes_per_task: int = PROBES_PER_TASK,
) -> DataFrame:
    """Drop each line indexed in at least `min_documents` documents, except from the document with the largest id.

    Returns, per input row: `doc_id`, the original `n_lines`, the zero-based `dropped_lines`, and the remaining `text`.
    Texts are never truncated, and a null or empty text counts as one empty line. All rows that share the largest id
    keep every occurrence of the line. A null id sorts lowest. Empty input returns no rows. Only `doc_id` and `text`
    are read. `max_broadcast_bytes` and `probes_per_task` do not affect the result.
    """
    if min_documents < index.min_documents:
        raise ValueError(
            f"the index only has lines of {index.min_documents} documents or more"
        )
    if index.n_bytes() <= max_broadcast_bytes:
        return _remove_lines_by_broadcast(
            select_id_and_text(documents), index, min_documents
        )
    return _remove_lines_by_shuffle(
        select_id_and_text(documents), index, min_documents, probes_per_task
    )


def deduplicate_lines(
    documents: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Index `documents` and apply `remove_shared_lines` to them. Duplicate rows count as separate documents."""
    index = build_line_index(
        documents, min_length=min_length, min_documents=min(min_documents, 2)
    )
    return remove_shared_lines(documents, index, min_documents=min_documents)
