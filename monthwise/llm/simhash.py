"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints are within Hamming distance `d` only if some variant lies within `ceil(d / 2)` bits of both. Each
distinct fingerprint therefore emits all variants within that radius, and a shuffle by variant groups the candidates.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    first,
    from_json,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from monthwise.llm.arrays import map_texts
from monthwise.llm.components import connected_components
from monthwise.llm.corpus import pack_record, unpack_records, select_id_and_text
from monthwise.llm.shuffles import (
    checkpoint_with_row_ids,
    checkpoint_bucketed,
    salted_join,
    checkpoint_rows,
    with_group_aggregate,
    with_row_flag,
)
from monthwise.operators.skew import repartition_by_keys

SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's signed 64-bit SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and repeated shingles count once per occurrence. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(width)), strict=False),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array column of all 64-bit masks with at most `radius` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(64), count)
    ]
    return from_json(
        lit(str(np.array(masks, np.uint64).view(np.int64).tolist())), "array<long>"
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return distinct, verified `(fingerprint, hub)` edges between fingerprints within `max_distance` bits.

    The edges yield the same connected components as an all-pairs comparison. Fingerprints that share a variant are
    paired with the one nearest to that variant (the hub), not with each other. If the variant is the midpoint of a
    matching pair, the hub is within `max_distance` of both. Fingerprints are deduplicated first, so each variant's
    group is at most one Hamming ball: 65 fingerprints for a distance of 1 or 2, and 2,081 for 3 or 4.
    """
    # Repartition by a derived key. On the aggregation key itself, Spark would skip this shuffle and generate all the
    # variants in a few coalesced tasks.
    distinct = repartition_by_keys(
        fingerprints.select("fingerprint").distinct(), bitwise_not("fingerprint")
    )
    exploded = distinct.select(
        "fingerprint",
        explode(_hamming_ball_masks((max_distance + 1) // 2)).alias("mask"),
    )
    variants = exploded.select(expr("fingerprint ^ mask").alias("variant"), "mask")
    nearest_first = Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    with_hub = variants.withColumn(
        "hub_mask",
        first("mask").over(nearest_first.rowsBetween(Window.unboundedPreceding, 0)),
    )
    candidates = with_hub.selectExpr(
        "variant ^ mask AS fingerprint", "variant ^ hub_mask AS hub"
    )
    return candidates.filter(
        bit_count(expr("fingerprint ^ hub")).between(1, max_distance)
    ).distinct()


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, *extra_cols: Column
) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    fingerprint(text, shingle_words)
                    for text in texts.cast("binary").to_pylist()
                ],
                pa.int64(),
            )
        ]

    texts = select_id_and_text(documents, *extra_cols).withColumn(
        "tie", xxhash64("text")
    )
    return map_texts(texts, fingerprint_batch, "fingerprint long")


def _cluster_fingerprints(df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` row and the `root` fingerprint of its connected component."""
    sort_key = struct(isnull("doc_id").alias("is_null"), "doc_id", "tie", "row")
    distinct = checkpoint_rows(
        df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "root")
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def find_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `kept` for each row, keeping one row per component.

    Documents are connected if their full-text fingerprints differ in at most `max_distance` bits, and `component_id`
    is the smallest `doc_id` in the connected component. Null and empty texts have fingerprint 0 and are matched like
    any other. `component_id` is null only if all ids in the component are null, and ties between equal ids are broken
    by the text hash. Empty input returns no rows. Only `doc_id` and `text` are read.
    """
    fingerprints = checkpoint_with_row_ids(
        _compute_fingerprints(documents, shingle_words)
    )
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    leaders = with_group_aggregate(
        clusters, "root", "leader", F.min, col("first"), "fingerprint"
    )
    joined = salted_join(
        fingerprints, leaders.select("fingerprint", "leader"), "fingerprint", "row"
    )
    return joined.selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "row = leader.row AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns unchanged. No text is shuffled."""
    fingerprints = checkpoint_bucketed(
        _compute_fingerprints(documents, shingle_words, pack_record(documents))
    )
    leaders = (
        _cluster_fingerprints(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    return unpack_records(
        with_row_flag(fingerprints, "kept", leaders.select("leader.row")).filter(
            "kept"
        ),
        documents,
    )
