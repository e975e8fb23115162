"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each partition starts with a run of SHA-256 digests. In each round, groups of partitions are combined into groups
`fan_in` times larger, and the digest space is range-partitioned within each group. A partition therefore receives
`fan_in` runs and merges them into one sorted run with one entry per distinct text. After the last round a single group
remains, and its runs are the sorted digests of the corpus. This limits skew: a heavily duplicated text is reduced to
one entry per group in the first merge, so no task processes all of its copies.

Entries are merged only if their texts are identical. A text is shuffled for that comparison only if its xxHash64
occurs more than once in the corpus, since all others are guaranteed to be unique. No other text or column is shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    conv,
    isnull,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from monthwise.llm.corpus import (
    pack_record,
    unpack_records,
    select_id_and_text,
    get_record_text,
)
from monthwise.llm.shuffles import (
    checkpoint_bucketed,
    salted_join,
    checkpoint_rows,
    with_group_aggregate,
    with_row_flag,
)
from monthwise.operators.skew import get_shuffle_partitions

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Reduce `(run, key, best)` entries to each key's smallest `best` and its `group_size`, sorted by `key.digest`."""
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, 2 or more")
    n_partitions = max(1 << (get_shuffle_partitions(entries) - 1).bit_length(), 2)
    leading_bits = conv(F.hex(substring("key.digest", 1, 4)), 16, 10).cast("long")
    initial_partition = pmod(F.hash("run"), lit(n_partitions)).alias("holder")
    runs = entries.select(initial_partition, "key", "best", lit(1).alias("group_size"))
    partitions_per_group = 1
    while partitions_per_group < n_partitions:
        partitions_per_group = min(partitions_per_group * fan_in, n_partitions)
        target_partition = (
            col("holder")
            - col("holder") % partitions_per_group
            + shiftright(leading_bits * partitions_per_group, 32)
        )
        shuffled_df = runs.withColumn(
            "holder", target_partition.cast("int")
        ).repartitionById(n_partitions, "holder")
        # Taking the minimum of a struct forces a sort-based aggregate, so equal keys are adjacent and output is sorted.
        aggregations = [
            F.min("best").alias("best"),
            F.sum("group_size").alias("group_size"),
        ]
        runs = shuffled_df.groupBy("holder", "key").agg(*aggregations)
    return runs.drop("holder")


def _with_digests(documents: DataFrame, digest: DigestFunction) -> DataFrame:
    hash_cols = {"digest": digest(col("text")), "quick": xxhash64("text")}
    return checkpoint_bucketed(
        select_id_and_text(documents, pack_record(documents))
        .withColumns(hash_cols)
        .drop("text")
    )


def _build_merge_entries(df: DataFrame, text: Column, keep_largest: bool) -> DataFrame:
    """Build a `(run, key, best)` merge entry for each hashed row, with the row itself as the initial `best`."""
    hash_counts = with_group_aggregate(
        df.select("row", "quick"), "quick", "n_alike", F.sum, lit(1), "row"
    )
    flagged_df = with_row_flag(df, "may_have_copy", hash_counts.filter("n_alike > 1"))
    key = struct("digest", "quick", when(col("may_have_copy"), text).alias("text"))

    # Bitwise NOT reverses the order of the ids, so the merge can always keep the smallest identifier.
    sort_key = bitwise_not("doc_id") if keep_largest else col("doc_id")
    identifier = struct(
        isnull("doc_id").alias("is_null"), sort_key.alias("order"), "row", "doc_id"
    )
    return flagged_df.select(
        col("block").alias("run"), key.alias("key"), identifier.alias("best")
    )


def find_exact_duplicates(
    documents: DataFrame,
    *,
    keep_largest: bool = False,
    fan_in: int = 8,
    digest: DigestFunction = sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the id retained for its text), `group_size`, `kept` and the binary `digest` per row.

    Among identical texts of any length, the smallest `doc_id` is kept, or the largest if `keep_largest` is set. Null
    text is treated as empty. A null id is kept only if its group has no non-null id, and exactly one copy of a repeated
    row is kept. Empty input returns no rows. Only `doc_id` and `text` are read. Different texts are never grouped
    together, even on a `digest` collision.
    """
    texts = select_id_and_text(documents)
    entries = checkpoint_rows(
        _build_merge_entries(
            _with_digests(texts, digest), get_record_text(texts), keep_largest
        )
    )
    groups = checkpoint_rows(merge_runs(entries, fan_in))
    return salted_join(
        entries.selectExpr("key", "best AS own"), groups, "key", "own.row"
    ).selectExpr(
        "own.doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "own.row = best.row AS kept",
        "key.digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, *, keep_largest: bool = False, fan_in: int = 8
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    hashed_df = _with_digests(documents, sha256)
    groups = merge_runs(
        _build_merge_entries(hashed_df, get_record_text(documents), keep_largest),
        fan_in,
    )
    return unpack_records(
        with_row_flag(
            hashed_df, "kept", checkpoint_rows(groups.select("best.row"))
        ).filter("kept"),
        documents,
    )
