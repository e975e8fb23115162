import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from monthwise.llm import jobs
from monthwise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
    sha256,
)
from monthwise.llm.plain_sql import EXACT_DUPLICATE_GROUPS
from monthwise.sources.inputs import table_path
from tests.llm.build import (
    INVALID_ID_DOCUMENTS,
    corpus,
    make_document,
    with_extra_columns,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal


def test_groups_match_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(
        f"{table_path(corpus_dir, 'documents')}/*.parquet"
    ).create_view("documents")
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, corpus_dir),
        connection.sql(EXACT_DUPLICATE_GROUPS),
    )


def test_two_round_merge_matches_in_memory_grouping(spark, corpus_dir, texts):
    session = spark.newSession()
    groups = defaultdict(list)
    session.conf.set("spark.sql.shuffle.partitions", "64")
    for doc_id, text in texts.items():
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    expected = [
        (id_, max(ids), len(ids), id_ == max(ids), digest)
        for digest, ids in groups.items()
        for id_ in ids
    ]
    assert_rows_equal(jobs.exact_duplicate_groups(session, corpus_dir), expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [
        make_document(-(2**63), "a"),
        make_document(2**63 - 1, "a"),
        make_document(3, "b"),
        make_document(4, "b"),
        make_document(5, "c"),
    ]
    actual_df = find_exact_duplicates(
        corpus(spark, rows), fan_in=2, digest=lambda _: lit(b"same")
    ).drop("digest")
    boundary_id_rows = [(-(2**63), -(2**63), 2, True), (2**63 - 1, -(2**63), 2, False)]
    assert_rows_equal(
        actual_df,
        [*boundary_id_rows, (3, 3, 2, True), (4, 3, 2, False), (5, 5, 1, True)],
    )


def test_multi_round_merge_produces_one_sorted_run(spark, capsys):
    text = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 500).cast("string"))
    columns = spark_partition_id(), struct(sha256(text).alias("digest")), struct("id")
    entries_df = (
        spark.range(3000, numPartitions=20).select(*columns).toDF("run", "key", "best")
    )
    merged_df = merge_runs(entries_df, fan_in=2)
    merged_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 3
    assert not re.search("HashAggregate|Python|Arrow", plan)

    actual = merged_df.collect()
    digests = [bytes(row.key.digest) for row in actual]
    assert digests == sorted(set(digests))
    assert sum(row.group_size for row in actual) == 3000
    assert max((row.group_size, row.best.id) for row in actual) == (1000, 0)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs_df = corpus(spark, INVALID_ID_DOCUMENTS)
    assert_rows_equal(
        find_exact_duplicates(docs_df, keep_largest=True).drop("digest"),
        [
            (1, 1, 3, True),
            (1, 1, 3, False),
            (None, 1, 3, False),
            (1, 1, 1, True),
            *[(None, None, 1, True)] * 2,
        ],
    )
    assert_rows_equal(
        drop_exact_duplicates(docs_df),
        with_extra_columns(INVALID_ID_DOCUMENTS[index] for index in (0, 2, 4, 5)),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(corpus(spark, [])).collect() == []


def test_fan_in_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        merge_runs(spark.range(0), fan_in=3)
