import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from monthwise.llm import jobs
from monthwise.llm.accumulators import QueryTerm, score_with_pruning, top_k_scores
from monthwise.llm.plain_sql import BENCHMARK_MATCHES
from monthwise.llm.postings import build_index, build_incremental_shards
from monthwise.llm.search import search
from tests.llm import slow
from tests.llm.build import (
    EDGE_CASE_DOCUMENTS,
    INVALID_ID_DOCUMENTS,
    corpus,
    make_document,
    make_huge_text,
    random_text,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal

CONFLICTING_QUERY_COLUMNS = ("doc_id", "rank", "term", "terms", "block", "shard")
POSTING_LISTS = st.lists(
    st.tuples(
        st.dictionaries(st.integers(0, 11), st.integers(0, 3), min_size=1),
        st.integers(0, 9),
    )
)


def term(impacts: dict[int, int], weight: int) -> QueryTerm:
    doc_indices, values = map(np.array, zip(*sorted(impacts.items()), strict=True))
    return QueryTerm(doc_indices, values, weight, weight * int(values.max()))


def make_queries_df(spark, rows):
    return (
        corpus(spark, rows)
        .withColumnRenamed("doc_id", "query_id")
        .withColumns(dict.fromkeys(CONFLICTING_QUERY_COLUMNS, lit(0)))
    )


def reference_search(rows, queries, k: int) -> list[tuple]:
    return slow.search([row[:2] for row in rows], [row[:2] for row in queries], k)


@given(POSTING_LISTS, st.integers(1, 5))
def test_accumulator_pruning_preserves_top_k_and_ties(posting_lists, k):
    totals = [
        sum(weight * impacts.get(doc_index, 0) for impacts, weight in posting_lists)
        for doc_index in range(12)
    ]
    expected = sorted(
        (-total, doc_index) for doc_index, total in enumerate(totals) if total
    )[:k]
    doc_indices, scores = top_k_scores(
        [term(*posting_list) for posting_list in posting_lists], 12, k
    )
    assert list(zip(-scores, doc_indices, strict=True)) == expected


def test_common_term_updates_candidate_scores_without_adding_accumulators():
    rare = term({3: 5, 500: 5, 700: 1}, 100)
    common = term({doc_index: 1 + doc_index // 400 for doc_index in range(1000)}, 2)
    candidates, scores = score_with_pruning([rare, common], 1000, 2)
    assert dict(zip(candidates, scores, strict=True)) == {3: 502, 500: 504}


def test_benchmark_matches_agree_with_reference_sql(spark, corpus_dir, corpus_duck):
    assert_matches_sql(
        jobs.benchmark_matches(spark, corpus_dir), corpus_duck.sql(BENCHMARK_MATCHES)
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_terms": 20, "max_broadcast_bytes": 0}],
    ids=["broadcast", "joined"],
)
def test_ranking_is_independent_of_shard_and_block_sizes(spark, sizes):
    rng = random.Random(0)

    def make_text(max_words: int) -> str:
        return " ".join(
            [
                "ALL",
                *(
                    f"w{int(rng.paretovariate(0.7))}"
                    for _ in range(rng.randint(0, max_words))
                ),
            ]
        )

    rows = [
        make_document(n, make_text(30) if n % 3 else "all w1 w7")
        for n in rng.sample(range(-300, 300), 600)
    ]
    queries = [make_document(n, make_text(8)) for n in range(30)]
    index = build_index(corpus(spark, rows), shard_bytes=4000)
    assert index.select("shard").distinct().count() > 12
    assert_rows_equal(
        search(index, make_queries_df(spark, queries), k=7, **sizes),
        reference_search(rows, queries, 7),
    )


def test_search_handles_edge_case_duplicate_and_huge_rows(spark):
    queries = [
        *EDGE_CASE_DOCUMENTS[:-2],
        *INVALID_ID_DOCUMENTS,
        make_document(5, "at-the-very-END"),
        make_document(6, "unheard"),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *INVALID_ID_DOCUMENTS,
        make_document(2, make_huge_text(2) + " very end"),
    ]
    actual_df = search(
        build_index(corpus(spark, rows)), make_queries_df(spark, queries), k=4
    )
    assert_rows_equal(actual_df, reference_search(rows, queries, 4))


def test_incremental_index_ranks_like_full_build(spark, folder):
    rows = [
        make_document(n, random_text(n, 5 + n % 20, letters="ab")) for n in range(90)
    ]
    path = (folder / "index").path
    queries = rows[::10]
    build_index(corpus(spark, [])).write.parquet(path)
    for batch in (rows[1::2], rows[::2]):
        build_incremental_shards(
            spark.read.parquet(path), corpus(spark, batch)
        ).write.parquet(path, mode="append")
    assert_rows_equal(
        search(spark.read.parquet(path), make_queries_df(spark, queries), k=5),
        reference_search(rows, queries, 5),
    )


@pytest.mark.parametrize(
    ("rows", "queries"), [([], INVALID_ID_DOCUMENTS), (INVALID_ID_DOCUMENTS, [])]
)
def test_empty_corpus_or_queries_return_no_results(spark, rows, queries):
    assert (
        search(
            build_index(corpus(spark, rows)), make_queries_df(spark, queries)
        ).collect()
        == []
    )
