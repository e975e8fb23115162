import random
from itertools import pairwise

import pytest

from monthwise.llm import jobs
from monthwise.llm.components import connected_components
from monthwise.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm import slow
from tests.llm.build import INVALID_ID_DOCUMENTS, corpus, with_extra_columns
from tests.support.build import make_df
from tests.support.compare import assert_rows_equal


def test_groups_match_all_pairs_comparison(spark, corpus_dir, texts):
    fingerprints = {doc_id: slow.simhash(text) for doc_id, text in texts.items()}
    roots = slow.near_duplicate_components(fingerprints, 2)
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in roots.items()
    ]
    assert_rows_equal(jobs.near_duplicate_groups(spark, corpus_dir), expected)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"go " * 200_000, 2) % 2**64 == slow.simhash("go go", 2)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, max_distance):
    rng = random.Random(max_distance)
    bits = [-(2**63), *(1 << bit for bit in range(0, 63, 4))]
    values = {sum(rng.sample(bits, rng.randint(0, 7))) for _ in range(150)}
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in values] * 2
    )
    edges = find_near_duplicate_edges(fingerprints_df, max_distance).collect()
    assert all(((src ^ dst) % 2**64).bit_count() <= max_distance for src, dst in edges)
    assert slow.components(values, edges) == slow.near_duplicate_components(
        {value: value for value in values}, max_distance
    )


def test_long_chains_and_stars_resolve_to_minimum_node(spark):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *pairwise(chain),
        *[(999, leaf) for leaf in range(100, 200)],
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    roots = slow.components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(make_df(spark, "a long, b long", edges))
    assert_rows_equal(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    deduplicated_df = drop_near_duplicates(corpus(spark, INVALID_ID_DOCUMENTS))
    assert_rows_equal(
        deduplicated_df,
        with_extra_columns(INVALID_ID_DOCUMENTS[index] for index in (0, 2, 4, 5)),
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicates(corpus(spark, [])).collect() == []
