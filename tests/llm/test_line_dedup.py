import random

import numpy as np
import pytest

from monthwise.llm import jobs
from monthwise.llm.line_dedup import deduplicate_lines, remove_shared_lines
from monthwise.llm.line_index import LineIndex, LineShard, build_line_index
from monthwise.llm.perfect_hash import PerfectHash
from monthwise.llm.plain_sql import SHARED_LINE_REMOVAL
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


def random_keys(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, (count, 2))


@pytest.mark.parametrize("count", [0, 1, 2, 33, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = random_keys(0, count)
    keys[: count // 3, 0] = keys[-count // 3 :, 1] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(random_keys(0, 100)[[*range(100), 5]])


def test_deserialized_shard_matches_only_indexed_lines():
    counts = np.arange(1, 1001) * 70
    ids = np.arange(1000) - 500
    shard = LineShard.from_row(
        LineShard.of(*random_keys(0, 1000).T, counts, ids).to_row()
    )
    np.testing.assert_equal(shard.probe(*random_keys(0, 1000).T), (counts, ids))
    assert not shard.probe(*random_keys(1, 100_000).T)[0].any()


def test_line_removal_matches_reference_sql(spark, corpus_dir, corpus_duck):
    actual_df = jobs.shared_line_removal(spark, corpus_dir)
    assert_matches_sql(actual_df, corpus_duck.sql(SHARED_LINE_REMOVAL))


def test_length_count_case_and_whitespace_boundaries(spark):
    long = "Aé" + "😀" * 38
    short = "Aé" + "😀" * 37
    rare = "b" * 40
    variants = [
        f" \t{long}\r",
        long.lower(),
        f"{long}\x0b\n{long}",
        long,
        long.upper(),
        f"{long}\N{NO-BREAK SPACE}",
    ]
    rows = [
        make_document(n, f"{text}\n{short}" + f"\n{rare}\n{rare}" * (n < 4))
        for n, text in enumerate(variants)
    ]
    actual_df = deduplicate_lines(
        corpus(spark, [*rows, make_document(-1, long)])
    ).select("doc_id", "dropped_lines")
    assert_rows_equal(
        actual_df,
        [(-1, [0]), (0, [0]), (1, [0]), (2, [0, 1]), (3, []), (4, []), (5, [])],
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"max_broadcast_bytes": 0, "probes_per_task": 500}],
    ids=["in place", "at the shards"],
)
def test_matches_reference_with_many_shards_hot_key_and_edge_cases(spark, sizes):
    rng = random.Random(0)
    lines = [random_text(n, n % 9) for n in range(700)]
    rows = [
        make_document(
            n, "\n".join(["on every single page", *rng.choices(lines, k=n % 7)])
        )
        for n in range(2, 600)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        *INVALID_ID_DOCUMENTS * 3,
        make_document(0, f"{make_huge_text(0)}\nON every single page\n"),
    ]
    index = build_line_index(corpus(spark, rows), min_length=10, shard_lines=50)
    assert index.n_shards > 5
    actual_df = remove_shared_lines(
        corpus(spark, rows), index, min_documents=3, **sizes
    )
    assert_rows_equal(
        actual_df, slow.remove_duplicate_lines([row[:2] for row in rows], 10, 3)
    )


@pytest.mark.parametrize("max_bytes", [0, -1], ids=["in place", "at the shards"])
@pytest.mark.parametrize(
    "rows", [[make_document(1, "x" * 50), make_document(2, None)], []]
)
def test_texts_without_duplicate_lines_are_unchanged(spark, rows, max_bytes):
    index = build_line_index(corpus(spark, rows))
    actual_df = remove_shared_lines(
        corpus(spark, rows), index, max_broadcast_bytes=max_bytes
    )
    assert_rows_equal(actual_df, [(row[0], 1, [], row[1] or "") for row in rows])


def test_deduplicates_new_documents_against_saved_index(spark, folder):
    indexed_rows = [
        make_document(n, f"footer number {n % 6}\nonly on page {n}") for n in range(30)
    ]
    build_line_index(corpus(spark, indexed_rows), min_length=10, shard_lines=2).save(
        folder.path
    )
    new_df = corpus(
        spark,
        [
            make_document(100 + n, f"only on page {n}\nFOOTER number {n}\nnever seen")
            for n in range(7)
        ],
    )
    actual_df = remove_shared_lines(new_df, LineIndex.load(spark, folder.path)).select(
        "doc_id", "dropped_lines"
    )
    assert_rows_equal(actual_df, [(100 + n, [1] if n < 6 else []) for n in range(7)])


def test_rejects_min_documents_below_index_threshold(spark):
    with pytest.raises(ValueError, match="2 documents or more"):
        remove_shared_lines(
            corpus(spark, []), build_line_index(corpus(spark, [])), min_documents=1
        )
