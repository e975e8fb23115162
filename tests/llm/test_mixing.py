from collections import Counter
from itertools import cycle

import pytest

from monthwise.llm import jobs
from monthwise.llm.mixing import (
    SourceMix,
    round_robin_weights,
    weights_by_name,
    water_fill,
)
from tests.llm import slow
from tests.llm.build import (
    INVALID_ID_DOCUMENTS,
    corpus,
    make_document,
    random_text,
    with_extra_columns,
)
from tests.support.build import make_df
from tests.support.compare import assert_rows_equal


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir, sample):
    sizes = {row["doc_id"]: len(slow.words(row["text"])) for row in sample}
    totals = Counter()
    for row in sample:
        totals[row["source"]] += sizes[row["doc_id"]]
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    targets = slow.water_fill(
        totals, dict(zip(sorted_sources, cycle((5, 2, 1)), strict=False)), 1.5, 2.0
    )

    actual = jobs.source_mix(spark, corpus_dir).collect()
    expected = [
        (
            row["doc_id"],
            sizes[row["doc_id"]],
            totals[row["source"]],
            targets[row["source"]],
        )
        for row in sample
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(1.0, [20.0, 80.0, 150.0, 0.0, 0.0]), (9.0, [20.0, 80.0, 200.0, 0.0, 0.0])],
)
def test_water_fill_redistributes_excess_from_capped_sources(spark, budget, targets):
    sources = [(10, 90.0), (40, 9.0), (100, 1.0), (100, 0.0), (0, 5.0)]
    actual_df = water_fill(
        make_df(spark, "source_size long, weight double", sources), budget, 2
    )
    assert_rows_equal(
        actual_df,
        [(*source, target) for source, target in zip(sources, targets, strict=True)],
    )


def test_round_robin_weights_follow_code_point_order_across_partitions(spark):
    names = [
        *sorted(["", "Z", "é", "\uff5e", "😀", *(f"host{n}" for n in range(594))]),
        None,
    ]
    docs_df = corpus(
        spark,
        [make_document(n, "two words", source=name) for n, name in enumerate(names)],
    ).repartition(5)
    report_df = SourceMix(
        docs_df, round_robin_weights((5, 2, 1)), budget=1, max_epochs=2
    ).report()
    assert_rows_equal(
        report_df.select("source", "target"),
        list(zip(names, cycle((3.75, 1.5, 0.75)), strict=False)),
    )


def test_sample_depends_on_seed_but_not_query_plan(spark, monkeypatch):
    docs_df = corpus(spark, [make_document(n, random_text(n, 5)) for n in range(100)])

    def sample_doc_ids(df, seed: int) -> list[int]:
        mix = SourceMix(
            df, weights_by_name({"a": 1}), budget=0.3, max_epochs=1, seed=seed
        )
        return sorted(row.doc_id for row in mix.documents().collect())

    baseline_ids = sample_doc_ids(docs_df, 1)
    assert len(baseline_ids) == 30
    assert sample_doc_ids(docs_df, 2) != baseline_ids
    monkeypatch.setattr("monthwise.llm.mixing.fits_in_broadcast", lambda _: False)
    assert sample_doc_ids(docs_df.repartition(3), 1) == baseline_ids


@pytest.mark.parametrize("rows", [INVALID_ID_DOCUMENTS, []])
def test_upsampling_copies_full_rows_and_skips_sources_without_words(spark, rows):
    mix = SourceMix(
        corpus(spark, rows), weights_by_name({"a": 1, None: 1}), budget=5, max_epochs=3
    )
    assert_rows_equal(
        mix.documents(), with_extra_columns(row for row in rows if row[3] == "a") * 3
    )
