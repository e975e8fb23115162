import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from monthwise.llm import arrays, jobs
from monthwise.llm.expressions import encode_words
from monthwise.llm.toxicity import fit_toxicity_model, score_toxicity
from monthwise.sources.inputs import table_path
from tests.llm.build import (
    EDGE_CASE_DOCUMENTS,
    INVALID_ID_DOCUMENTS,
    corpus,
    make_document,
    make_huge_text,
    make_labels_df,
    random_text,
)
from tests.llm.slow import KneserNeyPair
from tests.support.compare import assert_rows_equal


def make_texts_df(spark, texts):
    return corpus(spark, [make_document(*pair) for pair in enumerate(texts)])


def fit_model(spark, non_toxic: list[str], toxic: list[str], **fit_kwargs):
    labels_df = make_labels_df(
        spark, enumerate([0] * len(non_toxic) + [1] * len(toxic))
    )
    return fit_toxicity_model(
        make_texts_df(spark, non_toxic + toxic), labels_df, **fit_kwargs
    )


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        row.score
        for row in sorted(score_toxicity(make_texts_df(spark, texts), model).collect())
    ]


def test_reference_models_sum_to_one_and_use_standard_discount():
    reference = KneserNeyPair([["a walk a walker", "a walk b"], ["b walked", "c"]])
    vocabulary = ["a", "b", "c", "walk", "walked", "walker"]
    # Use one out-of-vocabulary outcome per known stem, plus one for all unknown stems.
    oov_outcomes = [(None, stem) for stem in ("a", "b", "c", "walk", "else")]
    for label in (0, 1):
        for previous in ("", "a", "walked", "never"):
            outcomes = [(word, word[:4]) for word in vocabulary] + oov_outcomes
            assert sum(
                reference.probabilities(label, previous, *outcome)[2]
                for outcome in outcomes
            ) == pytest.approx(1)
    p_stem, p_word, p_bigram = reference.probabilities(0, "a", "walk", "walk")
    assert p_stem == pytest.approx((2 - 0.75 + 0.75 * 3 * 3 / 8) / 4)
    assert p_word == pytest.approx((1 - 0.75 + 0.75 * 4 * p_stem / 4) / 5)
    assert p_bigram == pytest.approx((2 - 0.75 + 0.75 * 2 * p_word) / 3)


def test_sample_log_ratios_match_reference(spark, small_data):
    documents, labels = (
        pd.read_parquet(table_path(small_data, name))
        for name in ("documents", "labels")
    )
    train_pdf = documents[
        [zlib.crc32(b"%d" % doc_id) % 4 != 2 for doc_id in documents.doc_id]
    ].merge(labels)
    reference = KneserNeyPair(
        [train_pdf.text[train_pdf.toxic == label] for label in (0, 1)]
    )
    actual = dict(
        jobs.toxicity_scores(spark, small_data).select("doc_id", "log_ratio").collect()
    )
    assert actual == pytest.approx(
        {row.doc_id: reference.log_ratio(row.text) for row in documents.itertuples()},
        abs=1e-8,
    )


@pytest.mark.parametrize("text", ["one two.", "one two!?"])
def test_last_word_is_unaffected_by_trailing_buffer_bytes(monkeypatch, text):
    original_binary_column = arrays.binary_column
    trailing_bytes = np.full(4, 0xFF, np.uint8)
    monkeypatch.setattr(
        arrays,
        "binary_column",
        lambda buffer, offsets: original_binary_column(
            np.append(buffer, trailing_bytes), offsets
        ),
    )
    words, codes, *_ = encode_words(pa.array([text]))
    assert words.take(codes).to_pylist() == ["one", "two"]


def test_join_fallback_matches_broadcast_scores(spark):
    # The insults are synthetic test data.
    insults = ["zö", "x😀", "qz", "wy", "zorgly"]
    non_toxic = [
        *(random_text(n, 20) for n in range(150)),
        "— … —",
        make_huge_text(0)[:5000],
    ]
    toxic = [
        " ".join([random_text(-n, 20), *random.Random(n).choices(insults, k=3)])
        for n in range(1, 51)
    ]
    join_model = fit_model(spark, non_toxic, toxic, max_broadcast_bytes=0, n_passes=1)
    broadcast_model = fit_model(spark, non_toxic, toxic)
    assert broadcast_model.lookup.is_broadcast and not join_model.lookup.is_broadcast
    texts = [*toxic, "«ZÖ» — zorgs, ok", make_huge_text(0) + " qz wy"]
    documents_df = make_texts_df(spark, texts).union(
        corpus(spark, EDGE_CASE_DOCUMENTS + INVALID_ID_DOCUMENTS)
    )
    broadcast_scores = score_toxicity(documents_df, broadcast_model).collect()
    assert_rows_equal(score_toxicity(documents_df, join_model), broadcast_scores)
    expected = list(map(KneserNeyPair([non_toxic, toxic]).log_ratio, texts))
    assert [row.log_ratio for row in broadcast_scores[: len(texts)]] == pytest.approx(
        expected, abs=1e-8
    )


def test_detects_toxic_phrase_of_non_toxic_words(spark):
    def make_texts(phrase: str, seeds: range) -> list[str]:
        return [
            f"{random_text((phrase, n), 15)} {phrase} {random_text((n, phrase), 15)}"
            for n in seeds
        ]

    model = fit_model(
        spark,
        make_texts("now away go", range(200)),
        make_texts("go away now", range(200)),
    )
    held_out = [
        *make_texts("go away now", range(200, 250)),
        *make_texts("now away go", range(200, 250)),
    ]
    assert [score >= 0.3 for score in score_texts(spark, model, held_out)] == [
        True
    ] * 50 + [False] * 50


def test_score_increases_with_each_toxic_training_occurrence(spark):
    # The insults are synthetic test data. Each one's list index is its frequency in the training set.
    insults = ["qqq", "xxx", "yyy", "zzz"]
    suffixes = [
        word for frequency, word in enumerate(insults) for _ in range(frequency)
    ] + [""] * 94
    toxic = [
        f"{random_text(-n, 30)} {suffix}" for n, suffix in enumerate(suffixes, start=1)
    ]
    model = fit_model(spark, [random_text(n, 30) for n in range(100)], toxic)
    never, once, twice, thrice = score_texts(
        spark, model, [f"{random_text('new', 10)} {word}" for word in insults]
    )
    assert never < once < twice < thrice


def test_detects_toxic_stem_in_unseen_forms_and_at_end_of_long_text(spark):
    # The insult is synthetic test data.
    rows = [
        make_document(
            n,
            (
                f"{random_text(n, 40)} zorg{random_text(-n, 1)}!"
                if n % 4 == 0
                else random_text(n, 40)
            ),
        )
        for n in range(200)
    ]
    model = fit_toxicity_model(
        corpus(spark, rows),
        make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)]),
    )
    short_text = random_text("x", 40)
    long_text = random_text("y", 20_000)
    texts = [
        short_text,
        short_text + " «ZORGLY»",
        long_text + " and zorgs" * 600,
        long_text,
        None,
    ]
    scores_df = score_toxicity(
        corpus(spark, [make_document(*pair) for pair in enumerate(texts)]), model
    )
    assert [row.score >= 0.3 for row in sorted(scores_df.collect())] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_learns_every_word_of_large_toxic_vocabulary(spark):
    # The insults are synthetic test data. Each has a unique stem.
    insults = [f"z{chr(0x4E00 + n)}" for n in range(2500)]
    toxic = [
        " ".join(
            f"{random_text((n, word), 1)} {word}" for word in insults[n % 100 :: 100]
        )
        for n in range(2000)
    ]
    rows = [
        make_document(*pair)
        for pair in enumerate(toxic + [random_text(n, 50) for n in range(4000)])
    ]
    model = fit_toxicity_model(
        corpus(spark, rows),
        make_labels_df(spark, [(n, int(n < 2000)) for n in range(6000)]),
    )
    texts = [f"{random_text(word, 1)} {word}" for word in insults] + [
        random_text("clean", 50)
    ]
    scores_df = score_toxicity(
        corpus(spark, [make_document(*pair) for pair in enumerate(texts)]), model
    )
    assert [row.doc_id for row in scores_df.collect() if row.score < 0.3] == [
        len(insults)
    ]
