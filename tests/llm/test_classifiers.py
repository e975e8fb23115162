import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when, xxhash64

from monthwise.llm import jobs
from monthwise.llm.boosting import BoostingParams, fit_boosted_trees, sigmoid
from monthwise.llm.corpus import in_fold, read_documents
from monthwise.llm.quality import (
    FEATURES,
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from monthwise.llm.toxicity import fit_toxicity_model, score_toxicity
from monthwise.sources.inputs import table_path
from tests.llm import slow
from tests.llm.build import (
    EDGE_CASE_DOCUMENTS,
    INVALID_ID_DOCUMENTS,
    corpus,
    make_huge_text,
    make_labels_df,
)
from tests.support.compare import assert_rows_equal

JOBS = [
    (jobs.toxicity_scores, "toxic", jobs.TOXICITY_HOLDOUT),
    (jobs.quality_scores, "quality", jobs.QUALITY_HOLDOUT),
]
CLASSIFIERS = [(fit_toxicity_model, score_toxicity), (fit_quality_model, score_quality)]


@pytest.mark.parametrize(("job", "label", "holdout"), JOBS)
def test_predicts_holdout_labels(spark, labelled_dir, job, label, holdout):
    scores = job(spark, labelled_dir).toPandas()
    assert scores.score.between(0, 1).all()
    assert scores.held_out.mean() == pytest.approx(1 / holdout[1], abs=0.02)
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(table_path(labelled_dir, "labels"))
    )
    recall_by_class = (
        (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    )
    assert recall_by_class.min() > 0.9
    assert (held_out.predicted == held_out[label]).mean() > 0.98


@pytest.mark.parametrize(("job", "label", "holdout"), JOBS)
def test_scores_ignore_holdout_labels_language_and_source(
    spark, small_data, tmp_path, job, label, holdout
):
    flipped_label = when(in_fold(*holdout), 1 - col(label)).otherwise(col(label))
    labels_df = spark.read.parquet(table_path(small_data, "labels")).withColumn(
        label, flipped_label
    )
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    texts_df = read_documents(spark, small_data).select("doc_id", "text")
    texts_df.repartition(3).write.parquet(table_path(tmp_path, "documents"))
    assert_rows_equal(job(spark, str(tmp_path)), job(spark, small_data))


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_fit_and_score_handle_edge_case_rows_and_labels(spark, fit, score):
    rows = EDGE_CASE_DOCUMENTS + INVALID_ID_DOCUMENTS
    labels = [
        *[(row[0], row[0] % 2) for row in EDGE_CASE_DOCUMENTS],
        (1, 0),
        (1, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (99, 1),
    ]
    model = fit(corpus(spark, rows), make_labels_df(spark, labels))
    actual = score(corpus(spark, rows), model).collect()
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert all(0 <= row.score <= 1 for row in actual)
    text_score_pairs = {
        (row[1] or "", scored.score) for row, scored in zip(rows, actual, strict=True)
    }
    assert len(text_score_pairs) == len({row[1] or "" for row in rows})
    assert score(corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_are_constant_when_a_class_is_missing(spark, fit, score):
    docs_df = corpus(spark, INVALID_ID_DOCUMENTS)
    untrained_model = fit(corpus(spark, []), make_labels_df(spark, []))
    assert {row.score for row in score(docs_df, untrained_model).collect()} == {0.5}
    (constant_score,) = {
        row.score
        for row in score(
            docs_df, fit(docs_df, make_labels_df(spark, [(1, 0)]))
        ).collect()
    }
    assert constant_score < 0.3


def test_flattened_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).random((6000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    forest = fit_boosted_trees(
        features[:3000], labels[:3000], BoostingParams(n_trees=30, depth=3)
    )
    probabilities = forest.probabilities(features[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97
    for index in random.Random(0).sample(range(3000), 20):
        log_odds = slow.forest_log_odds(forest, features[3000 + index])
        assert probabilities[index] == pytest.approx(sigmoid(log_odds))


def test_quality_scores_match_reference(spark, small_data, tmp_path):
    documents, labels = (
        pd.read_parquet(table_path(small_data, name))
        for name in ("documents", "labels")
    )
    documents.loc[0, "text"] = make_huge_text(0)
    for name, table in (("documents", documents), ("labels", labels)):
        table.to_parquet(table_path(tmp_path, name))
    # Floating-point rounding breaks ties between splits, so both models must train on rows in the same order.
    sorted_pdf = (
        read_documents(spark, str(tmp_path))
        .orderBy(xxhash64("doc_id", "text"))
        .toPandas()
    )
    features_pdf = sorted_pdf.assign(
        features=sorted_pdf.text.map(slow.document_features)
    )
    train_pdf = features_pdf[
        [zlib.crc32(b"%d" % doc_id) % 5 != 0 for doc_id in features_pdf.doc_id]
    ].merge(labels)
    forest = fit_boosted_trees(
        np.array(list(train_pdf.features)), train_pdf.quality.to_numpy()
    )
    expected = [
        (row.doc_id, sigmoid(slow.forest_log_odds(forest, row.features)))
        for row in features_pdf.itertuples()
    ]
    assert_rows_equal(
        jobs.quality_scores(spark, str(tmp_path)).select("doc_id", "score"), expected
    )


def test_document_features_match_known_values():
    empty, actual, _ = extract_document_features(
        pa.array(["", "Go go go.\nGo go go.\n#é 1", "1 1"])
    )
    assert not empty.any()
    expected = {
        "n_bytes": 25,
        "n_words": 8,
        "n_lines": 3,
        "word_length": 17 / 8,
        "symbol_share": 1 / 25,
    }
    expected |= {
        "distinct_word_share": 5 / 8,
        "top_word_share": 2 / 8,
        "doubled_word_share": 0,
    }
    expected |= {
        "distinct_pair_share": 6 / 8,
        "distinct_line_share": 2 / 3,
        "sentence_line_share": 2 / 3,
    }
    assert {name: actual[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )
