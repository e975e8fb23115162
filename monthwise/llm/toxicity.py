"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic and one on non-toxic documents.

The models cover every word and bigram of the labelled texts. Their per-word log-likelihood ratio, weighted as in
`kneser_ney`, is converted to a probability by Platt scaling.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, make_valid_utf8

from monthwise.llm.arrays import map_texts
from monthwise.llm.boosting import sigmoid
from monthwise.llm.corpus import select_id_and_text, join_labels
from monthwise.llm.expressions import TermLookup, count_bigrams, encode_words
from monthwise.llm.kneser_ney import CLASSES, EvidenceWeighting, compute_log_ratio_terms
from monthwise.llm.shuffles import checkpoint_rows
from monthwise.operators.skew import MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic vs. non-toxic terms from `compute_log_ratio_terms`, and the linear map from log-ratio to log-odds."""

    terms: DataFrame | None = None
    lookup: TermLookup | None = None
    slope: float = 0.0
    intercept: float = 0.0


def _select_valid_utf8_texts(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).withColumn("text", make_valid_utf8("text"))


def _score_texts(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    if model.lookup is None:
        ratios = texts.withColumn("log_ratio", lit(0.0))
    else:
        ratios = model.lookup.mean_per_word(texts, "log_ratio")
    score = 1 / (1 + exp(-(model.slope * col("log_ratio") + model.intercept)))
    return ratios.select(*texts.drop("text").columns, score.alias("score"), "log_ratio")


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling with damped Newton steps on a histogram of the log-ratios.

    The log-ratios have a narrow range, which bounds the size of the histogram. The slope is constrained to at least
    1, so a higher ratio always gives a higher score, even when the labels are uninformative.
    """
    histogram = (
        _score_texts(examples, model)
        .groupBy(F.round("log_ratio", 4).alias("ratio"), "label")
        .count()
    )
    sorted_bins = (
        checkpoint_rows(histogram)
        .toArrow()
        .sort_by([("ratio", "ascending"), ("label", "ascending")])
    )
    ratios, labels, counts = (column.to_numpy() for column in sorted_bins.columns)
    design = np.column_stack([ratios, np.ones(len(ratios))])
    ridge = np.array([1e-4, 1e-2])

    def loss(coefs: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, (1 - 2 * labels) * (design @ coefs))
            + ridge @ coefs**2 / 2
        )

    coefs = np.array([1.0, model.intercept])
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (counts * probs * (1 - probs)) @ design + np.diag(ridge)
        step = np.linalg.solve(
            hessian, design.T @ (counts * (probs - labels)) + ridge * coefs
        )
        coefs = min(
            (
                np.maximum(coefs - step / 2**halvings, [1, -np.inf])
                for halvings in range(8)
            ),
            key=loss,
        )
    return replace(model, slope=float(coefs[0]), intercept=float(coefs[1]))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    evidence: EvidenceWeighting = EvidenceWeighting(),
    n_passes: int = 4,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> ToxicityModel:
    """Train on every distinct, untruncated text with a `label` in `labels` (1 = toxic). All counting runs on Spark.

    Bigrams are several times larger than their source texts, so they are counted in `n_passes`, each shuffling only
    its own subset. A term table larger than `max_broadcast_bytes` stays distributed. Neither setting affects the
    scores. If either class has no words, the model gives every text the smoothed proportion of toxic labels.
    """
    examples = checkpoint_rows(
        join_labels(_select_valid_utf8_texts(documents), labels)
        .select("label", "text")
        .distinct()
    )
    lengths = map_texts(
        examples, lambda texts: [np.diff(encode_words(texts)[-1])], "n_words long"
    )
    class_counts = {
        row.label: row[1:]
        for row in lengths.groupBy("label").agg(count("*"), F.sum("n_words")).collect()
    }
    n_texts, n_words = zip(
        *(class_counts.get(label, (0, 0)) for label in CLASSES), strict=True
    )
    prior_log_odds = float(np.log((n_texts[1] + 1) / (n_texts[0] + 1)))
    if not all(n_words):
        return ToxicityModel(intercept=prior_log_odds)
    terms = compute_log_ratio_terms(
        (
            count_bigrams(examples, pass_index, n_passes)
            for pass_index in range(n_passes)
        ),
        n_words,
        evidence,
    )
    calibration_lookup, scoring_lookup = (
        TermLookup(terms, column, max_broadcast_bytes)
        for column in ("term_left_out", "term")
    )
    return replace(
        _calibrate_model(
            ToxicityModel(terms, calibration_lookup, intercept=prior_log_odds), examples
        ),
        lookup=scoring_lookup,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the toxicity probability `score` and the underlying per-word `log_ratio` for each input row.

    The score depends only on the text, which is never truncated. A null text or one without words has a log-ratio of
    0. Duplicate rows and null ids are scored normally, empty input gives empty output, and only `doc_id` and `text`
    are read.
    """
    return _score_texts(_select_valid_utf8_texts(documents), model)
