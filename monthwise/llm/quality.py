"""Document quality classifier: gradient-boosted trees over language-agnostic text features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from monthwise.llm.arrays import (
    dictionary_encode_lists,
    flatten_bytes,
    segment_sums,
    map_texts,
    parent_indices,
    lag_within_segments,
)
from monthwise.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from monthwise.llm.corpus import select_id_and_text, join_labels
from monthwise.llm.shuffles import checkpoint_rows

_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>=+^~\\_@{}[]",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "n_bytes",
    "n_words",
    "word_length",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_pair_share",
    "n_lines",
    "line_length",
    "distinct_line_share",
    "sentence_line_share",
)


def _divide_by_length(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return counts / np.maximum(np.diff(offsets), 1)


def _diversity_ratios(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct codes and the relative frequency of its most common code."""
    n_codes = codes.max(initial=0) + 1
    n_texts = len(offsets) - 1
    text_code_pairs, counts = np.unique(
        parent_indices(offsets) * n_codes + codes, return_counts=True
    )
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, text_code_pairs // n_codes, counts)
    return _divide_by_length(
        np.bincount(text_code_pairs // n_codes, minlength=n_texts), offsets
    ), _divide_by_length(max_counts, offsets)


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    byte_counts = np.bincount(
        parent_indices(offsets) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    class_counts = {
        char_class: byte_counts[:, list(chars)].sum(axis=1)
        for char_class, chars in _CHARACTER_CLASSES.items()
    }
    return {
        "n_bytes": np.diff(offsets),
        **{
            f"{char_class}_share": _divide_by_length(count, offsets)
            for char_class, count in class_counts.items()
        },
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, codes, offsets = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    previous_codes = lag_within_segments(codes, offsets, len(words))
    distinct_ratio, top_ratio = _diversity_ratios(codes, offsets)
    return {
        "n_words": np.diff(offsets),
        "word_length": _divide_by_length(
            segment_sums(pc.utf8_length(words).to_numpy()[codes], offsets), offsets
        ),
        "distinct_word_share": distinct_ratio,
        "top_word_share": top_ratio,
        "doubled_word_share": _divide_by_length(
            segment_sums(codes == previous_codes, offsets), offsets
        ),
        "distinct_pair_share": _diversity_ratios(
            previous_codes * len(words) + codes, offsets
        )[0],
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, codes, offsets = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    ends_sentence = pc.match_substring_regex(lines, r"[.!?]\W?\s*$").to_numpy(
        zero_copy_only=False
    )
    return {
        "n_lines": np.diff(offsets),
        "line_length": _divide_by_length(pc.binary_length(texts).to_numpy(), offsets),
        "distinct_line_share": _diversity_ratios(codes, offsets)[0],
        "sentence_line_share": _divide_by_length(
            segment_sums(ends_sentence[codes], offsets), offsets
        ),
    }


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per name in `FEATURES`. An empty text gives all zeros."""
    features = {
        **_character_features(texts),
        **_word_features(texts),
        **_line_features(texts),
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float64)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 200_000,
    settings: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train the classifier on the documents that have a `label` in `labels`, where 1 means high quality.

    Features are computed in Spark, and the trees are fitted on the first `max_training_rows` in hash order, so
    training is deterministic. With a single class the model predicts close to that class for every text, and with
    no labels it predicts 0.5.
    """
    labelled = join_labels(select_id_and_text(documents), labels)
    hashed = labelled.select(xxhash64("doc_id", "text").alias("draw"), "label", "text")
    # Sample only twice the required fraction, so feature extraction and the final sort don't grow with the label count.
    sample_fraction = min(2 * max_training_rows / max(labelled.count(), 1), 1.0)
    candidates = hashed.filter(col("draw") / 2.0**64 + 0.5 <= sample_fraction)
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    examples = checkpoint_rows(
        map_texts(
            candidates,
            lambda texts: list(extract_document_features(texts).T),
            feature_schema,
        )
    )
    sample = examples.orderBy("draw").limit(max_training_rows).toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_boosted_trees(features, sample["label"].to_numpy(), settings)


def score_quality(documents: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the document is high quality, for each input row.

    The score depends only on the text, which is never truncated. A null text is treated as empty. Duplicate rows and
    null ids are scored normally, and empty input produces no rows. Only `doc_id` and `text` are read.
    """
    texts = select_id_and_text(documents)
    return map_texts(
        texts,
        lambda batch: [model.probabilities(extract_document_features(batch))],
        "score double",
    )
