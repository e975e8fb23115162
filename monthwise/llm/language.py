"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from monthwise.llm.arrays import (
    CHUNK_BYTES,
    broadcast_model,
    chunk_batches,
    segment_sums,
    map_texts,
)
from monthwise.llm.corpus import pack_record, unpack_records, select_id_and_text
from monthwise.llm.ppm import MAX_ORDER, ContextTree, iter_ngram_slices
from monthwise.llm.shuffles import salted_join, checkpoint_rows
from monthwise.operators.skew import fits_in_broadcast

UNDETERMINED = "und"
_STEPS_PER_HALVING = 16


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one context tree per language."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(
        self, texts: pa.Array, slice_bytes: int = CHUNK_BYTES
    ) -> np.ndarray:
        """Return each full text's exact code length in bits, with one row per language.

        Each distinct n-gram is looked up once per slice.
        """
        bits = np.zeros((len(self.trees), len(texts)))
        for ngrams, offsets in iter_ngram_slices(texts, self.order, slice_bytes):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, indices = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy().astype(np.intp),
            )
            bits += [
                segment_sums(tree.code_lengths(unique_ngrams)[indices], offsets)
                for tree in self.trees.values()
            ]
        return bits

    def best(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's predicted language, its posterior probability, and the code length in bits under it.

        If the shortest code is longer than the uncompressed text, no language matches and the probability is 0.
        """
        if not self.trees:
            return (
                pa.nulls(len(texts), pa.string()),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        uncompressed_bits = 8.0 * pc.binary_length(texts).to_numpy()
        probability = (min_bits <= uncompressed_bits) / np.exp2(min_bits - bits).sum(
            axis=0
        )
        return (
            pa.array(list(self.trees)).take(bits.argmin(axis=0)),
            probability,
            min_bits,
        )


def _sample_training_texts(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample whole texts in hash order, up to an equal share of `max_bytes` and at least one text per language.

    Texts are hashed into buckets that each grow by about 4%, so the cutoff can be found from a small histogram.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", "text"), 11) + 1) / 2.0**53
    bucketed = examples.withColumn("step", floor(log2(uniform) * _STEPS_PER_HALVING))
    histogram = checkpoint_rows(
        bucketed.groupBy("lang", "step").agg(F.sum(octet_length("text")).alias("size"))
    )
    bytes_per_lang = max_bytes // max(histogram.select("lang").distinct().count(), 1)
    cumulative = histogram.withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("lang").orderBy("step"))
    )
    within_budget = cumulative.filter(
        col("so_far") <= greatest("size", lit(bytes_per_lang))
    )
    cutoffs = within_budget.groupBy("lang").agg(F.max("step").alias("last_step"))
    if fits_in_broadcast(histogram):
        return bucketed.join(broadcast(cutoffs), "lang").filter("step <= last_step")
    return salted_join(bucketed, cutoffs, "lang", "doc_id").filter("step <= last_step")


def fit_language_model(
    documents: DataFrame, *, order: int = 3, max_training_bytes: int = 2**25
) -> LanguageModel:
    """Fit a model with contexts of up to `order` bytes on the documents that have a `lang` and a non-empty `text`.

    `max_training_bytes` limits the training sample, and therefore the size of the broadcast model. If no document
    qualifies, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            for lang in chunk["lang"].unique():
                for ngrams, _ in iter_ngram_slices(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "n": counts,
                        }
                    )

    examples = select_id_and_text(documents, col("lang").cast("string")).filter(
        "lang IS NOT NULL AND text != ''"
    )
    sample = _sample_training_texts(examples, max_training_bytes).select("lang", "text")
    partial_counts = sample.mapInArrow(count_ngrams, "lang string, gram long, n long")
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def _predict_languages(
    documents: DataFrame, model: LanguageModel, *extra_cols: Column
) -> DataFrame:
    model_broadcast = broadcast_model(documents.sparkSession, model)
    text_features = {
        "has_letter": col("text").rlike(r"\p{L}"),
        "n_bytes": octet_length("text"),
    }
    texts = select_id_and_text(documents, *extra_cols).withColumns(text_features)
    scored = map_texts(
        texts,
        lambda batch: model_broadcast.value.best(batch),
        "lang_pred string, score double, bits double",
    )
    is_identified = col("has_letter") & col("lang_pred").isNotNull()
    return scored.withColumns(
        {
            "lang_pred": when(is_identified, col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(is_identified, col("score")).otherwise(0.0),
            "bits_per_byte": when(is_identified, col("bits") / col("n_bytes")),
        }
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the closest known language `lang_pred`, its probability `score`, and `bits_per_byte` per row.

    Predictions depend only on the text, which is never truncated. A text that no known language compresses, such as
    one in another script, scores 0. A text that is null or has no letters gets `und` and 0, as does every text if the
    model has no languages. Ties go to the language that sorts first. Duplicate rows and null ids are processed
    normally, empty input returns no rows, and only `doc_id` and `text` are read.
    """
    return _predict_languages(documents, model).select(
        "doc_id", "lang_pred", "score", "bits_per_byte"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    *,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, that are predicted to be in one of `languages` with at least `min_score`.

    `languages` defaults to all languages in the model. Texts without letters are always dropped. A model with no
    languages keeps all other texts, since it has no basis for rejecting them.
    """
    is_target_lang = col("lang_pred").isin(
        *(model.trees if languages is None else languages)
    )
    is_accepted = (
        is_target_lang & (col("score") >= min_score) if model.trees else lit(True)
    )
    predictions = _predict_languages(documents, model, pack_record(documents))
    return unpack_records(
        predictions.filter(col("has_letter") & is_accepted), documents
    )
