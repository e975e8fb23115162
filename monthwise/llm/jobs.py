"""Corpus operators with their production settings, exposed as reports over a data directory or as pipeline steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from monthwise.llm.conversations import repair_conversations
from monthwise.llm.corpus import (
    in_fold,
    read_benchmark,
    read_conversations,
    read_documents,
    read_labels,
)
from monthwise.llm.exact_dedup import find_exact_duplicates
from monthwise.llm.language import LanguageModel, fit_language_model, identify_languages
from monthwise.llm.line_dedup import deduplicate_lines
from monthwise.llm.line_rules import apply_line_rules
from monthwise.llm.mixing import SourceMix, round_robin_weights
from monthwise.llm.packing import pack_pieces
from monthwise.llm.postings import build_index
from monthwise.llm.quality import fit_quality_model, score_quality
from monthwise.llm.repeated_spans import remove_repeated_spans
from monthwise.llm.search import search
from monthwise.llm.shuffles import checkpoint_bucketed, join_row_results
from monthwise.llm.simhash import find_near_duplicates
from monthwise.llm.token_files import read_token_files, write_token_files
from monthwise.llm.tokens import tokenize, resolve_tokenizer_path
from monthwise.llm.toxicity import fit_toxicity_model, score_toxicity
from monthwise.storage.scratch import resolve_output_folder

SEQUENCE_LENGTH = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
DECISION_THRESHOLD = 0.3
# The holdout set excluded from each model's training data, as (fold, number of folds).
LANGUAGE_HOLDOUT = (0, 5)
TOXICITY_HOLDOUT = (2, 4)
QUALITY_HOLDOUT = (0, 5)


def fit_training_language_model(documents: DataFrame) -> LanguageModel:
    """Fit the language identification model on the documents outside the holdout fold."""
    return fit_language_model(documents.filter(~in_fold(*LANGUAGE_HOLDOUT)))


def build_training_mix(documents: DataFrame) -> SourceMix:
    """Build a mix with a budget of 150% of the corpus, round-robin source weights 5, 2, 1 and at most two epochs."""
    return SourceMix(
        documents, round_robin_weights((5, 2, 1)), budget=1.5, max_epochs=2
    )


def _tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None
) -> DataFrame:
    pieces = tokenize(
        documents,
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        0,
        piece_length=SEQUENCE_LENGTH,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def build_training_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum instead of its token ids."""
    return pack_pieces(
        _tokenize_with_checksums(documents, tokenizer_dir).drop("ids"), SEQUENCE_LENGTH
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like `build_training_layout`, but include the `ids` that `assemble_sequences` needs, without shuffling them."""
    pieces = checkpoint_bucketed(_tokenize_with_checksums(documents, tokenizer_dir))
    positions = pack_pieces(
        pieces.select("row", "doc_id", "piece", "length"), SEQUENCE_LENGTH
    )
    return join_row_results(
        pieces, positions.select("row", "sequence_id", "offset")
    ).drop("row", "block")


def token_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as an entropy-coded token stream, then read it back and summarize each document."""
    path = (resolve_output_folder(spark, output_dir) / "tokens").path
    write_token_files(
        read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        2,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words the training mix samples from each document, with its source's size and target."""
    report = build_training_mix(read_documents(spark, data_dir)).report()
    return report.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    documents = read_documents(spark, data_dir)
    predictions = identify_languages(documents, fit_training_language_model(documents))
    held_out = in_fold(*LANGUAGE_HOLDOUT).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    documents = read_documents(spark, data_dir)
    groups = find_near_duplicates(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, keeping the largest id in each group."""
    groups = find_exact_duplicates(read_documents(spark, data_dir), keep_largest=True)
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats a span of 50+ bytes from an earlier one, and a digest of the rest."""
    return remove_repeated_spans(read_documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition counts and whether enough remains after removing per-source boilerplate lines."""
    verdicts = apply_line_rules(
        read_documents(spark, data_dir), "source", with_text=False
    )
    return verdicts.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    ).drop("removed_lines")


def _select_predictions(
    scores: DataFrame, holdout: tuple[int, int], *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*holdout).alias("held_out"), "score", predicted, *extra_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being toxic and whether its label was held out from training."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        documents,
        read_labels(spark, data_dir, "toxic").filter(~in_fold(*TOXICITY_HOLDOUT)),
    )
    return _select_predictions(
        score_toxicity(documents, model), TOXICITY_HOLDOUT, "log_ratio"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and whether its label was held out from training."""
    documents = read_documents(spark, data_dir)
    model = fit_quality_model(
        documents,
        read_labels(spark, data_dir, "quality").filter(~in_fold(*QUALITY_HOLDOUT)),
    )
    return _select_predictions(score_quality(documents, model), QUALITY_HOLDOUT)


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece after sequence packing."""
    return build_training_layout(read_documents(spark, data_dir), tokenizer_dir)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 matching documents for each benchmark item, as candidates for benchmark contamination."""
    queries = read_benchmark(spark, data_dir).select(
        col("item_id").alias("query_id"), "text"
    )
    return search(
        build_index(read_documents(spark, data_dir)), queries, k=20
    ).withColumnRenamed("query_id", "item_id")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines of each document are dropped for occurring in 5+ documents, and a digest of the rest."""
    return deduplicate_lines(
        read_documents(spark, data_dir), min_length=40, min_documents=5
    ).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults, the minimum-cost edits that fix its role order, and the repaired turns."""
    return repair_conversations(read_conversations(spark, data_dir))


REPORTS = (
    document_languages,
    exact_duplicate_groups,
    near_duplicate_groups,
    repeated_span_removal,
    shared_line_removal,
    line_rule_verdicts,
    toxicity_scores,
    quality_scores,
    source_mix,
    packed_sequences,
    token_stream,
    benchmark_matches,
    repaired_conversations,
)
