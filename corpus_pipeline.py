"""Pipeline that turns raw documents into token ids and their positions in packed training sequences.

Every stage is a function of `(spark, docs, sf_dir)`. Its result is written as Parquet and read back as the next
stage's `docs`, so all stages but the last preserve the input columns. Each stage fits models and computes statistics
on its own input only, never truncates text, passes extra columns through regardless of name, and returns an empty
result for empty input. A null id or source is treated like any other value.
"""

from pyspark.sql import DataFrame, SparkSession

from monthwise.llm import jobs
from monthwise.llm.corpus import read_documents
from monthwise.llm.exact_dedup import drop_exact_duplicates
from monthwise.llm.language import filter_by_language
from monthwise.llm.shuffles import checkpoint_rows
from monthwise.llm.simhash import drop_near_duplicates

# Spark config key listing the languages to keep, such as `en,de`. If unset, any language in the corpus is accepted.
LANGUAGES_CONF_KEY = "spark.monthwise.languages"


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not confidently classified as a target language."""
    languages = spark.conf.get(LANGUAGES_CONF_KEY, "").replace(",", " ").split()
    return filter_by_language(
        docs, jobs.fit_training_language_model(docs), languages or None
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs, keep_largest=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of similar SimHash fingerprints."""
    return drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their id."""
    return jobs.build_training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence position of every piece of every row, including repeated rows."""
    return jobs.build_training_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, saving each result to the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_rows(stage(spark, docs, sf_dir))
    return docs
