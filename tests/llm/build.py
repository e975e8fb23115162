"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthwise.llm.arrays import CHUNK_BYTES
from tests.support.build import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "salt",
        "size",
        "draw",
        "score",
        "label",
        "record",
        "kept",
        "host",
        "length",
        "content",
        "order",
    ),
    *("fingerprint", "lang_pred", "target", "copies", "sequence_id", "offset", "a.b"),
)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "a",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def corpus(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame with extra columns that must not affect any operator's results."""
    return make_df(spark, DOCUMENT_SCHEMA, rows).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id long, label int", rows)


def with_extra_columns(rows) -> list[tuple]:
    """Append the extra column values that `corpus` adds to each document row."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]


def random_text(seed: object, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


LONG_TEXT = random_text("long", 30_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "two words",
    "1234 ... #*$",
    "Ærlig ÉTÉ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} İ ΟΔΟΣ 漢字 😀 a\0b",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} and\x1c\x85\N{LINE SEPARATOR} more  \n\n  it 's <|endoftext|> end ",
    "same line\nsame line\r\n\n \n \nsame line\n",
    random_text("near", 300),
    random_text("near", 303),
    "la " * 400,
    "y" * 5000,
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + " and a different end",
]
EDGE_CASE_DOCUMENTS = [
    make_document(
        doc_id, text, (None, "en")[doc_id % 2], ("src0", None, "", "Ö")[doc_id % 4]
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=-len(EDGE_CASE_TEXTS))
]

# A duplicate row, a different text with the same ID, null IDs, and an all-null row.
REPEATED = random_text("repeated", 40)
NAMESAKE = random_text("namesake", 30)
NAMELESS = random_text("nameless", 25)
INVALID_ID_DOCUMENTS = [
    *[make_document(1, REPEATED)] * 2,
    make_document(1, NAMESAKE),
    make_document(None, REPEATED),
    make_document(None, NAMELESS),
    (None,) * 5,
]


def make_huge_text(seed: object) -> str:
    """Build a text of distinct lines that exceeds the task chunk size, `CHUNK_BYTES`."""
    words = random_text(seed, 300).split()
    return "\n".join(
        f"{' '.join(words[n % 280 :][:14])} {n:x}." for n in range(CHUNK_BYTES // 64)
    )
