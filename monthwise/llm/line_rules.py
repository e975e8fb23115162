"""Quality filters using only native DataFrame operations: within-document repetition and per-host boilerplate lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from monthwise.llm.corpus import WORD_PATTERN, select_id_and_text, split_words
from monthwise.llm.shuffles import checkpoint_with_row_ids, salted_join, checkpoint_rows

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class LineRuleThresholds:
    """Thresholds for the document and line filters.

    A document needs at least `min_words`, with at most `max_repeat_percent` of them in repeated n-grams of
    `window_words` words.

    A line is removed if it appears in more than `max_line_documents` documents of its host, regardless of host size.
    A document is rejected if this leaves fewer than `min_words`, or less than `min_share_left` of its words.

    If `max_line_share` is set, lines in at most that fraction of a host's documents are kept. Larger hosts then
    retain more boilerplate.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 3
    max_line_share: float | None = None
    min_share_left: float = 0.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlined in an array function, it would be evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def _count_words_in_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.window == get(sorted_ngrams, i - 1).window) | (
                ngram.window == get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size))
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
            )
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            _let(_let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    start_words = F.slice(words, 1, greatest(size(words) - ngram_size + 1, lit(0)))
    return _let(
        transform(
            start_words,
            lambda _, i: concat_ws(
                " ", *(get(words, i + k) for k in range(ngram_size))
            ),
        ),
        count_repeated_words,
    )


def text_statistics(text: Column, window_words: int) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`.

    `n_dup_lines` counts lines that contain a word and equal an earlier line. `n_repeat_words` counts words covered by
    an n-gram of `window_words` words that occurs more than once, including its first occurrence.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_words_in_repeated_ngrams(words, window_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(split_words(text), compute_statistics)


def normalise_line(line: Column) -> Column:
    """Lowercase a line of prose, replace each number with 0, and collapse other non-letters into single spaces.

    A line with no letters, or more digits than letters, such as a table row, only has its whitespace normalised,
    because the numbers and symbols are its content.
    """
    n_letters = length(regexp_replace(line, r"\P{L}+", ""))
    n_digits = regexp_count(line, lit("[0-9]"))
    is_prose = when(line.rlike("[0-9]"), n_letters >= n_digits).otherwise(
        line.rlike(r"\p{L}")
    )
    normalised = trim(
        regexp_replace(
            regexp_replace(lower(line), "[0-9]+", "0"), r"[^\p{L}\p{M}\p{N}]+", " "
        )
    )
    return when(is_prose, normalised).otherwise(array_join(split_words(line), " "))


def _hash_lines(text: Column, host: Column) -> Column:
    def to_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = xxhash64(host, normalise_line(line)).alias("line_hash")
        return struct(
            line_hash,
            line_number.alias("number"),
            size(split_words(line)).alias("size"),
        )

    return F.filter(
        transform(split(text, "\n"), to_line_struct), lambda line: line["size"] > 0
    )


def _find_frequent_lines(rows: DataFrame, thresholds: LineRuleThresholds) -> DataFrame:
    """Return the hashes of the lines that exceed the per-host frequency thresholds.

    Both counts include the text hash in their shuffle key, so a huge host or a line on every page causes no skew.
    """
    lines = rows.select(
        "host", "text_hash", explode("lines.line_hash").alias("line_hash")
    )
    line_counts = lines.groupBy("host", "line_hash").agg(
        count_distinct("text_hash").alias("n_with_line")
    )
    frequent_lines = checkpoint_rows(
        line_counts.filter(col("n_with_line") > thresholds.max_line_documents)
    )
    if thresholds.max_line_share is None:
        return frequent_lines.select("line_hash")
    host_counts = rows.groupBy("host").agg(
        count_distinct("text_hash").alias("n_in_host")
    )
    with_host_counts = salted_join(frequent_lines, host_counts, "host", "line_hash")
    return with_host_counts.filter(
        col("n_with_line") > col("n_in_host") * thresholds.max_line_share
    ).select("line_hash")


def apply_line_rules(
    documents: DataFrame,
    host: str | Column = "source",
    thresholds: LineRuleThresholds = LineRuleThresholds(),
    *,
    with_text: bool = True
) -> DataFrame:
    """Remove lines shared by too many documents of the same host, and flag the documents that pass the quality rules.

    Returns, per input row: `doc_id`, the `text_statistics` fields, `base_failed`, the zero-based `removed_lines`,
    `n_words_left`, `kept`, and the cleaned `text`. Disable `with_text` to omit the text and avoid shuffling it.

    Identical texts count once, so duplicate documents or rows do not cause each other's lines to be removed. Null is
    treated as a regular host. A null or empty text has no words and fails. Lines without words are always kept. Texts
    are never truncated, and empty input returns no rows. Only `doc_id`, `text` and `host` are read.
    """
    host_name = (col(host) if isinstance(host, str) else host).cast("string")
    text = col("text")
    annotated = select_id_and_text(
        documents, xxhash64(isnull(host_name), host_name).alias("host")
    ).withColumns(
        {
            "text_hash": xxhash64(text),
            "statistics": text_statistics(text, thresholds.window_words),
            "lines": _hash_lines(text, col("host")),
        }
    )
    rows = checkpoint_with_row_ids(annotated if with_text else annotated.drop("text"))

    lines = rows.select("row", inline("lines"))
    removals = (
        salted_join(
            lines,
            _find_frequent_lines(rows, thresholds),
            "line_hash",
            "row",
            how="inner",
        )
        .groupBy("row")
        .agg(
            sort_array(collect_list("number")).alias("numbers"),
            F.sum("size").alias("n_removed"),
        )
    )
    n_words = col("statistics.n_words")
    n_repeat_words = col("statistics.n_repeat_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    removed_lines = coalesce("numbers", array().cast("array<int>"))
    n_words_left = n_words - coalesce("n_removed", lit(0))
    too_few_words_left = (n_words_left < thresholds.min_words) | (
        n_words_left < thresholds.min_share_left * n_words
    )
    return rows.join(removals, "row", "left").select(
        "doc_id",
        "statistics.*",
        base_failed.alias("base_failed"),
        removed_lines.alias("removed_lines"),
        n_words_left.alias("n_words_left"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        *([_remove_lines(text, removed_lines).alias("text")] if with_text else []),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return array_join(_let(split(text, "\n"), filter_lines), "\n")
