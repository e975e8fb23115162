"""Interpolated Kneser-Ney models (Chen and Goodman, 1998) for two classes of text, and their log-probability ratios.

Each class has its own counts at three orders, over its full vocabulary: texts per bigram, distinct preceding words per
word (continuation counts), and distinct words per stem. The mass discounted at one order is redistributed by the next
lower order, and finally by counts pooled over both classes. A rare n-gram is thus about equally likely in either class.

Even so, two finite samples differ by chance in nearly every n-gram, and this noise would mask the few real differences.
Each order's log-ratio is therefore weighted by the evidence that its two counts differ. The remaining weight backs off
to the next lower order, and finally to the log-ratio of the pooled counts, which is 0.

Every table here has one row per bigram, word or stem, and is never collected to the driver.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    log,
    substring,
    when,
    xxhash64,
)

from monthwise.llm.shuffles import salted_join, checkpoint_rows

DISCOUNT = 0.75
STEM_LENGTH = 4
CLASSES = (0, 1)


@dataclass(frozen=True)
class EvidenceWeighting:
    """Confidence weighting for an n-gram's two class counts, after scaling both to the size of the smaller class.

    The excess is the larger count minus `lift` times the other, minus a tolerance. An excess of `half` gives a weight
    of 0.5. For words and stems the tolerance is the discount, so a single occurrence gets a small weight. A bigram
    must occur in a second text.
    """

    lift: float = 4.0
    half: float = 20.0

    def trust(
        self,
        count_prefix: str,
        class_sizes: Sequence[int],
        tolerance: float,
        n_held_out: int = 0,
    ) -> Column:
        """Return the confidence weight of the per-class counts, after subtracting `n_held_out` from the larger."""

        def scaled_count(label: int, deduction: int = 0) -> Column:
            return (col(f"{count_prefix}_{label}") - deduction) * (
                min(class_sizes) / class_sizes[label]
            )

        excess = (
            greatest(
                *(
                    scaled_count(label, n_held_out)
                    - self.lift * scaled_count(1 - label)
                    for label in CLASSES
                )
            )
            - tolerance
        )
        return when(excess > 0, excess / (excess + self.half)).otherwise(0.0)


def _sum_by_class(input_prefix: str, output_prefix: str) -> list[Column]:
    return [
        F.sum(f"{input_prefix}_{label}").alias(f"{output_prefix}_{label}")
        for label in CLASSES
    ]


def _count_types_by_class(input_prefix: str, output_prefix: str) -> list[Column]:
    return [
        count_if(col(f"{input_prefix}_{label}") > 0).alias(f"{output_prefix}_{label}")
        for label in CLASSES
    ]


def _compute_marginals(bigrams: DataFrame, keep_bigram: Column) -> DataFrame:
    """Aggregate per-class totals (`n`) and type counts (`kinds`) by `previous`, `word`, and both if `keep_bigram`."""
    bigram_counts = bigrams.groupBy("previous", "word").agg(*_sum_by_class("n", "n"))
    grouping_id = explode(when(keep_bigram, lit([0, 1, 2])).otherwise(lit([0, 1])))
    keys = (
        when(col("margin") != i, col(key)).alias(key)
        for i, key in enumerate(("previous", "word"))
    )
    return checkpoint_rows(
        bigram_counts.withColumn("margin", grouping_id)
        .groupBy(*keys)
        .agg(*_sum_by_class("n", "n"), *_count_types_by_class("n", "kinds"))
    )


def _interpolate(
    count: Column, total: Column, n_types: Column, lower_order_prob: Column
) -> Column:
    """Interpolate the discounted relative frequency with the lower-order probability."""
    smoothed = (
        greatest(count - DISCOUNT, lit(0.0)) + DISCOUNT * n_types * lower_order_prob
    ) / total
    return when(total > 0, smoothed).otherwise(lower_order_prob)


def _class_probabilities(
    label: int, totals: dict[str, Sequence[int]]
) -> tuple[Column, Column, Column]:
    """Return one class's probabilities of the stem, the word, and the word given the previous word.

    Each pooled distribution reserves one count for a stem, or a word within a stem, unseen in both classes.
    """

    def class_count(prefix: str) -> Column:
        return col(f"{prefix}_{label}")

    def pooled_count(prefix: str) -> Column:
        return col(f"{prefix}_0") + col(f"{prefix}_1")

    n_bigrams, n_words, n_stems = (
        lit(totals[name][label]) for name in ("bigrams", "words", "stems")
    )
    stem_prob = _interpolate(
        class_count("forms"),
        n_words,
        n_stems,
        pooled_count("forms") / (sum(totals["words"]) + 1),
    )
    word_prob = _interpolate(
        class_count("follows"),
        n_bigrams,
        n_words,
        stem_prob * pooled_count("follows") / (pooled_count("stem_follows") + 1),
    )
    return (
        stem_prob,
        word_prob,
        _interpolate(
            class_count("n"),
            class_count("after"),
            class_count("kinds_after"),
            word_prob,
        ),
    )


def compute_log_ratio_terms(
    count_batches: Iterable[DataFrame],
    class_sizes: Sequence[int],
    weighting: EvidenceWeighting = EvidenceWeighting(),
) -> DataFrame:
    """Compute each stem's, word's and bigram's contribution to the log-ratio of class 1 to class 0.

    Returns `(stem, word, previous, term, term_left_out)`. A word's log-ratio in context is the sum of its stem, word
    and bigram terms. Zero terms are omitted, and a row's higher-order columns are null. Scores of training texts are
    biased by their own rare n-grams; the leave-one-out `term_left_out` corrects for this by weighting each n-gram as
    if it had one occurrence fewer.

    `count_batches` hold `(previous, word, n_0, n_1)` rows that sum to each bigram's counts, and no `word` may appear
    in two batches. They are shuffled sequentially. `class_sizes` are the word counts per class, and must be nonzero.
    """
    bigram_weight = partial(weighting.trust, "n", class_sizes, 1)
    marginals = reduce(
        DataFrame.union,
        [_compute_marginals(batch, bigram_weight() > 0) for batch in count_batches],
    )
    by_word, by_previous = (
        marginals.filter(isnull(null_key)) for null_key in ("previous", "word")
    )
    contexts = by_previous.groupBy("previous").agg(
        *_sum_by_class("n", "after"), *_sum_by_class("kinds", "kinds_after")
    )
    continuation_counts = (
        col(f"kinds_{label}").alias(f"follows_{label}") for label in CLASSES
    )
    words = by_word.select(
        "word", substring("word", 1, STEM_LENGTH).alias("stem"), *continuation_counts
    )
    stems = checkpoint_rows(
        words.groupBy("stem").agg(
            *_sum_by_class("follows", "stem_follows"),
            *_count_types_by_class("follows", "forms"),
        )
    )
    totals_row = stems.agg(
        *_sum_by_class("stem_follows", "bigrams"),
        *_sum_by_class("forms", "words"),
        *_count_types_by_class("forms", "stems"),
    ).first()
    totals = {
        name: [totals_row[f"{name}_{label}"] for label in CLASSES]
        for name in ("bigrams", "words", "stems")
    }
    word_weight = partial(weighting.trust, "follows", totals["bigrams"], DISCOUNT)
    stem_weight = partial(weighting.trust, "forms", totals["words"], DISCOUNT)

    with_contexts = checkpoint_rows(
        salted_join(marginals.dropna(), contexts, "previous", "word")
    )
    bigrams = salted_join(with_contexts, words, "word", "previous")
    with_words = checkpoint_rows(
        bigrams.unionByName(words.filter(word_weight() > 0), allowMissingColumns=True)
    )
    with_stems = salted_join(with_words, stems, "stem", xxhash64("previous", "word"))
    ngrams = with_stems.unionByName(
        stems.filter(stem_weight() > 0), allowMissingColumns=True
    )

    probs_by_order = zip(
        *(_class_probabilities(label, totals) for label in CLASSES), strict=True
    )
    with_ratios = ngrams.withColumn(
        "ratios", array(*(log(prob_1 / prob_0) for prob_0, prob_1 in probs_by_order))
    )

    def compute_term(n_held_out: int) -> Column:
        terms = []
        for order, weight_fn in enumerate((stem_weight, word_weight, bigram_weight)):
            terms.append(weight_fn(n_held_out) * (col("ratios")[order] - sum(terms)))
        return (
            when(isnull("word"), terms[0])
            .when(isnull("previous"), terms[1])
            .otherwise(terms[2])
        )

    term_cols = compute_term(0).alias("term"), compute_term(1).alias("term_left_out")
    return checkpoint_rows(with_ratios.select("stem", "word", "previous", *term_cols))
