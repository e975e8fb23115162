"""Mix data sources to target weights, with a cap on the number of epochs per source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from monthwise.llm.corpus import (
    pack_record,
    unpack_records,
    select_id_and_text,
    split_words,
)
from monthwise.llm.shuffles import (
    salted_join,
    checkpoint_rows,
    with_global_rank,
    with_running_total,
)
from monthwise.operators.skew import fits_in_broadcast


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to `default`."""
    cases = [
        when(col("source").eqNullSafe(lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to the sources round-robin, in code point order with nulls last."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column that allocates `budget` times the total `source_size` in proportion to `weight`.

    Each source is capped at `max_epochs` times its size, and the excess is redistributed to the others by weight
    until none exceeds its cap. If all sources are capped, the targets sum to less than the budget.
    """
    cap = col("source_size") * float(max_epochs)
    water_level, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * water_level >= cap
        n_capped, total_size, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(col("weight") * water_level, cap))
        water_level = max(
            water_level, (budget * total_size - capped_total) / uncapped_weight
        )
        prev_n_capped = n_capped


class SourceMix:
    """A sampling plan that sets the number of copies of each document so every source meets its target word count.

    `weight` is evaluated on one row per source, with `source`, `source_size` and `source_rank`, its zero-based rank in
    code point order with nulls last. A null or negative weight is treated as 0.

    Every document is included once per full epoch of its source. For the remaining partial epoch, documents are
    ordered by a hash seeded with `seed`, and sampled until the source is as close to its target as that order allows:
    within half a document. Results are deterministic regardless of partitioning.

    Texts are never truncated, so a very long one can leave its source off target by up to half its length. A null
    text has no words, and null is treated as a regular source. A source without words contributes nothing. Exact
    duplicate rows are sampled identically. Empty input gives an empty mix. Only `doc_id`, `text` and `source` are read.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight: Column,
        *,
        budget: float,
        max_epochs: float,
        seed: int = 0
    ):
        self._documents, self._seed = documents, seed
        word_count = size(split_words(col("text"))).cast("long").alias("size")
        self._sizes = checkpoint_rows(
            self._drawn().select("doc_id", "origin", "draw", word_count)
        )

        sources = (
            self._sizes.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .select("*", "origin.source")
        )
        ranked = with_global_rank(sources, "source_rank", asc_nulls_last("source"))
        weighted = checkpoint_rows(
            ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        )
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = water_fill(weighted, budget, max_epochs).withColumn(
            "epochs", full_epochs
        )
        self._few_sources = fits_in_broadcast(weighted)

        cumulative = self._with_source(
            with_running_total(self._sizes, "origin", col("size")), targets
        )
        partial_epoch = cumulative.filter(
            "before + size / 2 < target - epochs * source_size"
        )
        cutoffs = partial_epoch.groupBy("origin").agg(F.max("draw").alias("last_draw"))
        self._plan = checkpoint_rows(targets.join(cutoffs, "origin", "left"))

    def report(self) -> DataFrame:
        """Return `doc_id`, `source`, `size` in words, the source's `source_size` and `target`, and `copies` per row."""
        return self._with_copies(self._sizes).select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row unchanged and repeated `copies` times."""
        rows = self._with_copies(self._drawn(pack_record(self._documents)))
        repeated = rows.select(
            explode(array_repeat("record", col("copies").cast("int"))).alias("record")
        )
        return unpack_records(repeated, self._documents)

    def _drawn(self, *extra_cols: Column) -> DataFrame:
        # Wrap the source in a struct to make the join key null-safe.
        source_key = struct(col("source").cast("string").alias("source")).alias(
            "origin"
        )
        rows = select_id_and_text(self._documents, source_key, *extra_cols)
        return rows.withColumn("draw", xxhash64(lit(self._seed), "doc_id", "text"))

    def _with_source(self, rows: DataFrame, sources: DataFrame) -> DataFrame:
        if self._few_sources:
            return rows.join(broadcast(sources), "origin")
        return salted_join(rows, sources, "origin", "draw")

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        return self._with_source(rows, self._plan).withColumn(
            "copies", col("epochs") + extra_copy
        )
