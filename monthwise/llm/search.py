"""Ranked lexical search: exact top-k retrieval for any number of queries, using integer BM25 scores.

Queries are hash-partitioned into blocks. Spark groups each block with its terms' posting lists from one index shard,
a task ranks that shard with limited accumulators, and a window function merges the per-shard results. Term and length
statistics are corpus-wide, so the result does not depend on how shards or blocks are partitioned.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from monthwise.llm.accumulators import QueryTerm, top_k_scores
from monthwise.llm.arrays import map_texts
from monthwise.llm.postings import (
    ALL_DOCUMENTS_TERM,
    decode_postings,
    searchable_text,
    extract_terms,
)
from monthwise.llm.shuffles import checkpoint_with_row_ids, salted_join, checkpoint_rows
from monthwise.operators.skew import MAX_BROADCAST_BYTES, fits_in_broadcast

TERMS_PER_BLOCK = 2**16

_HIT_SCHEMA = pa.schema({"row": "int64", "doc_id": "int64", "score": "int64"})


@dataclass(frozen=True)
class Bm25:
    """BM25 with `k1` in tenths and `b` in percent. Scores are integers, so sums do not depend on addition order."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must be 0 to 100 percent")

    def weight(self, doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_factor(self, length: int, n_documents: int, total_length: int) -> int:
        """Return the document length normalization factor, in percent."""
        return (
            100 - self.b_percent + self.b_percent * length * n_documents // total_length
        )

    def impacts(self, term_freqs: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies as fractions of the term's weight, in millionths."""
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


def _rank_shard(group: pa.Table, k: int, scoring: Bm25) -> pa.Table:
    """Return the top `k` documents in one shard for each query in one block."""
    # Sort the rarest term first and the `ALL_DOCUMENTS_TERM` row last.
    (postings,) = (
        group.sort_by([("n_holding", "ascending"), ("term", "descending")])
        .combine_chunks()
        .to_batches()
    )
    (doc_indices, offsets), (counts, _) = decode_postings(
        postings["members"]
    ), decode_postings(postings["counts"])
    *doc_freqs, n_documents = postings["n_holding"].to_pylist()
    doc_ids = postings["doc_ids"][-1].values
    total_length = postings["total_uses"][-1].as_py()

    factors = np.zeros(len(doc_ids), np.int64)
    all_docs = slice(offsets[-2], None)
    factors[doc_indices[all_docs]] = [
        scoring.length_factor(n, n_documents, total_length)
        for n in counts[all_docs].tolist()
    ]
    impacts = scoring.impacts(counts, factors[doc_indices])
    max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()

    query_terms = defaultdict(list)
    for i, term_queries in enumerate(postings["askers"][:-1].to_pylist()):
        span = slice(offsets[i], offsets[i + 1])
        idf = scoring.weight(doc_freqs[i], n_documents)
        for query in term_queries:
            weight = idf * query["repeats"]
            query_terms[query["row"]].append(
                QueryTerm(
                    doc_indices[span], impacts[span], weight, weight * max_impacts[i]
                )
            )
    if not query_terms:
        return _HIT_SCHEMA.empty_table()
    hit_indices, scores = zip(
        *(top_k_scores(terms, len(doc_ids), k) for terms in query_terms.values()),
        strict=True,
    )
    row_ids = np.repeat(list(query_terms), list(map(len, hit_indices)))
    return pa.table(
        [row_ids, doc_ids.take(np.concatenate(hit_indices)), np.concatenate(scores)],
        schema=_HIT_SCHEMA,
    )


def _extract_term_lists(texts: pa.Array) -> list[pa.Array]:
    terms, term_indices, offsets = extract_terms(texts)
    return [pa.ListArray.from_arrays(offsets, terms.take(term_indices))]


def _join_postings_to_query_blocks(
    index: DataFrame, queries: DataFrame, block_terms: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return each query `block`'s posting lists, with the queries that use each term and its corpus-wide counts."""
    occurrences = queries.select(
        "row", explode(array_append("terms", ALL_DOCUMENTS_TERM)).alias("term")
    )
    query_terms = checkpoint_rows(
        occurrences.groupBy("row", "term").agg(count("*").alias("repeats"))
    )
    can_broadcast = fits_in_broadcast(query_terms, max_broadcast_bytes)

    def join_postings(terms: DataFrame) -> DataFrame:
        if can_broadcast:
            return index.join(broadcast(terms), "term")
        return salted_join(index, terms, "term", "shard", "inner")

    aggregates = F.sum("n_documents").alias("n_holding"), F.sum("n_uses").alias(
        "total_uses"
    )
    term_stats = (
        join_postings(query_terms.select("term").distinct())
        .groupBy("term")
        .agg(*aggregates)
    )
    block = pmod(xxhash64("row"), lit(query_terms.count() // block_terms + 1)).alias(
        "block"
    )
    term_queries = query_terms.groupBy(block, "term").agg(
        collect_list(struct("row", "repeats")).alias("askers")
    )
    return join_postings(
        checkpoint_rows(salted_join(term_queries, term_stats, "term", "block", "inner"))
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    scoring: Bm25 = Bm25(),
    block_terms: int = TERMS_PER_BLOCK,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's top `k` documents with a positive score as `(query_id, rank, doc_id, score)`, ranked from 1.

    `index` comes from `build_index`. Queries are never truncated, and a repeated term counts once per occurrence.
    Ties are broken by ascending `doc_id`, nulls last. Each row is a separate query, even if it is a duplicate or has a
    null id. A query that is null or has no indexed term returns no rows, and the result is empty if either input is
    empty. Only `query_id` and `text` are read.

    Each task holds one shard and about `block_terms` query terms. The query terms are broadcast if their size is at
    most `max_broadcast_bytes`; otherwise they are joined to the index with a salted join.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    tokenized = checkpoint_with_row_ids(
        map_texts(
            queries.select("query_id", searchable_text()),
            _extract_term_lists,
            "terms array<string>",
        )
    )
    postings = _join_postings_to_query_blocks(
        index, tokenized, block_terms, max_broadcast_bytes
    ).groupBy("shard", "block")
    hits = postings.applyInArrow(
        lambda group: _rank_shard(group, k, scoring),
        "row long, doc_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("row").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    top_hits = hits.withColumn("rank", rank).filter(col("rank") <= k)
    return top_hits.join(tokenized, "row").select("query_id", "rank", "doc_id", "score")
