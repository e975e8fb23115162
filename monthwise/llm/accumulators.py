"""Term-at-a-time ranking with a limited set of accumulators (Moffat and Zobel, 1996), made exact by score bounds."""

from collections import deque
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from monthwise.llm.arrays import find


class QueryTerm(NamedTuple):
    """A query term that adds `weight * impacts`, at most `bound`, to each document in its sorted posting list `members`."""

    members: np.ndarray
    impacts: np.ndarray
    weight: int
    bound: int


def _kth_highest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def score_with_pruning(
    query_terms: Iterable[QueryTerm], n_documents: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate documents left after pruning and their exact scores. Pass `query_terms` rarest first.

    Terms create accumulators until the summed bounds of the remaining terms fall below the k-th highest partial score.
    After that, they only update candidates that can still reach that threshold. Ties with the k-th score are kept.
    """
    terms = deque(query_terms)
    remaining_bound = sum(term.bound for term in terms)
    threshold = 0
    accumulators = np.zeros(n_documents, np.int64)
    while terms and remaining_bound >= threshold:
        term = terms.popleft()
        accumulators[term.members] += term.weight * term.impacts
        remaining_bound = remaining_bound - term.bound
        threshold = _kth_highest(accumulators[accumulators >= max(threshold, 1)], k)

    candidates = np.flatnonzero(accumulators)
    scores = accumulators[candidates]
    for term in terms:
        can_reach_top_k = scores + remaining_bound >= threshold
        candidates = candidates[can_reach_top_k]
        scores = scores[can_reach_top_k]
        posting_index, has_term = find(term.members, candidates)
        scores += has_term * term.weight * term.impacts[posting_index]
        remaining_bound = remaining_bound - term.bound
        threshold = _kth_highest(scores, k)
    return candidates, scores


def top_k_scores(
    query_terms: Iterable[QueryTerm], n_documents: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` documents with the highest positive scores, and those scores.

    Pass `query_terms` rarest first. Ties are broken by ascending document index.
    """
    candidates, scores = score_with_pruning(query_terms, n_documents, k)
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_indices], scores[top_indices]
