"""Naive reference implementations of the operators, processing one document at a time."""

import math
import operator
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache, reduce
from itertools import combinations, pairwise, product
from unicodedata import category

import xxhash
from tokenizers import Tokenizer

from monthwise.llm.tokens import resolve_tokenizer_path


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def encode_texts(
    tokenizer_name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack the lengths with best-fit decreasing and return the sorted fill levels of the sequences."""
    fills: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            index for index, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidates:
            fills[max(candidates, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def water_fill(sizes: dict, weights: dict, budget: float, max_epochs: float) -> dict:
    clamped: dict = {}
    while True:
        active = {
            source: weight
            for source, weight in weights.items()
            if source not in clamped
        }
        remaining = budget * sum(sizes.values()) - sum(clamped.values())
        shares = {
            source: remaining * w / sum(active.values()) if w else 0.0
            for source, w in active.items()
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        ]
        if not over_cap:
            return clamped | shares
        clamped |= {source: max_epochs * sizes[source] for source in over_cap}


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component = {node: {node} for node in nodes}
    for src, dst in edges:
        if component[src] is not component[dst]:
            merged = component[src] | component[dst]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def near_duplicate_components(fingerprints: dict, max_distance: int) -> dict:
    def distance(left, right) -> int:
        return ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()

    return components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if distance(*pair) <= max_distance
        ],
    )


def remove_duplicate_spans(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text, processing the texts in input order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        ngrams = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                removal_mask[start : start + window] = b"\1" * window
        seen.update(ngrams)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes)
        )
    return results


def text_statistics(text: str | None) -> tuple[int, ...]:
    all_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(all_words[start : start + 8]) for start in range(len(all_words) - 7)
    ]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(all_words),
        sum(map(len, all_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def apply_line_filters(documents: list[dict]) -> list[tuple]:
    """Return `(doc_id, removed_lines, kept)` for each document, using the default thresholds."""

    def normalise(line: str) -> str:
        if sum(map(str.isalpha, line)) < max(len(re.findall("[0-9]", line)), 1):
            return " ".join(words(line))
        characters = (
            char if category(char)[0] in "LMN" else " "
            for char in re.sub("[0-9]+", "0", line.lower())
        )
        return " ".join(words("".join(characters)))

    def parse_lines(row: dict) -> list[tuple]:
        numbered = enumerate((row["text"] or "").split("\n"))
        return [
            (line_no, (row["source"], normalise(line)), len(words(line)))
            for line_no, line in numbered
        ]

    texts_by_key, results = defaultdict(set), []
    for row in documents:
        for _, key, _ in parse_lines(row):
            texts_by_key[key].add(row["text"])
    for row in documents:
        removed = {
            line_no: size
            for line_no, key, size in parse_lines(row)
            if size and len(texts_by_key[key]) > 3
        }
        n_words, *_, n_repeats = text_statistics(row["text"])
        has_enough_words = n_words - sum(removed.values()) >= max(20, n_words / 2)
        results.append(
            (
                row["doc_id"],
                list(removed),
                has_enough_words and 100 * n_repeats <= 30 * n_words,
            )
        )
    return results


def fit_ppm_coder(training_texts: list[bytes], order: int) -> Callable[[bytes], float]:
    """Fit a PPM model and return a function that computes a text's code length in bits."""

    def extract_events(data: bytes) -> list[tuple[bytes, int]]:
        padded = b"\xff" * order + data
        return [
            (padded[position : position + order], byte)
            for position, byte in enumerate(data)
        ]

    context_counts = defaultdict(Counter)
    for context, byte in (
        event for data in training_texts for event in extract_events(data)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][byte] += 1

    @cache
    def probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None,
            (context_counts.get(context[backoff:]) for backoff in range(order + 1)),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return lambda text: -sum(
        math.log2(probability(*event)) for event in extract_events(text)
    )


def search(documents: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Return each query's top `k` `(query_id, rank, doc_id, score)` by brute force. Inputs are `(id, text)` pairs."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    term_counts = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in documents
        if tokenize(text)
    ]
    n_docs = len(term_counts)
    total_terms = sum(tf.total() for _, tf in term_counts)
    doc_freq = Counter(term for _, tf in term_counts for term in tf)

    def score(query_tf: Counter, tf: Counter) -> int:
        length_norm = 75 + 25 * tf.total() * n_docs // total_terms
        idf = {
            t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in query_tf & tf
        }
        return sum(
            query_tf[t] * w * (10**9 * tf[t] // (1000 * tf[t] + 12 * length_norm))
            for t, w in idf.items()
        )

    results = []
    for query_id, query_tf in (
        (query_id, Counter(tokenize(text))) for query_id, text in queries
    ):
        scored = [(doc_id, score(query_tf, tf)) for doc_id, tf in term_counts]
        top_k = sorted(
            scored, key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0)
        )[:k]
        results += [
            (query_id, rank, *pair)
            for rank, pair in enumerate(top_k, start=1)
            if pair[1] > 0
        ]
    return results


def remove_duplicate_lines(
    documents: list[tuple], min_length: int, min_documents: int
) -> list[tuple]:
    """Deduplicate lines across `(id, text)` documents and return `(doc_id, n_lines, dropped_lines, text)` rows."""

    def normalise(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in documents]
    ids_by_key = defaultdict(list)
    for doc_id, lines in doc_lines:
        for key in set(map(normalise, lines)):
            ids_by_key[key].append(doc_id)
    canonical_ids = {
        key: max(ids, key=lambda doc_id: -math.inf if doc_id is None else doc_id)
        for key, ids in ids_by_key.items()
        if len(key) >= min_length and len(ids) >= min_documents
    }
    results = []
    for doc_id, lines in doc_lines:
        dropped = {
            i
            for i, line in enumerate(lines)
            if canonical_ids.get(normalise(line), doc_id) != doc_id
        }
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        )
        results.append((doc_id, len(lines), sorted(dropped), cleaned_text))
    return results


def find_turn_errors(turns: list[tuple]) -> list[str | None]:
    """Return the first error for each `(turn, role, text)`, or None if the turn is valid."""
    seen, errors = set(), []
    for _, role, text in turns:
        last_char = "".join(words(text))[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        errors.append(
            next((error for error, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return errors


def find_min_cost_repair(
    turns: list[tuple], *, try_all: bool = False
) -> tuple[int, str, list[tuple]]:
    """Return `(cost, audit, repaired turns)`. Unless `try_all`, extend only the best edit script per final role."""

    def role_codes(script: tuple) -> str:
        return "".join(role[:1] or "?" for _, role, _ in script[2])

    def extend_scripts(scripts: list[tuple], edits: list[tuple]) -> list[tuple]:
        candidates = sorted(
            (tuple(map(operator.add, *pair)) for pair in product(scripts, edits)),
            key=lambda s: s[:2],
        )
        valid = [
            script
            for script in candidates
            if re.fullmatch("s?(ua)*u?", role_codes(script))
        ]
        return (
            valid
            if try_all
            else list(
                {role_codes(script)[-1:]: script for script in reversed(valid)}.values()
            )
        )

    insertions = [
        (0, "", []),
        (2, "I", [(None, "user", "")]),
        (2, "I", [(None, "assistant", "")]),
    ]
    scripts = reduce(extend_scripts, [insertions] * 3, [(0, "", [])])
    for (turn, role, text), error in zip(turns, find_turn_errors(turns), strict=True):
        edits, penalty = [(3, "D", [])], int(error == "truncated")
        if error not in ("blank", "duplicate"):
            edits += [(penalty, "K", [(turn, role, text)])]
            edits += [
                (2 + penalty, "R", [(turn, new_role, text)])
                for new_role in ("user", "assistant")
            ]
        scripts = reduce(extend_scripts, [edits, *[insertions] * 2], scripts)
    return min(
        (s for s in scripts if re.fullmatch("(s?(ua)+)?", role_codes(s))),
        key=lambda script: script[:2],
    )


def conversation_repairs(rows: list[tuple]) -> dict:
    """Repair `(conv_id, turn, role, text)` rows.

    Map each `conv_id` to its counts of gaps, blank, duplicate and truncated turns and illegal role transitions,
    followed by the minimum-cost repair.
    """
    conversations, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        errors = find_turn_errors(turns)
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_illegal = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        error_counts = map(errors.count, ("blank", "duplicate", "truncated"))
        results[conv_id] = (
            n_gaps,
            *error_counts,
            n_illegal,
            *find_min_cost_repair(turns),
        )
    return results


class KneserNeyPair:
    """Dictionary-based Kneser-Ney bigram models for the non-toxic and toxic classes."""

    def __init__(self, texts_by_class: list[list[str]]):
        class_bigrams = [
            list(map(self.bigrams, set(texts))) for texts in texts_by_class
        ]
        self.sizes = [sum(map(len, docs)) for docs in class_bigrams]
        self.counts = [
            Counter(bigram for doc in docs for bigram in set(doc))
            for docs in class_bigrams
        ]
        self.after = [
            Counter(previous for previous, _ in counts.elements())
            for counts in self.counts
        ]
        self.kinds_after = [
            Counter(previous for previous, _ in counts) for counts in self.counts
        ]
        self.follows = [Counter(word for _, word in counts) for counts in self.counts]
        self.forms = [
            Counter(word[:4] for word in continuations)
            for continuations in self.follows
        ]
        self.stem_follows = Counter(
            word[:4] for counts in self.counts for _, word in counts
        )

    @staticmethod
    def bigrams(text: str | None) -> list[tuple[str, str]]:
        tokens = re.sub(r"[^0-9A-Za-z\x80-\U0010FFFF]", " ", text or "").split()
        return list(
            pairwise(
                [
                    "",
                    *filter(
                        None, (word.lower().strip("¡¿«»‘’‚“”„…–—") for word in tokens)
                    ),
                ]
            )
        )

    def probabilities(
        self, label: int, previous: str, word: str | None, stem: str
    ) -> tuple[float, float, float]:
        def smooth(count: int, total: int, n_types: int, backoff_prob: float) -> float:
            return (
                (max(count - 0.75, 0) + 0.75 * n_types * backoff_prob) / total
                if total
                else backoff_prob
            )

        counts = self.counts[label]
        continuations = self.follows[label]
        forms = self.forms[label]
        stem_prior = max(sum(counter[stem] for counter in self.forms), 1) / (
            sum(map(len, self.follows)) + 1
        )
        word_prior = max(sum(counter[word] for counter in self.follows), 1) / (
            self.stem_follows[stem] + 1
        )
        stem_prob = smooth(forms[stem], len(continuations), len(forms), stem_prior)
        word_prob = smooth(
            continuations[word], len(counts), len(continuations), stem_prob * word_prior
        )
        context_counts = self.after[label][previous], self.kinds_after[label][previous]
        return (
            stem_prob,
            word_prob,
            smooth(counts[previous, word], *context_counts, word_prob),
        )

    def log_ratio(self, text: str | None) -> float:
        def confidence(
            counts: list[Counter], key, sizes: list[int], margin: float
        ) -> float:
            low, high = sorted(
                counter[key] * min(sizes) / size
                for counter, size in zip(counts, sizes, strict=True)
            )
            excess = max(high - 4 * low - margin, 0)
            return excess / (excess + 20)

        def bigram_log_ratio(previous: str, word: str) -> float:
            weights = (
                confidence(self.forms, word[:4], list(map(len, self.follows)), 0.75),
                confidence(self.follows, word, list(map(len, self.counts)), 0.75),
                confidence(self.counts, (previous, word), self.sizes, 1),
            )
            ratio = 0.0
            class_probs = (
                self.probabilities(label, previous, word, word[:4]) for label in (0, 1)
            )
            for weight, non_toxic_prob, toxic_prob in zip(
                weights, *class_probs, strict=True
            ):
                ratio = (
                    weight * math.log(toxic_prob / non_toxic_prob)
                    + (1 - weight) * ratio
                )
            return ratio

        freqs = Counter(self.bigrams(text))
        return sum(
            count * bigram_log_ratio(*bigram) for bigram, count in freqs.items()
        ) / max(freqs.total(), 1)


def document_features(text: str | None) -> list[float]:
    """Return the quality classifier's features, in the order the model expects."""

    def ratio(count: int, items) -> float:
        return count / max(len(items), 1)

    data = (text or "").encode()
    all_words = words(text)
    bigrams = list(pairwise([None, *all_words]))
    lines = list(filter(None, (text or "").split("\n")))
    char_classes = (
        "a-z",
        "A-Z",
        "0-9",
        r"\s",
        ".",
        ",;:",
        "!?",
        r"#*$%&|<>=+^~\\_@{}\[\]",
        r"\x80-\xff",
    )
    return [
        *(
            ratio(len(re.findall(f"[{char_class}]".encode(), data)), data)
            for char_class in char_classes
        ),
        len(data),
        len(all_words),
        ratio(sum(map(len, all_words)), all_words),
        ratio(len(set(all_words)), all_words),
        ratio(max(Counter(all_words).values(), default=0), all_words),
        ratio(sum(previous == word for previous, word in bigrams), all_words),
        ratio(len(set(bigrams)), all_words),
        len(lines),
        ratio(len(data), lines),
        ratio(len(set(lines)), lines),
        ratio(sum(bool(re.search(r"(?a)[.!?]\W?\s*$", line)) for line in lines), lines),
    ]


def forest_log_odds(forest, features) -> float:
    def traverse(tree: int, node: int = 1) -> float:
        if node >= len(forest.leaf[tree]):
            return forest.leaf[tree, node - len(forest.leaf[tree])]
        return traverse(
            tree,
            2 * node
            + int(features[forest.feature[tree, node]] > forest.threshold[tree, node]),
        )

    return forest.base + sum(map(traverse, range(len(forest.leaf))))
