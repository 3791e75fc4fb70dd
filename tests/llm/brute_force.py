"""Brute-force reference implementations of the operators, using ``(doc_id, text)`` pairs."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def deduplicate_spans(docs: list[tuple], ngram_size: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, space-joined remaining words) for each document."""
    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in docs if doc_id is not None
    ):
        for words in word_ngrams(split_words(text), ngram_size):
            min_doc_id_by_ngram.setdefault(words, doc_id)
    result = []
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result.append(
            (doc_id, len(words), len(removed_positions), " ".join(retained_words))
        )
    return result


def build_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").translate(_LOWER))
    return set(word_ngrams(words, 5)) or ({tuple(words)} if words else set())


def near_duplicate_components(docs: list[tuple], threshold: Fraction) -> list[tuple]:
    shingles_by_doc = {doc_id: build_shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            intersection_sizes[pair] += count
    parents = {doc_id: doc_id for doc_id in shingles_by_doc}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for (left_id, right_id), intersection_size in intersection_sizes.items():
        if intersection_size >= threshold * (
            len(shingles_by_doc[left_id])
            + len(shingles_by_doc[right_id])
            - intersection_size
        ):
            min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
            parents[max_root] = min_root
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingles_by_doc.items()
    ]


def deduplicate_lines(
    docs: list[tuple], min_length: int = 20, min_documents: int = 3
) -> list[tuple]:
    """Return (doc_id, line count, dropped line count, remaining text) for each document."""

    def normalize_line(line: str) -> str:
        return line.strip(string.whitespace).translate(_LOWER)

    inverted_index, result = defaultdict(list), []
    for doc_id, text in docs:
        for line_key in {normalize_line(line) for line in (text or "").split("\n")}:
            if doc_id is not None and len(line_key) >= min_length:
                inverted_index[line_key].append(doc_id)
    max_doc_id_by_line = {
        line_key: max(doc_ids)
        for line_key, doc_ids in inverted_index.items()
        if len(doc_ids) >= min_documents
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or max_doc_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def count_wordpiece_tokens(
    word: str, initial_pieces: frozenset[str], continuation_pieces: frozenset[str]
) -> int:
    token_count = 0
    while word:
        vocab = continuation_pieces if token_count else initial_pieces
        end = next(
            (end for end in range(len(word), 0, -1) if word[:end] in vocab), None
        )
        if end is None:
            return 0
        word, token_count = word[end:], token_count + 1
    return token_count


def compute_capped_mixture(
    sizes: dict, weights: dict, budget_ratio: float, max_epochs: float
) -> dict:
    targets = {}
    while True:
        uncapped_sources = [source for source in sizes if source not in targets]
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped_sources)
            for source in uncapped_sources
        }
        capped_targets = {
            source: max_epochs * sizes[source]
            for source in uncapped_sources
            if allocations[source] > max_epochs * sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets |= capped_targets
