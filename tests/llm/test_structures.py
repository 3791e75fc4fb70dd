"""Test the data structures used by the LLM tasks against brute-force reference results."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm.arrays import RankBitVector, lengths_to_offsets
from clickledger.llm.fm_index import FMIndex, MinTree, WaveletTree
from clickledger.llm.min_cut import min_cut_source_side
from clickledger.llm.perfect_hash import PerfectHash
from clickledger.llm.words import Words
from tests.llm.brute_force import word_ngrams

no_deadline = settings(deadline=None)


@no_deadline
@given(
    st.lists(
        st.text("ab \n\t\x00é\u00a0", max_size=40)
        | st.text("ab", min_size=45, max_size=52),
        max_size=6,
    )
)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts):
    texts = [text.encode() for text in texts]
    words = Words(texts)
    assert [
        words.data[a:b] for a, b in zip(words.starts, words.ends, strict=True)
    ] == b" ".join(texts).split()
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    for n in (1, 2):
        ngrams = [ngram for text in texts for ngram in word_ngrams(text.split(), n)]
        hashes = words.grams(n)[words.gram_starts(n)].tolist()
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


def test_word_hash_depends_on_every_byte():
    variants = [
        b"a" * pos + b"b" + b"a" * (size - pos - 1)
        for size in range(1, 70)
        for pos in range(size)
    ]
    assert len(set(Words(variants).hashes)) == len(variants)


@no_deadline
@given(st.lists(st.booleans(), max_size=200))
def test_bit_vector_get_and_rank(flags):
    bits = RankBitVector.of(np.array(flags, bool))
    assert bits.get(np.arange(len(flags))).tolist() == flags
    assert (
        bits.rank(np.arange(len(flags) + 1)).tolist()
        == lengths_to_offsets(flags).tolist()
    )


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(1)
    symbols = np.unique(rng.zipf(1.5, 3000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    queries = rng.integers(symbols.max() + 1, size=500)
    positions = rng.integers(3001, size=(2, 500))
    expected = [
        [
            (symbols[:pos] == symbol).sum()
            for symbol, pos in zip(queries, row, strict=True)
        ]
        for row in positions
    ]
    assert tree.rank(queries, positions).tolist() == expected

    entropy = -np.log2(np.bincount(symbols)[symbols] / 3000).sum()
    assert sum(64 * (len(bits.words) - 1) for bits, _ in tree.levels) <= entropy + 3000


def test_min_tree_queries_match_brute_force():
    values = np.array([0, *np.random.default_rng(2).integers(1, 9, 61), 0])
    tree = MinTree(values)
    starts, ends, bounds = np.array(list(product(range(63), range(64), (1, 2, 5)))).T
    expected = [
        (values[a:b] < bound).any()
        for a, b, bound in zip(starts, ends, bounds, strict=True)
    ]
    assert tree.any_below(starts, ends, bounds).tolist() == expected
    for bound in (1, 2, 5, 9):
        positions, below = np.arange(63), np.flatnonzero(values < bound)
        assert tree.nearest_below(positions, np.full(63, bound), True).tolist() == [
            below[below >= p][0] for p in positions
        ]
        assert tree.nearest_below(positions, np.full(63, bound), False).tolist() == [
            below[below <= p][-1] for p in positions
        ]


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(-2, 3), st.text("abc", min_size=1, max_size=14)),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(sequences):
    expected = [
        max(
            end - start
            for end in range(start, len(text) + 1)
            if end == start
            or any(
                text[start:end] in other
                for other_id, other in sequences
                if other_id < doc_id
            )
        )
        for doc_id, text in sequences
        for start in range(len(text))
    ]
    doc_ids, texts = zip(*sequences, strict=True)
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1] + 1
    corpus = (
        symbols,
        lengths_to_offsets([len(text) for text in texts]),
        np.array(doc_ids),
    )
    index = FMIndex(*corpus)
    assert index.matching_statistics(*corpus).tolist() == expected
    assert (
        index.matching_statistics(*corpus, threshold=3).clip(2).tolist()
        == np.clip(expected, 2, None).tolist()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 20_000])
def test_perfect_hash_is_minimal_and_compact(size):
    high = np.arange(size, dtype=np.uint64) // 2
    low = np.arange(size, dtype=np.uint64) % 2
    perfect_hash = PerfectHash.over(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(size))
    assert (perfect_hash.slots(high, low + 2) < size).all()
    assert 8 * sum(array.nbytes for array in perfect_hash.bits) <= 5.2 * size + 200


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.over(*np.ones((2, 2), np.uint64))


@no_deadline
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
def test_min_cut_returns_smallest_optimal_source_side(gains, edges):
    def objective(labels):
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return np.dot(gains, labels) - cut_weight, -sum(labels)

    assert tuple(min_cut_source_side(gains, edges)) == max(
        product([False, True], repeat=7), key=objective
    )
