"""Test the token-counting automaton against naive greedy matching and the tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from clickledger.llm.queries import piece_model_path, word_piece_counts
from clickledger.llm.token_counts import LongestMatchAutomaton, Vocabulary, count_tokens
from tests.llm.brute_force import count_wordpiece_tokens, split_words
from tests.llm.corpus import sample_rows
from tests.support import assert_same_rows, collect_sorted_rows

VOCAB_STRATEGY = st.frozensets(st.text("abé", max_size=5), max_size=14)
SMALL_VOCAB = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz"]


@settings(deadline=None, max_examples=300)
@given(
    VOCAB_STRATEGY,
    VOCAB_STRATEGY,
    st.lists(st.text("abé", min_size=1, max_size=14), max_size=20),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    automaton = LongestMatchAutomaton(Vocabulary(initial_pieces, continuation_pieces))
    assert [automaton.count(word) for word in words] == [
        count_wordpiece_tokens(word, initial_pieces, continuation_pieces)
        for word in words
    ]


def test_sample_counts_match_wordpiece_tokenizer(spark, sample):
    vocabulary = Vocabulary.load(piece_model_path())
    pieces = [
        "[UNK]",
        *vocabulary.starting,
        *[f"▁{piece}" for piece in vocabulary.continuing],
    ]
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    model = WordPiece(
        piece_to_id, continuing_subword_prefix="▁", max_input_chars_per_word=9999
    )
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        ids = [token.id for word in split_words(text) for token in model.tokenize(word)]
        expected.append((doc_id, len(split_words(text)), len(ids), ids.count(0)))
    assert_same_rows(word_piece_counts(spark, sample).collect(), expected)


def test_count_tokens_handles_nulls_blanks_duplicates_and_long_words(documents):
    rows = [
        (None, None),
        (1, " \n"),
        (2, "abcdz abcz\tabcd"),
        (2, "abcdz abcz\tabcd"),
        (3, "a" + "bc" * 400_000),
    ]
    counts_df = count_tokens(
        documents(rows, "n_tokens", "other"), Vocabulary.of(SMALL_VOCAB)
    )
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_words", "n_tokens", "n_unknown", "other"
    ) == [
        (None, 0, 0, 0, "mine"),
        (1, 0, 0, 0, "mine"),
        *[(2, 3, 6, 2, "mine")] * 2,
        (3, 1, 800_001, 0, "mine"),
    ]


@pytest.mark.parametrize("name", ["vocab.txt", "tokenizer.json"])
def test_loads_vocabulary_from_wordpiece_files(tmp_path, name):
    tokenizer = Tokenizer(WordPiece({piece: n for n, piece in enumerate(SMALL_VOCAB)}))
    (tmp_path / name).write_text(
        tokenizer.to_str() if name.endswith("json") else "\n".join(SMALL_VOCAB)
    )
    assert Vocabulary.load(tmp_path / name) == Vocabulary.of(SMALL_VOCAB)
