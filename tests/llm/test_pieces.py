"""Test token IDs, byte spans and decoding against SentencePiece, including with precompiled character maps."""

import random
from functools import cache
from itertools import pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from clickledger.llm.pieces import Codec, PieceModel
from clickledger.llm.queries import piece_model_path, piece_round_trip
from tests.llm.brute_force import sha256_hex
from tests.llm.corpus import MALFORMED_TEXTS, EDGE_CASE_TEXTS, prose, sample_rows
from tests.support import assert_same_rows

# Characters that normalisation composes, decomposes, drops or maps to spaces, plus some that are out of vocabulary.
EDGE_CASE_CHARS = [
    *" \t\n\x00\x07▁\u00a0\u200b\u3000ﬁ①½㍿™Ａｶﾞ¨\u0301\u0323eAéİ한\u1112\u1161\u11ab🦠"
]
EDGE_CASE_CHARS += ["  ", " the", "word " * 45, "<ﬁ>"]
TOKENIZER_VARIANTS = [
    "as stored",
    "case folding",
    "no prefix",
    "space last",
    "own symbol",
    "no byte pieces",
]


@cache
def variant(name):
    """Return the codec and reference SentencePiece processor for a variant of the stored model, without retraining."""
    model = ModelProto.FromString(piece_model_path().read_bytes())
    if name != "as stored":
        normalizer = SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf" if name == "case folding" else "nmt_nfkc"
        )
        normalizer_spec = NormalizerSpec.FromString(
            normalizer.serialized_normalizer_spec()
        )
        model.normalizer_spec.precompiled_charsmap = (
            normalizer_spec.precompiled_charsmap
        )
        model.normalizer_spec.remove_extra_whitespaces = name != "case folding"
        model.normalizer_spec.add_dummy_prefix = name != "no prefix"
        model.trainer_spec.treat_whitespace_as_suffix = name == "space last"
    if name == "own symbol":
        model.pieces.add(piece="<ﬁ>", type=ModelProto.SentencePiece.USER_DEFINED)
    if name == "no byte pieces":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return Codec(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@pytest.mark.parametrize("name", TOKENIZER_VARIANTS)
@settings(deadline=None, max_examples=250)
@given(
    text=st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=12).map("".join)
    | st.text(max_size=20)
)
@example(text="  ﬁn\u0301al  ½ <ﬁ> ▁ ")
def test_token_ids_and_spans_match_sentencepiece(name, text):
    codec, reference = variant(name)
    ids, offsets = codec.encode(text.encode())
    pieces = reference.encode_as_proto(text).pieces
    assert ids.tolist() == [piece.id for piece in pieces]
    assert list(pairwise(offsets.tolist())) == [
        (piece.begin, piece.end) for piece in pieces
    ]
    assert codec.decode(ids) == reference.decode(ids.tolist())


@pytest.mark.parametrize("name", TOKENIZER_VARIANTS)
@settings(deadline=None, max_examples=100)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_CHARS, "th", "e", ".", "1"]), max_size=6
        ).map("".join),
        min_size=1,
    )
)
@example(texts=["th", "", "e", "the" * 40, "", "the the", "🦠", "🦠🦠"])
def test_batched_texts_are_encoded_independently(name, texts):
    codec, reference = variant(name)
    encoded = codec.encode_all(
        [text.encode() for text in texts], begin=False, end=False
    )
    for text, (ids, offsets) in zip(texts, encoded, strict=True):
        expected = [
            (piece.id, (piece.begin, piece.end))
            for piece in reference.encode_as_proto(text).pieces
        ]
        assert (
            list(zip(ids.tolist(), pairwise(offsets.tolist()), strict=True)) == expected
        )


@pytest.mark.parametrize("name", TOKENIZER_VARIANTS)
def test_malformed_utf8_ids_match_sentencepiece_and_spans_cover_input(name):
    codec, reference = variant(name)
    for text in MALFORMED_TEXTS:
        ids, offsets = codec.encode(text)
        assert ids.tolist() == reference.encode(text)
        assert b"".join(text[start:end] for start, end in pairwise(offsets)) == text


def test_segment_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("clickledger.llm.segmenter.MEMORY_BYTES", 5000)
    (codec, reference), rng = variant("as stored"), random.Random(2)
    for text in (prose(rng, 30) for _ in range(20)):
        assert codec.encode(text.encode())[0].tolist() == reference.encode(text)


def test_round_trip_matches_sentencepiece_on_sample_data(spark, sample):
    reference, expected = variant("as stored")[1], []
    for doc_id, text in sample_rows("documents", "doc_id", "text"):
        ids = reference.encode(text, add_eos=True)
        digests = sha256_hex(" ".join(map(str, ids))), sha256_hex(reference.decode(ids))
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert_same_rows(piece_round_trip(spark, sample).collect(), expected)


def test_edge_cases_round_trip_through_token_ids_and_spans(documents):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, prose(random.Random(1), 120_000)),
    ]
    model = PieceModel.load(piece_model_path())
    reference = variant("as stored")[1]
    result = model.decode(
        model.encode(documents(rows, "ids", "decoded"), begin=True)
    ).collect()
    assert_same_rows([row[:2] for row in result], rows)
    for row in result:
        text = row.text or ""
        text_bytes = text.encode()
        assert row.ids == reference.encode(text, add_bos=True, add_eos=True)
        assert row.decoded == text.replace("▁", " ")
        assert len(row.offsets) == len(row.ids) + 1
        assert (
            b"".join(text_bytes[start:end] for start, end in pairwise(row.offsets))
            == text_bytes
        )


def test_decode_handles_missing_and_invalid_token_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 32_000],)], "ids array<long>"
    )
    decoded = [
        row.decoded
        for row in PieceModel.load(piece_model_path()).decode(ids_df).collect()
    ]
    assert decoded == ["", "", variant("as stored")[1].decode([0, 0, 0])]
