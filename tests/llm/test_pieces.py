import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from eventmart.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from eventmart.llm.queries import PIECE_MODEL
from eventmart.llm.segments import get_vocabulary_path
from eventmart.llm.viterbi import StreamingViterbi
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support import assert_same_rows, make_df

# Synthetic unigram vocabulary with no standalone piece for "c".
SCORES = {
    "a": -2.1,
    "b": -2.3,
    "ab": -3.05,
    "ba": -3.9,
    "aba": -4.7,
    "bb": -4.95,
    "abca": -6.0,
}
STEP_SCORES = SCORES | {"c": -16.0}
FRAGMENTS = [" ", "  ", "the", "ing", "aa", "===", "\n"]


@pytest.fixture(scope="module")
def model_file():
    return get_vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceCodec(model_file.read_bytes())


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def best_score(text: str) -> float:
    prefixes = filter(text.startswith, STEP_SCORES)
    return max(
        (STEP_SCORES[piece] + best_score(text[len(piece) :]) for piece in prefixes),
        default=0,
    )


@settings(max_examples=300)
@given(st.text("aabbc", max_size=14))
def test_viterbi_finds_optimal_unigram_segmentation(text):
    pieces = [*SCORES, "c"]
    vocab = {piece: (pieces.index(piece), score) for piece, score in SCORES.items()}
    segmentation = [
        pieces[n] for n in StreamingViterbi(vocab, lambda _: [-1], False).encode(text)
    ]
    assert "".join(segmentation) == text
    assert sum(STEP_SCORES[piece] for piece in segmentation) == pytest.approx(
        best_score(text)
    )


@settings(max_examples=500)
@given(st.lists(st.text(max_size=3) | st.sampled_from(FRAGMENTS)))
def test_token_ids_match_sentencepiece(codec, library, parts):
    text = "".join(parts)
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_token_ids_are_emitted_incrementally_for_unbounded_word(codec, library):
    word = "internationalization"
    char_counter = itertools.count()
    char_stream = (
        character for character, _ in zip(itertools.cycle(word), char_counter)
    )
    ids = list(itertools.islice(codec.search.encode(char_stream), 1000))
    assert 0 <= next(char_counter) - len(library.decode(ids)) <= 2 * 16


def test_encode_decode_round_trip_preserves_documents(spark, model_file, library):
    docs = [
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS[:4],
        (1, "x" * 50_000),
        (2, " " * 100),
        (3, "<s> <0x41>"),
    ]
    encoded_df = encode_pieces(make_corpus(spark, docs), model_file)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in docs]
    assert_same_rows(
        encoded_df, [(doc_id, ids, len(ids), True) for doc_id, ids in expected]
    )
    assert_same_rows(
        decode_pieces(encoded_df, model_file), [(n, text or "") for n, text in docs]
    )
    assert (
        decode_pieces(
            encode_pieces(make_corpus(spark, []), model_file), model_file
        ).collect()
        == []
    )


def test_flags_lossy_encoding_and_decodes_special_or_invalid_ids(spark, model_file):
    assert (
        not encode_pieces(make_corpus(spark, [(1, "a▁b")]), model_file)
        .first()
        .round_trip
    )
    rows = [(1, None), (2, [1, 264, 2, None, 2**40, 200])]
    ids_df = make_df(spark, "doc_id long, ids array<long>", rows)
    assert_same_rows(decode_pieces(ids_df, model_file), [(1, ""), (2, "a ⁇  ⁇ �")])
