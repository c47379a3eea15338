"""Encode and decode documents with a SentencePiece vocabulary.

The `sentencepiece` package loads the model file and normalizes the text. Segmentation uses a
streaming Viterbi search, which produces the same token ids as that package.
"""

from collections.abc import Iterator
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from eventmart.llm.arrays import (
    bytes_of,
    iter_chunks,
    to_list_array,
    sizes_to_offsets,
    flatten_list_array,
)
from eventmart.llm.expressions import text_or_empty
from eventmart.llm.segments import SegmentEncoder, broadcast_vocabulary
from eventmart.llm.viterbi import StreamingViterbi

_SPACE_MARK = "▁"
_CHUNK_BYTES = 4 << 20
_DECODED_ROWS = 1_000


def encode_pieces(docs: DataFrame, model_file: str | PathLike) -> DataFrame:
    """Encode each row's full text, returning `doc_id`, `ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text. This holds unless normalization
    changes the text, a character is out of vocabulary, or the text contains U+2581, SentencePiece's
    space marker. Null text is treated as empty and yields no ids. Document ids may be null or
    duplicated. Other input columns are ignored.
    """
    get_codec = broadcast_vocabulary(docs.sparkSession, model_file, PieceCodec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids = get_codec().encode(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "round_trip": pc.equal(get_codec().decode(ids), chunk["text"]),
                }
            )

    text = make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        encode_batches, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )


def decode_pieces(encoded: DataFrame, model_file: str | PathLike) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null list is treated as empty. Control ids produce no text. Null or out-of-range ids decode as
    the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    get_codec = broadcast_vocabulary(encoded.sparkSession, model_file, PieceCodec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODED_ROWS):
                rows = batch.slice(start, _DECODED_ROWS)
                yield rows.select(["doc_id"]).append_column(
                    "text", get_codec().decode(rows["ids"])
                )

    id_lists = encoded.select(
        col("doc_id").cast("long"), col("ids").try_cast("array<int>")
    )
    return id_lists.mapInArrow(decode_batches, "doc_id long, text string")


class PieceCodec:
    """Encoder and decoder for a SentencePiece model, operating on Arrow arrays."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        pieces, byte_ids, piece_bytes = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                byte_ids[piece_bytes[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(processor.decode([piece_id]).encode())
            else:
                piece_bytes.append(piece.encode())
                if not processor.is_unused(piece_id):
                    pieces[piece] = (piece_id, processor.get_score(piece_id))
        self._spellings = pa.array(piece_bytes, pa.large_binary())

        def encode_unknown(character: str) -> list[int]:
            return (
                [byte_ids[b] for b in character.encode()]
                if byte_ids
                else [processor.unk_id()]
            )

        # A BPE model's scores are merge ranks; a unigram model's are log probabilities.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        self.search = search = StreamingViterbi(pieces, encode_unknown, is_bpe)
        self._segments = SegmentEncoder(
            _safe_split_boundaries(list(pieces)),
            lambda texts: [[*search.encode(t)] for t in texts],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = [
            self._model.normalize(t).replace(_SPACE_MARK, " ")
            for t in texts.to_pylist()
        ]
        ids, offsets = self._segments(pa.array(normalized, pa.large_string()))
        return to_list_array(ids, np.diff(offsets))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, sizes = flatten_list_array(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unk_id()
        )
        data, byte_offsets = bytes_of(self._spellings.take(ids.astype(np.int32)))
        raw = data.tobytes()
        bounds = byte_offsets[sizes_to_offsets(sizes)].tolist()
        texts = (
            raw[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        )
        return pa.array(
            [text.removeprefix(" " * self._adds_space) for text in texts], pa.string()
        )


def _safe_split_boundaries(pieces: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that never occur inside a piece or a UTF-8 character.

    Every segmentation has a boundary between such bytes, so it is safe to split there.
    """
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    pairs = {pair for raw in map(str.encode, pieces) for pair in zip(raw, raw[1:])}
    can_split[[first for first, _ in pairs], [second for _, second in pairs]] = False
    return can_split
