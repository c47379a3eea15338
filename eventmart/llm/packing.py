"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Only the histogram of piece lengths, at most `capacity` rows, is collected to the driver.
The packing plan built from it maps the n-th piece of each length to a sequence and offset, so
pieces are ranked and assigned in parallel.
"""

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from eventmart.llm.arrays import (
    iter_chunks,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    ranges,
)
from eventmart.llm.documents import materialize_with_metrics
from eventmart.llm.expressions import text_or_empty
from eventmart.llm.grouping import shard_of
from eventmart.llm.packing_plan import PackingPattern, plan_packing
from eventmart.llm.segments import SegmentEncoder, broadcast_vocabulary

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)
_CHUNK_BYTES = 4 << 20
_SEGMENTS_PER_CALL = 5_000
_PIECES_PER_SHARD = 500

# Sample texts used to check whether splitting at `_word_boundaries` changes a tokenizer's output.
_PROBE_TEXTS = (
    "It's so,  isn't it?\n\n  No... Café!? e.g. x;y:z 1, 2.5\t (a) ΟΔΟΣ.   b.",
    "a    b",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it only if it exceeds `capacity` tokens.

    Returns one row per piece with `doc_id`, `piece` (0-based), `start`, `length`, `ids_crc32` (over
    little-endian 32-bit ids) and, if `with_ids` is set, `ids`. Null text is treated as empty and
    yields only `eos_id`. Each row is a separate document, even if its id is null or duplicated.
    Other input columns are ignored.
    """
    get_encoder = broadcast_vocabulary(
        docs.sparkSession, tokenizer_file, _build_word_encoder
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids, offsets = get_encoder()(chunk["text"])
            ids, doc_lengths = np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = parent_indices(n_pieces)
            piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * capacity, capacity
            )
            bounds = sizes_to_offsets(piece_lengths).tolist()
            columns = {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": piece_lengths,
                "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])],
            }
            yield pa.record_batch(
                columns
                | ({"ids": to_list_array(ids, piece_lengths)} if with_ids else {})
            )

    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(col("doc_id").cast("long"), text)
    return texts.mapInArrow(
        tokenize_batches, _PIECE_SCHEMA + ", ids array<int>" * with_ids
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack pieces, assigning each a `sequence_id` and `offset` that start at 0 with no gaps.

    Each row must have a `length` between 1 and `capacity`. Existing `sequence_id` and `offset`
    columns are replaced and all others are preserved. Pieces of equal length are interchangeable
    and are ordered by a hash of their scalar columns.
    """
    pieces = pieces.drop("sequence_id", "offset")
    scalar_cols = [name for name, dtype in pieces.dtypes if "<" not in dtype]
    materialized = materialize_with_metrics(
        pieces.select(
            struct("*").alias("payload"),
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            xxhash64(*scalar_cols).alias("turn"),
            monotonically_increasing_id().alias("row"),
        )
    ).rows
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    slots = _build_slot_table(plan_packing(histogram, capacity))

    rank_in_slot = col("rank") - col("first_rank")
    n_per_sequence = col("each")
    return (
        _rank_within_length(materialized, histogram)
        .join(broadcast(pieces.sparkSession.createDataFrame(slots)), "length")
        .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .select(
            "payload.*",
            (
                col("first_sequence")
                + call_function("div", rank_in_slot, n_per_sequence)
            ).alias("sequence_id"),
            (col("first_offset") + rank_in_slot % n_per_sequence * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `offsets` and `doc_ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a 0-based `rank` within each length, sharding frequent lengths to avoid skew."""
    n_shards = [
        min(n // _PIECES_PER_SHARD + 1, math.isqrt(n)) for n in histogram.values()
    ]
    shards_per_length = pieces.sparkSession.createDataFrame(
        _table(length=list(histogram), shards=n_shards)
    )
    sharded = pieces.join(broadcast(shards_per_length), "length").withColumn(
        "shard", shard_of(col("shards"), "turn", "row")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_sizes = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_sizes.select(
        "length", "shard", (running_total - col("count")).alias("earlier")
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("turn", "row")
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("earlier") + rank_in_shard - 1
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Assign a range of ranks to each (pattern, length) pair, with `each` pieces per sequence."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, n_per_sequence in Counter(pattern.lengths).items():
            end_rank = next_rank[length] + n_per_sequence * pattern.count
            slots.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    n_per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length], offset = end_rank, offset + n_per_sequence * length
        first_sequence += pattern.count
    return _table(
        **{name: [slot[i] for slot in slots] for i, name in enumerate(_SLOT_COLUMNS)}
    )


def _table(**columns: list[int]) -> pa.Table:
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def _word_boundaries() -> np.ndarray:
    """Return a mask of the byte pairs that form a word boundary.

    Text can be split before a space, between a letter and the punctuation or newline after it, and
    between a newline and the letter after it.
    """
    can_split = np.zeros((256, 256), bool)
    can_split[:, ord(" ")] = True
    can_split[np.ix_(list(string.ascii_letters.encode()), list(b".,!?;:\n"))] = True
    can_split[ord("\n"), list(string.ascii_letters.encode())] = True
    return can_split


def _build_word_encoder(definition: bytes) -> SegmentEncoder:
    """Build a per-word encoder, falling back to whole texts if splitting changes the token ids."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _SEGMENTS_PER_CALL):
            batch = texts[start : start + _SEGMENTS_PER_CALL]
            yield from (
                e.ids
                for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            )

    word_encoder = SegmentEncoder(_word_boundaries(), encode)
    probes = [
        *_PROBE_TEXTS,
        *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
    ]
    if word_encoder(pa.array(probes))[0].tolist() == [
        token_id for ids in encode(probes) for token_id in ids
    ]:
        return word_encoder
    return SegmentEncoder(np.zeros((256, 256), bool), encode)
